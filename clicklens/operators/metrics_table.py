"""The served metrics table: one row per cutoff timestamp.

Layout: Parquet partitioned by ``day = floor(timestamp / 86400000)``, with the
public columns ``timestamp``, ``auPRC`` and ``classifierLastRetrained``.  The
timestamp is the only key, so a later write replaces an earlier one.  Range
scans put a predicate on ``day`` as well as ``timestamp``; lookups and upserts
find their days first and name them in the predicate. So only the touched day
folders are read, and upserts rewrite only those.

Range requests arrive as raw text; a bound is valid only when it is an optional
minus sign followed by ASCII digits fitting in 64 bits.  Bounds are compared
as given (keys in seconds are not converted).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.lines import int64_or_null
from clicklens.sources.tables import read_if_written

DAY_MS = 86_400_000
#: Days that a lookup or an upsert names one by one, nearly thirty years of them.
MAX_PRUNED_DAYS = 10_000
#: Range requests that one task answers. An answer may hold the whole table.
REQUESTS_PER_TASK = 50
#: Rows of the metrics table, about a year of minutes, up to which every task gets the whole table to answer range requests.
MAX_SENT_ROWS = 500_000
METRIC_COLUMNS = ("timestamp", "auPRC", "classifierLastRetrained")
JSON_KEY = "classifierMetricsBundles"


class BadRangeError(ValueError):
    """A range bound is missing or not a 64-bit integer."""


def day_of(ts: Column) -> Column:
    return F.floor(ts / F.lit(DAY_MS)).cast("bigint")


def with_day(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("day", day_of(F.col("timestamp")))


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored table as ``timestamp, auPRC, classifierLastRetrained`` (plus ``day``)."""
    return spark.read.schema("timestamp bigint, auPRC double, classifierLastRetrained bigint, day bigint").parquet(path)


def on_days(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` on the days of ``keys``, of which only those files are read.

    The days become literals, so their number is limited; beyond it the condition is left to the join that follows.
    """
    days = [r.day for r in keys.select("day").distinct().limit(MAX_PRUNED_DAYS + 1).collect()]
    return table if len(days) > MAX_PRUNED_DAYS else table.where(F.col("day").isin(days))


def public(metrics: DataFrame) -> DataFrame:
    return metrics.select(*METRIC_COLUMNS)


# --------------------------------------------------------------------------
# Writes
# --------------------------------------------------------------------------


def latest_writes(updates: DataFrame, order_col: str = "written_at", by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (group, timestamp): the write with the greatest ``order_col``.

    An aggregate (``max_by``), not a window, so a key with very many writes is
    reduced map-side instead of landing whole in one task.
    """
    value = F.struct(*[F.col(c) for c in ("auPRC", "classifierLastRetrained")])
    order = F.struct(F.col(order_col), F.col("auPRC"), F.col("classifierLastRetrained"))
    agg = updates.groupBy(*by, "timestamp").agg(F.max_by(value, order).alias("_w"))
    return agg.select(*by, "timestamp", "_w.auPRC", "_w.classifierLastRetrained")


def replace_metrics(metrics: DataFrame, path: str) -> None:
    """Full refresh: the table afterwards holds exactly ``metrics`` (one row per timestamp)."""
    with_day(public(metrics)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(path)


class DuplicateKeyError(ValueError):
    """An update without an ordering column holds two writes for one timestamp."""


def upsert_metrics(
    spark: SparkSession, updates: DataFrame, path: str, staging_root: str, order_col: str | None = None, check_unique: bool = True
) -> None:
    """Insert or replace rows by timestamp, rewriting only the day partitions that hold touched keys.

    ``updates`` may hold several writes per key; with ``order_col`` the greatest
    wins, otherwise keys must be unique (``DuplicateKeyError`` unless
    ``check_unique`` is off for updates unique by construction).  Merged rows of the touched days are
    staged under ``staging_root`` first, then those day folders of the table are
    overwritten from the staged copy (dynamic partition overwrite), so the job
    never overwrites files it is still reading.  Re-applying the same updates
    changes nothing.
    """
    if order_col is not None:
        updates = latest_writes(updates, order_col)
    elif check_unique and updates.groupBy("timestamp").count().where(F.col("count") > 1).limit(1).count():
        raise DuplicateKeyError("an update without an ordering column has two writes for one timestamp")
    upsert_days(spark, with_day(public(updates)), path, staging_root)


def upsert_days(spark: SparkSession, updates: DataFrame, path: str, staging_root: str, key: str = "timestamp") -> None:
    """Insert or replace rows by ``key`` in a table partitioned by ``day``; ``updates`` has all its columns, keys once."""
    current = read_if_written(spark, path, updates.schema)
    if current is None:
        updates.write.mode("overwrite").partitionBy("day").parquet(path)
        return
    days = updates.select("day").distinct()
    kept = on_days(current, days).join(days, "day", "left_semi").join(updates.select(key), key, "left_anti")
    merged = kept.select(*updates.columns).unionByName(updates)
    stage = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy("day").parquet(stage)
    staged = spark.read.parquet(stage)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


# --------------------------------------------------------------------------
# Reads
# --------------------------------------------------------------------------


def _parse_bound(value) -> int:
    if value is None:
        raise BadRangeError("both since and until are required")
    if isinstance(value, bool):
        raise BadRangeError(f"bound {value!r} is not an integer")
    if isinstance(value, int):
        return value
    text = str(value)
    if not re.fullmatch(r"-?[0-9]+", text):
        raise BadRangeError(f"bound {value!r} is not an integer")
    number = int(text)
    if not -(2**63) <= number < 2**63:
        raise BadRangeError(f"bound {value!r} does not fit in 64 bits")
    return number


def _range_filter(metrics: DataFrame, since: int, until: int) -> DataFrame:
    cond = (F.col("timestamp") >= F.lit(since)) & (F.col("timestamp") < F.lit(until))
    if "day" in metrics.columns and since < until:
        cond = cond & F.col("day").between(since // DAY_MS, (until - 1) // DAY_MS)
    return metrics.where(cond)


def scan_metrics(metrics: DataFrame, since, until) -> DataFrame:
    """Rows with ``since <= timestamp < until`` in ascending key order; bad bounds raise ``BadRangeError``."""
    lo = _parse_bound(since)
    hi = _parse_bound(until)
    return public(_range_filter(metrics, lo, hi)).orderBy("timestamp")


def get_metrics(metrics: DataFrame, keys: DataFrame, key_col: str = "timestamp") -> DataFrame:
    """Exact-key lookup: rows whose timestamp equals one of ``keys`` (no nearest match)."""
    wanted = keys.select(F.col(key_col).cast("bigint").alias("timestamp")).where(F.col("timestamp").isNotNull()).distinct()
    if "day" in metrics.columns:
        wanted = with_day(wanted)
        return public(on_days(metrics, wanted).join(wanted, ["day", "timestamp"], "left_semi"))
    return public(metrics.join(wanted, "timestamp", "left_semi"))


def _bundle(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in METRIC_COLUMNS])


def _document(bundles: Column) -> Column:
    return F.to_json(F.struct(bundles.alias(JSON_KEY)))


def metrics_json(metrics: DataFrame, since, until) -> DataFrame:
    """One row, one column ``json``: the range as ``{"classifierMetricsBundles": [...]}`` in key order."""
    rows = scan_metrics(metrics, since, until)
    return rows.agg(_document(F.sort_array(F.collect_list(_bundle()))).alias("json"))


def metrics_json_by_day(metrics: DataFrame) -> DataFrame:
    """One JSON document per UTC day of keys: ``day, json``."""
    rows = with_day(public(metrics))
    return rows.groupBy("day").agg(_document(F.sort_array(F.collect_list(_bundle()))).alias("json"))


def metric_series(metrics: DataFrame, metric: str = "auPRC", since=None, until=None) -> DataFrame:
    """One named metric as an ordered ``timestamp, value`` series (optionally a key range)."""
    rows = metrics if since is None and until is None else _range_filter(metrics, _parse_bound(since), _parse_bound(until))
    return rows.select("timestamp", F.col(metric).alias("value")).orderBy("timestamp")


# --------------------------------------------------------------------------
# Range requests
# --------------------------------------------------------------------------


def request_checks(requests: DataFrame) -> DataFrame:
    """Add ``since_key``, ``until_key`` (BIGINT or null) and ``reason`` (null when valid)."""
    since_key = int64_or_null(F.col("since"))
    until_key = int64_or_null(F.col("until"))
    reason = (
        F.when(F.col("since").isNull(), F.lit("missing_since"))
        .when(F.col("until").isNull(), F.lit("missing_until"))
        .when(since_key.isNull(), F.lit("bad_since"))
        .when(until_key.isNull(), F.lit("bad_until"))
    )
    return requests.withColumn("since_key", since_key).withColumn("until_key", until_key).withColumn("reason", reason)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests the endpoint must reject, with the first failing rule."""
    return request_checks(requests).where(F.col("reason").isNotNull()).select("request_id", "since", "until", "reason")


def requested_days(checked: DataFrame, table: DataFrame) -> DataFrame:
    """One row per valid request and day of its range, clipped to the days that ``table`` spans, so absurd bounds cost nothing."""
    valid = checked.where(F.col("reason").isNull() & (F.col("since_key") < F.col("until_key")))
    span = table.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    first_day = F.greatest(F.floor(F.col("since_key") / F.lit(DAY_MS)).cast("bigint"), span.select("lo").scalar())
    last_day = F.least(F.floor((F.col("until_key") - F.lit(1)) / F.lit(DAY_MS)).cast("bigint"), span.select("hi").scalar())
    return valid.where(first_day <= last_day).select(
        "request_id", "since_key", "until_key", F.explode(F.sequence(first_day, last_day)).alias("day")
    )


def rows_in_range(request_days: DataFrame, days: DataFrame) -> DataFrame:
    """Join ``request_days`` with each day's sorted ``rows``; ``inside`` are those between the request's bounds."""
    inside = F.filter("rows", lambda r: (r["timestamp"] >= F.col("since_key")) & (r["timestamp"] < F.col("until_key")))
    return request_days.join(days, "day").withColumn("inside", inside)


def summarize_range_requests(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """``request_id, n_rows, last_timestamp, last_auPRC`` for every valid request: how many rows its range holds, and the last."""
    checked = request_checks(requests).where(F.col("reason").isNull())
    days = metrics.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("timestamp", "auPRC"))).alias("rows"))
    hits = rows_in_range(requested_days(checked, metrics), days).where(F.size("inside") > 0)
    found = hits.groupBy("request_id").agg(F.sum(F.size("inside")).alias("n"), F.max(F.element_at("inside", -1)).alias("last"))
    return checked.join(found, "request_id", "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"), F.col("last.timestamp").alias("last_timestamp"), F.col("last.auPRC").alias("last_auPRC")
    )


def answer_range_requests(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """``request_id, status, body`` for every request: 400 and null body, or 200 and the JSON document.

    Every day of the table is rendered once.  Each valid request is joined with the days of its range: whole days
    give their prepared text, only the days at the two ends are filtered row by row.  Requests are dealt out before
    that, few to a task, so that none holds many answers.  They stay there unless the table is too large to be sent
    to every task.
    """
    tasks = max(requests.sparkSession.sparkContext.defaultParallelism, -(-requests.count() // REQUESTS_PER_TASK))
    checked = request_checks(requests.repartition(tasks, "request_id"))
    table = with_day(public(metrics)) if "day" not in metrics.columns else metrics
    text = lambda rows: F.array_join(F.transform(rows, lambda r: r["json"]), ",")
    bundles = table.select("day", F.struct(*METRIC_COLUMNS, F.to_json(_bundle()).alias("json")).alias("row"))
    days = bundles.groupBy("day").agg(F.sort_array(F.collect_list("row")).alias("rows")).withColumn("whole", text("rows"))
    if table.limit(MAX_SENT_ROWS + 1).count() <= MAX_SENT_ROWS:
        days = F.broadcast(days)
    covered = (F.col("since_key") <= F.col("day") * DAY_MS) & (F.col("until_key") >= (F.col("day") + 1) * DAY_MS)
    part = F.when(covered, F.col("whole")).otherwise(F.nullif(text("inside"), F.lit("")))  # null if no row is inside
    hits = rows_in_range(requested_days(checked, table), days).select("request_id", F.struct("day", part.alias("text")).alias("part"))
    document = lambda body: F.concat(F.lit(f'{{"{JSON_KEY}":['), body, F.lit("]}"))
    texts = F.sort_array(F.collect_list("part"))["text"]
    bodies = hits.groupBy("request_id").agg(document(F.array_join(texts, ",")).alias("body"))
    empty = document(F.lit(""))
    # Spark takes the answers for small and would send them all to every task; the requests are the small side.
    return checked.hint("shuffle_hash").join(bodies, "request_id", "left").select(
        "request_id",
        F.when(F.col("reason").isNull(), F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status"),
        F.when(F.col("reason").isNull(), F.coalesce(F.col("body"), empty)).alias("body"),
    )


# --------------------------------------------------------------------------
# Batch and speed layers
# --------------------------------------------------------------------------


def merge_layers(updates: DataFrame, layer_col: str = "layer", order_col: str = "written_at") -> DataFrame:
    """One served row per timestamp from batch- and speed-layer writes.

    Within a layer the latest write is current.  Across layers the greater
    ``classifierLastRetrained`` wins; on a tie the speed layer wins, since it has
    seen late data.  Output ``timestamp, auPRC, classifierLastRetrained, layer``.
    """
    current = latest_writes(updates, order_col, by=(layer_col,))
    rank = F.struct(F.col("classifierLastRetrained"), (F.col(layer_col) == F.lit("speed")).cast("int"))
    value = F.struct("auPRC", "classifierLastRetrained", F.col(layer_col).alias("layer"))
    merged = current.groupBy("timestamp").agg(F.max_by(value, rank).alias("_w"))
    return merged.select("timestamp", "_w.auPRC", "_w.classifierLastRetrained", "_w.layer")
