"""Jobs over the impression queue (``ad_queue``): stream ingest, live series and their analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.functions.lines import first_minute_after
from clicklens.operators import evaluation as E
from clicklens.operators import features as X
from clicklens.operators import metrics_table as T
from clicklens.operators import model as M
from clicklens.operators import parse as P
from clicklens.plans import archive_jobs as A
from clicklens.plans.training_jobs import publish_next
from clicklens.session import materialize, scratch_path, ship_code, spread, table_path
from clicklens.sources.tables import read_if_written, read_table
from clicklens.streaming import live as LV
from clicklens.streaming import queue as Q

MINUTE_MS = 60_000


def _queue_stream(spark: SparkSession, base: str) -> DataFrame:
    ship_code(spark)
    return Q.read_click_stream(spark, table_path(base, "ad_queue"))


def _ingest(spark: SparkSession, base: str) -> tuple[str, str]:
    work = scratch_path(spark, "queue")
    archive, quarantine = f"{work}/archive", f"{work}/quarantine"
    Q.archive_stream(_queue_stream(spark, base), archive, quarantine, f"{work}/checkpoint")
    return archive, quarantine


def _read(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    stored = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*columns)


def parse_queue_records(spark: SparkSession, base: str) -> DataFrame:
    """Stream the queue into the archive; return one typed row per distinct valid record."""
    archive, _ = _ingest(spark, base)
    return _read(
        spark,
        archive,
        ["partition", "offset", "broker_ms", "ts_ms", "label", "fields"],
        "partition int, offset bigint, broker_ms bigint, ts_ms bigint, label double, fields array<string>",
    )


def quarantine_queue_records(spark: SparkSession, base: str) -> DataFrame:
    """Stream the queue; return the quarantined distinct records with their reason."""
    _, quarantine = _ingest(spark, base)
    return _read(spark, quarantine, ["partition", "offset", "reason"], "partition int, offset bigint, reason string")


def stream_archive_observations(spark: SparkSession, base: str) -> DataFrame:
    """Stream the queue into the day-partitioned archive; return the archive's content."""
    archive, _ = _ingest(spark, base)
    return _read(
        spark,
        archive,
        ["partition", "offset", "ts_ms", "label", "fields"],
        "partition int, offset bigint, ts_ms bigint, label double, fields array<string>",
    )


def stream_live_auprc(spark: SparkSession, base: str) -> DataFrame:
    """Run the live layer over the queue with the registry; return the drained live table."""
    work = scratch_path(spark, "live")
    handler = LV.LiveAuprc(
        f"{work}/archive",
        f"{work}/quarantine",
        f"{work}/state",
        f"{work}/live",
        f"{work}/staging",
        LV.registry_reader(table_path(base, "model_releases")),
    )
    Q.run_to_end(_queue_stream(spark, base), handler, f"{work}/checkpoint")
    return _read(spark, f"{work}/live", ["timestamp", "auPRC", "classifierLastRetrained"], "timestamp bigint, auPRC double, classifierLastRetrained bigint")


def stream_late_rows_live(spark: SparkSession, base: str) -> DataFrame:
    """Count late records per minute cutoff while the queue streams; return the drained live table."""
    work = scratch_path(spark, "late-rows")
    handler = LV.LateRowsLive(f"{work}/archive", f"{work}/quarantine", f"{work}/state", f"{work}/live", f"{work}/staging")
    Q.run_to_end(_queue_stream(spark, base), handler, f"{work}/checkpoint")
    return _read(spark, f"{work}/live", ["cutoff", "n_rows", "n_late"], "cutoff bigint, n_rows bigint, n_late bigint")


def retrain_and_serve_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Fit on the archived week, publish, evaluate today's log, and let the stream carry that series on.

    Returns the served table once the queue is drained: one series of both layers under the new model.
    """
    work = scratch_path(spark, "cycle")
    week, today = A.log_lines(spark, base, "ad_log_days"), A.log_lines(spark, base)
    P.quarantine_timestamped(week.unionByName(today)).write.parquet(f"{work}/bad-lines")
    publish_next(spark, A.releases(spark, base), P.parse_timestamped(week), f"{work}/registry")
    handler = LV.LiveAuprc(
        f"{work}/archive", f"{work}/quarantine", f"{work}/state", f"{work}/live", f"{work}/staging", LV.registry_reader(f"{work}/registry")
    )
    handler.start_from(P.parse_timestamped(today))
    Q.run_to_end(_queue_stream(spark, base), handler, f"{work}/checkpoint")
    return T.public(T.read_metrics(spark, f"{work}/live"))


def stream_score_with_model_reload(spark: SparkSession, base: str) -> DataFrame:
    """Score the queue as it streams, each record with the newest release published before it arrived."""
    work = scratch_path(spark, "scores")
    handler = LV.ScoreWithReload(f"{work}/archive", f"{work}/quarantine", f"{work}/scores", LV.registry_reader(table_path(base, "model_releases")))
    Q.run_to_end(_queue_stream(spark, base), handler, f"{work}/checkpoint")
    return _read(
        spark,
        f"{work}/scores",
        ["partition", "offset", "ts_ms", "label", "model_version", "score"],
        "partition int, offset bigint, ts_ms bigint, label double, model_version bigint, score double",
    )


# --------------------------------------------------------------------------
# Analyses over the queue's distinct valid records
# --------------------------------------------------------------------------


def queue_records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid queue records read as a table: ``partition, offset, broker_ms, ts_ms, label, fields``."""
    ship_code(spark)
    decoded = Q.decode_records(spread(read_table(spark, base, "ad_queue")))
    return Q.distinct_records(decoded.where(F.col("reason").isNull())).drop("reason")


def late_rows_by_cutoff(spark: SparkSession, base: str) -> DataFrame:
    return LV.late_rows_by_cutoff(queue_records(spark, base))


def _newest(spark: SparkSession, base: str) -> M.Release:
    return M.newest_release(A.releases(spark, base))


def live_auprc_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Per cutoff: auPRC when the minute closed, the final auPRC, and the late records in between."""
    release = _newest(spark, base)
    recs = X.with_mask(queue_records(spark, base)).withColumn("arrived_ts", F.greatest("ts_ms", "broker_ms"))
    recs = materialize(recs.select("ts_ms", "broker_ms", "arrived_ts", "label", "mask"))
    final_cells = M.score(E.time_cells(recs, MINUTE_MS, (), ("mask",)), release, keep_margin=False)
    first_cells = M.score(E.time_cells(recs, MINUTE_MS, (), ("mask",), ts_col="arrived_ts"), release, keep_margin=False)
    bounds = E.time_bounds(recs)
    final = E.cumulative_auprc_cells(final_cells, MINUTE_MS, "one", bounds=bounds).withColumnRenamed("auPRC", "final_auPRC")
    first = E.cumulative_auprc_cells(first_cells, MINUTE_MS, "one", bounds=bounds).withColumnRenamed("auPRC", "first_auPRC")
    # late at c: counted in the final value but not yet arrived when c closed
    n_final = recs.groupBy(first_minute_after(F.col("ts_ms"), MINUTE_MS).alias("timestamp")).agg(F.count(F.lit(1)).alias("a"))
    n_first = recs.groupBy(first_minute_after(F.col("arrived_ts"), MINUTE_MS).alias("timestamp")).agg(F.count(F.lit(1)).alias("b"))
    grid = E.grid_from_bounds(bounds, MINUTE_MS, out="timestamp")
    running = Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    late = (
        grid.join(n_final, "timestamp", "left")
        .join(n_first, "timestamp", "left")
        .select("timestamp", (F.sum(F.coalesce("a", F.lit(0))).over(running) - F.sum(F.coalesce("b", F.lit(0))).over(running)).cast("bigint").alias("n_late"))
    )
    return final.join(first, "timestamp").join(late, "timestamp").select("timestamp", "first_auPRC", "final_auPRC", "n_late")


def archive_wide_cumulative_auprc(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative auPRC over the archived log plus the queued records, under the newest release."""
    release = _newest(spark, base)
    archived = A.observations(spark, base).select("ts_ms", "label", "fields")
    queued = queue_records(spark, base).select("ts_ms", "label", "fields")
    series = A.model_series(archived.unionByName(queued), release)
    return E.stamp_metrics(series, release.trained_at_ms)


def stream_live_series_in_flight(spark: SparkSession, base: str) -> DataFrame:
    """Replay of the live table while the queue is consumed: its content at every whole minute of arrival.

    At moment ``as_of`` the table holds, for each cutoff of the grid of the
    records arrived so far (broker time before ``as_of``), the auPRC of those
    records strictly before the cutoff, scored with the newest release
    published by then.  Output: ``as_of, model_version, timestamp, auPRC,
    classifierLastRetrained``.
    """
    registry = A.releases(spark, base)
    recs = X.with_mask(queue_records(spark, base))
    cells = recs.groupBy(
        first_minute_after(F.col("broker_ms"), MINUTE_MS).alias("arrival"),
        first_minute_after(F.col("ts_ms"), MINUTE_MS).alias("fc"),
        "mask",
    ).agg(
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("ts_ms").alias("min_ts"),
        F.max("ts_ms").alias("max_ts"),
        F.max("broker_ms").alias("max_broker"),
    )
    cells = materialize(cells)
    span = cells.agg(F.min("arrival").alias("first"), E.ceil_to_interval(F.max("max_broker"), MINUTE_MS).alias("last")).where("first <= last")
    moments = span.select(F.explode(F.sequence("first", "last", F.lit(MINUTE_MS).cast("bigint"))).alias("as_of"))
    moments = M.with_release_as_of(moments, registry, F.col("as_of")).where("model_version IS NOT NULL")
    moments = materialize(moments.withColumnRenamed("trained_at_ms", "classifierLastRetrained"))
    # Records shrink to the distinct scores of each model in force before they are copied to the moments at which they are visible.
    in_force = {row.model_version for row in moments.select("model_version").distinct().collect()}
    models = F.array(*[F.lit(version).cast("bigint") for version in sorted(in_force)]).cast("array<bigint>")
    named = cells.withColumn("model_version", F.explode(models))
    counts = M.score_by_named_release(named, [r for r in M.list_releases(registry) if r.model_version in in_force]).groupBy(
        "model_version", "arrival", "fc", "score"
    ).agg(F.sum("pos").alias("pos"), F.sum("n").alias("n"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts"))
    scored = materialize(counts).join(F.broadcast(moments), "model_version").where("arrival <= as_of")
    series = E.cumulative_auprc_cells(scored, MINUTE_MS, "one", by=("as_of", "model_version", "classifierLastRetrained"), per_group_grid=True)
    return series.select("as_of", "model_version", "timestamp", "auPRC", "classifierLastRetrained")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

# Distinct valid queue records: UTF-8 text that is a valid timestamped line.
QUEUE_OBSERVATIONS_SQL = r"""
WITH d AS (
    SELECT DISTINCT topic, "partition", "offset", CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS broker_ms, try(decode(value)) AS text FROM ad_queue
), p AS (
    SELECT *, string_split(regexp_replace(text, '\t+$', ''), chr(9)) AS parts FROM d WHERE text IS NOT NULL
)
SELECT "partition", "offset", broker_ms, CAST(parts[1] AS BIGINT) AS ts_ms, CAST(trim(parts[2], ' ') AS DOUBLE) AS label, parts[3:] AS fields
FROM p
WHERE len(parts) >= 2 AND regexp_full_match(parts[1], '-?[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(parts[2], ' '), '(\+?0*1(\.0*)?|[+-]?(0+(\.0*)?|\.0+))')
"""

LATE_ROWS_SQL = f"""
WITH o AS (SELECT ts_ms, broker_ms, (floor(ts_ms / 60000) * 60000 + 60000)::BIGINT AS c0 FROM ({QUEUE_OBSERVATIONS_SQL})),
g AS (
    SELECT unnest(generate_series(lo + ((-lo % 60000) + 60000) % 60000, hi + ((-hi % 60000) + 60000) % 60000, 60000)) AS cutoff
    FROM (SELECT min(ts_ms) AS lo, max(ts_ms) AS hi FROM o) WHERE lo IS NOT NULL
)
SELECT g.cutoff, count(o.c0) AS n_rows, count(o.c0) FILTER (WHERE o.broker_ms >= g.cutoff) AS n_late
FROM g LEFT JOIN o ON o.c0 = g.cutoff GROUP BY g.cutoff
"""
