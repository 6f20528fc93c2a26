"""Click-log lines to typed observations, quarantine, and time backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import lines as L
from clicklens.session import scratch_path


class InvalidLinesError(ValueError):
    """Raised when ``on_error="fail"`` and some input line cannot be parsed."""


def _checked(lines: DataFrame, valid: Column, value_col: str, on_error: str) -> DataFrame:
    """The valid lines; with ``on_error="fail"`` an invalid one ends the query that reads it."""
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    if on_error == "fail":
        message = F.concat(F.lit("not a valid observation: "), F.coalesce(value_col, F.lit("null")))
        valid = F.when(valid, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return lines.where(valid)


def parse_timestamped(
    lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] | None = None, on_error: str = "drop"
) -> DataFrame:
    """Valid ``ts \\t label \\t f0 ...`` lines as ``ts_ms, label, fields``.

    ``keep`` names input columns carried through (default: every column except
    ``value``).  Invalid lines give no row (see ``quarantine_timestamped``), or with
    ``on_error="fail"`` end the query.
    """
    keep = tuple(c for c in lines.columns if c != value_col) if keep is None else keep
    valid = _checked(lines, L.is_valid_timestamped(F.col(value_col)), value_col, on_error)
    parts = valid.select(*keep, L.split_fields(F.col(value_col)).alias("_parts"))
    return parts.select(
        *keep,
        F.get(F.col("_parts"), 0).cast("bigint").alias("ts_ms"),
        F.btrim(F.get(F.col("_parts"), 1), F.lit(" ")).cast("double").alias("label"),
        F.slice(F.col("_parts"), 3, F.greatest(F.size("_parts") - 2, F.lit(0))).alias("fields"),
    )


def quarantine_timestamped(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every line that fails ``parse_timestamped`` with the first reason, value unchanged."""
    p = L.timestamped_line(F.col(value_col))
    return lines.withColumn("reason", p["reason"]).where(F.col("reason").isNotNull())


def parse_labeled(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] | None = None, on_error: str = "drop") -> DataFrame:
    """Valid untimed ``label \\t f0 ...`` lines as ``label, fields``; ``on_error`` as in ``parse_timestamped``."""
    keep = tuple(c for c in lines.columns if c != value_col) if keep is None else keep
    valid = _checked(lines, L.is_valid_untimed(F.col(value_col)), value_col, on_error)
    parts = valid.select(*keep, L.split_fields(F.col(value_col)).alias("_parts"))
    return parts.select(
        *keep,
        F.btrim(F.get(F.col("_parts"), 0), F.lit(" ")).cast("double").alias("label"),
        F.slice(F.col("_parts"), 2, F.greatest(F.size("_parts") - 1, F.lit(0))).alias("fields"),
    )


def quarantine_labeled(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Every untimed line that fails ``parse_labeled`` with the first reason."""
    p = L.untimed_line(F.col(value_col))
    return lines.withColumn("reason", p["reason"]).where(F.col("reason").isNotNull())


def seconds_to_ms(seconds: float) -> int:
    """Whole milliseconds of a float number of seconds, truncated toward zero (0.0005 -> 0, 1.001 -> 1000)."""
    return int(float(seconds) * 1000)


def assign_event_time(
    df: DataFrame,
    start_s: float,
    step_s: float,
    order_by: tuple[str, ...] = ("file_name", "line_no"),
    out_col: str = "ts_ms",
) -> DataFrame:
    """Give the n-th row in ``order_by`` order (from 0) the time ``start_ms + n * step_ms``.

    The ordinal is computed without a global single-partition window: rows are
    range-partitioned on the ordering keys, numbered inside each partition, and
    each partition's offset is the row count of all earlier partitions (a table
    with one row per partition, joined back by partition id).
    """
    start_ms = seconds_to_ms(start_s)
    step_ms = seconds_to_ms(step_s)
    keys = [F.col(c) for c in order_by]
    n_parts = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = _written(
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return _number_within_partitions(ranged, start_ms, step_ms, out_col)


def _written(ranged: DataFrame) -> DataFrame:
    """Write the ranges once: sorting them again would sample other boundaries, and so other partition sizes."""
    path = scratch_path(ranged.sparkSession, "ranges")
    ranged.write.parquet(path)
    return ranged.sparkSession.read.schema(ranged.schema).parquet(path)


def _number_within_partitions(ranged: DataFrame, start_ms: int, step_ms: int, out_col: str) -> DataFrame:
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = sizes.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    ordinal = F.col("_before") + F.col("_pos") - F.col("_first")
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        out_col, F.lit(start_ms).cast("bigint") + ordinal * F.lit(step_ms).cast("bigint")
    )
    return out.drop("_part", "_pos", "_first", "_before")


def backfill_lines(raw: DataFrame, start_s: float, step_s: float) -> DataFrame:
    """Prefix each untimed line with its assigned time and a tab: ``file_name, line_no, value``."""
    timed = assign_event_time(raw, start_s, step_s)
    return timed.select("file_name", "line_no", F.concat(F.col("ts_ms").cast("string"), F.lit("\t"), F.col("value")).alias("value"))
