"""Jobs over the untimed source sample (``raw_ad_lines``): parse, backfill times, evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import model as M
from clicklens.operators import parse as P
from clicklens.plans import archive_jobs as A
from clicklens.session import scratch_path, ship_code, spread
from clicklens.sources.tables import read_table

START_S = 1772441921.337  # stand-in arrival time of the first sample line
STEP_S = 0.001  # one line per millisecond


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    ship_code(spark)
    return spread(read_table(spark, base, "raw_ad_lines"))


def parse_untimed_lines(spark: SparkSession, base: str) -> DataFrame:
    return P.parse_labeled(raw_lines(spark, base)).select("file_name", "line_no", "label", "fields")


def backfill_event_times(spark: SparkSession, base: str, start_s: float = START_S, step_s: float = STEP_S) -> DataFrame:
    """Timestamp every sample line in file order and write them out as text files.

    The timed rows are staged once as Parquet; the text output (one folder per
    source file, lines in order) is written from that staged copy, which is
    also what the job returns.
    """
    timed = P.backfill_lines(raw_lines(spark, base), start_s, step_s)
    work = scratch_path(spark, "backfill")
    timed.write.mode("overwrite").parquet(f"{work}/staged")
    staged = spark.read.parquet(f"{work}/staged")
    write_timed_text(staged, f"{work}/text")
    return staged.select("file_name", "line_no", "value")


def write_timed_text(timed: DataFrame, path: str) -> None:
    """Write ``value`` lines as text, one folder per source ``file_name``, in ``line_no`` order.

    Range partitioning on (file_name, line_no) splits a large source file over
    several tasks; its folder then holds several part files whose name order is
    the line order.
    """
    n = max(timed.sparkSession.sparkContext.defaultParallelism, 1)
    (
        timed.repartitionByRange(n, "file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select(F.col("file_name").alias("source"), "value")
        .write.mode("overwrite")
        .partitionBy("source")
        .text(path)
    )


def untimed_cumulative_auprc(spark: SparkSession, base: str, model_version: int = A.DEFAULT_MODEL) -> DataFrame:
    """Per-minute cumulative auPRC of the sample after giving its lines stand-in times."""
    release = M.get_release(A.releases(spark, base), model_version)
    timed = P.assign_event_time(raw_lines(spark, base), START_S, STEP_S)
    obs = P.parse_labeled(timed)
    return A.model_series(obs, release, A.MINUTE_MS, "one")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

# Valid untimed lines: label first, 0 or 1 as a plain decimal number.
VALID_UNTIMED_SQL = r"""
WITH p AS (
    SELECT file_name, line_no, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS parts FROM raw_ad_lines
)
SELECT file_name, line_no, CAST(trim(parts[1], ' ') AS DOUBLE) AS label, parts[2:] AS fields
FROM p
WHERE regexp_full_match(trim(parts[1], ' '), '(\+?0*1(\.0*)?|[+-]?(0+(\.0*)?|\.0+))')
"""

# Every sample line prefixed with start_ms + n * step_ms in (file_name, line_no) order.
BACKFILLED_LINES_SQL = r"""
SELECT file_name, line_no,
       CAST(1772441921337 + (row_number() OVER (ORDER BY file_name, line_no) - 1) * 1 AS VARCHAR) || chr(9) || value AS value
FROM raw_ad_lines
"""
