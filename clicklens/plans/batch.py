"""The batch layer: train on the archive, evaluate per minute, publish, refresh the metrics table.

``run_batch`` is the whole job.  It reads the log once: lines are validated and
hashed in one pass into counts per (first cutoff, mask, label), or per score
where the model is already known, with every invalid line kept aside in the same aggregate, and the result is written to
the shared checkpoint folder.  Both the fit (counts per mask and
label as instance weights) and the evaluation (scored cells) read that small
table, so neither re-reads nor re-hashes the log, and a lost executor only
recomputes from the written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions import lines as L
from clicklens.functions.lines import first_minute_after
from clicklens.operators import evaluation as E
from clicklens.operators import features as X
from clicklens.operators import metrics_table as T
from clicklens.operators import model as M
from clicklens.operators import parse as P
from clicklens.session import scratch_path, ship_code
from clicklens.sources.tables import read_if_written

MINUTE_MS = 60_000


@dataclass
class BatchResult:
    metrics: DataFrame
    release: M.Release | None
    fit: M.Fit | None


def _scan_once(spark: SparkSession, lines: DataFrame, work: str, interval_ms: int, release: M.Release | None, value_col: str = "value") -> DataFrame:
    """One pass over the log: valid lines become counts per (first cutoff, mask or ``release``'s score, label),
    each invalid line keeps its own group (its key columns, text and reason).

    Both kinds come out of one aggregate written to ``work``, so the log is
    scanned and hashed once whatever ``on_error`` asks for.
    """
    keys = [c for c in lines.columns if c != value_col]
    text = F.col(value_col)
    valid = L.is_valid_timestamped(text)
    parts = F.when(valid, L.split_fields(text))
    typed = lines.select(
        *keys,
        text.alias("_text"),
        valid.alias("valid"),
        F.get(parts, 0).cast("bigint").alias("ts_ms"),
        F.btrim(F.get(parts, 1), F.lit(" ")).cast("double").alias("label"),
        F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(0))).alias("fields"),
    )
    masked, key = X.with_mask(typed), "mask"
    if release is not None:
        masked, key = M.score(masked, release, keep_margin=False), "score"
    bad = ~F.col("valid")
    grouped = masked.groupBy(
        "valid",
        first_minute_after(F.col("ts_ms"), interval_ms).alias("fc"),
        F.when(F.col("valid"), F.col(key)).alias(key),
        "label",
        *[F.when(bad, F.col(k)).alias(k) for k in keys],
        F.when(bad, F.col("_text")).alias(value_col),
        F.when(bad, L.timestamped_line(F.col("_text"))["reason"]).alias("reason"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.min("ts_ms").alias("min_ts"), F.max("ts_ms").alias("max_ts"))
    path = f"{work}/scan"
    grouped.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _series_from_counts(cells: DataFrame, release: M.Release, interval_ms: int, anchor: str) -> DataFrame:
    scored = M.score(cells, release, keep_margin=False) if "mask" in cells.columns else cells
    return E.cumulative_auprc_cells(scored, interval_ms, anchor)


def run_batch(
    spark: SparkSession,
    lines: DataFrame,
    metrics_path: str,
    registry_path: str | None = None,
    quarantine_path: str | None = None,
    on_error: str = "fail",
    release: M.Release | None = None,
    interval_ms: int = MINUTE_MS,
    anchor: str = "one",
    work_dir: str | None = None,
) -> BatchResult:
    """Run the batch layer over ``lines`` (``value`` plus any key columns).

    * ``on_error="fail"``: any invalid line fails the job before anything is written.
      ``"drop"``: invalid lines are written to ``quarantine_path`` and skipped.
    * Without ``release`` a model is fitted on all valid rows (in-sample
      evaluation, as the monitoring series has always been computed) and, when
      ``registry_path`` is given, appended to the registry as the next version.
    * The metrics table at ``metrics_path`` is replaced by the new series.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    ship_code(spark)
    work = work_dir or scratch_path(spark, "batch")
    scan = _scan_once(spark, lines, work, interval_ms, release)
    invalid = scan.where(~F.col("valid"))
    if on_error == "fail":
        if invalid.limit(1).count():
            raise P.InvalidLinesError("input holds lines that are not valid timestamped observations")
    elif quarantine_path is not None:
        # one row per bad input line, exact repeats included
        copies = F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))
        keys = [c for c in lines.columns if c != "value"]
        invalid.select(*keys, "value", "reason", copies.alias("_copy")).drop("_copy").write.mode("overwrite").parquet(quarantine_path)
    cells = scan.where(F.col("valid")).select(
        "fc", "mask" if release is None else "score", "label", F.when(F.col("label") == 1.0, F.col("n")).otherwise(F.lit(0)).alias("pos"), "n", "min_ts", "max_ts"
    )
    fit = None
    if release is None:
        counts = cells.groupBy("mask", "label").agg(F.sum("n").cast("double").alias("weight"))
        fit = M.train_classifier(counts)
        version = 1
        trained_at = fit.trained_at_ms
        if registry_path is not None:
            existing = read_if_written(spark, registry_path)
            if existing is not None:
                top = existing.agg(F.max("model_version").alias("v"), F.max("trained_at_ms").alias("t")).collect()[0]
                version = int(top["v"] or 0) + 1
                trained_at = max(trained_at, int(top["t"] or 0) + 1)
        release = M.fit_to_release(fit, version, trained_at)
        if registry_path is not None:
            M.publish_release(spark, registry_path, release)
    series = E.stamp_metrics(_series_from_counts(cells, release, interval_ms, anchor), release.trained_at_ms)
    T.replace_metrics(series, metrics_path)
    return BatchResult(T.read_metrics(spark, metrics_path), release, fit)


def train_on(spark: SparkSession, obs: DataFrame) -> M.Fit:
    """Fit the click model on observations (``fields``, ``label``) via mask/label counts."""
    ship_code(spark)
    return M.train_classifier(M.mask_label_counts(X.with_mask(obs)))
