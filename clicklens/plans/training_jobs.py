"""Jobs that fit the click model, publish it, and run the batch evaluation layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import evaluation as E
from clicklens.operators import model as M
from clicklens.plans import archive_jobs as A
from clicklens.plans.batch import run_batch, train_on
from clicklens.session import scratch_path
from clicklens.sources.tables import read_text_lines, write_text_lines


def _fit_row(spark: SparkSession, fit: M.Fit) -> DataFrame:
    return spark.createDataFrame(
        [(fit.intercept, list(fit.weights), fit.n_rows, fit.n_pos)],
        "intercept double, weights array<double>, n_rows bigint, n_pos bigint",
    )


def train_click_model(spark: SparkSession, base: str) -> DataFrame:
    """Unregularised logistic fit on every valid archived row: ``intercept, weights, n_rows, n_pos``."""
    return _fit_row(spark, train_on(spark, A.observations(spark, base)))


def out_of_time_auprc(spark: SparkSession, base: str, split_ms: int = 1772445000000) -> DataFrame:
    """Train on rows before ``split_ms``, report in-sample and held-out auPRC."""
    counts = A.masked_observations(spark, base).groupBy(
        "mask", "label", (F.col("ts_ms") >= F.lit(split_ms)).alias("is_test")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    path = scratch_path(spark, "split-counts")
    counts.write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path)
    fit = M.train_classifier(counts.where(~F.col("is_test")).select("mask", "label", "weight"))
    release = M.fit_to_release(fit, 0)
    scored = M.score(counts, release)
    points = scored.groupBy("is_test", "score").agg(
        F.sum(F.when(F.col("label") == 1.0, F.col("weight")).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("label") == 1.0, 0).otherwise(F.col("weight"))).cast("bigint").alias("neg"),
    )
    rc = E.running_counts(points, ("is_test",), "score")
    term = E._area_terms(F.col("pos"), F.col("tp"), F.col("fp"), F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg"), "one")
    areas = rc.groupBy("is_test").agg(E._area(F.sum(term), F.max("P")).alias("auPRC"))
    sizes = counts.groupBy("is_test").agg(
        F.sum("weight").cast("bigint").alias("n"), F.sum(F.col("weight") * F.col("label")).cast("bigint").alias("n_pos")
    )
    both = sizes.join(areas, "is_test", "left")
    train = both.where(~F.col("is_test"))
    test = both.where(F.col("is_test"))
    return spark.range(1).select(
        F.coalesce(train.select("n").scalar(), F.lit(0).cast("bigint")).alias("n_train"),
        F.coalesce(test.select("n").scalar(), F.lit(0).cast("bigint")).alias("n_test"),
        F.coalesce(test.select("n_pos").scalar(), F.lit(0).cast("bigint")).alias("n_test_pos"),
        F.coalesce(train.select("auPRC").scalar(), F.lit(0.0)).alias("auPRC_train"),
        F.coalesce(test.select("auPRC").scalar(), F.lit(0.0)).alias("auPRC_test"),
    )


def publish_next(spark: SparkSession, releases: DataFrame, observations: DataFrame, registry: str) -> M.Release:
    """Fit on ``observations`` and publish the next version in ``registry``, a new copy of ``releases``."""
    releases.select(*M.RELEASE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(registry)
    fit = train_on(spark, observations)
    existing = spark.read.parquet(registry)
    top = existing.agg(F.max("model_version").alias("v"), F.max("trained_at_ms").alias("t")).collect()[0]
    release = M.fit_to_release(fit, int(top["v"] or 0) + 1, max(fit.trained_at_ms, int(top["t"] or 0) + 1))
    M.publish_release(spark, registry, release)
    return release


def train_and_publish_model(spark: SparkSession, base: str) -> DataFrame:
    """Fit on the archive and append the next version to a copy of the registry; return the new release."""
    registry = scratch_path(spark, "registry")
    release = publish_next(spark, A.releases(spark, base), A.observations(spark, base), registry)
    return spark.read.parquet(registry).where(F.col("model_version") == F.lit(release.model_version))


def batch_metrics_refresh(spark: SparkSession, base: str, on_error: str = "drop") -> DataFrame:
    """The whole batch layer: fit on the archive, per-minute in-sample auPRC, publish, refresh the table."""
    work = scratch_path(spark, "batch-refresh")
    result = run_batch(
        spark,
        A.log_lines(spark, base),
        metrics_path=f"{work}/metrics",
        registry_path=f"{work}/registry",
        quarantine_path=f"{work}/quarantine",
        on_error=on_error,
        work_dir=f"{work}/work",
    )
    return result.metrics.select("timestamp", "auPRC", "classifierLastRetrained")


def _refresh_published(spark: SparkSession, base: str, lines: DataFrame, work: str, model_version: int, on_error: str) -> DataFrame:
    result = run_batch(
        spark,
        lines,
        metrics_path=f"{work}/metrics",
        quarantine_path=f"{work}/quarantine",
        on_error=on_error,
        release=M.get_release(A.releases(spark, base), model_version),
        work_dir=f"{work}/work",
    )
    return result.metrics.select("timestamp", "auPRC", "classifierLastRetrained")


def batch_metrics_refresh_published_model(spark: SparkSession, base: str, model_version: int = A.DEFAULT_MODEL) -> DataFrame:
    """The batch evaluation with an already published model, written to a fresh metrics table."""
    return _refresh_published(spark, base, A.log_lines(spark, base), scratch_path(spark, "batch-published"), model_version, "drop")


def batch_metrics_refresh_text_files(
    spark: SparkSession, base: str, model_version: int = A.DEFAULT_MODEL, on_error: str = "drop"
) -> DataFrame:
    """The same evaluation from text files: the log is written out as lines, and the job reads only those.

    With ``on_error="fail"`` a malformed line ends the job before it touches the metrics table.
    """
    work = scratch_path(spark, "batch-text")
    write_text_lines(A.log_lines(spark, base), f"{work}/log")
    return _refresh_published(spark, base, read_text_lines(spark, f"{work}/log", numbered=False), work, model_version, on_error)
