"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC so epoch-millisecond conversions never depend
# on the machine, adaptive execution for shuffle sizing and skew, no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clicklens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_code(spark)
    return spark


def ship_code_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no import path to it."""
    import pyspark.cloudpickle as cloudpickle

    import clicklens

    try:
        cloudpickle.register_pickle_by_value(clicklens)
    except ValueError:
        pass


def ship_code(spark: SparkSession) -> None:
    """Let executors run this package's Python without installing it, whatever the driver's working directory."""
    ship_code_by_value()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a fresh folder. On a cluster that is an error, because the
    executors could not share it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="clicklens-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name for one run's tables under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/clicklens-{name}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"


def spread(df):
    """Round-robin a table scan over the cluster's cores when it yields fewer partitions.

    ``df`` must be a plain scan: counting the partitions of a shuffle would run it. Large inputs already arrive in many splits and pass through untouched; a
    small or unsplittable file (one Parquet row group) would otherwise run the
    CPU-heavy hashing on a single core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used for small intermediate aggregates that several actions read (bounds,
    quantiles, the fit's passes), so the expensive hashing upstream runs once.
    A reliable checkpoint also cuts the lineage: a lost executor re-reads the
    written copy instead of recomputing from the raw log.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
