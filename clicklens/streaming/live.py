"""The speed layer: live per-minute auPRC and scoring with model reload.

State for the live series is *counts*, not areas (areas do not add). Every
micro-batch writes the counts of its new records per (first cutoff, slot mask)
to ``state/batch=<id>`` (overwritten on replay). All counts scored by the current
model are stored too, with everything before the last hour merged into one row
per score, so a batch reads those and the few batches after them, not the whole
history. It recomputes the cutoffs it can have changed: from the earlier of its
first affected minute and the first cutoff not yet published.

A new model changes every value. Then, for records older than the merged part,
and every few batches to keep those to be read few, all counts are scored again;
because state holds masks, that never touches raw records, and no value ever
mixes scores of two models. Late records are never dropped: they revise every
later cutoff, so there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.lines import first_minute_after
from clicklens.operators import evaluation as E
from clicklens.operators import features as X
from clicklens.operators import metrics_table as T
from clicklens.operators import model as M
from clicklens.session import materialize
from clicklens.sources.tables import read_if_written
from clicklens.streaming.queue import QueueIngest

MINUTE_MS = 60_000


def _totals() -> list[Column]:
    """How counts of the same key add up."""
    return [F.sum("pos").alias("pos"), F.sum("n").alias("n"), F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts")]


def _replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` by the values of ``columns``, in place of what a replayed batch wrote there before."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def registry_reader(path: str):
    """Loader of the model registry table at ``path`` (read afresh on every call)."""

    def load(spark: SparkSession) -> DataFrame:
        return spark.read.schema(M.RELEASE_SCHEMA).parquet(path)

    return load


class LiveAuprc:
    """``foreachBatch`` handler keeping the live metrics table current under the newest model."""

    def __init__(
        self, archive_path, quarantine_path, state_path, live_path, staging_root, load_registry, interval_ms=MINUTE_MS, compact_every=20, recent_ms=60 * MINUTE_MS
    ):
        """``recent_ms``, a multiple of ``interval_ms``, is how late a record may be without all counts being read again."""
        self.ingest = QueueIngest(archive_path, quarantine_path)
        self.state_path = state_path
        self.snapshot_path = state_path.rstrip("/") + "-snapshots"
        self.scored_path = state_path.rstrip("/") + "-scored"
        self.live_path = live_path
        self.staging_root = staging_root
        self.load_registry = load_registry
        self.interval_ms = interval_ms
        self.compact_every = compact_every
        self.recent_ms = recent_ms

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All counts up to ``batch_id``: the newest snapshot at or before it plus the batches after it."""
        snaps = read_if_written(spark, self.snapshot_path)
        upto = -1
        parts = []
        if snaps is not None:
            top = snaps.where(F.col("upto") <= F.lit(batch_id)).agg(F.max("upto")).collect()[0][0]
            if top is not None:
                upto = int(top)
                parts.append(snaps.where(F.col("upto") == F.lit(upto)).drop("upto"))
        stored = read_if_written(spark, self.state_path)
        if stored is not None:
            parts.append(stored.where((F.col("batch") > F.lit(upto)) & (F.col("batch") <= F.lit(batch_id))).drop("batch"))
        if not parts:
            return spark.createDataFrame([], "fc bigint, mask bigint, pos bigint, n bigint, min_ts bigint, max_ts bigint")
        state = parts[0]
        for extra in parts[1:]:
            state = state.unionByName(extra)
        return state.groupBy("fc", "mask").agg(*_totals())

    def _score_all(self, spark: SparkSession, release: M.Release, batch_id: int, compact: bool = False) -> DataFrame:
        """All counts up to ``batch_id`` under ``release``, stored for later batches; ``compact`` also stores them by mask."""
        state = materialize(self._state(spark, batch_id))
        upto = F.lit(batch_id).cast("bigint")
        if compact:
            _replace_partitions(state.withColumn("upto", upto), self.snapshot_path, "upto")
        scored = M.score(state, release, keep_margin=False)
        newest = state.agg(F.max("fc")).first()[0]
        if newest is not None:
            settled = F.lit(newest - self.recent_ms).cast("bigint")
            merged = scored.groupBy(F.greatest("fc", settled).alias("fc"), "score").agg(*_totals())
            stamps = {"trained_at_ms": F.lit(release.trained_at_ms).cast("bigint"), "settled": settled, "upto": upto}
            _replace_partitions(merged.withColumns(stamps), self.scored_path, *stamps)
        return scored

    def _recent_counts(self, spark: SparkSession, release: M.Release, since: int, batch_id: int) -> DataFrame | None:
        """Counts that give every cutoff from ``since`` on: the newest stored scores and the batches after them."""
        stored = read_if_written(spark, self.scored_path)
        if stored is None:
            return None
        usable = stored.where((F.col("trained_at_ms") == release.trained_at_ms) & (F.col("settled") <= since) & (F.col("upto") < batch_id))
        newest = usable.agg(F.max("upto")).first()[0]
        if newest is None:
            return None
        later = spark.read.parquet(self.state_path).where((F.col("batch") > newest) & (F.col("batch") <= batch_id))
        columns = ["fc", "score", "pos", "n", "min_ts", "max_ts"]
        return usable.where(F.col("upto") == newest).select(columns).unionByName(M.score(later, release, keep_margin=False).select(columns))

    def start_from(self, observations: DataFrame) -> None:
        """Begin with what the batch layer has: its counts are the first snapshot, its series the first live table."""
        spark = observations.sparkSession
        cells = E.time_cells(X.with_mask(observations), self.interval_ms, (), ("mask",)).withColumn("upto", F.lit(-1).cast("bigint"))
        _replace_partitions(cells, self.snapshot_path, "upto")
        release = M.newest_release(self.load_registry(spark))
        series = E.cumulative_auprc_cells(self._score_all(spark, release, -1), self.interval_ms, "one")
        T.replace_metrics(E.stamp_metrics(series, release.trained_at_ms), self.live_path)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_rows = self.ingest.ingest(batch_df, batch_id)
        cells = E.time_cells(X.with_mask(new_rows), self.interval_ms, (), ("mask",)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        _replace_partitions(cells, self.state_path, "batch")
        # The grid starts at the earliest time's own minute, where a record exactly on it does not count yet.
        first_new = cells.agg(F.min(E.ceil_to_interval(F.col("min_ts"), self.interval_ms))).collect()[0][0]
        release = M.newest_release(self.load_registry(spark))
        live = read_if_written(spark, self.live_path)
        compact = bool(self.compact_every) and batch_id % self.compact_every == self.compact_every - 1
        since = counts = None
        if live is not None:
            stamp = live.agg(F.max("classifierLastRetrained").alias("m"), F.max("timestamp").alias("t")).collect()[0]
            if stamp["m"] == release.trained_at_ms:
                if first_new is None:
                    if compact:
                        self._score_all(spark, release, batch_id, compact)
                    return  # nothing new and the same model: the table is current
                since = min(int(first_new), int(stamp["t"]) + self.interval_ms)
        if since is not None and not compact:
            counts = self._recent_counts(spark, release, since, batch_id)
        if counts is None:
            counts = self._score_all(spark, release, batch_id, compact)
        series = E.cumulative_auprc_cells(materialize(counts), self.interval_ms, "one", since=since)
        series = E.stamp_metrics(series, release.trained_at_ms)
        T.upsert_metrics(spark, series, self.live_path, self.staging_root, check_unique=False)


class ScoreWithReload:
    """``foreachBatch`` handler scoring each new record with the newest release already published when it arrived.

    The registry is re-read on every batch, so new releases are picked up
    without a restart; scores are written per batch (overwritten on replay).
    """

    def __init__(self, archive_path, quarantine_path, scores_path, load_registry):
        self.ingest = QueueIngest(archive_path, quarantine_path)
        self.scores_path = scores_path
        self.load_registry = load_registry

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_rows = self.ingest.ingest(batch_df, batch_id)
        registry = self.load_registry(spark)
        known = M.with_release_as_of(X.with_mask(new_rows), registry, F.col("broker_ms"))
        scored = M.score_by_named_release(known, M.list_releases(registry), how="left").select(
            "partition", "offset", "ts_ms", "label", "model_version", "score", "batch"
        )
        scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.scores_path)


class LateRowsLive:
    """``foreachBatch`` handler keeping the table of ``late_rows_by_cutoff`` current while records arrive.

    Every batch stores its counts per minute (overwritten on replay). The table is compared with their sums,
    and the minutes that differ are upserted, those that a late record adds before the first one included.
    """

    def __init__(self, archive_path, quarantine_path, state_path, live_path, staging_root, interval_ms=MINUTE_MS):
        self.ingest = QueueIngest(archive_path, quarantine_path)
        self.state_path = state_path
        self.live_path = live_path
        self.staging_root = staging_root
        self.interval_ms = interval_ms

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        rows = self.ingest.ingest(batch_df, batch_id).withColumn("cutoff", first_minute_after(F.col("ts_ms"), self.interval_ms))
        counts = rows.groupBy("cutoff").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("broker_ms") >= F.col("cutoff")).alias("n_late"),
            F.min("ts_ms").alias("min_ts"),
            F.max("ts_ms").alias("max_ts"),
        )
        stored = counts.withColumn("batch", F.lit(batch_id).cast("bigint"))
        stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.state_path)
        state = read_if_written(spark, self.state_path)
        if state is None:
            return
        totals = state.groupBy("cutoff").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))
        grid = E.grid_from_bounds(E.cell_bounds(state), self.interval_ms)
        zero = F.lit(0).cast("bigint")
        table = grid.join(totals, "cutoff", "left").select(
            "cutoff", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_late", zero).alias("n_late"), T.day_of(F.col("cutoff")).alias("day")
        )
        live = read_if_written(spark, self.live_path)
        changed = table if live is None else table.join(live, ["cutoff", "n_rows", "n_late"], "left_anti").select(*table.columns)
        T.upsert_days(spark, materialize(changed), self.live_path, self.staging_root, key="cutoff")


# --------------------------------------------------------------------------
# Analyses of the queue (batch reads of the same records)
# --------------------------------------------------------------------------


def late_rows_by_cutoff(records: DataFrame, interval_ms: int = MINUTE_MS) -> DataFrame:
    """Per cutoff: records that first count there, and how many arrived after it had closed."""
    tagged = records.withColumn("cutoff", first_minute_after(F.col("ts_ms"), interval_ms))
    counts = tagged.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.when(F.col("broker_ms") >= F.col("cutoff"), 1).otherwise(0)).alias("n_late")
    )
    grid = E.minute_cutoffs(records, interval_ms)
    return grid.join(counts, "cutoff", "left").select(
        "cutoff", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late")
    )
