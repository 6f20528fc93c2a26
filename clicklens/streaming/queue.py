"""Impression queue: decoding, exactly-once archiving and quarantine.

The queue's records have the Kafka source schema (``topic, partition, offset,
key, value, timestamp, timestampType``), so ``read_click_stream`` reads Kafka
in production and any file source of that schema in tests or replays.

Ingestion runs in ``foreachBatch``:

1. decode each record (UTF-8 check, then the log-line rules), tag failures
   with a reason;
2. keep one copy of each ``(topic, partition, offset)`` in the batch;
3. drop records that earlier batches took in, by their offsets: these are kept
   as a few intervals per queue partition (``offsets``), so no stored record is read;
4. write valid rows to the archive partitioned by event ``day`` and ``batch``
   and quarantined ones by ``batch``, with dynamic partition overwrite: a batch
   replayed after a failure rewrites exactly its own folders;
5. write the intervals as they stand after the batch.

With the checkpointed source offsets this gives exactly-once archive content
across stops, restarts and redeliveries, without a state store that would grow
with every record ever seen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions import lines as L
from clicklens.sources.tables import read_if_written, read_parts
from clicklens.streaming.offsets import OffsetIndex, intervals_of, unseen

QUEUE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_KEY = ("topic", "partition", "offset")
DAY_MS = 86_400_000
REASON_BAD_UTF8 = "bad_utf8"


def stream_path(path: str) -> str:
    """A file-source path for ``path``: a single file becomes a one-file glob (the source wants a folder or glob)."""
    import os

    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_click_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Stream of queue records: Kafka (``fmt="kafka"``, ``options`` as for the Kafka source) or files of the same schema."""
    reader = spark.readStream
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt == "kafka":
        return reader.format("kafka").load()
    return reader.schema(QUEUE_SCHEMA).format(fmt).load(stream_path(path))


def broker_ms(ts: Column) -> Column:
    """Broker append time in epoch milliseconds, truncated."""
    return F.unix_millis(ts)


def decode_records(records: DataFrame) -> DataFrame:
    """Typed view of queue records.

    Output: ``topic, partition, offset, broker_ms, ts_ms, label, fields, day,
    reason``; ``reason`` is null for a valid record, otherwise the first of
    ``bad_utf8`` and the log-line reasons.
    """
    text = F.col("value").cast("string")
    utf8 = F.is_valid_utf8(text)
    valid = utf8 & L.is_valid_timestamped(text)
    strict = L.timestamped_line(text)
    reason = F.when(~utf8 | F.col("value").isNull(), F.lit(REASON_BAD_UTF8)).when(~valid, strict["reason"])
    parts = L.split_fields(text)
    typed = records.select(
        *RECORD_KEY,
        broker_ms(F.col("timestamp")).alias("broker_ms"),
        reason.alias("reason"),
        F.when(valid, parts).alias("_parts"),
    )
    return typed.select(
        *RECORD_KEY,
        "broker_ms",
        F.get(F.col("_parts"), 0).cast("bigint").alias("ts_ms"),
        F.btrim(F.get(F.col("_parts"), 1), F.lit(" ")).cast("double").alias("label"),
        F.slice(F.col("_parts"), 3, F.greatest(F.size("_parts") - 2, F.lit(0))).alias("fields"),
        F.floor(F.get(F.col("_parts"), 0).cast("bigint") / F.lit(DAY_MS)).cast("bigint").alias("day"),
        "reason",
    )


def distinct_records(decoded: DataFrame) -> DataFrame:
    """One copy per ``(topic, partition, offset)``; redeliveries are identical, so any copy will do."""
    return decoded.dropDuplicates(list(RECORD_KEY))


def _write_batch(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def stored_offsets(spark: SparkSession, *paths: str, before: int) -> DataFrame | None:
    """The offsets in tables that earlier batches wrote without an index, as intervals; None if there are none."""
    tables = [t.where(F.col("batch") < before).select(*RECORD_KEY) for t in (read_if_written(spark, p) for p in paths) if t is not None]
    return intervals_of(reduce(DataFrame.unionByName, tables)) if tables else None


class QueueIngest:
    """``foreachBatch`` handler that archives valid records once and quarantines the rest once.

    What was taken in is indexed beside the archive, in ``<archive_path>-offsets``.
    """

    def __init__(self, archive_path: str, quarantine_path: str):
        self.archive_path = archive_path
        self.quarantine_path = quarantine_path
        self.index = OffsetIndex(archive_path.rstrip("/") + "-offsets")

    def ingest(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new records; return its new valid rows (as written)."""
        spark = batch_df.sparkSession
        decoded = distinct_records(decode_records(batch_df)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        decoded = decoded.persist()
        try:
            before = self.index.before(spark, batch_id)
            if before is None:
                before = stored_offsets(spark, self.archive_path, self.quarantine_path, before=batch_id)
            new = decoded if before is None else unseen(decoded, before)
            valid = new.where(F.col("reason").isNull()).drop("reason")
            bad = new.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "broker_ms", "reason", "batch")
            _write_batch(valid, self.archive_path, ["day", "batch"])
            _write_batch(bad, self.quarantine_path, ["batch"])
            self.index.add(decoded, before, batch_id)
        finally:
            decoded.unpersist()
        return read_parts(spark, self.archive_path, f"day=*/batch={batch_id}", valid.schema)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ingest(batch_df, batch_id)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop (restartable from ``checkpoint``)."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def archive_stream(stream: DataFrame, archive_path: str, quarantine_path: str, checkpoint: str, continuous: bool = False):
    """Start (or, by default, run to the end) the ingest of a queue stream into archive and quarantine."""
    handler = QueueIngest(archive_path, quarantine_path)
    if continuous:
        return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).start()
    run_to_end(stream, handler, checkpoint)
    return None
