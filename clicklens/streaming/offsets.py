"""Which records of a queue were already taken in, kept as intervals of offsets.

Offsets of one queue partition are handed out in order, so all that was ever read shrinks to a few intervals
(``topic``, ``partition``, ``first``, ``last``), whatever the number of records. A batch asks these intervals for
redelivered records; it does not open what earlier batches stored. Gaps stay gaps: an offset that was
passed over is new when it does arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.sources.tables import read_if_written

QUEUE = ["topic", "partition"]
#: Offsets are looked up and joined into intervals in blocks of this many, so one busy queue partition is many keys.
BLOCK = 1 << 20
SCHEMA = "topic string, partition int, first bigint, last bigint"


def joined(intervals: DataFrame, *by: str) -> DataFrame:
    """Join intervals that touch or overlap, within each group of ``by``."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    return (
        intervals.withColumn("new", new)
        .withColumn("island", F.sum("new").over(order))
        .groupBy(*by, "island")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("island")
    )


def intervals_of(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as intervals. Records are joined block by block, then the blocks' intervals."""
    single = records.select(*QUEUE, F.col("offset").alias("first"), F.col("offset").alias("last")).distinct()
    in_blocks = joined(single.withColumn("block", F.floor(F.col("first") / BLOCK)), *QUEUE, "block")
    return joined(in_blocks.drop("block"), *QUEUE)


def unseen(records: DataFrame, intervals: DataFrame) -> DataFrame:
    """The ``records`` whose offset lies in none of the ``intervals``."""
    block = lambda c: F.floor(F.col(c) / BLOCK)
    spans = records.groupBy(*QUEUE).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    near = intervals.join(spans, QUEUE).where((F.col("last") >= F.col("low")) & (F.col("first") <= F.col("high")))
    near = near.select(*QUEUE, F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))
    near = near.withColumn("block", F.explode(F.sequence(block("first"), block("last")))).alias("seen")
    taken = (F.col("new.offset") >= F.col("seen.first")) & (F.col("new.offset") <= F.col("seen.last"))
    same = [F.col(f"new.{c}") == F.col(f"seen.{c}") for c in (*QUEUE, "block")]
    found = records.withColumn("block", block("offset")).alias("new").join(near, [*same, taken], "left_anti")
    return found.drop("block")


class OffsetIndex:
    """The intervals after every batch, each in a folder of its own that a replay of the batch writes again."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The intervals as they stood before ``batch_id``; None if no earlier batch wrote any."""
        last = read_if_written(spark, f"{self.path}/batch={batch_id - 1}")
        if last is not None:
            return last
        stored = read_if_written(spark, self.path)
        newest = None if stored is None else stored.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        return None if newest is None else stored.where(F.col("batch") == newest).drop("batch")

    def add(self, records: DataFrame, before: DataFrame | None, batch_id: int) -> None:
        """Store the intervals after a batch that took in ``records``."""
        found = intervals_of(records)
        if before is not None:
            found = joined(found.unionByName(before), *QUEUE)
        found.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
