"""A metrics table that is replaced in one step while it is being read.

Every refresh is written to a folder of its own, beside the one that is served. Once it is whole, an empty file named
after it is created, and from that instant readers find the new folder. They see the old or the new series, never a part;
if writing fails, no such file appears and the old series stays. Folders of earlier series are left for queries
that still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import metrics_table as T


class ServedSeries:
    """The series served from the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _files(self, name: str):
        where = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return where, where.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _switches(self) -> list[str]:
        where, files = self._files("switches")
        return sorted(f.getPath().getName() for f in files.listStatus(where)) if files.exists(where) else []

    def publish(self, metrics: DataFrame) -> None:
        """Load ``metrics`` (one row per timestamp) beside the served series, then switch readers to it."""
        folder = f"series-{uuid.uuid4().hex[:12]}"
        T.replace_metrics(metrics, f"{self.path}/{folder}")
        before = self._switches()
        number = int(before[-1].split(".")[0]) + 1 if before else 0
        where, files = self._files(f"switches/{number:012d}.{folder}")
        files.create(where, False).close()

    def read(self) -> DataFrame | None:
        """The series served now, None before the first. The result stays with it, whatever is published later."""
        switches = self._switches()
        return T.read_metrics(self.spark, f"{self.path}/{switches[-1].split('.')[1]}") if switches else None
