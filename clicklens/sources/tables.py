"""Reading the stored tables and raw text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.session import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path is absent or holds no data; a table that can't be read raises.

    With its ``schema`` given, no file is opened before the query runs.
    """
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where) or all(f.getPath().getName().startswith(("_", ".")) for f in files.listStatus(where)):
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def read_parts(spark: SparkSession, base: str, parts: str, schema: StructType) -> DataFrame:
    """The partitions of the Parquet table at ``base`` whose folders match ``parts``; empty if none do. No other folder is listed for files."""
    where = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{parts}")
    if not where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(f"{base.rstrip('/')}/{parts}")


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Scan line-delimited text files into ``file_name, line_no, value``; only a line feed ends a line.

    Without ``numbered`` there is no ``line_no``, and the text is read in one pass without a shuffle.

    Works on any Hadoop URI or glob.  Each split of a file is read in order, so
    a line's number is the count of lines in earlier splits of the same file
    plus its position in its own split.  The per-split counts are one small
    aggregate (one row per split); no file is ever gathered into one task.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        "value",
    )
    if not numbered:
        return raw.select("file_name", "value")
    # Position inside the split: ids are consecutive within one Spark partition
    # and a split never spans partitions, so the split's smallest id is its first line.
    per_split = raw.groupBy("file_name", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n_lines")
    )
    offsets = per_split.withColumn(
        "lines_before",
        F.coalesce(
            F.sum("n_lines").over(
                Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("file_name", "block_start", "first_id", "lines_before")
    return raw.join(offsets, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_id")).alias("line_no"),
        "value",
    )


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write ``value`` as plain text lines (one file per partition) under ``path``."""
    lines.select("value").write.mode("overwrite").text(path)
