"""DataFrame helpers that the operators share: computed columns, hidden helper columns, written intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from clicklens.llm.textbytes import slices
from clicklens.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from the written copy.

    Several later jobs read it without repeating the work before it, and a lost executor costs no more
    than its own tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_values(df: DataFrame, source: str, fields: dict[str, pa.DataType], start: Callable) -> DataFrame:
    """Add columns computed from each value of ``source``; columns of the same names are replaced.

    ``start()`` runs once in each task and returns the function from a value to a tuple of the new values.
    """
    kept = df.drop(*[c for c in df.columns if c in fields and c != source])
    others = [f for f in kept.schema.fields if f.name not in fields]
    schema = StructType(others + [StructField(n, from_arrow_type(t)) for n, t in fields.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in slices(batches, source, 8 << 20):
            values = [function(v.as_py()) for v in batch.column(source)]
            made = [pa.array(column, kind) for column, kind in zip(zip(*values), fields.values())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + made, names=[f.name for f in others] + list(fields)
            )

    return kept.mapInArrow(run, schema)
