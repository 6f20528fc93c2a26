"""Prepare a corpus for training: filter, deduplicate, cut repeated passages, mix and encode.

Each stage is a function of the session, the documents that the stage before it kept, and the folder of all
tables. Its result is written and read again, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.bpe import encoded_documents
from clicklens.llm.frames import written
from clicklens.llm.mixture import mixed_documents
from clicklens.llm.neardup import one_of_each_class
from clicklens.llm.passages import drop_passages
from clicklens.llm.quality import drop_rejected
from clicklens.sources.tables import read_table

STAGES = [
    ("quality classifier", drop_rejected),
    ("near duplicates", one_of_each_class),
    ("repeated passages", drop_passages),
    ("language mixture", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``: the documents left, with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
