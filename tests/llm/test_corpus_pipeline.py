"""The whole corpus pipeline, stage by stage."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_right_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    source = docs = spark.read.parquet(f"{base}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, base).cache()
        left[name] = docs.select("doc_id").distinct().count()
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        if name != "token ids":
            assert docs.columns == source.columns and docs.dtypes == source.dtypes
    labels = spark.read.parquet(f"{base}/labels.parquet")
    clean = labels.where("quality = 1 and toxic = 0").count()
    assert left["quality classifier"] < source.count() and left["near duplicates"] < left["quality classifier"]
    assert left["near duplicates"] == left["repeated passages"] == left["language mixture"] == left["token ids"] > 0.5 * clean
    assert docs.where("n_tokens * 4 != octet_length(ids)").count() == 0


def test_odd_and_empty_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert corpus_pipeline.run(spark, odd).agg(F.count("*")).first()[0] > 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{odd}/documents.parquet").limit(0), odd).count() == 0, name
