"""Toxicity scores: pairs of terms, held-out accuracy, and odd tables."""

import os
import random

from pyspark.sql import functions as F

from clicklens.llm import toxicity


def test_pairs_of_terms_decide(spark):
    # Made-up texts: either word alone is harmless, both together are not.
    draw = random.Random(3)
    filler = ["road", "lamp", "river", "stone", "cloud", "paper"]
    rows = []
    for i in range(2400):
        a, b = draw.random() < 0.5, draw.random() < 0.5
        text = draw.sample(filler, 3) + ["zilch"] * a + ["quorn"] * b
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(a and b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 1800"), "doc_id", "text", "toxic")
    scored = toxicity.with_toxicity(docs.where("doc_id >= 1800"), model)
    wrong = scored.where((F.col("toxicity") >= 0.5).cast("int") != F.col("toxic")).count()
    assert wrong < 12
    place, _ = toxicity.places(model.names, *toxicity.terms(toxicity.pa.array(["zilch quorn"])), 1)
    vectors = model.weights[place[1:], 1:]
    assert abs(vectors).max() > 0.1


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = toxicity.toxic_documents(spark, base).join(labels, "doc_id").where("held_out")
    shares = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert shares[1] > 0.85 and shares[0] < 0.01


def test_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    out = toxicity.toxic_documents(spark, odd)
    assert out.count() == docs.count() and out.where("score IS NULL OR held_out IS NULL").count() == 0
    clash = docs.withColumns({"toxicity": F.lit("x"), "_text": F.lit(1), "_key": F.lit(2), "label": F.lit(3)})
    none = toxicity.fit(clash.limit(0), clash.limit(0), "doc_id", "text", "label")
    scored = toxicity.with_toxicity(clash, none)
    assert scored.where("toxicity < 0.001").count() == docs.count() and "label" in scored.columns
    assert toxicity.with_toxicity(clash.limit(0), none).count() == 0
    renamed = toxicity.with_toxicity(docs.select("text"), none, score="text")
    assert renamed.columns == ["text"]
