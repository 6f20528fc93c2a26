"""The text classifier's held-out accuracy, site rates, and how well mixtures meet their targets."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import mixture, passages, quality
from clicklens.llm.classifier import classify, fit


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_held_out_accuracy(spark, base):
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = quality.good_model(docs, labels.where(~held_out))
    judged = quality.judge(docs, model, 1, "text", "source", "lang").join(labels.where(held_out), "doc_id")
    kept = {(r.quality, r.toxic): r.kept for r in judged.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1, 0] > 0.98 and kept[0, 0] < 0.1 and kept[1, 1] < 0.4


def test_sparse_sites_shrink(spark):
    rows = [("big", "a", 0.1)] * 400 + [("small", "b", 0.1)] + [(f"other{i % 9}", "c", 0.9) for i in range(900)]
    scored = spark.createDataFrame(rows, "host string, path string, p_text double")
    sums, numbers = quality.site_sums(scored)
    by = {r.host: r.rate for r in scored.join(sums, ["host", "path"]).select("host", quality.site_rates(numbers)[1].alias("rate")).collect()}
    assert 0.6 < numbers["whole"] < 0.7 and by["big"] < 0.12 < by["small"] < by["other1"]
    assert by["small"] == pytest.approx(numbers["whole"])


def test_rates_by_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(f"h{h}", f"p{p}", float(rng.beta(1 + h, 3))) for h in range(5) for p in range(3) for _ in range(1 + 4 * h * p)]
    scored = spark.createDataFrame(rows, "host string, path string, p_text double")
    sums, numbers = quality.site_sums(scored)
    for r in scored.join(sums, ["host", "path"]).withColumn("rate", quality.site_rates(numbers)[1]).collect():
        host, path = ([p for h, q, p in rows if h == r.host and q in paths] for paths in (("p0", "p1", "p2"), (r.path,)))
        of_host = (sum(host) - r.p_text + numbers["host"] * numbers["whole"]) / (len(host) - 1 + numbers["host"])
        assert r.rate == pytest.approx((sum(path) - r.p_text + numbers["path"] * of_host) / (len(path) - 1 + numbers["path"]))


def test_clashing_columns_survive_the_stages(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    clash = ["kept", "rate", "copies", "_p", "_spans", "spans", "row", "host", "p", "words", "p_text"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").drop("n_chars").withColumns({c: F.lit(c) for c in clash})
    for stage in (quality.drop_rejected, passages.drop_passages, mixture.mixed_documents):
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, odd)
            assert out.columns == docs.columns
            assert [tuple(r) for r in out.select(*clash).distinct().collect()] in ([tuple(clash)], [])


def test_mixture_meets_targets(spark, base):
    out = mixture.document_rates(spark, base).cache()
    classes = ["de", "en", "es", "fr"]
    sums = out.agg(*[F.sum(F.col("n_tokens") * F.col("posteriors")[k] * F.col("rate")) for k in range(4)]).first()
    made = out.agg(*[F.sum(F.col("n_tokens") * F.col("posteriors")[k] * F.col("copies")) for k in range(4)]).first()
    for k, c in enumerate(classes):
        assert abs(sums[k] / sum(sums) - mixture.TARGETS[c]) < 0.003
        assert abs(made[k] / sum(made) - mixture.TARGETS[c]) < 0.03
    assert out.where("copies < 1").count() == 0
    docs = spark.read.parquet(f"{base}/documents.parquet")
    mixed = mixture.mixed_documents(spark, docs, base)
    assert mixed.columns == docs.columns and mixed.count() == out.agg(F.sum("copies")).first()[0]


def test_rare_domain_meets_its_target(spark):
    rows = [(1000, [0.9999, 0.0001, 0.0])] * 1999 + [(1000, [0.01, 0.99, 0.0])]
    tokens = spark.createDataFrame(rows, "n_tokens long, posteriors array<double>")
    with pytest.warns(UserWarning, match="want of documents: fr"):
        rate = mixture.fit_rates(tokens, ["en", "es", "fr"], {"en": 0.8, "es": 0.15, "fr": 0.05})
    en, es = tokens.agg(*[F.sum(F.col("n_tokens") * F.col("posteriors")[k] * rate) for k in range(2)]).first()
    assert abs(es / (en + es) - 0.15 / 0.95) < 0.01


def test_rates_stay_nonnegative(spark):
    rows = spark.createDataFrame([(10, [0.9, 0.1]), (10, [0.2, 0.8]), (0, [0.5, 0.5])], "n_tokens long, posteriors array<double>")
    rate = mixture.fit_rates(rows, ["a", "b"], {"a": 1.0, "b": 0.0}, total=9.0)
    assert all(r[0] >= 0 for r in rows.select(rate).collect())


def test_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert quality.judged_documents(spark, odd).count() == docs.count()
    assert mixture.document_rates(spark, odd).count() == docs.count()
    clash = docs.withColumns({"kept": F.lit("x"), "rate": F.lit("y"), "_n": F.lit(1), "host": F.lit(2), "path": F.lit(3)})
    none = fit(docs.limit(0), "text", "lang")
    assert quality.judge(clash, none, 1, "text", "source", "lang").count() == docs.count()
    assert mixture.mix(clash.limit(0), none, {"en": 1.0}).count() == 0
    assert classify(docs, none, "text", "p", "n").where("p[0] = 1").count() == docs.count()
