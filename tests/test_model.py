"""Scoring, decisions and the logistic fit."""

import math

import pytest
from pyspark.sql import functions as F

from clicklens.operators import model as M


def test_closed_form_fit(spark):
    # one slot: x = 0 has labels 1,0,0,0 and x = 1 has labels 1,1,1,0
    rows = [(0, 1.0), (0, 0.0), (0, 0.0), (0, 0.0), (1, 1.0), (1, 1.0), (1, 1.0), (1, 0.0)]
    df = spark.createDataFrame(rows, "mask bigint, label double")
    fit = M.train_classifier(M.mask_label_counts(df), num_bits=1)
    assert fit.intercept == pytest.approx(-math.log(3), abs=1e-3)
    assert fit.weights[0] == pytest.approx(2 * math.log(3), abs=1e-3)
    assert (fit.n_rows, fit.n_pos) == (8, 4)
    release = M.fit_to_release(fit, 1)
    scored = M.score(df, release).select("mask", "score").distinct().orderBy("mask").collect()
    assert [r.score for r in scored] == pytest.approx([0.25, 0.75], abs=1e-3)
    assert [r.prediction for r in M.classify(M.score(df, release), 0.5).select("mask", "prediction").distinct().orderBy("mask").collect()] == [0.0, 1.0]


def test_empty_training_set_is_an_error(spark):
    df = spark.createDataFrame([], "mask bigint, label double")
    with pytest.raises(M.EmptyTrainingSetError):
        M.train_classifier(M.mask_label_counts(df))


def test_margin_and_threshold(spark):
    release = M.Release(1, 0, -1.5, tuple(((7 * j % 25) - 12) / 16 for j in range(24)))
    df = spark.createDataFrame([(0,), (1,), (0b101,)], "mask bigint")
    out = M.score(df, release).orderBy("mask").collect()
    w = release.weights
    assert [r.margin for r in out] == [-1.5, -1.5 + w[0], -1.5 + w[0] + w[2]]
    assert out[0].score == pytest.approx(1 / (1 + math.exp(1.5)))
    exact = M.classify(spark.createDataFrame([(0.5,), (0.50001,)], "score double"), 0.5).collect()
    assert [r.prediction for r in exact] == [0.0, 1.0]


def test_unknown_model_version(spark):
    releases = M.releases_frame(spark, [M.Release(1, 5, 0.0, (0.0,) * 24)])
    with pytest.raises(M.UnknownModelError):
        M.get_release(releases, 99)
    assert M.newest_release(releases).model_version == 1


def test_release_as_of_many_releases(spark):
    """A thousand releases, of which some share their time, looked up before, between, at and after them."""
    one = [M.Release(7, 500, 0.5, tuple([0.25] * 24))]
    many = [M.Release(v, 1000 + 10 * (v // 2), v / 16, tuple([v / 16] * 24)) for v in range(1000)]
    times = [None, -5, 499, 500, 999, 1000, 1004, 1010, 1019, 3456, 5990, 5999, 10**15]
    rows = spark.createDataFrame([(t, 0b101) for t in times], "at bigint, mask bigint")
    lengths = []
    for releases in ([], one, many):
        registry = M.releases_frame(spark, releases)
        known = M.with_release_as_of(rows, registry, F.col("at"))
        scored = M.score_by_named_release(known, releases, how="left")
        lengths.append(len(scored._jdf.queryExecution().optimizedPlan().toString()))
        for r in scored.collect():
            best = max(((x.trained_at_ms, x.model_version, x) for x in releases if r.at is not None and x.trained_at_ms <= r.at), default=None, key=lambda x: x[:2])
            assert r.model_version == (best and best[1])
            assert r.margin == (best and best[2].intercept + 2 * best[2].weights[0])
    assert lengths[2] < 1.1 * lengths[1]
