"""Curves and areas against the documented values and a brute-force per-cutoff loop."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clicklens.functions.curves import growing_areas
from clicklens.operators import evaluation as E

AREA_CASES = [
    ([(0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)], 0.791667, 0.791667),
    ([(0.9, 1), (0.9, 0), (0.5, 1), (0.1, 0)], 0.666667, 0.541667),
    ([(0.5, 1), (0.5, 0), (0.5, 0), (0.5, 0)], 0.625, 0.25),
    ([(0.9, 0), (0.1, 1)], 0.25, 0.25),
    ([(0.9, 0), (0.1, 0)], 0.0, 0.0),
    ([(0.9, 1), (0.1, 1)], 1.0, 1.0),
    ([], 0.0, 0.0),
]
SERIES_ROWS = [(60000, 0.9, 0.0), (130000, 0.9, 1.0), (150000, 0.1, 0.0), (180000, 0.5, 1.0), (360000, 0.95, 1.0)]


def scored(spark, rows):
    return spark.createDataFrame([(float(s), float(lab)) for s, lab in rows], "score double, label double")


def brute_auprc(rows, anchor="one", num_bins=None):
    """Reference implementation straight from the definition."""
    rows = [(s, lab) for s, lab in rows]
    P = sum(1 for _, lab in rows if lab == 1)
    if not rows or P == 0:
        return 0.0
    scores = sorted({s for s, _ in rows}, reverse=True)
    points = []
    tp = fp = 0
    for s in scores:
        tp += sum(1 for x, lab in rows if x == s and lab == 1)
        fp += sum(1 for x, lab in rows if x == s and lab != 1)
        points.append((tp, fp))
    if num_bins is not None:
        g = len(scores) // num_bins
        if g >= 2:
            points = [points[i] for i in range(len(points)) if (i + 1) % g == 0 or i == len(points) - 1]
    area, prev_tp, prev_p = 0.0, 0, None
    for tp, fp in points:
        p = tp / (tp + fp)
        start = 1.0 if anchor == "one" else p
        area += (tp - prev_tp) * (p + (start if prev_p is None else prev_p)) / (2 * P)
        prev_tp, prev_p = tp, p
    return area


@pytest.mark.parametrize("per_band", [2, E.SCORES_PER_BAND])
@pytest.mark.parametrize("rows,one,first", AREA_CASES)
def test_documented_areas(spark, rows, one, first, per_band):
    df = scored(spark, rows)
    assert E.auprc(df, anchor="one", per_band=per_band).collect()[0].auPRC == pytest.approx(one, abs=1e-6)
    assert E.auprc(df, anchor="first", per_band=per_band).collect()[0].auPRC == pytest.approx(first, abs=1e-6)


def test_binned_area(spark):
    df = scored(spark, AREA_CASES[0][0])
    assert E.auprc_binned(df, 2, anchor="one").collect()[0].auPRC == pytest.approx(0.625, abs=1e-6)
    assert E.auprc_binned(df, 2, anchor="first").collect()[0].auPRC == pytest.approx(0.5, abs=1e-6)
    assert E.auprc_binned(df, 3).collect()[0].auPRC == pytest.approx(0.791667, abs=1e-6)


def test_first_anchor_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rng = random.Random(11)
    rows = [(round(rng.random(), 2), float(rng.random() < 0.3)) for _ in range(300)]
    df = scored(spark, rows)
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderPR", numBins=0)
    assert E.auprc(df, anchor="first").collect()[0].auPRC == pytest.approx(ev.evaluate(df), abs=1e-9)


def test_pr_curve(spark):
    out = E.pr_curve(scored(spark, AREA_CASES[0][0])).orderBy("score", ascending=False).collect()
    assert [(r.tp, r.fp) for r in out] == [(1, 0), (1, 1), (2, 1), (2, 2)]
    assert [r.recall for r in out] == [0.5, 0.5, 1.0, 1.0]


@pytest.mark.parametrize("anchor,expected", [("one", [0, 0, 0.75, 0.666667, 0.666667, 0.666667]), ("first", [0, 0, 0.5, 0.541667, 0.541667, 0.541667])])
def test_documented_series(spark, anchor, expected):
    df = spark.createDataFrame(SERIES_ROWS, "ts_ms bigint, score double, label double")
    out = E.cumulative_auprc(df, anchor=anchor).orderBy("timestamp").collect()
    assert [r.timestamp for r in out] == [60000, 120000, 180000, 240000, 300000, 360000]
    assert [r.auPRC for r in out] == pytest.approx(expected, abs=1e-6)


def test_grid_and_snapshot(spark):
    df = spark.createDataFrame(SERIES_ROWS, "ts_ms bigint, score double, label double")
    assert [r.cutoff for r in E.minute_cutoffs(df).collect()] == [60000, 120000, 180000, 240000, 300000, 360000]
    assert E.rows_before(df, 180000).count() == 3
    neg = spark.createDataFrame([(-61000, 0.1, 1.0), (-1, 0.2, 0.0)], "ts_ms bigint, score double, label double")
    assert [r.cutoff for r in E.minute_cutoffs(neg).orderBy("cutoff").collect()] == [-60000, 0]
    empty = df.where("ts_ms < 0")
    assert E.minute_cutoffs(empty).count() == 0
    assert E.cumulative_auprc(empty).count() == 0


def random_rows(seed, n=120):
    rng = random.Random(seed)
    return [
        (rng.choice([rng.randint(-200000, 400000), 60000 * rng.randint(-3, 6)]), rng.choice([0.1, 0.25, 0.5, 0.75, round(rng.random(), 3)]), float(rng.random() < 0.35))
        for _ in range(n)
    ]


@pytest.mark.parametrize("per_band", [2, E.SCORES_PER_BAND])
@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("anchor", ["one", "first"])
def test_series_matches_brute_force(spark, seed, anchor, per_band):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "ts_ms bigint, score double, label double").repartition(5)
    got = {r.timestamp: r.auPRC for r in E.cumulative_auprc(df, anchor=anchor, per_band=per_band).collect()}
    lo = min(t for t, _, _ in rows)
    hi = max(t for t, _, _ in rows)
    ceil = lambda t: t + (-t) % 60000
    cutoffs = list(range(ceil(lo), ceil(hi) + 1, 60000))
    assert sorted(got) == cutoffs
    for c in cutoffs:
        assert got[c] == pytest.approx(brute_auprc([(s, lab) for t, s, lab in rows if t < c], anchor), abs=1e-9)


@pytest.mark.parametrize("per_band", [2, E.SCORES_PER_BAND])
@pytest.mark.parametrize("seed", [4, 5])
def test_binned_series_matches_brute_force(spark, seed, per_band):
    rows = random_rows(seed, 200)
    df = spark.createDataFrame(rows, "ts_ms bigint, score double, label double")
    got = {r.timestamp: r.auPRC for r in E.cumulative_auprc(df, num_bins=7, per_band=per_band).collect()}
    for c, value in got.items():
        assert value == pytest.approx(brute_auprc([(s, lab) for t, s, lab in rows if t < c], "one", 7), abs=1e-9)


def test_window_keeps_whole_history(spark):
    rows = random_rows(7)
    df = spark.createDataFrame(rows, "ts_ms bigint, score double, label double")
    full = {r.timestamp: r.auPRC for r in E.cumulative_auprc(df).collect()}
    part = {r.timestamp: r.auPRC for r in E.cumulative_auprc(df, since=0, until=240001).collect()}
    assert sorted(part) == [c for c in sorted(full) if 0 <= c < 240001]
    for c, v in part.items():
        assert v == pytest.approx(full[c], abs=1e-12)
    assert E.cumulative_auprc(df, since=5, until=5).count() == 0


@pytest.mark.parametrize("per_band", [2, E.SCORES_PER_BAND])
def test_grouped_series(spark, per_band):
    rows = [("a",) + r for r in random_rows(8, 60)] + [("b",) + r for r in random_rows(9, 60)]
    df = spark.createDataFrame(rows, "site string, ts_ms bigint, score double, label double")
    got = E.cumulative_auprc(df, by=("site",), fill_grid=False, per_band=per_band).collect()
    for r in got:
        expected = brute_auprc([(s, lab) for g, t, s, lab in rows if g == r.site and t < r.timestamp])
        assert r.auPRC == pytest.approx(expected, abs=1e-9)
        assert any(g == r.site and t < r.timestamp for g, t, _, _ in rows)


def test_row_order_does_not_matter(spark):
    rows = random_rows(10)
    a = E.cumulative_auprc(spark.createDataFrame(rows, "ts_ms bigint, score double, label double").repartition(1))
    b = E.cumulative_auprc(spark.createDataFrame(list(reversed(rows)), "ts_ms bigint, score double, label double").repartition(7))
    x = {r.timestamp: r.auPRC for r in a.collect()}
    y = {r.timestamp: r.auPRC for r in b.collect()}
    assert x.keys() == y.keys() and all(abs(x[k] - y[k]) < 1e-12 for k in x)


@pytest.mark.parametrize("per_band", [2, E.SCORES_PER_BAND])
def test_band_edges_and_extreme_scores(spark, per_band):
    rng = random.Random(21)
    extremes = [0.0, 1.0, 1e-12, 1 - 1e-12, 0.5, 0.5]
    rows = [(rng.randint(0, 300000), rng.choice(extremes + [rng.random()]), float(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "ts_ms bigint, score double, label double")
    for anchor in ("one", "first"):
        got = {r.timestamp: r.auPRC for r in E.cumulative_auprc(df, anchor=anchor, per_band=per_band).collect()}
        for c, v in got.items():
            assert v == pytest.approx(brute_auprc([(s, lab) for t, s, lab in rows if t < c], anchor), abs=1e-9)
        whole = E.auprc(df.select("score", "label"), anchor=anchor, per_band=per_band).collect()[0].auPRC
        assert whole == pytest.approx(brute_auprc([(s, lab) for _, s, lab in rows], anchor), abs=1e-9)


@pytest.mark.parametrize("per_band", [2, E.SCORES_PER_BAND])
@pytest.mark.parametrize("num_bins", [2, 3, 7, 50])
def test_binned_whole_curve_both_modes(spark, per_band, num_bins):
    rng = random.Random(num_bins)
    rows = [(rng.choice([round(rng.random(), 3), 1e-9, 0.999999, 0.5]), float(rng.random() < 0.3)) for _ in range(400)]
    df = scored(spark, rows)
    got = E.auprc_binned(df, num_bins, per_band=per_band).collect()[0].auPRC
    assert got == pytest.approx(brute_auprc(rows, "one", num_bins), abs=1e-9)


@pytest.mark.parametrize("per_band", [2, E.SCORES_PER_BAND])
def test_null_group_is_kept(spark, per_band):
    rows = [(site, float(i % 3 == 0), i / 20, 60_000 * i) for site in ("a", None) for i in range(12)]
    df = spark.createDataFrame(rows, "site string, label double, score double, ts_ms long")
    for out in (E.auprc(df, by=["site"], per_band=per_band), E.auprc_binned(df, 3, by=["site"], per_band=per_band)):
        areas = {r.site: r.auPRC for r in out.collect()}
        assert set(areas) == {"a", None} and areas["a"] == pytest.approx(areas[None])
    series = E.cumulative_auprc_cells(E.time_cells(df, by=["site"]), 60_000, by=["site"], fill_grid=False, per_band=per_band)
    by_site = {s: sorted((r.timestamp, round(r.auPRC, 9)) for r in series.collect() if r.site == s) for s in ("a", None)}
    assert by_site["a"] == by_site[None] != []


@pytest.mark.parametrize("rate, top", [(0.3, 1.0), (0.3, 5e-5), (0.002, 1e-9)])
def test_thinned_scores_keep_the_area(spark, rate, top):
    rng = np.random.default_rng(11)
    n = 60_000
    label = rng.random(n) < rate
    score = top * rng.beta(1 + 2 * label, 3)
    minute = np.sort(rng.integers(0, 4, n)) * 60_000 + 1
    rows = spark.createDataFrame(pd.DataFrame({"ts_ms": minute, "label": label.astype(float), "score": score}))
    cells = E.time_cells(rows).cache()
    thin = E.thinned_cells(cells).cache()
    assert thin.agg(F.sum("n"), F.sum("pos")).first() == (n, label.sum()) and thin.count() < n / 10
    exact, found = ({r.timestamp: r.auPRC for r in E.cumulative_auprc_cells(c).collect()} for c in (cells, thin))
    assert exact.keys() == found.keys()
    assert all(found[c] == pytest.approx(exact[c], rel=0.05) for c in exact)


def test_growing_curves_across_record_batches():
    """Curves of made-up counts, cut into record batches at every place, keep their areas."""
    # curve "a": scores 0.9 (a second state from its third cutoff on) and 0.4; curve "b": one score from its second cutoff on
    rows = {
        "site": ["a", "a", "a", "b"], "_block": [0, 0, 0, 60_000], "_first": [True, False, False, True], "_higher": [False] * 4,
        "_score": [0.9, 0.9, 0.4, 0.7], "_from": [0, 2, 1, 1], "_to": [1, 2, 2, 2], "cum_pos": [1, 1, 2, 3], "cum_neg": [0, 1, 2, 1],
    }
    whole = pa.RecordBatch.from_pydict(rows)
    a, b = [(0.9, 1.0)], [(0.4, 1.0)] * 2 + [(0.4, 0.0)] * 2
    expected = {
        ("a", 60_000): brute_auprc(a, "one"), ("a", 120_000): brute_auprc(a + b, "one"), ("a", 180_000): brute_auprc(a + [(0.9, 0.0)] + b, "one"),
        ("b", 180_000): brute_auprc([(0.7, 1.0)] * 3 + [(0.7, 0.0)], "one"), ("b", 240_000): brute_auprc([(0.7, 1.0)] * 3 + [(0.7, 0.0)], "one"),
    }
    for cut in range(5):
        found = [r for part in growing_areas(["site"], 60_000, "one")(iter([whole.slice(0, cut), whole.slice(cut)])) for r in part.to_pylist()]
        assert {(r["site"], r["timestamp"]): r["_terms"] / 2 / r["_positives"] for r in found} == pytest.approx(expected)
        assert len(found) == len(expected)


def test_scores_of_a_growing_curve_pass_by():
    held, n, size = [], 200, 1000

    def batches():
        before = pa.total_allocated_bytes()
        for k in range(n):
            held.append(pa.total_allocated_bytes() - before)
            column = lambda value: pa.array([value] * size)
            scores = pa.array([1.0 - (k * size + i) / (n * size) for i in range(size)])
            first = pa.array([k == i == 0 for i in range(size)])
            names = ["_block", "_first", "_higher", "_score", "_from", "_to", "cum_pos", "cum_neg"]
            yield pa.RecordBatch.from_arrays([column(0), first, column(False), scores, column(2), column(3), column(1), column(1)], names)

    found = pa.Table.from_batches(growing_areas([], 60_000, "one", 10)(batches())).to_pylist()
    # every score has one click and one other row, so precision is a half everywhere but at the anchor
    assert found == [{"timestamp": t * 60_000, "_terms": n * size + 0.5, "_positives": n * size} for t in (3, 4)]
    assert max(held) < 10 * size * 8 * 8
