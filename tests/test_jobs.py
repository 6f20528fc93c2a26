"""Hash-dependent jobs on the small table set, against brute force computed here in Python."""

import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest

from clicklens.operators import parse as P
from clicklens.plans import archive_jobs as A
from clicklens.plans import queue_jobs as QJ
from clicklens.plans import training_jobs as TJ
from clicklens.plans.batch import run_batch
from clicklens.sources.tables import read_text_lines, write_text_lines
from clicklens.streaming.queue import QUEUE_SCHEMA
from test_evaluation import brute_auprc
from test_hashing import brute_force_slots


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def scored_rows(spark, base):
    rows = A.score_impressions(spark, base).collect()
    fields = {(r.file_name, r.line_no): r.fields for r in A.parse_timestamped_lines(spark, base).collect()}
    return [(r.file_name, r.line_no, r.ts_ms, r.label, r.margin, r.score, fields[(r.file_name, r.line_no)]) for r in rows]


@pytest.fixture(scope="module")
def release6(spark, base):
    r = A.releases(spark, base).where("model_version = 6").collect()[0]
    return r.intercept, list(r.weights)


def ceil60(t):
    return t + (-t) % 60000


def test_feature_vectors_against_scala_hash(spark, base):
    rows = A.feature_vectors(spark, base).orderBy("file_name", "line_no").collect()
    fields = {(r.file_name, r.line_no): r.fields for r in A.parse_timestamped_lines(spark, base).collect()}
    for r in rows:
        assert sum(r.features) % 2 == len(fields[(r.file_name, r.line_no)]) % 2
    for r in rows[:4]:
        slots = brute_force_slots(spark, fields[(r.file_name, r.line_no)], 24, 42)
        assert r.features == [1.0 if s in slots else 0.0 for s in range(24)]


def test_scores(spark, base, scored_rows, release6):
    intercept, weights = release6
    feats = {(r.file_name, r.line_no): r.features for r in A.feature_vectors(spark, base).collect()}
    for f, n, ts, label, margin, score, _ in scored_rows:
        m = intercept + sum(w for w, x in zip(weights, feats[(f, n)]) if x == 1.0)
        assert margin == m
        assert score == pytest.approx(1 / (1 + math.exp(-m)), rel=1e-15)


def test_series_against_brute_force(spark, base, scored_rows):
    got = {r.timestamp: r.auPRC for r in A.cumulative_auprc(spark, base).collect()}
    ts = [row[2] for row in scored_rows]
    assert sorted(got) == list(range(ceil60(min(ts)), ceil60(max(ts)) + 1, 60000))
    for c, v in got.items():
        assert v == pytest.approx(brute_auprc([(row[5], row[3]) for row in scored_rows if row[2] < c]), abs=1e-9)
    first = {r.timestamp: r.auPRC for r in A.cumulative_auprc_first_anchor(spark, base).collect()}
    for c, v in first.items():
        assert v == pytest.approx(brute_auprc([(row[5], row[3]) for row in scored_rows if row[2] < c], "first"), abs=1e-9)
    approx = {r.timestamp: r.auPRC for r in A.cumulative_auprc_approx(spark, base).collect()}
    assert approx.keys() == got.keys()
    assert all(abs(approx[c] - got[c]) <= max(0.005, 0.05 * got[c]) for c in got)
    binned = {r.timestamp: r.auPRC for r in A.binned_cumulative_auprc(spark, base, num_bins=5).collect()}
    for c, v in binned.items():
        assert v == pytest.approx(brute_auprc([(row[5], row[3]) for row in scored_rows if row[2] < c], "one", 5), abs=1e-9)
    hourly = {r.timestamp: r.auPRC for r in A.cumulative_auprc_hourly(spark, base).collect()}
    for c, v in hourly.items():
        assert c % 3600000 == 0
        assert v == pytest.approx(brute_auprc([(row[5], row[3]) for row in scored_rows if row[2] < c]), abs=1e-9)


def test_site_series(spark, base, scored_rows):
    got = A.cumulative_auprc_by_site(spark, base).collect()
    by_site = defaultdict(list)
    for row in scored_rows:
        by_site[row[6][13] if len(row[6]) > 13 else None].append(row)
    last_cutoff = ceil60(max(row[2] for row in scored_rows))
    assert {r.site for r in got} == {s for s, rows in by_site.items() if any(x[2] < last_cutoff for x in rows)}
    for r in got:
        before = [(x[5], x[3]) for x in by_site[r.site] if x[2] < r.timestamp]
        assert before
        assert r.auPRC == pytest.approx(brute_auprc(before), abs=1e-9)


def test_whole_log_areas(spark, base, scored_rows):
    pairs = [(row[5], row[3]) for row in scored_rows]
    assert A.auprc(spark, base).collect()[0].auPRC == pytest.approx(brute_auprc(pairs), abs=1e-9)
    assert A.auprc(spark, base, anchor="first").collect()[0].auPRC == pytest.approx(brute_auprc(pairs, "first"), abs=1e-9)
    assert A.auprc_binned(spark, base, num_bins=4).collect()[0].auPRC == pytest.approx(brute_auprc(pairs, "one", 4), abs=1e-9)
    curve = A.pr_curve(spark, base).orderBy("margin", ascending=False).collect()
    P_ = sum(1 for _, lab in pairs if lab == 1.0)
    assert curve[-1].tp == P_ and all(a.tp <= b.tp and a.fp <= b.fp for a, b in zip(curve, curve[1:]))
    per_model = {r.model_version: r for r in A.model_version_auprc(spark, base).collect()}
    assert per_model[6].auPRC == pytest.approx(brute_auprc(pairs), abs=1e-9)
    assert per_model[6].n_rows == len(pairs) and per_model[6].n_pos == P_


def test_confusion(spark, base, scored_rows):
    conf = {r.model_version: r for r in A.confusion_at_threshold(spark, base).collect()}
    c = conf[6]
    tp = sum(1 for row in scored_rows if row[5] > 0.5 and row[3] == 1.0)
    fp = sum(1 for row in scored_rows if row[5] > 0.5 and row[3] == 0.0)
    assert (c.tp, c.fp, c.tp + c.fp + c.tn + c.fn) == (tp, fp, len(scored_rows))
    classified = A.classify_impressions(spark, base, threshold=0.1).collect()
    assert all(r.prediction == (1.0 if r.score > 0.1 else 0.0) for r in classified)


def newton_fit(X, y):
    X1 = np.hstack([np.ones((len(X), 1)), X])
    b = np.zeros(X1.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X1 @ b))
        g = X1.T @ (y - p)
        H = X1.T @ (X1 * (p * (1 - p))[:, None]) + 1e-12 * np.eye(len(b))
        b = b + np.linalg.solve(H, g)
    return b


def test_fit_matches_newton(spark, base):
    rows = A.feature_vectors(spark, base).collect()
    X = np.array([r.features for r in rows])
    y = np.array([r.label for r in rows])
    fit = TJ.train_click_model(spark, base).collect()[0]
    assert (fit.n_rows, fit.n_pos) == (len(rows), int(y.sum()))
    if np.linalg.matrix_rank(np.hstack([np.ones((len(X), 1)), X])) == 25:
        b = newton_fit(X, y)
        coef = np.array([fit.intercept] + list(fit.weights))
        p_spark = 1 / (1 + np.exp(-(np.hstack([np.ones((len(X), 1)), X]) @ coef)))
        p_newton = 1 / (1 + np.exp(-(np.hstack([np.ones((len(X), 1)), X]) @ b)))
        ll = lambda p: float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
        assert ll(p_spark) == pytest.approx(ll(p_newton), abs=1e-3)


def test_batch_refresh(spark, base, tmp_dir):
    lines = A.log_lines(spark, base)
    with pytest.raises(P.InvalidLinesError):
        run_batch(spark, lines, f"{tmp_dir}/m", on_error="fail")
    doubled = lines.unionByName(P.quarantine_timestamped(lines).drop("reason"))  # repeated bad lines keep their multiplicity
    result = run_batch(spark, doubled, f"{tmp_dir}/m2", quarantine_path=f"{tmp_dir}/q", on_error="drop", release=None)
    quarantined = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/q").select("file_name", "line_no", "value", "reason").collect())
    expected = sorted(tuple(r) for r in P.quarantine_timestamped(doubled).select("file_name", "line_no", "value", "reason").collect())
    assert quarantined == expected
    assert result.fit.n_rows == A.parse_timestamped_lines(spark, base).count()
    out = TJ.batch_metrics_refresh(spark, base).collect()
    assert len({r.classifierLastRetrained for r in out}) == 1
    assert all(0.0 <= r.auPRC <= 1.0 for r in out)
    assert sorted(r.timestamp for r in out) == [r.cutoff for r in A.minute_cutoffs(spark, base).orderBy("cutoff").collect()]
    published = {r.timestamp: r for r in TJ.batch_metrics_refresh_published_model(spark, base).collect()}
    series = {r.timestamp: r.auPRC for r in A.cumulative_auprc(spark, base).collect()}
    assert published.keys() == series.keys()
    assert all(abs(published[k].auPRC - series[k]) < 1e-12 for k in series)


def test_text_lines_round_trip(spark, base, tmp_dir):
    lines = A.log_lines(spark, base).where("file_name like '%node000%'").orderBy("line_no")
    want = [r.value for r in lines.collect()]
    write_text_lines(lines.coalesce(1).sortWithinPartitions("line_no"), f"{tmp_dir}/text")
    got = read_text_lines(spark, f"{tmp_dir}/text").orderBy("line_no").collect()
    assert [r.value for r in got] == want
    assert [r.line_no for r in got] == list(range(len(want)))


def test_in_flight_series_replays_arrivals(spark, base):
    from clicklens.operators import features as Xf
    from clicklens.operators import model as Mm
    from clicklens.plans import queue_jobs as QJ

    releases = Mm.list_releases(A.releases(spark, base))
    recs = [(r.ts_ms, r.broker_ms, r.label, r.mask) for r in Xf.with_mask(QJ.queue_records(spark, base)).collect()]
    got = QJ.stream_live_series_in_flight(spark, base).collect()
    assert got
    by_moment = defaultdict(dict)
    for r in got:
        by_moment[r.as_of][r.timestamp] = r
    for as_of, rows in by_moment.items():
        rel = max((x for x in releases if x.trained_at_ms <= as_of), key=lambda x: x.trained_at_ms)
        arrived = [x for x in recs if x[1] < as_of]
        cutoffs = list(range(ceil60(min(x[0] for x in arrived)), ceil60(max(x[0] for x in arrived)) + 1, 60000))
        assert sorted(rows) == cutoffs
        for c, r in rows.items():
            assert r.model_version == rel.model_version and r.classifierLastRetrained == rel.trained_at_ms
            pairs = []
            for ts, _, label, mask in arrived:
                if ts < c:
                    m = rel.intercept + sum(w for s, w in enumerate(rel.weights) if (mask >> s) & 1)
                    pairs.append((1 / (1 + math.exp(-m)), label))
            assert r.auPRC == pytest.approx(brute_auprc(pairs), abs=1e-9)


def test_calibration_by_site_hour(spark, base, scored_rows):
    got = {(r.site, r.hour): r for r in A.calibration_by_site_hour(spark, base).collect()}
    groups = defaultdict(list)
    for row in scored_rows:
        site = row[6][13] if len(row[6]) > 13 else None
        groups[(site, row[2] // 3600000 * 3600000)].append(row)
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        r = got[key]
        assert r.n_rows == len(rows) and r.n_clicks == sum(1 for x in rows if x[3] == 1.0)
        assert r.mean_score == pytest.approx(sum(x[5] for x in rows) / len(rows), rel=1e-12)
        assert r.gap == pytest.approx(r.mean_score - r.click_rate, abs=1e-12)


def test_out_of_time_split(spark, base):
    split = 1772445000000
    rows = A.feature_vectors(spark, base).collect()
    out = TJ.out_of_time_auprc(spark, base, split_ms=split).collect()[0]
    train = [r for r in rows if r.ts_ms < split]
    test = [r for r in rows if r.ts_ms >= split]
    assert (out.n_train, out.n_test) == (len(train), len(test))
    assert out.n_test_pos == sum(1 for r in test if r.label == 1.0)
    X = np.array([r.features for r in train])
    y = np.array([r.label for r in train])
    if np.linalg.matrix_rank(np.hstack([np.ones((len(X), 1)), X])) == 25:
        b = newton_fit(X, y)
        score = lambda r: 1 / (1 + math.exp(-(b[0] + float(np.dot(b[1:], r.features)))))
        assert out.auPRC_train == pytest.approx(brute_auprc([(score(r), r.label) for r in train]), abs=0.01)
        assert out.auPRC_test == pytest.approx(brute_auprc([(score(r), r.label) for r in test]), abs=0.01)
    assert 0.0 <= out.auPRC_train <= 1.0 and 0.0 <= out.auPRC_test <= 1.0


def test_train_and_publish(spark, base):
    existing = A.releases(spark, base).collect()
    row = TJ.train_and_publish_model(spark, base).collect()
    assert len(row) == 1
    r = row[0]
    assert r.model_version == max(x.model_version for x in existing) + 1
    assert r.trained_at_ms > max(x.trained_at_ms for x in existing)
    assert (r.num_bits, r.seed, r.threshold, len(r.weights)) == (24, 42, 0.5, 24)


def test_by_model_matches_single_model_series(spark, base):
    both = A.cumulative_auprc_by_model(spark, base).collect()
    stamps = {r.model_version: r.trained_at_ms for r in A.releases(spark, base).collect()}
    for version in (1, 6):
        single = {r.timestamp: r.auPRC for r in A.cumulative_auprc(spark, base, model_version=version).collect()}
        rows = {r.timestamp: r for r in both if r.model_version == version}
        assert rows.keys() == single.keys()
        assert all(abs(rows[t].auPRC - single[t]) < 1e-12 and rows[t].classifierLastRetrained == stamps[version] for t in single)


def test_text_files_give_the_same_series(spark, base):
    with pytest.raises(P.InvalidLinesError):
        TJ.batch_metrics_refresh_text_files(spark, base, on_error="fail")
    found = {r.timestamp: r for r in TJ.batch_metrics_refresh_text_files(spark, base).collect()}
    expected = {r.timestamp: r for r in TJ.batch_metrics_refresh_published_model(spark, base).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k].auPRC == pytest.approx(expected[k].auPRC, rel=1e-12) for k in expected)


def test_bits_slots_and_features_agree(spark, base):
    key = ["file_name", "line_no"]
    features = {(r.file_name, r.line_no): r.features for r in A.feature_vectors(spark, base).collect()}
    for r in A.parity_hash_bits(spark, base).collect():
        assert [float(b) for b in r.bits] == features[r.file_name, r.line_no]
    for r in A.hashed_features_custom_width(spark, base, num_bits=24).select(*key, "slots").collect():
        assert r.slots == [s for s, x in enumerate(features[r.file_name, r.line_no]) if x]


def test_window_of_the_series(spark, base):
    since, until = 1772443200000, 1772445600000
    whole = {r.timestamp: r.auPRC for r in A.cumulative_auprc(spark, base).collect()}
    found = {r.timestamp: r.auPRC for r in A.cumulative_auprc_window(spark, base, since, until).collect()}
    assert found == pytest.approx({k: v for k, v in whole.items() if since <= k < until})


def test_queue_series(spark, base):
    release = QJ._newest(spark, base)
    columns = ["ts_ms", "label", "fields"]
    queued = QJ.queue_records(spark, base)
    archived = QJ.stream_archive_observations(spark, base).collect()
    assert sorted((r.partition, r.offset) for r in archived) == sorted((r.partition, r.offset) for r in queued.collect())
    rows = A.M.score(A.X.with_mask(queued), release).collect()
    live = {r.timestamp: r.auPRC for r in QJ.stream_live_auprc(spark, base).collect()}
    revised = {r.timestamp: r.final_auPRC for r in QJ.live_auprc_revisions(spark, base).collect()}
    assert sorted(live) == list(range(ceil60(min(r.ts_ms for r in rows)), ceil60(max(r.ts_ms for r in rows)) + 1, 60000))
    assert live == pytest.approx({c: brute_auprc([(r.score, r.label) for r in rows if r.ts_ms < c]) for c in live})
    assert live == pytest.approx(revised)
    rows += A.M.score(A.masked_observations(spark, base), release).collect()
    both = {r.timestamp: r.auPRC for r in QJ.archive_wide_cumulative_auprc(spark, base).collect()}
    for c in (min(both), max(both)):
        assert both[c] == pytest.approx(brute_auprc([(r.score, r.label) for r in rows if r.ts_ms < c]))


def test_in_flight_series_when_the_last_record_arrives_on_a_whole_minute(spark, base, tmp_dir):
    """Made-up records; the last one is not visible yet at the moment of its own arrival."""
    at = A.releases(spark, base).agg({"trained_at_ms": "max"}).first()[0] // 60_000 * 60_000 + 600_000
    rows = [("t", 0, k, None, bytearray(f"{at}\t1\tx".encode()), datetime.fromtimestamp(ms / 1000, timezone.utc), 0) for k, ms in enumerate((at + 1, at + 120_000))]
    spark.createDataFrame(rows, QUEUE_SCHEMA).write.parquet(f"{tmp_dir}/ad_queue.parquet")
    A.releases(spark, base).write.parquet(f"{tmp_dir}/model_releases.parquet")
    found = QJ.stream_live_series_in_flight(spark, tmp_dir).collect()
    assert sorted((r.as_of - at, r.timestamp - at) for r in found) == [(60_000, 0), (120_000, 0)]
