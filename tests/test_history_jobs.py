"""Jobs over the archived week and the current log, against brute force computed here in Python."""

import os

import numpy as np
import pandas as pd
import pytest

from clicklens.operators import features as X
from clicklens.operators import model as M
from clicklens.operators import parse as P
from clicklens.operators.daily_fits import fit_daily
from clicklens.plans import archive_jobs as A
from clicklens.plans import queue_jobs as QJ
from clicklens.plans.batch import train_on
from test_evaluation import brute_auprc

DAY, MINUTE = 86_400_000, 60_000


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def margins(masks, fit):
    bits = (masks.to_numpy()[:, None] >> np.arange(24)) & 1
    return fit.intercept + bits @ np.array(fit.weights)


def area(rows, fit):
    return brute_auprc(list(zip(margins(rows["mask"], fit), rows["label"])), "one")


def test_models_of_all_days_match_single_fits(spark):
    rng = np.random.default_rng(5)
    mask = rng.integers(0, 1 << 6, 900) | 1 << 20
    day = np.sort(rng.integers(3, 9, 900)) * 2
    label = (rng.random(900) < 1 / (1 + np.exp(2 - (mask & 1) - (mask >> 3 & 1)))) * (day > 6)
    rows = list(zip(day.tolist(), mask.tolist(), label.astype(float).tolist(), [1.0] * 900))
    counts = spark.createDataFrame(rows, "day bigint, mask bigint, label double, weight double")
    days, fits = fit_daily(counts)
    assert days == [6, 8, 10, 12, 14, 16] and list(fits) == [10, 12, 14, 16]
    for d, fit in fits.items():
        one = M.train_classifier(counts.where(f"day < {d}"))
        found, expected = (margins(pd.Series(mask[day < d]), f) for f in (fit, one))
        assert (fit.n_rows, fit.n_pos) == (one.n_rows, one.n_pos)
        assert np.allclose(found, expected, atol=1e-3)
    assert fit_daily(counts.limit(0)) == ([], {})


def test_models_of_separable_days_end(spark):
    rows = [(1, 1, 1.0, 5.0), (1, 2, 0.0, 5.0), (2, 1, 1.0, 1.0)]
    _, fits = fit_daily(spark.createDataFrame(rows, "day bigint, mask bigint, label double, weight double"))
    low, high = margins(pd.Series([2, 1]), fits[2])
    assert low < -8 and high > 8


def test_retrain_and_serve_cycle(spark, base):
    found = {r.timestamp: r for r in QJ.retrain_and_serve_cycle(spark, base).collect()}
    fit = train_on(spark, P.parse_timestamped(A.log_lines(spark, base, "ad_log_days")))
    columns = ["ts_ms", "label", "fields"]
    both = A.observations(spark, base).select(*columns).unionByName(QJ.queue_records(spark, base).select(*columns))
    expected = {r.timestamp: r.auPRC for r in A.model_series(both, M.fit_to_release(fit, 0)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k].auPRC == pytest.approx(expected[k], rel=1e-3) for k in expected)
    assert len({r.classifierLastRetrained for r in found.values()}) == 1


def test_late_rows_table_equals_report(spark, base):
    live, report = QJ.stream_late_rows_live(spark, base), QJ.late_rows_by_cutoff(spark, base)
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, report.collect()))
