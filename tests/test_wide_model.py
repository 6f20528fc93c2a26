"""The click model on packed slots, against plain arithmetic on the same slots."""

import numpy as np
import pytest

from clicklens.operators import features as X
from clicklens.operators.wide_model import fit_wide, with_margin


def test_several_widths_have_the_slots_of_each(spark):
    df = spark.createDataFrame([(0, ["a", "é", ""]), (1, []), (2, None), (3, [str(i) for i in range(40)])], "id int, fields array<string>")
    widths = (7, 24, 300)
    packed = {r.id: r.slots for r in X.hashed_slots(df, num_bits=widths).collect()}
    for width in widths:
        for r in X.hashed_slots(df, num_bits=width).collect():
            found = np.unpackbits(np.frombuffer(packed[r.id][f"bits_{width}"], np.uint8), bitorder="little")
            assert len(found) == -(-width // 8) * 8 and np.flatnonzero(found).tolist() == r.slots


def test_fit_reaches_the_optimum_and_equal_slots_get_equal_margins(spark):
    rng = np.random.default_rng(3)
    x = (rng.random((600, 21)) < rng.random(21)).astype(float)
    x[300:] = x[:300]
    y = (rng.random(600) < 1 / (1 + np.exp(2 - x[:, 0] * 3 + x[:, 20]))).astype(float)
    packed = np.packbits(x.astype(bool), axis=1, bitorder="little")
    rows = spark.createDataFrame([(float(a), bytearray(b.tobytes())) for a, b in zip(y, packed)], "label double, bits binary")
    intercept, weights = fit_wide(rows, 21, 0.01)
    p = 1 / (1 + np.exp(-intercept - x @ weights))
    assert abs(p.mean() - y.mean()) < 1e-4
    assert np.abs(x.T @ (p - y) / 600 + 0.01 * weights).max() < 1e-4
    scored = with_margin(rows, intercept, weights).toPandas()["margin"].to_numpy()
    assert scored == pytest.approx(intercept + x @ weights) and len(set(scored)) == len({b.tobytes() for b in packed})
