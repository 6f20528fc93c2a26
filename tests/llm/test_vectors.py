"""Top-k search against a brute-force ranking."""

import math
import os

import numpy as np

from clicklens.llm.vectors import nearest_embeddings, top_k


def brute(rows, asked, k):
    for q, x in asked:
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
        yield from ((q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k]))


def test_embeddings(spark, data_dir):
    for size in ("sf0.001", "odd"):
        base = os.path.join(data_dir, size)
        table = spark.read.parquet(f"{base}/embeddings.parquet").collect()
        fine = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
        rows = {}
        for r in table:
            if fine(r.embedding) and r.embedding:
                v = [math.floor(64 * x) for x in r.embedding]
                rows[r.vec_id] = min(v, rows.get(r.vec_id, v))
        rows = list(rows.items())
        expected = list(brute(rows, [r for r in rows if r[0] % 20 == 0], 20))
        assert sorted(map(tuple, nearest_embeddings(spark, base).collect())) == sorted(expected)


def test_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(300)] + [(400 + i, [1, 1, 1, 1, 1]) for i in range(50)]
    rows += [(500, [1 << 30] * 5), (501, [1, 2]), (502, [3, 4])]
    odd = [(600, None), (601, [1, None, 1, 1, 1]), (602, []), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    asked = frame.where("vec_id % 7 = 0 or vec_id >= 500")
    expected = list(brute(rows, [r for r in rows if r[0] % 7 == 0 or r[0] >= 500], 9))
    assert sorted(map(tuple, top_k(frame, asked, 9).collect())) == sorted(expected)
    assert top_k(frame, asked.limit(0)).count() == 0
    assert top_k(frame.limit(0), asked).count() == 0
