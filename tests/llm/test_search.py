"""Ranked search against a plain scoring of every document, and odd tables."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clicklens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute(docs, queries, k):
    bags = {d: Counter(t.translate(LOWER) for t in TERM.findall(text or "")) for d, text in docs}
    bags = {d: b for d, b in bags.items() if b}
    df, total = Counter(t for b in bags.values() for t in b), sum(sum(b.values()) for b in bags.values())
    out = []
    for q, text in queries:
        scores = defaultdict(int)
        for t in {t.translate(LOWER) for t in TERM.findall(text or "")}:
            w = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[t] + 1)))
            for d, b in bags.items():
                m = 100 - 50 + (50 * sum(b.values()) * len(bags)) // total
                scores[d] += w * ((10**9 * b[t]) // (1000 * b[t] + 20 * m)) if b[t] else 0
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out += [(q, i + 1, d, -s) for i, (s, d) in enumerate(best)]
    return sorted(out)


def result(df):
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in df.collect())


def test_same_ranking_as_scoring_every_document(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["ÄÖ", "äö", "naïve", "X1", "İ", "日本"]
    pick = lambda n: "".join(draw.choice(vocabulary[: draw.choice([5, 20, 66])]) + draw.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(n))
    docs = [(i, pick(draw.choice([0, 1, 5, 40, 300]))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(80)] + [(2000, None), (2001, "... --"), (2002, "w1" * 9000)]
    queries = [(i, pick(draw.choice([1, 4, 30]))) for i in range(25)] + [(90, None), (91, "unknown words"), (92, docs[3][1])]
    frames = [spark.createDataFrame(rows, "id long, text string") for rows in (docs, queries)]
    for k in (1, 7, 50):
        assert result(search.ranked(*frames, "id", "text", "id", "text", k)) == brute(docs, queries, k)


def test_stored_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        docs, items = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
        docs, items = docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect()
        assert result(search.ranked_documents(spark, base)) == brute(docs, items, 50)


def test_best_of_a_block_without_the_common_term(spark):
    terms, counts = pa.array([[0, 1]] * 3 + [[1]] * 500), pa.array([[5, 1]] * 3 + [[1]] * 500)
    block = search.IndexBlock(terms, counts, np.full(503, 100), np.array([5000, 10]))
    places, scores = block.best(np.array([0, 1]), 3)
    assert sorted(places) == [0, 1, 2] and not block.scores.any()
    gain = lambda w, tf: w * (10**9 * tf // (1000 * tf + 2000))
    assert set(scores) == {gain(5000, 5) + gain(10, 1)}


def test_empty_tables_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "b")], "doc long, text string").withColumns({"item": F.lit(1), "terms": F.lit("x"), "rank": F.lit(2)})
    assert search.ranked(docs, docs, "doc", "text", "item", "text").count() == 2
    for left, right in ((docs.limit(0), docs), (docs, docs.limit(0))):
        assert search.ranked(left, right, "doc", "text", "item", "text").count() == 0
