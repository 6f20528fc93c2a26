"""Collocations against a plain count of all phrases, filters as exact round trips, and odd tables."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from clicklens.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(docs, top, least=10):
    n, f = Counter(), defaultdict(Counter)
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        dropped = {q for p, b in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * b >= 50 * count[q]}
        rows = []
        for p, a in found.items():
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in dropped:
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def made_up_documents():
    draw = random.Random(11)
    vocabulary = ["the", "The", "of", "new", "york", "city", "étude", "日本", "\x01", "a-b", "x" * 300, *[f"w{i}" for i in range(40)]]
    fixed = ["new york city", "New York", "the of", "étude 日本 a-b", "x" * 300 + " the"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "?!", "\x0b"]
    texts = ["".join(draw.choice(fixed if draw.random() < 0.3 else vocabulary) + draw.choice(ends) for _ in range(60)) for _ in range(1500)]
    return [(t, draw.choice(["en", "en", "en", "fr", None, "und"])) for t in texts] + [(None, "en"), ("", None), (texts[0], "en"), (" . ", "de")]


def test_same_phrases_as_a_plain_count(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "text string, lang string").withColumns({"n": F.lit("x"), "phrase": F.lit(1), "l": F.lit(2)})
    wanted = brute(rows, 200)
    assert len(wanted) > 300
    assert result(phrases.collocations(docs, "text", "lang", 200)) == wanted
    assert result(phrases.collocations(docs.repartition(7), "text", "lang", 200, most_words=25, filter_size=500)) == wanted
    assert result(phrases.collocations(docs, "text", "lang", 200, most_bytes=0)) == wanted


def test_filters_lose_nothing():
    random_keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    assert (phrases.restore(phrases.permute(random_keys)) == random_keys).all()
    keys, counts = np.unique(phrases.permute(random_keys), return_counts=True)
    for shard_bits in (1, 6, 20):
        rows = pa.Table.from_batches([*phrases.filter_rows(keys, counts, shard_bits), *phrases.filter_rows(keys[::2], counts[::2], shard_bits)])
        found, total = phrases.filter_entries(rows, shard_bits)
        assert (found == keys).all() and (total == counts * np.tile([2, 1], len(keys))[: len(keys)]).all()


def test_stored_and_empty_tables(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet"))
        rows = [tuple(r) for r in docs.select("text", "lang").collect()]
        assert result(phrases.document_collocations(spark, os.path.join(data_dir, folder))) == brute(rows, 2000)
    assert phrases.collocations(docs.limit(0), "text", "lang").count() == 0
