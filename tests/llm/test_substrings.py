"""Exact substring removal against a dictionary of all 50-byte strings."""

import os
import random
from hashlib import sha256

import pytest

from clicklens.llm import substrings


def brute(docs):
    first = {}
    texts = [(key, (text or "").encode()) for key, text in docs]
    for key, t in texts:
        for i in range(len(t) - 49):
            first[t[i : i + 50]] = min(key, first.get(t[i : i + 50], key))
    for key, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < key:
                gone[i : i + 50] = b"\1" * 50
        spans = len([x for x in bytes(gone).split(b"\0") if x])
        yield key, len(t), sum(gone), spans, sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()


@pytest.mark.parametrize("block", [2 << 20, 700])
def test_planted_strings(spark, monkeypatch, block):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", block)
    monkeypatch.setattr(substrings, "SUFFIX_RANGE_BYTES", 4000)
    monkeypatch.setattr(substrings, "KEY_RANGE_BYTES", 4000)
    rng = random.Random(4)
    make = lambda n, letters="abcdefgh é\n": "".join(rng.choice(letters) for _ in range(n))
    pool = [make(n) for n in (49, 50, 51, 80, 300, 1000)]
    docs = [(1000 - 7 * i if i % 3 else i, make(rng.randrange(90)) + rng.choice(pool)[rng.randrange(9) :] + make(rng.randrange(90))) for i in range(120)]
    docs += [(2000, None), (2001, ""), (2002, make(49)), (2003, make(50)), (2004, "a" * 20_000), (2005, "a" * 60), (2006, "ab" * 90), (2007, "\0" * 99), (2008, "\0" * 70)]
    docs += [(3000 + i, docs[5][1]) for i in range(9)] + [(-5, pool[4])]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string")
    found = substrings.repeated_substrings(frame).drop("edges").collect()
    assert sorted(map(tuple, found)) == sorted(brute(docs))
    assert substrings.repeated_substrings(frame.limit(0)).count() == 0


def test_documents(spark, data_dir):
    for size in ("sf0.001", "odd"):
        base = os.path.join(data_dir, size)
        docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
        assert sorted(map(tuple, substrings.document_substrings(spark, base).collect())) == sorted(brute(docs))
