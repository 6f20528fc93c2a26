"""Repeated passages planted in made-up documents, and the chaining against brute force."""

import os
import random

import numpy as np

from clicklens.llm import passages


def test_planted_passages(spark):
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randrange(100_000)}" for _ in range(n)]
    shared = [make(60), make(120), make(30)]
    fuzzy = list(shared[1])
    fuzzy[30], fuzzy[60] = "changed", "words here"
    del fuzzy[90]
    docs, truth = [], {}
    for i in range(60):
        a, b = make(rng.randrange(200)), make(rng.randrange(200))
        middle = [shared[0], shared[1], fuzzy, shared[2], []][i % 5]
        docs.append((i, " ".join(a + middle + b)))
        if i % 5 < 3 and i > 1:
            truth[i] = (len(a), len(a) + len(" ".join(middle).split()))
    docs += [(100, None), (101, ""), (102, "the " * 30_000), (103, "the " * 30_000), (104, docs[4][1])]
    frame = spark.createDataFrame([(*d, len(d[1] or ""), "x", 1) for d in docs], "doc_id long, text string, n_chars long, source string, id int")
    found = {r.doc_id: r for r in passages.repeated_passages(frame).collect()}
    long_copy = {104} if len(docs[4][1].split()) >= 50 else set()
    assert set(found) == set(truth) | long_copy  # one word over and over is no passage
    for i, (start, end) in truth.items():
        assert abs(found[i].start_word - start) <= 2 and abs(found[i].end_word - end) <= 2, i
        assert found[i].source_ids[0] in (0, 1)
    cut = {r.doc_id: r for r in passages.drop_passages(spark, frame, "").collect()}
    assert len(cut) == len(docs) and cut[100].text is None
    for i, text in docs:
        if i not in found:
            assert cut[i].text == text
        else:
            w, f = text.split(), found[i]
            assert cut[i].text.split() == w[: f.start_word] + w[f.end_word :] and cut[i].n_chars == len(cut[i].text)
    assert passages.repeated_passages(frame.limit(0)).count() == 0


def test_source_of_common_phrases(spark):
    """Exact copies whose short phrases were nearly all used by unrelated documents before."""
    rng = random.Random(5)
    make = lambda n: [f"w{rng.randrange(100_000)}" for _ in range(n)]
    copied = [make(60) for _ in range(40)]
    docs = []
    for words in copied:
        docs += [make(20) + words[i : i + 7] + make(20) for i in range(0, 54, 2) if rng.random() < 0.9]
    first = len(docs)
    docs += [make(30) + words + make(30) for words in copied * 2]
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(frame).collect()}
    assert set(found) >= set(range(first + 40, first + 80))
    assert all(i - 40 in found[i].source_ids for i in range(first + 40, first + 80))


def test_changed_words(spark):
    """Passages of 60 to 100 words in which one word in 10, 7 or 6 differs are found in nearly all cases."""
    rng = random.Random(6)
    make = lambda n: [f"w{rng.randrange(100_000)}" for _ in range(n)]
    docs, copies = [], []
    for i in range(300):
        words = make([60, 80, 100][i % 3])
        changed = set(rng.sample(range(1, len(words) - 1), len(words) // [10, 7, 6][i // 3 % 3]))
        docs.append((i, " ".join(make(30) + words + make(30))))
        copies.append((1000 + i, " ".join(make(30) + [f"new{i}x{j}" if j in changed else w for j, w in enumerate(words)] + make(30))))
    found = {r.doc_id: r.source_ids for r in passages.repeated_passages(spark.createDataFrame(docs + copies, "doc_id long, text string")).collect()}
    assert all(i - 1000 in sources for i, sources in found.items())
    assert len(found) >= 0.97 * len(copies)


def test_changed_words_and_common_phrases(spark):
    """One word in 7 differs, and 70% of the phrases stand in unrelated earlier documents too."""
    rng = random.Random(7)
    make = lambda n: [f"w{rng.randrange(100_000)}" for _ in range(n)]
    copied = [make(60) for _ in range(200)]
    docs = [make(20) + w[i : i + 5] + make(20) for w in copied for i in range(56) if rng.random() < 0.7]
    sources, copies = len(docs), len(docs) + len(copied)
    docs += [make(30) + w + make(30) for w in copied]
    for w in copied:
        changed = set(rng.sample(range(1, 59), 8))
        docs.append(make(30) + ["new" if j in changed else x for j, x in enumerate(w)] + make(30))
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    found = {r.doc_id: r.source_ids for r in passages.repeated_passages(frame).collect()}
    assert all(i - len(copied) in of or i < copies for i, of in found.items())
    assert sum(i >= copies for i in found) >= 0.9 * len(copied) and sources < copies


def test_chain_is_best():
    rng = np.random.default_rng(2)
    for _ in range(50):
        n = int(rng.integers(1, 12))
        x, y = np.sort(rng.integers(0, 30, n)), rng.integers(0, 30, n)
        best = [0.0] * n
        for i in range(n):
            steps = [best[j] - passages.GAP_COST * (x[i] - x[j] + y[i] - y[j]) for j in range(i) if x[j] < x[i] and y[j] < y[i]]
            best[i] = passages.SEED_WORDS + max([0, *steps])
        links = passages.chain(x, y)[0]
        cost = passages.GAP_COST * (x[links[-1]] - x[links[0]] + y[links[-1]] - y[links[0]])
        assert abs(passages.SEED_WORDS * len(links) - cost - max(best)) < 1e-9


def test_documents_and_odd_rows(spark, data_dir):
    for size in ("odd", "sf0.01"):
        out = passages.document_passages(spark, os.path.join(data_dir, size)).collect()
        assert all(r.source_ids and max(r.source_ids) < r.doc_id for r in out)
