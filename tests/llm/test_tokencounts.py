"""Counts after edits against encoding the edited text afresh."""

import random

from clicklens.llm import bpe, tokencounts


def edited(text, edits):
    for start, end, new in edits:
        start = min(start, len(text))
        text = text[:start] + (new or "") + text[max(start, min(end, len(text))) :]
    return text


def test_random_edits(spark):
    rng = random.Random(8)
    count = tokencounts.token_counter(bpe.load_vocabulary(spark).value)
    piece = lambda: "".join(rng.choice(["the ", "cat", "'s", " ", "\n", "é", "!!", "\x1c", "longer words here "]) for _ in range(rng.choice([0, 1, 9, 900])))
    for _ in range(40):
        text = piece() * rng.choice([1, 3])
        tree = tokencounts.CountTree(text, count)
        for _ in range(12):
            start = rng.randrange(len(text) + 2)
            step = (start, start + rng.choice([0, 1, 40, 2000]), piece())
            tree.edit(*step)
            text = edited(text, [step])
            assert "".join(tree.texts) == text and tree.tokens[1] == count(text)
            tree = tokencounts.CountTree(text, count, tree.stored())


def test_only_touched_text_is_encoded(spark):
    vocabulary = bpe.load_vocabulary(spark)
    long = "some words " * 20_000
    docs = [(1, long), (2, None), (3, "a b"), (3, "a b"), (4, "stays")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, leaves string")
    edits = [(1, 1, 50_000, 50_004, "new"), (1, 2, 0, 5, None), (2, 1, 0, 9, "made"), (3, 1, 1, 2, ""), (3, 2, None, 2, ""), (9, 1, 0, 0, "x")]
    steps = spark.createDataFrame(edits, "doc_id long, step int, start int, end int, replacement string")
    trees = tokencounts.with_token_trees(frame, vocabulary)
    rows = {r.doc_id: r for r in tokencounts.apply_edits(trees, steps, vocabulary).collect()}
    count = tokencounts.token_counter(vocabulary.value)
    assert rows[1].text == edited(long, [(50_000, 50_004, "new"), (0, 5, "")]) and rows[1].n_encoded < 4000
    assert (rows[2].text, rows[3].text, rows[4].text, rows[4].n_edits) == ("made", "ab", "stays", 0)
    assert all(r.n_tokens == count(r.text) for r in rows.values())
    assert tokencounts.apply_edits(trees, steps, vocabulary).count() == 5
    assert tokencounts.apply_edits(trees.limit(0), steps, vocabulary).count() == 0
