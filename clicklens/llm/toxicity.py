"""Toxic documents, found by a factorization machine over hashed terms.

A linear model adds up single words. The factorization machine also learns what pairs of terms mean together: each
term has a short vector, and the inner product of two vectors is the weight of their pair, so that an insult next to
the name of a group counts for more than both alone. Terms are words and word beginnings, which stand for stems
in any language, and each of them counts again as a second term where it is repeated in a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from clicklens.llm.textbytes import NO_LETTER, RangeHashes, flat, slices, words
from clicklens.sources.tables import read_table

TERM_BITS, FACTORS = 17, 4
#: Lengths in letters of the word beginnings that are terms of their own.
BEGINNINGS = (3, 5, 7)
#: Texts with at least this probability are called toxic.
THRESHOLD = 0.7


def terms(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text as (row, term) in row order; case is ignored and nulls are empty texts.

    Term ``2 * h`` says that a word or beginning with hash ``h`` occurs, ``2 * h + 1`` that it does so more than
    once. Hashes that ``known`` does not mark are left out.
    """
    data, offsets = flat(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")))
    starts, ends, first = words(data, offsets, NO_LETTER)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    is_head = (data & 0xC0) != 0x80
    heads, before = np.flatnonzero(is_head), np.concatenate([[0], np.cumsum(is_head)])
    hashes = RangeHashes(data)
    found = [(row << TERM_BITS) + (hashes(starts, ends) >> np.uint64(64 - TERM_BITS)).astype(np.int64)]
    for letters in BEGINNINGS:
        longer = before[ends] - before[starts] > letters
        cut = heads[before[starts[longer]] + letters]
        start_hash = hashes(starts[longer], cut) * np.uint64(2 * letters + 1)
        found.append((row[longer] << TERM_BITS) + (start_hash >> np.uint64(64 - TERM_BITS)).astype(np.int64))
    keys = np.concatenate(found)
    if known is not None:
        keys = keys[known[keys & ((1 << TERM_BITS) - 1)]]
    keys, count = np.unique(keys, return_counts=True)
    keys = np.sort(np.concatenate([2 * keys, 2 * keys[count > 1] + 1]))
    return keys >> (TERM_BITS + 1), keys & ((2 << TERM_BITS) - 1)


def margins(weights: np.ndarray, place: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of each text, the sums of its terms' weight rows, and these rows.

    The weights of all pairs of a text's terms add up to half the difference between the squared sum of their
    vectors and the sum of their squares.
    """
    rows = weights[place]
    sums = np.add.reduceat(rows, first, axis=0)
    squares = np.add.reduceat(rows[:, 1:] ** 2, first, axis=0)
    return sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(1) / 2, sums, rows


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def places(names: np.ndarray, row: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's weight rows: the constant one (0), then those of its terms that stand in ``names``."""
    at = np.minimum(np.searchsorted(names, term), max(len(names) - 1, 0))
    hit = names[at] == term if len(names) else np.zeros(len(term), bool)
    rows = np.concatenate([np.arange(n), row[hit]])
    order = np.argsort(rows, kind="stable")
    return np.concatenate([np.zeros(n, np.int64), at[hit] + 1])[order], np.searchsorted(rows[order], np.arange(n))


@dataclass
class FactorizationMachine:
    """Terms in use, in order, and for the constant and each term a linear weight and a vector."""

    names: np.ndarray
    weights: np.ndarray

    def known(self) -> np.ndarray:
        marks = np.zeros(1 << TERM_BITS, bool)
        marks[self.names >> 1] = True
        return marks

    def scores(self, column: pa.Array, known: np.ndarray) -> np.ndarray:
        place, first = places(self.names, *terms(column, known), len(column))
        return probability(margins(self.weights, place, first)[0])


def learn(row: np.ndarray, term: np.ndarray, truth: np.ndarray, steps: int = 400, penalty: float = 4e-3) -> FactorizationMachine:
    """Fit with Adam on batches of 256 texts; the penalty leaves only terms that tell the classes apart.

    Without any texts every score is close to 0.
    """
    names, count = np.unique(term, return_counts=True)
    names = names[count >= 5]
    n, size, batch = len(truth), len(names) + 1, 256
    random = np.random.default_rng(7)
    weights = np.zeros((size, 1 + FACTORS))
    if not n:
        weights[0, 0] = -30
        return FactorizationMachine(names, weights)
    place, first = places(names, row, term, n)
    ends = np.append(first[1:], len(place))
    weights[1:, 1:] = random.normal(0, 0.02, (size - 1, FACTORS))
    penalties = np.full(weights.shape, penalty)
    penalties[0] = 0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    queue = np.empty(0, np.int64)
    for t in range(1, steps + 1):
        if len(queue) < min(batch, n):
            queue = np.concatenate([queue, random.permutation(n)])
        some, queue = queue[:batch], queue[batch:]
        length = ends[some] - first[some]
        begin = np.cumsum(length) - length
        text = np.repeat(np.arange(len(some)), length)
        at = place[np.arange(len(text)) + (first[some] - begin)[text]]
        margin, sums, rows = margins(weights, at, begin)
        error = ((probability(margin) - truth[some]) / len(some))[text]
        slope = np.stack([np.bincount(at, error * part, size) for part in np.vstack([np.ones(len(at)), (sums[text] - rows)[:, 1:].T])], 1)
        slope[0, 1:] = 0
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        rate = 0.05 * (1 - t / (steps + 1)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-4)
        weights -= rate * mean / (1 - 0.9**t)
        weights = np.sign(weights) * np.maximum(abs(weights) - rate * penalties, 0)
    used = np.flatnonzero(weights[1:].any(1))
    return FactorizationMachine(names[used], weights[np.append(0, used + 1)])


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = 8000) -> FactorizationMachine:
    """Learn ``label`` (1 or 0) from at most ``sample`` rows of ``labels``, chosen by the hash of ``key``.

    Rows whose label or key is null don't count. The texts' distinct terms come to the driver, not the texts.
    """
    some = labels.where(F.col(label).isNotNull()).orderBy(F.xxhash64(key), label).limit(sample)
    some = some.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(some), "_key")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            row, term = terms(batch["_text"])
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(term, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["_order"], batch["_label"], lists], names=["order", "label", "terms"])

    schema = StructType([StructField("order", LongType()), StructField("label", IntegerType()), StructField("terms", ArrayType(IntegerType()))])
    found = rows.select(F.xxhash64("_key").alias("_order"), "_label", "_text").mapInArrow(extract, schema).toArrow()
    found = found.sort_by("order").combine_chunks()
    if not found.num_rows:
        return learn(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    lists = found["terms"].combine_chunks()
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return learn(row, lists.flatten().to_numpy().astype(np.int64), found["label"].to_numpy().astype(float))


def with_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic; a column of that name is replaced.

    Whole texts are judged, empty and null ones by the constant alone. Equal texts get equal scores.
    """
    kept = docs.select(*[c for c in docs.columns if c != score or c == text])
    others = [c for c in kept.columns if c != score]
    schema = StructType([*[kept.schema[c] for c in others], StructField(score, DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value.known()
        for batch in slices(batches, text):
            values = pa.array(sent.value.scores(batch[text], known))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], values], names=schema.names)

    return kept.mapInArrow(run, schema)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from two thirds of the labelled documents.

    ``held_out`` marks the third, chosen by checksum of ``doc_id``, whose labels were never looked at.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = fit(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    scored = with_toxicity(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
