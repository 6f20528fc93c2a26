"""A small text classifier: hashed distinct words and the text's shape, with softmax regression.

Features are computed where the texts are; the fit uses a bounded sample of labelled rows on the driver, and
the fitted weights, of fixed size, go to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from clicklens.llm.textbytes import NO_LETTER, RangeHashes, flat, slices, words

WORD_BITS, BINS = 18, 16
#: Byte classes whose shares describe a text's shape.
SHAPES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>", b"!", b"0123456789", b" \t\n\r", b"@/\\_=+~^{}[]"]
WIDTH = (1 << WORD_BITS) + BINS * (len(SHAPES) + 2)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all rows in row order, each row's first place among them, and each row's words."""
    data, offsets = flat(column)
    tables = [np.isin(np.arange(256), list(s)) for s in SHAPES]
    lower, low_offsets = flat(pc.utf8_lower(column.fill_null("")))
    starts, ends, first = words(lower, low_offsets, NO_LETTER)
    hashes = RangeHashes(lower)(starts, ends)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    index = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    length = np.maximum(np.diff(offsets), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(t[data])])[offsets]) / length for t in tables]
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))[: max(len(hashes) - 1, 0)]
    count = np.diff(first)
    shares.append((again[first[1:]] - again[first[:-1]]) / np.maximum(count, 1))
    bins = [np.minimum(np.sqrt(s) * BINS, BINS - 1) for s in shares] + [np.minimum(np.log2(count + 1), BINS - 1)]
    shape = np.stack([(1 << WORD_BITS) + BINS * k + b.astype(np.int64) for k, b in enumerate(bins)], 1)
    rows = np.arange(len(column)).repeat(len(bins))
    keys = np.unique(np.concatenate([row * WIDTH + index, rows * WIDTH + shape.ravel()]))
    return keys % WIDTH, np.searchsorted(keys, np.arange(len(column)) * WIDTH), count


@dataclass
class TextClassifier:
    """Fitted weights, one column for each class in ``classes``."""

    classes: list
    weights: np.ndarray

    def posteriors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Class probabilities of each text, and its number of words."""
        index, first, count = features(column)
        return softmax(np.add.reduceat(self.weights[index], first, axis=0)), count


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def fit(
    labelled: DataFrame, text: str, label: str, sample: int = 8000, steps: int = 200, penalty: float = 2e-4
) -> TextClassifier:
    """Fit on at most ``sample`` labelled rows, taken by the hash of their text; rows without a label don't count.

    With no labelled rows at all the classifier knows the one class None.
    """
    known = labelled.where(F.col(label).isNotNull()).select(F.coalesce(text, F.lit("")).alias("text"), F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("text", "label")).limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            index, first, _ = features(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array([*first, len(index)], pa.int32()), pa.array(index, pa.int64()))
            yield pa.RecordBatch.from_arrays([lists, batch["label"]], names=["index", "label"])

    schema = StructType([StructField("index", ArrayType(LongType())), known.schema["label"]])
    rows = chosen.mapInArrow(extract, schema).toArrow()
    classes = sorted(set(rows["label"].to_pylist())) or [None]
    weights = np.zeros((WIDTH, len(classes)), np.float32)
    if len(classes) < 2:
        return TextClassifier(classes, weights)
    lists = rows["index"].combine_chunks()
    index, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    truth = np.array([classes.index(x) for x in rows["label"].to_pylist()])
    row = np.repeat(np.arange(len(sizes)), sizes)
    keep = (np.bincount(index, minlength=WIDTH) >= 5)[index]
    names, place = np.unique(index[keep], return_inverse=True)
    row = row[keep]
    goal = np.eye(len(classes))[truth]
    is_word = (names < 1 << WORD_BITS)[:, None]
    w, m, v = (np.zeros((len(names), len(classes))) for _ in range(3))
    for t in range(1, steps + 1):  # Adam on the whole sample; the penalty leaves only words that tell classes apart
        scores = np.stack([np.bincount(row, w[place, k], len(sizes)) for k in range(len(classes))], 1)
        error = (softmax(scores) - goal) / len(sizes)
        slope = np.stack([np.bincount(place, error[row, k], len(names)) for k in range(len(classes))], 1)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        rate = 0.1 * (1 - t / (steps + 1)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-4)
        w -= rate * m / (1 - 0.9**t)
        w = np.where(is_word, np.sign(w) * np.maximum(abs(w) - rate * penalty, 0), w)
    weights[names] = w
    return TextClassifier(classes, weights)


def classify(docs: DataFrame, model: TextClassifier, text: str, posteriors: str, n_words: str) -> DataFrame:
    """Add each text's class probabilities, in the order of ``model.classes``, and its number of words.

    Columns of these names are replaced. Null texts count as empty ones.
    """
    kept = docs.drop(posteriors, n_words)
    schema = StructType([*kept.schema.fields, StructField(posteriors, ArrayType(DoubleType())), StructField(n_words, LongType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            p, count = sent.value.posteriors(batch[text])
            offsets = pa.array(np.arange(len(p) + 1) * p.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(p.ravel().astype(float)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(count, pa.int64())], names=schema.names)

    return kept.mapInArrow(run, schema)
