"""A click model that is carried from day to day instead of being fitted on the whole archive again.

The model is a Bayesian logistic regression over a constant and the hashed slots. What it knows of a weight is a mean and a
precision. A day's observations move the means to where the day's loss and the distance from the old means, weighted with
the precisions, are least; the precisions then grow by what the day told. Each day needs only its own counts per slot
mask and the state before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BITS = 24


@dataclass(frozen=True)
class Beliefs:
    """Mean and precision of the constant's weight and of each slot's."""

    means: np.ndarray
    precisions: np.ndarray


def first_beliefs(precision: float = 1.0) -> Beliefs:
    return Beliefs(np.zeros(1 + NUM_BITS), np.full(1 + NUM_BITS, float(precision)))


@dataclass(frozen=True)
class Sums:
    """Loss, its slope and curvature, and the number of observations of one day at given weights."""

    loss: float
    slope: np.ndarray
    curvature: np.ndarray
    n_rows: int


def sums_at(counts: DataFrame, weights: np.ndarray) -> Sums:
    """Add up ``counts`` (``mask, label, weight``). Tasks send one number for each entry of the result, however many rows they have."""
    size = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size + size + 2)
        for batch in batches:
            mask, label, weight = (batch[c].to_numpy() for c in ("mask", "label", "weight"))
            x = np.ones((len(mask), size))
            x[:, 1:] = (mask[:, None] >> np.arange(size - 1)) & 1
            margin = x @ weights
            p = 1 / (1 + np.exp(-margin))
            curvature = (x * (weight * p * (1 - p))[:, None]).T @ x
            loss = weight @ np.logaddexp(0, np.where(label == 1, -margin, margin))
            total += np.concatenate([curvature.ravel(), x.T @ (weight * (p - label)), [loss, weight.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    parts = counts.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = parts.toArrow().sort_by("place")["value"].to_numpy()
    curvature, slope = found[: size * size].reshape(size, size), found[size * size : -2]
    return Sums(float(found[-2]), slope, curvature, int(round(found[-1])))


def update(beliefs: Beliefs, counts: DataFrame, tolerance: float = 1e-9, most_steps: int = 50) -> tuple[Beliefs, int, float]:
    """The beliefs after a day with these ``counts``, its number of observations, and their mean loss before it.

    Newton steps are halved where a whole one would not bring the sum down. It has one minimum, so they end there.
    """
    m, q = beliefs.means, beliefs.precisions
    goal = lambda w, sums: sums.loss + (q * (w - m) ** 2).sum() / 2
    w, here = m, sums_at(counts, m)
    before = here.loss / here.n_rows
    for _ in range(most_steps):
        step = np.linalg.solve(here.curvature + np.diag(q), here.slope + q * (w - m))
        if abs(step).max() < tolerance:
            break
        there = sums_at(counts, w - step)
        while goal(w - step, there) > goal(w, here) + 1e-9 * abs(goal(w, here)) and abs(step).max() > tolerance:
            step = step / 2
            there = sums_at(counts, w - step)
        w, here = w - step, there
    return Beliefs(w, q + np.diag(here.curvature)), here.n_rows, before
