"""Click models for every day at once, each fitted on all observations before its day.

All models take their Newton steps together. A step is one job over the counts of each slot mask: a task adds up, for
every model, the slope and curvature of its loss, so that the number of jobs does not grow with the number of days.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.model import Fit
from clicklens.session import materialize

NUM_BITS = 24
SIZE = NUM_BITS + 1
#: Numbers per model: curvature, slope and loss.
SUMS = SIZE * SIZE + SIZE + 1
#: Masks times models that a task works on at once.
CELLS = 1 << 20


def daily_sums(masks: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Curvature, slope and loss of every model (a row of ``weights``) over the observations before its day.

    ``masks`` has ``mask`` and ``seen``: the ``model`` that first counts them, ``n`` observations and ``pos`` clicks.
    """
    models = len(weights)

    def add(mask: np.ndarray, n: np.ndarray, pos: np.ndarray) -> np.ndarray:
        x = np.ones((len(mask), SIZE))
        x[:, 1:] = (mask[:, None] >> np.arange(NUM_BITS)) & 1
        margin = x @ weights.T
        p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
        squares = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
        loss = (n * np.logaddexp(0, margin) - pos * margin).sum(0)
        return np.hstack([(n * p * (1 - p)).T @ squares, (n * p - pos).T @ x, loss[:, None]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, SUMS))
        block = max(1, CELLS // max(models, SIZE * SIZE))
        for batch in batches:
            for at in range(0, len(batch), block):
                part = batch.slice(at, block)
                seen = part["seen"].flatten()
                row = np.repeat(np.arange(len(part)), part["seen"].value_lengths().to_numpy())
                n, pos = np.zeros((2, len(part), models))
                np.add.at(n, (row, seen.field("model").to_numpy()), seen.field("n").to_numpy())
                np.add.at(pos, (row, seen.field("model").to_numpy()), seen.field("pos").to_numpy())
                total += add(part["mask"].to_numpy(), n.cumsum(1), pos.cumsum(1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    parts = masks.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return parts.toArrow().sort_by("place")["value"].to_numpy().reshape(models, SUMS)


def newton_steps(sums: np.ndarray) -> np.ndarray:
    """Each model's next step; none in directions that its observations say nothing about."""
    curvature = sums[:, : SIZE * SIZE].reshape(-1, SIZE, SIZE)
    slope = sums[:, SIZE * SIZE : -1]
    steps = (np.linalg.pinv(curvature, rcond=1e-12, hermitian=True) @ slope[:, :, None])[:, :, 0]
    ended = (steps * slope).sum(1) <= 1e-13 * np.maximum(sums[:, -1], 1e-300)
    return np.where(ended[:, None], 0.0, steps)


def fit_daily(counts: DataFrame, most_steps: int = 60) -> tuple[list[int], dict[int, Fit]]:
    """All days of ``counts`` (``day, mask, label, weight``), and a model for each that has both labels before it.

    Equivalent to ``train_classifier`` on the observations before each day. Steps that don't lower a model's loss are halved.
    """
    counts = materialize(counts)
    clicks = F.col("weight") * F.col("label")
    totals = counts.groupBy("day").agg(F.sum("weight").alias("n"), F.sum(clicks).alias("pos")).orderBy("day").collect()
    days = [row.day for row in totals]
    n, pos = (np.cumsum([0.0, *[row[k] for row in totals]])[:-1] for k in ("n", "pos"))
    models = [k for k in range(len(days)) if 0 < pos[k] < n[k]]
    if not models:
        return days, {}
    # a day's observations count from the first model after it on
    first = [sum(m <= k for m in models) for k in range(len(days))]
    known = counts.sparkSession.createDataFrame([(d, m) for d, m in zip(days, first) if m < len(models)], "day bigint, model int")
    per_model = counts.join(F.broadcast(known), "day").groupBy("mask", "model").agg(F.sum("weight").alias("n"), F.sum(clicks).alias("pos"))
    masks = materialize(per_model.groupBy("mask").agg(F.collect_list(F.struct("model", "n", "pos")).alias("seen")))

    weights = np.zeros((len(models), SIZE))
    here = daily_sums(masks, weights)
    steps = newton_steps(here)
    for _ in range(most_steps):
        if not steps.any():
            break
        there = daily_sums(masks, weights - steps)
        lower = there[:, -1] <= here[:, -1] * (1 + 1e-14)
        weights = np.where(lower[:, None], weights - steps, weights)
        here = np.where(lower[:, None], there, here)
        steps = np.where(lower[:, None], newton_steps(here), steps / 2)
        steps[abs(steps).max(1) < 1e-12] = 0
    ended = int(time.time() * 1000)
    fits = {
        days[k]: Fit(float(w[0]), tuple(w[1:].tolist()), int(n[k]), int(pos[k]), ended) for k, w in zip(models, weights)
    }
    return days, fits
