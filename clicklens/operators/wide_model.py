"""The click model over any number of hash slots, fitted on slots packed as bits.

A row of 4,096 slots takes 512 bytes, where a vector of its set slots takes over 10,000, so a long log can be read again
for every step of the fit. Each step is one job: a task unpacks a few rows at a time and adds up the slope of the loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.session import ship_code_by_value

ship_code_by_value()

#: Slots that a task unpacks at once.
CELLS = 1 << 19
#: Earlier steps from which the fit estimates the curvature.
MEMORY = 10


def _packed(bits: pa.Array, num_bits: int) -> np.ndarray:
    """The bytes of each row of a binary column."""
    width = -(-num_bits // 8)
    ends = np.frombuffer(bits.buffers()[1], dtype=np.int32)[bits.offset:]
    return np.frombuffer(bits.buffers()[2], dtype=np.uint8)[ends[0]:ends[0] + len(bits) * width].reshape(len(bits), width)


def loss_sums(rows: DataFrame, intercept: float, weights: np.ndarray) -> np.ndarray:
    """Sums over ``rows`` (``label, bits``): number, loss, slope and curvature by the intercept, then both by each weight."""
    num_bits = len(weights)
    block = max(1, CELLS // num_bits)
    single = weights.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, by_weight = np.zeros(4), np.zeros((2, num_bits))
        for batch in batches:
            if not len(batch):
                continue
            packed, labels = _packed(batch["bits"], num_bits), batch["label"].to_numpy()
            for at in range(0, len(batch), block):
                x = np.unpackbits(packed[at:at + block], axis=1, count=num_bits, bitorder="little").astype(np.float32)
                y = labels[at:at + block]
                margin = intercept + (x @ single).astype(float)
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                slope, curvature = p - y, p * (1 - p)
                whole += len(y), (np.logaddexp(0, margin) - y * margin).sum(), slope.sum(), curvature.sum()
                by_weight += np.stack([slope, curvature]).astype(np.float32) @ x
        total = np.concatenate([whole, by_weight.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = rows.select("label", "bits").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return parts.toArrow().sort_by("place")["value"].to_numpy()


def fit_wide(rows: DataFrame, num_bits: int, penalty: float, max_iter: int = 200, tol: float = 1e-9) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimize the mean log loss + ``penalty`` / 2 * sum of squared weights (L-BFGS).

    Slots are centered during the fit, which leaves the optimum as it is and lets the intercept move on its own.
    """
    center = np.zeros(num_bits)

    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss and slope at ``point`` (centered intercept, weights), and the sums they come from."""
        weights = point[1:]
        sums = loss_sums(rows, point[0] - weights @ center, weights)
        mean = sums[1:] / sums[0]
        slope = np.concatenate([mean[1:2], mean[3:3 + num_bits] - center * mean[1] + penalty * weights])
        return mean[0] + penalty / 2 * weights @ weights, slope, mean

    point = np.zeros(num_bits + 1)
    loss, slope, mean = at(point)
    # all curvatures are equal here, so their shares are the slots' means
    center = mean[3 + num_bits:] / mean[2]
    slope[1:] -= center * mean[1]
    scale = 1 / np.concatenate([mean[2:3], penalty + mean[2] * center * (1 - center) + 1e-12])
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction = -_inverse_curvature(slope, steps, scale)
        length, fall = 1.0, slope @ direction
        if -fall <= tol * loss:
            break
        new_loss, new_slope, _ = at(point + direction)
        while new_loss > loss + 1e-4 * length * fall and length > 1e-6:
            length /= 2
            new_loss, new_slope, _ = at(point + length * direction)
        if new_loss >= loss:
            break
        if direction @ (new_slope - slope) > 0:
            steps = [*steps, (length * direction, new_slope - slope)][-MEMORY:]
        point, loss, slope = point + length * direction, new_loss, new_slope
    return float(point[0] - point[1:] @ center), point[1:]


def _inverse_curvature(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]], scale: np.ndarray) -> np.ndarray:
    """``slope`` times the inverse curvature that the last ``steps`` (moves and changes of slope) suggest."""
    found, shares = slope.copy(), []
    for move, change in reversed(steps):
        shares.append((move @ found) / (move @ change))
        found -= shares[-1] * change
    found *= scale
    for (move, change), share in zip(steps, reversed(shares)):
        found += (share - (change @ found) / (move @ change)) * move
    return found


def with_margin(rows: DataFrame, intercept: float, weights: np.ndarray) -> DataFrame:
    """``label, margin`` of ``rows`` (``label, bits``). Equal slots give exactly equal margins."""
    num_bits = len(weights)
    width = -(-num_bits // 8)
    by_byte = np.zeros(width * 8)
    by_byte[:num_bits] = weights
    values = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    block = max(1, CELLS // num_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = by_byte.reshape(width, 8) @ values.T  # what each value of each byte adds
        for batch in batches:
            margins = np.zeros(len(batch))
            packed = _packed(batch["bits"], num_bits) if len(batch) else None
            for at in range(0, len(batch), block):
                margins[at:at + block] = intercept + tables[np.arange(width), packed[at:at + block]].sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(margins)], names=["label", "margin"])

    return rows.select("label", "bits").mapInArrow(run, "label double, margin double")
