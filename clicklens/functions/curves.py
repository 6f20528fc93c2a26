"""Areas of many growing precision-recall curves at once, as array operations inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa

from clicklens.session import ship_code_by_value

ship_code_by_value()

#: Points times cutoffs that are worked on at once.
CELLS = 1 << 18


def growing_areas(by: list[str], interval_ms: int, anchor: str, cutoffs: int = 1440) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: the area terms and positives of every curve at each of its cutoffs.

    The rows of a curve lie together, from the highest score down, each score's in time order. ``_first`` marks the first.
    A row tells a score's counts (``cum_pos``, ``cum_neg``) from cutoff ``_from`` on; cutoffs are numbered from 0, the one
    after ``_block``, and the curve ends with the last ``_to``. Rows with ``_higher`` stand for scores above the curve's part.
    No curve has more than ``cutoffs``. Only their sums are kept while its scores pass by, so memory does not grow with them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        begun = None
        for batch in batches:
            first, higher, score = (batch[c].to_numpy(zero_copy_only=False) for c in ("_first", "_higher", "_score"))
            new = first.copy()
            new[1:] |= (score[1:] != score[:-1]) | (higher[1:] != higher[:-1])
            starts = np.flatnonzero(new)
            if len(starts):  # all scores before the last one that begins here are whole
                begun = yield from areas([*held, batch.slice(0, starts[-1])], begun, not first[starts[-1]])
                held = [batch.slice(starts[-1])]
            else:
                held.append(batch)
        yield from areas(held, begun, False)

    def areas(parts: list[pa.RecordBatch], begun: tuple | None, goes_on: bool) -> Generator[pa.RecordBatch, None, tuple | None]:
        """Yield the curves that end here. ``begun`` is what an earlier call returned of the first one, ``goes_on`` if the last has more scores."""
        if not sum(map(len, parts)):
            return begun
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: rows[name].to_numpy()
        first, higher, score, at = column("_first").copy(), column("_higher"), column("_score").view(np.int64), column("_from")
        first[0] = True
        starts = np.flatnonzero(first)
        new = first.copy()
        new[1:] |= (score[1:] != score[:-1]) | (higher[1:] != higher[:-1])
        point = np.cumsum(new) - 1
        # what each row adds to the positives and to all rows of its score
        rise = np.stack([column("cum_pos"), column("cum_pos") + column("cum_neg")]).astype(float)
        rise[:, 1:] -= np.where(new[1:], 0, rise[:, :-1])
        curve, own, lowest = (np.cumsum(first) - 1)[new], ~higher[new], np.flatnonzero(first[new])
        begins, ends = np.minimum.reduceat(at, starts), np.maximum.reduceat(column("_to"), starts)
        block = column("_block")[starts]
        if begun:
            begins[0], ends[0] = min(begins[0], begun[0]), max(ends[0], begun[1])
        # of the last curve at each cutoff: positives and rows of all scores so far, area terms and own positives
        left = np.zeros((4, cutoffs))
        order = np.argsort(at, kind="stable")
        times = at[order]
        now = np.zeros((2, len(curve)))
        width = max(1, CELLS // len(curve))
        for low in range(int(begins.min()), int(ends.max()) + 1, width):
            slots = np.arange(low, min(low + width, int(ends.max()) + 1))
            added = order[np.searchsorted(times, low):np.searchsorted(times, slots[-1], side="right")]
            counts = np.zeros((2, len(slots), len(curve)))
            counts[:, at[added] - low, point[added]] = rise[:, added]
            counts[:, 0] += now
            np.cumsum(counts, axis=1, out=counts)
            now = counts[:, -1].copy()
            sums = np.cumsum(counts, axis=2)
            outside = sums[:, :, lowest] - counts[:, :, lowest]  # of the curves before each one
            if begun:
                outside[:, :, 0] -= begun[2][:2, slots]
            slot, place = np.nonzero((counts[0] > 0) & own)
            of = curve[place]
            pos, here = counts[:, slot, place]
            tp, seen = sums[:, slot, place] - outside[:, slot, of]
            precision, before = tp / seen, seen - here
            start = 1.0 if anchor == "one" else precision
            terms = pos * (precision + np.where(before > 0, (tp - pos) / np.maximum(before, 1), start))
            total = lambda values: np.bincount(slot * len(starts) + of, values, len(slots) * len(starts)).reshape(len(slots), -1).astype(float)
            found_terms, found_pos = total(terms), total(pos)
            if begun:
                found_terms[:, 0] += begun[2][2, slots]
                found_pos[:, 0] += begun[2][3, slots]
            live = (slots[:, None] >= begins) & (slots[:, None] <= ends)
            if goes_on:
                left[:, slots] = *(sums[:, :, -1] - outside[:, :, -1]), found_terms[:, -1], found_pos[:, -1]
                live[:, -1] = False
            slot_out, curve_out = np.nonzero(live)
            kept = pa.array(starts[curve_out])
            found = {name: rows[name].take(kept) for name in by} | {
                "timestamp": pa.array(block[curve_out] + (slots[slot_out] + 1) * interval_ms),
                "_terms": pa.array(found_terms[live], pa.float64()),
                "_positives": pa.array(found_pos[live], pa.float64()),
            }
            yield from pa.table(found).to_batches()
        left[:, slots[-1] + 1:] = left[:, slots[-1], None]
        return (begins[-1], ends[-1], left) if goes_on else None

    return run
