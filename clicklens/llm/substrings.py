"""Exact removal of byte strings that an earlier document has too, with range-partitioned suffixes.

Every string of 50 bytes contains an anchor: the 20-byte string in it that hashes smallest. Strings that follow
each other mostly share their anchor and travel together, as one stretch. Anchors that a single document has
are dropped first. The stretches of all others are suffixes to be sorted: splitters sampled from their leading
bytes deal them out by range, and each range sorts its strings by multikey quicksort, 8 bytes at a time,
setting aside what has become unique. All strings with one anchor lie in one range, so no match crosses a
boundary. Documents travel in blocks of a few MB, which keep one copy of what they repeat themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.frames import written
from clicklens.llm.textbytes import RangeHashes, flat, slices, window_minima
from clicklens.sources.tables import read_table

LENGTH, ANCHOR = 50, 20
BLOCK_BYTES, KEY_RANGE_BYTES, SUFFIX_RANGE_BYTES = 2 << 20, 16 << 20, 8 << 20
#: The splitters are sampled from this many blocks and anchors in each.
SAMPLE_BLOCKS, SAMPLE_ANCHORS = 16, 4096


def pack(array: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(array).tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def joined(parts: list[bytes] | None, kind: type) -> np.ndarray:
    return np.concatenate([unpack(p, kind) for p in parts]) if parts else np.empty(0, kind)


def blocks(docs: DataFrame) -> DataFrame:
    """Pack ``id`` and ``text`` into rows of a few MB: ids, text offsets and all bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            data, offsets = flat(batch["text"])
            row = [[number], [pack(batch["id"].to_numpy())], [pack(offsets)], [pack(data)], [len(data)]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], names=["block", "ids", "offsets", "data", "size"])
            number += 1

    return docs.mapInArrow(run, "block long, ids binary, offsets binary, data binary, size long")


class Stretches:
    """Runs of 50-byte strings with one anchor: first and last start, anchor place and hash, content hash, document."""

    def __init__(self, row: dict):
        self.data, self.offsets = unpack(row["data"], np.uint8), unpack(row["offsets"], np.int64)
        self.ids = unpack(row["ids"], np.int64)
        n = len(self.data) - LENGTH + 1
        if n <= 0:
            self.first = self.last = self.anchor = self.doc = np.empty(0, np.int64)
            self.key = self.content = np.empty(0, np.uint64)
            return
        hashes = RangeHashes(self.data)
        grams = hashes.rolling(ANCHOR) if len(self.data) > ANCHOR else hashes(np.array([0]), np.array([ANCHOR]))
        grams = np.append(grams, hashes(np.array([len(self.data) - ANCHOR]), np.array([len(self.data)])))[: len(self.data) - ANCHOR + 1]
        anchor = window_minima(grams, LENGTH - ANCHOR + 1)
        ends = self.offsets[1:]
        new = np.ones(n, bool)
        new[1:] = anchor[1:] != anchor[:-1]
        new[self.offsets[self.offsets < n]] = True
        over = np.maximum(ends - LENGTH + 1, 0)  # strings from here on would cross the end of their document
        new[over[over < n]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        doc = np.searchsorted(ends, first, "right")
        inside = first + LENGTH <= ends[doc]
        self.first, self.last, self.doc = first[inside], last[inside], doc[inside]
        self.anchor = anchor[self.first]
        self.key = grams[self.anchor]
        self.content = hashes(self.first, self.last + LENGTH) ^ (self.anchor - self.first).astype(np.uint64)

    def leading(self, places: np.ndarray) -> np.ndarray:
        """The 8 bytes at each place as one number that sorts like them."""
        return eight_bytes(self.data)[places].astype(np.uint64)

    def smallest(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One stretch of each content, with the smallest id that has it, and every stretch's place among them."""
        order = np.lexsort((self.ids[self.doc], self.content))
        new = np.append(True, self.content[order][1:] != self.content[order][:-1])[: len(order)]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return order[new], self.ids[self.doc[order[new]]], place


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """A view of the 8 bytes from every place on as big-endian numbers."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", np.ascontiguousarray(data), strides=(1,))


def anchor_keys(packed: DataFrame, ranges: int) -> DataFrame:
    """The distinct anchors of each block, by range of their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.unique(Stretches(row).key)
                part = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                names, starts = np.unique(part, return_index=True)
                sent = [k.tobytes() for k in np.split(keys, starts[1:])] if len(keys) else []
                columns = [pa.array(names.astype(np.int64)), pa.array([row["block"]] * len(names), pa.int64()), pa.array(sent, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "keys"])

    return packed.mapInArrow(run, "part long, block long, keys binary")


def met_elsewhere(group: pa.Table) -> pa.Table:
    """For each block of a range, the keys that other blocks have too."""
    keys = [np.frombuffer(k.as_py(), np.uint64) for k in group["keys"]]
    names, counts = np.unique(np.concatenate(keys), return_counts=True)
    common = names[counts > 1]
    kept = [k[np.isin(k, common, assume_unique=True)] for k in keys]
    return pa.table([group["block"], pa.array([pack(k) for k in kept], pa.binary())], names=["block", "keys"])


def suffixes(packed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """The stretches whose anchor another document has, one of each content and block, by range of leading bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                s = Stretches(row)
                pairs = np.unique(np.stack([s.key, s.doc.astype(np.uint64)], 1), axis=0)[:, 0] if len(s.key) else s.key
                here = pairs[1:][pairs[1:] == pairs[:-1]]
                at, ids, _ = s.smallest()
                shared = np.isin(s.key[at], np.concatenate([here, joined(row["keys"], np.uint64)]))
                at, ids = at[shared], ids[shared]
                part = np.searchsorted(splitters, s.leading(s.anchor[at]), "right")
                order = np.argsort(part, kind="stable")
                at, ids, part = at[order], ids[order], part[order]
                names, starts = np.unique(part, return_index=True)
                out = []
                for a, b in zip(starts, [*starts[1:], len(part)]):
                    x = at[a:b]
                    size = s.last[x] - s.first[x] + LENGTH
                    begin = np.cumsum(size) - size
                    text = s.data[np.arange(size.sum()) + np.repeat(s.first[x] - begin, size)]
                    arrays = (s.key[x], s.content[x], ids[a:b], size.astype(np.uint8), text)
                    out.append((int(part[a]), row["block"], *map(pack, arrays)))
                kinds = [pa.int64()] * 2 + [pa.binary()] * 5
                columns = [pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "key", "content", "ids", "sizes", "text"])

    return packed.mapInArrow(run, "part long, block long, key binary, content binary, ids binary, sizes binary, text binary")


def equal_strings(text: np.ndarray, places: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the strings at ``places``: indexes of those that have equals, and the start of each run.

    Strings of different ``group`` are never equal. Each pass sorts by the next 8 bytes what is still tied.
    """
    words, live = eight_bytes(text), np.arange(len(places))
    starts = np.empty(0, np.int64)
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        word = words[places[live] + depth].astype(np.uint64)
        order = np.lexsort((word, group))
        live, word, group = live[order], word[order], group[order]
        new = np.ones(len(live), bool)
        new[1:] = (group[1:] != group[:-1]) | (word[1:] != word[:-1])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(live)))
        tied = np.repeat(sizes > 1, sizes)
        live, group = live[tied], np.repeat(np.arange(len(starts)), sizes)[tied]
        starts = np.cumsum(sizes[sizes > 1]) - sizes[sizes > 1]
    return live, starts


def earlier(group: pa.Table) -> pa.Table:
    """For each block of a range: which strings of its stretches an earlier document has, and the first such one."""
    lists = {c: [unpack(v.as_py(), k) for v in group[c]] for c, k in (("key", np.uint64), ("content", np.uint64), ("ids", np.int64), ("sizes", np.uint8), ("text", np.uint8))}
    entries = np.array([len(k) for k in lists["key"]])
    key, content, ids, text = (np.concatenate(lists[c]) for c in ("key", "content", "ids", "text"))
    size = np.concatenate(lists["sizes"]).astype(np.int64)
    begin = np.cumsum(size) - size
    order = np.lexsort((ids, content))
    new = np.append(True, content[order][1:] != content[order][:-1])[: len(order)]
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    one = order[new]  # one stretch of each content, with its smallest id
    strings = size[one] - LENGTH + 1
    offset = np.cumsum(strings) - strings
    least = np.repeat(ids[one], strings)
    _, anchor, users = np.unique(key[one], return_inverse=True, return_counts=True)
    open_ = np.flatnonzero(np.repeat(users[anchor] > 1, strings))
    if len(open_):
        owner = np.repeat(np.arange(len(one)), strings)[open_]
        live, starts = equal_strings(text, begin[one][owner] + open_ - offset[owner], anchor[owner])
        if len(live):
            at = open_[live]
            least[at] = np.repeat(np.minimum.reduceat(least[at], starts), np.diff(np.append(starts, len(at))))
    cut = np.ones(len(least), bool)
    cut[1:] = least[1:] != least[:-1]
    cut[offset] = True
    run = np.flatnonzero(cut)
    run_end = np.append(run[1:], len(least))
    first_run = np.searchsorted(run, offset)
    runs = np.diff(np.append(first_run, len(run)))
    entry = np.repeat(np.arange(len(of)), runs[of])
    each = np.arange(len(entry)) - np.repeat(np.cumsum(runs[of]) - runs[of], runs[of]) + first_run[of[entry]]
    told = least[run[each]] < ids[entry]
    entry, each = entry[told], each[told]
    start, end = run[each] - offset[of[entry]], run_end[each] - offset[of[entry]]
    row = np.repeat(np.arange(len(entries)), entries)[entry]
    cuts = np.searchsorted(row, np.arange(1, len(entries)))
    packed = [pa.array([pack(p) for p in np.split(v, cuts)], pa.binary()) for v in (content[entry], start.astype(np.uint8), end.astype(np.uint8), least[run[each]])]
    return pa.table([group["block"], *packed], names=["block", "content", "start", "end", "least"])


def removals(packed: DataFrame) -> DataFrame:
    """The verdict on every document of the blocks, which hold what other blocks say about their stretches."""

    def covered(row: dict) -> tuple[Stretches, np.ndarray]:
        s = Stretches(row)
        depth = np.zeros(len(s.data) + 1, np.int64)
        if not len(s.first):
            return s, depth[:-1] > 0

        def mark(first: np.ndarray, last: np.ndarray) -> None:
            np.add.at(depth, first, 1)
            np.add.at(depth, last + LENGTH, -1)

        _, least, place = s.smallest()
        own = s.ids[s.doc]
        again = least[place] < own
        mark(s.first[again], s.last[again])
        content = joined(row["content"], np.uint64)
        start, end, before = (joined(row[c], k).astype(np.int64) for c, k in (("start", np.uint8), ("end", np.uint8), ("least", np.int64)))
        order = np.argsort(content, kind="stable")
        content, start, end, before = content[order], start[order], end[order], before[order]
        low, high = np.searchsorted(content, s.content), np.searchsorted(content, s.content, "right")
        stretch = np.repeat(np.arange(len(low)), high - low)
        told = np.arange(len(stretch)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[stretch]
        valid = before[told] < own[stretch]
        stretch, told = stretch[valid], told[valid]
        mark(s.first[stretch] + start[told], s.first[stretch] + end[told] - 1)
        return s, np.cumsum(depth)[:-1] > 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                s, gone = covered(row)
                out = []
                for i, (a, b) in enumerate(zip(s.offsets[:-1], s.offsets[1:])):
                    out_of = gone[a:b]
                    spans = int(np.count_nonzero(out_of[1:] & ~out_of[:-1])) + int(b > a and out_of[0])
                    out.append((int(s.ids[i]), int(b - a), int(out_of.sum()), spans, sha256(s.data[a:b][~out_of].tobytes()).hexdigest(), pack(np.flatnonzero(np.diff(out_of, prepend=False, append=False)))))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                columns = [pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "edges"])

    return packed.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, edges binary")


def sampled_splitters(packed: DataFrame, ranges: int) -> np.ndarray:
    """Cut the leading bytes of anchors into ranges of equal weight, judged by a bounded sample of the blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                s = Stretches(row)
                some = np.linspace(0, len(s.anchor) - 1, min(SAMPLE_ANCHORS, len(s.anchor))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([s.leading(s.anchor[some]).tobytes()], pa.binary())], names=["leading"])

    chosen = packed.where("size >= 50").select("block").orderBy(F.xxhash64("block")).limit(SAMPLE_BLOCKS).collect()
    sample = packed.where(F.col("block").isin([r.block for r in chosen])).mapInArrow(run, "leading binary")
    leading = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(r.leading, np.uint64) for r in sample.collect())]))
    return np.unique(leading[np.linspace(0, len(leading), ranges, endpoint=False).astype(np.int64)[1:]]) if len(leading) else leading


def repeated_substrings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every document: which bytes lie in a 50-byte string that also starts in a document of a smaller key.

    Per row of ``docs``: its ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` (of
    the other bytes) and ``edges`` (packed places where removal starts and stops). Strings are judged on the input.
    Null texts are empty. Repeated rows have one key and so never remove each other.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    packed = written(blocks(rows), "blocks")
    total = packed.agg(F.sum("size")).first()[0] or 0
    keys = anchor_keys(packed.select("block", "ids", "offsets", "data"), total // KEY_RANGE_BYTES + 1)
    shared = written(keys.groupBy("part").applyInArrow(met_elsewhere, "block long, keys binary"), "anchors")
    told = shared.groupBy("block").agg(F.collect_list("keys").alias("keys"))
    splitters = sampled_splitters(packed, total // SUFFIX_RANGE_BYTES + 1)
    sent = suffixes(packed.join(told, "block", "left"), splitters)
    kinds = "block long, content binary, start binary, end binary, least binary"
    found = written(sent.groupBy("part").applyInArrow(earlier, kinds), "earlier")
    lists = [F.collect_list(c).alias(c) for c in ("content", "start", "end", "least")]
    return removals(packed.join(found.groupBy("block").agg(*lists), "block", "left")).withColumnRenamed("id", key)


def document_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What exact substring removal takes from each document, and a digest of the rest."""
    return repeated_substrings(read_table(spark, sf_dir, "documents")).drop("edges")
