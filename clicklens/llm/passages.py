"""Fuzzy passages that repeat across documents, by collinear chaining.

Documents share keys: shingles of 5 words, and of 10, that their hash selects, whatever stands around them. Every
key is matched with the first document that has it and with the last one before, never with all. Two short keys or
one long key in common name a source, even when all other phrases of the passage were first used elsewhere. The stretches of both
documents around such keys are then compared by all their 5-word shingles. Matches that keep their order are
chained, with costs for gaps, through a Fenwick tree of prefix maxima. Each chain is aligned word by word, and
aligned stretches of one document that touch form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.frames import written
from clicklens.llm.textbytes import BASE, RangeHashes, flat, shingles, slices, words
from clicklens.sources.tables import read_table

SEED_WORDS = 5
#: Words of a key, and one in how many such shingles is a key.
KEYS = {SEED_WORDS: 3, 10: 6}
#: Bytes of a key beside its shard, and of the texts whose keys are sent together.
KEY_BYTES, BLOCK_BYTES = 5, 8 << 20
#: Words that a repeated passage has at least, and the share of them that agree with their source.
MIN_WORDS, SIMILARITY = 50, 0.8
#: Cost of a skipped word against 5 points for a seed; longest gap inside a chain; words looked at beyond its ends.
GAP_COST, MAX_GAP, MARGIN = 0.05, 40, 50


def keys_of(batch: pa.RecordBatch, shard_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The keys of all texts, sorted by key, ``id`` and word position, and whether each is a long one.

    Keys keep as many bits of their hash as tell a shard's keys apart. A key that comes again within 50 words is
    left out there, so that a text of one repeated word has few keys.
    """
    data, offsets = flat(pc.utf8_lower(batch["text"]))
    starts, ends, first = words(data, offsets)
    of_words = RangeHashes(data)(starts, ends)
    keys, places, long = [], [], []
    for width, every in KEYS.items():
        hashes, index = shingles(of_words, first, width)
        picked = hashes % np.uint64(every) == 0
        keys.append(hashes[picked] >> np.uint64(64 - 8 * KEY_BYTES - shard_bits))
        places.append(index[picked])
        long.append(np.full(len(places[-1]), width > SEED_WORDS))
    key, place, long = (np.concatenate(x) for x in (keys, places, long))
    row = np.searchsorted(first, place, "right") - 1
    at, ids = place - first[row], batch["id"].to_numpy()[row]
    order = np.lexsort((at, ids, key))
    key, ids, at, long = key[order], ids[order], at[order], long[order]
    near = np.zeros(len(key), bool)
    near[1:] = (key[1:] == key[:-1]) & (ids[1:] == ids[:-1]) & (at[1:] - at[:-1] < MIN_WORDS)
    return key[~near], ids[~near], at[~near], long[~near]


def starts_of(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted values is the first of its kind."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of the values, all lowest bytes first; bytes that hardly vary then compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(columns: list[bytes], width: int) -> np.ndarray:
    """The values of several packed columns."""
    out = np.zeros((sum(map(len, columns)) // width, 8), np.uint8)
    out[:, :width] = np.concatenate([np.frombuffer(c, np.uint8).reshape(width, -1).T for c in columns])
    return out.view("<i8").ravel()


def key_holders(rows: DataFrame, shard_bits: int) -> DataFrame:
    """Match every key with earlier documents that have it: the first one, and the last one before.

    Each block of texts sends only its first and its last holder of a key, in packed columns, to the key's shard, so
    no shard grows with the number of documents that share a phrase. Rows with an ``id`` are matches of a block's first holders.
    Rows with a ``key`` name its first holder, for keys that some block has more than once; see ``later_holders``.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            key, ids, at, long = keys_of(batch, shard_bits)
            new = starts_of(key)
            last = np.append(new[1:], True)[: len(key)]
            ends = np.flatnonzero(new | last)
            key, values = key[ends], [ids[ends], 8 * at[ends] + 4 * long[ends] + 2 * (~last[ends]) + (~new[ends])]
            shard = (key >> np.uint64(8 * KEY_BYTES)).astype(np.int64)
            cuts = np.flatnonzero(starts_of(shard))
            parts = list(zip(cuts, np.append(cuts[1:], len(key))))
            columns = [[packed(x[a:b], w) for a, b in parts] for x, w in zip([key, *values], (KEY_BYTES, 8, 8))]
            yield pa.RecordBatch.from_arrays([pa.array(shard[cuts]), *[pa.array(c, pa.binary()) for c in columns]], names=["shard", "key", "id", "at"])

    def match(table: pa.Table) -> pa.Table:
        key, ids, at = (unpacked(table[c].to_pylist(), w) for c, w in (("key", KEY_BYTES), ("id", 8), ("at", 8)))
        order = np.lexsort((at, ids, key))
        key, ids, at = key[order], ids[order], at[order]
        new = starts_of(key)
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        here = np.arange(len(key))
        holder = np.flatnonzero(new)[np.add.reduceat(at & 2, np.flatnonzero(new)) > 0]
        here = here[at & 1 == 0]  # a block's last holders are matched where they are, see later_holders
        one, two = here[ids[here] > ids[first[here]]], here[here > first[here] + 1]
        two = two[ids[two] > ids[two - 1]]
        matched, source = np.concatenate([one, two]), np.concatenate([first[one], two - 1])
        none, shard = np.zeros(len(matched), bool), table["shard"][0].as_py() << (8 * KEY_BYTES)
        filled = np.concatenate([none, np.ones(len(holder), bool)])
        matched, source = np.concatenate([matched, holder]), np.concatenate([source, holder])
        return pa.table({
            "key": pa.array(key[matched] + shard, mask=~filled), "id": pa.array(ids[matched], mask=filled),
            "at": pa.array((at[matched] >> 3).astype(np.int32)), "source": ids[source],
            "source_at": (at[source] >> 3).astype(np.int32), "long": (at[matched] & 4) > 0,
        })

    sent = rows.mapInArrow(send, "shard long, key binary, id binary, at binary")
    return sent.groupBy("shard").applyInArrow(match, "key long, id long, at int, source long, source_at int, long boolean")


def later_holders(rows: DataFrame, shard_bits: int) -> DataFrame:
    """Keys that a block of texts has again after their first holder there, with the holder before (``source``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            key, ids, at, long = keys_of(batch, shard_bits)
            later = np.flatnonzero(~starts_of(key))
            at = at.astype(np.int32)
            columns = [key[later].astype(np.int64), ids[later], at[later], ids[later - 1], at[later - 1], long[later]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "id", "at", "source", "source_at", "long"])

    return rows.mapInArrow(run, "key long, id long, at int, source long, source_at int, long boolean")


def key_matches(rows: DataFrame) -> DataFrame:
    """Places of keys that a document (``id``, ``at``) has in common with earlier ones (``source``, ``source_at``)."""
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shard_bits = min((size // BLOCK_BYTES).bit_length(), 64 - 8 * KEY_BYTES)
    found = written(key_holders(rows, shard_bits), "keys")
    later = written(later_holders(rows, shard_bits), "later-keys")
    names = ["id", "at", "source", "source_at", "long"]
    first = found.where("key IS NOT NULL").select("key", F.col("source").alias("first"), F.col("source_at").alias("first_at"))
    of_first = later.join(first, "key").where("first != source").select("id", "at", F.col("first").alias("source"), F.col("first_at").alias("source_at"), "long")
    return found.where("id IS NOT NULL").select(names).union(later.select(names)).union(of_first).where("id > source")


def chain(at: np.ndarray, source_at: np.ndarray) -> list[list[int]]:
    """Split matches (sorted by ``at``) into chains that rise in both documents, best chains first.

    A match adds the best chain ending before it in both, less the cost of the words between; the Fenwick tree
    keeps, for every prefix of source positions, the chain that is best once its own position is paid back.
    """
    at, source_at = at.tolist(), source_at.tolist()
    ranks = {place: k + 1 for k, place in enumerate(sorted(set(source_at)))}
    rank, size = [ranks[place] for place in source_at], len(ranks) + 1
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * size
    score, before = [0.0] * len(at), [-1] * len(at)
    waiting: list[int] = []
    for i, x in enumerate(at):
        if waiting and at[waiting[0]] < x:  # matches at one position can't follow each other
            for j in waiting:
                value, k = (score[j] + GAP_COST * (at[j] + source_at[j]), j), rank[j]
                while k < size:
                    tree[k] = max(tree[k], value)
                    k += k & -k
            waiting = []
        best, k = (float("-inf"), -1), rank[i] - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (x + source_at[i])
        score[i], before[i] = (SEED_WORDS + gain, best[1]) if gain > 0 else (SEED_WORDS, -1)
        waiting.append(i)
    used, chains = [False] * len(at), []
    for i in sorted(range(len(at)), key=score.__getitem__, reverse=True):
        links = []
        while i >= 0 and not used[i]:
            used[i] = True
            if links and max(at[links[-1]] - at[i], source_at[links[-1]] - source_at[i]) > MAX_GAP:
                chains.append(links[::-1])
                links = []
            links.append(i)
            i = before[i]
        if links:
            chains.append(links[::-1])
    return chains


def chained(group: pa.Table) -> pa.Table:
    """The stretches to compare for all document pairs in one group: around each chain of two keys or a long one."""
    group = group.sort_by([("id", "ascending"), ("source", "ascending"), ("at", "ascending"), ("source_at", "ascending")])
    ids, sources, at, source_at, long = (group[c].to_numpy() for c in ("id", "source", "at", "source_at", "long"))
    new = np.flatnonzero((np.diff(ids) != 0) | (np.diff(sources) != 0)) + 1
    out = []
    for a, b in zip([0, *new], [*new, len(ids)]):
        if b - a < 2 and not long[a:b].any():
            continue
        for links in chain(at[a:b], source_at[a:b]):
            if len(links) > 1 or long[a + links[0]]:
                x, y = at[a:b][links], source_at[a:b][links]
                out.append((ids[a], sources[a], max(x[0] - MARGIN, 0), x[-1] + MARGIN, max(y[0] - MARGIN, 0), y[-1] + MARGIN))
    names = ["id", "source", "start", "end", "source_start", "source_end"]
    kinds = [pa.int64()] * 2 + [pa.int32()] * 4
    return pa.table([pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds)], names=names)


def with_words(docs: DataFrame) -> DataFrame:
    """For each of a row's ``spans``, from ``start`` to ``end``, the packed 16-bit hashes of those words of ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = flat(pc.utf8_lower(batch["text"]))
            starts, ends, first = words(data, offsets)
            hashes = (RangeHashes(data)(starts, ends) >> np.uint64(48)).astype(np.uint16)
            for i, a, b, spans in zip(batch["id"].to_pylist(), first[:-1], first[1:], batch["spans"]):
                spans = [(s["start"], s["end"]) for s in spans.as_py()]
                for part in (spans[k : k + 100] for k in range(0, len(spans), 100)):
                    packed = pa.array([hashes[a + s : min(a + e, b)].tobytes() for s, e in part], pa.binary())
                    columns = [pa.array([i] * len(part), pa.int64()), *(pa.array(side, pa.int32()) for side in zip(*part)), packed]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "end", "words"])

    return docs.select("id", "spans", "text").mapInArrow(run, "id long, start int, end int, words binary")


def equal_places(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where 5-word shingles of ``a`` stand in ``b`` (the first place there): ends and every 16th of each equal run."""
    if min(len(a), len(b)) < SEED_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    both = np.concatenate([a, b])
    value = np.zeros(len(both) - SEED_WORDS + 1, np.uint64)
    for j in range(SEED_WORDS):
        value = value * np.uint64(BASE) + both[j : j + len(value)]
    mine, other = value[: len(a) - SEED_WORDS + 1], value[len(a) :]
    places = np.argsort(other, kind="stable")
    other = other[places]
    found = np.minimum(np.searchsorted(other, mine), len(other) - 1)
    x = np.flatnonzero(other[found] == mine)
    y = places[found[x]]
    new = np.ones(len(x) + 1, bool)
    new[1:-1] = (np.diff(x) != 1) | (np.diff(y) != 1)
    kept = new[:-1] | new[1:] | (x % 16 == 0)
    return x[kept], y[kept]


def reach(equal: np.ndarray) -> int:
    """How far an alignment goes on beyond its last match: to the best sum of +1 for agreeing and -1 for other words."""
    sums = np.cumsum(np.where(equal, 1, -1))
    return int(sums.argmax()) + 1 if len(sums) and sums.max() > 0 else 0


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two gaps."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    places: dict[int, int] = {}
    for k, word in enumerate(b.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    every = unused = (1 << len(b)) - 1  # a bit for each word of b: 0 where the subsequence grows by one
    for word in a.tolist():
        hit = unused & places.get(word, 0)
        unused = ((unused + hit) | (unused - hit)) & every
    return len(b) - unused.bit_count()


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[int, int, int, int]:
    """Start and end in ``a``, length in ``b`` and agreeing words of the alignment through matches ``x`` and ``y``."""
    before, after = min(x[0], y[0]), min(len(a) - x[-1], len(b) - y[-1])
    left = reach((a[x[0] - before : x[0]] == b[y[0] - before : y[0]])[::-1])
    right = reach(a[x[-1] : x[-1] + after] == b[y[-1] : y[-1] + after])
    agreeing = int((a[x[0] - left : x[0]] == b[y[0] - left : y[0]]).sum() + (a[x[-1] : x[-1] + right] == b[y[-1] : y[-1] + right]).sum())
    agreeing += sum(common(a[p:q], b[r:s]) for p, q, r, s in zip(x[:-1], x[1:], y[:-1], y[1:]))
    return x[0] - left, x[-1] + right, int(y[-1] + right - y[0] + left), agreeing


def aligned(pairs: DataFrame) -> DataFrame:
    """Chain and align the ``words`` and ``source_words`` of every pair of stretches; keep what agrees well enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            ids, sources, starts = (batch[c].to_numpy() for c in ("id", "source", "start"))
            for i, sides in enumerate(zip(batch["words"], batch["source_words"])):
                a, b = (np.frombuffer(side.as_buffer(), np.uint16) for side in sides)
                x, y = equal_places(a, b)
                for links in chain(x, y) if len(x) > 1 else []:
                    if len(links) > 1:
                        start, end, length, agreeing = align(a, b, x[links], y[links])
                        if agreeing >= SIMILARITY * max(end - start, length):
                            out.append((ids[i], sources[i], start + starts[i], end + starts[i]))
            columns = [pa.array([o[k] for o in out], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "source", "start", "end"])

    return pairs.mapInArrow(run, "id long, source long, start long, end long")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least 50 words that an earlier document (one of a smaller key) has too, at least nearly so.

    Returns per passage the document's ``key``, its first word ``start_word``, ``end_word`` after its last, and
    ``source_ids``, the documents it was matched with. Words are split at ASCII white space; case is ignored. Null,
    empty and short texts have no passages; repeated rows count as one document. A stretch that says the same few
    words over and over has a single place for them and is no passage; repetition inside a text is for the quality rules.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    matches = written(key_matches(rows), "matches")
    groups = max(1, matches.count() // 100_000)
    grouped = matches.groupBy(F.pmod(F.xxhash64("id", "source"), F.lit(groups)).alias("group"))
    kinds = "id long, source long, start int, end int, source_start int, source_end int"
    chains = written(grouped.applyInArrow(chained, kinds), "chains")

    regions = chains.select("id", "start", "end").unionByName(
        chains.select(F.col("source").alias("id"), F.col("source_start").alias("start"), F.col("source_end").alias("end"))
    )
    spans = written(regions.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "regions")
    stretches = written(with_words(rows.dropDuplicates(["id"]).join(spans, "id")), "stretches")
    of_source = stretches.toDF("source", "source_start", "source_end", "source_words")
    pairs = chains.join(stretches, ["id", "start", "end"]).join(of_source, ["source", "source_start", "source_end"])
    pairs = pairs.select("id", "source", "start", "words", "source_words")

    before = Window.partitionBy("id").orderBy("start", "end", "source")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (
        aligned(pairs)
        .withColumn("new", (F.col("start") > F.coalesce(reached, F.lit(-9)) + 2).cast("int"))
        .withColumn("passage", F.sum("new").over(before))
        .groupBy("id", "passage")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.sort_array(F.collect_set("source")).alias("source_ids"))
        .where(F.col("end_word") - F.col("start_word") >= MIN_WORDS)
        .select(F.col("id").alias(key), "start_word", "end_word", "source_ids")
    )


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All repeated passages of the documents."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the given ranges, and without the white space that follows them."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, _, _ = words(data, np.array([0, len(data)]))
    edges = [*starts.tolist(), len(data)]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(data[at : max(at, edges[start])].tobytes())
        at = max(at, edges[min(end, len(starts))])
    return b"".join([*kept, data[at:].tobytes()]).decode()


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first; ``n_chars``, if there, follows the text.

    Null and empty texts stay as they are. Repeated rows are cut alike. Other columns are kept, whatever their names.
    """
    names = docs.columns
    found = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    rows = docs.select("doc_id", "text", F.struct(*[c for c in names if c != "text"]).alias("row"))
    joined = rows.join(found, "doc_id", "left").select("text", "spans", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [
                without_words(t.as_py(), [(s["start_word"], s["end_word"]) for s in spans.as_py()]) if spans.is_valid else t.as_py()
                for t, spans in zip(batch["text"], batch["spans"])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string()), batch["row"]], names=["text", "row"])

    left = joined.mapInArrow(run, joined.drop("spans").schema)
    own = {c: F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in names}
    if "n_chars" in own:
        own["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[column.alias(name) for name, column in own.items()])
