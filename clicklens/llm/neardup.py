"""Near-duplicate documents: an n-gram Jaccard join with banded MinHash LSH and exact verification.

Each tree is one band: a hash of the signature's first values. Their number is computed beforehand, so that the
trees together find pairs at the threshold with the wanted probability. Documents that share a band form clusters, and
inside them every pair of texts is compared exactly, in blocks, so large groups of near copies are counted
without writing their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.llm.frames import written
from clicklens.llm.textbytes import RangeHashes, flat, mix, shingles, slices, words
from clicklens.sources.tables import read_table

SHINGLE_WORDS, THRESHOLD = 5, 0.8
TREES, DEPTH, RECALL = 32, 8, 0.999
#: Most texts, and most shingles in them, of one block in the exact comparison.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 4_000_000


def prefix_depth(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """Shorten the matched prefix from a whole signature until pairs at the threshold are found often enough."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's word shingles in order, and each row's first place among them. Case is ignored."""
    data, offsets = flat(pc.utf8_lower(column.fill_null("")))
    starts, ends, first = words(data, offsets)
    hashes, index = shingles(RangeHashes(data)(starts, ends), first, SHINGLE_WORDS)
    return hashes, np.searchsorted(index, first)


def with_prefixes(docs: DataFrame, depth: int) -> DataFrame:
    """Replace ``text`` by ``prefixes``: for each tree, a hash of the tree and the signature's first ``depth`` values."""
    factors = np.random.default_rng(7).integers(1, 1 << 62, (TREES, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = shingle_hashes(batch["text"])
            filled = np.flatnonzero(np.diff(first))
            trees = np.zeros((batch.num_rows, TREES), np.uint64)
            for t in range(TREES if len(filled) else 0):
                key = np.full(len(filled), t, np.uint64)
                for factor in factors[t]:
                    least = np.minimum.reduceat(hashes * factor, first[filled])
                    key = mix(key ^ least)
                trees[filled, t] = key
            sizes = np.zeros(batch.num_rows + 1, np.int32)
            sizes[filled + 1] = TREES
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(trees[filled].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["same"], lists], names=["id", "same", "prefixes"])

    return docs.select("id", "same", "text").mapInArrow(run, "id long, same string, prefixes array<long>")


def with_shingles(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the sorted distinct hashes of its shingles, packed, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = shingle_hashes(batch["text"])
            sets = [np.unique(part) for part in np.split(hashes, first[1:-1])]
            packed = pa.array([s.tobytes() for s in sets], pa.binary())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["cluster"], packed, sizes], names=["id", "cluster", "shingles", "size"])

    return docs.select("id", "cluster", "text").mapInArrow(run, "id long, cluster long, shingles binary, size long")


def common_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right`` (both are indexes into ``sets``)."""
    names, place = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(place) > 1
    number = np.cumsum(shared) - 1
    keep = shared[place]
    row, column = row[keep], number[place[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        counts += part[left] @ part[right].T
    return counts


def verified(group: pa.Table, threshold: float) -> pa.Table:
    """Exact links between two blocks of one cluster (or inside one): per text its links and its smallest relative."""
    ids = group["id"].to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
    size = np.array([len(s) for s in sets])
    block, pair = group["block"].to_numpy(), group["pair"].to_numpy()[0]
    inside = pair[0] == pair[1]
    left, right = np.flatnonzero(block == pair[0]), np.flatnonzero(block == pair[1])
    links, root = np.zeros(len(ids), np.int64), ids.copy()
    if len(left) and len(right):
        both = common_counts(sets, left, right)
        linked = both >= threshold * (size[left][:, None] + size[right] - both) - 1e-6
        if inside:
            np.fill_diagonal(linked, False)
        links[left] += linked.sum(1)
        if not inside:
            links[right] += linked.sum(0)
        top = np.iinfo(np.int64).max
        while True:
            last = root.copy()
            root[left] = np.minimum(root[left], np.where(linked, root[right], top).min(1))
            root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], top).min(0))
            if (root == last).all():
                break
    some = links > 0
    return pa.table([ids[some], links[some], root[some]], names=["id", "links", "root"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: its key, ``class_id`` and ``n_links``.

    Texts link when the Jaccard similarity of their 5-word shingles reaches ``threshold``. ``class_id`` is the
    smallest key among all documents reached over links and exact copies; ``n_links`` counts the *different* texts
    linked to the row's own. Texts without words link to nothing, not even to each other. Texts of fewer than five
    words are one shingle. Repeated rows stay and share their class.
    """
    wordless = F.coalesce(F.col(text), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")
    same = F.when(wordless, F.concat(F.lit("empty "), F.col(key).cast("string"))).otherwise(F.md5(text))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"), same.alias("same"))
    signed = written(with_prefixes(rows, prefix_depth(threshold)), "signatures")
    first = written(signed.groupBy("same").agg(F.min("id").alias("first"), F.min("prefixes").alias("prefixes")), "texts")

    keys = first.select(F.col("first").alias("id"), F.explode("prefixes").alias("prefix"))
    met = keys.groupBy("prefix").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").select("prefix", "least")
    near = keys.join(written(met, "prefixes"), "prefix").where("id > least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(near).withColumnsRenamed({"node": "id", "root": "cluster"})

    sets = written(with_shingles(rows.select("id", "text").join(clusters, "id").dropDuplicates(["id"])), "shingles")
    blocks = sets.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    placed = sets.join(written(blocks, "blocks"), "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.array(F.least("block", "other"), F.greatest("block", "other"))
    links = paired.select("cluster", pair.alias("pair"), "block", "id", "shingles").groupBy("cluster", "pair")
    found = written(links.applyInArrow(lambda group: verified(group, threshold), "id long, links long, root long"), "links")

    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    texts = (
        first.select("same", F.col("first").alias("id"))
        .join(counts, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select("same", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    return signed.select("id", "same").join(written(texts, "classes"), "same").select(F.col("id").alias(key), "class_id", "n_links")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with only the document of the smallest id left of each near-duplicate class.

    Null, empty and wordless texts all stay: they are no copies of each other. Rows that repeat the id that stays, stay too.
    """
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
