"""Phrase collocations: word sequences that occur together more often than their parts would suggest.

Frequent words get numbers, and a phrase is the packed numbers of its words. Phrases are counted in quotient filters:
an invertible permutation spreads the packed keys evenly, the high bits of a permuted key are the slot of its counter,
and the rest is kept whole, so that a filter is compact, sorted and exact. Tasks fill filters from their documents,
and the filters of all tasks are merged slot range by slot range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.frames import written
from clicklens.llm.textbytes import RangeHashes, flat, lower_words, slices
from clicklens.sources.tables import read_table

#: Phrases are counted within pieces, which end at these bytes; words end there and at blanks.
PIECE_END = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAP = PIECE_END | np.isin(np.arange(256), list(b" \t"))

BLANK = pa.scalar(" ", pa.large_string())

WORD_BITS = 21
KEY_BITS = 3 * WORD_BITS
#: Most words, and most bytes in them, that every task holds in memory.
DICTIONARY_WORDS, DICTIONARY_BYTES = (1 << WORD_BITS) - 1, 64 << 20
#: Most counters that a task gathers before it sends them off, and about as many meet in one merge.
FILTER_SIZE = 1_000_000

FACTOR, LAST_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
KEY_MASK = np.uint64((1 << KEY_BITS) - 1)


def permute(keys: np.ndarray) -> np.ndarray:
    """Spread packed keys over all values of their width, each to one of its own."""
    keys = (keys * np.uint64(FACTOR)) & KEY_MASK
    return ((keys ^ (keys >> np.uint64(32))) * np.uint64(LAST_FACTOR)) & KEY_MASK


def restore(keys: np.ndarray) -> np.ndarray:
    """Undo ``permute``."""
    keys = (keys * np.uint64(pow(LAST_FACTOR, -1, 1 << 64))) & KEY_MASK
    return ((keys ^ (keys >> np.uint64(32))) * np.uint64(pow(FACTOR, -1, 1 << 64))) & KEY_MASK


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of distinct keys with their summed counts from several sorted runs."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(count[order], first) if len(first) else count


def remainder_bytes(shard_bits: int) -> int:
    """Whole bytes left for the remainder when each of ``2**shard_bits`` shards has 64 slots or more."""
    return (KEY_BITS - shard_bits - 6) // 8


def filter_rows(keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> Iterator[pa.RecordBatch]:
    """A sorted run as filters, one row for each shard: counters per slot, remainders and counts as bytes."""
    width = remainder_bytes(shard_bits)
    slot_bits = KEY_BITS - 8 * width - shard_bits
    slots = (keys >> np.uint64(8 * width)).astype(np.int64)
    remainders = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    shards, first = np.unique(slots >> slot_bits, return_index=True)
    rows = []
    for shard, a, b in zip(shards, first, np.append(first[1:], len(keys))):
        used = np.bincount(slots[a:b] - (shard << slot_bits), minlength=1 << slot_bits).astype("<u4")
        rows.append((shard, used.tobytes(), remainders[a:b].tobytes(), counts[a:b].astype("<i8").tobytes()))
    for start in range(0, len(rows), 1000):
        shard, *parts = zip(*rows[start : start + 1000])
        arrays = [pa.array(shard, pa.int64()), *[pa.array(x, pa.binary()) for x in parts]]
        yield pa.RecordBatch.from_arrays(arrays, names=["shard", "used", "remainders", "counts"])


def filter_entries(table: pa.Table, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the filters of one shard into a sorted run of permuted keys and counts."""
    width = remainder_bytes(shard_bits)
    slot_bits = KEY_BITS - 8 * width - shard_bits
    keys, counts = [], []
    for shard, used, remainders, count in zip(*[table[c].to_pylist() for c in ("shard", "used", "remainders", "counts")]):
        key = np.zeros((len(count) // 8, 8), np.uint8)
        key[:, :width] = np.frombuffer(remainders, np.uint8).reshape(-1, width)
        slot = np.repeat(np.arange(1 << slot_bits) + (shard << slot_bits), np.frombuffer(used, "<u4"))
        keys.append(key.view("<u8").ravel() | (slot.astype(np.uint64) << np.uint64(8 * width)))
        counts.append(np.frombuffer(count, "<i8"))
    return merged(keys, counts)


class Dictionary:
    """Numbers, from 1, for words of several languages."""

    def __init__(self, languages: list[str], words: pa.Array):
        self.words = pa.concat_arrays([pa.array([""], pa.large_string()), words.cast(pa.large_string())])
        self.languages = np.array(["", *languages], object)
        number, hashes = np.arange(1, len(words) + 1), self.hashes(words.cast(pa.large_string()))
        self.by_language, self.size = {}, 0
        for language in set(languages):
            mine = number[self.languages[1:] == language]
            known, first = np.unique(hashes[mine - 1], return_index=True)
            self.by_language[language] = known, mine[first]
            self.size += len(known)

    @staticmethod
    def hashes(words: pa.Array) -> np.ndarray:
        data, offsets = flat(words)
        return RangeHashes(data)(offsets[:-1], offsets[1:])

    def numbers(self, language: str, words: pa.Array) -> np.ndarray:
        """The number of each word, 0 for those the dictionary lacks. Hashes find a word, its letters confirm it."""
        if language not in self.by_language or not len(words):
            return np.zeros(len(words), np.int64)
        coded = words.dictionary_encode()
        known, number = self.by_language[language]
        hashes = self.hashes(coded.dictionary)
        found = number[np.minimum(np.searchsorted(known, hashes), len(known) - 1)]
        found[~pc.equal(self.words.take(pa.array(found)), coded.dictionary).to_numpy(zero_copy_only=False)] = 0
        return found[coded.indices.to_numpy()]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """The words of ``text`` for each ``lang`` in turn, and for each word whether its successor is in the same piece."""
    for batch in slices(batches, "text", 4 << 20):
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, starts, first = lower_words(texts, GAP)
            piece = np.concatenate([[0], np.cumsum(PIECE_END[flat(texts)[0]])])[starts]
            row = np.repeat(np.arange(len(texts)), np.diff(first))
            yield language, words, (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])


def counted(language: str, values: pa.Array) -> pa.RecordBatch:
    """Distinct values with their number of occurrences."""
    found = values.value_counts()
    names = pa.array([language]).take(pa.array(np.zeros(len(found), np.int64)))
    return pa.RecordBatch.from_arrays([names, found.field(0).cast(pa.string()), found.field(1)], names=["lang", "phrase", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """Every word of every language (``lang``, ``phrase``) and its number ``n`` of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, _ in by_language(batches):
            yield counted(language, words)

    return texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def dictionary_of(frequent: DataFrame, most_words: int, most_bytes: int) -> Dictionary:
    """The most frequent words, as many as the limits allow. Their counts are compared by eighths of a power of two."""
    level = F.floor(8 * F.log2("n"))
    levels = frequent.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.sum(F.octet_length("phrase")).alias("bytes")).collect()
    words = size = 0
    lowest = 1 << 30
    for row in sorted(levels, key=lambda r: -r.level):
        words, size = words + row.words, size + row.bytes
        if words > most_words or size > most_bytes:
            break
        lowest = row.level
    rows = frequent.where(level >= lowest).select("lang", "phrase").toArrow()
    return Dictionary(rows["lang"].to_pylist(), rows["phrase"].combine_chunks())


def numbered_phrases(texts: DataFrame, dictionary: Dictionary, n_words: int, least: int, filter_size: int) -> DataFrame:
    """Phrases of two and three dictionary words that occur ``least`` times or more: ``lang``, ``phrase``, ``n``."""
    sent = texts.sparkSession.sparkContext.broadcast(dictionary)
    shard_bits = max(2 * n_words // filter_size, 1).bit_length()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for language, words, joined in by_language(batches):
            number = sent.value.numbers(language, words).astype(np.uint64)
            pair = joined & (number[1:] > 0) & (number[:-1] > 0)
            two = (number[:-1] << np.uint64(WORD_BITS)) | number[1:]
            three = (two[:-1] << np.uint64(WORD_BITS)) | number[2:]
            key, count = np.unique(permute(np.concatenate([two[pair], three[pair[:-1] & pair[1:]]])), return_counts=True)
            keys.append(key)
            counts.append(count)
            if sum(map(len, keys)) > filter_size:
                yield from filter_rows(*merged(keys, counts), shard_bits)
                keys, counts = [], []
        if keys:
            yield from filter_rows(*merged(keys, counts), shard_bits)

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = filter_entries(table, shard_bits)
        keys, counts = restore(keys[counts >= least]), counts[counts >= least]
        numbers = [(keys >> np.uint64(WORD_BITS * k)).astype(np.int64) & ((1 << WORD_BITS) - 1) for k in (2, 1, 0)]
        joined = pc.binary_join_element_wise(*[sent.value.words.take(pa.array(x)) for x in numbers], BLANK)
        languages = pa.array(sent.value.languages[numbers[2]], pa.string())
        return pa.table({"lang": languages, "phrase": pc.utf8_ltrim(joined, " ").cast(pa.string()), "n": pa.array(counts)})

    filters = texts.mapInArrow(fill, "shard long, used binary, remainders binary, counts binary")
    return filters.groupBy("shard").applyInArrow(merge, "lang string, phrase string, n long")


def other_phrases(texts: DataFrame, dictionary: Dictionary, least: int) -> DataFrame:
    """Phrases with a word that the dictionary lacks, counted by their letters: ``lang``, ``phrase``, ``n``."""
    sent = texts.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, joined in by_language(batches):
            lacks = sent.value.numbers(language, words) == 0
            for size in (2, 3):
                n = max(len(words) - size + 1, 0)
                whole = np.all([joined[k : k + n] for k in range(size - 1)], axis=0)
                first = np.flatnonzero(whole & np.any([lacks[k : k + n] for k in range(size)], axis=0))
                yield counted(language, pc.binary_join_element_wise(*[words.take(pa.array(first + k)) for k in range(size)], BLANK))

    found = texts.mapInArrow(run, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    docs: DataFrame, text: str, language: str, top: int = 2000, least: int = 10,
    most_words: int = DICTIONARY_WORDS, most_bytes: int = DICTIONARY_BYTES, filter_size: int = FILTER_SIZE,
) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` counts a phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all words. A phrase that mostly
    occurs inside a longer one is left out. Null texts are empty, and documents without a language are ``und``.
    Repeated rows count each. A word rarer than ``least`` can be in no phrase; frequent words beyond
    the dictionary's limits are counted by their letters, so the limits change no result.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("lang"))
    words = written(word_counts(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    known = dictionary_of(frequent, most_words, most_bytes)
    n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = numbered_phrases(texts, known, n_words, least, filter_size)
    if known.size < frequent.count():
        phrases = phrases.union(other_phrases(texts, known, least))
    phrases = written(phrases.withColumn("words", F.split("phrase", " ")), "phrases")
    parts = frequent.union(phrases.where(F.size("words") == 2).select("lang", "phrase", "n"))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    piece = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", cut).select(
        "lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"), piece(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("CAST((CAST(a AS DECIMAL(38, 0)) * a * 1000000) DIV (CAST(l AS DECIMAL(38, 0)) * r) AS BIGINT)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where(F.size("words") == 3).select("lang", F.explode(F.array(piece(1, 2), piece(2, 2))).alias("phrase"), "n")
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longest"))
    free = weakest.join(longer, ["lang", "phrase"], "left").where("longest IS NULL OR 100 * longest < 50 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(read_table(spark, sf_dir, "documents"), "text", "lang")
