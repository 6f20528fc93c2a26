"""Ranked lexical search: the best documents for each of many queries, by exact integer scores.

Documents are cut into blocks of an inverted index. In a block a query takes its terms one after the other, the
rarest first, and keeps an accumulator for each document met. Once the terms that remain cannot lift a new document
to the k-th best partial score, no more accumulators are made, and only documents that have one are
updated, exactly. The best of all blocks are then ranked together.

Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from clicklens.llm.frames import written
from clicklens.llm.textbytes import NO_LETTER, lower_words, slices
from clicklens.sources.tables import read_table


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """The distinct terms of each query: ``item`` and ``term``. Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, _, first = lower_words(batch["text"], NO_LETTER)
            item = batch["item"].take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(first))))
            yield pa.RecordBatch.from_arrays([item, found.cast(pa.string())], names=["item", "term"])

    rows = queries.select(F.col(key).alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["item"], StructField("term", StringType())])).distinct()


def postings(docs: DataFrame, key: str, text: str, vocabulary: pa.Array) -> DataFrame:
    """Per row with any term: ``doc``, its number of terms, and which terms of ``vocabulary`` it has how often."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary.cast(pa.large_string()))
    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    lists = ArrayType(IntegerType())
    schema = StructType([rows.schema["doc"], StructField("length", LongType()), StructField("terms", lists), StructField("counts", lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(sent.value) + 1
        for batch in slices(batches, "text"):
            found, _, first = lower_words(batch["text"], NO_LETTER)
            at = pc.index_in(found, sent.value)
            row = np.repeat(np.arange(batch.num_rows), np.diff(first))[at.is_valid().to_numpy(zero_copy_only=False)]
            keys, counts = np.unique(row * size + at.drop_null().to_numpy(), return_counts=True)
            cuts = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * size), pa.int32())
            arrays = [batch["doc"], pa.array(np.diff(first)), *[pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (keys % size, counts)]]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names).filter(pc.greater(arrays[1], 0))

    return rows.mapInArrow(run, schema)


class IndexBlock:
    """Postings of one block of documents: for each term its documents' places and what it adds to their scores.

    A term of weight ``w`` that a document has ``tf`` times adds ``w * (10**9 * tf // (1000 * tf + 20 * m))``, where
    ``m`` is the document's norm: 100 at average length, half of it in proportion to the length.
    """

    def __init__(self, terms: pa.ListArray, counts: pa.ListArray, norms: np.ndarray, weights: np.ndarray):
        place = np.repeat(np.arange(len(norms)), pc.list_value_length(terms).to_numpy())
        term, tf = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
        gains = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * norms[place]))
        order = np.argsort(term, kind="stable")
        order = order[gains[order] > 0]
        self.places, self.gains = place[order], gains[order]
        self.first = np.searchsorted(term[order], np.arange(len(weights) + 1))
        has = np.flatnonzero(np.diff(self.first))
        self.most = np.zeros(len(weights), np.int64)
        if len(has):
            self.most[has] = np.maximum.reduceat(self.gains, self.first[has])
        self.scores = np.zeros(len(norms), np.int64)

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that reach the ``k``-th best score, if above 0.

        ``query`` lists its terms, the rarest first. A new document can gain no more than the sum of the greatest
        gains of the terms that remain; once this is below the k-th best partial score, no accumulators are made.
        """
        query = query[self.most[query] > 0]
        remaining = np.cumsum(self.most[query][::-1])[::-1]
        scores, met, open_to_new = self.scores, np.empty(0, np.int64), True
        for term, rest in zip(query, remaining):
            part = slice(self.first[term], self.first[term + 1])
            places, gains = self.places[part], self.gains[part]
            if open_to_new and len(met) >= k:
                open_to_new = rest >= np.partition(scores[met], len(met) - k)[len(met) - k]
            if open_to_new:
                met = np.concatenate([met, places[scores[places] == 0]])
            elif 8 * len(met) < len(places):  # look the few survivors up among the many postings
                at = np.minimum(np.searchsorted(places, met), len(places) - 1)
                hit = places[at] == met
                places, gains = met[hit], gains[at[hit]]
            else:
                hit = scores[places] > 0
                places, gains = places[hit], gains[hit]
            scores[places] += gains
        found = scores[met]
        scores[met] = 0
        if len(found) > k:
            keep = found >= np.partition(found, len(found) - k)[len(found) - k]
            met, found = met[keep], found[keep]
        return met, found


def ranked(docs: DataFrame, queries: DataFrame, key: str, text: str, item: str, item_text: str, k: int = 50) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Only rows with a score above 0 count; equal scores are ranked by ``key``, and repeated rows are ranked each.
    Queries without such a row have no result. Queries with the same ``item`` are one. Every task holds the
    queries' distinct terms, so these must fit in memory; the documents need not.
    """
    pairs = written(query_terms(queries, item, item_text), "query-terms")
    vocabulary = pairs.select("term").distinct().orderBy("term").toArrow()["term"].combine_chunks()
    index = written(postings(docs, key, text, vocabulary), "postings")
    total = index.agg(F.count("*").alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    found = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    having = np.zeros(len(vocabulary), np.int64)
    having[found["term"].to_numpy()] = found["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * total.n + 2) / (2 * having + 1))).astype(np.int64)
    items = pairs.toArrow()
    names = items["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    number, at = names.indices.to_numpy(), pc.index_in(items["term"], vocabulary).to_numpy()
    order = np.lexsort([at, having[at], number])
    lists = np.split(at[order], np.searchsorted(number[order], np.arange(1, len(names.dictionary))))
    sent = docs.sparkSession.sparkContext.broadcast((weights, names.dictionary, lists))
    out = StructType([StructField("item_id", pairs.schema["item"].dataType), StructField("doc_id", index.schema["doc"].dataType), StructField("score", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, names, lists = sent.value
        for batch in batches:
            norms = 50 + (50 * batch["length"].to_numpy() * total.n) // total.length
            block = IndexBlock(batch["terms"], batch["counts"], norms, weights)
            by_key = np.empty(batch.num_rows, np.int64)
            by_key[pc.sort_indices(batch["doc"], null_placement="at_start").to_numpy()] = np.arange(batch.num_rows)
            best = []
            for number, query in enumerate(lists):
                places, scores = block.best(query, k)
                first = np.lexsort([by_key[places], -scores])[:k]
                best.append((np.full(len(first), number), places[first], scores[first]))
            number, places, scores = (pa.array(np.concatenate(x)) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([names.take(number), batch["doc"].take(places), scores], names=out.names)

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    rank = index.mapInArrow(run, out).withColumn("rank", F.row_number().over(order))
    return rank.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best of all documents for each benchmark item."""
    docs, items = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    return ranked(docs, items, "doc_id", "text", "item_id", "text")
