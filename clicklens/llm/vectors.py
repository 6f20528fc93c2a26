"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments; each segment keeps its mean and the norm of what deviates from it. By the
Cauchy-Schwarz inequality these bound the inner product of two vectors from above (and so their distance from
below). Bounds are taken coarse to fine, and only survivors are scored exactly. Queries meet all rows in
blocks: each task holds one block of queries and one slice of the rows, and raises its bar as it goes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.llm.frames import written
from clicklens.sources.tables import read_table

SEGMENTS = (4, 16)
QUERY_BLOCK, ROW_SLICE, CHUNK = 2048, 65_536, 2048


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviation norms of each segment; dot products of two such rows bound the vectors' own."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = np.stack([p.mean(1) * math.sqrt(p.shape[1]) for p in parts], 1)
    spread = np.stack([np.sqrt(np.maximum((p * p).sum(1) - p.shape[1] * p.mean(1) ** 2, 0)) for p in parts], 1)
    return np.concatenate([means, spread], 1)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all of ``b``; floating point is used where it is exact."""
    if float(abs(a).max()) * float(abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """The ``k`` best rows of each query as flat arrays: query index, score, row id."""
    who, score, ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    bar = np.full(len(queries), -np.inf)
    levels = [segment_statistics(queries.astype(float), s) for s in SEGMENTS]
    for start in range(0, len(rows), CHUNK):
        part, part_ids = rows[start : start + CHUNK], row_ids[start : start + CHUNK]
        alive = np.arange(len(part))
        for of_queries, s in zip(levels, SEGMENTS):
            bound = of_queries @ segment_statistics(part[alive].astype(float), s).T
            slack = 1 + 1e-9 * abs(bound)
            alive = alive[(bound + slack >= bar[:, None]).any(0)]
            if not len(alive):
                break
        if not len(alive):
            continue
        exact = exact_scores(queries, part[alive])
        i, j = np.nonzero((exact >= bar[:, None]) & (query_ids[:, None] != part_ids[alive]))
        who, score = np.concatenate([who, i]), np.concatenate([score, exact[i, j]])
        ids = np.concatenate([ids, part_ids[alive[j]]])
        order = np.lexsort((ids, -score, who))
        who, score, ids = who[order], score[order], ids[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        full = who[place == k - 1]
        bar[full] = score[place == k - 1]
        keep = place < k
        who, score, ids = who[keep], score[keep], ids[keep]
    return who, score, ids


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner product: query_id, rank, vec_id, score.

    Both frames hold a long ``key`` and an array of longs. A query never finds rows of its own key; ties go to
    the smaller key; fewer rows give fewer results. Vectors are compared with those of their own length only.
    Null vectors, and vectors with a null, take no part. Rows repeating a key count once, by their smallest vector.
    """
    spark = vectors.sparkSession

    def prepared(df: DataFrame, name: str) -> DataFrame:
        good = df.where(F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & (F.size(vector) > 0))
        once = good.groupBy(F.col(key).alias("id")).agg(F.min(vector).alias("v"))
        return written(once.withColumn("size", F.size("v")), name)

    rows, asked = prepared(vectors, "vectors"), prepared(queries, "queries")
    n_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    n_slices = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / ROW_SLICE))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = asked.withColumn("block", spread(n_blocks)).withColumn("slice", every(n_slices))
    rows = rows.withColumn("slice", spread(n_slices)).withColumn("block", every(n_blocks))
    as_matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if a.num_rows and b.num_rows:
            a_ids = a["id"].to_numpy()
            who, score, ids = best(as_matrix(a), a_ids, as_matrix(b), b["id"].to_numpy(), k)
            found = [a_ids[who], ids, score]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    keys = ["block", "slice", "size"]
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by the inner product of components in 64ths, rounded down."""
    table = read_table(spark, sf_dir, "embeddings")
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vectors = table.where(~F.exists("embedding", odd)).select("vec_id", scaled.alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
