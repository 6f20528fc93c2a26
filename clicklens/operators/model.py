"""The click model: published releases, scoring, decisions and training.

A release is a logistic model over the ``num_bits`` parity slots: an intercept,
one weight per slot and an optional decision threshold.  Releases are tiny (one
row of ``num_bits`` doubles), so a release is read once on the driver and its
weights become literals in a generated expression: scoring stays in
whole-stage code generation and needs no join or Python.

Training exploits the same compactness: the log-likelihood only depends on
how many rows share each (slot mask, label), so the fit runs on that aggregate
(at most ``2 * 2**num_bits`` rows whatever the log size) with counts as
instance weights.  The optimum is identical to fitting every row.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions import hashing as H
from clicklens.session import materialize

RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.LongType()),
        T.StructField("trained_at_ms", T.LongType()),
        T.StructField("num_bits", T.IntegerType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("threshold", T.DoubleType()),
    ]
)

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Release:
    """One published click model."""

    model_version: int
    trained_at_ms: int
    intercept: float
    weights: tuple[float, ...]
    num_bits: int = 24
    seed: int = 42
    threshold: float | None = None

    @property
    def decision_threshold(self) -> float:
        return DEFAULT_THRESHOLD if self.threshold is None else float(self.threshold)

    def as_row(self) -> tuple:
        return (self.model_version, self.trained_at_ms, self.num_bits, self.seed, self.intercept, list(self.weights), self.threshold)


class UnknownModelError(KeyError):
    """Raised when a requested model version is not in the registry."""


def _to_release(row) -> Release:
    return Release(
        model_version=int(row["model_version"]),
        trained_at_ms=int(row["trained_at_ms"]),
        intercept=float(row["intercept"]),
        weights=tuple(float(w) for w in row["weights"]),
        num_bits=int(row["num_bits"]),
        seed=int(row["seed"]),
        threshold=None if row["threshold"] is None else float(row["threshold"]),
    )


def list_releases(releases: DataFrame) -> list[Release]:
    """All releases, oldest version first (the registry holds one small row per model)."""
    return [_to_release(r) for r in releases.orderBy("model_version").collect()]


def get_release(releases: DataFrame, model_version: int) -> Release:
    """The release with ``model_version``; ``UnknownModelError`` if there is none."""
    rows = releases.where(F.col("model_version") == F.lit(model_version)).limit(2).collect()
    if not rows:
        raise UnknownModelError(f"no published model with version {model_version}")
    return _to_release(rows[0])


def newest_release(releases: DataFrame) -> Release:
    """The release with the greatest ``trained_at_ms``."""
    rows = releases.orderBy(F.col("trained_at_ms").desc(), F.col("model_version").desc()).limit(1).collect()
    if not rows:
        raise UnknownModelError("the model registry is empty")
    return _to_release(rows[0])


def _double_literal(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"



MASK_CHUNK_BITS = 8  # slots per lookup table: one table of 256 partial sums per byte of the mask


def margin_tables(release: Release) -> list[list[float]]:
    """Per byte of the mask, the 256 partial margins: entry v is the sum of the weights of the set bits of v."""
    tables = []
    for start in range(0, len(release.weights), MASK_CHUNK_BITS):
        chunk = release.weights[start:start + MASK_CHUNK_BITS]
        table = []
        for v in range(1 << len(chunk)):
            total = 0.0
            for j, w in enumerate(chunk):
                if (v >> j) & 1:
                    total += w
            table.append(total)
        tables.append(table)
    return tables


def margin_sql(mask_sql: str, release: Release) -> str:
    """SQL text of ``intercept + sum of weights[s]`` over the set slots of the mask.

    The mask is read a byte at a time; each byte indexes a literal table of the
    256 partial sums of its slots, so a margin is a few array lookups and adds
    (exact for weights in sixteenths, as published releases are).
    """
    terms = [_double_literal(release.intercept)]
    for k, table in enumerate(margin_tables(release)):
        values = ", ".join(_double_literal(x) for x in table)
        index = f"(shiftright({mask_sql}, {k * MASK_CHUNK_BITS}) & {len(table) - 1})"
        terms.append(f"element_at(array({values}), CAST({index} AS INT) + 1)")
    return "(" + " + ".join(terms) + ")"


def margin_from_mask(mask_col: str, release: Release) -> Column:
    """``intercept + sum of weights[s]`` over the set slots of column ``mask_col`` (see ``margin_sql``)."""
    return F.expr(margin_sql(f"`{mask_col}`", release))


def sigmoid(margin: Column) -> Column:
    """Click probability ``1 / (1 + exp(-margin))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(df: DataFrame, release: Release, mask_col: str = "mask", keep_margin: bool = True) -> DataFrame:
    """Add ``margin`` and ``score`` (click probability) from the packed slot mask."""
    out = df.withColumn("margin", margin_from_mask(mask_col, release)).withColumn("score", sigmoid(F.col("margin")))
    return out if keep_margin else out.drop("margin")


def classify(scored: DataFrame, threshold: float, score_col: str = "score", out: str = "prediction") -> DataFrame:
    """Add ``prediction``: 1.0 when the score is strictly above ``threshold``, else 0.0."""
    return scored.withColumn(out, (F.col(score_col) > F.lit(float(threshold))).cast("double"))


def scores_for_all(df: DataFrame, releases: list[Release], mask_col: str = "mask") -> DataFrame:
    """One row per input row and release: ``model_version``, ``margin``, ``score`` (a generator, not a join)."""
    per_model = F.array(
        *[
            F.struct(F.lit(r.model_version).cast("bigint").alias("model_version"), margin_from_mask(mask_col, r).alias("margin"))
            for r in releases
        ]
    )
    return (
        df.withColumn("_m", F.explode(per_model))
        .withColumn("model_version", F.col("_m.model_version"))
        .withColumn("margin", F.col("_m.margin"))
        .drop("_m")
        .withColumn("score", sigmoid(F.col("margin")))
    )


def with_release_as_of(df: DataFrame, releases: DataFrame, at_ms: Column) -> DataFrame:
    """Add ``model_version`` and ``trained_at_ms`` of the newest release trained at or before ``at_ms``, null if there is none.

    The times lie sorted in one value that the query looks up first. Each row finds its place there by halving the
    range that is left, so neither the plan nor a row's work grows with the number of releases to speak of.
    """
    entry = F.struct("trained_at_ms", "model_version")
    looked_up = releases.agg(F.sort_array(F.collect_list(entry))).scalar()
    times = F.col("_times")
    zero, size = F.lit(0), F.size(times)
    halve = lambda low, high: F.floor((low + high) / 2).cast("int")

    def step(state: Column, _: Column) -> Column:
        low, high = state["low"], state["high"]
        middle = halve(low, high)
        known = (low < high) & (F.get(times, middle)["trained_at_ms"] <= at_ms)
        return F.struct(F.when(known, middle + 1).otherwise(low).alias("low"), F.when(known | (low >= high), high).otherwise(middle).alias("high"))

    steps = F.sequence(zero, F.ceil(F.log2(size + 1)).cast("int"))
    place = F.aggregate(steps, F.struct(zero.alias("low"), size.alias("high")), step, lambda state: state["low"])
    found = df.withColumn("_times", looked_up).withColumn("_release", F.when(at_ms.isNotNull() & (place > 0), F.get(times, place - 1)))
    return found.select(*df.columns, "_release.model_version", "_release.trained_at_ms")


def score_by_named_release(df: DataFrame, releases: list[Release], mask_col: str = "mask", how: str = "inner") -> DataFrame:
    """Add ``margin`` and ``score`` under the release that each row's ``model_version`` names.

    Other rows are dropped, or kept without a score if ``how`` is ``left``. The releases are joined as a table with one row each, so their number does not lengthen the generated code.
    """
    tables = [(r.model_version, r.intercept, margin_tables(r)) for r in releases]
    named = df.sparkSession.createDataFrame(tables, "model_version bigint, _intercept double, _tables array<array<double>>")
    margin = F.col("_intercept")
    for k in range(len(tables[0][2]) if tables else 0):
        chunk = F.shiftright(mask_col, k * MASK_CHUNK_BITS).bitwiseAND(F.lit((1 << MASK_CHUNK_BITS) - 1).cast("bigint"))
        margin = margin + F.get(F.get("_tables", F.lit(k)), chunk.cast("int"))
    scored = df.join(F.broadcast(named), "model_version", how).withColumn("margin", margin)
    return scored.drop("_intercept", "_tables").withColumn("score", sigmoid(F.col("margin")))


def log_loss(margin: Column, label: Column) -> Column:
    """``-ln(p)`` for label 1 and ``-ln(1 - p)`` for label 0, without overflow for extreme margins."""
    wrong = F.when(label == 1.0, -margin).otherwise(margin)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


@dataclass(frozen=True)
class Fit:
    intercept: float
    weights: tuple[float, ...]
    n_rows: int
    n_pos: int
    trained_at_ms: int


class EmptyTrainingSetError(ValueError):
    """Raised when there is no training row."""


def mask_label_counts(obs: DataFrame, mask_col: str = "mask", label_col: str = "label") -> DataFrame:
    """``mask, label, weight``: how many rows share each slot mask and label."""
    return obs.groupBy(F.col(mask_col).alias("mask"), F.col(label_col).alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def train_classifier(counts: DataFrame, num_bits: int = 24, max_iter: int = 200, tol: float = 1e-10) -> Fit:
    """Unregularised binary logistic regression with intercept on ``mask, label, weight`` counts.

    Equivalent to fitting every underlying row (weights are row counts).  Labels
    must be 0/1.  Returns the coefficients, the row and click counts, and the
    epoch-ms time at which the fit ended.
    """
    counts = materialize(counts)
    totals = counts.agg(
        F.sum("weight").alias("n"),
        F.sum(F.col("weight") * F.col("label")).alias("p"),
        F.count(F.when(~F.col("label").isin(0.0, 1.0) | F.col("label").isNull(), 1)).alias("bad"),
    ).collect()[0]
    if not totals["n"]:
        raise EmptyTrainingSetError("no training rows")
    if totals["bad"]:
        raise ValueError("labels must be 0.0 or 1.0")
    train = counts.select(array_to_vector(H.mask_to_features("mask", num_bits)).alias("features"), "label", "weight")
    lr = LogisticRegression(
        family="binomial",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
        weightCol="weight",
    )
    model = lr.fit(train)
    ended = int(time.time() * 1000)
    return Fit(
        intercept=float(model.intercept),
        weights=tuple(float(w) for w in model.coefficients.toArray()),
        n_rows=int(totals["n"]),
        n_pos=int(round(totals["p"] or 0)),
        trained_at_ms=ended,
    )


def fit_to_release(fit: Fit, model_version: int, trained_at_ms: int | None = None, num_bits: int = 24, seed: int = 42) -> Release:
    return Release(
        model_version=model_version,
        trained_at_ms=fit.trained_at_ms if trained_at_ms is None else trained_at_ms,
        intercept=fit.intercept,
        weights=fit.weights,
        num_bits=num_bits,
        seed=seed,
        threshold=DEFAULT_THRESHOLD,
    )


def releases_frame(spark: SparkSession, releases: list[Release]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in releases], RELEASE_SCHEMA)


def publish_release(spark: SparkSession, registry_path: str, release: Release) -> None:
    """Append one release to the registry table; running scorers pick it up on their next batch."""
    releases_frame(spark, [release]).coalesce(1).write.mode("append").parquet(registry_path)
