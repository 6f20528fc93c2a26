"""Mixing a corpus to target weights with soft domain membership.

A classifier learned from a labelled table gives each document its posterior over domains. Nonnegative
document rates are then fitted so that the expected tokens of every domain match their targets: projected
gradient steps on the squared difference, each one aggregate over all documents. A step lowers a document's
rate by its posteriors times the domains' relative excess, so only a few numbers per step leave the cluster.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.classifier import TextClassifier, classify, fit
from clicklens.llm.frames import written
from clicklens.sources.tables import read_table

#: Shares of the tokens that each language is to have.
TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def fit_rates(
    tokens: DataFrame, classes: list, targets: dict, total: float | None = None, steps: int = 30, precision: float = 1e-3
) -> Column:
    """The rate of a document as an expression over its ``posteriors``; ``tokens`` also has its ``n_tokens``.

    Without ``total``, the mixture is as large as it must be for no domain to shrink. Fitting ends when every
    domain is within ``precision`` of its target, or after ``steps`` steps. A domain that is no document's likeliest
    can't be mixed: its target goes to the others. A warning names every target that is not met.
    """
    mass = lambda rate: [F.sum(F.col("n_tokens") * F.col("posteriors")[k] * rate) for k in range(len(classes))]
    sums = lambda rate: [x or 0.0 for x in tokens.agg(*mass(rate)).first()]
    rate = F.lit(1.0)
    have = sums(rate)
    likeliest = F.array_position("posteriors", F.array_max("posteriors")) - 1
    real = {r.k for r in tokens.where("n_tokens > 0").select(likeliest.alias("k")).distinct().collect()}
    used = [k for k, c in enumerate(classes) if targets.get(c, 0) > 0 and k in real]
    absent = [c for c, target in targets.items() if target > 0 and c not in [classes[k] for k in used]]
    if absent and real:
        warnings.warn(f"targets not met, for want of documents: {', '.join(map(str, absent))}", stacklevel=2)
    if not used:
        return rate
    share = {k: targets[classes[k]] / sum(targets[classes[j]] for j in used) for k in used}
    total = total or max(have[k] / share[k] for k in used)
    goal = {k: share[k] * total for k in used} | {k: 0.0 for k, c in enumerate(classes) if targets.get(c) == 0}
    now = have
    for _ in range(steps):
        if all(abs(now[k] - g) <= precision * total for k, g in goal.items()):
            break
        excess = [F.col("posteriors")[k] * F.lit((now[k] - g) / have[k]) for k, g in goal.items() if have[k]]
        rate = F.greatest(F.lit(0.0), rate - sum(excess[1:], excess[0]))
        now = sums(rate)
    unmet = [f"{classes[k]} ({now[k] / total:.4f} for {g / total:.4f})" for k, g in goal.items() if abs(now[k] - g) > precision * total]
    if unmet:
        warnings.warn(f"targets not met after {steps} steps: {', '.join(unmet)}", stacklevel=2)
    return rate


def mix(docs: DataFrame, model: TextClassifier, targets: dict, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add to every row its ``n_tokens`` (words), ``posteriors`` over ``model.classes``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down by the hash of the row's key, in proportion to its fraction, but
    at least 1 for rates of nearly 1 or more. Documents without words have no tokens to mix but keep their rate.
    Domains without a target are left alone. Columns of these names are replaced.
    """
    made = ["n_tokens", "posteriors", "rate", "copies"]
    scored = classify(docs.drop(*(set(made) - {key, text})), model, text, "posteriors", "n_tokens")
    rate = fit_rates(written(scored.select("n_tokens", "posteriors"), "posteriors"), model.classes, targets)
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = F.floor(F.col("rate") + chance)
    return scored.withColumn("rate", rate).withColumn("copies", F.when(F.col("rate") > 0.95, F.greatest(copies, F.lit(1))).otherwise(copies))


def language_model(spark: SparkSession, sf_dir: str) -> TextClassifier:
    """Learn languages from documents whose label says that they are good text."""
    labels = read_table(spark, sf_dir, "labels").where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(4000)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return fit(docs.join(F.broadcast(labels.select("doc_id")), "doc_id"), "text", "lang", sample=4000, steps=60)


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posteriors, rate and copies of every document in a mixture of languages with the weights ``TARGETS``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mix(docs, language_model(spark, sf_dir), TARGETS).drop("text")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` mixed to ``TARGETS``: each row as often as its copies say, with its own columns, whatever their names.

    Null and empty texts have no tokens to mix and stay once, and repeated rows are mixed one by one.
    """
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    mixed = mix(rows, language_model(spark, sf_dir), TARGETS).where("copies > 0")
    copied = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return copied.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
