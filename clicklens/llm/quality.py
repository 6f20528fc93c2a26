"""Document quality with hierarchical empirical Bayes: text evidence corrected by what its site is like.

A text classifier gives each document's probability of being good. The mean over a host is drawn towards the
mean of all documents, and the mean over a path of that host towards the host's, by as much as the spread
between sites and their sizes justify: a sparse site hardly moves a verdict, a large one does. A document is left
out of the means it is judged by, so that its own evidence counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.classifier import TextClassifier, classify, fit
from clicklens.llm.frames import written
from clicklens.sources.tables import read_table

#: Documents below this posterior probability of being good are rejected.
THRESHOLD = 0.5
#: Columns that a verdict consists of.
MADE = ["p_text", "host_rate", "path_rate", "p_good", "kept"]


def prior_weight(groups: DataFrame, parent_rate: str) -> float:
    """How many documents the parent's rate counts for, by the method of moments.

    ``groups`` has a row per site with its ``n`` documents, ``total`` probability, ``squares`` and its parent's rate.
    """
    mean = F.col("total") / F.col("n")
    inside = F.greatest(F.col("squares") / F.col("n") - mean * mean, F.lit(0.0)) / F.greatest(F.col("n") - 1, F.lit(1))
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * ((mean - F.col(parent_rate)) ** 2 - inside)).alias("between"),
        F.sum(F.col("n") * F.col(parent_rate) * (1 - F.col(parent_rate))).alias("most"),
    ).first()
    if not row.most or row.between <= 0:
        return 1e6
    return min(max(row.most / row.between - 1, 1.0), 1e6)


def site_sums(scored: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Documents and summed probabilities of each ``host`` and ``path``, and the numbers that ``site_rates`` needs besides."""
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")]
    p = F.col("p_text")
    paths = written(
        scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")), "paths"
    )
    whole = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    whole = min(max(0.5 if whole is None else whole, 1e-4), 1 - 1e-4)
    hosts = paths.groupBy("host").agg(*sums).withColumn("all_rate", F.lit(whole))
    of_host = prior_weight(hosts, "all_rate")
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total"))
    rate = (F.col("host_total") + of_host * whole) / (F.col("host_n") + of_host)
    paths = written(paths.join(hosts, "host").withColumn("host_rate", rate), "site-sums")
    return paths.drop("squares", "host_rate"), {"whole": whole, "host": of_host, "path": prior_weight(paths, "host_rate")}


def site_rates(numbers: dict[str, float]) -> tuple[Column, Column]:
    """The shrunk rates of good documents of a row's host and path, both without the row's own ``p_text``.

    A host without other documents has the rate of all documents, and a path without others has its host's.
    """
    others = lambda total: F.greatest(F.col(total) - F.col("p_text"), F.lit(0.0))
    host = (others("host_total") + numbers["host"] * numbers["whole"]) / (F.col("host_n") - 1 + numbers["host"])
    return host, (others("total") + numbers["path"] * host) / (F.col("n") - 1 + numbers["path"])


def with_verdicts(docs: DataFrame, model: TextClassifier, good: object, text: str, host: str, path: str) -> DataFrame:
    """The ``text`` of each row of ``docs``, its other columns as ``row``, and the columns ``MADE``.

    The texts are scored twice rather than shuffled: once for the sums of their sites and once for the verdicts.
    """
    at = model.classes.index(good) if good in model.classes else 0
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    score = lambda df: classify(df, model, "text", "p", "words").withColumn("p_text", F.col("p")[at]).drop("p", "words")
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"), name(host).alias("host"), name(path).alias("path")
    )
    sums, numbers = site_sums(score(rows.drop("row")).drop("text"))
    host_rate, path_rate = site_rates(numbers)
    odds = lambda p: p / (1 - p)
    bounded = F.least(F.greatest(F.col("p_text"), F.lit(1e-9)), F.lit(1 - 1e-9))
    moved = odds(bounded) * odds(F.least(F.greatest("path_rate", F.lit(1e-4)), F.lit(1 - 1e-4))) / odds(numbers["whole"])
    return (
        score(rows)
        .join(sums, ["host", "path"])
        .withColumns({"host_rate": host_rate, "path_rate": path_rate})
        .withColumn("p_good", moved / (1 + moved))
        .withColumn("kept", F.col("p_good") >= THRESHOLD)
    )


def columns_of(docs: DataFrame, text: str) -> dict[str, Column]:
    """Where ``with_verdicts`` holds each column of ``docs``."""
    return {c: (F.col("text") if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns}


def judge(docs: DataFrame, model: TextClassifier, good: object, text: str, host: str, path: str) -> DataFrame:
    """Add ``p_text``, ``host_rate``, ``path_rate``, ``p_good`` and ``kept`` to every row of ``docs``.

    Null hosts and paths count as the empty name. Existing columns of these names are replaced. Empty and null
    texts are judged by their shape features like all others. Repeated rows stay, and count as often in their site.
    """
    own = [column for name, column in columns_of(docs, text).items() if name not in MADE]
    return with_verdicts(docs, model, good, text, host, path).select(*own, *MADE)


def good_model(documents: DataFrame, labels: DataFrame, sample: int = 8000) -> TextClassifier:
    """Learn to tell good documents (of quality, and not toxic) from others by at most ``sample`` labelled ones."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    some = labels.where("quality IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(sample).select("doc_id", good.cast("int").alias("good"))
    return fit(documents.select("doc_id", "text").join(F.broadcast(some), "doc_id"), "text", "good", sample)


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its site-corrected probability of being good and the verdict; languages are paths."""
    docs = read_table(spark, sf_dir, "documents")
    model = good_model(docs, read_table(spark, sf_dir, "labels"))
    return judge(docs.select("doc_id", "source", "lang", "text"), model, 1, "text", "source", "lang").drop("text")


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` that pass the quality classifier, with their own columns, whatever their names.

    Null and empty texts are judged like all others, and so is each of several repeated rows.
    """
    model = good_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return with_verdicts(docs, model, 1, "text", "source", "lang").where("kept").select(*columns_of(docs, "text").values())
