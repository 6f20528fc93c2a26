"""Quality rules from cross-document line frequency, in DataFrame functions only.

Lines are normalised and hashed, and counted over the distinct texts of their host. Lines above the limit
are boilerplate; a document that loses too much of its text with them is depleted and rejected. A few plain
measures of the text itself reject documents that are too short or that repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.frames import written
from clicklens.sources.tables import read_table

#: A line is boilerplate of its host from this many distinct texts on, however many the host has.
MIN_TEXTS = 10
#: A document is depleted when it keeps fewer words than this, or less than this share of its words.
MIN_WORDS, MIN_KEPT = 50, 0.5

SPACE = r"[\\x20\\x09-\\x0D]+"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Per row of ``docs``: the measures of its text, and its lines as (hash, words) for counting across documents.

    Helper columns start with an underscore. Null texts count as empty, a null host as the empty one.
    Windows of three words are compared by 64-bit hash: sorted by it, equal ones are neighbours; their places,
    sorted again, cover up to three words each.
    """
    split_words = lambda of: f"array_remove(split({of}, '{SPACE}'), '')"
    return (
        docs.select("*", F.coalesce(text, F.lit("")).alias("_text"), F.coalesce(host, F.lit("")).alias("_host"))
        .selectExpr(
            "*",
            f"{split_words('_text')} AS _words",
            f"filter(split(_text, '\\n'), l -> l RLIKE '[^\\\\x20\\\\x09-\\\\x0D]') AS _lines",
        )
        .selectExpr(
            "*",
            "CAST(size(_words) AS BIGINT) AS _n_words",
            "CAST(length(array_join(_words, '')) AS BIGINT) AS _word_chars",
            "CAST(regexp_count(_text, '[#*$%&|<>]') AS BIGINT) AS _n_symbols",
            "CAST(size(_lines) - size(array_distinct(_lines)) AS BIGINT) AS _n_dup_lines",
            "if(size(_words) > 3, transform(sequence(0, size(_words) - 3),"
            " i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])), array()) AS _windows",
            f"transform(transform(_lines, l -> {split_words('lower(l)')}),"
            " w -> struct(xxhash64(w) AS line, size(w) AS words)) AS _hashed",
            "xxhash64(_text) AS _same",
        )
        .selectExpr(
            "*",
            "if(size(array_distinct(_windows)) < size(_windows),"
            " sort_array(transform(_windows, (h, i) -> struct(h, i))), array()) AS _sorted",
        )
        .selectExpr(
            "*",
            "sort_array(array_compact(transform(_sorted, (x, j) ->"
            " if(x.h = get(_sorted, j - 1).h OR x.h = get(_sorted, j + 1).h, x.i, NULL)))) AS _places",
        )
        .selectExpr(
            "*",
            "aggregate(transform(_places, (p, j) -> least(3, coalesce(get(_places, j + 1) - p, 3))), 0L,"
            " (n, w) -> n + w) AS _n_repeat_words",
        )
        .drop("_text", "_words", "_lines", "_windows", "_sorted", "_places")
    )


def boilerplate(lines: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Lines (``_host``, ``line``) that stand in many distinct texts of their host; ``_same`` tells texts apart.

    Exact copies of one text count once, so copying a document does not turn it into boilerplate.
    """
    counts = lines.groupBy("_host", "line").agg(F.count_distinct("_same").alias("n"))
    return counts.where(F.col("n") >= min_texts).select("_host", "line")


def line_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Judge every row: the measures, ``base_failed``, ``n_boilerplate_words`` and the verdict ``kept``.

    ``base_failed`` holds for fewer than 50 words, or more than half of them in repeated 3-word windows. Of the
    rest, a document is kept unless removing its host's boilerplate lines depletes it. Repeated rows are judged
    alike; an empty table gives an empty result.
    """
    columns = [F.col(f"_{m}").alias(m) for m in MEASURES]
    rows = written(
        measure(docs.select(F.col(key), F.col(text), F.col(host)), text, host).select(
            key, *columns, "_host", "_same", "_hashed", F.monotonically_increasing_id().alias("_row")
        ),
        "lines",
    )
    lines = rows.select("_row", "_host", "_same", F.inline("_hashed"))
    common = written(boilerplate(lines), "boilerplate")
    removed = lines.join(common, ["_host", "line"]).groupBy("_row").agg(F.sum("words").alias("n_boilerplate_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    depleted = (F.col("n_boilerplate_words") > 0) & ((left < MIN_WORDS) | (left < MIN_KEPT * F.col("n_words")))
    return (
        rows.join(removed, "_row", "left")
        .withColumn("n_boilerplate_words", F.coalesce("n_boilerplate_words", F.lit(0)))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .select(key, *MEASURES, "base_failed", (~F.col("base_failed") & ~depleted).alias("kept"), "n_boilerplate_words")
    )


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its measures and the verdict of the quality rules."""
    return line_rules(read_table(spark, sf_dir, "documents"))
