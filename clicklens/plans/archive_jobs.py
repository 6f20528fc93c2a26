"""Jobs over the archived impression log (``ad_log_lines``) and the model registry.

Each job takes the Spark session and the folder holding the tables and returns a
DataFrame; parameters have the defaults the monitoring dashboard uses.  The
heavy path is shared:

    lines -> parse (JVM) -> slot mask (one Arrow UDF pass) -> score (JVM)
          -> counts per (first cutoff, score)  [map-side combined]

With a fixed model each minute collapses to that model's distinct scores, so
the shuffle is tiny whatever the log size.  Where the model is not fixed yet
(training, comparisons of every release) the counts are kept per slot mask,
at most 2**24 per minute and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import evaluation as E
from clicklens.operators import features as X
from clicklens.operators import model as M
from clicklens.operators import parse as P
from clicklens.session import materialize, scratch_path, ship_code, spread
from clicklens.sources.tables import read_table

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DEFAULT_MODEL = 6


# --------------------------------------------------------------------------
# Shared building blocks
# --------------------------------------------------------------------------


def log_lines(spark: SparkSession, base: str, table: str = "ad_log_lines") -> DataFrame:
    ship_code(spark)
    return spread(read_table(spark, base, table))


def observations(spark: SparkSession, base: str) -> DataFrame:
    """Valid observations: ``file_name, line_no, ts_ms, label, fields``."""
    return P.parse_timestamped(log_lines(spark, base))


def masked_observations(spark: SparkSession, base: str) -> DataFrame:
    """Observations with the packed 24-slot parity ``mask``."""
    return X.with_mask(observations(spark, base))


def releases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_releases")


def score_counts(spark: SparkSession, base: str, models: list[M.Release]) -> DataFrame:
    """Rows per (``model_version``, ``margin``, ``score``, ``label``) over the whole archive, as ``weight`` (materialised once).

    Rows are scored before they are counted, so only the models' distinct scores are shuffled.
    """
    scored = M.scores_for_all(masked_observations(spark, base), models)
    return materialize(scored.groupBy("model_version", "margin", "score", "label").agg(F.count(F.lit(1)).alias("weight")))


def score_cells(obs: DataFrame, release: M.Release, interval_ms: int = MINUTE_MS, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts per (group, first cutoff, score) of one model, materialised once.

    Rows are scored before the aggregate (a few array lookups in generated
    code), so the map-side combine collapses each minute to the model's
    distinct scores instead of shuffling one cell per distinct slot mask.
    """
    scored = M.score(X.with_mask(obs), release, keep_margin=False)
    return materialize(E.time_cells(scored, interval_ms, by, ("score",)))


def model_series(obs: DataFrame, release: M.Release, interval_ms: int = MINUTE_MS, anchor: str = "one", **kw) -> DataFrame:
    """Cumulative auPRC of one model over ``obs`` (``timestamp, auPRC``)."""
    return E.cumulative_auprc_cells(score_cells(obs, release, interval_ms), interval_ms, anchor, **kw)


# --------------------------------------------------------------------------
# Parsing and features
# --------------------------------------------------------------------------


def parse_timestamped_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed observations of the archived log; invalid lines give no row."""
    return observations(spark, base)


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Invalid archived lines with the first failing rule, written to their own table and read back."""
    bad = P.quarantine_timestamped(log_lines(spark, base)).select("file_name", "line_no", "value", "reason")
    out = scratch_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def namespace_features(spark: SparkSession, base: str) -> DataFrame:
    return X.namespace_features(observations(spark, base)).select("file_name", "line_no", "terms")


def cross_features(spark: SparkSession, base: str) -> DataFrame:
    obs = X.namespace_features(observations(spark, base))
    return X.cross_features(obs).select("file_name", "line_no", "pairs")


def parity_hash_bits(spark: SparkSession, base: str) -> DataFrame:
    return X.parity_hash(observations(spark, base)).select("file_name", "line_no", "bits")


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return X.featurize(observations(spark, base)).select("file_name", "line_no", "ts_ms", "label", "features")


def hashed_features_custom_width(spark: SparkSession, base: str, num_bits: int = 1024, seed: int = 42) -> DataFrame:
    return X.hashed_slots(observations(spark, base), num_bits=num_bits, seed=seed).select("file_name", "line_no", "slots")


# --------------------------------------------------------------------------
# Scoring and decisions
# --------------------------------------------------------------------------


def score_impressions(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL) -> DataFrame:
    release = M.get_release(releases(spark, base), model_version)
    scored = M.score(masked_observations(spark, base), release)
    return scored.select("file_name", "line_no", "ts_ms", "label", "margin", "score")


def classify_impressions(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL, threshold: float | None = None) -> DataFrame:
    release = M.get_release(releases(spark, base), model_version)
    t = release.decision_threshold if threshold is None else threshold
    scored = M.score(masked_observations(spark, base), release)
    return M.classify(scored, t).select("file_name", "line_no", "label", "score", "prediction")


def confusion_at_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts of every release at its own threshold."""
    rels = M.list_releases(releases(spark, base))
    scored = score_counts(spark, base, rels)
    threshold = F.lit(None).cast("double")
    for r in rels:
        threshold = F.when(F.col("model_version") == r.model_version, F.lit(r.decision_threshold)).otherwise(threshold)
    pred = F.col("score") > threshold
    pos = F.col("label") == 1.0
    n = F.col("weight")
    agg = scored.groupBy("model_version").agg(
        F.sum(F.when(pred & pos, n).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(pred & ~pos, n).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~pred & ~pos, n).otherwise(0)).cast("bigint").alias("tn"),
        F.sum(F.when(~pred & pos, n).otherwise(0)).cast("bigint").alias("fn"),
    )
    models = releases(spark, base).select("model_version")
    out = models.join(agg, "model_version", "left").fillna(0, ["tp", "fp", "tn", "fn"])
    return out.select(
        "model_version",
        "tp",
        "fp",
        "tn",
        "fn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


# --------------------------------------------------------------------------
# Whole-log curves and areas
# --------------------------------------------------------------------------


def _curve_points(scored_counts: DataFrame, by: tuple[str, ...], point_col: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return scored_counts.groupBy(*by, point_col, *extra).agg(
        F.sum(F.when(F.col("label") == 1.0, F.col("weight")).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("label") == 1.0, 0).otherwise(F.col("weight"))).cast("bigint").alias("neg"),
    )


def pr_curve(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL) -> DataFrame:
    release = M.get_release(releases(spark, base), model_version)
    counts = score_counts(spark, base, [release])
    points = _curve_points(counts, (), "margin", ("score",))
    rc = E.running_counts(points, (), "margin")
    return rc.select(
        "margin",
        "score",
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def area_from_counts(scored_counts: DataFrame, by: tuple[str, ...], anchor: str, num_bins: int | None = None) -> DataFrame:
    points = _curve_points(scored_counts, by, "score")
    edges = E.band_edges(points, "score")
    rc = E.running_sums(points, by, "score", "pos", "neg", edges)
    if num_bins is not None:
        return E._binned_area(rc, list(by), "score", num_bins, anchor, edges)
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    term = E._area_terms(F.col("pos"), F.col("tp"), F.col("fp"), prev_tp, prev_fp, anchor)
    return rc.groupBy(*by).agg(E._area(F.sum(term), F.max("P")).alias("auPRC"))


def auprc(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL, anchor: str = "one") -> DataFrame:
    release = M.get_release(releases(spark, base), model_version)
    counts = score_counts(spark, base, [release])
    return area_from_counts(counts, (), anchor)


def auprc_binned(spark: SparkSession, base: str, num_bins: int = 1000, model_version: int = DEFAULT_MODEL, anchor: str = "one") -> DataFrame:
    release = M.get_release(releases(spark, base), model_version)
    counts = score_counts(spark, base, [release])
    return area_from_counts(counts, (), anchor, num_bins=num_bins)


def model_version_auprc(spark: SparkSession, base: str) -> DataFrame:
    rel_df = releases(spark, base)
    rels = M.list_releases(rel_df)
    scored = score_counts(spark, base, rels)
    areas = area_from_counts(scored, ("model_version",), "one")
    totals = scored.groupBy("model_version").agg(
        F.sum("weight").alias("n_rows"), F.sum(F.col("weight") * F.col("label")).cast("bigint").alias("n_pos")
    )
    found = rel_df.select("model_version", "trained_at_ms").join(areas, "model_version", "left").join(totals, "model_version", "left")
    return found.select(
        "model_version",
        "trained_at_ms",
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
        F.coalesce("n_pos", F.lit(0).cast("bigint")).alias("n_pos"),
        F.coalesce("auPRC", F.lit(0.0)).alias("auPRC"),
    )


# --------------------------------------------------------------------------
# Time grid
# --------------------------------------------------------------------------


def time_bounds(spark: SparkSession, base: str) -> DataFrame:
    return E.time_bounds(observations(spark, base))


def minute_cutoffs(spark: SparkSession, base: str, interval_ms: int = MINUTE_MS) -> DataFrame:
    return E.minute_cutoffs(observations(spark, base), interval_ms)


def rows_before_cutoff(spark: SparkSession, base: str, cutoff_ms: int = 1772444400000) -> DataFrame:
    return E.rows_before(observations(spark, base), cutoff_ms).select("file_name", "line_no", "ts_ms", "label")


# --------------------------------------------------------------------------
# Cumulative series
# --------------------------------------------------------------------------


def cumulative_auprc(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL, interval_ms: int = MINUTE_MS, anchor: str = "one") -> DataFrame:
    """Flagship: for every cutoff, the auPRC of the model over all rows strictly before it."""
    release = M.get_release(releases(spark, base), model_version)
    return model_series(observations(spark, base), release, interval_ms, anchor)


def cumulative_auprc_first_anchor(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL, interval_ms: int = MINUTE_MS) -> DataFrame:
    return cumulative_auprc(spark, base, model_version, interval_ms, anchor="first")


def cumulative_auprc_hourly(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL) -> DataFrame:
    return cumulative_auprc(spark, base, model_version, HOUR_MS, "one")


def cumulative_auprc_window(
    spark: SparkSession, base: str, since: int = 1772443200000, until: int = 1772445600000, model_version: int = DEFAULT_MODEL
) -> DataFrame:
    """Cutoffs in ``[since, until)`` only; the expansion is clipped to them, values still cover all history."""
    release = M.get_release(releases(spark, base), model_version)
    return model_series(observations(spark, base), release, MINUTE_MS, "one", since=since, until=until)


def cumulative_auprc_approx(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL, precision: float = 0.01) -> DataFrame:
    """Per-minute series on scores thinned to ``precision`` within each minute; values are off by a few times that share."""
    release = M.get_release(releases(spark, base), model_version)
    cells = materialize(E.thinned_cells(score_cells(observations(spark, base), release), precision))
    return E.cumulative_auprc_cells(cells, MINUTE_MS, "one")


def binned_cumulative_auprc(spark: SparkSession, base: str, num_bins: int = 1000, model_version: int = DEFAULT_MODEL) -> DataFrame:
    release = M.get_release(releases(spark, base), model_version)
    return model_series(observations(spark, base), release, MINUTE_MS, "one", num_bins=num_bins)


def cumulative_auprc_by_site(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL) -> DataFrame:
    """Per-site series; the site is the 14th feature, compared as exact text (null when absent)."""
    release = M.get_release(releases(spark, base), model_version)
    obs = observations(spark, base).withColumn("site", F.get(F.col("fields"), 13))
    cells = score_cells(obs, release, MINUTE_MS, ("site",))
    series = E.cumulative_auprc_cells(cells, MINUTE_MS, "one", by=("site",), fill_grid=False)
    return series.select("site", "timestamp", "auPRC")


def cumulative_auprc_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Every release's series on one shared grid, stamped with its training time."""
    rel_df = releases(spark, base)
    rels = M.list_releases(rel_df)
    # one (model, score) per row and release, combined map-side per (model, minute, score)
    scored = M.scores_for_all(X.with_mask(observations(spark, base)), rels)
    cells = materialize(E.time_cells(scored, MINUTE_MS, ("model_version",), ("score",)))
    groups = rel_df.select(F.col("model_version"))
    series = E.cumulative_auprc_cells(cells, MINUTE_MS, "one", by=("model_version",), groups=groups, bounds=E.cell_bounds(cells))
    stamps = rel_df.select("model_version", F.col("trained_at_ms").alias("classifierLastRetrained"))
    return series.join(F.broadcast(stamps), "model_version").select("model_version", "timestamp", "auPRC", "classifierLastRetrained")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# --------------------------------------------------------------------------

# Archived lines split into parts, with the first failing rule (null when valid).
LINE_CHECKS_SQL = r"""
WITH s AS (
    SELECT file_name, line_no, value, regexp_replace(value, '\t+$', '') AS stripped FROM ad_log_lines
), p AS (
    SELECT *, string_split(stripped, chr(9)) AS parts FROM s
)
SELECT *,
    CASE
        WHEN stripped = '' THEN 'empty'
        WHEN len(parts) < 2 THEN 'too_few_fields'
        WHEN NOT (regexp_full_match(parts[1], '-?[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL) THEN 'bad_timestamp'
        WHEN NOT regexp_full_match(trim(parts[2], ' '), '(\+?0*1(\.0*)?|[+-]?(0+(\.0*)?|\.0+))') THEN 'bad_label'
    END AS reason
FROM p
"""

VALID_OBSERVATIONS_SQL = f"""
SELECT file_name, line_no, CAST(parts[1] AS BIGINT) AS ts_ms, CAST(trim(parts[2], ' ') AS DOUBLE) AS label, parts[3:] AS fields
FROM ({LINE_CHECKS_SQL}) WHERE reason IS NULL
"""

QUARANTINED_LINES_SQL = f"SELECT file_name, line_no, value, reason FROM ({LINE_CHECKS_SQL}) WHERE reason IS NOT NULL"

NAMESPACED_TERMS_SQL = f"""
SELECT file_name, line_no, list_transform(fields, lambda v, i: 'f' || CAST(i - 1 AS VARCHAR) || '_' || v) AS terms
FROM ({VALID_OBSERVATIONS_SQL})
"""

INTERACTION_PAIRS_SQL = f"""
SELECT file_name, line_no, flatten(list_transform(terms, lambda x: list_transform(terms, lambda y: x || ';' || y))) AS pairs
FROM ({NAMESPACED_TERMS_SQL})
"""

TIME_BOUNDS_SQL = f"SELECT min(ts_ms) AS min_ms, max(ts_ms) AS max_ms FROM ({VALID_OBSERVATIONS_SQL})"

MINUTE_CUTOFFS_SQL = f"""
SELECT unnest(generate_series(lo + ((-lo % 60000) + 60000) % 60000, hi + ((-hi % 60000) + 60000) % 60000, 60000)) AS cutoff
FROM (SELECT min(ts_ms) AS lo, max(ts_ms) AS hi FROM ({VALID_OBSERVATIONS_SQL})) WHERE lo IS NOT NULL
"""

ROWS_BEFORE_CUTOFF_SQL = f"SELECT file_name, line_no, ts_ms, label FROM ({VALID_OBSERVATIONS_SQL}) WHERE ts_ms < 1772444400000"


# --------------------------------------------------------------------------
# Calibration
# --------------------------------------------------------------------------


def calibration_by_site_hour(spark: SparkSession, base: str, model_version: int = DEFAULT_MODEL) -> DataFrame:
    """Per site and UTC hour: rows, clicks, mean predicted click probability, observed click rate and their gap.

    A well-ranked model can still be badly calibrated (auPRC only sees the
    order of scores); this shows where predicted and observed click rates part.
    Rows are scored first and summed per (site, hour), so a site holding a
    large share of the log is reduced map-side before the shuffle.
    """
    release = M.get_release(releases(spark, base), model_version)
    obs = observations(spark, base).withColumn("site", F.get(F.col("fields"), 13))
    hour = (F.floor(F.col("ts_ms") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("bigint")
    scored = M.score(X.with_mask(obs), release, keep_margin=False)
    agg = scored.groupBy("site", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("n_clicks"),
        F.sum("score").alias("_score_sum"),
    )
    return agg.select(
        "site",
        "hour",
        "n_rows",
        "n_clicks",
        (F.col("_score_sum") / F.col("n_rows")).alias("mean_score"),
        (F.col("n_clicks") / F.col("n_rows")).alias("click_rate"),
        (F.col("_score_sum") / F.col("n_rows") - F.col("n_clicks") / F.col("n_rows")).alias("gap"),
    )
