"""Precision-recall evaluation: curves, areas and the per-minute cumulative series.

Conventions
-----------
* Equal scores form one curve point; points are taken in descending score.
* ``auPRC = sum_i pos_i * (p_i + p_(i-1)) / (2 * P)``: the trapezoid area from
  recall 0.  ``anchor="one"`` starts the curve at precision 1, ``"first"`` at
  the first point's precision (what current Spark evaluators do).  No row or no
  positive gives 0.0.
* A row at ``ts_ms`` first counts at the next whole interval strictly after it,
  so cutoff ``c`` covers rows with ``ts_ms < c``.  The grid runs from the
  ceiling of the earliest time to the ceiling of the latest, inclusive.

Scale
-----
Every curve is computed from *cells*: counts per (group, first cutoff, score).
Cells are a map-side-combined aggregate of the rows, so the row count only
matters once.  For the cumulative series each score's running count is shuffled
once per block of cutoffs; the task that has a block's curves carries their counts
from cutoff to cutoff in arrays.  Work is (cutoffs x distinct scores);
``thinned_cells`` bounds the second factor when an approximate answer is
acceptable.  Large curves are cut into score bands: running sums inside a band
plus the total of the higher bands, so no task ever sorts a whole curve.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.functions.curves import growing_areas
from clicklens.functions.lines import ceil_to_interval, first_minute_after

ANCHORS = ("one", "first")


def _check_anchor(anchor: str) -> None:
    if anchor not in ANCHORS:
        raise ValueError(f"anchor must be one of {ANCHORS}, not {anchor!r}")


# --------------------------------------------------------------------------
# Time bounds and the cutoff grid
# --------------------------------------------------------------------------


def time_bounds(obs: DataFrame, ts_col: str = "ts_ms") -> DataFrame:
    """One row: ``min_ms``, ``max_ms`` of the event times (both null without rows)."""
    return obs.agg(F.min(ts_col).cast("bigint").alias("min_ms"), F.max(ts_col).cast("bigint").alias("max_ms"))


def grid_from_bounds(bounds: DataFrame, interval_ms: int = 60000, lo_col: str = "min_ms", hi_col: str = "max_ms", out: str = "cutoff") -> DataFrame:
    """Every multiple of ``interval_ms`` from ceil(lo) to ceil(hi), inclusive."""
    lo = ceil_to_interval(F.col(lo_col), interval_ms)
    hi = ceil_to_interval(F.col(hi_col), interval_ms)
    return bounds.where(F.col(lo_col).isNotNull()).select(F.explode(F.sequence(lo, hi, F.lit(interval_ms).cast("bigint"))).alias(out))


def minute_cutoffs(obs: DataFrame, interval_ms: int = 60000, ts_col: str = "ts_ms") -> DataFrame:
    """The cutoff grid of ``obs`` (empty intervals included); no rows without observations."""
    return grid_from_bounds(time_bounds(obs, ts_col), interval_ms)


def rows_before(obs: DataFrame, cutoff_ms: int, ts_col: str = "ts_ms") -> DataFrame:
    """Point-in-time snapshot: rows with ``ts_ms < cutoff_ms`` strictly."""
    return obs.where(F.col(ts_col) < F.lit(cutoff_ms))


# --------------------------------------------------------------------------
# Curve points and areas
# --------------------------------------------------------------------------


def _precision(tp: Column, fp: Column) -> Column:
    return F.when(tp + fp > 0, tp / (tp + fp))


def _area_terms(pos: Column, tp: Column, fp: Column, prev_tp: Column, prev_fp: Column, anchor: str) -> Column:
    """``pos * (p + p_prev)`` for one point; p_prev is the anchor at the first point."""
    p = _precision(tp, fp)
    start = F.lit(1.0) if anchor == "one" else p
    p_prev = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(start)
    return pos * (p + p_prev)


def _area(term_sum: Column, positives: Column) -> Column:
    return F.when(positives > 0, term_sum / (F.lit(2.0) * positives)).otherwise(F.lit(0.0))


def score_points(scored: DataFrame, by: Sequence[str] = (), score_col: str = "score", label_col: str = "label", extra_keys: Sequence[str] = ()) -> DataFrame:
    """Counts per distinct score: ``by..., score, pos, neg``."""
    keys = [*by, score_col, *extra_keys]
    return scored.groupBy(*keys).agg(
        F.sum(F.when(F.col(label_col) == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label_col) == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"),
    )


# Large curves are cut into bands of consecutive scores, so that many tasks compute the running sums of one
# curve. Each band holds about this many distinct scores.
SCORES_PER_BAND = 250_000
# Consecutive cutoffs whose curves one task computes from a single copy of the counts: a day of minutes.
CUTOFFS_PER_BLOCK = 1440


def band_edges(points: DataFrame, score_col: str, per_band: int = SCORES_PER_BAND) -> list[float]:
    """Scores that cut the curve into bands of about ``per_band`` distinct scores, by the scores' own distribution."""
    distinct = points.agg(F.approx_count_distinct(score_col, 0.05)).first()[0] or 0
    bands = -(-distinct // per_band)
    if bands < 2:
        return []
    shares = [k / bands for k in range(1, bands)]
    return sorted(set(points.select(score_col).distinct().approxQuantile(score_col, shares, 0.1 / bands)))


def score_band(score: Column, edges: Sequence[float]) -> Column:
    """Band of a score, 0 for the highest; equal scores share a band."""
    above = F.array_size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e > score)) if edges else F.lit(0)
    return above.cast("int")


def _with_offsets(points: DataFrame, offsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each band's offsets to its points; null keys are groups like any other."""
    renamed = offsets.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return points.join(renamed, same).drop(*[f"_of_{k}" for k in keys])


def running_sums(points: DataFrame, keys: Sequence[str], score_col: str, pos_col: str, neg_col: str, edges: Sequence[float] = ()) -> DataFrame:
    """Add ``tp``/``fp`` (counts at scores >= this one) and ``P`` (all positives) within each ``keys`` group.

    Points must have distinct scores within a group.  Running sums run inside
    (group, band) windows; each band's offset is the total of the higher bands
    of its group, from a small table with a row per group and band.  Without
    ``edges`` there is one band, and nothing to add to it.
    """
    keys = list(keys)
    ordered = F.col(score_col).desc()
    if not edges:
        w = Window.partitionBy(*keys).orderBy(ordered).rowsBetween(Window.unboundedPreceding, 0)
        sums = [F.sum(pos_col).over(w), F.sum(neg_col).over(w), F.sum(pos_col).over(Window.partitionBy(*keys))]
        return points.select(*points.columns, *[x.cast("bigint").alias(n) for x, n in zip(sums, ("tp", "fp", "P"))])
    banded = points.withColumn("_band", score_band(F.col(score_col), edges))
    totals = banded.groupBy(*keys, "_band").agg(F.sum(pos_col).alias("_bpos"), F.sum(neg_col).alias("_bneg"))
    higher = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_band",
        F.coalesce(F.sum("_bpos").over(higher), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_bneg").over(higher), F.lit(0)).alias("_oneg"),
        F.sum("_bpos").over(Window.partitionBy(*keys)).alias("P"),
    )
    w = Window.partitionBy(*keys, "_band").orderBy(ordered).rowsBetween(Window.unboundedPreceding, 0)
    return _with_offsets(banded, offsets, [*keys, "_band"]).select(
        *points.columns,
        (F.col("_opos") + F.sum(pos_col).over(w)).cast("bigint").alias("tp"),
        (F.col("_oneg") + F.sum(neg_col).over(w)).cast("bigint").alias("fp"),
        F.col("P").cast("bigint").alias("P"),
    )


def running_counts(points: DataFrame, by: Sequence[str] = (), score_col: str = "score", per_band: int = SCORES_PER_BAND) -> DataFrame:
    """Add ``tp``/``fp`` (counts at scores >= this one) and ``P`` (positives) per ``by`` group."""
    return running_sums(points, by, score_col, "pos", "neg", band_edges(points, score_col, per_band))


def pr_curve(
    scored: DataFrame, by: Sequence[str] = (), score_col: str = "score", label_col: str = "label", point_col: str | None = None, per_band: int = SCORES_PER_BAND
) -> DataFrame:
    """Running confusion counts per distinct point, highest first.

    ``point_col`` (default ``score_col``) defines the points; extra columns that
    are functions of it (e.g. ``score`` when points are margins) can be carried
    by passing them in ``scored`` and listing them in the select afterwards.
    Output: ``by..., point, tp, fp, precision, recall``.
    """
    point_col = point_col or score_col
    extra = [score_col] if point_col != score_col else []
    points = score_points(scored, by, point_col, label_col, extra_keys=extra)
    rc = running_counts(points, by, point_col, per_band)
    return rc.select(
        *by,
        point_col,
        *extra,
        "tp",
        "fp",
        _precision(F.col("tp"), F.col("fp")).alias("precision"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"),
    )


def auprc(
    scored: DataFrame, by: Sequence[str] = (), anchor: str = "one", score_col: str = "score", label_col: str = "label", per_band: int = SCORES_PER_BAND
) -> DataFrame:
    """Exact area under the precision-recall curve, one row per ``by`` group: ``by..., auPRC``."""
    _check_anchor(anchor)
    rc = running_counts(score_points(scored, by, score_col, label_col), by, score_col, per_band)
    term = _area_terms(F.col("pos"), F.col("tp"), F.col("fp"), F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg"), anchor)
    # Without groups this is a global aggregate: exactly one row, 0.0 on empty input.
    return rc.groupBy(*by).agg(_area(F.sum(term), F.max("P")).alias("auPRC"))


def _point_ranks(rc: DataFrame, keys: Sequence[str], score_col: str, edges: Sequence[float]) -> DataFrame:
    """Add ``_rank`` (1 = highest score) and ``_d`` (points in the curve) to distinct curve points.

    With bands the rank is the rank inside the score band plus the number of
    points in the higher bands of the same curve (a small per-band table), so
    no task ranks a whole curve.
    """
    keys = list(keys)
    if not edges:
        return rc.select(
            *rc.columns,
            F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(score_col).desc())).alias("_rank"),
            F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_d"),
        )
    banded_rc = rc.withColumn("_band", score_band(F.col(score_col), edges))
    sizes = banded_rc.groupBy(*keys, "_band").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.select(
        *keys,
        "_band",
        F.coalesce(F.sum("_bn").over(Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_bn").over(Window.partitionBy(*keys)).alias("_d"),
    )
    local = F.row_number().over(Window.partitionBy(*keys, "_band").orderBy(F.col(score_col).desc()))
    return _with_offsets(banded_rc, offsets, [*keys, "_band"]).select(*rc.columns, (F.col("_before") + local).alias("_rank"), "_d")


def _binned_area(rc: DataFrame, keys: Sequence[str], score_col: str, num_bins: int, anchor: str, edges: Sequence[float] = ()) -> DataFrame:
    """Area over runs of ``g = D div num_bins`` consecutive distinct scores per ``keys`` group."""
    ranked = _point_ranks(rc.select(*keys, score_col, "tp", "fp", "P"), keys, score_col, edges).withColumn(
        "_g", F.floor(F.col("_d") / F.lit(num_bins))
    )
    # keep the last score of every run (every score when g < 2): at most num_bins + 1 points per curve
    kept = ranked.where((F.col("_g") < 2) | (F.col("_rank") % F.col("_g") == 0) | (F.col("_rank") == F.col("_d")))
    w_kept = Window.partitionBy(*keys).orderBy(F.col("_rank"))
    prev_tp = F.coalesce(F.lag("tp").over(w_kept), F.lit(0))
    prev_fp = F.coalesce(F.lag("fp").over(w_kept), F.lit(0))
    with_prev = kept.select(*keys, "tp", "fp", "P", prev_tp.alias("_ptp"), prev_fp.alias("_pfp"))
    term = _area_terms(F.col("tp") - F.col("_ptp"), F.col("tp"), F.col("fp"), F.col("_ptp"), F.col("_pfp"), anchor)
    return with_prev.groupBy(*keys).agg(_area(F.sum(term), F.max("P")).alias("auPRC"))


def auprc_binned(
    scored: DataFrame,
    num_bins: int = 1000,
    by: Sequence[str] = (),
    anchor: str = "one",
    score_col: str = "score",
    label_col: str = "label",
    per_band: int = SCORES_PER_BAND,
) -> DataFrame:
    """Area under the curve down-sampled to runs of consecutive distinct scores.

    With D distinct scores and ``g = D div num_bins``: ``g < 2`` is the exact
    area; otherwise the scores, from the top, are cut into runs of ``g`` (the
    last may be shorter) and each run is one point with the running counts
    after its last score.  Runs are formed over the whole input.
    """
    _check_anchor(anchor)
    points = score_points(scored, by, score_col, label_col)
    edges = band_edges(points, score_col, per_band)
    rc = running_sums(points, by, score_col, "pos", "neg", edges)
    return _binned_area(rc, by, score_col, num_bins, anchor, edges)


# --------------------------------------------------------------------------
# Cumulative (expanding) series
# --------------------------------------------------------------------------


def time_cells(
    rows: DataFrame,
    interval_ms: int = 60000,
    by: Sequence[str] = (),
    key_cols: Sequence[str] = ("score",),
    ts_col: str = "ts_ms",
    label_col: str = "label",
) -> DataFrame:
    """Map-side-combined counts per (group, first cutoff, key): ``by..., fc, keys..., pos, n, min_ts, max_ts``.

    ``key_cols`` is ``("score",)`` for scored rows, or ``("mask",)`` to count
    before scoring so that one aggregate serves every model.
    """
    fc = first_minute_after(F.col(ts_col), interval_ms)
    return rows.groupBy(*by, fc.alias("fc"), *key_cols).agg(
        F.sum(F.when(F.col(label_col) == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(ts_col).alias("min_ts"),
        F.max(ts_col).alias("max_ts"),
    )


def thinned_cells(cells: DataFrame, precision: float = 0.01, by: Sequence[str] = (), score_col: str = "score") -> DataFrame:
    """Merge neighbouring scores of each first cutoff while its running counts stay within ``1 + precision``.

    From the highest score down, neither the rows nor the positives so far may grow by more than that share inside a
    merged cell, which takes its highest score. Counts at any score are then off by at most that factor, and so are
    their sums over cutoffs, however the scores are spread and however rare positives are. A cutoff keeps a number of
    cells that grows with the logarithm of its rows; one with few rows stays exact.
    """
    so_far = Window.partitionBy(*by, "fc").orderBy(F.desc(score_col)).rowsBetween(Window.unboundedPreceding, 0)
    level = lambda count: F.floor(F.log(F.sum(count).over(so_far).cast("double")) / F.log(F.lit(1 + precision)))
    leveled = cells.withColumns({"_rows": level("n"), "_positives": level("pos")})  # null before the first positive
    return leveled.groupBy(*by, "fc", "_rows", "_positives").agg(
        F.max(score_col).alias(score_col), *[F.sum(c).alias(c) for c in ("pos", "n")], F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts")
    ).drop("_rows", "_positives")


def cell_bounds(cells: DataFrame) -> DataFrame:
    """One row ``min_ms, max_ms`` over all cells (all groups share one grid)."""
    return cells.agg(F.min("min_ts").alias("min_ms"), F.max("max_ts").alias("max_ms"))


def _running_states(
    cells: DataFrame,
    interval_ms: int,
    by: Sequence[str],
    score_col: str,
    hi: Column,
    since: int | None,
    until: int | None,
) -> DataFrame:
    """For every (group, score) its running counts, and the cutoffs from ``start`` to ``end`` at which they hold."""
    extra = ["_hi"] if "_hi" in cells.columns else []
    per_score = cells.groupBy(*by, *extra, "fc", score_col).agg(
        F.sum("pos").alias("pos"), (F.sum("n") - F.sum("pos")).alias("neg")
    )
    # rows at or after the last cutoff never count
    per_score = per_score.where(F.col("fc") <= hi)
    w = Window.partitionBy(*by, score_col).orderBy("fc")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    states = per_score.select(
        *by,
        *extra,
        score_col,
        "fc",
        F.sum("pos").over(running).alias("cum_pos"),
        F.sum("neg").over(running).alias("cum_neg"),
        F.lead("fc").over(w).alias("next_fc"),
    )
    start = F.col("fc")
    end = F.least(F.coalesce(F.col("next_fc") - F.lit(interval_ms), hi), hi)
    if since is not None:
        start = F.greatest(start, ceil_to_interval(F.lit(since).cast("bigint"), interval_ms))
    if until is not None:
        end = F.least(end, ceil_to_interval(F.lit(until).cast("bigint"), interval_ms) - F.lit(interval_ms))
    return states.select(*by, score_col, "cum_pos", "cum_neg", start.alias("start"), end.alias("end")).where("start <= end")


def _at_each_cutoff(states: DataFrame, interval_ms: int, start: Column | str = "start", end: Column | str = "end") -> DataFrame:
    """One row per cutoff (``timestamp``) at which a running state holds."""
    cutoffs = F.explode(F.sequence(start, end, F.lit(interval_ms).cast("bigint"))).alias("timestamp")
    return states.select(*[c for c in states.columns if c not in ("start", "end")], cutoffs)


def _cumulative_areas(cells: DataFrame, states: Callable[[DataFrame, str], DataFrame], interval_ms: int, by: Sequence[str], score_col: str, anchor: str, edges: Sequence[float]) -> DataFrame:
    """Exact area at each cutoff: ``by..., timestamp, auPRC``.

    States travel once per block of cutoffs and score band. The task that has a block's curves sorts each score once
    and lets its counts grow from cutoff to cutoff (``growing_areas``). A band other than the highest starts with rows
    that stand for all higher scores.
    """
    keys = [*by, "timestamp"]
    place = [*by, "_block", "_band"] if edges else [*by, "_block"]  # a constant band would not count as a partition key
    band = score_band(F.col(score_col), edges)
    moved = states(cells, score_col).withColumns({"_band": band, "_higher": F.lit(False)})
    if edges:
        totals = _at_each_cutoff(states(cells.withColumn("_band", band), "_band"), interval_ms)
        higher = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
        above = totals.withColumns({"cum_pos": F.sum("cum_pos").over(higher), "cum_neg": F.sum("cum_neg").over(higher), "_higher": F.lit(True)})
        above = above.where("cum_pos IS NOT NULL").withColumnsRenamed({"timestamp": "start"}).withColumn("end", F.col("start"))
        moved = moved.unionByName(above, allowMissingColumns=True)
    width = F.lit(interval_ms * CUTOFFS_PER_BLOCK).cast("bigint")
    # a block's last cutoff is a multiple of its width, so midnight closes a day
    block = lambda at: F.col(at) - interval_ms - F.pmod(F.col(at) - interval_ms, width)
    number = lambda at: ((F.col(at) - F.col("_block")) / interval_ms - 1).cast("bigint")
    placed = moved.withColumn("_block", F.explode(F.sequence(block("start"), block("end"), width)))
    order = Window.partitionBy(*place).orderBy(F.desc("_higher"), F.desc(score_col), "start")
    rows = placed.select(
        *by,
        "_block",
        (F.row_number().over(order) == 1).alias("_first"),
        "_higher",
        F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)).alias("_score"),
        F.greatest(number("start"), F.lit(0)).alias("_from"),
        F.least(number("end"), F.lit(CUTOFFS_PER_BLOCK - 1)).alias("_to"),
        F.col("cum_pos").cast("bigint").alias("cum_pos"),
        F.col("cum_neg").cast("bigint").alias("cum_neg"),
    )
    found = StructType([*rows.select(*by).schema, *StructType.fromDDL("timestamp bigint, _terms double, _positives double")])
    sums = rows.mapInArrow(growing_areas(list(by), interval_ms, anchor, CUTOFFS_PER_BLOCK), found)
    if edges:
        sums = sums.groupBy(*keys).agg(F.sum("_terms").alias("_terms"), F.sum("_positives").alias("_positives"))
    return sums.select(*keys, _area(F.col("_terms"), F.col("_positives")).alias("auPRC"))


def cumulative_auprc_cells(
    cells: DataFrame,
    interval_ms: int = 60000,
    anchor: str = "one",
    by: Sequence[str] = (),
    score_col: str = "score",
    fill_grid: bool = True,
    groups: DataFrame | None = None,
    since: int | None = None,
    until: int | None = None,
    num_bins: int | None = None,
    bounds: DataFrame | None = None,
    per_group_grid: bool = False,
    per_band: int = SCORES_PER_BAND,
) -> DataFrame:
    """Cumulative auPRC at every cutoff from scored cells (see ``time_cells``).

    Output ``by..., timestamp, auPRC``.  With ``fill_grid`` every cutoff of the
    grid is returned (0.0 where nothing precedes it), for each row of
    ``groups`` when grouped; otherwise only cutoffs at which the group has rows.
    ``since``/``until`` keep cutoffs in ``[since, until)`` and clip the work to
    them; every value still covers all earlier history.  ``num_bins`` switches
    each cutoff's curve to the down-sampled one of ``auprc_binned``.
    ``per_group_grid`` gives every group its own grid from its own time bounds.
    ``per_band`` is the number of distinct scores that one task sorts of a cutoff's curve.
    """
    _check_anchor(anchor)
    by = list(by)
    if per_group_grid:
        bounds = cells.groupBy(*by).agg(F.min("min_ts").alias("min_ms"), F.max("max_ts").alias("max_ms"))
        cells = cells.join(bounds.select(*by, ceil_to_interval(F.col("max_ms"), interval_ms).alias("_hi")), by)
        hi = F.col("_hi")
    else:
        bounds = cell_bounds(cells) if bounds is None else bounds
        hi = ceil_to_interval(bounds.select(F.col("max_ms")).scalar(), interval_ms)
    states = lambda counts, score: _running_states(counts, interval_ms, by, score, hi, since, until)
    keys = [*by, "timestamp"]
    edges = band_edges(cells, score_col, per_band)
    if num_bins is None:
        area = _cumulative_areas(cells, states, interval_ms, by, score_col, anchor, edges)
    else:
        rc = running_sums(_at_each_cutoff(states(cells, score_col), interval_ms), keys, score_col, "cum_pos", "cum_neg", edges)
        area = _binned_area(rc, keys, score_col, num_bins, anchor, edges)
    if not fill_grid:
        return area.select(*keys, "auPRC")
    if per_group_grid:
        grid = bounds.select(
            *by,
            F.explode(
                F.sequence(ceil_to_interval(F.col("min_ms"), interval_ms), ceil_to_interval(F.col("max_ms"), interval_ms), F.lit(interval_ms).cast("bigint"))
            ).alias("timestamp"),
        )
    elif by:
        if groups is None:
            raise ValueError("fill_grid with groups needs the groups table")
        # every group gets the whole shared grid (a generator per group row, not a join)
        lo = ceil_to_interval(bounds.select(F.col("min_ms")).scalar(), interval_ms)
        grid = groups.select(*by, F.explode(F.sequence(lo, hi, F.lit(interval_ms).cast("bigint"))).alias("timestamp"))
    else:
        grid = grid_from_bounds(bounds, interval_ms, out="timestamp")
    if since is not None:
        grid = grid.where(F.col("timestamp") >= F.lit(since))
    if until is not None:
        grid = grid.where(F.col("timestamp") < F.lit(until))
    return grid.join(area, keys, "left").select(*keys, F.coalesce(F.col("auPRC"), F.lit(0.0)).alias("auPRC"))


def cumulative_auprc(
    scored: DataFrame,
    interval_ms: int = 60000,
    anchor: str = "one",
    by: Sequence[str] = (),
    score_col: str = "score",
    ts_col: str = "ts_ms",
    label_col: str = "label",
    fill_grid: bool = True,
    groups: DataFrame | None = None,
    since: int | None = None,
    until: int | None = None,
    score_decimals: int | None = None,
    num_bins: int | None = None,
    per_band: int = SCORES_PER_BAND,
) -> DataFrame:
    """For each cutoff, the auPRC of all rows strictly before it: ``by..., timestamp, auPRC``.

    ``score_decimals`` rounds scores first, merging nearby points: an
    approximation that bounds the distinct scores per cutoff.
    """
    rows = scored
    if score_decimals is not None:
        rows = rows.withColumn(score_col, F.round(F.col(score_col), score_decimals))
    cells = time_cells(rows, interval_ms, by, (score_col,), ts_col, label_col)
    return cumulative_auprc_cells(cells, interval_ms, anchor, by, score_col, fill_grid, groups, since, until, num_bins, per_band=per_band)


def stamp_metrics(series: DataFrame, trained_at_ms: int) -> DataFrame:
    """Tag every point of a ``timestamp, auPRC`` series with the training time of the model behind it."""
    return series.withColumn("classifierLastRetrained", F.lit(int(trained_at_ms)).cast("bigint"))
