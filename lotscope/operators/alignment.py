"""Positions, progress and elapsed time: the axes curves are aligned on.

* file order: ascending ``seq``;
* time order: ts ascending, missing ts last, then ``seq``;
* time progress: percent of the batch's duration, rounded half to even;
* index progress: percent of the group's row count, unrounded.

Per-batch extremes are plain grouped aggregates joined back on the batch,
never windows over a whole batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.functions.columns import ceil_div, elapsed_micros, elapsed_seconds, time_order
from lotscope.operators.positions import rank_by_key, rank_by_time, rank_within
from lotscope.schema import BATCH, SEQ, STEP, TS
from lotscope.session import materialize


def with_position(readings: DataFrame, by: Sequence[str] = (BATCH,)) -> DataFrame:
    """0-based position of each reading within its group, in file order
    (``pos_file``) and in time order (``pos_time``)."""
    base = readings.filter(F.col(BATCH).isNotNull()).select(SEQ, *by, TS)
    in_file = rank_by_key(base, list(by), SEQ, name="pos_file")
    return rank_by_time(in_file, list(by), name="pos_time").select(SEQ, *by, "pos_file", "pos_time")


def index_progress(readings: DataFrame, by: Sequence[str] = (BATCH, STEP)) -> DataFrame:
    """``100 * pos / (n - 1)`` within each group in file order; 0 when n = 1."""
    keyed = readings.dropna(subset=list(by)).select(SEQ, *by)
    ranked = rank_by_key(keyed, list(by), SEQ, name="pos", count_name="n")
    progress = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        F.col("pos").cast("double") * 100.0 / (F.col("n") - 1).cast("double"))
    return ranked.select(SEQ, *by, "pos", progress.alias("progress"))


def filter_progress(readings: DataFrame, lo: int = 20, hi: int = 80, value: str = "temp_bottom",
                    by: Sequence[str] = (BATCH, STEP)) -> DataFrame:
    """Rows whose index progress lies in ``[lo, hi]``, decided in exact
    integers (``lo * m <= 100 * pos <= hi * m`` with ``m = max(n - 1, 1)``),
    renumbered from 0 in file order."""
    keyed = readings.dropna(subset=list(by)).select(SEQ, *by, value)
    ranked = rank_by_key(keyed, list(by), SEQ, name="pos", count_name="n")
    m = F.greatest(F.col("n") - 1, F.lit(1))
    kept = ranked.filter((F.lit(lo) * m <= F.col("pos") * 100) & (F.col("pos") * 100 <= F.lit(hi) * m))
    first_kept = ceil_div(F.lit(lo) * m, F.lit(100))
    return kept.select(
        SEQ, *by,
        (F.col("pos").cast("double") * 100.0 / m.cast("double")).alias("progress"),
        (F.col("pos") - first_kept).alias("new_pos"), value)


def batch_time_bounds(readings: DataFrame, by: str = BATCH) -> DataFrame:
    """Per group: earliest and latest non-null ts."""
    return readings.groupBy(by).agg(F.min(TS).alias("__tmin"), F.max(TS).alias("__tmax"))


def time_progress(readings: DataFrame, by: str = BATCH, keep: Sequence[str] = ()) -> DataFrame:
    """Percent of the group's duration, ``bround(100 * (ts - min) / (max -
    min))`` as an int; NULL for a missing ts or a zero-length group.

    The ratio is taken on whole microseconds, which are exact in double
    precision, so halves round to even as they should (seconds 0, 1, 3, 8
    give 0, 12, 38, 100)."""
    keyed = readings.filter(F.col(by).isNotNull())
    bounds = batch_time_bounds(keyed, by)
    joined = keyed.join(bounds, by)
    num = elapsed_micros(TS, "__tmin")
    den = elapsed_micros("__tmax", "__tmin")
    ratio = F.try_divide(num, F.when(den > 0, den))
    progress = F.bround(ratio * 100.0, 0).cast("int")
    return joined.select(SEQ, by, progress.alias("progress"), *keep)


def align_elapsed(readings: DataFrame, by: str = BATCH, keep: Sequence[str] = ()) -> DataFrame:
    """Seconds since the group's earliest non-null ts, to the microsecond.
    Pass ``by="selection_id"`` to align each segment on its own start."""
    keyed = readings.filter(F.col(by).isNotNull())
    origin = keyed.groupBy(by).agg(F.min(TS).alias("__origin"))
    joined = keyed.join(origin, by)
    return joined.select(SEQ, by, elapsed_seconds(TS, "__origin").alias("elapsed_s"), *keep)


def eligible_batches(readings: DataFrame, channel: str = "temp_bottom", min_rows: int = 5,
                     min_valid: int = 2, by: Sequence[str] = (BATCH,)) -> DataFrame:
    """Batches (or other groups) with at least ``min_rows`` readings and ``min_valid``
    non-missing values of ``channel``."""
    return (readings.dropna(subset=list(by))
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(channel).alias("n_valid"))
            .filter((F.col("n_rows") >= min_rows) & (F.col("n_valid") >= min_valid)))


def resample_curves(readings: DataFrame, channel: str = "temp_bottom", n_points: int = 100,
                    min_rows: int = 5, min_valid: int = 2, by: Sequence[str] = (BATCH,)) -> DataFrame:
    """The curve of each eligible batch (or other group) on ``n_points`` grid points by linear
    interpolation over time-order position, extrapolating at missing ends.

    With ``n`` readings and ``m = n_points - 1``, grid point ``g`` sits at
    position ``x = g * (n - 1) / m``.  Every pair of neighbouring valid
    positions ``(p, q)`` owns the grid points from ``ceil(p * m / (n - 1))``
    to ``ceil(q * m / (n - 1)) - 1``; the first pair also owns everything
    before it and the last pair everything after it.  Pairs are exploded
    into their grid points, so the work is spread by pair, not by batch.
    """
    m, by = n_points - 1, list(by)
    base = readings.dropna(subset=by).select(SEQ, *by, TS, channel)
    elig = eligible_batches(base, channel, min_rows, min_valid, by).select(*by)
    base = base.join(elig, by, "left_semi")
    ranked = rank_within(base, by, time_order(), name="pos", count_name="n")
    valid = ranked.filter(F.col(channel).isNotNull()).select(
        *by, "pos", "n", F.col(channel).alias("v"))
    vranked = materialize(rank_by_key(valid, by, "pos", name="k", count_name="nv"), "valid-points")
    # Each valid point meets its successor through one grouped shuffle.
    cur = vranked.select(*by, "k", "nv", "n", F.col("pos").alias("p"), F.col("v").alias("vp"),
                         F.lit(None).cast("long").alias("q"), F.lit(None).cast("double").alias("vq"))
    nxt = vranked.select(*by, (F.col("k") - 1).alias("k"), "nv", "n",
                         F.lit(None).cast("long").alias("p"), F.lit(None).cast("double").alias("vp"),
                         F.col("pos").alias("q"), F.col("v").alias("vq"))
    pairs = (cur.unionByName(nxt).groupBy(*by, "k")
             .agg(F.first("nv", ignorenulls=True).alias("nv"), F.first("n", ignorenulls=True).alias("n"),
                  F.max("p").alias("p"), F.max("vp").alias("vp"),
                  F.max("q").alias("q"), F.max("vq").alias("vq"))
             .filter(F.col("p").isNotNull() & F.col("q").isNotNull()))
    span = F.col("n") - 1
    g_lo = F.when(F.col("k") == 0, F.lit(0)).otherwise(ceil_div(F.col("p") * m, span))
    g_hi = F.when(F.col("k") == F.col("nv") - 2, F.lit(m)).otherwise(ceil_div(F.col("q") * m, span) - 1)
    pairs = pairs.withColumn("g_lo", g_lo.cast("int")).withColumn("g_hi", g_hi.cast("int"))
    pairs = pairs.filter(F.col("g_lo") <= F.col("g_hi"))
    grid = pairs.select(*by, "p", "vp", "q", "vq", "n",
                        F.explode(F.sequence("g_lo", "g_hi")).alias("g"))
    x = F.col("g").cast("double") * span.cast("double") / F.lit(float(m))
    slope = (F.col("vq") - F.col("vp")) / (F.col("q") - F.col("p")).cast("double")
    value = slope * (x - F.col("p").cast("double")) + F.col("vp")
    return grid.select(*by, F.col("g").cast("int").alias("g"), value.alias("value"))

