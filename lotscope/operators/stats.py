"""Grouped statistics, outcomes, correlations and trends."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.functions.columns import safe_corr, time_order
from lotscope.operators.positions import global_rank
from lotscope.operators.quantiles import exact_quantiles
from lotscope.schema import BATCH, CHANNELS, OUTCOMES, SEQ, STEP, TEMPERATURES
from lotscope.session import materialize


def batch_stats(readings: DataFrame, channel: str = "temp_bottom") -> DataFrame:
    """Per batch: count, mean, sample std, min and max of the channel."""
    keyed = readings.filter(F.col(BATCH).isNotNull())
    return keyed.groupBy(BATCH).agg(
        F.count(channel).alias("n"), F.avg(channel).alias("mean"),
        F.stddev_samp(channel).alias("std"), F.min(channel).alias("min"), F.max(channel).alias("max"))


def group_stats(readings: DataFrame, by: str = STEP, x: str = "temp_reactor",
                y: str = "temp_bottom") -> DataFrame:
    """Per group: mean and sample std of x and of y, each over its own
    non-null values; count, min and max of y."""
    keyed = readings.filter(F.col(by).isNotNull())
    return keyed.groupBy(by).agg(
        F.avg(x).alias("mean_x"), F.stddev_samp(x).alias("std_x"),
        F.avg(y).alias("mean_y"), F.stddev_samp(y).alias("std_y"),
        F.count(y).alias("n_y"), F.min(y).alias("min_y"), F.max(y).alias("max_y"))


def batch_outcomes(readings: DataFrame, cols: Sequence[str] = OUTCOMES) -> DataFrame:
    """One outcome per batch in three readings: mean of the non-null values,
    value on the first row in file order (even if NULL), and first non-null
    value in file order."""
    keyed = readings.filter(F.col(BATCH).isNotNull())
    aggs = []
    for c in cols:
        aggs += [
            F.avg(c).alias(f"mean_{c}"),
            F.min_by(c, SEQ).alias(f"first_{c}"),
            F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(SEQ))).alias(f"valid_{c}"),
        ]
    return keyed.groupBy(BATCH).agg(*aggs)


def outcome_grade(readings: DataFrame, outcome: str = "impurity_a", levels: int = 11) -> DataFrame:
    """Grade 0..levels-1 of each batch's first-row outcome, scaled by the
    minimum and maximum outcome over all readings."""
    keyed = readings.filter(F.col(BATCH).isNotNull())
    # Two numbers for the whole table, fetched as literals.
    lo_hi = keyed.agg(F.min(outcome).alias("lo"), F.max(outcome).alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    first = keyed.groupBy(BATCH).agg(F.min_by(outcome, SEQ).alias("first_value"))
    if lo is None or hi is None or hi == lo:
        scaled = F.lit(None).cast("double")
    else:
        scaled = (F.col("first_value") - F.lit(lo)) / F.lit(hi - lo)
    return first.select(BATCH, "first_value", scaled.alias("scaled"),
                        F.floor(scaled * (levels - 1)).cast("int").alias("grade"))


def correlation_matrix(readings: DataFrame, cols: Sequence[str] = CHANNELS) -> DataFrame:
    """Pearson correlation of every ordered pair over the readings where all
    chosen columns are present; NULL for a constant column or fewer than two
    rows.  One aggregation computes every pair."""
    rows = readings.dropna(subset=list(cols))
    pairs = [(a, b) for a, b in product(cols, cols)]
    aggs = []
    for a, b in pairs:
        if a == b:
            one = F.when((F.count(F.lit(1)) >= 2) & (F.min(a) != F.max(a)), F.lit(1.0))
            aggs.append(one.alias(f"{a}|{b}"))
        else:
            aggs.append(safe_corr(a, b).alias(f"{a}|{b}"))
    wide = rows.agg(*aggs)
    long = wide.unpivot([], [f"{a}|{b}" for a, b in pairs], "pair", "r")
    return long.select(F.split("pair", r"\|")[0].alias("x"), F.split("pair", r"\|")[1].alias("y"), "r")


def box_stats(readings: DataFrame, by: str = STEP, channel: str = "temp_bottom") -> DataFrame:
    """Box-plot figures per group: interpolated quartiles, whiskers at the
    last values within 1.5 IQR of the box, and the count of values beyond."""
    vals = materialize(readings.filter(F.col(by).isNotNull() & F.col(channel).isNotNull())
                       .select(by, channel), "box-values")
    q = exact_quantiles(vals, [by], channel, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = (q.withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("__lo", F.col("q1") - 1.5 * F.col("iqr"))
         .withColumn("__hi", F.col("q3") + 1.5 * F.col("iqr")))
    v = F.col(channel)
    # One row per group, and groups are few: the values stay where they are.
    whiskers = vals.join(F.broadcast(q.select(by, "__lo", "__hi")), by).groupBy(by).agg(
        F.min(F.when(v >= F.col("__lo"), v)).alias("lo_whisker"),
        F.max(F.when(v <= F.col("__hi"), v)).alias("hi_whisker"),
        F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("n_outliers"))
    return q.join(whiskers, by).select(by, "n", "q1", "median", "q3", "iqr", "lo_whisker",
                                       "hi_whisker", "n_outliers")


def linear_trend(readings: DataFrame, x: str = "temp_reactor", y: str = "temp_bottom") -> DataFrame:
    """Least-squares line of y on x over complete pairs, with its values at
    the ends of the x range; NULL line for fewer than 2 pairs or constant x."""
    rows = readings.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"), F.min(x).alias("min_x"), F.max(x).alias("max_x"),
        F.regr_slope(y, x).alias("__slope"), F.regr_intercept(y, x).alias("__icpt"))
    ok = (F.col("n") >= 2) & (F.col("min_x") != F.col("max_x"))
    slope = F.when(ok, F.col("__slope"))
    icpt = F.when(ok, F.col("__icpt"))
    return agg.select(
        "n", slope.alias("slope"), icpt.alias("intercept"), "min_x", "max_x",
        (icpt + slope * F.col("min_x")).alias("y_at_min_x"),
        (icpt + slope * F.col("max_x")).alias("y_at_max_x"))


def polynomial_trend(readings: DataFrame, channel: str = "temp_bottom", degree: int = 2,
                     n_points: int = 100) -> DataFrame:
    """Least-squares polynomial of the value on its global time-order rank,
    evaluated at ``n_points`` evenly spaced ranks.

    Ranks are taken over all readings, then readings with a missing value
    are dropped.  Ranks are scaled to ``t`` in [-1, 1]; one aggregation
    collects the power sums of ``t`` and ``value * t``, and the small normal
    system (at most 6 x 6) is solved on the driver.
    """
    ranked = global_rank(readings.select(SEQ, "ts", channel), time_order(), name="rank",
                         count_name="__N")
    kept = ranked.filter(F.col(channel).isNotNull())
    total = ranked.agg(F.max("__N")).first()[0] or 0
    half = max(total - 1, 1) / 2.0
    t = (F.col("rank").cast("double") - F.lit(half)) / F.lit(half)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.pow(t, F.lit(float(k)))).alias(f"s{k}") for k in range(2 * degree + 1)]
    aggs += [F.sum(F.col(channel) * F.pow(t, F.lit(float(k)))).alias(f"y{k}") for k in range(degree + 1)]
    sums = kept.agg(*aggs).first()
    spark = readings.sparkSession
    schema = "i int, x double, fitted double"
    if sums is None or sums["n"] is None or sums["n"] < degree + 1:
        return spark.createDataFrame([], schema)
    gram = np.array([[sums[f"s{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)])
    rhs = np.array([sums[f"y{i}"] for i in range(degree + 1)])
    coef = np.linalg.lstsq(gram, rhs, rcond=None)[0]
    # The curve is evaluated by Spark over a generated grid of n_points ranks.
    grid = spark.range(n_points).select(F.col("id").cast("int").alias("i"))
    x = F.col("i").cast("double") * F.lit(float(total - 1)) / F.lit(float(n_points - 1))
    tg = (x - F.lit(half)) / F.lit(half)
    fitted = F.lit(0.0)
    for k, c in enumerate(coef):
        fitted = fitted + F.lit(float(c)) * F.pow(tg, F.lit(float(k)))
    return grid.select("i", x.alias("x"), fitted.alias("fitted"))


SIGNATURE_STATS = ("mean", "std", "min", "q25", "q50", "q75", "max")


def batch_signature(readings: DataFrame, channels: Sequence[str] = TEMPERATURES) -> DataFrame:
    """One row per batch with mean, sample std, min, interpolated quartiles
    and max of each channel, named ``{stat}_{channel}``."""
    keyed = readings.filter(F.col(BATCH).isNotNull())
    long = (keyed.select(BATCH, *channels).unpivot([BATCH], list(channels), "channel", "value")
            .filter(F.col("value").isNotNull()))
    stats = exact_quantiles(long, [BATCH, "channel"], "value",
                            {"q25": 0.25, "q50": 0.5, "q75": 0.75}, aggs=[
                                F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
                                F.min("value").alias("min"), F.max("value").alias("max")])
    wide = stats.groupBy(BATCH).agg(*[
        F.max(F.when(F.col("channel") == c, F.col(s))).alias(f"{s}_{c}")
        for c in channels for s in SIGNATURE_STATS])
    batches = keyed.select(BATCH).distinct()
    return batches.join(wide, BATCH, "left").select(
        BATCH, *[f"{s}_{c}" for c in channels for s in SIGNATURE_STATS])


def standardize(readings: DataFrame, cols: Sequence[str] = TEMPERATURES,
                keys: Sequence[str] = (SEQ,), tolerance: float = 0.0) -> DataFrame:
    """Z-scores over the whole table with the population std; a column whose
    values lie within ``tolerance`` of each other gives 0 (detected by its
    range, so inexact constants such as 0.1 also give 0)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"),
                 F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    # Four numbers per column, fetched as literals.
    st = readings.agg(*aggs).first()
    outs = []
    for c in cols:
        if st[f"m_{c}"] is None:
            z = F.lit(None).cast("double")
        elif st[f"hi_{c}"] - st[f"lo_{c}"] <= tolerance or not st[f"s_{c}"]:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(st[f"m_{c}"])) / F.lit(st[f"s_{c}"])
        outs.append(z.alias(f"z_{c}"))
    return readings.select(*keys, *outs)
