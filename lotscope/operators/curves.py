"""Reference curves, envelopes, overlays and time trends.

The golden curve pools raw rows of all batches per percent of batch
duration (101 buckets at most), so each bucket holds about one percent of
all readings.  Its quantiles are therefore sort based (exact) or sketch
based (approximate), never a per-bucket buffer of all values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotscope.functions.columns import elapsed_micros, safe_corr
from lotscope.operators.alignment import time_progress
from lotscope.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles
from lotscope.schema import BATCH, CHANNELS, SEQ, STEP, TS
from lotscope.session import materialize


def progress_values(readings: DataFrame, channel: str = "temp_bottom") -> DataFrame:
    """``(batch, progress, value)`` for readings with a time progress and a
    value; zero-length batches drop out."""
    tp = time_progress(readings.select(SEQ, BATCH, TS, channel), keep=[channel])
    return (tp.filter(F.col("progress").isNotNull() & F.col(channel).isNotNull())
            .select(BATCH, "progress", F.col(channel).alias("value")))


def batch_curves(readings: DataFrame, channel: str = "temp_bottom") -> DataFrame:
    """Each batch's median per percent of its duration, with the count."""
    pv = progress_values(readings, channel)
    return exact_quantiles(pv, [BATCH, "progress"], "value", {"median": 0.5}).select(
        BATCH, "progress", "n", "median")


def golden_curve(readings: DataFrame, channel: str = "temp_bottom", window: int = 5) -> DataFrame:
    """Pooled curve and envelope per percent of batch duration: count, mean,
    interpolated quartiles, min, max, and ``smoothed``, the trailing average
    of ``mean`` over this and up to ``window - 1`` preceding buckets."""
    pv = progress_values(readings, channel)
    curve = exact_quantiles(pv, ["progress"], "value", QUARTILES, aggs=[
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")])
    # At most 101 rows: one ordered frame over the finished curve.
    trailing = Window.orderBy("progress").rowsBetween(1 - window, 0)
    curve = curve.withColumn("smoothed", F.avg("mean").over(trailing))
    return curve.select("progress", "n", "mean", "median", "smoothed", "q25", "q75", "min", "max")


def curve_envelope_approx(readings: DataFrame, channel: str = "temp_bottom",
                          accuracy: int = 10_000) -> DataFrame:
    """Pooled envelope per percent of duration with sketch quartiles (rank
    error about ``1 / accuracy``) and exact count, min and max."""
    pv = progress_values(readings, channel)
    basic = pv.groupBy("progress").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = approx_quantiles(pv, ["progress"], "value", QUARTILES, accuracy)
    return basic.join(quarts, "progress").select(
        "progress", "n", "min", "max", "q25", "median", "q75")


def outcome_timing(curves: DataFrame, outcomes: DataFrame, names: Sequence[str]) -> DataFrame:
    """Correlation, over batches, of the curve value at each percent of
    duration with each outcome; ``n`` counts the batches that have both."""
    both = curves.join(outcomes, BATCH).unpivot(["progress", "median"], list(names), "outcome", "value")
    return both.groupBy("progress", "outcome").agg(F.count("value").alias("n"), safe_corr("median", "value").alias("r"))


def screen_against_envelope(rows: DataFrame, envelope: DataFrame) -> DataFrame:
    """How far each batch strays from an envelope of quartiles and extremes.

    ``rows`` comes from :func:`progress_values`; ``envelope`` has at most one
    row per percent of duration.  Rows at a percent without envelope don't count."""
    met = rows.join(F.broadcast(envelope.select("progress", "min", "q25", "median", "q75", "max")), "progress")
    v, gap = F.col("value"), F.abs(F.col("value") - F.col("median"))
    return met.groupBy(BATCH).agg(
        F.count("*").alias("n"), F.count_if((v < F.col("q25")) | (v > F.col("q75"))).alias("outside_box"),
        F.count_if((v < F.col("min")) | (v > F.col("max"))).alias("outside_range"),
        F.avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap"))


def overlay_wide(positioned: DataFrame, batches: Sequence[str], channel: str = "temp_bottom",
                 pos: str = "pos") -> DataFrame:
    """One row per position and one column per chosen batch (named as the
    batch); shorter curves are padded with NULL.  ``positioned`` carries
    ``pos`` (file-order position within the batch)."""
    sub = positioned.filter(F.col(BATCH).isin(list(batches)))
    return (sub.groupBy(pos).pivot(BATCH, list(batches))
            .agg(F.first(channel)).orderBy(pos))


def aligned_curves(cut: DataFrame, batches: Sequence[str], channel: str = "temp_bottom") -> DataFrame:
    """Wide overlay of cut rows matched by time-order position: for each
    chosen batch a ``<batch>_value`` and a ``<batch>_elapsed_s`` column.
    ``cut`` carries ``pos`` and ``elapsed_s`` per row."""
    sub = cut.filter(F.col(BATCH).isin(list(batches)))
    wide = (sub.groupBy("pos").pivot(BATCH, list(batches))
            .agg(F.first(channel).alias("value"), F.first("elapsed_s").alias("elapsed_s")))
    return wide.orderBy("pos")


def hourly_buckets(readings: DataFrame, channel: str = "temp_bottom", seconds: int = 3600) -> DataFrame:
    """Epoch-aligned buckets of ``seconds``: start, count and mean of the
    non-null values.  Weekly buckets start on a Thursday, as epoch weeks do."""
    rows = readings.filter(F.col(TS).isNotNull() & F.col(channel).isNotNull())
    size = f"{seconds} seconds"
    return (rows.groupBy(F.window(F.col(TS), size).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(channel).alias("mean"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("bucket_start"), "n", "mean"))


#: Trend intervals in seconds, from five minutes to a week; each divides the next.
INTERVALS = (300, 1800, 3600, 21600, 43200, 86400, 604800)
ALL_STEPS = "Toutes les étapes"


def trend_rollup(readings: DataFrame, channels: Sequence[str] = CHANNELS, intervals: Sequence[int] = INTERVALS) -> DataFrame:
    """Count and channel means per interval, step and epoch-aligned bucket,
    and over all steps (step ``ALL_STEPS``, which hides a stored step of that name).

    Readings are summed once into the shortest buckets, which must divide all
    longer ones; the other intervals and the total add up those sums."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    seconds = F.floor(elapsed_micros(TS, epoch) / 1_000_000).cast("long")
    shortest = min(intervals)
    sums = [F.sum(c).alias(c) for c in channels]
    counts = [F.count(c).alias(f"n_{c}") for c in channels]
    base = materialize(
        readings.filter(F.col(TS).isNotNull()).groupBy(STEP, (seconds - F.pmod(seconds, F.lit(shortest))).alias("start"))
        .agg(F.count("*").alias("n"), *sums, *counts), "trend-base")
    own = F.when(F.col(STEP) != ALL_STEPS, F.col(STEP))
    spread = (base.withColumn(STEP, F.explode(F.array_compact(F.array(own, F.lit(ALL_STEPS)))))
              .withColumn("interval_s", F.explode(F.array(*map(F.lit, intervals))))
              .withColumn("start", F.col("start") - F.pmod("start", "interval_s")))
    total = spread.groupBy("interval_s", STEP, "start").agg(
        F.sum("n").alias("n"), *sums, *[F.sum(f"n_{c}").alias(f"n_{c}") for c in channels])
    return total.select("interval_s", STEP, (epoch + F.make_dt_interval(secs=F.col("start"))).alias("bucket_start"), "n",
                        *[F.try_divide(F.col(c), F.col(f"n_{c}")).alias(f"mean_{c}") for c in channels])


def decimate(rows: DataFrame, order: str, max_points: int = 100) -> DataFrame:
    """Keep every ``(m // max_points + 1)``-th of ``m`` rows in ``order``,
    starting with the first, when ``m > max_points``; all rows otherwise.
    Meant for small result tables (a trend of at most one row per bucket)."""
    ranked = (rows.withColumn("__rank", F.row_number().over(Window.orderBy(order)) - 1)
              .withColumn("__m", F.count(F.lit(1)).over(Window.partitionBy())))
    stride = F.when(F.col("__m") > max_points, F.floor(F.col("__m") / max_points) + 1).otherwise(1)
    return ranked.filter(F.pmod(F.col("__rank"), stride) == 0).drop("__rank", "__m")


def time_trend(readings: DataFrame, channel: str = "temp_bottom", seconds: int = 3600,
               max_points: int | None = 100, min_rows: int = 3) -> DataFrame:
    """Mean per epoch-aligned bucket, thinned to at most ``max_points``: with
    ``m`` buckets and ``m > max_points`` every ``(m // max_points + 1)``-th
    bucket is kept, starting with the first; None keeps all.  Labels are day first, with the
    time only for buckets shorter than a day.  Fewer than ``min_rows``
    usable readings give no rows."""
    buckets = hourly_buckets(readings, channel, seconds)
    # One row per bucket: bounded by the time span, not by the row count.
    buckets = buckets.withColumn("__rows", F.sum("n").over(Window.partitionBy()))
    kept = buckets.filter(F.col("__rows") >= min_rows)
    if max_points is not None:
        kept = decimate(kept, "bucket_start", max_points)
    # Taken from the timestamp's text, which no session time zone shifts.
    text = F.col("bucket_start").cast("string")
    parts = [F.substring(text, 9, 2), F.lit("/"), F.substring(text, 6, 2), F.lit("/"), F.substring(text, 1, 4)]
    if seconds < 86400:
        parts += [F.lit(" "), F.substring(text, 12, 5)]
    return kept.select("bucket_start", F.concat(*parts).alias("label"), "mean")
