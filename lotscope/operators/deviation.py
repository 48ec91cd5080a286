"""Deviation from a reference batch, and control limits.

Each batch is compared with a reference batch step by step: the i-th reading
of the batch in a step (file order) pairs with the i-th reading of the
reference in the same step, up to the shorter of the two.  Pairing is an
equi-join on ``(step, pos)``; the reference batch can be as large as any
other, so it is not broadcast blindly — adaptive execution broadcasts it
only when it turns out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.operators.positions import rank_by_key, rank_by_time
from lotscope.schema import BATCH, REFERENCE_BATCH, SEQ, STEP, TS
from lotscope.session import materialize

GROUP = (BATCH, STEP)


def step_positions(readings: DataFrame, channel: str = "temp_bottom") -> DataFrame:
    """``(batch, step, pos, value)``: file-order position within batch and
    step, for rows with both keys."""
    keyed = readings.filter(F.col(BATCH).isNotNull() & F.col(STEP).isNotNull()).select(
        SEQ, BATCH, STEP, F.col(channel).alias("value"))
    return rank_by_key(keyed, [BATCH, STEP], SEQ, name="pos").drop(SEQ)


def compare_to_reference(readings: DataFrame, reference: str = REFERENCE_BATCH,
                         channel: str = "temp_bottom") -> DataFrame:
    """Pairs of every other batch with the reference, with ``diff = |value -
    ref_value|`` (NULL when either is missing)."""
    pos = step_positions(readings, channel)
    ref = pos.filter(F.col(BATCH) == reference).select(
        STEP, "pos", F.col("value").alias("ref_value"))
    others = pos.filter(F.col(BATCH) != reference)
    paired = others.join(ref, [STEP, "pos"], "inner")
    return paired.select(BATCH, STEP, "pos", "value", "ref_value",
                         F.abs(F.col("value") - F.col("ref_value")).alias("diff"))


def with_threshold(pairs: DataFrame, threshold: float | None = None, share: float = 0.2,
                   by: Sequence[str] = GROUP) -> DataFrame:
    """Add ``threshold`` (``share`` of the largest diff of the batch and
    step unless given) and ``paired``, the pair count of the batch and step,
    from a grouped aggregate joined back."""
    per_group = pairs.groupBy(*by).agg(
        F.max("diff").alias("__maxd"), F.count(F.lit(1)).alias("paired"))
    out = pairs.join(per_group, list(by))
    th = F.lit(float(threshold)) if threshold is not None else F.lit(share) * F.col("__maxd")
    return out.withColumn("threshold", th).drop("__maxd")


def deviation_points(pairs: DataFrame, threshold: float | None = None) -> DataFrame:
    """Pairs with ``diff > threshold`` (strict); missing diffs never qualify."""
    t = with_threshold(pairs, threshold)
    return t.filter(F.col("diff") > F.col("threshold")).select(BATCH, STEP, "pos", "diff", "threshold")


def deviation_zones(pairs: DataFrame, threshold: float | None = None, by: Sequence[str] = GROUP) -> DataFrame:
    """Maximal runs of consecutive deviating positions, inclusive, with
    their share of the paired length.  Gaps and islands: among deviating
    positions ranked in order, ``pos - rank`` is constant along a run."""
    t = with_threshold(pairs, threshold, by=by)
    dev = t.filter(F.col("diff") > F.col("threshold")).select(*by, "pos", "paired")
    ranked = rank_by_key(dev, list(by), "pos", name="__r")
    zones = (ranked.groupBy(*by, (F.col("pos") - F.col("__r")).alias("__island"))
             .agg(F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"),
                  F.first("paired").alias("paired")))
    length = F.col("end_pos") - F.col("start_pos") + 1
    return zones.select(*by, "start_pos", "end_pos", length.alias("length"),
                        (length.cast("double") * 100.0 / F.col("paired")).alias("pct"))


def deviation_summary(pairs: DataFrame, threshold: float | None = None, by: Sequence[str] = GROUP) -> DataFrame:
    """Per batch and step: pairs, deviating pairs, threshold, max and mean
    of the non-missing diffs, and percent deviating."""
    t = with_threshold(pairs, threshold, by=by)
    return t.groupBy(*by).agg(
        F.count(F.lit(1)).alias("paired"),
        F.count_if(F.col("diff") > F.col("threshold")).alias("deviating"),
        F.first("threshold").alias("threshold"),
        F.max("diff").alias("max_diff"), F.avg("diff").alias("mean_diff"),
    ).withColumn("pct", F.col("deviating").cast("double") * 100.0 / F.col("paired")).select(
        *by, "paired", "deviating", "threshold", "max_diff", "mean_diff", "pct")


def channel_deviation(readings: DataFrame, channels: Sequence[str], reference: str = REFERENCE_BATCH) -> DataFrame:
    """Deviation summary per batch, step and channel, with the number of
    deviation ``zones`` and the length of the ``longest``.  Positions are
    found once for all channels."""
    keyed = readings.dropna(subset=list(GROUP)).select(SEQ, *GROUP, *channels)
    placed = rank_by_key(keyed, list(GROUP), SEQ, name="pos").drop(SEQ)
    ref = placed.filter(F.col(BATCH) == reference).select(STEP, "pos", *[F.col(c).alias(f"ref_{c}") for c in channels])
    diffs = placed.filter(F.col(BATCH) != reference).join(ref, [STEP, "pos"]).select(
        *GROUP, "pos", *[F.abs(F.col(c) - F.col(f"ref_{c}")).alias(c) for c in channels])
    by = [*GROUP, "channel"]
    pairs = materialize(diffs.unpivot([*GROUP, "pos"], list(channels), "channel", "diff"), "channel-pairs")
    zones = deviation_zones(pairs, by=by).groupBy(*by).agg(F.count("*").alias("zones"), F.max("length").alias("longest"))
    return deviation_summary(pairs, by=by).join(zones, by, "left").fillna(0, ["zones", "longest"])


def first_valid_outcomes(readings: DataFrame, cols=("impurity_a", "impurity_b", "impurity_c")) -> DataFrame:
    """Per batch, the first non-null value of each outcome in file order."""
    keyed = readings.filter(F.col(BATCH).isNotNull())
    return keyed.groupBy(BATCH).agg(*[
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(SEQ))).alias(c) for c in cols])


def deviation_outcomes(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per batch: pairs and deviating pairs over all steps, percent
    deviating, and the batch's first valid impurity results."""
    summary = deviation_summary(pairs).groupBy(BATCH).agg(
        F.sum("paired").alias("paired"), F.sum("deviating").alias("deviating"))
    summary = summary.withColumn("pct", F.col("deviating").cast("double") * 100.0 / F.col("paired"))
    outcomes = first_valid_outcomes(readings)
    return summary.join(outcomes, BATCH, "left").select(
        BATCH, "paired", "deviating", "pct", "impurity_a", "impurity_b", "impurity_c")


def control_limits(readings: DataFrame, channel: str = "temp_bottom", k: float = 3.0) -> DataFrame:
    """Per step, pooled over batches: mean and sample std of the channel,
    and the limits ``mean -/+ k * std``."""
    keyed = readings.filter(F.col(BATCH).isNotNull() & F.col(STEP).isNotNull())
    lim = keyed.groupBy(STEP).agg(
        F.avg(channel).alias("mean"), F.stddev_samp(channel).alias("std"),
        F.count(F.lit(1)).alias("rows"))
    return lim.select(STEP, "mean", "std", (F.col("mean") - k * F.col("std")).alias("lower"),
                      (F.col("mean") + k * F.col("std")).alias("upper"), "rows")


def _outside(channel: str) -> F.Column:
    return (F.col(channel) < F.col("lower")) | (F.col(channel) > F.col("upper"))


def sigma_report(readings: DataFrame, channel: str = "temp_bottom", k: float = 3.0) -> DataFrame:
    """Control limits per step with the count and rate of readings outside
    them; ``rows`` counts all readings of the step."""
    lim = control_limits(readings, channel, k)
    keyed = readings.filter(F.col(BATCH).isNotNull() & F.col(STEP).isNotNull()).select(STEP, channel)
    # Steps are few and their limits a small table; the count is one pass.
    counts = keyed.join(F.broadcast(lim.select(STEP, "lower", "upper")), STEP).groupBy(STEP).agg(
        F.count_if(F.coalesce(_outside(channel), F.lit(False))).alias("anomalies"))
    out = lim.join(counts, STEP, "left")
    return out.select(STEP, "mean", "std", "lower", "upper",
                      F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"), "rows",
                      (F.coalesce("anomalies", F.lit(0)).cast("double") * 100.0 / F.col("rows")).alias("pct"))


def sigma_anomalies(readings: DataFrame, channel: str = "temp_bottom", k: float = 3.0) -> DataFrame:
    """Readings outside their step's limits, with ``pos``: the 0-based
    time-order rank among all readings of the step."""
    lim = control_limits(readings, channel, k).select(STEP, "lower", "upper")
    keyed = readings.filter(F.col(BATCH).isNotNull() & F.col(STEP).isNotNull()).select(
        SEQ, BATCH, STEP, TS, channel)
    ranked = rank_by_time(keyed, [STEP], name="pos")
    out = ranked.join(F.broadcast(lim), STEP).filter(_outside(channel))
    return out.select(SEQ, BATCH, STEP, TS, F.col(channel).alias("value"), "lower", "upper", "pos")
