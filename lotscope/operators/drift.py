"""Slow drift of a step away from its usual values.

Each reading's gap to the usual value at its point of the step is smoothed by
an exponentially weighted mean over all batches in time order.  One step may
span many tasks: each block of the sorted readings is smoothed on its own, from
zero, and what the earlier blocks left over, which fades with every reading, is
added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.functions.columns import floor_div, time_order
from lotscope.operators.positions import rank_by_key, rank_by_time
from lotscope.operators.quantiles import exact_quantiles
from lotscope.schema import BATCH, SEQ, STEP, TS
from lotscope.session import materialize


def usual_gaps(readings: DataFrame, channel: str = "temp_bottom") -> DataFrame:
    """``seq``, ``step``, ``ts`` and ``gap``: the channel minus its median over
    all batches at the same percent of the step, for readings with a time and a
    value.  Percents count readings in time order."""
    keyed = readings.dropna(subset=[BATCH, STEP]).select(SEQ, BATCH, STEP, TS, channel)
    ranked = rank_by_time(keyed, [BATCH, STEP], name="pos", count_name="n")
    percent = F.when(F.col("n") > 1, floor_div(F.col("pos") * 100, F.greatest(F.col("n") - 1, F.lit(1)))).otherwise(0)
    placed = materialize(ranked.select(SEQ, STEP, TS, channel, percent.alias("percent")), "percents")
    # At most 101 medians for each step.
    usual = exact_quantiles(placed, [STEP, "percent"], channel, {"median": 0.5}).select(STEP, "percent", "median")
    known = placed.dropna(subset=[TS, channel]).join(F.broadcast(usual), [STEP, "percent"])
    return known.select(SEQ, STEP, TS, (F.col(channel) - F.col("median")).alias("gap"))


def smooth(gaps: DataFrame, weight: float = 0.05, parts: int | None = None) -> DataFrame:
    """Add ``ewma`` and ``i``, the reading's number in its step from 0.

    ``ewma`` is ``weight`` times the gap plus the rest times the ``ewma`` before,
    which starts from zero in each step.  Spark chooses the number of blocks
    unless ``parts`` does; the result doesn't depend on it.
    """
    keep = 1 - weight
    order = [F.col(STEP).asc(), *time_order()]

    def within_block(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: dict[str, tuple[int, float]] = {}  # the step that the previous frame ended in
        for frame in frames:
            done = []
            for step, rows in frame.groupby(STEP, sort=False):
                number, carried = last.get(step, (0, 0.0))
                # The first value counts in full, as the mean so far should.
                smoothed = pd.Series(np.concatenate([[carried], rows["gap"]])).ewm(alpha=weight, adjust=False).mean().to_numpy()[1:]
                done.append(rows.assign(local=smoothed, k=np.arange(number, number + len(rows))))
                last = {step: (number + len(rows), float(smoothed[-1]))}
            if done:
                yield pd.concat(done)

    def left_over(blocks: pd.DataFrame) -> pd.DataFrame:
        """What each block of a step takes over from those before it; one row a block."""
        blocks = blocks.sort_values("block")
        taken, total = [], 0.0
        for size, end in zip(blocks["size"], blocks["end"]):
            taken.append(total)
            total = total * keep ** size + end
        return blocks.assign(before=blocks["size"].cumsum() - blocks["size"], carried=taken)[[STEP, "block", "before", "carried"]]

    ordered = gaps.select(SEQ, STEP, TS, "gap").repartitionByRange(*([parts] if parts else []), *order).sortWithinPartitions(*order)
    schema = f"{SEQ} long, {STEP} string, {TS} timestamp_ntz, gap double, block int, local double, k long"
    rows = materialize(ordered.withColumn("block", F.spark_partition_id()).mapInPandas(within_block, schema), "smoothed-blocks")
    ends = rows.groupBy(STEP, "block").agg(F.count(F.lit(1)).alias("size"), F.max_by("local", "k").alias("end"))
    carried = ends.groupBy(STEP).applyInPandas(left_over, f"{STEP} string, block int, before long, carried double")
    return rows.join(carried, [STEP, "block"]).select(
        SEQ, STEP, TS, "gap", (F.col("before") + F.col("k")).alias("i"),
        (F.col("local") + F.col("carried") * F.pow(F.lit(keep), F.col("k") + 1)).alias("ewma"))


def drift_episodes(smoothed: DataFrame, k: float = 3.0) -> DataFrame:
    """Maximal runs of readings whose ``ewma`` lies beyond the same limit, which
    is ``k`` sample standard deviations from the step's mean ``ewma``; ``peak`` is
    the value farthest from that mean."""
    smoothed = materialize(smoothed, "smoothed")
    limits = smoothed.groupBy(STEP).agg(F.avg("ewma").alias("mean"), F.stddev_samp("ewma").alias("std"))
    off = F.col("ewma") - F.col("mean")
    beyond = smoothed.join(F.broadcast(limits), STEP).filter(F.abs(off) > k * F.col("std")).withColumn("side", F.signum(off))
    # Within a run, the reading's number and its rank among those beyond the limit grow together.
    ranked = rank_by_key(beyond, [STEP, "side"], "i", name="r")
    runs = ranked.groupBy(STEP, "side", (F.col("i") - F.col("r")).alias("run")).agg(
        F.min_by(SEQ, "i").alias("start_seq"), F.min_by(TS, "i").alias("start_ts"), F.max_by(TS, "i").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"), F.max_by("ewma", F.abs(off)).alias("peak"))
    return runs.select(STEP, "start_seq", "start_ts", "end_ts", "readings", "peak")
