"""Time-series features per batch and channel, and train/test splits.

A channel's series is its non-null values in file order.  Each value meets
the previous and the next one in a window over a chunk of the readings, never
over a whole batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotscope.functions.columns import elapsed_seconds, floor_div, safe_corr
from lotscope.operators.positions import global_rank, rank_by_key
from lotscope.operators.quantiles import QUARTILES, exact_quantiles
from lotscope.schema import BATCH, SEQ, STEP, TEMPERATURES, TS
from lotscope.session import materialize

# Places of a series in one chunk: 2 ** CHUNK_BITS.
CHUNK_BITS = 16
# Values of seq in one chunk of readings: 2 ** SEQ_CHUNK_BITS.
SEQ_CHUNK_BITS = 20

FEATURES = ("mean", "std", "min", "max", "q25", "median", "q75", "iqr", "skewness", "kurtosis",
            "slope", "r_squared", "autocorr_1", "mean_change", "max_change", "direction_changes")


def series(readings: DataFrame, channels: Sequence[str], neighbours: bool = False) -> DataFrame:
    """Long ``(batch, channel, i, n, v)``: each channel's non-null values per
    batch, numbered 0..n-1 in file order; with ``neighbours`` also ``prev``
    and ``next``, the values beside each.

    All channels are handled together, one row for each reading: windows over
    a chunk of ``seq`` count its values and find their neighbours, and a row
    for each chunk tells what lies in the chunks around it.  Only the finished
    rows are taken apart by channel.  ``readings`` are read twice.
    """
    keyed = (readings.filter(F.col(BATCH).isNotNull() & F.col(SEQ).isNotNull()).select(SEQ, BATCH, *channels)
             .withColumn("chunk", F.shiftright(F.col(SEQ).cast("long"), SEQ_CHUNK_BITS)))
    chunks = keyed.groupBy(BATCH, "chunk").agg(*[
        f for c in channels for place in [F.when(F.col(c).isNotNull(), F.col(SEQ))] for f in (
            F.count(c).alias(f"size_{c}"), F.min_by(c, place).alias(f"first_{c}"), F.max_by(c, place).alias(f"last_{c}"))])
    batch, inside = Window.partitionBy(BATCH), Window.partitionBy(BATCH, "chunk")
    earlier, later, before, after = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (
        batch.orderBy("chunk"), batch.orderBy(F.desc("chunk")), inside.orderBy(SEQ), inside.orderBy(F.desc(SEQ))))
    around = chunks.select(BATCH, "chunk", *[f for c in channels for f in (
        F.coalesce(F.sum(f"size_{c}").over(earlier), F.lit(0)).alias(f"start_{c}"), F.sum(f"size_{c}").over(batch).alias(f"n_{c}"),
        F.last(f"last_{c}", True).over(earlier).alias(f"left_{c}"), F.last(f"first_{c}", True).over(later).alias(f"right_{c}"))])
    placed = keyed.select("*", *[f for c in channels for f in (
        F.count(c).over(before).alias(f"i_{c}"), F.last(c, True).over(before).alias(f"prev_{c}"),
        F.last(c, True).over(after).alias(f"next_{c}"))])
    values = [F.struct(F.lit(c).alias("channel"), (F.col(f"start_{c}") + F.col(f"i_{c}")).alias("i"), F.col(f"n_{c}").alias("n"), F.col(c).alias("v"),
                       F.coalesce(f"prev_{c}", f"left_{c}").alias("prev"), F.coalesce(f"next_{c}", f"right_{c}").alias("next")) for c in channels]
    long = placed.join(around, [BATCH, "chunk"]).select(BATCH, F.inline(F.array(*values))).filter(F.col("v").isNotNull())
    return long if neighbours else long.drop("prev", "next")


def with_neighbours(s: DataFrame, keys: Sequence[str], chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Add ``prev`` and ``next``, the values ``v`` at places ``i - 1`` and
    ``i + 1`` of the same series.  The values at the ends of a chunk are also
    sent to the chunk beside it."""
    own, last = F.shiftright("i", chunk_bits), (1 << chunk_bits) - 1
    place = F.col("i").bitwiseAND(F.lit(last).cast("long"))
    chunks = F.when((place == 0) & (F.col("i") > 0), F.array(own, own - 1)).when(place == last, F.array(own, own + 1)).otherwise(F.array(own))
    order = Window.partitionBy(*keys, "chunk").orderBy("i")
    return (s.withColumn("chunk", F.explode(chunks))
            .withColumn("prev", F.lag("v").over(order)).withColumn("next", F.lead("v").over(order))
            .filter(F.col("chunk") == own).drop("chunk"))


def series_features(readings: DataFrame, channels: Sequence[str] = TEMPERATURES) -> DataFrame:
    """The sixteen features of each batch's channel series.

    mean, min, max; std (population); q25, median, q75 (interpolated) and
    iqr; skewness and kurtosis (biased, excess; 0 when n <= 3, NULL when
    constant); slope and r_squared of v on 0..n-1 (0 when n = 1 or v is
    constant); autocorr_1, Pearson of consecutive values (0 when n = 1, NULL
    when undefined); mean_change and max_change of |d| and
    direction_changes, the share of the n - 2 inner points where d changes
    sign (all 0 when n <= 4).
    """
    # Read three times: written once, before it is taken apart by channel.
    return _features(materialize(readings.filter(F.col(BATCH).isNotNull()).select(SEQ, BATCH, *channels), "series"), channels)


def _features(kept: DataFrame, channels: Sequence[str]) -> DataFrame:
    """:func:`series_features` of a written table without missing batches."""
    keys = [BATCH, "channel"]
    nb = series(kept, channels, neighbours=True)
    d_prev = F.col("v") - F.col("prev")
    d_next = F.col("next") - F.col("v")
    v = F.col("v")
    i = F.col("i").cast("double")
    basic = nb.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.avg(v).alias("mean"), F.stddev_pop(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.skewness(v).alias("__skew"), F.kurtosis(v).alias("__kurt"),
        F.regr_slope(v, i).alias("__slope"),
        safe_corr(i, v).alias("__r"),
        safe_corr(v, F.col("next")).alias("__ac"),
        F.avg(F.abs(d_prev)).alias("__mc"), F.max(F.abs(d_prev)).alias("__xc"),
        F.count_if(d_prev * d_next < 0).alias("__dc"),
    )
    quarts = exact_quantiles(kept.filter(F.col(SEQ).isNotNull()).unpivot([BATCH], list(channels), "channel", "v"), keys, "v", QUARTILES).drop("n")
    f = basic.join(quarts, keys)
    n = F.col("n")
    constant = F.col("min") == F.col("max")
    short4 = n <= 4
    out = f.select(
        *keys, "mean",
        F.when(constant, F.lit(0.0)).otherwise(F.col("std")).alias("std"),
        "min", "max", "q25", "median", "q75",
        (F.col("q75") - F.col("q25")).alias("iqr"),
        F.when(n <= 3, F.lit(0.0)).when(constant, F.lit(None)).otherwise(F.col("__skew")).alias("skewness"),
        F.when(n <= 3, F.lit(0.0)).when(constant, F.lit(None)).otherwise(F.col("__kurt")).alias("kurtosis"),
        F.when((n == 1) | constant, F.lit(0.0)).otherwise(F.col("__slope")).alias("slope"),
        F.when((n == 1) | constant, F.lit(0.0)).otherwise(F.col("__r") * F.col("__r")).alias("r_squared"),
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("__ac")).alias("autocorr_1"),
        F.when(short4, F.lit(0.0)).otherwise(F.col("__mc")).alias("mean_change"),
        F.when(short4, F.lit(0.0)).otherwise(F.col("__xc")).alias("max_change"),
        F.when(short4, F.lit(0.0)).otherwise(
            F.col("__dc").cast("double") / (n - 2).cast("double")).alias("direction_changes"),
    )
    return out


def training_table(readings: DataFrame, target: str = "temp_bottom",
                   channels: Sequence[str] = ("level", "temp_top", "temp_reactor")) -> DataFrame:
    """One row per batch: ``target`` (the batch mean of the target channel;
    batches without one are dropped) and ``{channel}_{feature}`` for the
    sixteen features of each channel (NULL when the channel has no values)."""
    # The target is written with the channels, so that the readings are curated once.
    columns = dict.fromkeys([SEQ, BATCH, target, *channels])
    keyed = materialize(readings.filter(F.col(BATCH).isNotNull()).select(*columns), "series")
    targets = keyed.groupBy(BATCH).agg(F.avg(target).alias("target")).filter(
        F.col("target").isNotNull())
    feats = _features(keyed, channels)
    wide = feats.groupBy(BATCH).agg(*[
        F.max(F.when(F.col("channel") == c, F.col(f))).alias(f"{c}_{f}")
        for c in channels for f in FEATURES])
    return targets.join(wide, BATCH, "left").select(
        BATCH, "target", *[f"{c}_{f}" for c in channels for f in FEATURES])


def process_summary(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """One row per batch, also for those without any value: for each channel its
    ``_mean``, ``_min`` and ``_max`` and the lowest and highest mean of a step
    (``_low``, ``_high``), and how many seconds the longest step and all steps
    took (``longest``, ``duration``)."""
    by_step = readings.filter(F.col(BATCH).isNotNull()).groupBy(BATCH, STEP).agg(
        F.min(TS).alias("start"), F.max(TS).alias("end"),
        *[f(c).alias(f"{c}_{name}") for c in channels
          for name, f in (("min", F.min), ("max", F.max), ("sum", F.sum), ("n", F.count), ("avg", F.avg))])
    return by_step.groupBy(BATCH).agg(
        F.max(elapsed_seconds("end", "start")).alias("longest"), elapsed_seconds(F.max("end"), F.min("start")).alias("duration"),
        *[value.alias(f"{c}_{name}") for c in channels for name, value in (
            ("mean", F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n"))), ("min", F.min(f"{c}_min")), ("max", F.max(f"{c}_max")),
            ("low", F.min(f"{c}_avg")), ("high", F.max(f"{c}_avg")))])


def ordered_split(readings: DataFrame, target: str = "temp_bottom",
                  features: Sequence[str] = ("level", "temp_top"), train_pct: int = 70,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Each batch's complete readings in file order: the first
    ``floor(n * train_pct / 100)`` are ``train``, the rest ``test``.  Batches
    with an empty side are left out."""
    cols = [target, *features]
    complete = readings.filter(F.col(BATCH).isNotNull()).dropna(subset=cols).select(
        *dict.fromkeys([SEQ, BATCH, *cols, *keep]))
    ranked = rank_by_key(complete, [BATCH], SEQ, name="pos", count_name="n")
    n_train = floor_div(F.col("n") * train_pct, F.lit(100))
    kept = ranked.filter((n_train >= 1) & (F.col("n") - n_train >= 1))
    side = F.when(F.col("pos") < n_train, F.lit("train")).otherwise(F.lit("test"))
    return kept.withColumn("side", side).drop("n")


def shuffled_split(table: DataFrame, key: str = BATCH, train_pct: int = 70, seed: int = 42) -> DataFrame:
    """Exactly ``floor(n * train_pct / 100)`` keys get side ``train``, in a
    pseudo-random order fixed by ``seed``: keys are ranked by a seeded hash
    (ties by key), so the assignment does not depend on partitioning."""
    keys = table.select(key).distinct().withColumn(
        "__h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = global_rank(keys, [F.col("__h").asc(), F.col(key).asc()], name="__r", count_name="__n")
    n_train = floor_div(F.col("__n") * train_pct, F.lit(100))
    return ranked.select(key, F.when(F.col("__r") < n_train, F.lit("train"))
                         .otherwise(F.lit("test")).alias("side"))
