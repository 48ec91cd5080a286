"""Profiling and cleaning of the readings table.

All inputs are curated readings (one row per ``seq``, NaN as NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.functions.columns import time_order
from lotscope.operators.positions import global_rank, rank_within
from lotscope.operators.quantiles import QUARTILES, exact_quantiles
from lotscope.schema import BATCH, CHANNELS, DOUBLE_COLUMNS, SEQ, STEP, TS


def dataset_summary(readings: DataFrame, n_columns: int | None = None) -> DataFrame:
    """Rows, columns (``n_columns``, by default those of ``readings``),
    distinct batches and the steps in order of first appearance (by
    smallest ``seq``), joined by ", "."""
    counts = readings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(BATCH).alias("n_batches"),
    ).withColumn("steps", F.lit(None).cast("string"))
    firsts = readings.filter(F.col(STEP).isNotNull()).groupBy(STEP).agg(F.min(SEQ).alias("first_seq"))
    steps = firsts.agg(F.sort_array(F.collect_list(F.struct("first_seq", STEP))).alias("__s")).select(
        F.lit(None).cast("long").alias("n_rows"), F.lit(None).cast("long").alias("n_batches"),
        F.array_join(F.transform("__s", lambda s: s[STEP]), ", ").alias("steps"))
    # Two one-row results combined by a union and a final one-row aggregate.
    both = counts.unionByName(steps).agg(
        F.max("n_rows").alias("n_rows"), F.max("n_batches").alias("n_batches"),
        F.max("steps").alias("steps"))
    return both.select(
        "n_rows", F.lit(n_columns or len(readings.columns)).cast("int").alias("n_columns"),
        "n_batches", F.coalesce("steps", F.lit("")).alias("steps"))


def distinct_keys(readings: DataFrame, cols: Sequence[str] = (BATCH, STEP)) -> DataFrame:
    """Distinct non-null values of each key column, numbered from 1 in
    code-point order (text order: ``Batch_10`` precedes ``Batch_2``)."""
    parts = [
        readings.select(F.lit(c).alias("col"), F.col(c).alias("value"))
        .filter(F.col("value").isNotNull()).distinct()
        for c in cols
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    ranked = rank_within(values, ["col"], [F.col("value").asc()], name="ordinal")
    return ranked.select("col", "value", (F.col("ordinal") + 1).alias("ordinal"))


def _is_missing(readings: DataFrame, c: str):
    if dict(readings.dtypes)[c] == "double":
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def missing_counts(readings: DataFrame) -> DataFrame:
    """Missing cells (NULL, or NaN in a double column) per column and their
    total, in one aggregation."""
    cols = readings.columns
    wide = readings.agg(*[F.count_if(_is_missing(readings, c)).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column", "missing")
    total = wide.select(F.lit("total").alias("column"),
                        sum((F.col(c) for c in cols), F.lit(0)).alias("missing"))
    return long.unionByName(total)


def rows_with_missing(readings: DataFrame) -> DataFrame:
    """Readings with at least one missing cell."""
    cond = None
    for c in readings.columns:
        m = _is_missing(readings, c)
        cond = m if cond is None else cond | m
    return readings.filter(cond)


def _long_values(readings: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    return readings.unpivot(list(keys), list(cols), "column", "value")


def _column_list(readings: DataFrame, cols: Sequence[str]) -> DataFrame:
    spark = readings.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, __ord int")


def _profile(readings: DataFrame, cols: Sequence[str], exact: bool) -> DataFrame:
    long = _long_values(readings.select(*cols), cols).filter(F.col("value").isNotNull())
    basic = [F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
             F.min("value").alias("min"), F.max("value").alias("max")]
    if exact:
        stats = exact_quantiles(long, ["column"], "value", QUARTILES, aggs=basic)
    else:
        stats = long.groupBy("column").agg(
            F.count(F.lit(1)).alias("n"), *basic,
            F.percentile_approx("value", F.array(*[F.lit(p) for p in QUARTILES.values()]), 10_000)
            .alias("__q"))
        stats = stats.select("column", "n", "mean", "std", "min", "max",
                             *[F.col("__q")[i].alias(q) for i, q in enumerate(QUARTILES)])
    names = _column_list(readings, cols)
    out = names.join(stats, "column", "left")
    return out.select(
        "column", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean", "std", "min", "q25", "median", "q75", "max")


def profile(readings: DataFrame, cols: Sequence[str] = DOUBLE_COLUMNS) -> DataFrame:
    """Exact statistics per double column: type, count, mean, sample std,
    min, interpolated quartiles and max."""
    p = _profile(readings, cols, exact=True)
    return p.select("column", F.lit("double").alias("type"), "n", "mean", "std",
                    "min", "q25", "median", "q75", "max")


def profile_approx(readings: DataFrame, cols: Sequence[str] = DOUBLE_COLUMNS) -> DataFrame:
    """As :func:`profile`, with quartiles from a bounded-size sketch."""
    return _profile(readings, cols, exact=False)


def impute_median(readings: DataFrame, cols: Sequence[str] = ("temp_bottom", "temp_top")) -> DataFrame:
    """Fill gaps with the column's median over the whole table."""
    long = _long_values(readings.select(*cols), cols).filter(F.col("value").isNotNull())
    med = exact_quantiles(long, ["column"], "value", {"median": 0.5})
    # One number per column: fetched as literals, so the fill is a projection.
    medians = {r["column"]: r["median"] for r in med.collect()}
    fills = [F.coalesce(F.col(c), F.lit(medians.get(c)).cast("double")).alias(c) for c in cols]
    return readings.select(SEQ, *fills)


def select_channels(readings: DataFrame, include: Sequence[str] | None = None,
                    exclude: Sequence[str] = (), match: str | None = None,
                    keys: Sequence[str] = (SEQ, BATCH, STEP, TS)) -> DataFrame:
    """Keep the key columns plus chosen channels: an explicit list, all but
    ``exclude`` (unknown names ignored), or names containing ``match``
    (case-insensitive).  Outcomes are not channels."""
    channels = [c for c in CHANNELS if c in readings.columns]
    if include is not None:
        channels = [c for c in channels if c in set(include)]
    channels = [c for c in channels if c not in set(exclude)]
    if match is not None:
        channels = [c for c in channels if match.lower() in c.lower()]
    return readings.select(*[k for k in keys if k in readings.columns], *channels)


def preview(readings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` readings in file order (a top-k, not a full sort)."""
    return readings.orderBy(SEQ).limit(n)


def sort_by_time(readings: DataFrame) -> DataFrame:
    """Global time-order rank: ts ascending, missing ts last, then ``seq``."""
    return global_rank(readings.select(SEQ, BATCH, TS), time_order(), name="rank")

