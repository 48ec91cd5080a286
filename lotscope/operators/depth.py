"""How central each batch's whole curve is among all batches.

The band depth of a curve is the share of pairs of curves that enclose it,
averaged over the grid points.  Pairs needn't be formed: at a grid point, a
value is left out only by pairs that lie wholly below or wholly above it, and
their number follows from how many values are smaller and how many larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.operators.positions import global_rank, running_counts
from lotscope.schema import BATCH
from lotscope.session import materialize

# Distance beyond a fence that still counts as on it.
TOLERANCE = 0.000001


def _pairs(n: F.Column) -> F.Column:
    return (n * (n - 1) / 2).cast("long")


def curve_depth(curves: DataFrame, decimals: int = 6, reach: float = 1.5) -> DataFrame:
    """Functional boxplot of ``curves`` (``batch``, ``g``, ``value``), which
    have a value at every grid point each.

    Per curve: ``depth``; ``rank`` from 1 for the deepest, equal depths by
    batch name; ``outside``, the number of grid points where it lies more than
    ``reach`` times the height of the central half beyond that half; and
    ``is_outlier`` when there is any.  The central half are the best-ranked
    curves, half of all rounded up.  Values are compared after rounding to
    ``decimals``.  Fewer than two curves give no rows.
    """
    points = materialize(curves.select(BATCH, "g", (F.round("value", decimals) + F.lit(0.0)).alias("value")), "curve-points")
    values = points.groupBy("g", "value").agg(F.count(F.lit(1)).alias("same"))
    ranked = running_counts(values, ["g"], "value", "same", "below", "n")
    above = F.col("n") - F.col("below") - F.col("same")
    enclosing = ranked.select("g", "value", "n", (_pairs(F.col("n")) - _pairs(F.col("below")) - _pairs(above)).alias("pairs"))
    # Whole numbers are added up, so equal depths are exactly equal.
    sums = points.join(enclosing, ["g", "value"]).groupBy(BATCH).agg(
        F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("points"), F.max("n").alias("n"))
    ordered = global_rank(sums.filter(F.col("n") > 1), [F.desc("pairs"), F.asc(BATCH)], name="place")
    depths = materialize(ordered.select(BATCH, "n", (F.col("place") + 1).alias("rank"), (F.col("pairs") / (_pairs(F.col("n")) * F.col("points"))).alias("depth")), "depths")
    central = depths.filter(F.col("rank") <= F.ceil(F.col("n") / 2)).select(BATCH)
    half = points.join(central, BATCH).groupBy("g").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    margin = F.lit(reach) * (F.col("hi") - F.col("lo")) + TOLERANCE
    beyond = (F.col("value") < F.col("lo") - margin) | (F.col("value") > F.col("hi") + margin)
    # One row per grid point, however many curves there are.
    outside = points.join(F.broadcast(half), "g").groupBy(BATCH).agg(F.count_if(beyond).cast("int").alias("outside"))
    return depths.join(outside, BATCH).select(BATCH, "depth", "rank", "outside", (F.col("outside") > 0).alias("is_outlier"))
