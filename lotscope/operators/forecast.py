"""Forecast the rest of a curve from its beginning.

For every kind of curve one ridge regression maps the known grid points to the
later ones.  It needs only the sums of products of grid points, which Spark adds
up over all curves, so the matrices that are solved have the size of the grid,
whatever the number of curves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.functions.columns import floor_div
from lotscope.operators.positions import global_rank
from lotscope.schema import BATCH, STEP, TS


def earlier_batches(readings: DataFrame, curves: DataFrame, percent: int = 70) -> DataFrame:
    """Batches that have a curve, with ``teaches`` true for the earliest
    ``percent`` of them, rounded down.  Batches start at their first ``ts``;
    those without any come last, and equals are ordered by name."""
    starts = readings.groupBy(BATCH).agg(F.min(TS).alias("start")).join(curves.select(BATCH).distinct(), BATCH, "left_semi")
    ranked = global_rank(starts, [F.col("start").asc_nulls_last(), F.col(BATCH).asc()], name="place", count_name="n")
    return ranked.select(BATCH, (F.col("place") < floor_div(F.col("n") * percent, F.lit(100))).alias("teaches"))


def solve_ridge(total: np.ndarray, known: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and weights (later points x known points) from sums of products
    of a constant one and the known points with the same and the later points.

    The penalty counts as so many curves whose known points vary on their own,
    by the mean variance; it fades as curves are added.
    """
    n, mean = total[0, 0], total[0, 1:] / total[0, 0]
    spread = total[1:, 1:] / n - np.outer(mean[:known], mean)
    own = spread[:, :known]
    ridge = penalty / n * max(np.trace(own) / known, 1e-9)
    weights = np.linalg.solve(own + ridge * np.eye(known), spread[:, known:]).T
    return mean[known:] - weights @ mean[:known], weights


def forecast_curves(curves: DataFrame, batches: DataFrame, n_points: int = 100, known: int = 50, penalty: float = 10.0) -> DataFrame:
    """Predict grid points from ``known`` on of every curve that doesn't teach.

    ``curves`` holds ``batch``, ``step``, ``g`` and ``value`` with ``n_points``
    grid points each, ``batches`` says which of them teach.  Steps without a teaching
    curve are left out.  Returns ``batch``, ``step``, ``g``, ``actual`` and
    ``predicted``; the latter depends on no forecast curve's later points.
    """
    point = F.array_sort(F.collect_list(F.struct("g", "value")))
    whole = curves.groupBy(BATCH, STEP).agg(F.transform(point, lambda p: p["value"]).alias("points")).join(batches, BATCH)

    def solve(sums: pd.DataFrame) -> pd.DataFrame:
        intercepts, weights = solve_ridge(np.stack(sums.sort_values("i")["total"].to_list()), known, penalty)
        return pd.DataFrame({STEP: sums[STEP].iloc[0], "g": range(known, n_points), "intercept": intercepts, "weights": list(weights)})

    one = whole.filter("teaches").select(STEP, F.concat(F.array(F.lit(1.0)), "points").alias("points"))
    products = one.select(STEP, "points", F.posexplode(F.slice("points", 1, known + 1)).alias("i", "x"))
    models = (products.groupBy(STEP, "i").agg(F.array(*[F.sum(F.col("x") * F.get("points", F.lit(j))) for j in range(n_points + 1)]).alias("total"))
              .groupBy(STEP).applyInPandas(solve, f"{STEP} string, g int, intercept double, weights array<double>"))
    terms = F.zip_with(F.slice("points", 1, known), "weights", lambda x, w: x * w)
    predicted = F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    # A few dozen rows per step, and the number of steps doesn't grow.
    return whole.filter(~F.col("teaches")).join(F.broadcast(models), STEP).select(
        BATCH, STEP, "g", F.get("points", F.col("g")).alias("actual"), F.round(predicted, 9).alias("predicted"))
