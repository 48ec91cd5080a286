"""Comparison with a reference batch that forgives delays.

Curves are compared point by point, and again after dynamic time warping: the
points of both curves are paired in order so that the differences add up to as
little as possible.  A curve that is only late is far from the reference in the
first way and close to it in the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotscope.operators.alignment import resample_curves
from lotscope.schema import BATCH, REFERENCE_BATCH, STEP


def warped_distance(a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
    """Smallest sum of differences over all alignments of each row of ``a``
    with the same row of ``b``, whose paired places differ by ``band`` at most."""
    rows, points = a.shape
    # Column k of ``best`` belongs to place i + k - band of ``b``; the last one stays unreachable.
    best = np.full((2 * band + 2, rows), np.inf)
    for i in range(points):
        before, best = best, np.full_like(best, np.inf)
        for k in range(max(0, band - i), min(2 * band + 1, points + band - i)):
            j = i + k - band
            reached = np.minimum(before[k], before[k + 1])  # from (i - 1, j - 1) and (i - 1, j)
            if k:
                reached = np.minimum(reached, best[k - 1])  # from (i, j - 1)
            best[k] = np.abs(a[:, i] - b[:, j]) + (reached if i or j else 0.0)
    return best[band]


def warped_deviation(readings: DataFrame, reference: str = REFERENCE_BATCH, channel: str = "temp_bottom",
                     n_points: int = 100, band: int = 10) -> DataFrame:
    """Mean difference per grid point between each batch's curve of a step and
    the reference batch's curve of that step, before and after warping.

    Alignments pair places at most ``band`` apart.  Steps in which the
    reference has no curve give no rows.
    """
    points = resample_curves(readings, channel, n_points, by=(BATCH, STEP))
    curves = points.groupBy(BATCH, STEP).agg(F.sort_array(F.collect_list(F.struct("g", "value")))["value"].alias("curve"))
    expected = curves.filter(F.col(BATCH) == reference).select(STEP, F.col("curve").alias("expected"))

    @F.arrow_udf(T.DoubleType())
    def warped(curve: pa.Array, other: pa.Array) -> pa.Array:
        a, b = (np.asarray(c.flatten()).reshape(-1, n_points) for c in (curve, other))
        return pa.array(warped_distance(a, b, band) / n_points)

    gaps = F.zip_with("curve", "expected", lambda x, y: F.abs(x - y))
    # One curve for each step of the reference, and steps are few.
    return curves.filter(F.col(BATCH) != reference).join(F.broadcast(expected), STEP).select(
        BATCH, STEP, (F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap) / n_points).alias("plain_gap"),
        warped("curve", "expected").alias("warped_gap"))
