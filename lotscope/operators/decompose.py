"""Functional PCA of resampled batch curves and the anomalies it reveals.

Each eligible batch's curve is resampled onto a fixed grid (100 points),
every grid column is standardised over the batches (population std, a
constant column gives 0), and the batches x grid matrix is decomposed with
MLlib's distributed PCA.  The grid is fixed, so the covariance handed to the
driver is grid x grid whatever the number of batches.

Scores are signed so that each component's largest-magnitude loading is
positive.  The reconstruction error of a batch uses orthonormality of the
loadings: ``error = (sum z^2 - sum scores^2) / grid``, floored at 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.functions.columns import safe_corr
from lotscope.operators.alignment import resample_curves
from lotscope.schema import BATCH
from lotscope.session import materialize


def standardized_curves(curves: DataFrame, value: str = "value") -> DataFrame:
    """``(batch, g, z)``: each grid column standardised over the batches."""
    stats = curves.groupBy("g").agg(
        F.avg(value).alias("__m"), F.stddev_pop(value).alias("__s"),
        F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    joined = curves.join(F.broadcast(stats), "g")
    z = F.when((F.col("__lo") == F.col("__hi")) | (F.col("__s") == 0), F.lit(0.0)).otherwise(
        (F.col(value) - F.col("__m")) / F.col("__s"))
    return joined.select(BATCH, "g", z.alias("z"))


def curve_vectors(z: DataFrame, n_points: int) -> DataFrame:
    """One row per batch with its standardised curve as a dense vector.
    Each group holds exactly ``n_points`` values."""
    arr = F.transform(F.array_sort(F.collect_list(F.struct("g", "z"))), lambda s: s["z"])
    return (z.groupBy(BATCH).agg(arr.alias("__arr"))
            .filter(F.size("__arr") == n_points)
            .select(BATCH, array_to_vector("__arr").alias("features")))


@dataclass
class FunctionalPCA:
    """Scores per batch, loadings per component and grid point, explained
    variance ratio per component, and the standardised curves."""

    scores: DataFrame
    loadings: DataFrame
    explained: DataFrame
    curves: DataFrame
    n_components: int
    n_points: int


def functional_pca(readings: DataFrame, channel: str = "temp_bottom", n_components: int = 3,
                   n_points: int = 100, min_batches: int = 3) -> FunctionalPCA | None:
    """PCA of the standardised resampled curves; ``None`` with fewer than
    ``min_batches`` eligible batches."""
    spark = readings.sparkSession
    curves = resample_curves(readings, channel, n_points)
    z = materialize(standardized_curves(curves), "curves")
    vecs = materialize(curve_vectors(z, n_points), "curve-vectors")
    n_batches = vecs.count()
    if n_batches < min_batches:
        return None
    k = min(n_components, n_points)
    model = PCA(k=k, inputCol="features", outputCol="__pcs").fit(vecs)
    pc = model.pc.toArray()  # n_points x k, small
    signs = np.where(pc[np.argmax(np.abs(pc), axis=0), np.arange(k)] < 0, -1.0, 1.0)
    pc = pc * signs
    arr = vector_to_array("__pcs")
    scores = model.transform(vecs).select(
        BATCH, *[(arr[j] * F.lit(float(signs[j]))).alias(f"pc{j + 1}") for j in range(k)],
        vector_to_array("features").alias("__z"))
    loadings = spark.createDataFrame(
        [(j + 1, g, float(pc[g, j])) for j in range(k) for g in range(n_points)],
        "component int, g int, loading double")
    ev = model.explainedVariance.toArray()
    explained = spark.createDataFrame(
        [(j + 1, float(ev[j])) for j in range(k)], "component int, explained_variance_ratio double")
    return FunctionalPCA(scores, loadings, explained, z, k, n_points)


def reconstruction_errors(fpca: FunctionalPCA, factor: float = 2.0) -> DataFrame:
    """Mean squared reconstruction error per batch in standardised space and
    the flag ``error > mean + factor * population std`` of all errors."""
    k, n = fpca.n_components, fpca.n_points
    sum_z2 = F.aggregate("__z", F.lit(0.0), lambda acc, x: acc + x * x)
    sum_s2 = sum((F.col(f"pc{j + 1}") * F.col(f"pc{j + 1}") for j in range(k)), F.lit(0.0))
    err = fpca.scores.select(BATCH, F.greatest(F.lit(0.0), (sum_z2 - sum_s2) / F.lit(float(n))).alias("error"))
    # Two numbers over all batches, fetched as literals.
    st = err.agg(F.avg("error").alias("m"), F.stddev_pop("error").alias("s")).first()
    threshold = st["m"] + factor * (st["s"] or 0.0)
    return err.select(BATCH, "error", (F.col("error") > F.lit(threshold)).alias("is_anomaly"),
                      F.lit(threshold).alias("threshold"))


def normal_mean_curve(fpca: FunctionalPCA, flags: DataFrame) -> DataFrame:
    """Per grid point: the number of unflagged batches and the mean of their
    standardised values."""
    normal = flags.filter(~F.col("is_anomaly")).select(BATCH)
    grid = fpca.curves.select("g").distinct()
    means = fpca.curves.join(normal, BATCH, "left_semi").groupBy("g").agg(
        F.count(F.lit(1)).alias("n_normal"), F.avg("z").alias("normal_mean"))
    return grid.join(means, "g", "left").select(
        F.col("g").cast("int").alias("g"),
        F.coalesce("n_normal", F.lit(0)).cast("long").alias("n_normal"), "normal_mean")


def pairwise_correlations(table: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, each pair over
    the rows where both are present: ``(x, y, n, r)``; r is NULL for fewer
    than two rows or a constant column."""
    aggs = []
    for a in cols:
        for b in cols:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs.append(F.count_if(both).alias(f"n|{a}|{b}"))
            aggs.append(F.when(F.count_if(both) >= 2, safe_corr(a, b)).alias(f"r|{a}|{b}"))
    wide = table.agg(*aggs)
    parts = []
    for a in cols:
        for b in cols:
            parts.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                  F.col(f"n|{a}|{b}").alias("n"), F.col(f"r|{a}|{b}").alias("r")))
    return wide.select(F.explode(F.array(*parts)).alias("p")).select("p.x", "p.y", "p.n", "p.r")

