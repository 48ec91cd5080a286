"""Clustering batches by their statistical signature.

k-means runs on the unscaled signatures.  Equal signatures are one weighted
row, the starting rows are drawn by a seeded hash, and clusters are numbered by
their smallest batch, so the result doesn't depend on how the data is
partitioned.  The map is the first two principal components of the signatures
standardised per column.  All passes over the batches are distributed; only k
centres and a small covariance reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.operators.stats import batch_signature, standardize
from lotscope.schema import BATCH, TEMPERATURES
from lotscope.session import materialize


@dataclass
class BatchClusters:
    """Cluster label and PC1/PC2 per batch, and percent of variance
    explained by each of the two components."""

    assignments: DataFrame
    explained_pct: list[float]


def _nearest(cols: Sequence[str], centres: np.ndarray) -> Column:
    """Squared distance ``d`` to the nearest centre and its number ``k``."""
    point = F.array(*cols)

    def distance(centre: np.ndarray) -> Column:
        # Centres stay data, so that every round runs the same compiled code.
        squares = F.zip_with(point, F.array(*[F.lit(float(x)) for x in centre]), lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("d"), F.lit(k).alias("k")) for k, c in enumerate(centres)]))


def find_centres(rows: DataFrame, cols: Sequence[str], k: int, max_iter: int = 100, seed: int = 42) -> np.ndarray | None:
    """Centres of ``k`` clusters of ``rows``, or None with fewer than ``k`` distinct rows.

    The starting rows are distinct and drawn in proportion to how often they
    occur.  A cluster that loses all its rows starts again from the row
    farthest from its own centre.
    """
    points = materialize(rows.groupBy(*cols).agg(F.count("*").alias("weight")), "cluster-points").cache()  # read in every round
    draw = (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    starts = points.orderBy(-F.log(draw) / F.col("weight"), *cols).limit(k).select(*cols).collect()
    if len(starts) < k:
        return None
    centres = np.array(starts, dtype=float)
    for _ in range(max_iter):
        near = points.withColumn("near", _nearest(cols, centres))
        sums = near.groupBy("near.k").agg(F.sum("weight").alias("n"), *[F.sum(F.col(c) * F.col("weight")).alias(c) for c in cols]).collect()
        moved = centres.copy()
        for row in sums:
            moved[row["k"]] = [row[c] / row["n"] for c in cols]
        lost = sorted(set(range(k)) - {row["k"] for row in sums})
        if lost:
            far = near.orderBy(F.desc("near.d"), *cols).limit(len(lost)).select(*cols).collect()
            moved[lost] = np.array(far, dtype=float)
        elif np.allclose(moved, centres, rtol=1e-12, atol=1e-12):
            break
        centres = moved
    points.unpersist()
    return centres


def cluster_batches(readings: DataFrame, channels: Sequence[str] = TEMPERATURES, k: int = 3,
                    max_iter: int = 100, seed: int = 42) -> BatchClusters:
    """Assign batches to ``k`` clusters by k-means on their signatures and
    place them on the first two principal components of the standardised
    signatures.  Batches with a missing signature number are left out; fewer
    than ``k`` distinct signatures give no rows."""
    sig = materialize(batch_signature(readings, channels).dropna(), "signatures")
    cols = [c for c in sig.columns if c != BATCH]
    centres = find_centres(sig, cols, k, max_iter, seed)
    if centres is None:
        return BatchClusters(readings.sparkSession.createDataFrame([], "batch string, cluster int, pc1 double, pc2 double"), [])
    labelled = sig.select(BATCH, _nearest(cols, centres)["k"].alias("found"))
    # One row per cluster: numbered in order of its smallest batch.
    numbers = labelled.groupBy("found").agg(F.min(BATCH).alias("first")).select(
        "found", (F.row_number().over(Window.orderBy("first")) - 1).alias("cluster"))
    labelled = labelled.join(F.broadcast(numbers), "found").select(BATCH, "cluster")
    z = standardize(sig, cols, keys=(BATCH,), tolerance=1e-9)
    zv = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="zf").transform(z)
    pca = PCA(k=2, inputCol="zf", outputCol="__pcs").fit(zv)
    pc = pca.pc.toArray()
    signs = np.where(pc[np.argmax(np.abs(pc), axis=0), np.arange(pc.shape[1])] < 0, -1.0, 1.0)
    arr = vector_to_array("__pcs")
    scores = pca.transform(zv).select(
        BATCH, (arr[0] * F.lit(float(signs[0]))).alias("pc1"),
        (arr[1] * F.lit(float(signs[1]))).alias("pc2"))
    out = labelled.join(scores, BATCH).select(BATCH, "cluster", "pc1", "pc2")
    explained = [float(v) * 100.0 for v in pca.explainedVariance.toArray()]
    return BatchClusters(out, explained)


def cluster_members(readings: DataFrame, assignments: DataFrame, cluster: int) -> DataFrame:
    """All readings of the batches assigned to ``cluster``."""
    chosen = assignments.filter(F.col("cluster") == cluster).select(BATCH)
    return readings.join(chosen, BATCH, "left_semi").select(*readings.columns)
