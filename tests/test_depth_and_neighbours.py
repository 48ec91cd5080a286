"""Curve depth and neighbour values against brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotscope.operators.depth import curve_depth
from lotscope.operators.features import with_neighbours
from lotscope.plans import jobs


def brute_depths(v: np.ndarray) -> np.ndarray:
    """Share of all pairs of rows that enclose each row, averaged over columns."""
    covered = np.zeros(len(v))
    for i, j in itertools.combinations(range(len(v)), 2):
        covered += ((np.minimum(v[i], v[j]) <= v) & (v <= np.maximum(v[i], v[j]))).sum(axis=1)
    return covered / math.comb(len(v), 2) / v.shape[1]


def test_depth_equals_brute_force_over_pairs(spark, sf_small):
    got = jobs.curve_depth_report(spark, sf_small).toPandas().sort_values("rank")
    wide = jobs.resample_curves(spark, sf_small).toPandas().pivot(index="batch", columns="g", values="value").round(6)
    v = wide.to_numpy()
    depth = dict(zip(wide.index, brute_depths(v)))
    assert got["rank"].tolist() == list(range(1, len(v) + 1))
    assert np.allclose(got["depth"], [depth[b] for b in got["batch"]])
    assert got["batch"].tolist() == sorted(wide.index, key=lambda b: (-round(depth[b], 12), b))
    half = wide.loc[got["batch"][:math.ceil(len(v) / 2)]]
    lo, hi = half.min().to_numpy(), half.max().to_numpy()
    reach = 1.5 * (hi - lo) + 1e-6
    outside = dict(zip(wide.index, ((v < lo - reach) | (v > hi + reach)).sum(axis=1)))
    assert got["outside"].tolist() == [outside[b] for b in got["batch"]]
    assert got["is_outlier"].tolist() == (got["outside"] > 0).tolist()


def test_depth_of_constant_and_equal_curves(spark):
    def depths(values):
        rows = [(b, g, v) for b, v in values.items() for g in range(4)]
        return {r["batch"]: (round(r["depth"], 6), r["rank"]) for r in curve_depth(spark.createDataFrame(rows, "batch string, g int, value double")).collect()}

    assert depths({"a": 1.0, "b": 2.0, "c": 3.0}) == {"a": (0.666667, 2), "b": (1.0, 1), "c": (0.666667, 3)}
    assert depths({"b": 0.0, "a": -0.0}) == {"a": (1.0, 1), "b": (1.0, 2)}
    assert depths({"a": 1.0}) == {}


@pytest.mark.parametrize("chunk_bits", [1, 2, 16])
def test_neighbours_across_chunks(spark, chunk_bits):
    rng = random.Random(9)
    series = {b: [rng.random() for _ in range(n)] for b, n in (("a", 1), ("b", 2), ("c", 17), ("d", 16))}
    rows = spark.createDataFrame([(b, i, v) for b, vs in series.items() for i, v in enumerate(vs)], "batch string, i long, v double")
    got = with_neighbours(rows, ["batch"], chunk_bits).orderBy("batch", "i").select("batch", "i", "v", F.col("prev"), F.col("next")).collect()
    assert [tuple(r) for r in got] == [(b, i, v, vs[i - 1] if i else None, vs[i + 1] if i + 1 < len(vs) else None)
                                       for b, vs in series.items() for i, v in enumerate(vs)]
