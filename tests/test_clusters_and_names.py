"""Clusters, unified names and the screening of new batches on small tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotscope.operators import cluster, curves
from lotscope.schema import READINGS_SCHEMA


def make_readings(spark, rows):
    """Readings from (batch, step, temp_bottom), one second apart."""
    start = dt.datetime(2024, 1, 1)
    full = [(i, b, s, start + dt.timedelta(seconds=i), 1.0, v, None if v is None else v + 1, None if v is None else 2 * v, 0.0, None, None, None)
            for i, (b, s, v) in enumerate(rows)]
    return spark.createDataFrame(full, READINGS_SCHEMA)


@pytest.fixture(scope="module")
def grouped(spark):
    """Twelve batches with equal signatures and three others far away."""
    level = {f"A{i:02d}": 10.0 for i in range(12)} | {"B1": 50.0, "B2": 52.0, "C1": 300.0}
    return make_readings(spark, [(b, "s", v + d) for b, v in level.items() for d in (0.0, 1.0, 3.0)])


def test_clusters_with_many_equal_signatures(grouped):
    found = [{r.batch: r.cluster for r in cluster.cluster_batches(grouped.repartition(n)).assignments.collect()} for n in (4, 7)]
    assert found[0] == found[1] == {f"A{i:02d}": 0 for i in range(12)} | {"B1": 1, "B2": 1, "C1": 2}


def test_map_equals_singular_vectors(grouped):
    result = cluster.cluster_batches(grouped)
    got = result.assignments.orderBy("batch").select("pc1", "pc2").toPandas().to_numpy()
    sig = cluster.batch_signature(grouped).orderBy("batch").drop("batch").toPandas().to_numpy()
    spread = np.ptp(sig, axis=0) > 1e-9
    z = np.where(spread, (sig - sig.mean(axis=0)) / np.where(spread, sig.std(axis=0), 1), 0)
    _, _, v = np.linalg.svd(z)
    assert np.allclose(np.abs(got[:, 0]), np.abs(z @ v[0]), atol=1e-6)
    assert result.explained_pct[0] > 99


def test_too_few_distinct_signatures_give_no_rows(spark):
    same = make_readings(spark, [(b, "s", v) for b in "abcd" for v in (1.0, 2.0)])
    assert cluster.cluster_batches(same).assignments.count() == 0


def test_members_are_all_readings_of_the_cluster(grouped):
    members = cluster.cluster_members(grouped, cluster.cluster_batches(grouped).assignments, 1)
    assert members.groupBy("batch").count().orderBy("batch").collect() == [("B1", 3), ("B2", 3)]


def test_screening_counts_strays(spark):
    envelope = spark.createDataFrame([(0, 1.0, 2.0, 3.0, 4.0, 5.0), (50, 1.0, 2.0, 3.0, 4.0, 5.0)],
                                     "progress int, min double, q25 double, median double, q75 double, max double")
    rows = spark.createDataFrame([("n", 0, 3.0), ("n", 0, 4.5), ("n", 50, 9.0), ("n", 51, 99.0), ("m", 51, 3.0)],
                                 "batch string, progress int, value double")
    assert curves.screen_against_envelope(rows, envelope).collect() == [("n", 3, 2, 1, 2.5, 6.0)]


def test_overlay_pads_short_curves(spark):
    rows = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("b", 0, 3.0), ("c", 0, 9.0)], "batch string, pos long, temp_bottom double")
    assert curves.overlay_wide(rows, ["a", "b"]).collect() == [(0, 1.0, 3.0), (1, 2.0, None)]
    cut = rows.withColumn("elapsed_s", F.col("pos") * 10.0)
    assert curves.aligned_curves(cut, ["b", "a"]).collect() == [(0, 3.0, 0.0, 1.0, 0.0), (1, None, None, 2.0, 10.0)]
