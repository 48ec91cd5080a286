"""Work per task stays bounded when tables grow."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lotscope.operators import features, models
from lotscope.operators.positions import running_counts
from lotscope.sources import readings


def test_partitions_grow_with_the_readings(spark, monkeypatch):
    monkeypatch.setattr(readings, "TASK_ROWS", 50)
    raw = spark.range(1000).select((F.col("id") % 900).alias("seq"), F.lit("b").alias("batch"))
    curated = readings.curate(raw)
    assert curated.rdd.getNumPartitions() == 20
    assert curated.count() == 900


def test_trees_on_cells_equal_trees_on_rows(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("seq"), (F.col("id") % 10).cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("z"))
    rows = rows.withColumn("y", F.col("x") * F.col("z") + F.sin("seq")).cache()
    found = [f(rows, rows, "y", ["x", "z"], ["seq"], trees=10).predictions.toPandas().sort_values("seq")["predicted"]
             for f in (models.boosted_trees, models.boosted_trees_on_cells)]
    rows.unpersist()
    assert np.allclose(*found, rtol=1e-6)


def test_running_counts_are_not_dealt_out_again(spark):
    values = spark.range(500).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"), (F.col("id") % 4 + 1).alias("same"))
    counted = running_counts(values, ["g"], "v", "same", "below", "n")
    assert "sum(same" not in counted.select("below")._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    got = {(r["g"], r["v"]): (r["below"], r["n"]) for r in counted.collect()}
    sizes = {(i % 3, i): i % 4 + 1 for i in range(500)}
    for g in range(3):
        total, group = 0, [(v, n) for (k, v), n in sorted(sizes.items()) if k == g]
        for v, n in group:
            assert got[g, v] == (total, sum(n for _, n in group))
            total += n


def test_series_hold_only_what_features_read(spark):
    rows = spark.createDataFrame([(0, "b", 1.0), (1, "b", None), (2, "b", 3.0)], "seq long, batch string, level double")
    got = features.series(rows, ["level"])
    assert sorted(got.columns) == ["batch", "channel", "i", "n", "v"]
    assert sorted((r["i"], r["n"], r["v"]) for r in got.collect()) == [(0, 2, 1.0), (1, 2, 3.0)]


def test_series_find_neighbours_across_chunks_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(features, "SEQ_CHUNK_BITS", 3)
    rows = spark.range(100).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 5 < 4, "x").otherwise("y").alias("batch"),
        F.when((F.col("id") % 3 > 0) & ~F.col("id").between(20, 50), F.col("id") * 1.0).alias("level"),
        F.when(F.col("id") % 7 == 1, F.col("id") * 2.0).alias("temp_top"))
    found = features.series(rows, ["level", "temp_top"], neighbours=True)
    want = []
    for batch in "xy":
        for channel in ("level", "temp_top"):
            v = [r[channel] for r in rows.collect() if r["batch"] == batch and r[channel] is not None]
            want += [(batch, channel, i, len(v), x, v[i - 1] if i else None, v[i + 1] if i + 1 < len(v) else None) for i, x in enumerate(v)]
    assert sorted(map(tuple, found.select("batch", "channel", "i", "n", "v", "prev", "next").collect())) == want
    # Rows are taken apart by channel only after the last shuffle.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")


def test_training_table_reads_its_readings_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        read.add(1)
        return value

    rows = spark.range(40).select(F.col("id").alias("seq"), F.lit("b").alias("batch"), (F.col("id") * 1.0).alias("temp_bottom"),
                                  counted.asNondeterministic()(F.col("id") * 2.0).alias("level"))
    assert features.training_table(rows, "temp_bottom", ["level"]).first()["target"] == 19.5
    assert read.value == 40
