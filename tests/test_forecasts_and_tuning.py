"""Curve forecasts, cross-validated trees and impurity estimates against NumPy."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotscope.operators import forecast
from lotscope.operators.features import process_summary
from lotscope.plans import jobs


def rmse(error) -> float:
    return float(np.sqrt(np.mean(np.square(error))))


def test_tuning_compares_all_settings_the_same_way_each_time(spark, sf_small):
    first, again = (jobs.boosted_tuning_report(spark, sf_small).orderBy("trees", "depth", "rate").collect() for _ in range(2))
    assert first == again and len(first) == 54
    targets = jobs.training_table(spark, sf_small).select("target").toPandas()["target"]
    assert {r["n"] for r in first} == {len(targets)}
    best = [r for r in first if r["best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(r["rmse"] for r in first) < targets.std(ddof=0)


def test_impurity_is_estimated_for_every_batch_without_its_own_result(spark, sf_mid, tmp_path):
    got = jobs.impurity_prediction_report(spark, sf_mid).toPandas().set_index("batch")
    readings = spark.read.parquet(f"{sf_mid}/readings.parquet")
    assert len(got) == readings.select("batch").dropna().distinct().count() and np.isfinite(got["predicted"]).all()
    known = got.dropna()
    assert rmse(known["actual"] - known["predicted"]) < known["actual"].std(ddof=0)
    changed = known.index[0]
    own = F.col("batch") == changed
    readings.withColumn("impurity_a", F.when(own & F.col("impurity_a").isNotNull(), 9.0).otherwise(F.col("impurity_a"))).write.parquet(f"{tmp_path}/readings.parquet")
    other = jobs.impurity_prediction_report(spark, str(tmp_path)).toPandas().set_index("batch")
    assert other.loc[changed, "actual"] == 9.0 and other.loc[changed, "predicted"] == got.loc[changed, "predicted"]
    assert (other["predicted"] != got["predicted"]).any()


def test_process_summary_of_steps_and_of_a_batch_without_values(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("a", "s", at, 1.0), ("a", "s", at + dt.timedelta(seconds=10), 3.0), ("a", "t", at + dt.timedelta(seconds=12), 8.0), ("b", None, None, None), (None, "s", at, 1.0)]
    got = {r["batch"]: tuple(r)[1:] for r in process_summary(spark.createDataFrame(rows, "batch string, step string, ts timestamp_ntz, v double"), ["v"]).collect()}
    assert got == {"a": (10.0, 12.0, 4.0, 1.0, 8.0, 2.0, 8.0), "b": (None,) * 7}


def test_forecast_equals_ridge_regression_and_beats_the_mean_curve(spark, sf_small):
    got = jobs.curve_forecast_report(spark, sf_small).toPandas()
    readings = jobs.clean_readings(spark, sf_small).dropna(subset=["batch", "step"])
    curves = jobs.alignment.resample_curves(readings, by=["batch", "step"])
    teaches = forecast.earlier_batches(readings, curves).toPandas().set_index("batch")["teaches"]
    assert teaches.sum() == len(teaches) * 70 // 100
    starts = readings.groupBy("batch").agg(F.min("ts").alias("t")).toPandas().set_index("batch")["t"]
    assert starts[teaches.index[teaches]].max() <= starts[teaches.index[~teaches]].min()
    errors, plain = [], []
    for step, wide in curves.toPandas().pivot(index=["step", "batch"], columns="g", values="value").groupby("step"):
        wide = wide.droplevel("step")
        learn, rest = (wide[teaches[wide.index] == side].to_numpy() for side in (True, False))
        if not len(learn) or not len(rest):
            continue
        x, y = learn[:, :50] - learn[:, :50].mean(axis=0), learn[:, 50:] - learn[:, 50:].mean(axis=0)
        ridge = 10 * max((x ** 2).sum() / len(x) / 50, 1e-9)
        want = learn[:, 50:].mean(axis=0) + (rest[:, :50] - learn[:, :50].mean(axis=0)) @ np.linalg.solve(x.T @ x + ridge * np.eye(50), x.T @ y)
        own = got[got["step"] == step].pivot(index="batch", columns="g", values="predicted")
        assert np.allclose(own.loc[wide.index[~teaches[wide.index]]], want, atol=1e-5)
        errors.append((want - rest[:, 50:]).ravel())
        plain.append((learn[:, 50:].mean(axis=0) - rest[:, 50:]).ravel())
    assert len(got) == sum(map(len, errors))
    assert rmse(np.concatenate(errors)) < rmse(np.concatenate(plain))


def test_without_enough_batches_there_are_no_rows(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/readings.parquet").limit(0).write.parquet(f"{tmp_path}/readings.parquet")
    for job in (jobs.boosted_tuning_report, jobs.impurity_prediction_report, jobs.curve_forecast_report):
        assert job(spark, str(tmp_path)).count() == 0
