"""Small literal inputs for the edges the generated tables rarely hit.

All readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotscope.functions.columns import elapsed_seconds
from lotscope.operators import alignment, curves, deviation, features, models, profiling, stats
from lotscope.operators.curves import time_trend
from lotscope.operators.quantiles import exact_quantiles
from lotscope.schema import DOUBLE_COLUMNS, READINGS_SCHEMA

T0 = dt.datetime(2024, 1, 1)


def readings(spark, rows, partitions=3):
    """Readings from dicts; missing columns are NULL."""
    full = []
    for i, r in enumerate(rows):
        full.append(tuple(r.get(f.name, i if f.name == "seq" else None) for f in READINGS_SCHEMA.fields))
    return spark.createDataFrame(full, READINGS_SCHEMA).repartition(partitions)


def col_values(df, c, order):
    return [r[c] for r in df.orderBy(order).collect()]


def test_time_progress_rounds_half_to_even(spark):
    rows = [{"seq": i, "batch": "B", "ts": T0 + dt.timedelta(seconds=s)} for i, s in enumerate([0, 1, 3, 8])]
    out = alignment.time_progress(readings(spark, rows))
    assert col_values(out, "progress", "seq") == [0, 12, 38, 100]


def test_zero_duration_batch_has_no_progress(spark):
    df = readings(spark, [{"seq": 0, "batch": "B", "ts": T0, "temp_bottom": 1.0}])
    assert col_values(alignment.time_progress(df), "progress", "seq") == [None]
    assert curves.golden_curve(df).count() == 0


def test_file_and_time_positions_differ(spark):
    rows = [{"seq": i, "batch": "B", "ts": T0 + dt.timedelta(seconds=s)} for i, s in enumerate([20, 10, 10])]
    out = alignment.with_position(readings(spark, rows))
    assert col_values(out, "pos_file", "seq") == [0, 1, 2]
    assert col_values(out, "pos_time", "seq") == [2, 0, 1]


def test_interpolated_quartiles(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4]], "g string, v double")
    q = exact_quantiles(df, ["g"], "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}).first()
    assert (q["q25"], q["median"], q["q75"]) == (1.75, 2.5, 3.25)


def test_median_fill(spark):
    vals = [1.0, 2.0, None, 3.0, 4.0]
    df = readings(spark, [{"seq": i, "temp_bottom": v, "temp_top": v} for i, v in enumerate(vals)])
    out = profiling.impute_median(df)
    assert col_values(out, "temp_bottom", "seq") == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_smoothing_uses_existing_rows(spark):
    # Buckets 0, 1, 50 and 100 with means 1, 2, 6 and 10: two batches spanning 0..100 seconds.
    pts = [(0, 1.0), (1, 2.0), (50, 6.0), (100, 10.0)]
    rows = [{"seq": i, "batch": "B", "ts": T0 + dt.timedelta(seconds=s), "temp_bottom": v}
            for i, (s, v) in enumerate(pts)]
    out = curves.golden_curve(readings(spark, rows), window=3)
    assert col_values(out, "smoothed", "progress") == [1.0, 1.5, 3.0, 6.0]


def test_deviation_against_zero_reference(spark):
    ref = [{"seq": i, "batch": "REF", "step": "S", "temp_bottom": 0.0} for i in range(7)]
    vals = [0.0, 3.0, 10.0, 2.0, None, 5.0]
    other = [{"seq": 100 + i, "batch": "B", "step": "S", "temp_bottom": v} for i, v in enumerate(vals)]
    pairs = deviation.compare_to_reference(readings(spark, ref + other), "REF")
    assert pairs.count() == 6
    pts = deviation.deviation_points(pairs)
    assert col_values(pts, "pos", "pos") == [1, 2, 5]
    assert {r["threshold"] for r in pts.collect()} == {2.0}
    zones = deviation.deviation_zones(pairs)
    assert [(r["start_pos"], r["end_pos"]) for r in zones.orderBy("start_pos").collect()] == [(1, 2), (5, 5)]
    s = deviation.deviation_summary(pairs).first()
    assert (s["paired"], s["deviating"], s["max_diff"], s["mean_diff"], s["pct"]) == (6, 3, 10.0, 4.0, 50.0)


def test_resampling_extrapolates_missing_ends(spark):
    vals = [None, 2.0, None, 6.0, 7.0, None]
    rows = [{"seq": i, "batch": "B", "ts": T0 + dt.timedelta(seconds=i), "temp_bottom": v}
            for i, v in enumerate(vals)]
    out = alignment.resample_curves(readings(spark, rows), n_points=11)
    assert col_values(out, "value", "g") == pytest.approx([0, 1, 2, 3, 4, 5, 6, 6.5, 7, 7.5, 8])


@pytest.mark.parametrize("hours,kept", [(100, 100), (101, 51), (250, 84)])
def test_trend_thinning(spark, hours, kept):
    rows = [{"seq": i, "ts": T0 + dt.timedelta(hours=i), "temp_bottom": 1.0} for i in range(hours)]
    assert curves.time_trend(readings(spark, rows)).count() == kept


def test_weekly_buckets_start_on_thursday(spark):
    df = readings(spark, [{"seq": 0, "ts": T0, "temp_bottom": 1.0}])
    start = curves.hourly_buckets(df, seconds=7 * 86400).first()["bucket_start"]
    assert start == dt.datetime(2023, 12, 28)


def test_three_readings_of_an_outcome(spark):
    rows = [{"seq": i, "batch": "B", "impurity_a": v} for i, v in enumerate([None, 7.0, 9.0])]
    r = stats.batch_outcomes(readings(spark, rows)).first()
    assert (r["first_impurity_a"], r["valid_impurity_a"], r["mean_impurity_a"]) == (None, 7.0, 8.0)


def features_of(spark, vals):
    rows = [{"seq": i, "batch": "B", "temp_bottom": v} for i, v in enumerate(vals)]
    return features.series_features(readings(spark, rows), ["temp_bottom"]).first()


def test_series_features_example(spark):
    f = features_of(spark, [1.0, 2.0, 4.0, 8.0, 3.0])
    expect = {"mean": 3.6, "std": 2.416609, "q25": 2, "median": 3, "q75": 4, "skewness": 0.897896,
              "kurtosis": -0.494746, "slope": 1.0, "r_squared": 0.342466, "autocorr_1": 0.092120,
              "mean_change": 3.0, "max_change": 5.0, "direction_changes": 1 / 3}
    for k, v in expect.items():
        assert f[k] == pytest.approx(v, abs=1e-6), k


def test_short_series_features(spark):
    f = features_of(spark, [1.0, 2.0, 4.0])
    for k in ("skewness", "kurtosis", "mean_change", "max_change", "direction_changes"):
        assert f[k] == 0.0


def test_constant_series_features(spark):
    f = features_of(spark, [5.0] * 5)
    assert (f["std"], f["slope"], f["r_squared"]) == (0.0, 0.0, 0.0)
    assert f["skewness"] is None and f["kurtosis"] is None and f["autocorr_1"] is None


def test_inexact_constant_standardises_to_zero(spark):
    rows = [{"seq": i, "temp_bottom": 0.1, "temp_top": 0.1, "temp_reactor": 0.1} for i in range(1000)]
    out = stats.standardize(readings(spark, rows, partitions=3))
    assert {r["z_temp_bottom"] for r in out.collect()} == {0.0}


def test_ordered_split_sizes(spark):
    rows = [{"seq": i, "batch": "B", "temp_bottom": 1.0 + i, "level": 2.0, "temp_top": 3.0} for i in range(9)]
    split = features.ordered_split(readings(spark, rows))
    counts = {r["side"]: r["count"] for r in split.groupBy("side").count().collect()}
    assert counts == {"train": 6, "test": 3}


def test_minimum_norm_fit(spark):
    rows = [("B", float(x), 5.0, 2.0 * x + 26.0) for x in range(6)]
    train = spark.createDataFrame(rows, "batch string, x1 double, x2 double, y double")
    coefs = {r["term"]: r["coef"] for r in models.linear_fit(train, "y", ["x1", "x2"]).collect()}
    assert coefs["intercept"] == pytest.approx(1.0)
    assert coefs["x1"] == pytest.approx(2.0)
    assert coefs["x2"] == pytest.approx(5.0)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 3.0), (5.0, 5.0)], "actual double, predicted double")
    m = models.regression_metrics(df, 1).first()
    assert m["rmse"] == pytest.approx(math.sqrt(0.5))
    assert (m["mae"], m["mape"]) == (0.5, 31.25)
    assert m["r2"] == pytest.approx(0.8) and m["adj_r2"] == pytest.approx(0.7)


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in range(21)], "error double")
    h = models.residual_histogram(df, 20).orderBy("bin").collect()
    assert len(h) == 20 and sum(r["count"] for r in h) == 21 and h[-1]["count"] == 2


def test_profile_of_empty_column(spark):
    rows = [{"seq": i, "level": float(i)} for i in range(4)]
    p = {r["column"]: r for r in profiling.profile(readings(spark, rows)).collect()}
    assert set(p) == set(DOUBLE_COLUMNS)
    assert p["temp_top"]["n"] == 0 and p["temp_top"]["mean"] is None
    assert (p["level"]["q25"], p["level"]["median"], p["level"]["q75"]) == (0.75, 1.5, 2.25)


def test_quantiles_with_one_value_in_most_rows(spark):
    """Equal values are counted before the sort; null groups stay groups."""
    rows = [("a", 5.0)] * 90 + [("a", float(v)) for v in range(10)] + [(None, float(v)) for v in [1, 2, 3, 4]]
    df = spark.createDataFrame(rows, "g string, v double")
    q = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"p2": 0.02, "q25": 0.25, "median": 0.5, "q75": 0.75}, [F.max("v").alias("top")]).collect()}
    want = np.quantile([v for g, v in rows if g == "a"], [0.02, 0.25, 0.5, 0.75])
    assert [q["a"][c] for c in ("p2", "q25", "median", "q75")] == pytest.approx(list(want))
    assert q["a"]["n"] == 100 and q["a"]["top"] == 9.0
    assert (q[None]["q25"], q[None]["median"], q[None]["q75"]) == (1.75, 2.5, 3.25)


def test_times_without_zone_ignore_the_session_zone(spark):
    """02:30 does not exist in Paris on 2024-03-31; elapsed time and labels must not notice."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("select timestamp_ntz'2024-03-31 02:30:00' ts, timestamp_ntz'2024-03-30 12:00:00' t0")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        assert df.select(elapsed_seconds("ts", "t0")).first()[0] == 52_200.0
        trend = time_trend(df.selectExpr("ts", "20.0D temp_bottom"), min_rows=1).first()
        assert trend["label"] == "31/03/2024 02:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
