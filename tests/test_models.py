"""Models and decompositions checked against NumPy and invariants on sf0.01."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotscope.operators import cluster, decompose, features, models
from lotscope.plans import jobs
from lotscope.sources.readings import load_readings


@pytest.fixture(scope="module")
def mid_readings(spark, sf_mid):
    return load_readings(spark, sf_mid)


def test_functional_pca_matches_svd(spark, mid_readings):
    f = decompose.functional_pca(mid_readings, "temp_bottom", 3, 100)
    z = f.curves.toPandas().pivot(index="batch", columns="g", values="z").sort_index()
    u, s, vt = np.linalg.svd(z.to_numpy(), full_matrices=False)
    comps = vt[:3]
    comps = comps * np.where(comps[np.arange(3), np.abs(comps).argmax(axis=1)] < 0, -1, 1)[:, None]
    expect = z.to_numpy() @ comps.T
    got = f.scores.toPandas().set_index("batch").sort_index()[["pc1", "pc2", "pc3"]].to_numpy()
    assert np.allclose(got, expect, atol=1e-8)
    ratio = (s ** 2 / (s ** 2).sum())[:3]
    ev = [r["explained_variance_ratio"] for r in f.explained.orderBy("component").collect()]
    assert np.allclose(ev, ratio, atol=1e-10)
    errors = decompose.reconstruction_errors(f).toPandas().set_index("batch").sort_index()
    recon = expect @ comps
    mse = ((z.to_numpy() - recon) ** 2).mean(axis=1)
    assert np.allclose(errors["error"].to_numpy(), mse, atol=1e-8)
    thr = mse.mean() + 2 * mse.std()
    assert (errors["is_anomaly"].to_numpy() == (mse > thr)).all()


def test_standardised_grid_columns(spark, mid_readings):
    f = decompose.functional_pca(mid_readings, "temp_bottom", 3, 100)
    st = f.curves.groupBy("g").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).collect()
    assert len(st) == 100
    assert all(abs(r["m"]) < 1e-9 and (abs(r["s"] - 1) < 1e-9 or r["s"] == 0) for r in st)


def test_kmeans_assignments_are_consistent(spark, mid_readings):
    res = cluster.cluster_batches(mid_readings)
    a = res.assignments.toPandas().set_index("batch")
    from lotscope.operators.stats import batch_signature
    s = batch_signature(mid_readings).dropna().toPandas().set_index("batch").loc[a.index]
    x = s.to_numpy()
    labels = a["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2]
    centres = np.array([x[labels == k].mean(axis=0) for k in range(3)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(axis=1) + 1e-6 * (1 + d.min(axis=1))).all()
    assert len(res.explained_pct) == 2 and sum(res.explained_pct) <= 100.0 + 1e-9


def test_linear_fit_matches_lstsq(spark, mid_readings):
    split = features.ordered_split(mid_readings, "temp_bottom", ("level", "temp_top"), 70)
    train = split.filter(F.col("side") == "train")
    coefs = models.linear_fit(train, "temp_bottom", ["level", "temp_top"]).toPandas()
    pdf = train.toPandas()
    for b, g in list(pdf.groupby("batch"))[:10]:
        x = np.column_stack([np.ones(len(g)), g["level"], g["temp_top"]])
        sol = np.linalg.lstsq(x, g["temp_bottom"].to_numpy(), rcond=None)[0]
        got = coefs[coefs.batch == b].set_index("term")["coef"]
        assert np.allclose([got["intercept"], got["level"], got["temp_top"]], sol, rtol=1e-6, atol=1e-6)


def test_shuffled_split_is_exact_and_stable(spark, sf_mid):
    a = jobs.shuffled_split(spark, sf_mid).toPandas().set_index("batch").sort_index()
    b = jobs.shuffled_split(spark, sf_mid).toPandas().set_index("batch").sort_index()
    n = len(a)
    assert (a["side"] == "train").sum() == n * 70 // 100
    assert (a["side"] == b["side"]).all()


def test_boosted_batch_model(spark, sf_mid):
    imp = jobs.feature_importance(spark, sf_mid).toPandas()
    assert len(imp) == 48 and (imp["importance"] >= 0).all()
    assert abs(imp["importance"].sum() - 1) < 1e-9 or imp["importance"].sum() == 0
    top = jobs.top_features(spark, sf_mid).toPandas()
    assert list(top["rank"]) == list(range(1, 16))
    assert (np.diff(top["importance"].to_numpy()) <= 0).all()
    rep = jobs.boosted_batch_report(spark, sf_mid).first()
    assert rep["rmse"] >= rep["mae"] >= 0 and rep["r2"] <= 1


def test_boosted_rows_beat_the_mean(spark, sf_mid):
    pred = jobs.boosted_model(spark, sf_mid).toPandas()
    assert np.isfinite(pred["predicted"]).all()
    split = jobs.ordered_split(spark, sf_mid)
    r = load_readings(spark, sf_mid).join(split.filter(F.col("side") == "train"), "seq")
    mean = r.agg(F.avg("temp_bottom")).first()[0]
    rmse = np.sqrt(((pred["actual"] - pred["predicted"]) ** 2).mean())
    base = np.sqrt(((pred["actual"] - mean) ** 2).mean())
    assert rmse <= base


def test_linear_fit_does_not_depend_on_units():
    """Features of very different scale keep their coefficients; a repeated feature gets the smallest norm."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 3)) * [1, 1e-5, 1e-7] + [20, 0, 0]
    for data in (x, np.column_stack([x[:, 0], x[:, 0], np.ones(40)])):
        y = data @ [2.0, 3e5, 1e7] if data is x else 4 * data[:, 0] + 1
        mean, centred = data.mean(0), data - data.mean(0)
        constant = data.min(0) == data.max(0)
        icpt, b = models._solve_min_norm(40, mean, y.mean(), centred.T @ centred, centred.T @ (y - y.mean()), constant)
        scale = np.array([1, 1, 1e-5, 1e-7]) if data is x else np.ones(4)
        want = np.linalg.lstsq(np.column_stack([np.ones(40), data]) / scale, y, rcond=None)[0] / scale
        assert np.allclose([icpt, *b], want, rtol=1e-6)


def test_equation_text(spark):
    rows = [("b", "intercept", 12.34567), ("b", "level", -0.00123), ("b", "temp_top", 1.5)]
    row = models.with_equation(spark.createDataFrame(rows, "batch string, term string, coef double"), "temp_bottom", ["level", "temp_top"]).first()
    assert row["equation"] == "temp_bottom = 12.3457 + -0.0012 × level + 1.5000 × temp_top" and row["coef_temp_top"] == 1.5
