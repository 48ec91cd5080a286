"""Tables worked out from models and components, against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from lotscope.operators import stats
from lotscope.plans import jobs
from lotscope.schema import OUTCOMES
from lotscope.sources.readings import load_readings

SCORES = ["pc1", "pc2", "pc3"]


@pytest.fixture(scope="module")
def scored(spark, sf_mid):
    """Component scores with the outcomes found in pandas."""
    readings = load_readings(spark, sf_mid, ["batch", *OUTCOMES]).toPandas().sort_values("seq")
    outcomes = readings.groupby("batch")[list(OUTCOMES)].first()  # the first value that isn't missing
    return jobs.functional_pca(spark, sf_mid).toPandas().set_index("batch").join(outcomes)


def test_scores_meet_their_outcomes(spark, sf_mid, scored):
    got = jobs.attach_outcomes(spark, sf_mid).toPandas().set_index("batch").loc[scored.index]
    assert np.allclose(got[list(scored.columns)].astype(float), scored.astype(float), equal_nan=True)


def test_correlations_of_scores_and_outcomes(spark, sf_mid, scored):
    got = jobs.score_outcome_correlation(spark, sf_mid).collect()
    assert len(got) == 36
    for r in got:
        pair = scored[[r["x"], r["y"]]].astype(float).to_numpy()
        pair = pair[~np.isnan(pair).any(axis=1)]
        assert r["n"] == len(pair)
        assert np.isclose(r["r"], np.corrcoef(pair.T)[0, 1])


def test_mean_of_normal_curves(spark, sf_mid):
    curves = jobs.resample_curves(spark, sf_mid).toPandas().pivot(index="batch", columns="g", values="value")
    z = (curves - curves.mean()) / curves.std(ddof=0)
    flags = jobs.fpca_anomaly_report(spark, sf_mid).toPandas().set_index("batch")["is_anomaly"]
    normal = z[~flags.loc[z.index]]
    got = jobs.normal_mean_curve(spark, sf_mid).toPandas().sort_values("g")
    assert got["n_normal"].tolist() == [len(normal)] * 100
    assert np.allclose(got["normal_mean"], normal.mean())


def test_errors_and_importances_of_linear_models(spark, sf_mid):
    split = load_readings(spark, sf_mid, ["batch", "temp_bottom", *jobs.LINEAR_FEATURES]).toPandas().dropna().sort_values("seq")
    errors = jobs.prediction_errors(spark, sf_mid).toPandas().set_index("seq")
    shares = {(r["batch"], r["feature"]): (r["importance"], r["rank"]) for r in jobs.coefficient_importance(spark, sf_mid).collect()}
    seen = 0
    for batch, rows in split.groupby("batch"):
        n = len(rows) * 70 // 100
        if not 0 < n < len(rows):
            continue
        x, y = np.column_stack([np.ones(len(rows)), rows[list(jobs.LINEAR_FEATURES)]]), rows["temp_bottom"].to_numpy()
        coef, _, rank, _ = np.linalg.lstsq(x[:n], y[:n], rcond=None)
        if rank < 3:
            continue
        found = errors.loc[rows["seq"][n:]]
        assert np.allclose(found["predicted"], x[n:] @ coef, rtol=1e-5, atol=1e-5)
        assert np.allclose(found["error"], found["actual"] - found["predicted"]) and np.allclose(found["actual"], y[n:])
        share = np.abs(coef[1:]) / np.abs(coef[1:]).sum()
        assert np.allclose([shares[batch, f][0] for f in jobs.LINEAR_FEATURES], share, atol=1e-5)
        assert {shares[batch, f][1] for f in jobs.LINEAR_FEATURES} == {1, 2}
        seen += 1
    assert seen > 10


def test_copies_are_sought_after_the_shuffle(spark, sf_small):
    """Aggregating scanned rows first would keep nearly all of them in memory."""
    plan = load_readings(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_first_outcomes_need_no_sort(spark):
    rows = spark.createDataFrame([(2, "A", 5.0), (1, "A", None), (3, "B", 7.0), (4, "B", 1.0)], "seq long, batch string, impurity_a double")
    outcomes = stats.batch_outcomes(rows, ["impurity_a"])
    assert {tuple(r) for r in outcomes.collect()} == {("A", 5.0, None, 5.0), ("B", 4.0, 7.0, 7.0)}
    assert {(r["batch"], r["first_value"]) for r in stats.outcome_grade(rows).collect()} == {("A", None), ("B", 7.0)}
    assert "SortAggregate" not in outcomes._jdf.queryExecution().executedPlan().toString()
