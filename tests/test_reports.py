"""Reports return what they wrote, and write the tables and exports they promise."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from lotscope.plans import jobs
from lotscope.plans.reports import REPORTS
from lotscope.sources.readings import load_readings
from tests.compare import close

#: What each report writes beside the rows it returns.
WRITTEN = {
    "clean_readings": {"readings"},
    "ingest_exports": {"readings", "quarantined_lines"},
    "segment_catalog": {"segment_catalog", "rejected_adds"},
    "cut_segments": {"cut_rows"},
    "segment_overlay": {"segment_overlay", "segment_overlay_csv"},
    "golden_curve_report": {"golden_curve", "golden_curve_csv"},
    "time_trend_export": {"time_trend", "time_trend_csv"},
    "sigma_report": {"sigma_limits", "sigma_limits_csv", "sigma_outliers_csv"},
    "deviation_report": {"deviation_summary", "deviation_zones"},
    "functional_pca": {"scores", "loadings", "figures"},
    "fpca_anomaly_report": {"flags", "figures"},
    "unify_names": {"spellings", "readings"},
    "trend_rollup": {"trend"},
    "batch_clustering_report": {"assignments", "figures"},
    "impurity_clustering_report": {"assignments", "figures"},
    "linear_prediction_report": {"metrics", "coefficients", "test_predictions"},
    "boosted_model": {"test_predictions", "figures"},
    "boosted_batch_report": {"metrics", "test_predictions", "feature_importances"},
    "boosted_tuning_report": {"settings"},
    "impurity_prediction_report": {"predictions", "figures"},
    "curve_forecast_report": {"forecast", "figures"},
}


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is not None, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in r])


@pytest.fixture(scope="module")
def written(spark, sf_small):
    """Each report's returned rows and folder, made when first asked for."""
    made = {}

    def report(name):
        if name not in made:
            out = tempfile.mkdtemp(prefix=f"report-{name}-")
            made[name] = REPORTS[name](spark, sf_small, out), out
        return made[name]

    return report


@pytest.mark.parametrize("name", sorted(WRITTEN))
def test_report_writes_and_returns_the_jobs_rows(spark, sf_small, written, name):
    rows, out = written(name)
    assert set(os.listdir(out)) == WRITTEN[name]
    expected = getattr(jobs, name)(spark, sf_small)
    assert rows.columns == expected.columns
    got, want = ordered(rows.collect()), ordered(expected.collect())
    assert len(got) == len(want) > 0
    assert all(close(a, b, 1e-6, 1e-6) for g, w in zip(got, want) for a, b in zip(g, w))


def test_exports_and_side_tables_hold_the_reported_rows(spark, sf_small, written):
    def csv(name, table):
        return spark.read.option("header", True).csv(os.path.join(written(name)[1], table))

    def table(name, table):
        return spark.read.parquet(os.path.join(written(name)[1], table))

    for name, export in [("golden_curve_report", "golden_curve_csv"), ("time_trend_export", "time_trend_csv"),
                         ("segment_overlay", "segment_overlay_csv"), ("sigma_report", "sigma_limits_csv")]:
        assert csv(name, export).count() == written(name)[0].count()
    assert [int(r["progress"]) for r in csv("golden_curve_report", "golden_curve_csv").collect()] == list(range(101))
    outliers = written("sigma_report")[0].groupBy().sum("anomalies").first()[0]
    assert csv("sigma_report", "sigma_outliers_csv").count() == outliers
    assert set(table("ingest_exports", "quarantined_lines").columns) >= {"file_name", "line_no"}
    assert table("functional_pca", "loadings").count() == 300
    shares = {r["figure"]: float(r["value"]) for r in csv("fpca_anomaly_report", "figures").collect()}
    assert shares["flagged_batches"] == written("fpca_anomaly_report")[0].where("is_anomaly").count()
    assert 1 >= shares["explained_variance_ratio_pc1"] >= shares["explained_variance_ratio_pc2"] >= 0
    assert csv("batch_clustering_report", "figures").count() == 2
    tested = written("linear_prediction_report")[0].groupBy().sum("n_test").first()[0]
    assert table("linear_prediction_report", "test_predictions").count() == tested
    assert {r["figure"] for r in csv("boosted_model", "figures").collect()} == {"rmse", "mae", "mape", "r2", "adj_r2"}


def test_unified_names_are_written(spark, sf_small, written):
    spellings, out = written("unify_names")
    known = {(r["kind"], r["spelling"]): r["name"] for r in spellings.collect()}
    stored = {r["seq"]: (known.get(("batch", r["batch"])), known.get(("step", r["step"]))) for r in load_readings(spark, sf_small, ["batch", "step"]).collect()}
    unified = spark.read.parquet(os.path.join(out, "readings"))
    assert {r["seq"]: (r["batch"], r["step"]) for r in unified.select("seq", "batch", "step").collect()} == stored


def test_a_catalog_gets_a_later_version(spark, sf_small):
    out = tempfile.mkdtemp(prefix="catalog-")
    first = REPORTS["segment_catalog"](spark, sf_small, out)
    again = REPORTS["segment_catalog"](spark, sf_small, out)
    assert ordered(first.collect()) == ordered(again.collect())
    assert sorted(os.listdir(os.path.join(out, "segment_catalog"))) == ["version=1", "version=2"]


def test_reports_never_overwrite(spark, sf_small, written):
    with pytest.raises(AnalysisException):
        REPORTS["time_trend_export"](spark, sf_small, written("time_trend_export")[1])
