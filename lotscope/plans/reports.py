"""Reports: jobs that write their tables and exports and return what they wrote.

Each function takes a session, the data folder and the folder to write to.
That folder must not hold the report's tables yet, apart from the segment
catalog's earlier versions: nothing is overwritten.
Without one, the report is written to a new folder under the session's
checkpoint folder.  The returned rows are read back from the written result.
Figures that a report states beside its rows, such as explained variance, are
written as a CSV table ``figures`` and logged.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope.operators import cluster, decompose, deviation, models, names, segments
from lotscope.plans import jobs
from lotscope.schema import BATCH, OUTCOMES, READING_COLUMNS, STEP, TS
from lotscope.session import materialize, scratch_path
from lotscope.sources.csv import write_csv
from lotscope.sources.exports import parse_exports
from lotscope.sources.readings import load_readings, read_table, write_curated
from lotscope.streaming.store import next_version

log = logging.getLogger(__name__)


def _table(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a table of the report and read it back."""
    path = os.path.join(out, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _figures(df: DataFrame, out: str) -> None:
    """Write and log the few figures in columns ``figure`` and ``value``."""
    write_csv(df.coalesce(1), os.path.join(out, "figures"))
    for row in df.collect():
        log.info("%s: %s", row["figure"], row["value"])


def _explained(components: DataFrame) -> DataFrame:
    name = F.concat(F.lit("explained_variance_ratio_pc"), F.col("component"))
    return components.select(name.alias("figure"), F.col("explained_variance_ratio").alias("value"))


def _metrics(errors: DataFrame, features: int) -> DataFrame:
    """Test metrics of a model, one row each."""
    metrics = ["rmse", "mae", "mape", "r2", "adj_r2"]
    pairs = F.array(*[F.struct(F.lit(m).alias("figure"), F.col(m).alias("value")) for m in metrics])
    return models.regression_metrics(errors, features).select(F.inline(pairs))


def clean_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The curated readings table, clustered by batch and file order."""
    path = os.path.join(out or scratch_path(spark, "clean-readings"), "readings")
    write_curated(jobs.clean_readings(spark, root).select(*READING_COLUMNS), path)
    return spark.read.parquet(path)


def ingest_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings parsed from export lines; rejected lines go to ``quarantined_lines``."""
    out = out or scratch_path(spark, "ingest-exports")
    parsed = parse_exports(read_table(spark, root, "export_lines"), read_table(spark, root, "channel_dictionary"))
    _table(parsed.rejected, out, "quarantined_lines")
    return _table(parsed.readings, out, "readings")


def segment_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Live segments after all events; adds that can't be applied go to ``rejected_adds``.

    The whole log decides the catalog, so a replayed event changes nothing.
    A folder that holds a catalog already gets a later version of both tables,
    in ``version=`` folders; readers take the latest.
    """
    out = out or scratch_path(spark, "segment-catalog")
    events = read_table(spark, root, "segment_log")
    version = f"version={next_version(spark, os.path.join(out, 'segment_catalog'))}"
    _table(segments.rejected_adds(events), out, os.path.join("rejected_adds", version))
    return _table(segments.segment_catalog(events), out, os.path.join("segment_catalog", version))


def unify_names(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every spelling of a name with its unified form; the readings with unified names go to ``readings``."""
    out = out or scratch_path(spark, "unified-names")
    found = _table(jobs.unify_names(spark, root), out, "spellings")
    _table(names.unify_names(load_readings(spark, root), found), out, "readings")
    return found


def trend_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The trend table of all channels, steps and intervals."""
    return _table(jobs.trend_rollup(spark, root), out or scratch_path(spark, "trend-rollup"), "trend")


def cut_segments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The readings of every live segment."""
    return _table(jobs.cut_segments(spark, root), out or scratch_path(spark, "cut-segments"), "cut_rows")


def segment_overlay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Curves of the live segments laid over each other, also exported as CSV."""
    out = out or scratch_path(spark, "segment-overlay")
    rows = _table(jobs.segment_overlay(spark, root), out, "segment_overlay")
    write_csv(rows, os.path.join(out, "segment_overlay_csv"))
    return rows


def golden_curve_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Golden curve with its envelope, at most 101 rows, also exported as one CSV file."""
    out = out or scratch_path(spark, "golden-curve")
    rows = _table(jobs.golden_curve_report(spark, root), out, "golden_curve")
    write_csv(rows.coalesce(1).sortWithinPartitions("progress"), os.path.join(out, "golden_curve_csv"))
    return rows


def time_trend_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly trend thinned to at most 100 points, also exported as one CSV file."""
    out = out or scratch_path(spark, "time-trend")
    rows = _table(jobs.time_trend_export(spark, root), out, "time_trend")
    write_csv(rows.coalesce(1).sortWithinPartitions("bucket_start"), os.path.join(out, "time_trend_csv"))
    return rows


def sigma_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Three-sigma limits per step; limits and outlying readings are exported as CSV."""
    out = out or scratch_path(spark, "sigma-report")
    readings = load_readings(spark, root, [BATCH, STEP, TS, jobs.TARGET])
    rows = _table(deviation.sigma_report(readings), out, "sigma_limits")
    write_csv(rows, os.path.join(out, "sigma_limits_csv"))
    write_csv(deviation.sigma_anomalies(readings), os.path.join(out, "sigma_outliers_csv"))
    return rows


def deviation_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deviation of each batch from the reference batch, with its zones in ``deviation_zones``."""
    out = out or scratch_path(spark, "deviation-report")
    pairs = materialize(jobs.compare_to_reference(spark, root), "pairs")
    _table(deviation.deviation_zones(pairs), out, "deviation_zones")
    return _table(deviation.deviation_summary(pairs), out, "deviation_summary")


def functional_pca(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Component scores per batch; loadings and explained variance are written beside them."""
    out = out or scratch_path(spark, "functional-pca")
    found = decompose.functional_pca(load_readings(spark, root, [BATCH, TS, jobs.TARGET]), jobs.TARGET)
    if found is None:
        return spark.createDataFrame([], "batch string, pc1 double, pc2 double, pc3 double")
    _table(found.loadings, out, "loadings")
    _figures(_explained(found.explained), out)
    return _table(found.scores.select(BATCH, "pc1", "pc2", "pc3"), out, "scores")


def fpca_anomaly_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batches whose curve the first components reconstruct badly, with their number."""
    out = out or scratch_path(spark, "fpca-anomalies")
    found = decompose.functional_pca(load_readings(spark, root, [BATCH, TS, jobs.TARGET]), jobs.TARGET)
    if found is None:
        return spark.createDataFrame([], "batch string, error double, is_anomaly boolean, threshold double")
    flags = _table(decompose.reconstruction_errors(found), out, "flags")
    flagged = flags.select(F.lit("flagged_batches").alias("figure"), F.count_if("is_anomaly").cast("double").alias("value"))
    _figures(_explained(found.explained).unionByName(flagged), out)
    return flags


def batch_clustering_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batches in three clusters by their temperatures, with the percentage of
    variance that the two plotted components explain."""
    return _clusters(spark, root, out or scratch_path(spark, "batch-clusters"), jobs.TEMPERATURES)


def impurity_clustering_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Batches in three clusters by their impurities, with the percentage of
    variance that the two plotted components explain."""
    return _clusters(spark, root, out or scratch_path(spark, "impurity-clusters"), OUTCOMES)


def _clusters(spark: SparkSession, root: str, out: str, columns: Sequence[str]) -> DataFrame:
    found = cluster.cluster_batches(load_readings(spark, root, [BATCH, *columns]), columns)
    shares = [(f"explained_pct_pc{i}", share) for i, share in enumerate(found.explained_pct, 1)]
    _figures(spark.createDataFrame(shares, "figure string, value double"), out)
    return _table(found.assignments, out, "assignments")


def linear_prediction_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test metrics of each batch's linear model, with its coefficients and predictions."""
    out = out or scratch_path(spark, "linear-prediction")
    split, coefficients, errors = jobs._linear(spark, root)
    _table(coefficients, out, "coefficients")
    return _table(jobs._linear_metrics(split, _table(errors, out, "test_predictions")), out, "metrics")


def boosted_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test predictions of the boosted trees over readings, with their metrics."""
    out = out or scratch_path(spark, "boosted-model")
    predictions = _table(jobs.boosted_model(spark, root), out, "test_predictions")
    _figures(_metrics(predictions, len(jobs.LINEAR_FEATURES)), out)
    return predictions


def boosted_batch_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test metrics of the boosted trees over batches, with predictions and feature importances."""
    out = out or scratch_path(spark, "boosted-batches")
    boosted, n_train, n_features = jobs._boosted_batch(spark, root)
    _table(models.feature_importances(boosted), out, "feature_importances")
    predictions = _table(boosted.predictions, out, "test_predictions")
    return _table(jobs._boosted_metrics(predictions, n_train, n_features), out, "metrics")


def boosted_tuning_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cross-validated error of each setting of the boosted batch model."""
    return _table(jobs.boosted_tuning_report(spark, root), out or scratch_path(spark, "boosted-tuning"), "settings")


def impurity_prediction_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Estimated impurity of every batch, with the error over batches that have a lab result."""
    out = out or scratch_path(spark, "impurity-predictions")
    rows = _table(jobs.impurity_prediction_report(spark, root), out, "predictions")
    _figures(rows.filter(F.col("actual").isNotNull()).select(F.lit("rmse").alias("figure"), _rmse().alias("value")), out)
    return rows


def curve_forecast_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast second halves of the steps' curves, with the error per step."""
    out = out or scratch_path(spark, "curve-forecast")
    rows = _table(jobs.curve_forecast_report(spark, root), out, "forecast")
    _figures(rows.groupBy(F.concat(F.lit("rmse "), F.col(STEP)).alias("figure")).agg(_rmse().alias("value")), out)
    return rows


def _rmse() -> Column:
    error = F.col("actual") - F.col("predicted")
    return F.sqrt(F.avg(error * error))


REPORTS = {f.__name__: f for f in (
    clean_readings, ingest_exports, segment_catalog, cut_segments, segment_overlay, golden_curve_report,
    time_trend_export, sigma_report, deviation_report, functional_pca, fpca_anomaly_report,
    unify_names, trend_rollup, batch_clustering_report, impurity_clustering_report, linear_prediction_report, boosted_model, boosted_batch_report,
    boosted_tuning_report, impurity_prediction_report, curve_forecast_report)}
