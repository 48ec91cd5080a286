"""Named analyses over the tables of one data folder.

Each job takes a session and the folder holding the tables
(``readings.parquet``, ``segment_log.parquet``, ...) and returns a DataFrame.
Jobs whose results are also written (tables, CSV exports, figures) have a
companion of the same name in :mod:`lotscope.plans.reports`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope.operators import alignment, boosting, cluster, curves, decompose, depth, deviation, drift, features, forecast
from lotscope.operators import models, names, profiling, segments, stats, warping
from lotscope.functions.columns import elapsed_seconds
from lotscope.operators.positions import rank_by_key
from lotscope.schema import (BATCH, CHANNELS, DOUBLE_COLUMNS, OUTCOMES, READING_COLUMNS, REFERENCE_BATCH, SEQ,
                             STEP, TEMPERATURES, TS)
from lotscope.sources.exports import parse_exports
from lotscope.session import materialize
from lotscope.sources.readings import load_readings, read_table

TARGET = "temp_bottom"
LINEAR_FEATURES = ("level", "temp_top")
BATCH_FEATURE_CHANNELS = ("level", "temp_top", "temp_reactor")


def _readings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Curated readings limited to the columns a job reads (all by default)."""
    return load_readings(spark, root, list(columns) or None)


# --- curated table, profiling -------------------------------------------------

def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """The curated readings: one row per seq, NaN as NULL, all else as stored."""
    return _readings(spark, root)


def unify_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of batch and step names with its unified name."""
    found = names.spellings(_readings(spark, root, BATCH, STEP))
    return found.where("name is not null").select("kind", "spelling", "name", "readings")


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    n_columns = len(read_table(spark, root, "readings").columns)
    return profiling.dataset_summary(_readings(spark, root, SEQ, BATCH, STEP), n_columns)


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_keys(_readings(spark, root, SEQ, BATCH, STEP))


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.missing_counts(_readings(spark, root))


def rows_with_missing(spark: SparkSession, root: str) -> DataFrame:
    return profiling.rows_with_missing(_readings(spark, root))


def profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile(_readings(spark, root, *DOUBLE_COLUMNS))


def profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_approx(_readings(spark, root, *DOUBLE_COLUMNS))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return profiling.impute_median(_readings(spark, root, "temp_bottom", "temp_top"))


def select_channels(spark: SparkSession, root: str) -> DataFrame:
    return profiling.select_channels(_readings(spark, root, BATCH, STEP, TS, *TEMPERATURES), match="temp")


def preview(spark: SparkSession, root: str) -> DataFrame:
    # Only the row numbers are compared; the scan then looks for the few rows chosen.
    first = read_table(spark, root, "readings").select(SEQ).distinct().orderBy(SEQ).limit(10).collect()
    return profiling.preview(_readings(spark, root).filter(F.col(SEQ).isin([r[SEQ] for r in first])), 10)


def sort_by_time(spark: SparkSession, root: str) -> DataFrame:
    return profiling.sort_by_time(_readings(spark, root, BATCH, TS))


# --- filters ----------------------------------------------------------------------

def filter_batch_step(spark: SparkSession, root: str, batch: str = REFERENCE_BATCH,
                      step: str | None = "Synthèse") -> DataFrame:
    """Readings of one batch, in one step unless ``step`` is None; exact
    comparison (a decomposed accent or trailing blank does not match)."""
    r = _readings(spark, root)
    cond = F.col(BATCH) == batch
    if step is not None:
        cond = cond & (F.col(STEP) == step)
    return r.filter(cond)


def filter_batches(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the batches named by any add event of the segment log,
    as a semi join with that table."""
    log = read_table(spark, root, "segment_log")
    chosen = log.filter((F.col("action") == "add") & F.col(BATCH).isNotNull()).select(BATCH).distinct()
    cols = [SEQ, BATCH, STEP, TS, "temp_bottom", "temp_top", "temp_reactor"]
    return _readings(spark, root, BATCH, STEP, TS, *TEMPERATURES).select(*cols).join(chosen, BATCH, "left_semi").select(*cols)


def filter_dates(spark: SparkSession, root: str, start: str | None = "2024-06-01",
                 end: str | None = "2024-06-30") -> DataFrame:
    """Readings whose calendar date lies in ``[start, end]``; without
    bounds, every reading with a ts.  The bounds become a half-open ts range
    that the Parquet scan can use."""
    r = _readings(spark, root, BATCH, STEP, TS, "temp_bottom").select(SEQ, BATCH, STEP, TS, "temp_bottom")
    cond = F.col(TS).isNotNull()
    if start is not None:
        cond = cond & (F.col(TS) >= F.to_timestamp_ntz(F.lit(f"{start} 00:00:00")))
    if end is not None:
        upper = F.to_timestamp_ntz(F.date_format(F.date_add(F.to_date(F.lit(end)), 1), "yyyy-MM-dd 00:00:00"))
        cond = cond & (F.col(TS) < upper)
    return r.filter(cond)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root, BATCH, STEP, TS, *DOUBLE_COLUMNS[:5]).select(SEQ, BATCH, STEP, TS, *DOUBLE_COLUMNS[:5])
    return r.dropna(subset=list(DOUBLE_COLUMNS[:5]))


def filter_progress(spark: SparkSession, root: str) -> DataFrame:
    return alignment.filter_progress(_readings(spark, root, BATCH, STEP, "temp_bottom"), 20, 80)


def eligible_batches(spark: SparkSession, root: str) -> DataFrame:
    return alignment.eligible_batches(_readings(spark, root, BATCH, "temp_bottom"), TARGET, 5, 2)


# --- positions and alignment -------------------------------------------------------

def with_position(spark: SparkSession, root: str) -> DataFrame:
    return alignment.with_position(_readings(spark, root, BATCH, TS))


def index_progress(spark: SparkSession, root: str) -> DataFrame:
    return alignment.index_progress(_readings(spark, root, BATCH, STEP))


def time_progress(spark: SparkSession, root: str) -> DataFrame:
    return alignment.time_progress(_readings(spark, root, BATCH, TS).select(SEQ, BATCH, TS))


def align_elapsed(spark: SparkSession, root: str) -> DataFrame:
    return alignment.align_elapsed(_readings(spark, root, BATCH, TS).select(SEQ, BATCH, TS))


def resample_curves(spark: SparkSession, root: str) -> DataFrame:
    return alignment.resample_curves(_readings(spark, root, BATCH, TS, "temp_bottom"), TARGET, 100)


# --- segments -----------------------------------------------------------------------

CUT_COLUMNS = ["step", TS, *DOUBLE_COLUMNS]


def segment_bounds(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_bounds(read_table(spark, root, "picks"))


def segment_catalog(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_catalog(read_table(spark, root, "segment_log"))


def cut_segments(spark: SparkSession, root: str) -> DataFrame:
    cat = segments.segment_catalog(read_table(spark, root, "segment_log"))
    positioned = segments.time_positions(_readings(spark, root), CUT_COLUMNS, cat)
    cut = segments.cut_segments(positioned, cat)
    return cut.select("selection_id", BATCH, "pos", SEQ, *CUT_COLUMNS)


def pick_segment_cut(spark: SparkSession, root: str) -> DataFrame:
    bounds = segments.segment_bounds(read_table(spark, root, "picks"))
    cols = ["step", TS, "temp_bottom", "temp_top", "temp_reactor"]
    positioned = segments.time_positions(_readings(spark, root, BATCH, STEP, TS, "temp_bottom", "temp_top", "temp_reactor"), cols, bounds)
    cut = segments.cut_segments(positioned, bounds)
    return cut.select("selection_id", BATCH, "pos", SEQ, *cols)


def segment_overlay(spark: SparkSession, root: str) -> DataFrame:
    cat = segments.segment_catalog(read_table(spark, root, "segment_log"))
    positioned = segments.time_positions(_readings(spark, root, BATCH, TS, "temp_bottom", "impurity_a"), [TS, "temp_bottom", "impurity_a"], cat)
    # The cut rows feed three aggregates: written once.
    cut = materialize(segments.cut_segments(positioned, cat), "cut-rows")
    return segments.segment_overlay(cut, "temp_bottom", "impurity_a", 11)


#: Batches in an overlay when none are named: as many as a chart can show.
OVERLAY_BATCHES = 8


def _catalog_batches(spark: SparkSession, root: str) -> list[str]:
    """The first batches, by name, of the live segment catalog."""
    cat = segments.segment_catalog(read_table(spark, root, "segment_log"))
    return [r[BATCH] for r in cat.select(BATCH).distinct().orderBy(BATCH).limit(OVERLAY_BATCHES).collect()]


def overlay_wide(spark: SparkSession, root: str, batches: Sequence[str] | None = None) -> DataFrame:
    """File-order overlay of temp_bottom, one column for each of ``batches``
    (by default the first ones of the live segment catalog)."""
    chosen = list(batches) if batches is not None else _catalog_batches(spark, root)
    r = _readings(spark, root, BATCH, TARGET).filter(F.col(BATCH).isin(chosen)).select(SEQ, BATCH, TARGET)
    positioned = rank_by_key(r, [BATCH], SEQ, name="pos")
    return curves.overlay_wide(positioned, chosen, TARGET)


def aligned_curves(spark: SparkSession, root: str, batches: Sequence[str] | None = None) -> DataFrame:
    """Overlay of the cut segments by time-order position: value and elapsed
    seconds (from the batch's first cut row) for each of ``batches`` (by
    default the first ones of the live segment catalog)."""
    chosen = list(batches) if batches is not None else _catalog_batches(spark, root)
    cat = segments.segment_catalog(read_table(spark, root, "segment_log")).filter(F.col(BATCH).isin(chosen))
    positioned = segments.time_positions(_readings(spark, root, BATCH, TS, TARGET), [TS, TARGET], cat)
    cut = materialize(segments.cut_segments(positioned, cat), "cut-rows")
    origin = cut.groupBy(BATCH).agg(F.min(TS).alias("__origin"))
    el = cut.join(origin, BATCH).withColumn("elapsed_s", elapsed_seconds(TS, "__origin"))
    return curves.aligned_curves(el, chosen, TARGET)


# --- curves ---------------------------------------------------------------------------

def batch_curves(spark: SparkSession, root: str) -> DataFrame:
    return curves.batch_curves(_readings(spark, root, BATCH, TS, TARGET), TARGET)


def golden_curve_report(spark: SparkSession, root: str) -> DataFrame:
    return curves.golden_curve(_readings(spark, root, BATCH, TS, TARGET), TARGET, 5)


def curve_envelope_approx(spark: SparkSession, root: str) -> DataFrame:
    return curves.curve_envelope_approx(_readings(spark, root, BATCH, TS, TARGET), TARGET)


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean of temp_bottom over the whole period (epoch-aligned days,
    labelled dd/MM/yyyy), thinned to at most 100 points."""
    return curves.time_trend(_readings(spark, root, TS, TARGET), TARGET, 86400, 100, 3)


def weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean of temp_bottom over the whole period, every week kept.
    Weeks are aligned to the epoch and so start on Thursdays."""
    return curves.time_trend(_readings(spark, root, TS, TARGET), TARGET, 7 * 86400, None, 3)


def trend_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Means of all channels at every trend interval, per step and over all steps."""
    return curves.trend_rollup(_readings(spark, root, STEP, TS, *CHANNELS))


def impurity_timing(spark: SparkSession, root: str) -> DataFrame:
    """When in a batch its temperature goes with its impurities: correlation
    over batches at each percent of duration."""
    outcomes = deviation.first_valid_outcomes(_readings(spark, root, BATCH, *OUTCOMES))
    return curves.outcome_timing(batch_curves(spark, root), outcomes, OUTCOMES)


def screen_new_batches(spark: SparkSession, root: str) -> DataFrame:
    """How far the batches of new export files stray from the temp_bottom
    envelope of all past batches."""
    new = ingest_exports(spark, root).select(F.col("line_no").alias(SEQ), BATCH, TS, TARGET)
    return curves.screen_against_envelope(curves.progress_values(new, TARGET), golden_curve_report(spark, root))


def time_trend_export(spark: SparkSession, root: str) -> DataFrame:
    return curves.time_trend(_readings(spark, root, TS, TARGET).select(TS, TARGET), TARGET, 3600, 100, 3)


# --- deviation ------------------------------------------------------------------------

def _pairs(spark: SparkSession, root: str) -> DataFrame:
    pairs = deviation.compare_to_reference(_readings(spark, root, BATCH, STEP, TARGET), REFERENCE_BATCH, TARGET)
    return materialize(pairs, "pairs")


def compare_to_reference(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root)


def deviation_points(spark: SparkSession, root: str) -> DataFrame:
    return deviation.deviation_points(_pairs(spark, root))


def deviation_zones(spark: SparkSession, root: str) -> DataFrame:
    return deviation.deviation_zones(_pairs(spark, root))


def deviation_report(spark: SparkSession, root: str) -> DataFrame:
    return deviation.deviation_summary(_pairs(spark, root))


def channel_deviation_report(spark: SparkSession, root: str) -> DataFrame:
    """Deviation from the reference batch in bottom and top temperature, with
    the number of deviation zones and the longest one."""
    channels = ("temp_bottom", "temp_top")
    return deviation.channel_deviation(_readings(spark, root, BATCH, STEP, *channels), channels)


def deviation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root, BATCH, STEP, TARGET, *OUTCOMES)
    pairs = materialize(deviation.compare_to_reference(r, REFERENCE_BATCH, TARGET), "pairs")
    return deviation.deviation_outcomes(r, pairs)


def sigma_report(spark: SparkSession, root: str) -> DataFrame:
    return deviation.sigma_report(_readings(spark, root, BATCH, STEP, TARGET), TARGET, 3.0)


def control_limits(spark: SparkSession, root: str) -> DataFrame:
    """Three-sigma limits of temp_bottom per step, pooled over batches: the
    band that sigma_anomalies and sigma_report test readings against."""
    return deviation.control_limits(_readings(spark, root, BATCH, STEP, TARGET), TARGET, 3.0)


def sigma_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return deviation.sigma_anomalies(_readings(spark, root, BATCH, STEP, TS, TARGET), TARGET, 3.0)


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a step slowly drifted off its usual temp_bottom."""
    gaps = drift.usual_gaps(_readings(spark, root, BATCH, STEP, TS, TARGET), TARGET)
    return drift.drift_episodes(drift.smooth(gaps))


def warped_deviation_report(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every batch's temp_bottom curve from the reference batch per
    step, plain and with delays forgiven."""
    return warping.warped_deviation(_readings(spark, root, BATCH, STEP, TS, TARGET), REFERENCE_BATCH, TARGET)


# --- statistics -----------------------------------------------------------------------

def batch_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.batch_stats(_readings(spark, root, BATCH, TARGET), TARGET)


def group_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.group_stats(_readings(spark, root, STEP, "temp_reactor", TARGET), STEP, "temp_reactor", TARGET)


def batch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return stats.batch_outcomes(_readings(spark, root, BATCH, *OUTCOMES))


def outcome_grade(spark: SparkSession, root: str) -> DataFrame:
    return stats.outcome_grade(_readings(spark, root, BATCH, "impurity_a"), "impurity_a", 11)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(_readings(spark, root, *DOUBLE_COLUMNS[:5]))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.box_stats(_readings(spark, root, STEP, TARGET), STEP, TARGET)


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return stats.linear_trend(_readings(spark, root, "temp_reactor", TARGET), "temp_reactor", TARGET)


def polynomial_trend(spark: SparkSession, root: str) -> DataFrame:
    return stats.polynomial_trend(_readings(spark, root, TS, TARGET), TARGET, 2, 100)


def batch_signature(spark: SparkSession, root: str) -> DataFrame:
    return stats.batch_signature(_readings(spark, root, BATCH, *TEMPERATURES))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    return stats.standardize(_readings(spark, root, *TEMPERATURES))


# --- features and splits --------------------------------------------------------------

def series_features(spark: SparkSession, root: str) -> DataFrame:
    return features.series_features(_readings(spark, root, BATCH, *TEMPERATURES))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    return features.training_table(_readings(spark, root, BATCH, TARGET, *BATCH_FEATURE_CHANNELS), TARGET, BATCH_FEATURE_CHANNELS)


def ordered_split(spark: SparkSession, root: str) -> DataFrame:
    split = features.ordered_split(_readings(spark, root, BATCH, TARGET, *LINEAR_FEATURES), TARGET, LINEAR_FEATURES, 70)
    return split.select(SEQ, BATCH, "pos", "side")


def shuffled_split(spark: SparkSession, root: str) -> DataFrame:
    # The training table has the batches with a target value; its features aren't needed.
    batches = _readings(spark, root, BATCH, TARGET).dropna(subset=[BATCH, TARGET]).select(BATCH)
    return features.shuffled_split(batches, BATCH, 70, 42)


# --- linear models per batch -----------------------------------------------------------

def _linear(spark: SparkSession, root: str):
    split = materialize(features.ordered_split(_readings(spark, root, BATCH, TARGET, *LINEAR_FEATURES), TARGET, LINEAR_FEATURES, 70), "split")
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    coefs = materialize(models.linear_fit(train, TARGET, LINEAR_FEATURES, BATCH), "coefficients")
    pred = models.predict_linear(test, coefs, LINEAR_FEATURES, BATCH)
    errors = models.prediction_errors(pred, TARGET, [SEQ, BATCH])
    return split, coefs, errors


def linear_model(spark: SparkSession, root: str) -> DataFrame:
    return _linear(spark, root)[1]


def linear_equations(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's linear model with its equation written out."""
    return models.with_equation(linear_model(spark, root), TARGET, LINEAR_FEATURES)


def coefficient_importance(spark: SparkSession, root: str) -> DataFrame:
    return models.coefficient_importance(_linear(spark, root)[1])


def prediction_errors(spark: SparkSession, root: str) -> DataFrame:
    return _linear(spark, root)[2]


def residual_histogram(spark: SparkSession, root: str) -> DataFrame:
    return models.residual_histogram(_linear(spark, root)[2], 20)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return models.regression_metrics(_linear(spark, root)[2], len(LINEAR_FEATURES))


def _linear_metrics(split: DataFrame, errors: DataFrame) -> DataFrame:
    sizes = split.groupBy(BATCH).agg(F.count_if(F.col("side") == "train").alias("n_train"),
                                     F.count_if(F.col("side") == "test").alias("n_test"))
    m = models.regression_metrics(errors, len(LINEAR_FEATURES), by=[BATCH])
    return sizes.join(m, BATCH).select(BATCH, "n_train", "n_test", "rmse", "mae", "mape", "r2", "adj_r2")


def linear_prediction_report(spark: SparkSession, root: str) -> DataFrame:
    split, _, errors = _linear(spark, root)
    return _linear_metrics(split, errors)


# --- boosted trees ---------------------------------------------------------------------

def boosted_model(spark: SparkSession, root: str) -> DataFrame:
    """One boosted-tree model over all batches' training readings, applied
    to their test readings."""
    split = materialize(features.ordered_split(_readings(spark, root, BATCH, TARGET, *LINEAR_FEATURES), TARGET, LINEAR_FEATURES, 70), "split")
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    boosted = models.boosted_trees_on_cells(train, test, TARGET, LINEAR_FEATURES, [SEQ, BATCH])
    return boosted.predictions


def _boosted_batch(spark: SparkSession, root: str):
    table = features.training_table(_readings(spark, root, BATCH, TARGET, *BATCH_FEATURE_CHANNELS), TARGET, BATCH_FEATURE_CHANNELS)
    table = materialize(table, "training-table")
    if table.count() < 4:
        raise ValueError("the boosted batch model needs at least 4 batches")
    sides = features.shuffled_split(table, BATCH, 70, 42)
    labelled = table.join(sides, BATCH)
    feats = [c for c in table.columns if c not in (BATCH, "target")]
    train = labelled.filter(F.col("side") == "train")
    test = labelled.filter(F.col("side") == "test")
    train, test = models.fill_with_training_median(train, test, feats)
    boosted = models.boosted_trees(train, test, "target", feats, [BATCH])
    n_train = train.count()
    return boosted, n_train, len(feats)


def _boosted_metrics(predictions: DataFrame, n_train: int, n_features: int) -> DataFrame:
    m = models.regression_metrics(predictions, n_features)
    return m.select(F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"),
                    "rmse", "mae", "mape", "r2", "adj_r2")


def boosted_batch_report(spark: SparkSession, root: str) -> DataFrame:
    boosted, n_train, p = _boosted_batch(spark, root)
    return _boosted_metrics(boosted.predictions, n_train, p)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    boosted, _, _ = _boosted_batch(spark, root)
    return models.feature_importances(boosted)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    boosted, _, _ = _boosted_batch(spark, root)
    return models.top_features(models.feature_importances(boosted), 15)


def boosted_tuning_report(spark: SparkSession, root: str) -> DataFrame:
    """Error of the boosted batch model for each number of trees, depth and
    learning rate, every batch being predicted by trees grown on other batches.
    Fewer than four batches give no rows."""
    table = features.training_table(_readings(spark, root, BATCH, TARGET, *BATCH_FEATURE_CHANNELS), TARGET, BATCH_FEATURE_CHANNELS)
    dealt = materialize(boosting.deal_folds(table, 3), "dealt-batches")
    if dealt.count() < 4:
        return _empty(spark, "trees int, depth int, rate double, n long, rmse double, best boolean")
    return boosting.compare_settings(boosting.cross_predict(
        dealt, "target", dealt.columns[2:-2], range(50, 301, 50), (2, 3, 5), (0.05, 0.1, 0.3), folds=3))


def impurity_prediction_report(spark: SparkSession, root: str) -> DataFrame:
    """Estimate of every batch's impurity_a from its process values, by trees
    grown on other batches.  Fewer than two lab results give no rows."""
    readings = _readings(spark, root, BATCH, STEP, TS, *CHANNELS, OUTCOMES[0])
    actual = deviation.first_valid_outcomes(readings, OUTCOMES[:1]).withColumnRenamed(OUTCOMES[0], "actual")
    table = actual.join(features.process_summary(readings, CHANNELS), BATCH)
    # Batches with a result are dealt first, so that each fold can learn from others.
    dealt = materialize(boosting.deal_folds(table, 5, first=[F.col("actual").isNull()]), "dealt-batches")
    if dealt.filter(F.col("actual").isNotNull()).limit(2).count() < 2:
        return _empty(spark, "batch string, actual double, predicted double")
    return boosting.cross_predict(dealt, "actual", dealt.columns[2:-2], [100], [3], [0.05], folds=5).select(BATCH, "actual", "predicted")


def curve_forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Second half of each step's temp_bottom curve, forecast from its first half
    by what the earliest 70 percent of the batches teach."""
    readings = _readings(spark, root, BATCH, STEP, TS, TARGET).dropna(subset=[BATCH, STEP])
    curves = materialize(alignment.resample_curves(readings, TARGET, by=[BATCH, STEP]), "step-curves")
    return forecast.forecast_curves(curves, forecast.earlier_batches(readings, curves))


# --- functional PCA and clustering ------------------------------------------------------

def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def functional_pca(spark: SparkSession, root: str) -> DataFrame:
    f = decompose.functional_pca(_readings(spark, root, BATCH, TS, TARGET), TARGET, 3, 100)
    if f is None:
        return _empty(spark, "batch string, pc1 double, pc2 double, pc3 double")
    return f.scores.select(BATCH, "pc1", "pc2", "pc3")


def fpca_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    f = decompose.functional_pca(_readings(spark, root, BATCH, TS, TARGET), TARGET, 3, 100)
    if f is None:
        return _empty(spark, "batch string, error double, is_anomaly boolean, threshold double")
    return decompose.reconstruction_errors(f, 2.0)


def curve_depth_report(spark: SparkSession, root: str) -> DataFrame:
    """How central each batch's temp_bottom curve is, from the deepest to the outlying ones."""
    return depth.curve_depth(resample_curves(spark, root))


def normal_mean_curve(spark: SparkSession, root: str) -> DataFrame:
    f = decompose.functional_pca(_readings(spark, root, BATCH, TS, TARGET), TARGET, 3, 100)
    if f is None:
        return _empty(spark, "g int, n_normal long, normal_mean double")
    flags = decompose.reconstruction_errors(f, 2.0)
    return decompose.normal_mean_curve(f, flags)


def attach_outcomes(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root, BATCH, TS, TARGET, *OUTCOMES)
    f = decompose.functional_pca(r, TARGET, 3, 100)
    if f is None:
        return _empty(spark, "batch string, pc1 double, pc2 double, pc3 double, "
                             "impurity_a double, impurity_b double, impurity_c double")
    outcomes = deviation.first_valid_outcomes(r)
    return f.scores.select(BATCH, "pc1", "pc2", "pc3").join(outcomes, BATCH, "inner")


def score_outcome_correlation(spark: SparkSession, root: str) -> DataFrame:
    joined = attach_outcomes(spark, root)
    cols = ["pc1", "pc2", "pc3", "impurity_a", "impurity_b", "impurity_c"]
    return decompose.pairwise_correlations(joined, cols)


def batch_clustering_report(spark: SparkSession, root: str) -> DataFrame:
    return cluster.cluster_batches(_readings(spark, root, BATCH, *TEMPERATURES)).assignments


def cluster_members(spark: SparkSession, root: str, which: int = 0) -> DataFrame:
    """Readings of the batches in cluster ``which`` of the batch clustering."""
    clusters = cluster.cluster_batches(_readings(spark, root, BATCH, *TEMPERATURES))
    return cluster.cluster_members(_readings(spark, root), clusters.assignments, which)


def impurity_clustering_report(spark: SparkSession, root: str) -> DataFrame:
    """Batches in three clusters by their impurity statistics."""
    return cluster.cluster_batches(_readings(spark, root, BATCH, *OUTCOMES), OUTCOMES).assignments


# --- exports ----------------------------------------------------------------------------

def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_exports(read_table(spark, root, "export_lines"),
                           read_table(spark, root, "channel_dictionary"))
    return parsed.readings


def export_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated readings as CSV under the checkpoint folder and read
    them back with the same types."""
    from lotscope.schema import READINGS_SCHEMA
    from lotscope.session import scratch_path
    from lotscope.sources.csv import read_csv, write_csv

    path = scratch_path(spark, "readings-csv")
    write_csv(_readings(spark, root).select(*READING_COLUMNS), path)
    return read_csv(spark, path, READINGS_SCHEMA)
