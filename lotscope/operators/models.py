"""Regression models and their evaluation.

Per-batch linear models are fitted for every batch at once.  The data pass
is two grouped aggregates per batch (means, then centred cross-products),
which Spark combines map-side, so a large batch costs no more than its
share of the scan.  The only Python on executors solves one tiny system per
batch summary row (``mapInPandas`` over the summaries, not the readings).

The least-squares solution is the minimum-norm one over ``(intercept,
coefficients)`` when the design is rank-deficient: with slopes ``b0 + N t``
(``N`` spanning the null space of the centred scatter) and intercept
``ybar - xbar . b``, the norm is minimised in closed form at
``t = a u / (1 + |u|^2)`` with ``a = ybar - xbar . b0`` and ``u = N' xbar``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.schema import BATCH
from lotscope.session import materialize

# Size below which an eigenvalue of the features' correlations counts as 0.
RANK_TOLERANCE = 1e-12


def _solve_min_norm(n: float, xbar: np.ndarray, ybar: float, sxx: np.ndarray, sxy: np.ndarray,
                    constant: np.ndarray) -> tuple[float, np.ndarray]:
    # Rank is decided on features of spread one, whatever their units.
    scale = np.sqrt(np.diag(sxx))
    scale[constant | ~(scale > 0)] = 1.0
    varies = ~constant
    lam, vec = np.linalg.eigh(sxx * np.outer(varies, varies) / np.outer(scale, scale))
    keep = lam > RANK_TOLERANCE
    vr = vec[:, keep]
    b0 = vr @ ((vr.T @ (sxy * varies / scale)) / lam[keep]) / scale
    # Directions that change no fitted value, in the features' own units.
    null = np.linalg.qr(vec[:, ~keep] / scale[:, None])[0]
    b0 = b0 - null @ (null.T @ b0)
    a = ybar - xbar @ b0
    u = null.T @ xbar
    t = a * u / (1.0 + u @ u)
    b = b0 + null @ t
    return float(ybar - xbar @ b), b


def _fit_partition(features: Sequence[str]):
    p = len(features)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                d = r._asdict()
                xbar = np.array([d[f"m_{f}"] for f in features], dtype=float)
                sxx = np.array([[d[f"c_{features[i]}_{features[j]}"] for j in range(p)]
                                for i in range(p)], dtype=float)
                sxy = np.array([d[f"c_{f}_y"] for f in features], dtype=float)
                constant = np.array([bool(d[f"k_{f}"]) for f in features])
                icpt, b = _solve_min_norm(d["n"], xbar, d["m_y"], sxx, sxy, constant)
                rows.append((d[BATCH], "intercept", icpt))
                rows += [(d[BATCH], f, float(b[i])) for i, f in enumerate(features)]
            yield pd.DataFrame(rows, columns=[BATCH, "term", "coef"])

    return fit


def linear_fit(train: DataFrame, target: str, features: Sequence[str], by: str = BATCH) -> DataFrame:
    """Least squares with an intercept per ``by`` group: ``(by, term,
    coef)`` with terms ``intercept`` and each feature."""
    feats = list(features)
    means = train.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("m_y"),
        *[F.avg(f).alias(f"m_{f}") for f in feats],
        *[(F.min(f) == F.max(f)).alias(f"k_{f}") for f in feats])
    centred = train.join(means, by)
    dev = {f: F.col(f) - F.col(f"m_{f}") for f in feats}
    dy = F.col(target) - F.col("m_y")
    cross = []
    for i, a in enumerate(feats):
        for b in feats:
            cross.append(F.sum(dev[a] * dev[b]).alias(f"c_{a}_{b}"))
        cross.append(F.sum(dev[a] * dy).alias(f"c_{a}_y"))
    scatter = centred.groupBy(by).agg(*cross)
    summary = means.join(scatter, by)
    if by != BATCH:
        summary = summary.withColumnRenamed(by, BATCH)
    out = summary.mapInPandas(_fit_partition(feats), f"{BATCH} string, term string, coef double")
    return out.withColumnRenamed(BATCH, by) if by != BATCH else out


def predict_linear(rows: DataFrame, coefs: DataFrame, features: Sequence[str], by: str = BATCH) -> DataFrame:
    """Add ``predicted`` from per-group coefficients (one row per group after
    a pivot of the few terms)."""
    wide = coefs.groupBy(by).agg(
        F.max(F.when(F.col("term") == "intercept", F.col("coef"))).alias("__icpt"),
        *[F.max(F.when(F.col("term") == f, F.col("coef"))).alias(f"__b_{f}") for f in features])
    pred = F.col("__icpt")
    for f in features:
        pred = pred + F.col(f"__b_{f}") * F.col(f)
    return rows.join(wide, by).withColumn("predicted", pred).drop(
        "__icpt", *[f"__b_{f}" for f in features])


def prediction_errors(pred: DataFrame, actual: str, keys: Sequence[str]) -> DataFrame:
    """Actual, predicted, ``error = actual - predicted`` and
    ``pct_error = 100 * error / actual`` (NULL when actual is 0)."""
    err = F.col(actual) - F.col("predicted")
    return pred.select(*keys, F.col(actual).alias("actual"), "predicted", err.alias("error"),
                       F.try_divide(err * 100.0, F.when(F.col(actual) != 0, F.col(actual))).alias("pct_error"))


def regression_metrics(errors: DataFrame, n_features: int, by: Sequence[str] = ()) -> DataFrame:
    """n, RMSE, MAE, MAPE (over non-zero actuals), R² (0 when actual is
    constant) and adjusted R² (0 unless ``n > p + 1``), in one aggregation.
    ``errors`` carries ``actual`` and ``predicted``."""
    e = F.col("actual") - F.col("predicted")
    agg = errors.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, F.abs(e) / F.abs(F.col("actual")))).alias("__ape"),
        F.sum(e * e).alias("__sse"), F.var_pop("actual").alias("__var"),
        (F.min("actual") == F.max("actual")).alias("__const"))
    n = F.col("n").cast("double")
    r2 = F.when(F.col("__const"), F.lit(0.0)).otherwise(
        1.0 - F.col("__sse") / (F.col("__var") * n))
    adj = F.when(F.col("n") > n_features + 1,
                 1.0 - (1.0 - r2) * (n - 1.0) / (n - float(n_features) - 1.0)).otherwise(F.lit(0.0))
    return agg.select(*by, "n", "rmse", "mae", (F.col("__ape") * 100.0).alias("mape"),
                      r2.alias("r2"), adj.alias("adj_r2"))


def residual_histogram(errors: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of ``error`` between its minimum and maximum; the
    maximum falls in the last bin; every bin is present."""
    # Two numbers for the whole table, fetched as literals.
    st = errors.agg(F.min("error").alias("lo"), F.max("error").alias("hi"), F.count("error").alias("n")).first()
    spark = errors.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if not st["n"]:
        return grid.select("bin", F.lit(None).cast("double").alias("lo"),
                           F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("count"))
    lo, hi = float(st["lo"]), float(st["hi"])
    w = (hi - lo) / bins
    if w > 0:
        b = F.least(F.floor((F.col("error") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = errors.filter(F.col("error").isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    edges = grid.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
                        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("hi"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def coefficient_importance(coefs: DataFrame, by: str = BATCH) -> DataFrame:
    """``|coef| / sum |coef|`` per group, intercept excluded, ranked from 1
    by importance descending (ties by feature name); NULL when the sum is 0.
    Groups hold a handful of terms, so the ranking window is small."""
    feats = coefs.filter(F.col("term") != "intercept").select(by, F.col("term").alias("feature"), "coef")
    total = F.sum(F.abs("coef")).over(Window.partitionBy(by))
    imp = feats.withColumn("importance", F.try_divide(F.abs("coef"), F.when(total != 0, total)))
    rank = F.row_number().over(Window.partitionBy(by).orderBy(
        F.col("importance").desc_nulls_last(), F.col("feature").asc()))
    return imp.select(by, "feature", "importance", rank.cast("int").alias("rank"))


@dataclass
class BoostedModel:
    """Test predictions, the fitted model and its feature names."""

    predictions: DataFrame
    model: object
    features: list[str]


def boosted_trees(train: DataFrame, test: DataFrame, target: str, features: Sequence[str],
                  keys: Sequence[str], trees: int = 100, depth: int = 3, rate: float = 0.1,
                  seed: int = 42, weight: str | None = None, bins: int = 32) -> BoostedModel:
    """Gradient-boosted regression trees (squared error) fitted on ``train``
    and applied to ``test``; MLlib trains them as distributed jobs.  ``weight``
    names a column telling how many rows each row of ``train`` stands for."""
    feats = list(features)
    asm = VectorAssembler(inputCols=feats, outputCol="__features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="__features", labelCol=target, predictionCol="predicted",
                       maxIter=trees, maxDepth=depth, stepSize=rate, seed=seed,
                       lossType="squared", subsamplingRate=1.0, maxBins=bins)
    if weight:
        gbt.setWeightCol(weight)
    model = gbt.fit(asm.transform(train).select("__features", target, *([weight] if weight else [])))
    pred = model.transform(asm.transform(test)).select(*keys, F.col(target).alias("actual"), "predicted")
    return BoostedModel(pred, model, feats)


def boosted_trees_on_cells(train: DataFrame, test: DataFrame, target: str, features: Sequence[str],
                           keys: Sequence[str], trees: int = 100, bins: int = 128) -> BoostedModel:
    """As :func:`boosted_trees`, for many rows with two or three features.

    Trees only split between bins of a feature, so all training rows in the
    same bins always end in the same leaf, and for squared error their number
    and mean target say all that the trees use.  The rows are therefore summed
    up once, into at most ``bins`` cells per feature, and the trees grow on the
    weighted cells.  Features must not be missing.
    """
    feats, binned = list(features), [f"__bin_{f}" for f in features]
    edges = train.approxQuantile(feats, [i / bins for i in range(1, bins)], 0.1 / bins)
    splits = [[-float("inf"), *sorted({e for e in found if np.isfinite(e)}), float("inf")] for found in edges]
    cut = Bucketizer(splitsArray=splits, inputCols=feats, outputCols=binned)
    # Adding zero drops the mark of a category, since trees may only split bins in order.
    cells = materialize(cut.transform(train).groupBy(*[(F.col(b) + 0.0).alias(b) for b in binned]).agg(
        F.avg(target).alias(target), F.count(F.lit(1)).cast("double").alias("__rows")), "training-cells")
    boosted = boosted_trees(cells, cut.transform(test), target, binned, keys, trees, weight="__rows", bins=bins)
    return BoostedModel(boosted.predictions, boosted.model, feats)


def feature_importances(boosted: BoostedModel) -> DataFrame:
    """Importance per named feature, as MLlib reports it (non-negative,
    summing to 1 unless no tree splits)."""
    spark = boosted.predictions.sparkSession
    imp = boosted.model.featureImportances.toArray()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(boosted.features)]
    return spark.createDataFrame(rows, "feature string, importance double")


def top_features(importances: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most important features, rank 1..k; ties by name."""
    order = [F.col("importance").desc(), F.col("feature").asc()]
    top = importances.orderBy(*order).limit(k)
    # At most k rows: one ordered frame over the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "feature", "importance")


def fill_with_training_median(train: DataFrame, test: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Missing feature values take the median of the training rows; a
    feature with no training value takes 0."""
    from lotscope.operators.quantiles import exact_quantiles

    long = train.select(*cols).unpivot([], list(cols), "feature", "value").filter(F.col("value").isNotNull())
    med = {r["feature"]: r["median"] for r in
           exact_quantiles(long, ["feature"], "value", {"median": 0.5}).collect()}

    def fill(df: DataFrame) -> DataFrame:
        return df.select(*[F.coalesce(F.col(c), F.lit(med.get(c, 0.0) if med.get(c) is not None else 0.0)
                                      ).alias(c) if c in cols else F.col(c) for c in df.columns])

    return fill(train), fill(test)


def with_equation(coefficients: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """One row per batch from its ``term`` and ``coef`` rows: ``intercept``, a
    ``coef_`` column per feature, and ``equation``, with four decimals each."""
    def coef(term: str) -> Column:
        return F.max(F.when(F.col("term") == term, F.col("coef")))

    wide = coefficients.groupBy(BATCH).agg(coef("intercept").alias("intercept"), *(coef(f).alias(f"coef_{f}") for f in features))
    terms = " + ".join(f"%.4f × {f}" for f in features)
    numbers = [F.col("intercept"), *(F.col(f"coef_{f}") for f in features)]
    return wide.withColumn("equation", F.format_string(f"{target} = %.4f + {terms}", *numbers))
