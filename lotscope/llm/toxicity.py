"""Toxicity classifier learnt from confirmed toxic examples and unlabelled text.

The classifier is linear over the presence of words and word beginnings.  It
is trained with the non-negative positive-unlabelled risk: unlabelled text
holds toxic documents too, so their expected share is taken off the negative
risk, which is kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.common import hashed_sample
from lotscope.session import materialize

#: Lower-cases A-Z and turns every other ASCII character that is no letter into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Lengths in bytes of the word beginnings used as features beside whole words.
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each feature, and the bias of the logistic score."""

    weights: dict[bytes, float]
    bias: float


def words_of(text: str) -> set[bytes]:
    """Distinct words of a text, lower-cased and without ASCII punctuation."""
    return set(text.encode().translate(_LETTERS).split())


def features_of(word: bytes) -> list[bytes]:
    """The word itself, and its beginnings marked with a star."""
    return [word, *(word[:n] + b"*" for n in BEGINNINGS if len(word) >= n)]


def select_features(examples: DataFrame, positive: int, unlabelled: int, most: int) -> list[str]:
    """Features clearly commoner in the positive examples, strongest first.

    ``examples`` has ``positive`` and ``features``; the counts are made in
    Spark and only the chosen features reach the driver.
    """
    inside = F.sum(F.col("positive").cast("int"))
    counted = examples.select("positive", F.explode("features").alias("feature")).groupBy("feature").agg(
        inside.alias("inside"), (F.count("*") - inside).alias("outside"))
    share, base = F.col("inside") / positive, (F.col("outside") + 1) / (unlabelled + 1)
    strength = (share - base) / F.sqrt(base * (1 - F.least(base, F.lit(0.999))) / positive)
    clear = (F.col("inside") >= 3) & (share > 2 * F.col("outside") / unlabelled) & (strength > 4)
    rows = counted.where(clear).select("feature", strength.alias("strength")).orderBy(F.desc("strength"), "feature").limit(most)
    return [r.feature for r in rows.collect()]


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
             rate: float = 0.1, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a linear classifier.

    Uses the sigmoid loss and Adam on whole batches.  While the corrected
    negative risk is below zero, the step raises that risk instead.
    """
    x = np.vstack([positive, unlabelled]).astype(np.float32)
    n_pos, n_unl = len(positive), len(unlabelled)
    theta, first, second = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        toxic = 1 / (1 + np.exp(-np.clip(x @ theta[:-1].astype(np.float32) + theta[-1], -30, 30)))
        slope = toxic * (1 - toxic)
        negative_risk = toxic[n_pos:].mean() - prior * toxic[:n_pos].mean()
        pull = np.concatenate([slope[:n_pos] * (-prior / n_pos), slope[n_pos:] / n_unl])
        if negative_risk >= 0:
            pull[:n_pos] *= 2  # the positive risk and the correction share this gradient
        else:
            pull = np.concatenate([slope[:n_pos] * (prior / n_pos), -slope[n_pos:] / n_unl])
        gradient = np.append(x.T @ pull.astype(np.float32), pull.sum()) + penalty * np.append(theta[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta = theta - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_positive: int = 2000,
                 most_unlabelled: int = 4000, most_features: int = 1000) -> ToxicityModel:
    """Fit on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The fit is bounded: at most ``most_positive`` confirmed toxic documents
    and ``most_unlabelled`` others, drawn by id hash, send which of the
    ``most_features`` chosen features they hold to the trainer.  The share of
    toxic documents among all labelled ones serves as the class prior.
    Without examples or a telling feature, nothing is toxic.
    """
    known = labels.where("toxic is not null")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = hashed_sample(known.where("toxic = 1").select("doc_id").distinct(), most_positive)
    others = hashed_sample(documents.select("doc_id"), most_unlabelled)
    drawn = toxic.withColumn("positive", F.lit(True)).unionByName(others.withColumn("positive", F.lit(False)))

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        # A beginning may end inside a UTF-8 character: one character stands for each byte.
        found = ({f.decode("latin-1") for w in words_of(t.as_py()) for f in features_of(w)} for t in texts)
        return pa.array([sorted(f) for f in found], pa.list_(pa.string()))

    # The sample's size is bounded by the two parameters, so it can be broadcast.
    examples = materialize(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
        .select("doc_id", "positive", features("text").alias("features")), "toxicity-examples")
    sizes = {r["positive"]: r["count"] for r in examples.groupBy("positive").count().collect()}
    names = select_features(examples, sizes[True], sizes[False], most_features) if len(sizes) == 2 else []
    if not names:
        return ToxicityModel({}, -5.0)
    place = {f: i for i, f in enumerate(names)}
    chosen = F.array_intersect("features", F.array(*map(F.lit, names)))
    rows = examples.select("doc_id", "positive", chosen.alias("found")).collect()
    rows.sort(key=lambda r: (not r.positive, r.doc_id))
    matrix = np.zeros((len(rows), len(names)), np.float32)
    for i, row in enumerate(rows):
        matrix[i, [place[f] for f in row.found]] = 1
    weights, bias = fit_nnpu(matrix[:sizes[True]], matrix[sizes[True]:], min(max(prior, 0.001), 0.9))
    return ToxicityModel({f.encode("latin-1"): float(w) for f, w in zip(names, weights) if w}, bias)


def toxicity_score(text: Column, model: ToxicityModel, most_cached: int = 500_000) -> Column:
    """Probability, from 0 to 1, that a text is toxic; null counts as empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        telling: dict[bytes, list[bytes]] = {}
        for batch in batches:
            out = []
            for value in batch:
                found: set[bytes] = set()
                for word in words_of(value.as_py() or ""):
                    hits = telling.get(word)
                    if hits is None:
                        if len(telling) >= most_cached:
                            telling.clear()
                        hits = telling[word] = [f for f in features_of(word) if f in model.weights]
                    if hits:
                        found.update(hits)
                total = model.bias + sum(model.weights[f] for f in sorted(found))
                out.append(float(1 / (1 + np.exp(-np.clip(total, -30, 30)))))
            yield pa.array(out, pa.float64())

    return score.asNondeterministic()(text)
