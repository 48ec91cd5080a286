"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded by how often each
pair of character classes follows one another; gated attention weighs the
passages, and a logistic score of the weighted mean is the document's quality.
Only documents are labelled: the attention weights are learnt from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.common import hashed_sample, slices

#: Classes of bytes; bytes in none of them form one more class.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?",
           b"#*$%&|<>", bytes(range(128, 256)))
_CLASS = np.full(256, len(CLASSES), np.int64)
for _number, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _number
WIDTH = len(CLASSES) + 1
#: Bytes of a passage.
PASSAGE = 1024


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the passage features, gated attention and output weights."""

    mean: np.ndarray
    spread: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: float


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of the text each belongs to.

    Passages are cut every ``PASSAGE`` bytes over the whole text.  An empty or
    null text has one passage of zeros.
    """
    data = [(t.as_py() or "").encode() for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    passages = np.maximum(1, -(-sizes // PASSAGE))
    owner = np.repeat(np.arange(len(data)), passages)
    classes = _CLASS[np.frombuffer(b"".join(data), np.uint8)]
    start = np.cumsum(sizes) - sizes
    within = np.arange(len(classes)) - np.repeat(start, sizes)
    passage = np.repeat(np.cumsum(passages) - passages, sizes) + within // PASSAGE
    pairs = passage[:-1] * WIDTH**2 + classes[:-1] * WIDTH + classes[1:]
    same = passage[:-1] == passage[1:]
    counts = np.bincount(pairs[same], minlength=len(owner) * WIDTH**2).reshape(len(owner), -1)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pool(h: np.ndarray, owner: np.ndarray, starts: np.ndarray, m: QualityModel):
    """Attention weights of the passages and the weighted mean of each document."""
    t, s = np.tanh(h @ m.tanh_gate), _sigmoid(h @ m.sigmoid_gate)
    energy = (t * s) @ m.attention
    energy = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
    a = energy / np.add.reduceat(energy, starts)[owner]
    return t, s, a, np.add.reduceat(a[:, None] * h, starts)


def train(features: np.ndarray, owner: np.ndarray, labels: np.ndarray, hidden: int = 8, steps: int = 300,
          rate: float = 0.03, penalty: float = 1e-3) -> QualityModel:
    """Fit attention and output weights to document labels (log loss, Adam).

    ``owner`` holds each passage's document number in ascending order.
    """
    rng = np.random.default_rng(7)
    mean, spread = features.mean(0), features.std(0) + 0.01
    h = (features - mean) / spread
    starts = np.searchsorted(owner, np.arange(len(labels)))
    width = h.shape[1]
    theta = {"tanh_gate": rng.normal(0, 0.1, (width, hidden)), "sigmoid_gate": rng.normal(0, 0.1, (width, hidden)),
             "attention": rng.normal(0, 0.1, hidden), "output": np.zeros(width), "bias": np.zeros(1)}
    first, second = {k: 0.0 for k in theta}, {k: 0.0 for k in theta}
    for step in range(1, steps + 1):
        m = QualityModel(mean, spread, **theta)
        t, s, a, z = _pool(h, owner, starts, m)
        error = (_sigmoid(z @ m.output + m.bias) - labels) / len(labels)
        pull = error[owner] * (h @ m.output)
        pull = a * (pull - np.add.reduceat(a * pull, starts)[owner])
        gate = pull[:, None] * m.attention
        gradient = {"tanh_gate": h.T @ (gate * s * (1 - t**2)), "sigmoid_gate": h.T @ (gate * t * s * (1 - s)),
                    "attention": (t * s).T @ pull, "output": z.T @ error, "bias": error.sum(keepdims=True)}
        for k, g in gradient.items():
            g = g + penalty * theta[k] * (k != "bias")
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            theta[k] = theta[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, **(theta | {"bias": float(theta["bias"][0])}))


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Quality of each text, from 0 to 1."""
    features, owner = encode_passages(texts)
    h = (features - model.mean) / model.spread
    *_, z = _pool(h, owner, np.searchsorted(owner, np.arange(len(texts))), model)
    return _sigmoid(z @ model.output + model.bias)


def fit_quality(documents: DataFrame, labels: DataFrame, most_documents: int = 4000,
                longest_chars: int = 200_000) -> QualityModel | None:
    """Fit on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality).

    The fit is bounded: at most ``most_documents`` labelled documents, drawn
    by id hash, of which those over ``longest_chars`` characters are left out.
    None if no labelled document exists.
    """
    drawn = hashed_sample(labels.where("quality is not null").select("doc_id", "quality"), most_documents)
    # The sample's size is bounded by the parameter, so it can be broadcast.
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .where(F.length("text") <= longest_chars)
        .join(F.broadcast(drawn), "doc_id")
        .select("doc_id", "quality", _encoded("text").alias("passages"))
        .collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.quality))
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, WIDTH**2) for r in rows]
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    return train(np.concatenate(bags).astype(float), owner, np.array([float(r.quality) for r in rows]))


def _encoded(text: str) -> Column:
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([encode_passages(texts.slice(i, 1))[0].astype(np.float32).tobytes()
                         for i in range(len(texts))], pa.binary())

    return encoded(text)


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Quality of a text, from 0 to 1; null counts as empty text, and
    without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(score_texts(part, model) for part in slices(texts))]))

    return score.asNondeterministic()(text)
