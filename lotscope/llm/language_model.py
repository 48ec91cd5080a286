"""Katz backoff language model over words.

Counts of word sequences are discounted by Good-Turing's estimate; what the
sequences seen after a context give up goes to the other words, in proportion
to their probability after the next shorter context.  Counts, probabilities
and backoff weights are tables spread by key, and a text is scored by joining
its tokens with them, from single words up to the longest sequences.

Words and contexts are named by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.common import SPACES
from lotscope.session import materialize

#: Counts above this are taken at face value.
LARGEST_DISCOUNTED = 5
#: Names of the end of a text and of what stands before its first word; words hold no white space.
END, START = " end", " start"


@dataclass(frozen=True)
class KatzModel:
    """Tables of a fitted model.

    ``words``: ``w``, ``count`` and ``p``.  ``sequences`` and ``backoffs`` hold
    one table for each context length from 1: ``c1`` (or ``c2``, ...), ``w``
    and ``p`` of the sequences seen, and the context's ``backoff`` weight.
    """

    words: DataFrame
    sequences: tuple[DataFrame, ...]
    backoffs: tuple[DataFrame, ...]
    tokens: int
    types: int
    p_unknown: float


def text_tokens(documents: DataFrame, order: int, *keep: str) -> DataFrame:
    """One row for each word of ``text`` and one for its end.

    ``w`` names the word and ``c1``, ``c2``, ... its contexts of so many words.
    A-Z are lower-cased, words separated by ASCII white space; a null text is
    empty and has only its end.  ``keep`` names further columns to carry.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spaced = F.translate(F.coalesce("text", F.lit("")), SPACES + upper, " " * len(SPACES) + upper.lower())
    words = F.concat(F.filter(F.split(spaced, " "), lambda w: w != ""), F.array(F.lit(END)))
    hashed = documents.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("h"))
    start = F.xxhash64(F.lit(START))

    def token(w: Column, i: Column) -> Column:
        earlier = [F.coalesce(F.get("h", i - back), start) for back in range(1, order)]
        contexts = [F.xxhash64(*earlier[:length]).alias(f"c{length}") for length in range(1, order)]
        return F.struct(w.alias("w"), *contexts)

    return hashed.select(*keep, F.explode(F.transform("h", token)).alias("token")).select(*keep, "token.*")


def discounts(counted: DataFrame) -> list[float]:
    """Good-Turing discounts of the counts 1 to ``LARGEST_DISCOUNTED`` in column ``count``."""
    last = LARGEST_DISCOUNTED
    seen = {r["count"]: r["n"] for r in counted.where(F.col("count") <= last + 1).groupBy("count").agg(F.count("*").alias("n")).collect()}
    return good_turing([seen.get(r, 0) for r in range(last + 2)])


def good_turing(n: list[int]) -> list[float]:
    """Discounts of the counts 1 to ``LARGEST_DISCOUNTED``, where ``n[r]`` sequences were seen ``r`` times.

    Where too few sequences were seen for a usable estimate, half a count is taken off.
    """
    last = LARGEST_DISCOUNTED
    if n[1] and all(n[1:]) and (common := (last + 1) * n[last + 1] / n[1]) < 1:
        found = [((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) for r in range(1, last + 1)]
        if all(0 < d < 1 for d in found):
            return found
    return [(r - 0.5) / r for r in range(1, last + 1)]


def _discounted(count: Column, factors: list[float]) -> Column:
    factor = F.element_at(F.array(*map(F.lit, factors)), F.least(count, F.lit(len(factors))).cast("int"))
    return count * F.when(count <= len(factors), factor).otherwise(1.0)


def fit_katz(documents: DataFrame, order: int = 2) -> KatzModel:
    """Fit a model of sequences of up to ``order`` words on column ``text``.

    After every context the probabilities of all known words, the text's end
    and an unknown word add up to one.  Each context keeps at least one part
    in its count plus one for words not seen after it.  Without documents,
    an unknown word has probability one.
    """
    tokens = text_tokens(documents, order)
    words = materialize(tokens.groupBy("w").agg(F.count("*").alias("count")), "word-counts")
    total, types = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    seen = _discounted(F.col("count"), discounts(words)) / total if total else F.lit(0.0)
    p_unknown = 1 - (words.agg(F.sum(seen)).first()[0] or 0.0)
    if total and p_unknown < 1 / (total + 1):  # every count was too large to be discounted
        seen, p_unknown = F.col("count") / (total + 1), 1 / (total + 1)
    model = KatzModel(words.withColumn("p", seen), (), (), total, types, p_unknown)
    for length in range(1, order):
        context = f"c{length}"
        contexts = [f"c{n}" for n in range(1, length + 1)]
        counted = materialize(tokens.groupBy("w", *contexts).agg(F.count("*").alias("count")), "sequence-counts")
        lower = with_probability(counted.withColumn("kept", _discounted(F.col("count"), discounts(counted))), model)
        sums = lower.groupBy(context).agg(F.sum("count").alias("seen"), F.sum("kept").alias("kept"), F.sum("p").alias("lower"))
        left = F.greatest(1 - F.col("kept") / F.col("seen"), 1 / (F.col("seen") + 1))
        weights = materialize(sums.select(context, ((1 - left) / F.col("kept")).alias("scale"),
                                          (left / (1 - F.col("lower"))).alias("backoff")), "backoffs")
        sequences = (counted.withColumn("kept", _discounted(F.col("count"), discounts(counted))).join(weights, context)
                     .select(context, "w", (F.col("kept") * F.col("scale")).alias("p")))
        model = KatzModel(model.words, (*model.sequences, materialize(sequences, "sequences")), (*model.backoffs, weights.drop("scale")),
                          total, types, p_unknown)
    return model


def with_probability(tokens: DataFrame, model: KatzModel) -> DataFrame:
    """Add the model's probability ``p`` to rows with ``w`` and its contexts.

    Starts from the single word and, for each longer context, takes the
    sequence's own probability or the shorter one times the backoff weight.
    """
    rows = tokens.join(model.words.select("w", "p"), "w", "left").withColumn("p", F.coalesce("p", F.lit(model.p_unknown)))
    for length, (sequences, backoffs) in enumerate(zip(model.sequences, model.backoffs), 1):
        context = f"c{length}"
        rows = (rows.join(sequences.withColumnRenamed("p", "own"), [context, "w"], "left").join(backoffs, context, "left")
                .withColumn("p", F.coalesce("own", F.col("p") * F.coalesce("backoff", F.lit(1.0)))).drop("own", "backoff"))
    return rows


def score_texts(documents: DataFrame, model: KatzModel, order: int = 2) -> DataFrame:
    """Log10 probability of each document's text under a fitted model.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    seen in training), ``base_score`` (single words with one added to each
    count) and ``score``.  Rows that repeat an id are scored as one text.
    """
    tokens = text_tokens(documents, order, "doc_id").join(model.words.select("w", "count"), "w", "left")
    base = F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(model.tokens + model.types + 1)))
    return with_probability(tokens, model).groupBy("doc_id").agg(
        F.count("*").alias("n_tokens"), F.count("count").alias("n_known"), F.sum(base).alias("base_score"), F.sum(F.log10("p")).alias("score"))
