"""Scores of a whole corpus under a backoff model of a part of it."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from lotscope.llm import corpus_scores
from lotscope.llm.language_model import fit_katz, score_texts
from lotscope.llm.queries import document_likelihoods
from lotscope.session import ensure_checkpoint_dir


def made_up_texts(n: int) -> list[tuple[int | None, str | None]]:
    """Texts of made-up words, some frequent and some rare, with odd ids and white space."""
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(60)]
    texts = [" \t".join(words[min(int(rng.expovariate(0.12)), 59)] for _ in range(rng.randrange(90))) + rng.choice(["", "\n", f" x{i}"]) for i in range(n)]
    return [*enumerate(texts), (n, None), (n + 1, ""), (None, "a b c"), (None, "w1é w2é"), (5, "again w1é")]


@pytest.mark.parametrize("learnt", ["doc_id % 7 <> 2", "false"])
def test_scores_equal_those_of_the_model_tables(spark, monkeypatch, learnt):
    monkeypatch.setattr(corpus_scores, "PART_BYTES", 5000)
    monkeypatch.setattr(corpus_scores, "STRETCH_BYTES", 3000)
    monkeypatch.setattr(corpus_scores, "COMMON_WORDS", 20)
    docs = spark.createDataFrame(made_up_texts(150), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in corpus_scores.score_corpus(docs, F.expr(learnt)).collect()}
    model = fit_katz(docs.where(learnt), 3)
    wanted = {r["doc_id"]: r for r in score_texts(docs, model, 3).collect()}
    assert found.keys() == wanted.keys() and {r["train_tokens"] for r in found.values()} == {model.tokens}
    for key, row in wanted.items():
        assert all(math.isclose(found[key][c], row[c], rel_tol=1e-9, abs_tol=1e-12) for c in row.asDict() if c != "doc_id")


def test_no_sequences_are_written_as_tables(spark, tmp_path):
    """A table of all word sequences takes many times the room of the texts."""
    spark.createDataFrame(made_up_texts(50)[:50], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    before = set(os.listdir(ensure_checkpoint_dir(spark)))
    assert document_likelihoods(spark, str(tmp_path)).count() == 50
    assert set(os.listdir(ensure_checkpoint_dir(spark))) == before
