"""Learnt text operators: language, toxicity, quality and the backoff model."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from lotscope.llm.language_id import fit_profiles, identify_language
from lotscope.llm.language_model import fit_katz, score_texts, text_tokens, with_probability
from lotscope.llm.quality_model import fit_quality, quality_score
from lotscope.llm.queries import document_likelihoods
from lotscope.llm.toxicity import fit_toxicity, toxicity_score

ENGLISH = "the people of this town would rather walk than ride when their work is done for the day".split()
GERMAN = "die leute aus dieser stadt gehen lieber nach hause wenn ihre arbeit am abend getan ist und".split()


def sentence(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_and_rejection(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, w, 60), lang) for i, (w, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    docs = spark.createDataFrame([*rows, (90, "no label", None), (91, None, "en")], "doc_id long, text string, lang string")
    profiles = fit_profiles(docs)
    odd = [(1, sentence(rng, ENGLISH, 30), "en"), (2, sentence(rng, GERMAN, 30_000), "de"), (3, None, "und"), (4, "", "und"), (5, "123 !!", "und")]
    texts = spark.createDataFrame(odd, "id long, text string, score string")
    found = {r["id"]: r for r in texts.select("id", "score", identify_language(F.col("text"), profiles).alias("f")).select("id", "f.*").collect()}
    assert {i: found[i]["lang_pred"] for i, _, _ in odd} == {i: lang for i, _, lang in odd}
    assert [found[i]["rejected"] for i in range(1, 6)] == [False, False, True, True, True]
    empty = fit_profiles(docs.where("false"))
    assert texts.select(identify_language(F.col("text"), empty)["lang_pred"]).distinct().collect() == [("und",)]


def test_language_of_very_short_texts(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, w, 60), lang) for i, (w, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    profiles = fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    short = [(w, "en") for w in ENGLISH if len(w) > 2] + [(w, "de") for w in GERMAN if len(w) > 2]
    texts = spark.createDataFrame(short, "text string, lang string")
    found = texts.select("text", "lang", identify_language(F.col("text"), profiles).alias("f")).select("text", "lang", "f.*")
    assert found.where("rejected or lang_pred <> lang").collect() == []


def test_toxicity_from_positive_and_unlabelled_text(spark):
    """The insults are made up for the test."""
    rng = random.Random(2)
    texts = [(i, sentence(rng, ENGLISH, 40) + (" you grumblewit! " if i % 5 == 0 else " ") + sentence(rng, ENGLISH, 5)) for i in range(300)]
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    score = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity_score(F.col("text"), fit_toxicity(docs, labels)).alias("s")).collect()}
    assert all((score[i] >= 0.5) == (i % 5 == 0) for i in range(300)) and score[900] < 0.5
    nothing = fit_toxicity(docs, labels.where("false"))
    assert docs.where(toxicity_score(F.col("text"), nothing) >= 0.5).count() == 0


def test_quality_finds_one_bad_passage_kind(spark):
    rng = random.Random(3)
    texts = []
    for i in range(200):
        good = sentence(rng, ENGLISH, 400)
        texts.append((i, good if i % 3 else good[:900] + " ### $$$ %%% " * 120))
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    score = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality_score(F.col("text"), fit_quality(docs, labels)).alias("s")).collect()}
    assert sum((score[i] >= 0.5) == (i % 3 > 0) for i in range(100, 200)) >= 98 and 0 <= score[900] <= 1
    assert fit_quality(docs, labels.where("false")) is None


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_probabilities_add_up_to_one(spark, order):
    docs = spark.createDataFrame([(1, "a b A c"), (2, "a b b a"), (3, None), (4, "c a b a b d")], "doc_id long, text string")
    model = fit_katz(docs, order)
    known = model.words.select("w").unionByName(spark.createDataFrame([(0,)], "w long"))
    contexts = [f"c{n}" for n in range(1, order)]
    seen = text_tokens(docs, order).select(*contexts).distinct() if contexts else spark.createDataFrame([(1,)], "one int")
    sums = with_probability(seen.join(known), model).groupBy(*contexts).agg(F.sum("p").alias("p")).collect()
    assert all(math.isclose(r["p"], 1.0, abs_tol=1e-12) for r in sums)
    scores = {r["doc_id"]: r for r in score_texts(docs, model, order).collect()}
    assert scores[3]["n_tokens"] == 1 and scores[1]["n_known"] == 5
    assert math.isclose(scores[3]["base_score"], math.log10((4 + 1) / (18 + 5 + 1)))


def test_piece_ids_equal_the_library(spark):
    import sentencepiece

    from lotscope.llm.pieces import encode_and_decode

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    texts = [None, "", " ", "  two  spaces\n\nand lines\t", "a" * 3000, "日本語 é \x00 𝒳", "▁ x▁▁y", " " * 900 + "x"]
    texts += ["".join(rng.choice("abcdeth nio\n é'x,.") for _ in range(rng.choice([5, 60, 900]))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "ids int, text string")  # a column name that clashes
    for row in rows.select("ids", encode_and_decode(F.col("text"), path).alias("c")).collect():
        want = library.encode(texts[row["ids"]] or "")
        assert (row["c"]["ids"], row["c"]["decoded"]) == (want, library.decode(want) if want else "")


def test_likelihoods_take_two_words_of_context(spark, tmp_path):
    """The two texts have most word pairs in common, but not the word triples."""
    rows = [(i, "a b c x d b e") for i in range(40)] + [(i, "d b c x a b e") for i in range(100, 102)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    scores = {r["doc_id"]: r["score"] for r in document_likelihoods(spark, str(tmp_path)).collect()}
    pairs = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), fit_katz(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    by_pairs = {r["doc_id"]: r["score"] for r in pairs}
    assert scores[0] - scores[100] > by_pairs[0] - by_pairs[100] + 0.5
