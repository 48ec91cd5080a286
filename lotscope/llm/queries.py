"""Jobs over a data folder: each applies one text operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope.llm.common import fold, read_table
from lotscope.llm.corpus_scores import score_corpus
from lotscope.llm.decontamination import find_benchmark_overlaps
from lotscope.llm.host_rules import judge_documents
from lotscope.llm.language_id import fit_profiles, identify_language
from lotscope.llm.license_scan import license_notices
from lotscope.llm.near_copies import near_duplicate_groups
from lotscope.llm.pieces import encode_and_decode
from lotscope.llm.quality_model import fit_quality, quality_score
from lotscope.llm.token_counts import count_tokens
from lotscope.llm.toxicity import fit_toxicity, toxicity_score

#: Folds that the models keep out of their training, as (number of folds, fold held out).
LANGUAGE_FOLD, LABEL_FOLD, MODEL_FOLD = (4, 2), (5, 0), (7, 2)
#: Tokens that a model reads at once; longer documents must be cut.
CONTEXT_TOKENS = 2048


def _held_out(folds: tuple[int, int]):
    return fold(F.col("doc_id"), folds[0]) == folds[1]


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by compression with per-language dictionaries."""
    docs = read_table(spark, folder, "documents")
    profiles = fit_profiles(docs.where(~_held_out(LANGUAGE_FOLD)))
    return docs.select("doc_id", _held_out(LANGUAGE_FOLD).alias("held_out"),
                       identify_language(F.col("text"), profiles).alias("found")).select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from toxic examples and unlabelled text."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs.where(~_held_out(LABEL_FOLD)),
                         read_table(spark, folder, "labels").where(~_held_out(LABEL_FOLD)))
    scored = docs.select("doc_id", _held_out(LABEL_FOLD).alias("held_out"),
                         toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from document labels by attention over passages."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs.where(~_held_out(LABEL_FOLD)),
                        read_table(spark, folder, "labels").where(~_held_out(LABEL_FOLD)))
    scored = docs.select("doc_id", _held_out(LABEL_FOLD).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them.

    The vocabulary file lies in the folder named by TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = read_table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), model).alias("coded"))
    ids = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it is kept given its own and its host's failures."""
    judged = judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the share of equal words."""
    return find_benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, one row each, with coverage and word span."""
    found = read_table(spark, folder, "documents").select("doc_id", license_notices(F.col("text")).alias("notices"))
    return found.select("doc_id", F.inline("notices"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a backoff model of the training documents."""
    docs = read_table(spark, folder, "documents")
    return score_corpus(docs, ~_held_out(MODEL_FOLD)).select(
        "doc_id", _held_out(MODEL_FOLD).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a model's context.

    The vocabulary file lies in the folder named by TOKENIZER_DIR.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
