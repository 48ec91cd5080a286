"""Preparation of a training corpus from the documents table.

Each stage takes all documents that the one before kept, is written as Parquet
in the session's checkpoint folder and read from there by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope.llm.common import read_table
from lotscope.llm.decontamination import drop_contaminated
from lotscope.llm.language_id import fit_profiles, identify_language
from lotscope.llm.near_copies import drop_near_duplicates
from lotscope.llm.pieces import encode_and_decode
from lotscope.llm.toxicity import fit_toxicity, toxicity_score
from lotscope.session import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    profiles = fit_profiles(docs)
    judged = docs.withColumn("__found", identify_language(F.col("text"), profiles))
    return judged.where("not __found.rejected").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("__score", toxicity_score(F.col("text"), model)).where("__score < 0.5").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", encode_and_decode(F.col("text"), model).alias("coded")).select("doc_id", "coded.*")


STAGES = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_copy),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
