"""Periodic runs, conversation tries and token counts against brute force on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotscope.llm.conversation_trie import build_trie, node_table
from lotscope.llm.periodic_runs import lyndon_lengths, repeated_runs, run_digests
from lotscope.llm.token_counts import count_tokens


def longest_lyndon(s: list[int]) -> list[int]:
    return [next((j for j in range(i + 1, len(s)) if s[i:] > s[j:]), len(s)) - i for i in range(len(s))]


def all_runs(s: list[str], min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(s)):
        equal = [i + p < len(s) and s[i] == s[i + p] for i in range(len(s))]
        i = 0
        while i < len(s):
            j = i
            while equal[j]:
                j += 1
            if j - i + p >= max(min_length, min_exponent * p) and j > i:
                found.setdefault((i, j - i + p), p)  # the smallest period of a stretch comes first
            i = j + 1
    return sorted((i, n, p) for (i, n), p in found.items())


def test_lyndon_lengths_equal_brute_force():
    rng = random.Random(5)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 50))]
        assert lyndon_lengths(np.array(s)).tolist() == longest_lyndon(s)


@pytest.mark.parametrize(("min_length", "min_exponent"), [(24, 3), (1, 2), (7, 4)])
def test_runs_equal_brute_force(spark, min_length, min_exponent):
    rng = random.Random(6)
    texts = [[], ["a"], ["a"] * 30, list("abcab" * 20), list("abc" * 9 + "d" + "abc" * 9), list("ab" * 3000)]
    for _ in range(60):
        texts.append([w for _ in range(6) for w in [rng.choice("abc") for _ in range(rng.randrange(1, 9))] * rng.randrange(1, 8)])
    rows = [(i, " \t".join(s)) for i, s in enumerate(texts)] + [(-1, None), (-2, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", repeated_runs(F.col("text"), min_length, min_exponent).alias("found")).collect()}
    assert (got[-1]["runs"], got[-1]["collapsed"]) == (got[-2]["runs"], got[-2]["collapsed"]) == ([], "")
    for i, s in enumerate(texts):
        if len(s) > 1000:
            assert [tuple(r) for r in got[i]["runs"]] == [(0, len(s), 2)] and got[i]["collapsed"] == "a b"
            continue
        runs = all_runs(s, min_length, min_exponent)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(s) if not any(a + p <= k < a + n for a, n, p in runs))


def test_most_repetitive_run_is_told(spark):
    text = " ".join(list("ab" * 20) + ["x"] + list("abcd" * 10) + ["y"] + list("cd" * 20))
    rows = [(1, text, "z"), (1, text, None), (2, "", "z")]
    got = run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs string")).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in got] == [(1, 3, 0, 40, 2, 20000)] * 2 + [(2, 0, None, None, None, None)]
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Made-up conversations with shared openings, an empty text, repeated turns and a long one.
TALKS = {3: ["hi", "yes", "ok"], 1: ["hi", "yes", "no"], 5: ["hi", "yes", "ok"], 2: ["hi"], 9: [""] * 40, 8: [""] * 40 + ["é"], None: ["hi", "yes"]}


@pytest.mark.parametrize("height", [2, 3, 8])
def test_trie_equals_brute_force(spark, height):
    rows = [(c, t, None if t % 2 else "user", text or None, 0) for c, texts in TALKS.items() for t, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    more = spark.createDataFrame([(7,), (2,)], "conv_id long")
    talks = {**TALKS, 7: []}
    members = {}
    for c, texts in talks.items():
        for d in range(len(texts) + 1):
            members.setdefault(tuple(texts[:d]), []).append(c)
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    childless = {n for n in members if len(below[n]) == 1}
    def saved(n):
        return (len(members[n]) - 1) * len(n[-1].encode()) if n else 0
    want = sorted((min(c for c in cs if c is not None), len(n), len(cs), sum(len(m) == len(n) + 1 for m in below[n]),
                   sum(m in childless for m in below[n]), sum(map(saved, below[n]))) for n, cs in members.items())
    nodes = build_trie(turns, more, height).nodes
    assert sorted(map(tuple, nodes.select("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens").collect())) == want


def test_conversations_that_end_at_a_node(spark):
    turns = spark.createDataFrame([(c, 0, "user", "hi") for c in (9, 10000, 11, 2)], "conv_id long, turn int, role string, text string")
    got = node_table(turns).where("depth = 1").select("parent_conv_id", F.col("ends_sha256") == F.sha2(F.lit("2,9,11,10000").cast("binary"), 256)).collect()
    assert [tuple(r) for r in got] == [(2, True)]
    assert node_table(turns.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(7)
    texts = ["", " ", "Hello, world! It's 2024.", "a<|endoftext|>b <|startoftext|><|endoftext|>", "ΑΣ İstanbul é", "a\x1cb!\x1c!\x85\xa0x",
             "x" * 20000, "abcd" * 9000 + "?!", "word\n\n\tword  word"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(1, 0x3000), rng.randrange(0xE000, 0x10FFFF)])) for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(-1, None, None)], "doc_id long, text string, count string")
    library = Tokenizer.from_file(file)
    counted = count_tokens(docs, file)
    assert counted.columns == ["doc_id", "text", "count", "n_tokens"]
    assert {r["doc_id"]: r["n_tokens"] for r in counted.collect()} == {-1: 0} | {
        i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), file).count() == 0
