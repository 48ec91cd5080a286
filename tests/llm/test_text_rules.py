"""Text operators with exact results, against brute force on small rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lotscope.llm.chat_format import format_reply_trees, read_loss_text, read_turns, reply_chains
from lotscope.llm.components import connected_components
from lotscope.llm.decontamination import drop_contaminated, find_benchmark_overlaps
from lotscope.llm.host_rules import judge_documents
from lotscope.llm.license_scan import license_notices
from lotscope.llm.near_copies import close_pairs, drop_near_duplicates, near_duplicate_groups
from lotscope.session import materialize


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_close_pairs_equal_brute_force(spark):
    rng = random.Random(1)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for b in list(bits):
        bits |= {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(4)}
    bits = sorted(bits | {0, 1, (1 << 64) - 1})
    rows = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)], "id long, bits long")
    for most in (0, 1, 2, 3):
        want = {(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= most}
        assert {(max(r), min(r)) for r in close_pairs(rows, most).collect()} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_keep_one(spark):
    rng = random.Random(2)
    base = words(rng, 400)
    text = " ".join(base)
    rows = [(3, text, "x"), (1, text.upper(), "y"), (2, " ".join(words(rng, 400)), None), (4, None, ""), (5, "", ""), (None, text, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert groups == {3: 1, 1: 1, 2: 2, 4: 4, 5: 4, None: 1}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 4, None}


def test_benchmark_passage_with_replaced_words(spark):
    rng = random.Random(3)
    item = words(rng, 40)
    changed = [w if i % 10 != 6 else "other" for i, w in enumerate(item)]
    fill = words(rng, 300)
    docs = [(1, [*fill, *item, *fill]), (2, [*fill, *changed]), (3, fill), (4, item[10:30]), (5, [*item[:6], *fill])]
    rows = [(i, " ".join(w), "n") for i, w in docs] + [(6, None, "n"), (7, "short", "n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, seed string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (10, "short")], "item_id long, text string")
    for most in (200_000, 7):
        found = find_benchmark_overlaps(documents, benchmark, most_broadcast=most).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 9), (2, 9), (4, 9)}
    assert {r["doc_id"] for r in drop_contaminated(documents, benchmark).collect()} == {3, 5, 6, 7}
    assert drop_contaminated(documents, benchmark.where("false")).count() == 7


def test_every_passage_with_a_fifth_of_its_words_replaced(spark):
    """Whole items of 10 to 20 words, at even and odd places, with each fifth or any words replaced."""
    rng = random.Random(5)
    items, docs = [], []
    for n in range(10, 21):
        for trial in range(12):
            item = words(rng, n)
            most = n // 5
            replaced = range(trial % 5, n, 5) if trial < 5 else rng.sample(range(n), most)
            changed = [w if i not in list(replaced)[:most] else "other" for i, w in enumerate(item)]
            items.append((len(items), " ".join(item)))
            docs += [(2 * len(items) - 2 + odd, " ".join([*words(rng, 30 + odd), *changed, *words(rng, 30)])) for odd in (0, 1)]
    found = find_benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i // 2) for i, _ in docs}


def test_license_notices(spark):
    rows = [(1, "x y. Released under the\nMIT license!"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "the license of the house"),
            (5, "Licensed under the new Apache License, Version 2.0")]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = {r["id"]: [tuple(n) for n in r["n"]] for r in docs.select("id", license_notices(F.col("text")).alias("n")).collect()}
    assert found == {1: [("MIT", 1.0, 2, 6)], 2: [("CC-BY-NC-4.0", 1.0, 0, 6)], 3: [], 4: [], 5: [("Apache-2.0", 8 / 9, 0, 8)]}


def test_licenses_that_differ_in_a_few_words(spark):
    """The copyright holders are made up."""
    header = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
              "Software Foundation; either version {} of the License, or (at your option) any later version.")
    clauses = ("Copyright Example Works. Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
               "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
               "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
    third = ("3. Neither the name of Example Works nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission. ")
    warranty = "THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the " \
          "above copyright notice and this permission notice appear in all copies."
    texts = [
        (header.format("program", "General Public License", "2"), "GPL-2.0"), (header.format("program", "General Public License", "3"), "GPL-3.0"),
        (header.format("library", "Lesser General Public License", "2.1"), "LGPL-2.1"), (header.format("library", "Library General Public License", "2"), "LGPL-2.0"),
        (header.format("program", "Affero General Public License", "3"), "AGPL-3.0"), (clauses + warranty, "BSD-2-Clause"), (clauses + third + warranty, "BSD-3-Clause"),
        ("Licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"), ("Licensed under the GNU General Public License, version 3", "GPL-3.0"),
        ("Licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"), ("Licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"), (isc, "ISC"),
        ("Licensed under the ISC License", "ISC"), ("Licensed under the MIT License", "MIT"), ("Licensed under the Example License", None),
        ("Licensed under CC0 1.0", "CC0-1.0"), ("Licensed under CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"), ("Licensed under CC BY 3.0", "CC-BY-3.0"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "id long, text string")
    found = {r["id"]: r["l"] for r in docs.select("id", license_notices(F.col("text"))["license"].alias("l")).collect()}
    assert found == {i: [name] if name else [] for i, (_, name) in enumerate(texts)}


def test_close_pairs_are_not_broadcast(spark):
    """A small table of fingerprints has many times as many cells."""
    rows = materialize(spark.range(100).select("id", F.xxhash64("id").alias("bits")), "fingerprints")
    assert "Broadcast" not in close_pairs(rows, 2)._jdf.queryExecution().executedPlan().toString()


def test_host_verdicts(spark):
    good = " ".join(words(random.Random(4), 80))
    rows = [(i, good, "fine") for i in range(30)] + [(100 + i, "a few words", "bad") for i in range(30)]
    rows += [(200, good, "bad"), (201, good, None), (202, None, "fine"), (203, "a b c " * 40, "fine"), (204, good + " ### $$$ %%%" * 9, "fine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    assert got[0]["kept"] and got[201]["kept"] and not any(got[i]["kept"] for i in (100, 200, 202, 203, 204))
    assert (got[203]["n_repeat_words"], got[204]["n_symbols"], got[202]["n_words"]) == (120, 81, 0)


def test_reply_tree_round_trip(spark):
    """The turns are made up and hold the template's own marks."""
    rows = [(1, 1, None, "user", "hi </turn>\n<turn>user\n", 1.0), (1, 2, 1, "assistant", "\\l\\n\\\\<turn", 0.0), (1, 3, 1, "assistant", "best", 5.0),
            (1, 4, 3, "us\ner", None, 1.0), (1, 5, 4, "assistant", "", 1.0), (2, 1, 2, "user", "circle", 1.0), (2, 2, 1, "user", "circle", 1.0)]
    tree = spark.createDataFrame(rows, "conv_id long, node_id long, parent_id long, role string, text string, score double")
    read = format_reply_trees(tree).select("leaf", "branch_rank", read_turns(F.col("formatted")).alias("t"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("l"))
    got = {r["leaf"]: (r["branch_rank"], [tuple(t) for t in r["t"]], r["l"]) for r in read.collect()}
    first = ("user", rows[0][4])
    assert got == {5: (1, [first, ("assistant", "best"), ("us\ner", ""), ("assistant", "")], "best"), 2: (2, [first, ("assistant", rows[1][4])], rows[1][4])}
    assert format_reply_trees(tree, branches=1).count() == 1
    chain = spark.createDataFrame([(7, i, "assistant", str(i)) for i in range(37)], "conv_id long, turn long, role string, text string")
    long = format_reply_trees(reply_chains(chain)).select(read_loss_text(F.col("formatted"), F.col("loss_spans"))).collect()
    assert long == [("".join(map(str, range(37))),)]


def test_turns_without_conversation_id_form_one(spark):
    """The turns are made up."""
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (1, 0, "user", "c")], "conv_id long, turn long, role string, text string")
    read = format_reply_trees(reply_chains(turns)).select("conv_id", read_turns(F.col("formatted")).alias("t"))
    assert {r["conv_id"]: [tuple(t) for t in r["t"]] for r in read.collect()} == {None: [("user", "a"), ("assistant", "b")], 1: [("user", "c")]}
