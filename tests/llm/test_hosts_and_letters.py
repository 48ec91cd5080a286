"""Host rates, rule measures against brute force, and what counts as a letter."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lotscope.llm.host_rules import host_verdicts, text_measures
from lotscope.llm.language_id import fit_profiles, identify_language


def test_small_hosts_lie_near_the_common_rate(spark):
    rows = [(f"h{i}", i % 5 < 2) for i in range(1000)]
    rates = [r["host_rate"] for r in host_verdicts(spark.createDataFrame(rows, "source string, failed boolean"), 0.5).collect()]
    assert len(rates) == 1000 and all(abs(r - 0.4) < 0.01 for r in rates)


def test_large_hosts_keep_their_own_rate(spark):
    rows = [(f"bad{i}", k < 180) for i in range(3) for k in range(200)] + [(f"good{i}", k < 10) for i in range(7) for k in range(200)] + [("new", True)]
    got = {r["source"]: r for r in host_verdicts(spark.createDataFrame(rows, "source string, failed boolean"), 0.5).collect()}
    assert abs(got["bad0"]["host_rate"] - 0.9) < 0.02 and not got["bad0"]["host_ok"]
    assert abs(got["good0"]["host_rate"] - 0.05) < 0.02 and got["good0"]["host_ok"]
    assert 0.4 < got["new"]["host_rate"] < 0.9  # one document tells less than two hundred


def measures(text: str) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    rng = random.Random(11)
    texts = ["", " \n ", "a", "a a a a", "é x # |", "long " * 30000, *["".join(rng.choice("ab#é \n\t") for _ in range(rng.randrange(300))) for _ in range(80)]]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)] + [(-1, None, "s")], "doc_id long, text string, source string")
    got = {r["doc_id"]: tuple(r)[2:] for r in text_measures(docs).collect()}
    assert got == {-1: (0,) * 5} | {i: measures(t) for i, t in enumerate(texts)}


def test_number_signs_are_no_letters(spark):
    rows = [(i, "the cat sat on the mat and saw the dog " * 5, "en") for i in range(5)] + [(9, "der Hund und die Katze auf der Matte " * 5, "de")]
    profiles = fit_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([("½ ² Ⅷ 12_",), ("the dog ½",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.coalesce(1).select(identify_language(F.col("text"), profiles)["lang_pred"]).collect()] == ["und", "en", "und", "und"]
