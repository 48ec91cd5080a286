"""Quality rules judged per host.

Simple rules find suspicious documents.  Failures are added up per host, each
host's failure rate is drawn towards the rates of all hosts by a beta prior
fitted to them, and the verdict on the host is joined back to its documents.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.common import SPACES
from lotscope.session import materialize

SYMBOLS = "#*$%&|<>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words in three-word windows that occur at least twice."""

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))

    def repeated_places(s: Column) -> Column:
        return F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])), lambda x: x["i"])

    def covered(places: Column) -> Column:
        # A window adds three words, less those it shares with the next one.
        return F.aggregate(F.transform(places, lambda p, k: F.coalesce(F.least(F.get(places, k + 1) - p, F.lit(3)), F.lit(3))),
                           F.lit(0).cast("long"), lambda total, n: total + n)

    windows_by_hash = _once(words, lambda w: F.sort_array(windows(w)))
    return _once(_once(windows_by_hash, lambda s: F.sort_array(repeated_places(s))), covered)


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts that the rules need, for columns ``doc_id``, ``text`` and ``source``.

    A null text has no words.  Words are separated by ASCII white space.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return (
        documents.select("doc_id", "source", text.alias("text"), words.alias("words"))
        .select(
            "doc_id", "source", F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("words")).alias("n_repeat_words"))
    )


def host_verdicts(failures: DataFrame, max_rate: float) -> DataFrame:
    """Verdict on every host from columns ``source`` and ``failed``.

    The prior is the beta distribution with the mean of the hosts' rates and
    their variance beyond chance: a host of few documents has a high or low
    rate by luck, and what such luck explains is taken off first.  ``host_rate``
    is the mean of a host's rate under that prior and its documents, and
    ``host_ok`` tells whether it is at most ``max_rate``.  Where chance explains
    all differences, every host has the common rate.
    """
    hosts = failures.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    spread = hosts.agg(F.avg(F.col("k") / F.col("n")).alias("m"), F.var_pop(F.col("k") / F.col("n")).alias("v"), F.avg(1 / F.col("n")).alias("luck"))
    # Hosts' rates vary by v = true + luck * (m * (1 - m) - true).
    even = F.col("m") * (1 - F.col("m"))
    true = F.try_divide(F.col("v") - F.col("luck") * even, 1 - F.col("luck"))
    # One row: the prior's mean and its weight in documents.
    prior = spread.select("m", F.when(true > 1e-9, F.greatest(even / true - 1, F.lit(0.0))).otherwise(1e9).alias("weight"))
    rate = (F.col("k") + F.col("m") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return (hosts.join(F.broadcast(prior), F.lit(True)).select("source", rate.alias("host_rate"))
            .withColumn("host_ok", F.col("host_rate") <= max_rate))


def judge_documents(documents: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_symbols: float = 0.1,
                    max_dup_lines: float = 0.3, max_rate: float = 0.5) -> DataFrame:
    """Measures, rule failures and the final verdict of every document.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated``
    of them in repeated windows.  ``junk``: over ``max_symbols`` symbols a
    word, or over ``max_dup_lines`` repeated lines a line-sized run of ten
    words.  Both count as failures of the document's host.  ``kept`` needs a
    document without failure on a host whose verdict is good.  Documents
    without a source have no host to answer for them.
    """
    measured = text_measures(documents)
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    junk = (F.col("n_symbols") > max_symbols * F.col("n_words")) | (10 * F.col("n_dup_lines") > max_dup_lines * F.col("n_words"))
    measured = materialize(measured.withColumn("base_failed", base).withColumn("junk", junk), "measures")
    hosts = host_verdicts(measured.where("source is not null").select("source", (F.col("base_failed") | F.col("junk")).alias("failed")), max_rate)
    good = ~F.col("base_failed") & ~F.col("junk") & F.coalesce("host_ok", F.lit(True))
    return measured.join(hosts, "source", "left").withColumn("kept", good)
