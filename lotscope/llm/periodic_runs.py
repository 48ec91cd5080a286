"""Stretches of text that repeat themselves word by word.

A run is a maximal stretch of words with a smallest period.  Each run holds a
Lyndon word as long as its period, under the order of words or its reverse, so
all runs follow from the longest Lyndon word at every position.  These come
from the first phase of Baier's suffix sorting, which groups suffixes by just
that word: groups are taken from the largest down, and each suffix lengthens
the nearest one before it that lies in a smaller group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.common import slices

RUNS_TYPE = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position."""
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    first = np.searchsorted(ordered, ordered)
    n = len(symbols)
    place, group = np.empty(n, np.int64), np.empty(n, np.int64)
    place[order], group[order] = np.arange(n), first
    size = np.bincount(first, minlength=n).tolist()  # of the group that starts at a place of ``order``
    order, place, group = order.tolist(), place.tolist(), group.tolist()
    length, lower = [1] * n, [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        members = order[start:end] if end - start == 1 else sorted(order[start:end])
        width, nearest = length[members[0]], []
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = lower[p]
            lower[i] = p
            if p >= 0:
                nearest.append(p)
        end = start
        by_count: dict[int, list[int]] = {}
        for p, count in Counter(nearest).items() if len(nearest) > 1 else ((p, 1) for p in nearest):
            by_count.setdefault(count, []).append(p)
        # Suffixes that were hit more often are larger: they go to the end of their group first.
        for count in sorted(by_count, reverse=True):
            hit = by_count[count]
            for p in hit:
                length[p] += count * width
                old = group[p]
                size[old] -= 1
                slot, last = place[p], old + size[old]
                other = order[last]
                order[slot], order[last] = other, p
                place[other], place[p] = slot, last
            new = [group[p] + size[group[p]] for p in hit]
            for p, g in zip(hit, new):
                group[p] = g
                size[g] += 1
    return np.array(length, np.int64)


class _Equality:
    """Names for the stretches of each power-of-two length: equal names, equal words."""

    def __init__(self, symbols: np.ndarray):
        self.names = [pd.factorize(symbols)[0].astype(np.int32)]
        width = 1
        while 2 * width <= len(symbols):
            left, right = self.names[-1][:-width].astype(np.int64), self.names[-1][width:]
            names = pd.factorize(left * len(symbols) + right)[0].astype(np.int32)
            if names.max(initial=-1) == len(names) - 1:
                break  # all differ, and so do longer ones
            self.names.append(names)
            width *= 2

    def extend(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on, forwards (step 1) or backwards (-1)."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, width = self.names[level], 1 << level
            going = np.ones(len(a), bool)
            while going.any():  # only the longest level can match more than once
                x, y = a + step * total, b + step * total
                if step < 0:
                    x, y = x - width + 1, y - width + 1
                inside = going & (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names))
                going = inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)])
                total += going * width
        return total


def find_runs(symbols: np.ndarray, owner: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Runs of many texts at once: rows of start, length and period.

    ``symbols`` numbers the words of all texts, ``owner`` their text.  Starts
    are places in ``symbols``.
    """
    # In a run long enough, every window of this many words occurs again one period on or back.
    most = min_length // min_exponent  # the longest period that leaves the least length as it is
    window = min(min_length - 2 * most, (min_exponent - 2) * (most + 1)) + 1
    if len(symbols) < max(window, min_length):
        return np.zeros((0, 3), np.int64)
    places = len(symbols) - window + 1
    mixed = owner[:places].astype(np.uint64)
    for k in range(window):
        mixed = (mixed ^ symbols[k:k + places].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    again = pd.Series(mixed).duplicated(keep=False).to_numpy() & (owner[:places] == owner[window - 1:])
    edges = np.zeros(len(symbols) + 1, np.int64)
    edges[:places] += again
    edges[window:] -= again
    covered = np.cumsum(edges[:-1]) > 0
    begins = covered & np.concatenate([[True], ~covered[:-1] | (owner[1:] != owner[:-1])])
    starts = np.flatnonzero(begins)
    lengths = np.bincount(np.cumsum(begins)[covered] - 1, minlength=len(starts))
    starts, lengths = starts[lengths >= min_length], lengths[lengths >= min_length]
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    # Lay the stretches end to end, each closed by a mark that is smaller than all words.
    ends = np.cumsum(lengths + 1)
    origin = np.arange(ends[-1]) + np.repeat(starts - ends + lengths + 1, lengths + 1)
    marks = ends - 1
    words = symbols[np.minimum(origin, len(symbols) - 1)].astype(np.int64)
    apart = words.copy()
    apart[marks] = -1 - np.arange(len(marks))
    equal = _Equality(apart)
    found = []
    for ordered in (words + 1, words.max() - words + 1):
        ordered[marks] = 0
        period = lyndon_lengths(ordered)
        # A run's first such word, its very first place aside, leaves this many words that equal those one period on.
        more = (min_exponent - 2) * period
        x = np.flatnonzero((ordered > 0) & (np.arange(len(words)) + more > 0))
        x = x[x + more[x] + period[x] <= len(words)]
        x = x[apart[x + more[x] - 1] == apart[x + more[x] + period[x] - 1]]
        ahead = equal.extend(x, x + period[x], 1)
        x, ahead = x[ahead >= more[x]], ahead[ahead >= more[x]]
        p = period[x]
        back = equal.extend(x - 1, x + p - 1, -1)
        length = back + p + ahead
        wanted = length >= np.maximum(min_length, min_exponent * p)
        found.append(np.stack([origin[(x - back)[wanted]], length[wanted], p[wanted]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def repeated_runs(text: Column, min_length: int = 24, min_exponent: int = 3) -> Column:
    """Struct column with the runs of whole texts, and the texts with each run cut to one period.

    ``runs`` lists ``start`` (0-based word number), ``length`` and ``period``
    of every run of at least ``min_length`` words and ``min_exponent`` periods
    (2 at least), by start and then period.  Words stand between ASCII white space and
    must be equal in every character.  ``collapsed`` holds the words that lie
    in the first period of every run they belong to, and those in no run,
    joined by one blank.  Null and empty texts have no runs and collapse to
    empty text.  A text is worked on whole; repetitive stretches take a few
    hundred bytes of memory a word.
    """
    if min_exponent < 2 or min_length < 1:
        raise ValueError("runs have two periods and one word at least")

    @F.arrow_udf(RUNS_TYPE)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_runs_of_texts(part, min_length, min_exponent) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else _runs_of_texts(batch, min_length, min_exponent)

    return find.asNondeterministic()(text)  # run once a text, however often its result is used


def _runs_of_texts(texts: pa.Array, min_length: int, min_exponent: int) -> pa.StructArray:
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    symbols = words.dictionary_encode().indices.to_numpy()
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    runs = find_runs(symbols, owner, min_length, min_exponent)
    start, length, period = runs.T
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    counts = np.concatenate([[0], np.cumsum(kept)])[first]
    left = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), words.filter(pa.array(kept)))
    text_of = owner[start] if len(start) else np.zeros(0, np.int64)
    rows = pa.StructArray.from_arrays([pa.array(start - first[text_of]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of, np.arange(len(texts) + 1)), pa.int32()), rows)
    return pa.StructArray.from_arrays([found, pc.binary_join(left, " ")], names=["runs", "collapsed"])


def run_digests(docs: DataFrame) -> DataFrame:
    """The most repetitive run of every document, with digests of all its runs and of its collapsed text."""
    found = docs.select("doc_id", repeated_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.before")).alias("start"), "best.length",
        (-F.col("best.shorter")).alias("period"), F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
