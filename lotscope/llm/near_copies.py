"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into 32 segments of two, and the number of set
bits in each segment makes it a point on a grid.  The Manhattan distance of
two points never exceeds the number of bits in which the fingerprints differ,
so a range join on the grid finds every close pair; the bits then decide.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.llm.components import connected_components
from lotscope.session import materialize

#: Shingles whose bits are counted at a time.
_STRETCH = 1 << 16
#: Low bit of each two-bit segment.
_LOW = 0x5555555555555555
#: The grid's coordinates are joined in groups of four, one byte each.
_GROUPS = 8


def _simhash(text: str, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text; a bit is set if over half the shingle hashes have it."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _STRETCH):
        spans = zip(starts[i:i + _STRETCH].tolist(), ends[i:i + _STRETCH].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """SimHash fingerprint of whole texts as a long.

    A-Z are lower-cased and words separated by ASCII white space; a text with
    fewer words than a shingle is one shingle.  Null and empty texts have
    fingerprint zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return fingerprint.asNondeterministic()(text)


def _segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment in unary (0, 1 or 3), so that differing
    bits of two such values add up to their Manhattan distance."""
    shifted = F.shiftrightunsigned(bits, 1)
    low = bits.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW))
    high = bits.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW))
    return low.bitwiseOR(F.shiftleft(high, 1))


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has columns ``id`` and ``bits``, every value of ``bits``
    once; the result has columns ``a`` and ``b`` with the ids.  Points within
    Manhattan distance d agree in all but d of the eight coordinate groups,
    so each point enters one grid cell for every choice of d groups to ignore.
    The cells, many times the input, are always shuffled: Spark takes them for
    as small as the input and would broadcast them through the driver.
    """
    if not 0 <= max_bits < _GROUPS:
        raise ValueError(f"max_bits must lie between 0 and {_GROUPS - 1}")
    keep = []
    for ignored in combinations(range(_GROUPS), max_bits):
        mask = sum(0xFF << 8 * g for g in range(_GROUPS) if g not in ignored)
        keep.append(mask - (1 << 64) if mask >> 63 else mask)
    cells = (
        fingerprints.withColumn("point", _segment_counts(F.col("bits")))
        .select("id", "bits", "point", F.posexplode(F.array(*map(F.lit, keep))).alias("choice", "mask"))
        .withColumn("cell", F.col("point").bitwiseAND(F.col("mask")))
        .drop("mask")
    )
    a, b = cells.alias("a"), cells.alias("b")
    near = F.bit_count(F.col("a.point").bitwiseXOR(F.col("b.point"))) <= max_bits
    exact = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits
    return (
        a.join(b.hint("merge"), (F.col("a.choice") == F.col("b.choice")) & (F.col("a.cell") == F.col("b.cell"))
               & (F.col("a.bits") < F.col("b.bits")) & near & exact)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents (doc_id, text) linked by close fingerprints.

    Returns ``doc_id``, ``bits`` (the fingerprint) and ``component_id``, the
    smallest id reachable over links.  Equal fingerprints are one node, so
    copies are never paired with each other.  A row without id joins the group
    of its fingerprint; other columns of the input are ignored.
    """
    marked = materialize(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("bits")), "fingerprints")
    nodes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "nodes")
    joined = connected_components(close_pairs(nodes.where("id is not null"), max_bits))
    groups = nodes.join(joined, nodes.id == joined.node, "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Columns are those of the input.  Rows without id stay, and so do rows that
    repeat the id of a kept document.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    removed = groups.where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(removed, "doc_id", "left_anti").select(documents.columns)
