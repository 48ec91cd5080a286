"""Prefix tree of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Totals over whole subtrees
are added up in bands of a fixed height: within its band a node passes its
figures to each node above it, and only the totals of band roots cross to the
band above.  Band roots form a smaller tree, which is added up the same way,
so the number of steps grows with the logarithm of the longest conversation
and no node meets more than one band of others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.session import materialize

#: Depths in a band.
BAND_HEIGHT = 8
TOTALS = ("n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """``nodes`` of the tree, and for every conversation the node at its ``end``."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's nodes: ``depth``, ``node`` (128 bits that name the first ``depth`` turns), ``parent`` and the last text's size.

    Turns are sorted and numbered in blocks, so that a conversation of any
    length is spread over tasks.  The name of a prefix is the exclusive or of
    its turns' hashes, each taken with the turn's number.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), role.asc(), text.asc()]
    rows = materialize(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "conv_id", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row"),
            F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), role, text).alias("b"),
            F.octet_length(text).cast("long").alias("n_bytes")), "turns")
    here = Window.partitionBy("conv_id", "block").orderBy("row")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def after_earlier_blocks(rows: DataFrame, total: list[Column], before: list[Column]) -> DataFrame:
        blocks = rows.groupBy("conv_id", "block").agg(*total).select(F.struct("conv_id", "block").alias("at"), *before)
        return rows.withColumn("at", F.struct("conv_id", "block")).join(blocks, "at").drop("at")

    numbered = after_earlier_blocks(rows, [F.count("*").alias("size")], [F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")])
    hashed = numbered.withColumn("depth", F.col("before") + F.row_number().over(here)).select(
        "conv_id", "block", "row", "depth", "n_bytes", *[F.xxhash64("depth", c).alias(c) for c in "ab"])
    carried = after_earlier_blocks(hashed, [F.bit_xor(c).alias(c) for c in "ab"],
                                   [F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    names = {c: F.col(f"{c}_before").bitwiseXOR(F.bit_xor(c).over(here)) for c in "ab"}
    return carried.select("conv_id", "depth", "n_bytes", F.struct(*[v.alias(c) for c, v in names.items()]).alias("node"),
                          F.struct(*[v.bitwiseXOR(F.col(c)).alias(c) for c, v in names.items()]).alias("parent"))


def _steps(lines: DataFrame, level: int, height: int) -> DataFrame:
    """From each node at a multiple of ``height ** level`` deep ``up`` to the nodes of its band, itself included.

    The root of a band also has steps ``across``, to the nodes of the band above.
    """
    unit = height ** level
    band = F.expr(f"depth div {unit * height}")
    opens = (F.col("depth") > 0) & (F.col("depth") % (unit * height) == 0)
    places = F.when(opens, F.array(F.struct(band.alias("band"), F.lit(False).alias("across")), F.struct((band - 1).alias("band"), F.lit(True).alias("across"))))
    rows = lines.where(F.col("depth") % unit == 0).select(
        "conv_id", "depth", "node", F.inline(F.coalesce(places, F.array(F.struct(band.alias("band"), F.lit(False).alias("across"))))))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = rows.withColumn("above", F.collect_list("node").over(so_far)).select("node", "across", F.explode("above").alias("up"))
    return met.where("not across or node != up").distinct()


def subtree_totals(own: DataFrame, lines: DataFrame, longest: int, height: int = BAND_HEIGHT) -> DataFrame:
    """Sums of the columns ``TOTALS`` over the subtree of every node, its top included.

    ``own`` has each node's own figures; ``lines`` has ``conv_id``, ``depth`` and
    ``node`` of enough conversations, from the root on, to reach every node;
    ``longest`` is the greatest depth.
    """
    if height < 2:
        raise ValueError("a band has two depths at least")
    sums = [F.sum(c).alias(c) for c in TOTALS]

    def passed_up(figures: DataFrame, steps: DataFrame) -> DataFrame:
        return figures.join(steps, "node").select(F.col("up").alias("node"), *TOTALS)

    levels = []
    while True:
        steps = materialize(_steps(lines, len(levels), height), "steps")
        within = materialize(passed_up(own, steps.where("not across")).groupBy("node").agg(*sums), "band-totals")
        levels.append((steps, within))
        if height ** len(levels) > longest:
            break
        own = within.join(lines.where(F.col("depth") % height ** len(levels) == 0).select("node"), "node", "left_semi")
    done = levels.pop()[1]
    for steps, within in reversed(levels):
        done = within.unionByName(passed_up(done, steps.where("across"))).groupBy("node").agg(*sums)
    return done


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> Trie:
    """The prefix tree of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow each other by ``turn``, null first, then role and
    text; null roles and texts count as empty, and turns without ``conv_id``
    form one conversation.  ``conversations`` may name more ids, whose
    conversations have no turns and end at the root.  Without any conversation
    there are no nodes.

    ``nodes`` has ``node``, ``depth``, ``parent`` (null for the root, which has
    no turn), ``conv_id`` (the smallest that starts with the node's turns),
    ``n_convs`` (how many do), ``n_children``, ``n_leaves`` (childless nodes of
    the subtree) and ``saved_tokens``: the bytes of text that a cache of
    prefixes saves in the subtree, each text being read once and not
    ``n_convs`` times.  ``ends`` has ``conv_id`` and ``node``.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("a"), zero.alias("b"))
    roots = ids.distinct().select("conv_id", zero.alias("depth"), zero.alias("n_bytes"), root.alias("node"))
    paths = materialize(_prefixes(turns).unionByName(roots, allowMissingColumns=True), "prefixes")
    deepest = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    own_end = [F.struct("conv_id", "depth").alias("at")]
    ends = materialize(paths.select("conv_id", "node", *own_end).join(deepest.select(*own_end), "at", "left_semi").select("conv_id", "node"), "ends")
    nodes = paths.groupBy("node", "parent", "depth", "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    children = paths.select("node", "parent").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, "n_children"), "nodes")
    # Of conversations with the same turns, one is enough to reach the nodes.
    tellers = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id")).select(F.struct("conv_id").alias("id"))
    lines = materialize(paths.withColumn("id", F.struct("conv_id")).join(tellers, "id", "left_semi").select("conv_id", "depth", "node"), "lines")
    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
    longest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(own, lines, longest, height)
    return Trie(nodes.drop("n_bytes").join(totals, "node"), ends)


#: Width of the ranges of ids that are written out together, so that many equal conversations are spread over tasks.
ID_RANGE = 4096


def node_table(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree's nodes, each known by its smallest conversation and its depth, with a digest of the conversations that end there."""
    trie = build_trie(turns, conversations)
    ranges = trie.ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ended = ranges.groupBy("node").agg(F.array_join(F.sort_array(F.collect_list(F.struct("range", "ids")))["ids"], ",").alias("ids"))
    parents = trie.nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.nodes.join(parents, "parent", "left").join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.sha2(F.coalesce("ids", F.lit("")).cast("binary"), 256).alias("ends_sha256"))
