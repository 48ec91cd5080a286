"""Chat training examples from trees of replies.

Every path from a first message to a message without reply is a conversation.
Paths are found by self-joins whose reach doubles each time, ranked by the
mean score of their messages and written as one string each.  Only built-in
Spark functions are used.

A turn is written as ``<turn>role``, a line break, its text and ``</turn>``
with a line break.  Inside roles and texts a backslash is doubled, and
``<turn`` and ``</turn`` have their first character replaced by ``\\l``; line
breaks in roles become ``\\n``.  So no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.session import materialize

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    """Text in which no turn mark occurs."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<turn"), F.lit("\\lturn")), F.lit("</turn"), F.lit("\\l/turn"))


def escape_role(role: Column) -> Column:
    """Role name in which neither a turn mark nor a line break occurs."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape(text: Column) -> Column:
    """The text or role that was escaped."""
    parts = F.split(text, r"\\\\")  # doubled backslashes, from the left
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n"))), "\\")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Messages of every root-to-leaf path: ``conv_id``, ``leaf``, ``node_id`` and ``height`` above the leaf.

    ``messages`` has ``conv_id`` (never null), ``node_id`` (distinct within a
    conversation) and ``parent_id``, null for first messages.  A reply to an unknown message
    counts as a first message.  Replies in a circle lead to no leaf and are
    left out, as does what hangs below them.
    """
    nodes = messages.select("conv_id", "node_id", "parent_id")
    ids = nodes.select("conv_id", F.col("node_id").alias("parent_id"))
    jumps = materialize(nodes.join(ids, ["conv_id", "parent_id"]).select("conv_id", "node_id", F.col("parent_id").alias("up")), "jumps")
    leaves = nodes.join(jumps.select("conv_id", F.col("up").alias("node_id")), ["conv_id", "node_id"], "left_anti")
    reached = leaves.select("conv_id", F.col("node_id").alias("leaf"), "node_id", F.lit(0).cast("long").alias("height"))
    largest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < largest:  # no path is longer than its conversation
        higher = reached.join(jumps, ["conv_id", "node_id"]).select("conv_id", "leaf", F.col("up").alias("node_id"), (F.col("height") + step).alias("height"))
        reached = materialize(reached.unionByName(higher), "paths")
        step *= 2
        if step < largest:
            onward = jumps.select("conv_id", F.col("node_id").alias("up"), F.col("up").alias("next"))
            jumps = materialize(jumps.join(onward, ["conv_id", "up"]).select("conv_id", "node_id", F.col("next").alias("up")), "jumps")
    roots = nodes.join(ids, ["conv_id", "parent_id"], "left_anti").select("conv_id", "node_id")
    rooted = reached.join(roots, ["conv_id", "node_id"]).select("conv_id", "leaf")
    return reached.join(rooted, ["conv_id", "leaf"])


def format_reply_trees(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Write each path of a reply tree as one conversation.

    ``messages`` has ``conv_id``, ``node_id``, ``parent_id``, ``role``,
    ``text`` and ``score``; null roles and texts count as empty, null scores
    as zero.  Messages without ``conv_id`` form one conversation.  ``branches`` limits the paths of a conversation to the best ones
    (ties: the smaller leaf).  Returns ``conv_id``, ``leaf``, ``branch_rank``
    from 1, ``branch_score``, ``formatted`` and ``loss_spans``: 0-based start and
    length, in characters of ``formatted``, of each assistant text.
    """
    messages = messages.withColumn("conv_id", F.struct(F.col("conv_id").alias("id")))  # equal in joins also when the id is null
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = reply_paths(messages).join(
        messages.select("conv_id", "node_id", role.alias("role"), F.coalesce("score", F.lit(0.0)).alias("score"),
                        F.concat(F.lit(OPEN), escape_role(role), F.lit("\n")).alias("head"), escape(text).alias("body")),
        ["conv_id", "node_id"])
    so_far = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("height"))
    size = F.length("head") + F.length("body") + len(CLOSE)
    placed = turns.withColumn("start", F.sum(size.cast("long")).over(so_far) - F.length("body") - len(CLOSE))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("body").cast("long").alias("length")))
    paths = placed.groupBy("conv_id", "leaf").agg(
        F.avg("score").alias("branch_score"),
        F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("place"), F.concat("head", "body", F.lit(CLOSE)).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"))
    best_first = Window.partitionBy("conv_id").orderBy(F.desc("branch_score"), "leaf")
    ranked = paths.withColumn("branch_rank", F.row_number().over(best_first))
    if branches is not None:
        ranked = ranked.where(F.col("branch_rank") <= branches)
    return ranked.select(F.col("conv_id.id").alias("conv_id"), "leaf", "branch_rank", "branch_score", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """Array of the turns, with ``role`` and ``text``, of a formatted conversation."""
    blocks = F.filter(F.split(formatted, CLOSE), lambda b: b != "")
    return F.transform(blocks, lambda b: F.struct(
        unescape(F.substr(F.substring_index(b, "\n", 1), F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(b, F.length(F.substring_index(b, "\n", 1)) + 2)).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separator."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each replying to the one before.

    Rows of a turn that repeats follow each other by role and text; rows
    without a turn come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node_id"))
    return numbered.withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1)).withColumn("score", F.lit(0.0))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations, read the result back and return digests of what was read."""
    read = format_reply_trees(reply_chains(turns)).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
                       "formatted_chars")
