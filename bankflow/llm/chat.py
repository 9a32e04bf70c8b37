"""Reply trees formatted as training conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bankflow.operators.ranking import top_n_per_key
from bankflow.session import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without any control string: ``<|`` gets a backslash, as does ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role on one line: line breaks and backslashes are written as ``\\n`` and ``\\b``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    """The role that :func:`escape_role` was given."""
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def jump_tables(spark: SparkSession, messages: DataFrame) -> list[DataFrame]:
    """Ancestors of every message at distance 1, 2, 4, 8 and so on, one table for each distance.

    Each table joins the one before with itself, so a chain of n replies takes log2(n)
    joins.  ``total`` and ``depth`` add up the scores and replies that the jump passes.
    A table lists only jumps that stay inside the tree; the last one is empty.
    """
    parents = messages.select("tree", F.col("id").alias("up"))
    jumps = messages.select("tree", "id", F.col("parent").alias("up")).join(parents, ["tree", "up"])
    tables, rounds = [stored(spark, jumps.select("tree", "id", "up"), "chat-jumps")], messages.count().bit_length()
    # A reply cycle never runs out of ancestors; a tree can't be deeper than its messages are many.
    while not tables[-1].isEmpty() and len(tables) <= rounds:
        near, far = tables[-1].alias("near"), tables[-1].alias("far")
        on = (F.col("near.tree") == F.col("far.tree")) & (F.col("near.up") == F.col("far.id"))
        tables.append(stored(spark, near.join(far, on).select("near.tree", "near.id", "far.up"), "chat-jumps"))
    return tables


def along_paths(leaves: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Every message on the way from each leaf to its root: tree, leaf, id and ``back``, the distance from the leaf.

    The distance is built from powers of two, so each ancestor comes up once.  Each power is
    one join that returns a message and its ancestor together: a union of the two would
    repeat the plan so far, and double it with every power.
    """
    path = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("back"))
    for power, jumps in reversed(list(enumerate(tables))):
        here = F.struct("id", "back")
        further = F.struct(F.col("up").alias("id"), (F.col("back") + (1 << power)).alias("back"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, further))
        path = path.join(jumps, ["tree", "id"], "left").select("tree", "leaf", F.inline(both))
    return path


def best_paths(spark: SparkSession, messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` best root-to-leaf paths of every reply tree, message by message.

    ``messages`` has tree, id, parent, score, role and text; (tree, id) is unique.
    A message whose parent is null or missing starts a path.  Paths are ranked by
    mean score, a null score counting as 0, then by leaf id.  Messages in a reply
    cycle have no root and are left out.

    Returns tree, rank (from 1), back (distance from the leaf), role and text.
    """
    links = stored(spark, messages.select("tree", "id", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "chat-links")
    tables = [t for t in jump_tables(spark, links) if not t.isEmpty()]
    replied = links.select("tree", F.col("parent").alias("id")).filter("id is not null").distinct()
    leaves = links.join(replied, ["tree", "id"], "left_anti")
    path = stored(spark, along_paths(leaves, tables), "chat-paths")
    rated = path.join(links.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    chosen = top_n_per_key(rated, ["tree"], [F.col("score").desc(), F.col("leaf")], per_tree).select("tree", "leaf", "rank")
    return path.join(chosen, ["tree", "leaf"]).join(messages.select("tree", "id", "role", "text"), ["tree", "id"]).select("tree", "rank", "back", "role", "text")


def format_paths(paths: DataFrame, learn: str = "assistant") -> DataFrame:
    """One conversation per path: tree, rank, formatted, segments.

    Every turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line
    break.  Control strings inside roles and texts are escaped.  Null roles and texts
    count as empty.  ``segments`` cuts ``formatted`` into pieces (text, loss); the loss
    is taken on the texts of the role ``learn`` only.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("at"), role.alias("role"), text.alias("text"))))
    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss") if isinstance(loss, bool) else loss.alias("loss"))
    segments = F.flatten(F.transform(turns, lambda t: F.array(
        piece(F.concat(F.lit(TURN_START), escape_role(t["role"]), F.lit("\n")), False),
        piece(escape(t["text"]), t["role"] == learn),
        piece(F.lit(TURN_END + "\n"), False),
    )))
    grouped = paths.groupBy("tree", "rank").agg(segments.alias("segments"))
    return grouped.select("tree", "rank", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p, i: i > 0)
    ending = len(TURN_END) + 1

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        start = F.length(role) + 2
        return F.struct(
            unescape_role(role).alias("role"),
            unescape(F.substring(piece, start, F.length(piece) - start - ending + 1)).alias("text"),
        )

    return F.transform(pieces, turn)


def learnt_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def replies_in_turn(conversations: DataFrame) -> DataFrame:
    """Linear chats (conv_id, turn, role, text) as reply trees: each turn answers the one before.

    Rows of one conversation that share a turn number follow in order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    at = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree"), at.alias("id"), (at - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )


def conversation_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return counts and SHA-256 digests of turns and learnt text."""
    messages = stored(spark, replies_in_turn(conversations), "chat-messages")
    done = format_paths(best_paths(spark, messages)).withColumn("turns", parse_turns(F.col("formatted"))).withColumn("learnt", learnt_text(F.col("segments")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
