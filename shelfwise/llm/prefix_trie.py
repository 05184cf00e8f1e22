"""The trie of conversations that begin alike: what they share, and how many tokens sharing would save.

Identical conversations collapse into one weighted sequence.  Sequences that no other one
continues are the leaves.  Each prefix then adds up the weights of the sequences that run through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.mixing import word_count
from shelfwise.llm.ordered import in_order, running_totals

#: What identifies a node: its depth and a 128-bit digest of its turns.
NODE = ["depth", "high", "low"]


def prefixes(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to: conv_id, NODE, the parent's digest, ``words`` of the turn and of those ``before`` it.

    A digest combines hashes of the turns and their places, so it adds up in parts and a long
    conversation spreads over many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, 64).alias("start"),
        *[F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in enumerate(("_h", "_l"))],
        word_count(text).cast("long").alias("words"),
    )
    rows = in_order(short, F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("_h"))
    numbered = running_totals(rows.drop("start", "role", "turn"), "conv_id", {"depth": (F.sum, F.lit(1))})
    placed = numbered.withColumns({name: F.xxhash64("depth", name) for name in ("_h", "_l")})
    summed = running_totals(placed, "conv_id", {"high": (F.bit_xor, F.col("_h")), "low": (F.bit_xor, F.col("_l")), "_upto": (F.sum, F.col("words"))})
    return summed.select(
        "conv_id",
        *NODE,
        F.col("high").bitwiseXOR(F.col("_h")).alias("parent_high"),
        F.col("low").bitwiseXOR(F.col("_l")).alias("parent_low"),
        "words",
        (F.col("_upto") - F.col("words")).alias("before"),
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    Nodes: NODE; ``conv_id``, the smallest one that runs through; ``parent_conv_id``, the same of the
    parent (NULL at the root); ``n_convs`` running through; ``n_children``; ``n_leaves`` below or here;
    ``saved_tokens``, the words that need no second reading if each node of the subtree is read once.
    Ends: conv_id with the NODE of its last turn.

    ``conversations`` lists every conv_id, also those without turns, which end at the root; without
    it they are those of ``turns``.  Turns are ordered by number (NULL first), equal numbers by role
    and text.  NULL roles and texts count as empty.  Rows without conv_id are left out, other columns
    ignored.  Without conversations there is no root.
    """
    paths = prefixes(turns.where("conv_id IS NOT NULL")).checkpoint()
    listed = (turns if conversations is None else conversations).select("conv_id").where("conv_id IS NOT NULL").distinct()
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE, (F.col("before") + F.col("words")).alias("total")), "depth").alias("_last"))
    ends = listed.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"_last.{c}", F.lit(0)).cast("long").alias(c) for c in [*NODE, "total"]]
    ).checkpoint()

    # One conversation stands for all that are identical to it.
    sequences = ends.groupBy(*NODE, "total").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    sequences = sequences.withColumnRenamed("depth", "length").checkpoint()
    short = sequences.select("conv_id", "length", "total", "weight")
    zero = F.lit(0).cast("long")
    roots = short.select("*", *[zero.alias(c) for c in [*NODE, "parent_high", "parent_low", "words", "before"]])
    shared = short.join(paths, "conv_id").unionByName(roots).checkpoint()

    continued = shared.where("depth < length").select(*NODE).distinct()
    leaves = sequences.withColumnRenamed("length", "depth").join(continued, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("parent_high", "parent_low", "before")],
        F.sum(F.col("weight") * (F.col("total") - F.col("before"))).alias("_read"),
    ).checkpoint()

    # A node's words are counted once, on the path of its smallest conversation.  Such a path owns
    # its nodes from some depth on, so what it adds to a subtree starts there at the earliest.
    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("_from"))
    paid = shared.join(owned.join(leaves, "conv_id", "left"), "conv_id", "left").groupBy(*NODE).agg(
        F.sum(F.col("total") - F.greatest("before", F.coalesce("_from", "total"))).alias("_once"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
    )
    above = [(F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(paid, NODE).join(children, NODE, "left").join(parents, ["depth", "parent_high", "parent_low"], "left")
    return trie.select(
        *NODE,
        "conv_id",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        (F.col("_read") - F.col("_once")).alias("saved_tokens"),
    ), ends.drop("total")
