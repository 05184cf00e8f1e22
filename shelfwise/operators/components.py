"""Connected components of a large graph by repeated contraction.

Every round gives the nodes a fresh random priority, lets each node join its
neighbour of lowest priority if that is below its own, follows those pointers
twice, and replaces the graph by the graph of the joined nodes.  At most half
of the nodes that still have a neighbour are expected to remain after a round,
whatever the shape of the graph, so a chain of n nodes takes about log n rounds.

All steps are aggregations and joins over the edge list.  The parent table is
stored before it is joined: a join against a plain table can be split by
adaptive execution when one node holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``edges``; root is one node of its component.

    The root is the same for all nodes of a component but otherwise arbitrary.
    Self-loops, repeated and NULL edges are ignored, so a node that only has
    such edges is missing from the result; an empty edge list gives no rows.
    """
    both = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
    graph = stored(both.union(both.select("b", "a")).distinct(), "graph")
    mapping = None
    turn = 0
    while not graph.isEmpty():
        turn += 1
        parents = _parents(graph, turn)
        mapping = parents if mapping is None else stored(_follow(mapping, parents), "roots")
        graph = stored(_contract(graph, parents), "graph")
    if mapping is None:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return mapping


def _parents(graph: DataFrame, turn: int) -> DataFrame:
    """(node, root): the node that each node of the graph joins this round."""
    priority = lambda c: F.xxhash64(F.col(c), F.lit(turn))
    best = graph.groupBy("a").agg(F.min(F.struct(priority("b").alias("p"), F.col("b").alias("b"))).alias("n"))
    root = F.when(F.col("n.p") < priority("a"), F.col("n.b")).otherwise(F.col("a")).alias("root")
    joined = stored(best.select(F.col("a").alias("node"), root), "parents")
    return stored(_follow(_follow(joined, joined), joined), "parents")


def _follow(mapping: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each root by its own parent; a root without one stays."""
    step = parents.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return mapping.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))


def _contract(graph: DataFrame, parents: DataFrame) -> DataFrame:
    """The edges between different roots."""
    left = parents.select(F.col("node").alias("a"), F.col("root").alias("ra"))
    right = parents.select(F.col("node").alias("b"), F.col("root").alias("rb"))
    return (
        graph.join(left, "a")
        .join(right, "b")
        .where(F.col("ra") != F.col("rb"))
        .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        .distinct()
    )
