"""Exact top-k search by inner product with a uniform threshold in three phases.

The score of two vectors is the sum of partial scores over slices of their
dimensions.  Phase one takes each slice's list of best candidates, adds up
their full scores, and so knows a score that the k-th best surely reaches.
Phase two sends that cutoff out: a candidate that reaches it must reach an
equal share of it in at least one slice, so only such entries are collected.
Phase three adds up the missing slices of the collected entries and ranks them.

Query vectors meet candidates in a grid of blocks, so neither side is ever
held whole by a task or the driver.  Equal vectors are searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

SCALE = 1024
SLICES = 2
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192
#: Queries whose scores a task holds at once.
_CHUNK = 256


def scaled(vector: Column) -> Column:
    """floor(1024 * x) of every component; NULL if the vector is NULL or has a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Inner products by slice; floating point is used only where it is exact."""
    width = queries.shape[1]
    largest = np.abs(queries).max(initial=0).astype(float) * np.abs(candidates).max(initial=0).astype(float)
    kind = np.float64 if largest * max(width, 1) < 2**53 else np.int64
    cuts = np.linspace(0, width, SLICES + 1).astype(int)
    return [
        (queries[:, a:b].astype(kind) @ candidates[:, a:b].astype(kind).T).astype(np.int64)
        for a, b in zip(cuts[:-1], cuts[1:])
    ]


def _local_lists(k: int):
    """Phase one for one cell of the grid: full scores of the best entries of each slice."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        keys, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if queries.num_rows and candidates.num_rows:
            ids, q, c = queries.column("query").to_numpy(), _matrix(queries, "vector"), _matrix(candidates, "vector")
            most = min(k, len(c))
            for at in range(0, len(q), _CHUNK):
                parts = _partial_scores(q[at : at + _CHUNK], c)
                total = sum(parts)
                best = np.concatenate([np.argpartition(-p, most - 1, axis=1)[:, :most] for p in parts], axis=1)
                best.sort(axis=1)
                seen = np.concatenate((np.zeros((len(best), 1), bool), best[:, 1:] == best[:, :-1]), axis=1)
                keys.append(np.repeat(ids[at : at + _CHUNK], best.shape[1])[~seen.ravel()])
                scores.append(np.take_along_axis(total, best, axis=1)[~seen])
        return pa.table({"query": np.concatenate(keys), "score": np.concatenate(scores)})

    return search


def _sufficient_entries(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Phases two and three for one cell: entries over their share of the cutoff, resolved exactly."""
    found = [(np.zeros(0, np.int64),) * 3]
    if queries.num_rows and candidates.num_rows:
        ids, cutoffs = queries.column("query").to_numpy(), queries.column("cutoff").to_numpy()
        q, c = _matrix(queries, "vector"), _matrix(candidates, "vector")
        names = candidates.column("first_id").to_numpy()
        for at in range(0, len(q), _CHUNK):
            parts, cutoff = _partial_scores(q[at : at + _CHUNK], c), cutoffs[at : at + _CHUNK, None]
            row, col = np.nonzero(np.logical_or.reduce([p >= cutoff // SLICES for p in parts]))
            score = sum(p[row, col] for p in parts)
            enough = score >= cutoff[row, 0]
            found.append((ids[at + row[enough]], names[col[enough]], score[enough]))
    query, first_id, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query": query, "first_id": first_id, "score": score})


def search_top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", id_column: str = "vec_id"
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other rows, ties to the smaller id.

    Scores are inner products of the scaled integer components.  Rows without
    an id, and vectors that are NULL or hold NULL or non-finite components, take
    no part; vectors of different length are not compared.  Queries with fewer
    than k candidates get all of them.  Scores beyond 64 bits overflow.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), scaled(F.col(vector)).alias("vector"), is_query.alias("asks")
    ).where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)).checkpoint()

    # One more than k, as a query's own row is dropped from its list at the end.
    some = Window.partitionBy("vector").orderBy("vec_id")
    classes = (
        rows.select("vector", "vec_id").withColumn("_n", F.row_number().over(some)).where(F.col("_n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("first_id", F.col("ids")[0]).checkpoint()
    )
    asked = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("query")).checkpoint()
    n_queries, n_classes = asked.count(), classes.count()
    q_blocks = max(1, math.ceil(n_queries / QUERY_BLOCK))
    c_blocks = max(1, math.ceil(n_classes / CANDIDATE_BLOCK))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    width = F.size("vector").alias("width")

    def in_cells(queries: DataFrame):
        left = queries.select("*", width, F.pmod(F.xxhash64("query"), F.lit(q_blocks)).alias("qb"), spread(c_blocks).alias("cb"))
        right = classes.select("first_id", "vector", width, F.pmod(F.xxhash64("first_id"), F.lit(c_blocks)).alias("cb"), spread(q_blocks).alias("qb"))
        cell = ("width", "qb", "cb")
        return left.groupBy(*cell).cogroup(right.groupBy(*cell))

    lists = in_cells(asked).applyInArrow(_local_lists(k + 1), "query long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    cutoff = lists.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1).groupBy("query").agg(
        F.when(F.count("score") == k + 1, F.min("score")).otherwise(F.lit(-(1 << 62))).alias("cutoff")
    )
    informed = asked.join(cutoff, "query").checkpoint()
    entries = in_cells(informed).applyInArrow(_sufficient_entries, "query long, first_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = (
        entries.join(classes.select("first_id", "ids"), "first_id")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
        .join(asked, "query").select("vector", "score", "vec_id").checkpoint()
    )
    last = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.where("asks").select("vector", F.col("vec_id").alias("query_id")).distinct().join(top, "vector")
        .where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
