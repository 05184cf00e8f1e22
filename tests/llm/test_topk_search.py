"""Top-k search against all scores, on invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import topk_search


def plain_search(rows, k):
    ints = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in ints if i % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q and len(v) == len(ints[q])]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("count", [0, 1, 7, 600])
def test_matches_all_scores(spark, monkeypatch, count):
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 150)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(count)]
    if count > 100:
        for i in range(100, 300):  # many copies, some of them queries
            rows[i] = (i, rows[3][1])
        rows[11:16] = [(11, None), (12, []), (13, [1.0, None]), (14, [math.nan] * 8), (15, [math.inf] * 8)]
        rows += [(700, [0.0] * 8), (710, [-1.0] * 8), (720, [1.5] * 3), (730, [1.0] * 3)]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = topk_search.search_top_k(docs, F.col("vec_id") % 10 == 0, 5).collect()
    assert sorted(map(tuple, got)) == plain_search(rows, 5)
