"""Distributed running offsets and exact quantiles against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.operators.ordering import describe_by, exact_quantiles, with_running_offset


def test_running_offset_matches_prefix_sums(spark):
    rng = np.random.default_rng(7)
    keys = [f"k{int(i)}" for i in rng.permutation(500)]
    rows = [(k, int(rng.integers(0, 5))) for k in keys]
    df = spark.createDataFrame(rows, "key STRING, w INT")
    got = {r["key"]: r["offset"] for r in with_running_offset(df, ["key"], "w", partitions=7).collect()}
    total = 0
    for k, w in sorted(rows):
        assert got[k] == total
        total += w


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(3)
    rows = [("g1", float(v)) for v in rng.integers(0, 20, 101)]
    rows += [("g2", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("g2", None)]
    rows += [("g3", 5.0)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r["g"]: r for r in exact_quantiles(df, "g", "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).collect()}
    for g in ("g1", "g2", "g3"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert got[g][name] == pytest.approx(float(np.quantile(vals, q)))
    assert (got["g2"]["q25"], got["g2"]["q50"], got["g2"]["q75"]) == (1.75, 2.5, 4.75)


def test_describe_std_needs_two_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 4.0)], "g STRING, v DOUBLE")
    got = {r["g"]: r for r in describe_by(df, "g", "v").collect()}
    assert got["a"]["std"] == pytest.approx(4.082483, abs=1e-6)
    assert got["b"]["std"] is None and got["b"]["p50"] == 4.0
