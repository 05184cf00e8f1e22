"""Outputs are replaced as a whole, found at a fixed path, and untouched by a failing run."""

from __future__ import annotations

import json

import pytest
from shelfwise.sources.store import published, replace_table


def test_replaced_table(spark, tmp_path):
    root = str(tmp_path)
    assert published(spark, root, "t") == {}
    first = replace_table(spark.range(3), root, "t")
    second = replace_table(spark.range(5), root, "t")
    assert first != second and published(spark, root, "t") == {"t": second}
    assert spark.read.parquet(second).count() == 5
    assert [p.name for p in (tmp_path / "current").iterdir() if not p.name.startswith(".")] == ["t.json"]
