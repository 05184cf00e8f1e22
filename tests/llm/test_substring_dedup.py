"""Removal of repeated passages against a plain dictionary of all 50-byte strings, on invented texts."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import substring_dedup


def plain_removal(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i : i + 50]
            first[s] = min(first.get(s, doc), doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        keep = np.ones(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc:
                keep[i : i + 50] = False
        runs = int((np.diff(np.concatenate(([1], keep.astype(int)))) == -1).sum())
        out.append((doc, len(data), bytes(np.frombuffer(data, np.uint8)[keep]), runs))
    return sorted(out)


def test_matches_plain_removal(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 20_000)
    rng = np.random.default_rng(9)
    words = [f"wörd{i}" if i % 9 == 0 else f"word{i}" for i in range(400)]
    passage = [" ".join(rng.choice(words, n)) for n in (7, 8, 9, 30, 60)]
    rows = []
    for doc in range(120):
        parts = [" ".join(rng.choice(words, rng.integers(1, 40))) for _ in range(3)]
        rows.append((doc, f" {passage[rng.integers(5)]} ".join(parts)))
    rows += [(200 + i, rows[5][1]) for i in range(20)] + [(300, "a" * 500), (301, "b" + "a" * 60), (302, "ab" * 90), (303, "ab" * 40)]
    rows += [(304, None), (305, ""), (306, "x" * 49), (5, "other text for id five " * 4), (5, rows[5][1]), (307, "long words " * 9_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    got = substring_dedup.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in got) == plain_removal(rows)


def test_runs_of_equal_bytes_around_text(spark):
    rng = np.random.default_rng(4)
    rows = []
    for doc in range(240):
        rule = ["-", " ", "=-", "ab c"][doc % 4]
        word = "".join(rng.choice(list("xyz"), rng.integers(1, 5)))
        rows.append((doc, rule * int(rng.integers(10, 50)) + word + rule * int(rng.integers(10, 50))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_dedup.remove_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in got) == plain_removal(rows)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "y" * 80), (1, "y" * 80)], "doc_id long, text string")
    assert [r.removed for r in substring_dedup.remove_repeats(docs).collect()] == [[], []]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
