"""Version sketches against plain set comparison of passages."""

import numpy as np
import pyarrow as pa

from shelfwise.llm import paragraph_sketch as sketch


def texts(n=120):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(500)]
    made = [" ".join(rng.choice(words, rng.integers(1, 900))) for _ in range(n)]
    return [None, "", " ", "one", "same\nsame\nsame", "é" * 3000, *made]


def test_likeness_is_that_of_the_passage_sets():
    left = texts()
    right = [None, "x", "", "one", "same", *[(t or "")[: len(t or "") // 2] + " other words here" for t in left[5:]]]
    a, b = (sketch.passage_digests(pa.array(t)) for t in (left, right))
    got = sketch.likeness(a, b, len(left))
    for i in range(len(left)):
        x, y = set(a[1][a[0] == i].tolist()), set(b[1][b[0] == i].tolist())
        assert np.isclose(got[i], 2 * len(x & y) / (len(x) + len(y)) if x | y else 1.0)


def test_columns_and_equal_texts(spark):
    rows = [(i, t, t, "quite another text") for i, t in enumerate(texts(20))]
    versions = spark.createDataFrame(rows, "doc_id long, text string, same string, fingerprint string")
    got = sketch.compare_versions(versions, "text", {"same": "same", "other": "fingerprint"}, ["doc_id"]).collect()
    assert len(got) == len(rows)
    assert all(r.near_same == 1.0 and r.fingerprint == r.same_fingerprint and r.near_other < 0.1 for r in got)
    assert sketch.compare_versions(versions.limit(0), "text", {"same": "same"}, ["doc_id"]).count() == 0
