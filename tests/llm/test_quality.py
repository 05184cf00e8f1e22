"""The quality classifier: statistics, tree traversal and held-out accuracy on invented documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm import quality


def documents(n):
    rng = np.random.default_rng(6)
    words = [f"word{i}"[: 3 + i % 6] + chr(97 + i % 26) for i in range(200)]
    good = lambda: ". ".join(" ".join(rng.choice(words, 9)) for _ in range(6)) + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choice(words, 50))
    return [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(n)]


def test_statistics_do_not_depend_on_the_batch():
    texts = ["One two two.\nOne", None, "", "x", "\n", "a b", "word" * 9000, "é!", *[t for _, t, _ in documents(30)]]
    together = quality.statistics(pa.array(texts))
    apart = np.concatenate([quality.statistics(pa.array([t], pa.string())) for t in texts])
    assert np.isfinite(together).all() and together.shape == (len(texts), len(quality.STATISTICS))
    assert np.allclose(together, apart)
    assert np.allclose(together[0][[1, 2, 12]], [np.log(5), np.log(3), 0.75])


def test_held_out_accuracy_and_odd_rows(spark):
    rows = documents(600)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, ""), (None, "text"), (0, rows[0][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, 5) for i, _, q in rows] + [(9000, None, 1), (None, 1, 1), (77, 1, 2)], "doc_id long, quality int, text int")
    docs = quality.describe(docs)
    model = quality.fit_quality(docs, labels, ~quality.held_out(F.col("doc_id")))
    assert isinstance(model, quality.FlatTrees)
    scored = quality.score_quality(docs, model).withColumn("out", quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) == 604 and all(0 <= r.score <= 1 for r in scored)
    unseen = [(r.score >= quality.KEEP_FROM) == (r.doc_id % 3 > 0) for r in scored if r.out and (r.doc_id or 0) < 600]
    assert len(unseen) > 80 and np.mean(unseen) > 0.97


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = quality.describe(docs)
    model = quality.fit_quality(docs, none, F.lit(True))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5]
    assert quality.score_quality(docs.limit(0), model).count() == 0
