"""The whole pipeline over a small table with copies, poor texts and odd rows, all made up for the test."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_stages_take_effect(spark, tmp_path):
    good = lambda i: ". ".join(f"This is sentence {n} of text {i * 31 + n * 7} about topic {i % 9}{n}" for n in range(8)) + "."
    rows = [(i, good(i), "en", f"s{i % 3}", 1) for i in range(200)]
    rows += [(1000 + i, " ".join(f"BUY{j}!!$$" for j in range(i, i + 40)), "en", "s0", 1) for i in range(100)]
    rows += [(2000, good(3), "en", "s1", 1), (2001, None, None, None, None), (2002, "", "en", "s9", 0), (5, good(5), "en", "s2", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in rows[:300]], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = docs
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.schema == before.schema, name
        ids = {r.doc_id for r in docs.collect()}
        assert len(ids & set(range(200))) > (100 if number == 3 else 185), name
        assert not [i for i in ids if 1000 <= i < 1100], name
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.columns == [*docs.columns, "piece_ids"] and final.count() == docs.count()
