"""Source mixing: targets by repeated sharing, sampled words near them."""

import re

from pyspark.sql import functions as F

from shelfwise.llm import mixing


def plain_targets(sizes):
    """Share by weight, cap, and share what is left until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped, total = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        level = (total - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        above = [s for s in free if level * weight[s] > 2 * sizes[s]]
        if not above:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: 2.0 * sizes[s] for s in above}


def rows():
    made = [(i, "word " * (1 + i * 7 % 40), ["a", "b", "é", None, "big", "big", "big"][i % 7]) for i in range(700)]
    return made + [(1000, None, "a"), (1001, "", "only empty"), (1002, " \t", None), (5, "again " * 3, "a"), (5, "again " * 3, "a")]


def mixed(spark, data, **more):
    docs = spark.createDataFrame(data, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    return mixing.mix_sources(docs, **more).collect()


def test_targets_sizes_and_copies(spark):
    data = rows()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = {}
    for _, text, source in data:
        sizes[source] = sizes.get(source, 0) + size(text)
    want, got = plain_targets(sizes), mixed(spark, data)
    assert len(got) == len(data)
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, size(t)) for i, t, _ in data)
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert all(abs(r.target - want[source]) < 1e-6 and r.source_size == sizes[source] for r in mine)
        assert abs(sum(r.copies * r.size for r in mine) - want[source]) <= 40
        assert all(0 <= r.copies <= 2 for r in mine)
    assert got and sorted(map(repr, got)) == sorted(map(repr, mixed(spark, data[::-1])))


def test_preferred_documents_are_taken_more_often(spark):
    data = [(i, "one two three", "ab"[i % 2]) for i in range(4000)]
    liked = mixed(spark, data, preference=F.when(F.col("doc_id") < 2000, 4.0).otherwise(1.0), share=0.5)
    low = sum(r.copies for r in liked if r.doc_id < 2000)
    assert low > 1.3 * sum(r.copies for r in liked if r.doc_id >= 2000)


def test_empty_table(spark):
    assert mixed(spark, []) == []
