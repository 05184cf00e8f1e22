"""Line removal against a comparison of all pairs of lines, on invented texts."""

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import line_dedup


def plain_removal(rows):
    lines = [(i, n, frozenset(line.split())) for i, text in sorted(rows) for n, line in enumerate(text.split("\n"))]
    lines = [x for x in lines if x[2]]
    gone = {}
    for k, (doc, n, words) in enumerate(lines):
        if any(5 * len(words & w) >= 4 * len(words | w) for _, _, w in lines[:k]):
            gone.setdefault(doc, []).append(n)
    return gone


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(150)]
    base = [list(rng.choice(words, rng.integers(1, 40))) for _ in range(40)]
    rows = []
    for doc in range(150):
        text = []
        for _ in range(rng.integers(0, 7)):
            line = list(base[rng.integers(40)])
            for _ in range(rng.integers(0, 5)):
                line[rng.integers(len(line))] = rng.choice(words)
            text.append(" ".join(line))
        rows.append((doc, "\n".join(text)))
    rows += [(900, ""), (901, "\n \n\n"), (902, "a b c d\na b c d e\nb a c d"), (903, "new " * 20_000 + "\nnew")]
    docs = spark.createDataFrame([*rows, (904, None), (None, rows[5][1])], "doc_id long, text string").withColumn("line", F.lit(1))
    removed = line_dedup.repeated_lines(docs)
    assert {r.doc_id: r.lines for r in removed.collect()} == plain_removal(rows)
    text = docs.join(removed, "doc_id").where("doc_id = 902").select(line_dedup.without_lines(F.col("text"), F.col("lines"))).first()[0]
    assert text == "a b c d"


def test_template_lines_and_cut_partner_lists(spark):
    # Invented lines: a template whose lines share 17 of 20 words and never
    # match, and a family in which many lines come close before one matches.
    template = [" ".join([f"a{i}", f"b{i}", f"c{i}", *(f"t{k}" for k in range(17))]) for i in range(300)]
    family = [" ".join(f"f{k}" if k != i % 20 and k != (i * 7 + 3) % 20 else f"x{i % 9}" for k in range(20)) for i in range(120)]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(zip(template, [*family, *family[::-1], *family[:60]]))]
    removed = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.lines for r in removed.collect()} == plain_removal(rows)


def test_empty_table(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_lines_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [[f"w{i}" for i in rng.choice(900, rng.integers(50, 160), replace=False)] for _ in range(12)]
    rows = []
    for doc in range(120):
        line = list(base[rng.integers(12)])
        for at in rng.choice(len(line), rng.integers(0, len(line) // 5), replace=False):
            line[at] = f"w{rng.integers(900)}"
        rows.append((doc, " ".join(line)))
    removed = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.lines for r in removed.collect()} == plain_removal(rows)


def test_long_lines_with_a_few_words_in_common_are_no_candidates(spark):
    # Invented lines of 150 words each, of which any two share about a fifth.
    rng = np.random.default_rng(5)
    rows = [(doc, " ".join(f"w{i}" for i in rng.choice(700, 150, replace=False))) for doc in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    levels = spark.sparkContext.broadcast(line_dedup.word_frequencies(docs))
    classes = line_dedup._folded(line_dedup._classes(docs, levels, 0.8)).withColumn("open", F.lit(True))
    pairs = line_dedup._candidates(classes, 0.8, None).select("later_doc", "earlier_doc").distinct()
    assert pairs.count() < 60 * 59 / 2 / 20


def test_only_words_sought_at_a_similar_size_stay(spark):
    lines = spark.createDataFrame(
        [(1, 0, 10, [5, 6], [0, 1]), (2, 0, 10, [6, 7], [0, 1]), (3, 0, 100, [5], [0])],
        "doc_id long, line int, size int, words array<int>, positions array<int>",
    )
    left = line_dedup._able_to_meet(lines, spark.createDataFrame([(5, 9)], "word int, size int"), 0.8)
    assert [(r.doc_id, r.words, r.positions) for r in left.collect()] == [(1, [5], [0])]
