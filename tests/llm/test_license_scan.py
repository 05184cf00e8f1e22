"""Licence notices and expressions against a plain word-by-word search; all texts are made up for the test."""

import re

import numpy as np
import pytest

from shelfwise.llm import license_scan
from shelfwise.llm.queries import declared_licenses

BASIC = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain_notices(text):
    """Every place of every basic phrase, by comparing the words at each position."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, name) for i in range(len(words)) for p, name in BASIC.items() if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def odd_texts():
    rng = np.random.default_rng(5)
    vocabulary = ["under", "the", "MIT", "license", "License,", "apache", "version", "2", "2.0", "cc", "BY-NC", "cc-by-nc", "é", "\n", " ", "K"]
    texts = [" ".join(rng.choice(vocabulary, 60)) for _ in range(150)]
    texts += [None, "", " \n", "Apache License Version 2", "cc by nc by nc", "under the mit licenses", "éunder the mit license"]
    texts += ["under the mit license " * 40_000, "x" * 300_000 + " CC BY-NC"]
    return texts


def test_notices_match_a_plain_search(spark, tmp_path):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, notices string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in declared_licenses(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_notices(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert license_scan.scan_licenses(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, "CC0 SPDX-License-Identifier: CC0-1.0")] * 2 + [(None, "GNU General Public License")], schema)
    assert sorted((r.licenses, r.freedom) for r in license_scan.scan_licenses(twice).collect()) == [(["cc0"], 1.0)] * 2 + [(["gpl"], 0.4)]


@pytest.mark.parametrize(
    "line, text, licenses, freedom",
    [
        ("MIT", "MIT", ["mit"], 1.0),
        (" GPL-3.0-only OR MIT AND CC-BY-NC-4.0 */", "GPL-3.0-only OR MIT AND CC-BY-NC-4.0", ["cc-by-nc", "gpl", "mit"], 0.4),
        ("(GPL-3.0-only OR MIT) AND CC-BY-4.0)", "(GPL-3.0-only OR MIT) AND CC-BY-4.0", ["cc-by", "gpl", "mit"], 0.9),
        ("GPL-2.0 with Classpath-exception-2.0 and MIT", "GPL-2.0 with Classpath-exception-2.0 and MIT", ["gpl", "mit"], 0.7),
        ("MIT OR (", "MIT", ["mit"], 1.0),
        ("((Own-1.0", "((Own-1.0", ["own-1.0"], license_scan.UNKNOWN_FREEDOM),
        ("MIT\nAND GPL-2.0", "MIT", ["mit"], 1.0),
    ],
)
def test_expressions(line, text, licenses, freedom):
    found = license_scan.read_expression(line)
    assert found[:2] == (text, licenses) and found[2] == pytest.approx(freedom)


@pytest.mark.parametrize("line", ["", "((", ") MIT", "OR MIT", "\nMIT"])
def test_no_expression(line):
    assert license_scan.read_expression(line) is None


def test_a_tag_is_read_where_it_stands():
    text = b"a SPDX-License-Identifier: MIT\n/* spdx-license-identifier: (ISC OR MIT) */ spdx license identifiers"
    found = license_scan.scan_text(text, license_scan.PHRASES)
    assert [e["expression"] for e in found["expressions"]] == ["MIT", "(ISC OR MIT)"] and not found["notices"]
