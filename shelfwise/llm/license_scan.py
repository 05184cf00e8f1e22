"""Finds the licences that texts declare, and how freely each text may be reused.

An Aho-Corasick automaton runs once over the words of each text and finds notice
phrases and the SPDX identifier tag.  The expression behind a tag, such as
``(MIT OR GPL-2.0-only) AND CC-BY-4.0``, is read by a shunting-yard parser.
Texts are scanned where they lie: no row is shuffled.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices

#: How freely text under each licence may be reused: 1 without conditions that matter to a
#: training set, less for copyleft, least where commercial use or changes are barred.
FREEDOM = {
    "mit": 1.0,
    "apache-2": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "cc-by": 0.9,
    "mpl-2": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.6,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
}
#: Freedom granted by a licence that is not in the table.
UNKNOWN_FREEDOM = 0.1

#: Notices in lower-case words, and the licence each one declares.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "mozilla public license version 2": "mpl-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "creative commons zero": "cc0",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
}
TAG = "spdx license identifier"

# Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_TAG_AT = re.compile(rb"spdx[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+license[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+identifier(?![0-9A-Za-z\x80-\xFF])[ \t]*:?", re.I)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)")
_BINDS = {"or": 1, "and": 2, "with": 3}

_SCANNED = "n_words long, notices array<struct<word:long,phrase:string,license:string>>, " \
    "expressions array<struct<expression:string,licenses:array<string>,freedom:double>>"


def license_of(identifier: str) -> str:
    """The licence in the table that an SPDX identifier is a version of, else the identifier in lower case."""
    name = identifier.lower()
    known = [n for n in FREEDOM if name == n or name.startswith((f"{n}-", f"{n}.", f"{n}+"))]
    return max(known, key=len, default=name)


def read_expression(text: str, start: int = 0) -> tuple[str, list[str], float] | None:
    """The licence expression that starts there: its text, its licences and the freedom it grants.

    ``or`` leaves the choice and takes the freer side, ``and`` binds to both and takes the
    stricter one, ``with`` names an exception that halves what the licence withholds.  The
    expression ends where the next word no longer fits; an operator or bracket left open
    there is ignored, and no expression goes past its line.  None if no licence is named.
    """
    values: list[tuple[list[str], float]] = []
    waiting: list[str] = []
    at = end = start
    depth = 0
    wanted = True

    def fold() -> None:
        operator = waiting.pop()
        if operator == "(":
            return
        (right, granted), (left, freedom) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, (1 + freedom) / 2))
        else:
            left.extend(right)
            values.append((left, max(freedom, granted) if operator == "or" else min(freedom, granted)))

    while token := _TOKEN.match(text, at):
        word, at = token[1], token.end()
        operator = word.lower()
        if wanted and word == "(":
            waiting.append("(")
            depth += 1
        elif wanted and word != ")" and operator not in _BINDS:
            name = license_of(word)
            values.append(([name], FREEDOM.get(name, UNKNOWN_FREEDOM)))
            wanted, end = False, at
        elif not wanted and word == ")" and depth:
            while waiting[-1] != "(":
                fold()
            waiting.pop()
            depth, end = depth - 1, at
        elif not wanted and operator in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[operator]:
                fold()
            waiting.append(operator)
            wanted = True
        else:
            break
    while wanted and waiting:
        wanted = waiting.pop() == "("
    while waiting:
        fold()
    return (text[start:end].strip(), sorted(set(values[0][0])), values[0][1]) if values else None


@functools.lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*phrases, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes, phrases: Mapping[str, str]) -> dict:
    """Number of words, notices with the number of their first word, and tagged expressions of one text."""
    words = text.translate(_WORD_BYTES).split()
    # One character for each byte, as only ASCII phrases are looked for.
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    hits = sorted((end - len(phrase) - 1, phrase) for end, phrase in _automaton(tuple(phrases)).iter(line))
    notices, expressions = [], []
    word = at = 0
    for start, phrase in hits:
        word += line.count(" ", at, start)
        at = start
        if phrase != TAG:
            notices.append({"word": word, "phrase": phrase, "license": phrases[phrase]})
    if len(notices) < len(hits):
        plain = text.decode("latin-1")
        for tag in _TAG_AT.finditer(text):
            found = read_expression(plain, tag.end())
            if found:
                expressions.append(dict(zip(("expression", "licenses", "freedom"), found)))
    return {"n_words": len(words), "notices": notices, "expressions": expressions}


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """The columns ``keep`` of every row, and what its text declares.

    n_words; ``notices``: every place where a phrase's words stand in a row, with the number of its
    first word; ``expressions``: those behind identifier tags; ``licenses``: all their licences,
    sorted; ``freedom``: that of the strictest notice or expression, 0 if the text declares none.

    Phrases are lower-case words (letters, digits and anything outside ASCII) with single spaces.
    NULL and empty texts have no words and declare nothing.  Repeated rows are scanned each on
    their own; other columns are not read, so their names don't matter.
    """
    phrases = dict(phrases)
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", " + _SCANNED

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found = [scan_text(t or b"", phrases) for t in part.column("_text").cast(pa.large_binary()).to_pylist()]
                added = pa.RecordBatch.from_pylist(found, schema=_ARROW)
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + added.columns, names=[*keep, *_ARROW.names])

    found = docs.select(*keep, F.col(text).alias("_text")).mapInArrow(scan, schema)
    named = F.concat(F.transform("notices", lambda n: n["license"]), F.flatten(F.transform("expressions", lambda e: e["licenses"])))
    granted = F.concat(
        F.transform("notices", lambda n: F.element_at(F.create_map(*[F.lit(v) for item in FREEDOM.items() for v in item]), n["license"])),
        F.transform("expressions", lambda e: e["freedom"]),
    )
    granted = F.transform(granted, lambda value: F.coalesce(value, F.lit(UNKNOWN_FREEDOM)))
    return found.select(
        "*", F.array_sort(F.array_distinct(named)).alias("licenses"), F.coalesce(F.array_min(granted), F.lit(0.0)).alias("freedom")
    )


_ARROW = pa.schema(
    [
        ("n_words", pa.int64()),
        ("notices", pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("license", pa.string())]))),
        ("expressions", pa.list_(pa.struct([("expression", pa.string()), ("licenses", pa.list_(pa.string())), ("freedom", pa.float64())]))),
    ]
)
