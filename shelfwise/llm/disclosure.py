"""Personal data and the terms that give it away, found with DataFrame functions only.

Direct identifiers (mail and network addresses, card and phone numbers) are
found by pattern.  Indirect ones are found by information theory: over all
lines of the corpus, a term reveals an identifier if its pointwise mutual
information with it, log(p(id | term) / p(id)), reaches a share of the
identifier's own information -log p(id).  At a share of 1 the term would occur
nowhere but beside that identifier.  Such terms are marked wherever they occur,
in documents without the identifier too.

"Beside" is judged twice: on the identifier's own line, and within a window that
adds the lines above and below it.  The window holds more lines, so p(id) is
higher there and the term needs more evidence.  p(id | term) is smoothed, as if
the term had also been seen half a line away from the identifier: so rare
identifiers are judged too, and a term seen once counts for less than one seen often.

The patterns take whole runs of characters possessively and start only where a
run or the previous match ends, which finds the same matches as the plain
patterns but in time linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}{3,}+"
#: Lines without the identifier that are added to each term's own.
SMOOTHING = 0.5
#: Lines above and below an identifier that its window takes in.
NEIGHBOURS = 1
DISCLOSURE = 0.95
#: Longs in the table of hashed terms that keeps most other terms out of the shuffle.
_SLOTS = 1 << 17
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _matches(text: Column, pattern: str | Column) -> Column:
    """All matches as (start, end, value) in code points, from the texts between and of the matches."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    found = F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(0))
    start = lambda done, gap: F.coalesce(F.element_at(done, -1)["end"], F.lit(0)) + gap
    return F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("value")),
        F.array().cast(_SPANS),
        lambda done, at: F.when(at["value"].isNull(), done).otherwise(
            F.concat(
                done,
                F.array(
                    F.struct(
                        start(F.when(F.size(done) > 0, done), at["gap"]).alias("start"),
                        (start(F.when(F.size(done) > 0, done), at["gap"]) + F.length(at["value"])).alias("end"),
                        at["value"].alias("value"),
                    )
                ),
            )
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return F.forall(
            F.split(value, r"\."),
            lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= F.lit("255"))),
        )
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def direct_identifiers(text: Column, kind: str) -> Column:
    """The valid identifiers of one kind: leftmost, non-overlapping, those that fail a check dropped."""
    worth = {
        "email": text.contains("@"),
        "ip": text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"),
        "phone": text.contains("+"),
    }[kind]
    found = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.when(worth, found).otherwise(F.array().cast(_SPANS))


def find_identifiers(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(doc_id, text, email, ip, card, phone): every row with its spans by kind; NULL text is empty."""
    whole = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return whole.select(
        "doc_id", "text", *[direct_identifiers(F.col("text"), kind).alias(kind) for kind in KINDS[:-1]]
    )


def _replaced(text: Column, spans: Column) -> Column:
    """The text with each (start, -end, mask) span, in order, replaced by its mask; overlapping later ones are skipped."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, m: F.when(m["start"] < acc["at"], acc).otherwise(
            F.struct(
                (-m["end"]).alias("at"),
                F.concat(acc["out"], F.substring(text, acc["at"] + 1, m["start"] - acc["at"]), m["mask"]).alias("out"),
            )
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )


def _masked(kind: str, mask: str) -> Column:
    return F.transform(
        kind, lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("end"), F.lit(mask).alias("mask"))
    )


def _line_terms(found: DataFrame) -> DataFrame:
    """``found`` with ``lines``: for each line its different terms, those inside direct identifiers left out."""
    direct = F.array_sort(F.concat(*[_masked(kind, " ") for kind in KINDS[:-1]]))
    bare = F.when(F.size(direct) > 0, _replaced(F.col("text"), direct)).otherwise(F.col("text"))
    terms = lambda line: F.array_distinct(F.regexp_extract_all(line, F.lit(TERM), F.lit(0)))
    return found.withColumn("lines", F.transform(F.split(F.lower(bare), "\n"), terms))


def _beside(found: DataFrame) -> DataFrame:
    """(scope, identifier, terms): one row per identifier and line of its scope.

    Scope 0 is the lines that hold the identifier, scope ``NEIGHBOURS`` also those around them.
    """
    line = lambda m: F.size(F.split(F.substring(F.col("text"), F.lit(1), m["start"]), "\n"))

    def places(kind: str) -> Column:
        return F.transform(
            kind, lambda m: F.struct(F.lit(kind).alias("kind"), F.lower(m["value"]).alias("value"), line(m).alias("line"))
        )

    hits = _line_terms(found.where(sum(F.size(k) for k in KINDS[:-1]) > 0)).select(
        "lines", F.array_distinct(F.concat(*[places(kind) for kind in KINDS[:-1]])).alias("hits")
    )
    at = lambda hit, scope, away: F.struct(
        F.lit(scope).alias("scope"), F.struct(hit["kind"], hit["value"]).alias("identifier"), (hit["line"] + away).alias("line")
    )
    moved = lambda scope, away: F.transform("hits", lambda hit: at(hit, scope, away))
    around = [moved(NEIGHBOURS, away) for away in range(-NEIGHBOURS, NEIGHBOURS + 1)]
    scopes = F.array_distinct(F.concat(moved(0, 0), *around))
    inside = F.filter(scopes, lambda s: s["line"].between(1, F.size("lines")))
    rows = F.transform(inside, lambda s: F.struct(s["scope"], s["identifier"], F.element_at("lines", s["line"]).alias("terms")))
    return hits.select(F.inline(rows).alias("scope", "identifier", "terms"))


def revealing_terms(found: DataFrame, threshold: float = DISCLOSURE) -> DataFrame:
    """The terms whose mutual information with some identifier reaches the disclosure threshold.

    Takes the result of :func:`find_identifiers`.  Probabilities are shares of all its lines.
    """
    beside = _beside(found)
    identifiers = beside.groupBy("scope", "identifier").agg(F.count(F.lit(1)).alias("with_id"))
    together = beside.select("scope", "identifier", F.explode("terms").alias("term")).groupBy(
        "scope", "identifier", "term"
    ).agg(F.count(F.lit(1)).alias("both"))
    total = found.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("total"))
    share = F.col("with_id") / F.col("total")
    # log p(id | term) >= (1 - threshold) log p(id), with all that depends on the identifier on one side.
    evidence = F.log("both") - (1 - threshold) * F.log(share)
    strongest = (
        together.join(identifiers, ["scope", "identifier"])
        .crossJoin(F.broadcast(total))  # one row
        .where(share < 1)
        .groupBy("term").agg(F.max(evidence).alias("evidence"))
    )
    used = _line_terms(found).select(F.explode(F.flatten("lines")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("with_term")
    )
    return strongest.join(used, "term").where(F.col("evidence") >= F.log(F.col("with_term") + SMOOTHING)).select("term")


def _only_likely(forms: DataFrame, terms: DataFrame) -> DataFrame:
    """Drop most rows whose ``term`` is not in ``terms``; the join that follows is exact.

    One bit per hashed term, in a single row of fixed size that all tasks get.
    """
    hashed = F.xxhash64("term")
    slot, bit = F.pmod(hashed, F.lit(_SLOTS)).cast("int"), F.shiftrightunsigned(hashed, 58).cast("int")
    used = terms.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    every = terms.sparkSession.range(_SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(0).cast("long").alias("bits"))
    slots = used.union(every).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    table = slots.agg(F.sort_array(F.collect_list(F.struct("slot", "bits"))).alias("all")).select(F.col("all.bits").alias("table"))
    return forms.join(F.broadcast(table), F.getbit(F.get("table", slot), bit) == 1, "left_semi")


def _occurrences(found: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, text_key, forms): the spellings in which each text has any of the terms."""
    spelled = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))
    forms = found.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(spelled).alias("form"))
    likely = _only_likely(forms.withColumn("term", F.lower("form")), terms)
    return likely.join(terms, "term", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("form").alias("forms"))


def find_personal_data(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", threshold: float = DISCLOSURE
) -> DataFrame:
    """Every row with its identifiers by kind and, as ``term``, the spans of terms that reveal one.

    Columns: doc_id, text, email, ip, card, phone, term; each of the last five
    is an array of (start, end, value) with code point positions, ordered by
    start.  A term that reveals an identifier is marked at each of its places in
    all rows, except inside direct identifiers.  NULL and empty texts have no
    spans.  Repeated rows each get theirs.
    """
    checkpoint_dir(docs.sparkSession)
    found = find_identifiers(docs, text, id_column)
    terms = revealing_terms(found, threshold).checkpoint()
    keyed = found.withColumn("text_key", F.xxhash64("text"))
    joined = keyed.alias("f").join(
        _occurrences(found, terms).alias("s"),
        F.col("f.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("f.text_key") == F.col("s.text_key")),
        "left",
    )
    # Whole runs of letters only, as TERM takes them.
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("forms", "|"), F.lit(r")(?!\p{L})"))
    direct = F.concat(*KINDS[:-1])
    free = F.filter(
        _matches(F.col("text"), pattern),
        lambda m: ~F.exists(direct, lambda d: (d["start"] < m["end"]) & (d["end"] > m["start"])),
    )
    spans = F.transform(free, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value")))
    return joined.select(
        "f.doc_id", "f.text", *KINDS[:-1], F.when(F.col("forms").isNotNull(), spans).otherwise(F.array().cast(_SPANS)).alias("term")
    )


def span_list(kinds: tuple[str, ...]) -> Column:
    """All spans of the given kinds as ``kind:start:end``, joined by commas."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda m: F.concat_ws(":", F.lit(kind), m["start"].cast("string"), m["end"].cast("string")))

    return F.array_join(F.concat(*[named(kind) for kind in kinds]), ",")


def sanitise(found: DataFrame) -> DataFrame:
    """(doc_id, text) with identifiers generalised to their kind, as ``[EMAIL]``, and revealing terms removed.

    Takes the result of :func:`find_personal_data`.  Of overlapping spans the
    one that starts first counts, and the longer one of two with one start.
    """

    masks = {kind: "" if kind == "term" else f"[{kind.upper()}]" for kind in KINDS}
    marked = F.array_sort(F.concat(*[_masked(kind, mask) for kind, mask in masks.items()]))
    return found.select("doc_id", _replaced(F.col("text"), marked).alias("text"))
