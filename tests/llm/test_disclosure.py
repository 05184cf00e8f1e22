"""Personal data against plain regular expressions; all names and numbers are made up for the test."""

import re

from shelfwise.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd = [int(d) for d in digits[::-1]]
    return (sum(odd[::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[1::2])) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text, kind):
    return [m.span() for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0])]


TEXTS = [
    "write to ann.lee@example.org or a@b.c_x@d.ef, not a@b or @x.y",
    "é𝄞 x@y.zz 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 010.000.0255.1 99999999999999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112; 4111111111111111 4111 1111 1111 1111",
    "call +1 (555) 010-9999. or +49-30-1234567 or +12 or +1234567890123456 +1 555 010 9999 +",
    "a@b.c@d.e f@g.h-.i..j %+@x.y.",
    None, "", "\n\n", "x" * 50_000, "a." * 30_000 + "@", "a@" + "b." * 9_000 + "c", "1" * 60_000, "+" + "1 " * 20_000,
]


def test_identifiers_match_plain_expressions(spark):
    rows = list(enumerate(TEXTS)) + [(0, TEXTS[0])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, email string")
    got = disclosure.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        for kind in PLAIN:
            assert [(m.start, m.end) for m in r[kind]] == plain_spans(TEXTS[r.doc_id], kind), (r.doc_id, kind)


def test_terms_that_reveal_an_identifier(spark):
    rows = [(i, f"Intro line\nReport {i} by Quillfeather, mail q@example.org for the {w}") for i, w in enumerate(["sun", "moon", "rain", "wind"])]
    rows += [(10 + i, f"the report number {i}\nby someone for the record") for i in range(30)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in found.collect():
        assert {m.value for m in r.term} == ({"quillfeather", "mail"} if r.doc_id < 10 else set())
        assert all(r.text[m.start : m.end].lower() == m.value for m in r.term)
    clean = {r.doc_id: r.text for r in disclosure.sanitise(found).collect()}
    assert clean[0] == "Intro line\nReport 0 by ,  [EMAIL] for the sun"
    assert clean[10] == rows[4][1]


def test_revealing_terms_are_marked_wherever_they_occur(spark):
    rows = [(i, f"Report {i} by Quillfeather, mail q@example.org for the {w}\nSigned: QUILLFEATHER") for i, w in enumerate(["sun", "moon", "rain", "wind"])]
    rows += [(10 + i, f"the report number {i}\nask someone for the signed record, not quillfeathers") for i in range(300)]
    rows += [(5, "é𝄞 Ask Quillfeather, not Quillfeathers or quillfeather@example.com"), (None, "quillfeather")]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), threshold=0.8)
    clean = {r.doc_id: r.text for r in disclosure.sanitise(found).collect()}
    assert clean[0].endswith("\nSigned: ")
    assert clean[5] == "é𝄞 Ask , not Quillfeathers or [EMAIL]"
    assert clean[None] == ""
    assert clean[10] == rows[4][1]


def test_rare_repeated_and_neighbouring_lines_reveal_too(spark):
    # Names and addresses are made up for the test.
    rows = [(0, "the note\nfrom Brackenridge the writer\nthe mail b@example.org\nthe end")]  # one line, name above
    rows += [(i, "the page\nAsk Fenwhistle at f@example.org\nthe end") for i in range(1, 40)]  # word for word
    rows += [(100 + i, "the note from\nwriter at mail\nask page end\n" * 20) for i in range(200)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = {r.doc_id: {m.value for m in r.term} for r in found.collect()}
    assert terms[0] == {"brackenridge"}
    assert terms[1] == {"fenwhistle"}
    assert terms[100] == set()


def test_empty_table(spark):
    assert disclosure.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
