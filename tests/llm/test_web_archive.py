"""ARC to WARC on hand-made archives, whole and damaged ones; all pages are made up for the test."""

import gzip

from pyspark.sql import functions as F

from shelfwise.llm import web_archive

V1 = b"1 0 archive\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 archive\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    more = b"200 - - 0 x.arc " if version is V2 else b""
    out = b"filedesc://x.arc 0.0.0.0 20010203 text/plain %s%d\n%s\n" % (more, len(version), version)
    for url, date, body in records:
        out += b"%s 1.2.3.4 %s text/html %s%d\n%s\n" % (url, date, more, len(body), body)
    return out


def test_conversion_and_revisits(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
    large = bytes(range(256)) * 5 + b"\r\n\r\nWARC/1.0\r\n"
    (tmp_path / "a.arc").write_bytes(arc(V1, [(b"http://a/with space", b"20240102030405", page + large), (b"dns:a", b"2024", b"\xff\x00")]))
    (tmp_path / "b.arc.gz").write_bytes(gzip.compress(arc(V2, [(b"http://b/", b"20240102", page + large), (b"http://c/", b"bad", page), (b"http://d/", b"20240102", page)])))
    (tmp_path / "empty.arc").write_bytes(b"")
    records = web_archive.read_arc(spark, str(tmp_path)).withColumn("extra", F.lit(1))
    target = str(tmp_path / "warc")
    web_archive.write_warc(web_archive.mark_revisits(records, F.col("url")), target)
    got = {r.url: r for r in web_archive.read_warc(spark, target).collect()}
    assert set(got) == {"http://a/with space", "dns:a", "http://b/", "http://c/", "http://d/"}
    assert bytes(got["http://b/"].payload) == large and got["http://b/"].record_type == "response"
    again = got["http://a/with space"]
    assert (again.record_type, again.refers_to_id) == ("revisit", got["http://b/"].record_id)
    assert again.payload_digest == got["http://b/"].payload_digest and again.date == "2024-01-02T03:04:05Z"
    assert (got["dns:a"].record_type, bytes(got["dns:a"].payload)) == ("resource", b"\xff\x00")
    assert got["http://c/"].record_type == got["http://d/"].record_type == "response"  # too small for a revisit
    assert got["http://c/"].date == "1970-01-01T00:00:00Z"


def test_damaged_files():
    whole = arc(V1, [(b"http://a/", b"2024", b"abc"), (b"http://b/", b"2024", b"0123456789")])
    assert [b for _, _, b in web_archive.parse_arc(b"junk\n\n" + whole[:-5])] == [b"abc", b"012345"]
    assert list(web_archive.parse_arc(b"no header at all")) == []


def test_only_the_first_record_is_a_version_block():
    whole = arc(V1, [(b"http://a/", b"2024", b"abc"), (b"filedesc:b", b"2024", b"0123")])
    assert [(f["url"], b) for _, f, b in web_archive.parse_arc(whole)] == [("http://a/", b"abc"), ("filedesc:b", b"0123")]
