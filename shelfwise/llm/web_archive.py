"""Convert legacy ARC archives to WARC.

An ARC file opens with a version block that names the fields of the header
lines; each header line declares the length of the record that follows.  The
converter gives every record what WARC asks for and ARC lacks: an identifier
derived from its content and place, an ISO timestamp, a record type, and SHA-1
digests.  Equal payloads are stored once; the others become revisits of it.

Files are read with Spark's ``binaryFile`` source and written by its text
source, whose lines may hold any bytes, so both may lie in any store that Spark
reaches.  Whole files may be compressed with gzip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields of the two ARC versions, for files whose version block is missing.
FIELDS = {
    5: ["url", "ip-address", "archive-date", "content-type", "archive-length"],
    10: ["url", "ip-address", "archive-date", "content-type", "result-code", "checksum", "location", "offset", "filename", "archive-length"],
}
LEAST_REVISIT_BYTES = 1000
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_SALTS = 16
_ARC_SCHEMA = (
    "record_id string, url string, ip string, date string, mime string, record_type string, head binary, "
    "payload binary, payload_digest string, payload_bytes long"
)
_WARC_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to_id string, head binary, "
    "payload binary, payload_digest string"
)


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, body) of every record of an ARC file, but for a version block at its start.

    Lines that are no header are skipped; a body cut off by the end of the file
    is returned as far as it goes.
    """
    at, names, first = 0, None, True
    while (end := content.find(b"\n", at)) >= 0:
        line = content[at:end].rstrip(b"\r").decode("utf-8", "replace")
        # A URL may hold spaces, the other fields don't: cut from the right.
        known = names or next((FIELDS[n] for n in (10, 5) if len(line.split(" ")) >= n), None)
        values = line.rsplit(" ", len(known) - 1) if known else []
        if not known or len(values) != len(known) or not values[-1].isascii() or not values[-1].isdigit():
            at = end + 1
            continue
        body = content[end + 1 : end + 1 + int(values[-1])]
        if first and line.startswith("filedesc:"):
            listed = [row.lower().split() for row in body.decode("utf-8", "replace").splitlines()]
            names = next((row for row in listed if row[:1] == ["url"] and row[-1] == "archive-length"), names)
        else:
            yield at, dict(zip(known, values)), body
        first = False
        at = end + 1 + int(values[-1])


def iso_date(date: str) -> str:
    """A WARC timestamp from 8 to 14 digits; the epoch if there is no valid date."""
    digits = (re.match(r"\d{0,14}", date)[0] + "00000000000000")[:14]
    found = re.fullmatch(r"(\d{4})(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])([01]\d|2[0-3])([0-5]\d)([0-5]\d)", digits)
    return "{}-{}-{}T{}:{}:{}Z".format(*found.groups()) if found else "1970-01-01T00:00:00Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header, with its closing blank line, and payload of an HTTP response; no header if it is none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = min((m for m in (block.find(b"\r\n\r\n") + 4, block.find(b"\n\n") + 2) if m > 3), default=len(block))
    return block[:end], block[end:]


def _contents(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for path, content in zip(batch.column("path"), batch.column("content")):
        data = content.as_py()
        yield path.as_py(), gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def _batches(rows: Iterator[tuple], names: list[str], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` payload bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[names.index("payload")])
        if size >= limit:
            yield pa.record_batch([pa.array(c) for c in zip(*held)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c) for c in zip(*held)], names)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _table(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    target = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))])
    for batch in _batches(rows, _names(schema)):
        yield batch.cast(target)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the ARC files in a folder, with the WARC identifier, type, date and digest it gets."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in _contents(batch):
                for offset, fields, block in parse_arc(content):
                    head, payload = split_http(block)
                    digest = hashlib.sha1(payload).hexdigest()
                    place = f"{path.rsplit('/', 1)[-1]} {offset} {fields['url']} {fields['archive-date']} {digest}"
                    yield (
                        f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}",
                        fields["url"], fields["ip-address"], iso_date(fields["archive-date"]), fields["content-type"],
                        "response" if head else "resource", head, payload, digest, len(payload),
                    )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(lambda batches: _table(records(batches), _ARC_SCHEMA), _ARC_SCHEMA)


def mark_revisits(records: DataFrame, keep: Column, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Turn all but one of the records with equal payloads into revisits of it.

    The record with the largest ``keep`` value stays; NULL is smallest, and ties
    go to the largest record id.  Payloads below ``least_bytes`` always stay.
    The table of kept records is repeated over a few salts, so that the many
    records of a frequent payload are spread over as many tasks.
    """
    tagged = records.withColumn("_keep", keep)
    kept = (
        tagged.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
        .agg(F.max(F.struct(F.col("_keep").alias("k"), F.col("record_id").alias("id"))).alias("_best"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("payload_digest", F.col("_best.id").alias("_kept_id"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_salt"))
    )
    salted = tagged.withColumn("_salt", F.pmod(F.hash("record_id"), F.lit(_SALTS)))
    refers = F.when(F.col("_kept_id") != F.col("record_id"), F.col("_kept_id"))
    return salted.join(kept, ["payload_digest", "_salt"], "left").select(
        *[c for c in records.columns if c != "record_type"],
        F.when(refers.isNotNull(), F.lit("revisit")).otherwise(F.col("record_type")).alias("record_type"),
        refers.alias("refers_to_id"),
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the records as gzipped WARC files into a new folder."""
    revisit = F.col("record_type") == "revisit"
    sha1 = lambda digest: F.concat(F.lit("sha1:"), digest)
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    kind = F.when(F.length("head") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", sha1(F.col("payload_digest"))),
        line("WARC-Block-Digest", sha1(F.sha1(block))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_REVISIT)), line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to_id"), F.lit(">"))))).otherwise(""),
        line("Content-Type", kind),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer adds the last line feed of the blank lines between records.
    record = F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary")).cast("string")
    records.select(record.alias("value")).write.option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(folder)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of every record of a WARC file."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0 and (end := content.find(b"\r\n\r\n", at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (row.partition(":") for row in lines)}
        length = int(fields.get("content-length", 0))
        yield fields, content[end + 4 : end + 4 + length]
        at = end + 4 + length


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record; the digest is counted anew where there is a payload and taken from the header of revisits."""

    def hexadecimal(value: str) -> str:
        digest = value.rpartition(":")[2]
        return base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for _, content in _contents(batch):
                for fields, block in parse_warc(content):
                    head, payload = split_http(block)
                    again = fields["warc-type"] == "revisit"
                    yield (
                        fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"),
                        fields["warc-refers-to"].strip("<>") if again else None, head, payload,
                        hexadecimal(fields["warc-payload-digest"]) if again else hashlib.sha1(payload).hexdigest(),
                    )

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(lambda batches: _table(records(batches), _WARC_SCHEMA), _WARC_SCHEMA)
