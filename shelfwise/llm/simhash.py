"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

A text's fingerprint has 64 bits; a bit is set if it is set in over half of the
XXH64 hashes of the text's word shingles.  Two fingerprints are linked if they
differ in at most ``radius`` bits.  Links are found with a family of
2**(radius + 1) - 1 bit masks: every bit position gets a random non-zero code
of radius + 1 bits, and mask v keeps the positions whose code shares an odd
number of bits with v.  For any ``radius`` positions some v shares an even
number with all their codes, so every pair within the radius agrees on all
kept bits of some mask and meets in that table.  No link is missed, unlike with randomly chosen bit samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices
from shelfwise.operators.components import connected_components
from shelfwise.session import checkpoint_dir

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Buckets above this size are searched by the quarters of the fingerprint.
_LARGE_BUCKET = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 if it has no words."""
    return int(_fingerprints([text], shingle_words)[0])


def _fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(texts):
        joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
        if not joined:
            continue
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        n = max(1, len(gaps) + 2 - shingle_words)
        starts = [0, *(gaps[: n - 1] + 1).tolist()]
        ends = [*gaps[shingle_words - 1 :][: n - 1].tolist(), len(joined)]
        hashes += [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)]
        counts[i] = n
    return _majority_bits(np.array(hashes, np.uint64), counts)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per group of ``counts`` consecutive hashes: the bits set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    ends = np.cumsum(counts[some])
    for bit in range(64):
        sums = np.cumsum((hashes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)[ends - 1]
        ones = np.diff(sums, prepend=0)
        out[some] |= (2 * ones > counts[some]).astype(np.uint64) << np.uint64(bit)
    return out


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id"
) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row.

    A NULL, empty or blank text has fingerprint 0; a text with fewer words than
    a shingle counts as one shingle.  Words are separated by ASCII white space
    and A-Z are lower-cased; other letters keep their case.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                prints = _fingerprints(part.column("text").to_pylist(), shingle_words)
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
                )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def covering_masks(radius: int = RADIUS, seed: int = 7) -> list[int]:
    """Bit masks such that any two 64-bit values within ``radius`` bits agree under one of them."""
    codes = np.random.default_rng(seed).permutation(np.arange(64) % ((2 << radius) - 1) + 1)
    return [
        sum(1 << bit for bit in range(64) if (int(codes[bit]) & v).bit_count() % 2)
        for v in range(1, 1 << (radius + 1))
    ]


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all ``fingerprint`` values within ``radius`` bits of each other.

    The links span every component of the full link graph but leave out most
    redundant ones: a group of g mutual neighbours gives about g links, not g*g.
    Input values must be distinct.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    rows = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("table", "mask")
    ).select(F.xxhash64("table", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            bucket, prints = (np.concatenate(x) for x in zip(*parts))
            a, b = spanning_links(bucket, prints.view(np.uint64), radius)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return rows.repartition("bucket").mapInArrow(link, "a long, b long")


def spanning_links(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of the same bucket within ``radius`` bits, without redundant ones."""
    order = np.argsort(bucket, kind="stable")
    bucket, prints = bucket[order], prints[order]
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(first, len(bucket)))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    large = sizes > _LARGE_BUCKET
    if radius < 4 and large.any():
        # Values that differ in under four bits agree on one of their four quarters.
        for start, size in zip(first[large], sizes[large]):
            group = prints[start : start + size]
            for quarter in range(4):
                part = (group >> np.uint64(16 * quarter)) & np.uint64(0xFFFF)
                found.append(_links_by_offset(part, group, radius))
        small = np.repeat(~large, sizes)
        bucket, prints = bucket[small], prints[small]
    found.append(_links_by_offset(bucket, prints, radius))
    return tuple(np.concatenate(x) for x in zip(*found))


def _links_by_offset(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare each value with the 1st, 2nd, ... next one of its bucket, joining labels as links appear."""
    order = np.argsort(bucket, kind="stable")
    bucket, prints = bucket[order], prints[order]
    ends = np.searchsorted(bucket, bucket, "right")
    label = np.arange(len(bucket))
    left, right = [], []
    at, offset = np.arange(len(bucket)), 1
    while len(at := at[at + offset < ends[at]]):
        near = at[np.bitwise_count(prints[at] ^ prints[at + offset]) <= radius]
        near = near[label[near] != label[near + offset]]
        if len(near):
            left.append(prints[near])
            right.append(prints[near + offset])
            _join_labels(label, near, near + offset)
        offset += 1
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions one label each component, the smallest position in it."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label[:] = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]


def near_duplicates(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id that can be reached over links, the
    row's own included.  Equal fingerprints are folded into one node first, so
    a large group of copies costs one node.  Rows without words share
    fingerprint 0 and are linked like any other.  A repeated id keeps a row for
    each of its rows; NULL ids get the smallest known id of their component, or
    NULL.  No input rows give no output rows.
    """
    checkpoint_dir(docs.sparkSession)
    prints = add_fingerprints(docs, text, shingle_words, id_column).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(nodes.select("fingerprint"), radius))
    placed = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(lowest, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
