"""Remove passages that an earlier document already has, byte for byte, with blockwise suffix sorting.

Every string of ``LENGTH`` bytes contains one rarest-looking 16-byte anchor, the
one with the smallest hash, and equal strings have it at the same place.  Texts
are first searched for anchors that more than one document has; only the text
around those can repeat.  The suffixes that start there are dealt into buckets
by their anchor, so equal ones share a bucket, and each bucket is sorted alone.

In a bucket, ranks are first computed for the suffixes at the positions of a
difference cover, three of every seven.  All others are sorted by their first
bytes; long ties are settled by the rank of the next cover position instead of
by reading on.  Neighbours with 50 equal bytes then form one group, whose
smallest document keeps the string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import mix, text_bytes, text_slices
from shelfwise.session import checkpoint_dir

LENGTH = 50
_ANCHOR = 16
#: Any two residues modulo 7 have a common shift of both into the cover.
_COVER, _CYCLE = (0, 1, 3), 7
_SHIFT = np.array([min(d for d in range(_CYCLE) if (r + d) % _CYCLE in _COVER) for r in range(_CYCLE)])
BUCKET_BYTES = 8 << 20


def _words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as big-endian numbers, so that they sort like the text."""
    view = np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,))
    return view[at].astype(np.uint64)


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: (text, first start, last start, anchor place, anchor hash)."""
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    if len(data) < LENGTH:
        return none
    data = np.ascontiguousarray(data)
    low = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    grams = mix(low[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(low[8:]))
    # The place in the low bits makes the leftmost of equal anchors win.
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, LENGTH - _ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = np.arange(len(place)) + LENGTH <= offsets[text + 1]
    start = np.flatnonzero(inside)
    if not len(start):
        return none
    new = np.concatenate(([True], (place[start][1:] != place[start][:-1]) | (text[start][1:] != text[start][:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    at = place[start[first]]
    return text[start[first]], start[first], start[last], at, mix(grams[at])


def _by_bucket(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    for b, part in zip(found.tolist(), np.split(order, first[1:])):
        yield b, [c[part] for c in columns]


def shared_anchors(key: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which entries have an anchor that occurs with more than one key."""
    order = np.lexsort((key, anchor))
    a, k = anchor[order], key[order]
    first = np.concatenate(([True], a[1:] != a[:-1]))
    group = np.cumsum(first) - 1
    begin = np.flatnonzero(first)
    end = np.append(begin[1:], len(a)) - 1
    out = np.zeros(len(a), bool)
    out[order] = (k[begin] != k[end])[group]
    return out


def first_documents(text: np.ndarray, piece_start: np.ndarray, piece_end: np.ndarray, anchor: np.ndarray, doc: np.ndarray):
    """(piece, start, smallest document with the same string) for all strings of ``LENGTH`` bytes in the pieces.

    Pieces are laid out anew with their anchors at multiples of the cover's
    cycle: equal strings then have equal residues and the same next cover position.
    """
    size = piece_end - piece_start
    lead = (-(anchor - piece_start)) % _CYCLE
    room = -(-(lead + size + 8) // _CYCLE) * _CYCLE
    base = np.concatenate(([0], np.cumsum(room)))
    where = base[:-1] + lead
    laid = np.zeros(base[-1] + 64, np.uint8)
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    laid[np.repeat(where, size) + inner] = text[np.repeat(piece_start, size) + inner]
    strings = size - LENGTH + 1
    piece = np.repeat(np.arange(len(size)), strings)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = where[piece] + offset
    cover = at + _SHIFT[at % _CYCLE]
    sample = np.unique(cover)
    # Rank by the 47 bytes that every string has from its cover position on, eight at a time.
    rank = np.zeros(len(sample), np.int64)
    for step in (0, 8, 16, 24, 32, LENGTH - max(_SHIFT) - 8):
        word = _words_at(laid, sample + step)
        order = np.lexsort((word, rank))
        r, w = rank[order], word[order]
        rank[order] = np.cumsum(np.concatenate(([False], (r[1:] != r[:-1]) | (w[1:] != w[:-1]))))
    # Starts that differ by less than a cycle may share a cover position; only equal residues can be equal strings.
    tie = rank[np.searchsorted(sample, cover)] * _CYCLE + at % _CYCLE
    begin, close = _words_at(laid, at), _words_at(laid, at + LENGTH - 8)
    order = np.lexsort((close, tie, begin))
    b, t, c = begin[order], tie[order], close[order]
    first = np.flatnonzero(np.concatenate(([True], (b[1:] != b[:-1]) | (t[1:] != t[:-1]) | (c[1:] != c[:-1]))))
    least = np.minimum.reduceat(doc[piece[order]], first)
    out = np.empty(len(piece), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(first, len(order))))
    return piece, offset, out


def repeated_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row_key, spans): per document the byte ranges covered by strings that a smaller doc_id has too.

    ``row_key`` is :func:`row_key` of the row.  Rows without doc_id neither lose
    text nor make others lose it; rows that share an id don't affect each other.
    """
    checkpoint_dir(docs.sparkSession)
    source = _keyed(docs, text)
    buckets = math.ceil((source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUCKET_BYTES) or 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, _, _, _, code = find_anchors(*text_bytes(part.column("text")))
                key = part.column("row_key").to_numpy()[owner]
                for b, (k, c) in _by_bucket((code % np.uint64(buckets)).astype(np.int64), key, (code >> np.uint64(32)).astype(np.uint32)):
                    yield pa.record_batch([pa.array([b]), pa.array([k.tobytes()]), pa.array([c.tobytes()])], ["bucket", "keys", "codes"])

    def common(table: pa.Table) -> pa.Table:
        key = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64)
        code = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint32)
        shared = shared_anchors(key, code)
        return pa.table({"row_key": key[shared], "code": code[shared].view(np.int32)})

    found = source.where("doc_id is not null").select("row_key", "text").mapInArrow(anchors, "bucket long, keys binary, codes binary")
    wanted = found.groupBy("bucket").applyInArrow(common, "row_key long, code int")
    wanted = wanted.groupBy("row_key").agg(F.collect_list("code").alias("codes"))

    names = ["bucket", "text", "sizes", "anchors", "docs", "keys", "starts"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                owner, first, last, at, code = find_anchors(data, offsets)
                lists = part.column("codes")
                asked = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy()).astype(np.uint64) << np.uint64(32)
                asked |= lists.flatten().to_numpy().view(np.uint32).astype(np.uint64)
                mine = np.isin((owner.astype(np.uint64) << np.uint64(32)) | (code >> np.uint64(32)), asked)
                owner, first, end, at, code = owner[mine], first[mine], last[mine] + LENGTH, at[mine], code[mine]
                doc, key = part.column("doc_id").cast(pa.int64()).to_numpy()[owner], part.column("row_key").to_numpy()[owner]
                start = first - offsets[owner]
                for b, (f, e, a, d, k, s) in _by_bucket((code % np.uint64(buckets)).astype(np.int64), first, end, at, doc, key, start):
                    size = e - f
                    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    columns = (data[np.repeat(f, size) + inner], size.astype(np.int32), (a - f).astype(np.int32), d, k, s.astype(np.int32))
                    packed = [zstandard.compress(c.tobytes(), 1) for c in columns]
                    yield pa.record_batch([pa.array([b]), *[pa.array([c]) for c in packed]], names)

    def sort_bucket(table: pa.Table) -> pa.Table:
        kinds = (np.uint8, np.int32, np.int32, np.int64, np.int64, np.int32)
        text, size, anchor, doc, key, start = (
            np.frombuffer(b"".join(map(zstandard.decompress, table.column(n).to_pylist())), kind) for n, kind in zip(names[1:], kinds)
        )
        end = np.cumsum(size, dtype=np.int64)
        begin = end - size
        # Equal pieces are sorted once, for the smallest document that has them.
        seen: dict[tuple[int, bytes], int] = {}
        raw = text.tobytes()
        same = np.array([seen.setdefault((a, raw[b:e]), len(seen)) for a, b, e in zip(anchor.tolist(), begin.tolist(), end.tolist())])
        _, one = np.unique(same, return_index=True)
        least = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(least, same, doc)
        piece, offset, first = first_documents(text, begin[one], end[one], begin[one] + anchor[one], least)
        # Runs of strings in a piece with the same first document.
        new = np.flatnonzero(np.concatenate(([True], (piece[1:] != piece[:-1]) | (first[1:] != first[:-1]))))
        run_piece, run_from, run_first = piece[new], offset[new], first[new]
        run_to = offset[np.append(new[1:], len(piece)) - 1] + LENGTH
        runs = np.bincount(run_piece, minlength=len(one))
        at = np.repeat((np.cumsum(runs) - runs)[same], runs[same]) + (
            np.arange(runs[same].sum()) - np.repeat(np.cumsum(runs[same]) - runs[same], runs[same])
        )
        owner = np.repeat(np.arange(len(same)), runs[same])
        gone = run_first[at] < doc[owner]
        at, owner = at[gone], owner[gone]
        return pa.table({"row_key": key[owner], "start": start[owner] + run_from[at], "end": start[owner] + run_to[at]})

    cut = source.join(wanted, "row_key").select("row_key", "doc_id", "text", "codes").mapInArrow(
        pieces, "bucket long, text binary, sizes binary, anchors binary, docs binary, keys binary, starts binary"
    )
    spans = cut.groupBy("bucket").applyInArrow(sort_bucket, "row_key long, start long, end long")
    return spans.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def row_key(text: str = "text") -> Column:
    """Tells rows apart, also those that share an id."""
    return F.xxhash64("doc_id", text)


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """The one form in which texts are shuffled, so that Spark reuses the exchange for both joins."""
    return docs.select(row_key(text).alias("row_key"), "doc_id", F.coalesce(F.col(text), F.lit("")).alias("text"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, kept, n_bytes, removed) of every row.

    ``kept`` holds the bytes that no repeated string covers; it may cut through
    a character.  ``removed`` lists the maximal removed byte ranges.  NULL texts
    are empty; texts under ``LENGTH`` bytes stay whole.
    """
    source = _keyed(docs, text).join(repeated_spans(docs, text), "row_key", "left").select("doc_id", "text", "spans")
    kind = source.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                kept, sizes, removed = [], [], []
                for value, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    data, merged = value.encode(), []
                    for span in spans or []:
                        if merged and span["start"] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], span["end"])
                        else:
                            merged.append([span["start"], span["end"]])
                    edges = [0, *(x for m in merged for x in m), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    sizes.append(len(data))
                    removed.append([{"start": a, "end": b} for a, b in merged])
                ranges = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.record_batch([part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), ranges], ["doc_id", "kept", "n_bytes", "removed"])

    return source.mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, removed array<struct<start:long,end:long>>")
