"""Document fingerprints that tell how much of two versions differs.

A text is cut into short passages, and their digests go into an invertible
Bloom lookup table: each digest is added to three cells that keep a count, an
exclusive-or of digests and one of check values.  Subtracting the cells of two
versions cancels what they share.  A cell left with a single digest gives it
away; removing it from its other cells uncovers more, until all differing
digests are known.  If that gets stuck the table was too small, and the
versions are compared again with a larger one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import IS_SPACE, mix, runs, span_hashes, text_bytes, text_slices

#: Cells of the table that serves as the fingerprint; larger ones have a multiple of it.
CELLS = 12
GROWTH = 4
#: A passage ends at a line end or after a word that one word in so many is like.
WORDS_A_PASSAGE = 4
_HASHES = 3


def passage_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 64-bit digest) of every different passage of the texts, in order.

    Passages end where their own words say, so an edit changes only the
    passages it touches.  White space within a passage counts.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, ends = runs(~IS_SPACE[data])
    chosen = ends[span_hashes(data, starts, ends) % np.uint64(WORDS_A_PASSAGE) == 0]
    cuts = np.unique(np.concatenate((offsets, chosen, np.flatnonzero(data == 10))))
    begin, end = cuts[:-1], cuts[1:]
    text = np.searchsorted(offsets[1:], begin, "right")
    digest = span_hashes(data, begin, end)
    order = np.lexsort((digest, text))
    text, digest = text[order], digest[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])))
    return text[new], digest[new]


class Sketches:
    """One table of cells for each of several texts."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, np.int64)
        self.digest = np.zeros(n * cells, np.uint64)
        self.check = np.zeros(n * cells, np.uint64)

    def add(self, text: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Add digests, or take them out with sign -1."""
        part = self.cells // _HASHES
        value = mix(digest ^ np.uint64(0xA5A5A5A5))
        for i in range(_HASHES):
            spot = mix(digest + np.uint64(i + 1)) % np.uint64(part)
            cell = text * self.cells + i * part + spot.astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.digest, cell, digest)
            np.bitwise_xor.at(self.check, cell, value)

    def minus(self, other: Sketches) -> Sketches:
        out = Sketches(self.n, self.cells)
        out.count = self.count - other.count
        out.digest = self.digest ^ other.digest
        out.check = self.check ^ other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text: number of digests recovered, and whether that was all; empties the cells."""
        recovered = np.zeros(self.n, np.int64)
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            single = single[mix(self.digest[single] ^ np.uint64(0xA5A5A5A5)) == self.check[single]]
            if not len(single):
                break
            text, digest, sign = single // self.cells, self.digest[single], self.count[single]
            order = np.lexsort((digest, text))
            text, digest, sign = text[order], digest[order], sign[order]
            new = np.concatenate(([True], (text[1:] != text[:-1]) | (digest[1:] != digest[:-1])))
            recovered += np.bincount(text[new], minlength=self.n)
            self.add(text[new], digest[new], -sign[new])
        left = (self.count != 0) | (self.digest != 0)
        return recovered, ~left.reshape(self.n, self.cells).any(axis=1)

    def strings(self) -> list[str]:
        """Each table as base64 text: counts, digests and check values of its cells."""
        parts = [x.reshape(self.n, self.cells) for x in (self.count.astype("<i4"), self.digest, self.check)]
        return [base64.b64encode(b"".join(p[i].tobytes() for p in parts)).decode() for i in range(self.n)]


def _sketch(passages: tuple[np.ndarray, np.ndarray], texts: np.ndarray, cells: int) -> Sketches:
    """Sketches of the chosen texts only."""
    text, digest = passages
    place = np.searchsorted(texts, text)
    mine = (place < len(texts)) & (texts[np.minimum(place, len(texts) - 1)] == text)
    out = Sketches(len(texts), cells)
    out.add(place[mine], digest[mine])
    return out


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Share of the two versions' passages that the other has too, for n pairs of texts; 1 if both are empty."""
    sizes = np.bincount(a[0], minlength=n) + np.bincount(b[0], minlength=n)
    differing = np.zeros(n, np.int64)
    open_, cells = np.arange(n), CELLS
    while len(open_):
        recovered, whole = _sketch(a, open_, cells).minus(_sketch(b, open_, cells)).peel()
        differing[open_[whole]] = recovered[whole]
        open_, cells = open_[~whole], cells * GROWTH
    return np.where(sizes == 0, 1.0, (sizes - differing) / np.maximum(sizes, 1))


def compare_versions(versions: DataFrame, base: str, others: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``fingerprint`` of the base text, and for each other version two columns.

    ``others`` maps a name to a text column; it gives ``<name>_fingerprint`` and
    ``near_<name>``, the likeness (0 to 1) of that version to the base.  Equal
    texts have equal fingerprints and likeness 1.  NULL counts as empty.
    """
    columns = [base, *others.values()]
    source = versions.select(*keep, *[F.col(c).alias(f"_text{i}") for i, c in enumerate(columns)])
    kept = source.schema.fields[: len(keep)]
    names = [*keep, "fingerprint", *[c for name in others for c in (f"{name}_fingerprint", f"near_{name}")]]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text0"):
                n = part.num_rows
                passages = [passage_digests(part.column(f"_text{i}")) for i in range(len(columns))]
                shown = [_sketch(p, np.arange(n), CELLS).strings() for p in passages]
                out = [*part.columns[: len(keep)], pa.array(shown[0], pa.string())]
                for i in range(1, len(columns)):
                    out += [pa.array(shown[i], pa.string()), pa.array(likeness(passages[0], passages[i], n))]
                yield pa.record_batch(out, names)

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["fingerprint string"]
    schema += [f"{name}_fingerprint string, near_{name} double" for name in others]
    return source.mapInArrow(compute, ", ".join(schema))
