"""Document quality from gradient-boosted trees over text statistics.

Statistics are counted over all bytes of a batch at once with numpy.  Spark's
gradient-boosted trees (which split on binned histograms) learn from the
labelled documents; the fitted trees are then flattened into arrays, and a
batch of documents walks down all trees together, one level a step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import IS_SPACE, runs, span_hashes, text_bytes, text_slices
from shelfwise.session import checkpoint_dir

#: Documents scoring at least this are kept.
KEEP_FROM = 0.3

STATISTICS = (
    "log_bytes", "log_words", "log_lines", "word_length", "letters", "upper_case", "digits",
    "punctuation", "symbols", "non_ascii", "white_space", "bytes_per_line", "distinct_words",
    "repeated_lines", "symbol_words", "short_words", "long_words", "sentence_ends", "repeated_pairs",
)


def _byte_classes() -> np.ndarray:
    """Per byte value one bit for each class of characters that is counted."""
    b = np.arange(256)
    upper = (b >= 65) & (b <= 90)
    lower = (b >= 97) & (b <= 122)
    digit = (b >= 48) & (b <= 57)
    stop = np.isin(b, list(b".,;:!?'\"()-"))
    symbol = (b > 32) & (b < 127) & ~(upper | lower | digit | stop)
    classes = (upper | lower, upper, digit, stop, symbol, b >= 128, IS_SPACE, b == 10, np.isin(b, list(b".!?")))
    return np.stack(classes).astype(np.uint8)


_CLASSES = _byte_classes()


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text, in the order of ``STATISTICS``; all finite, also for empty texts."""
    data, offsets = text_bytes(texts)
    begin, end = offsets[:-1], offsets[1:]
    size = (end - begin).astype(float)
    count = []
    for member in _CLASSES:
        sums = np.concatenate(([0], np.cumsum(member[data], dtype=np.int32)))
        count.append((sums[end] - sums[begin]).astype(float))
    letters, upper, digits, stops, symbols, other, space, breaks, ends = count
    # Words and lines end at the border of a text as well as at white space.
    word = ~IS_SPACE[data]
    word_at, word_to = _cut(*runs(word), offsets)
    line_at, line_to = _cut(*runs(data != 10), offsets)
    doc_of_word = np.searchsorted(end, word_at, "right")
    doc_of_line = np.searchsorted(end, line_at, "right")
    n = len(size)
    per_doc = lambda doc, weights=None: np.bincount(doc, weights, n).astype(float)
    words = np.maximum(per_doc(doc_of_word), 1)
    lines = np.maximum(per_doc(doc_of_line), 1)
    length = word_to - word_at
    odd = np.concatenate(([0], np.cumsum(_CLASSES[4][data], dtype=np.int32)))
    hashes = span_hashes(data, word_at, word_to)
    pairs = hashes[1:] * np.uint64(31) + hashes[:-1]
    inside = doc_of_word[1:] == doc_of_word[:-1]
    safe = np.maximum(size, 1)
    columns = (
        np.log1p(size), np.log1p(words), np.log1p(lines), per_doc(doc_of_word, length) / words, letters / safe,
        upper / np.maximum(letters, 1), digits / safe, stops / safe, symbols / safe, other / safe,
        space / safe, np.log1p(size / lines), _distinct(doc_of_word, hashes, n) / words,
        1 - _distinct(doc_of_line, span_hashes(data, line_at, line_to), n) / lines,
        per_doc(doc_of_word, odd[word_to] > odd[word_at]) / words,
        per_doc(doc_of_word, length <= 3) / words, per_doc(doc_of_word, length >= 12) / words,
        ends / words, 1 - (_distinct(doc_of_word[1:][inside], pairs[inside], n) + 1) / words,
    )
    return np.stack(columns, axis=1)


def _cut(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut spans at the borders between texts, where the bytes of two texts touch."""
    place = np.searchsorted(starts, offsets, "right") - 1
    inner = (place >= 0) & (offsets > starts[place]) & (offsets < ends[place]) if len(starts) else np.zeros(0, bool)
    borders = np.unique(offsets[inner]) if len(starts) else offsets[:0]
    return np.sort(np.concatenate((starts, borders))), np.sort(np.concatenate((ends, borders)))


def _distinct(doc: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Number of different values in each document."""
    if not len(value):
        return np.zeros(n)
    # The document's number takes the upper bits, so that one fast sort groups both.
    bits = np.uint64(64 - max(1, int(n).bit_length()))
    key = np.sort((doc.astype(np.uint64) << bits) | (value & ((np.uint64(1) << bits) - np.uint64(1))))
    new = key[np.concatenate(([True], key[1:] != key[:-1]))]
    return np.bincount((new >> bits).astype(np.int64), minlength=n).astype(float)


@dataclass(frozen=True)
class FlatTrees:
    """All trees as arrays (tree, node); a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the upper class for each row of statistics."""
        tree = np.arange(len(self.weight))[:, None]
        node = np.zeros((len(self.weight), len(rows)), np.int32)
        column = np.arange(len(rows))[None, :]
        for _ in range(self.depth):
            goes_left = rows[column, self.feature[tree, node]] <= self.threshold[tree, node]
            node = np.where(goes_left, self.left[tree, node], self.right[tree, node])
        margin = self.weight @ self.value[tree, node]
        return 1 / (1 + np.exp(np.clip(-2 * margin, -500, 500)))


def flatten(model: GBTClassificationModel) -> FlatTrees:
    """Arrays of the fitted trees, padded to the largest one."""
    trees, depth = [], 1
    for tree in model.trees:
        nodes: list[list[float]] = []

        def visit(node, level: int) -> int:
            nonlocal depth
            depth = max(depth, level)
            at = len(nodes)
            nodes.append([0, 0.0, at, at, node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[at][:2] = split.featureIndex(), split.threshold()
                nodes[at][2] = visit(node.leftChild(), level + 1)
                nodes[at][3] = visit(node.rightChild(), level + 1)
            return at

        visit(tree._java_obj.rootNode(), 0)
        trees.append(nodes)
    width = max(map(len, trees))
    table = np.zeros((len(trees), width, 5))
    for i, nodes in enumerate(trees):
        table[i, : len(nodes)] = nodes
    whole = lambda k: table[:, :, k].astype(np.int32)
    return FlatTrees(whole(0), table[:, :, 1], whole(2), whole(3), table[:, :, 4], np.array(model.treeWeights), depth)


def describe(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: doc_id) and ``statistics``, an array of numbers, of every row."""
    keep = keep or ["doc_id"]
    source = docs.select(*[F.col(c) for c in keep], F.col(text).alias("_counted_text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_counted_text"):
                rows = pa.array(list(statistics(part.column("_counted_text"))), pa.list_(pa.float64()))
                yield pa.record_batch([*part.columns[:-1], rows], [*keep, "statistics"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(compute, f"{fields}, statistics array<double>")


def fit_quality(
    described: DataFrame, labels: DataFrame, learn_from: Column, rounds: int = 24, depth: int = 4
) -> FlatTrees | float:
    """Learn ``labels.quality`` (0 or 1) from the described documents for which ``learn_from`` holds.

    All labelled documents are used.  Other labels, NULLs and unlabelled
    documents are left out.  If fewer than two classes remain, the share of 1
    (0.5 if nothing remains) stands in for the model.
    """
    checkpoint_dir(described.sparkSession)
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = (
        described.where(learn_from)
        .select("doc_id", "statistics")
        .join(marked, "doc_id")
        .select("label", array_to_vector("statistics").alias("features"))
        .checkpoint()
    )
    share, classes = rows.agg(F.avg("label"), F.count_distinct("label")).first()
    if classes < 2:
        return 0.5 if share is None else float(share)
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, maxBins=64, stepSize=0.2, seed=5, minInstancesPerNode=5)
    return flatten(trees.fit(rows))


def score_quality(described: DataFrame, model: FlatTrees | float) -> DataFrame:
    """Replace ``statistics`` by ``score`` (0 to 1) in every row.

    Empty and NULL texts are scored like any other, from statistics that are all 0.
    """
    shared = described.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in described.schema.fields if f.name != "statistics"]
    source = described.select(*[f.name for f in kept], "statistics")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitted, n = shared.value, batch.num_rows
            if isinstance(fitted, float):
                score = np.full(n, fitted)
            else:
                score = fitted.score(batch.column("statistics").flatten().to_numpy().reshape(n, len(STATISTICS)))
            yield pa.record_batch([*batch.columns[:-1], pa.array(score)], [*(f.name for f in kept), "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return source.mapInArrow(compute, f"{fields}, score double")


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id; never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
