"""Remove lines that repeat an earlier line, exactly or nearly, by an exact set-similarity join.

A line is the set of its words.  Words are ordered from rare to frequent.  Two
lines with Jaccard similarity t or more must share a word among their first
n - ceil(t n) + 1 words, so lines meet on those words only.  A meeting counts
as a candidate if the sizes are close enough, if enough words follow the shared
one (position), and if small sketches don't already show too many differing
words; the candidate's full word sets then decide.

Equal lines are folded into one class first.  A line needs one similar earlier
line to go, so each is first checked against the likeliest of the few earliest
candidates of its words, and just the lines left undecided against all of them,
on those words that had more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import IS_SPACE, mix, runs, span_hashes, text_bytes, text_slices
from shelfwise.session import checkpoint_dir, fresh_dir

SIMILARITY = 0.8
#: Word frequencies are counted in a table of this fixed size; words may share an entry.
_ENTRIES = 1 << 22
_SEGMENT = 1 << 16
#: Bytes of text worked on at a time: few enough for the numbers made of them to stay in the processor's cache.
_SLICE = 1 << 18
#: Partners a line is checked against for each shared word before all others are looked at.
_FIRST_PARTNERS = 3
#: Lines of so many words also get a sketch of counts, as 64 parities say little about them.
_COUNTED_WORDS = 64
_LEVEL_BITS = np.uint64(59)
_PAIR = ["later_doc", "later_line", "earlier_doc", "earlier_line"]
#: Size of the tables that tell which rows a join may need.
_SPOT_BITS = 23
_SPOT_SHIFT = np.uint64(64 - _SPOT_BITS)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, line number within the text, hash) of every word, in order."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(~IS_SPACE[data])
    inner = offsets[1:-1]
    place = np.searchsorted(starts, inner, "right") - 1
    split = inner[(place >= 0) & (inner > starts[place]) & (inner < ends[place])] if len(starts) else inner[:0]
    if len(split):
        split = np.unique(split)
        starts, ends = np.sort(np.concatenate((starts, split))), np.sort(np.concatenate((ends, split)))
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    text = np.searchsorted(offsets[1:], starts, "right")
    return text, breaks[starts] - breaks[offsets[text]], span_hashes(data, starts, ends)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """One byte per table entry: 0 unused, 1 a word seen once in all texts, then 2 + log2 of the count.

    Each task counts its words in a table of its own; the tables are added up
    by segment on the executors.  What reaches the driver has a fixed size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_ENTRIES, np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                entry = (_words(part.column("text"))[2] % np.uint64(_ENTRIES)).astype(np.int64)
                np.add.at(table, entry, np.uint32(1))
        for segment in np.flatnonzero(table.reshape(-1, _SEGMENT).any(axis=1)):
            counts = table[segment * _SEGMENT : (segment + 1) * _SEGMENT].tobytes()
            yield pa.record_batch([pa.array([segment], pa.int32()), pa.array([counts])], ["segment", "counts"])

    def add(key: tuple[pa.Scalar, ...], groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SEGMENT, np.uint64)
        for batch in groups:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        level = np.where(total > 1, 2 + np.log2(np.maximum(total, 1)).astype(int), total.astype(int)).astype(np.uint8)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([level.tobytes()])], ["segment", "levels"])

    levels = np.zeros(_ENTRIES, np.uint8)
    counted = docs.select("text").mapInArrow(count, "segment int, counts binary")
    for row in counted.groupBy("segment").applyInArrow(add, "segment int, levels binary").collect():
        levels[row.segment * _SEGMENT : (row.segment + 1) * _SEGMENT] = np.frombuffer(row.levels, np.uint8)
    return np.minimum(levels, 31)


def _by_group_and_word(group: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Order by group, then word: by one number of both, unless two words agree in all bits that fit in."""
    bits = int(group[-1]).bit_length() if len(group) else 0
    key = (group.astype(np.uint64) << np.uint64(64 - bits)) | (word >> np.uint64(bits)) if bits else word
    order = np.argsort(key)
    tied = key[order[1:]] == key[order[:-1]]
    if (word[order[1:]][tied] != word[order[:-1]][tied]).any():
        return np.lexsort((word, group))
    return order


def _line_sets(texts: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, line, first word, size) of every line with words, and all their different words, rare ones first."""
    text, line, word = _words(texts)
    level = levels[(word % np.uint64(_ENTRIES)).astype(np.int64)].astype(np.uint64)
    word = (level << _LEVEL_BITS) | (word >> np.uint64(64 - int(_LEVEL_BITS)))
    new_line = np.concatenate(([True], (text[1:] != text[:-1]) | (line[1:] != line[:-1]))) if len(text) else np.zeros(0, bool)
    group = np.cumsum(new_line)
    order = _by_group_and_word(group, word)
    group, word = group[order], word[order]
    fresh = np.concatenate(([True], (group[1:] != group[:-1]) | (word[1:] != word[:-1]))) if len(word) else new_line
    group, word = group[fresh], word[fresh]
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1]))) if len(word) else np.zeros(0, np.int64)
    return text[new_line], line[new_line], first, np.diff(np.append(first, len(word))), word


def _count_sketches(word: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each long line, how many of its words fall into each of 16 classes, modulo 16; 0 for short lines."""
    long = np.flatnonzero(size >= _COUNTED_WORDS)
    inside = np.repeat(size >= _COUNTED_WORDS, size)
    kind = (mix(word[inside] + np.uint64(5)) >> np.uint64(60)).astype(np.int64)
    owner = np.repeat(np.arange(len(long)), size[long])
    counts = np.bincount(owner * 16 + kind, minlength=16 * len(long)).reshape(-1, 16).astype(np.uint64) & np.uint64(15)
    out = np.zeros(len(size), np.uint64)
    out[long] = np.bitwise_or.reduce(counts << np.arange(0, 64, 4, dtype=np.uint64), axis=1)
    return out


def _count_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much two such sketches differ in all: never more than the lines differ in words."""
    high, ones = np.uint64(0x8888888888888888), np.uint64(0x0F0F0F0F0F0F0F0F)
    # Subtract all 16 counts at once without borrowing from the next, then take the shorter way round.
    apart = ((a | high) - (b & ~high)) ^ ((a ^ ~b) & high)
    negative = (apart & high) >> np.uint64(3)
    apart = (apart ^ (negative * np.uint64(15))) + negative
    pairs = (apart & ones) + ((apart >> np.uint64(4)) & ones)
    return ((pairs * np.uint64(0x0101010101010101)) >> np.uint64(56)).astype(np.int32)


def _classes(docs: DataFrame, levels, similarity: float) -> DataFrame:
    """One row per line with words: place, set key, size, sketches and the words it can meet on."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                text, line, first, size, word = _line_sets(part.column("text"), levels.value)
                if not len(size):
                    continue
                total = np.add.reduceat(mix(word), first)
                parity = np.bitwise_xor.reduceat(np.uint64(1) << (mix(word + np.uint64(9)) >> np.uint64(58)), first)
                prefix = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
                prefix[np.ceil(similarity * (size + 1) - 1e-9) > size] = 0  # no other set can be similar
                position = np.arange(len(word)) - np.repeat(first, size)
                # A word that occurs once in all texts meets no other line.
                meets = (position < np.repeat(prefix, size)) & (word >> _LEVEL_BITS > 1)
                owner = np.repeat(np.arange(len(size)), size)[meets]
                offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(size))))).astype(np.int32)
                yield pa.record_batch(
                    [
                        part.column("doc_id").take(pa.array(text)),
                        pa.array(line.astype(np.int32)),
                        pa.array(mix(total + size.astype(np.uint64)).view(np.int64)),
                        pa.array(size.astype(np.int32)),
                        pa.array(parity.view(np.int64)),
                        pa.array(_count_sketches(word, size).view(np.int64)),
                        # Half a hash will do to meet on; the full sets decide.
                        pa.ListArray.from_arrays(offsets, pa.array(word[meets].astype(np.uint32).view(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(position[meets].astype(np.int32))),
                    ],
                    ["doc_id", "line", "line_set", "size", "parity", "counts", "words", "positions"],
                )

    schema = "doc_id long, line int, line_set long, size int, parity long, counts long, words array<int>, positions array<int>"
    return docs.mapInArrow(compute, schema)


def _folded(lines: DataFrame) -> DataFrame:
    """One row per class of equal lines, with the place of its first line."""
    return lines.groupBy("line_set").agg(
        F.min(F.struct("doc_id", "line")).alias("first"),
        *[F.any_value(c).alias(c) for c in ("size", "parity", "counts", "words", "positions")],
    )


def _by_word_and_place(word: np.ndarray, doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Order by word, then document, then line: by one number of the last two and their rank, if they fit in."""
    low, span = int(doc.min()), int(line.max()) + 1
    if (int(doc.max()) - low + 1) * span >= 1 << 63 or len(word) >= 1 << 32:
        return np.lexsort((line, doc, word))
    order = np.argsort((doc - low) * span + line)
    key = (word[order].astype(np.int64) << 32) | np.arange(len(word))
    return order[np.argsort(key)]


def _candidates(classes: DataFrame, similarity: float, most: int | None) -> DataFrame:
    """Pairs (later, earlier) of lines, each a (doc_id, line), that pass all filters, for ``open`` classes.

    ``distance`` is by how many words they differ at least, as their sketches show.  With ``most`` each
    line gets at most so many partners for each shared word, the earliest.  If
    that may have left some out, ``word`` is the shared word and ``size`` the
    later line's number of words; otherwise both are NULL.
    """
    # Few narrow columns, as every line is sent once for each of its words.
    rows = classes.select("first", "size", "parity", "counts", "open", F.explode(F.arrays_zip("words", "positions")).alias("at")).select(
        F.col("at.words").alias("word"),
        F.col("first.doc_id").alias("doc_id"),
        (F.col("first.line") * 2 + F.col("open").cast("int")).cast("long").alias("line_open"),
        (F.shiftleft(F.col("size").cast("long"), 32) + F.col("at.positions")).alias("size_position"),
        "parity",
        "counts",
    )
    names = [*_PAIR, "distance", "word", "size"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        columns = [np.concatenate(x) for x in zip(*parts)]
        order = _by_word_and_place(*columns[:3])
        word, doc, line_open, both, parity, counts = (c[order] for c in columns)
        parity, counts = parity.view(np.uint64), counts.view(np.uint64)
        line, open_, size, position = line_open >> 1, line_open & 1, both >> 32, both & 0xFFFFFFFF
        # Too few words follow the shared one if it stands late in both lines, so
        # a line where it does looks through those only where it stands early.
        early = size - position >= 2 * similarity / (1 + similarity) * size - 1e-9
        before = np.concatenate(([0], np.cumsum(early)))
        partners = np.concatenate((np.arange(len(word)), np.flatnonzero(early)))
        begin = np.searchsorted(word, word, "left")
        stop = np.where(early, np.arange(len(word)), len(word) + before[:-1])
        begin = np.where(early, begin, len(word) + before[begin])
        later = np.flatnonzero((open_ == 1) & (begin < stop))
        found = np.zeros(len(word), np.int32)
        step = 0
        while len(later):
            earlier = partners[begin[later] + step]
            total = size[later] + size[earlier]
            need = np.ceil(similarity / (1 + similarity) * total - 1e-9)
            distance = np.bitwise_count(parity[later] ^ parity[earlier]).astype(np.int32)
            fits = np.minimum(size[later] - position[later], size[earlier] - position[earlier]) >= need
            fits &= distance <= total - 2 * need
            long = np.flatnonzero(fits & (np.minimum(size[later], size[earlier]) >= _COUNTED_WORDS))
            distance[long] = np.maximum(distance[long], _count_distance(counts[later[long]], counts[earlier[long]]))
            fits[long] = distance[long] <= (total - 2 * need)[long]
            x, y = later[fits], earlier[fits]
            found[x] += 1
            if len(x):
                done = found[x] != most if most else np.ones(len(x), bool)
                cut = [pa.array(c, mask=done) for c in (word[x], size[x].astype(np.int32))]
                yield pa.record_batch([*[pa.array(c) for c in (doc[x], line[x], doc[y], line[y], distance[fits])], *cut], names)
            step += 1
            going = begin[later] + step < stop[later]
            later = later[going & (found[later] < most) if most else going]

    return rows.repartition("word").mapInArrow(
        pair, "later_doc long, later_line long, earlier_doc long, earlier_line long, distance int, word int, size int"
    )


def _likeliest(pairs: DataFrame) -> DataFrame:
    """One pair for each later line, that with the closest sketches."""
    best = pairs.groupBy("later_doc", "later_line").agg(F.min(F.struct("distance", "earlier_doc", "earlier_line")).alias("best"))
    return best.select("later_doc", "later_line", "best.earlier_doc", "best.earlier_line")


def _mark(rows: DataFrame, spots: Callable[[pa.RecordBatch], np.ndarray]) -> Broadcast:
    """A table of fixed size for all tasks, True at the ``spots`` (hashes) of the rows.

    It drops most rows that no join needs before they are shuffled; the join
    that follows is exact.
    """

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(np.unique(spots(batch) >> _SPOT_SHIFT).astype(np.int32))], ["bit"])

    # The executors put bitmaps of 4 KB together; all of them make up the table.
    at = F.col("bit") + 1
    maps = rows.mapInArrow(bits, "bit int").groupBy(F.bitmap_bucket_number(at)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)))
    table = np.zeros((1 << _SPOT_BITS) // 8, np.uint8)
    for number, bitmap in maps.collect():
        table[(number - 1) * len(bitmap) : number * len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(table)


def _is_marked(table: np.ndarray, spots: np.ndarray) -> np.ndarray:
    at = (spots >> _SPOT_SHIFT).astype(np.int64)
    return ((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)


def _place_spots(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.int64).view(np.uint64)) + line.astype(np.uint64))


def _meeting_spots(word: np.ndarray, size: np.ndarray, similarity: float, steps: tuple[int, ...]) -> np.ndarray:
    """A hash of each word with its line's size class; similar lines are at most one class apart."""
    kind = np.floor(np.log(size) / max(-np.log(similarity), 0.1) + 1e-9).astype(np.int64) + 1
    word = word.view(np.uint32).astype(np.uint64) << np.uint64(32)
    return np.concatenate([mix(word + (kind + step).astype(np.uint64)) for step in steps])


def _able_to_meet(lines: DataFrame, sought: DataFrame, similarity: float) -> DataFrame:
    """The lines, each with only those words on which it may meet a line of similar size.

    ``sought`` holds the words and sizes (word, size) of the lines to meet.
    """
    marks = _mark(sought, lambda batch: _meeting_spots(*(c.to_numpy() for c in batch.columns), similarity, (-1, 0, 1)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch.column("words")).to_numpy()
            size = np.repeat(batch.column("size").to_numpy(), counts)
            passes = _is_marked(marks.value, _meeting_spots(batch.column("words").flatten().to_numpy(), size, similarity, (0,)))
            owner = np.repeat(np.arange(len(counts)), counts)[passes]
            offsets = pa.array(np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(counts))))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, batch.column(c).flatten().filter(pa.array(passes))) for c in ("words", "positions")]
            picked = pa.record_batch([*batch.columns[:-2], *lists], batch.schema.names)
            yield picked.filter(pa.array(np.diff(offsets.to_numpy()) > 0))

    return lines.mapInArrow(pick, lines.schema)


def _verified(pairs: DataFrame, docs: DataFrame, levels, similarity: float) -> DataFrame:
    """(doc_id, line) of the later lines whose full word sets are similar enough to the earlier ones."""
    ends = F.array(*[F.struct(F.col(f"{k}_doc").alias("doc_id"), F.col(f"{k}_line").alias("line")) for k in ("later", "earlier")])
    places = pairs.select(F.explode(ends).alias("at")).select("at.doc_id", "at.line")
    asked = _mark(places, lambda batch: _place_spots(*(c.to_numpy() for c in batch.columns)))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                data, offsets = text_bytes(part.column("text"))
                # Cut after each line feed and at the end of each text.
                breaks = np.flatnonzero(data == 10) + 1
                cuts = np.sort(np.concatenate((offsets[:-1], breaks)))
                owner = np.sort(np.concatenate((np.arange(part.num_rows), np.searchsorted(offsets[1:], breaks - 1, "right"))))
                line = np.arange(len(owner)) - np.searchsorted(owner, owner, "left")
                doc = part.column("doc_id").to_numpy()[owner]
                picked = np.flatnonzero(_is_marked(asked.value, _place_spots(doc, line)))
                buffers = [None, pa.py_buffer(np.append(cuts, len(data))), pa.py_buffer(data)]
                texts = pa.Array.from_buffers(pa.large_string(), len(owner), buffers).take(pa.array(picked))
                text, _, first, _, word = _line_sets(texts, levels.value)
                words = pa.ListArray.from_arrays(pa.array(np.append(first, len(word)).astype(np.int32)), pa.array(word.view(np.int64)))
                yield pa.record_batch(
                    [pa.array(doc[picked[text]]), pa.array(line[picked[text]]), words], ["doc_id", "line", "words"]
                )

    sets = docs.mapInArrow(compute, "doc_id long, line long, words array<long>").dropDuplicates(["doc_id", "line"])
    side = lambda k: sets.select(F.col("doc_id").alias(f"{k}_doc"), F.col("line").alias(f"{k}_line"), F.col("words").alias(f"{k}_words"))
    common = F.size(F.array_intersect("later_words", "earlier_words"))
    similar = common >= similarity * (F.size("later_words") + F.size("earlier_words") - common) - 1e-9
    joined = pairs.join(side("later"), ["later_doc", "later_line"]).join(side("earlier"), ["earlier_doc", "earlier_line"])
    return joined.where(similar).select(F.col("later_doc").alias("doc_id"), F.col("later_line").alias("line")).distinct()


def repeated_lines(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, lines): for each document with such lines, the numbers (from 0) of the lines to remove.

    A line goes if some earlier line, by doc_id and then line number, has a word
    set with Jaccard similarity of at least ``similarity``, whether or not that
    line stays itself.  Blank lines are never removed, NULL texts have no lines
    and rows without an id keep all theirs.  Rows that share an id count as one
    document per text; a line of one that also stands at the same place in the
    other is removed from neither.
    """
    spark: SparkSession = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    levels = spark.sparkContext.broadcast(word_frequencies(source))
    # Stored by column: the word lists are read once, the places and keys again at the end.
    stored = fresh_dir(checkpoint_dir(spark), "lines")
    _classes(source, levels, similarity).write.parquet(stored)
    lines = spark.read.parquet(stored)
    pairs = _candidates(_folded(lines).withColumn("open", F.lit(True)), similarity, _FIRST_PARTNERS).checkpoint()
    likeliest = _likeliest(pairs).checkpoint()
    near = _verified(likeliest, source, levels, similarity).checkpoint()
    done = near.select(F.col("doc_id").alias("later_doc"), F.col("line").alias("later_line"))
    left = pairs.join(done, ["later_doc", "later_line"], "left_anti").checkpoint()
    others = left.select(*_PAIR)
    undecided = left.where("word is not null")
    if not undecided.isEmpty():
        first = F.struct(F.col("later_doc").alias("doc_id"), F.col("later_line").cast("int").alias("line"))
        place = undecided.select(first.alias("first"), F.lit(True).alias("open")).distinct()
        able = _folded(_able_to_meet(lines, undecided.select("word", "size"), similarity))
        marked = able.join(place, "first", "left").fillna(False, ["open"])
        others = others.union(_candidates(marked, similarity, None).select(*_PAIR))
    others = others.distinct().join(likeliest, _PAIR, "left_anti").checkpoint()
    near = near.union(_verified(others, source, levels, similarity)).checkpoint()
    firsts = lines.groupBy("line_set").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    verdicts = firsts.join(
        near.select(F.struct("doc_id", F.col("line").cast("int").alias("line")).alias("first"), F.lit(True).alias("near")), "first", "left"
    )
    gone = F.col("near").isNotNull() | (F.struct("doc_id", "line") != F.col("first"))
    return (
        lines.select("doc_id", "line", "line_set").join(verdicts, "line_set").where(gone)
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def without_lines(text: Column, lines: Column) -> Column:
    """The text without the numbered lines; unchanged if ``lines`` is NULL."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(lines, i))
    return F.when(lines.isNull(), text).otherwise(F.array_join(kept, "\n"))
