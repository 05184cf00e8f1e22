"""SentencePiece encoding and decoding with a relational lattice of words.

Texts are cut wherever no piece of the model holds the two characters side by
side, so that no piece can reach across.  For each different word so cut out,
its substrings are joined to the piece table; the matches are the edges of the
word's lattice.  A fold over the edges finds the segmentation: the best path
(Viterbi) for models that score pieces by probability, or the model's merges in
order of rank for byte-pair models, whose scores are ranks and can't be added up.

Stretches of neighbouring documents form blocks, and each block gets the encoded
words that occur in it, so that a word is sent once per block and not once per
occurrence.  Documents travel packed and compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shelfwise.llm.arrow_text import text_slices

MARK = "▁"
#: Longer words are rare; the model's own encoder takes them, as their lattice grows with the square of their length.
LATTICE_CHARS = 48
#: Text in a block; a longer text has a block of its own.
BLOCK_BYTES = 16 << 20
_DECODED_ROWS = 500
_UNKNOWN_SCORE = -1e6


@dataclass(frozen=True)
class Pieces:
    """A model's pieces: ordinary ones with their scores, the single bytes, and the unknown piece."""

    model: bytes
    normal: tuple[tuple[str, int, float], ...]
    bytes_from: int | None
    unknown: int
    merges: bool

    @classmethod
    def load(cls, path: str) -> Pieces:
        with open(path, "rb") as file:
            model = file.read()
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(reader.get_piece_size())
        special = lambda i: reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i)
        normal = tuple((reader.id_to_piece(i), i, reader.get_score(i)) for i in ids if not special(i))
        first_byte = next((i for i in ids if reader.is_byte(i)), None)
        return cls(model, normal, first_byte, reader.unk_id(), all(s == int(s) for _, _, s in normal))

    def cutter(self) -> Callable[[str | None], list[str]]:
        """A function that cuts a text into words: the parts between which no piece can reach."""
        letters = sorted({c for piece, _, _ in self.normal if len(piece) > 1 for c in piece})
        number = np.zeros(0x110000, np.uint16)
        number[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        together = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        pairs = {pair for piece, _, _ in self.normal for pair in zip(piece, piece[1:])}
        for a, b in pairs:
            together[number[ord(a)], number[ord(b)]] = True

        def cut(text: str | None) -> list[str]:
            if not text:
                return []
            seen = MARK + text.replace(" ", MARK)  # as the model sees it
            at = number[np.frombuffer(seen.encode("utf-32-le"), np.uint32)]
            borders = [0, *(np.flatnonzero(~together[at[:-1], at[1:]]) + 1).tolist(), len(seen)]
            return [seen[a:b] for a, b in zip(borders, borders[1:])]

        return cut

    def speller(self) -> Callable[[pa.ListArray], pa.Array]:
        """A function that gives the texts that lists of ids spell."""
        spelled = {i: piece.replace(MARK, " ").encode() for piece, i, _ in self.normal}
        if self.bytes_from is not None:
            spelled |= {self.bytes_from + b: bytes([b]) for b in range(256)}
        table = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.binary())

        def spell(lists: pa.ListArray) -> pa.Array:
            first, last = lists.offsets[0].as_py(), lists.offsets[-1].as_py()
            parts = table.take(lists.values.slice(first, last - first))
            texts = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(lists.offsets, first), parts), b"")
            return pa.array([(value or b"")[1:].decode(errors="replace") for value in texts.to_pylist()], pa.string())

        return spell


def _merge_fold(length: Column, edges: Column) -> Column:
    """Borders left after all merges: always the best-ranked piece over one border, the leftmost of equals.

    The borders are the bits of a long, as a word has at most ``LATTICE_CHARS`` characters.
    """
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), at)
    done = F.lit(1 << 62)

    def merges(edge: Column) -> Column:
        start, end = edge["start"], edge["end"]
        return F.struct((-edge["score"]).alias("rank"), start, (bit(start) + bit(end)).alias("ends"), (bit(end) - bit(start + 1)).alias("inner"))

    def step(ranked: Column) -> Callable[[Column, Column], Column]:
        def merge(borders: Column, _: Column) -> Column:
            joins = lambda m: (borders.bitwiseAND(m["ends"]) == m["ends"]) & (F.bit_count(borders.bitwiseAND(m["inner"])) == 1)
            inner = F.get(F.filter(ranked, joins), F.lit(0))["inner"]
            return F.when(borders >= done, borders).otherwise(F.coalesce(borders.bitwiseAND(F.bitwise_not(inner)), borders + done))

        return merge

    merged = _once(
        F.sort_array(F.transform(F.filter(edges, lambda e: e["end"] - e["start"] > 1), merges)),
        lambda ranked: F.aggregate(F.sequence(F.lit(1), length), bit(length + 1) - 1, step(ranked)),
    )
    return _once(merged, lambda borders: F.filter(F.sequence(F.lit(0), length), lambda at: F.getbit(borders, at) == 1))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once; put in as an expression, it would be for every use."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _best_path_fold(length: Column, edges: Column) -> Column:
    """Borders of the path with the highest total score; a character without a piece costs a fixed penalty."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("borders")))

    def step(best: Column, end: Column) -> Column:
        arriving = F.concat(
            F.filter(edges, lambda e: e["end"] == end),
            F.array(F.struct((end - 1).alias("start"), end.alias("end"), F.lit(_UNKNOWN_SCORE).alias("score"), F.lit(-1).alias("id"))),
        )
        paths = F.transform(
            arriving,
            lambda e: F.struct(
                (F.get(best, e["start"])["score"] + e["score"]).alias("score"),
                F.concat(F.get(best, e["start"])["borders"], F.array(end)).alias("borders"),
            ),
        )
        return F.concat(best, F.array(F.array_max(paths)))

    return F.aggregate(F.sequence(F.lit(1), length), start, step, lambda best: F.element_at(best, -1)["borders"])


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, ids) for a table of different words of at most ``LATTICE_CHARS`` characters."""
    spark = words.sparkSession
    table = spark.createDataFrame(list(pieces.normal), "piece string, id int, score double")
    longest = max(len(p) for p, _, _ in pieces.normal)
    size = F.length("word")
    starts = words.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(F.col("start") + 1, F.least(size, F.col("start") + longest))).alias("end"))
    edges = (
        spans.withColumn("piece", F.substring(F.col("word"), F.col("start") + 1, F.col("end") - F.col("start")))
        .join(F.broadcast(table), "piece", "left")  # as many rows as the model has pieces
        .where("id is not null or end = 1")  # a row is left of words without any piece
        .groupBy("word")
        .agg(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("start", "end", "score", "id"))).alias("edges"))
    )
    fold = _merge_fold if pieces.merges else _best_path_fold
    cut = edges.withColumn("borders", fold(size, F.col("edges")))

    def ids_of(start: Column, end: Column) -> Column:
        known = F.get(F.filter("edges", lambda e: (e["start"] == start) & (e["end"] == end)), F.lit(0))["id"]
        if pieces.bytes_from is None:
            rest = F.array(F.lit(pieces.unknown))
        else:
            digits = F.hex(F.substring(F.col("word"), start + 1, F.lit(1)).cast("binary"))
            rest = F.transform(
                F.sequence(F.lit(1), F.length(digits), F.lit(2)),
                lambda at: F.conv(F.substring(digits, at, F.lit(2)), 16, 10).cast("int") + pieces.bytes_from,
            )
        return _once(known, lambda piece: F.when(piece.isNotNull(), F.array(piece)).otherwise(rest))

    segments = F.arrays_zip(F.slice("borders", 1, F.size("borders") - 1).alias("a"), F.slice("borders", 2, F.size("borders")).alias("b"))
    return cut.select("word", F.flatten(F.transform(segments, lambda s: ids_of(s["a"], s["b"]))).alias("ids"))


def _blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of a task's rows, each with the number of its block."""
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for part in text_slices(batch, text):
            length = pc.sum(pc.binary_length(part.column(text))).as_py() or 0
            if size and size + length > BLOCK_BYTES:
                block, size = block + 1, 0
            size += length
            yield block, part
    # The Python worker stays; what it keeps is missing in the stages that follow.
    pa.default_memory_pool().release_unused()


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return zstandard.compress(sink.getvalue(), 6)


def _unpack(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(zstandard.decompress(packed)).read_all()


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", decoded: str | None = None) -> DataFrame:
    """All columns of ``docs`` and ``piece_ids``, the ids the model gives the text.

    ``decoded`` names a further column for the text that the ids spell, as
    :func:`decode` gives it, without sending the ids to another Python process.
    NULL and empty texts have no pieces.  Repeated rows are each encoded.
    ``docs`` is read twice and should be a stored table: words that turn up in
    another block at the second reading are encoded one by one, which is slow.
    """
    spark: SparkSession = docs.sparkSession

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, current, found = pieces.cutter(), None, set()

        def rows() -> pa.RecordBatch:
            words = [w for w in found if len(w) <= LATTICE_CHARS]
            return pa.record_batch([pa.array([current] * len(words), pa.int64()), pa.array(words, pa.string())], ["block", "word"])

        for block, part in _blocks(batches, text):
            if block != current:
                yield rows()
                found.clear()
                current = block
            for value in part.column(text).to_pylist():
                found.update(cut(value))
        yield rows()

    # Dealt out by word once: the encoder and the join read the same shuffle.  The test of
    # "first" is always true; it keeps the encoder's side from asking for other columns.
    # A word takes little room until its lattice is spread out, so its partitions must not be
    # merged by their size: their number is given.
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    used = docs.select(text).mapInArrow(list_words, "block long, word string").repartition(tasks, "word")
    different = used.groupBy("word").agg(F.min("block").alias("first")).where("first is not null").select("word")
    encoded = encode_words(different, pieces)

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("block")
            block = batch.column("block").to_numpy()
            first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1]))) if len(block) else []
            packed = [_pack(batch.slice(a, b - a).select(["word", "ids"])) for a, b in zip(first, [*first[1:], len(block)])]
            yield pa.record_batch([pa.array(block[first]), pa.array(packed, pa.binary())], ["block", "packed"])

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part in _blocks(batches, text):
            yield pa.record_batch([pa.array([block], pa.int64()), pa.array([_pack(part)], pa.binary())], ["block", "packed"])

    class Known(dict):
        """The ids of words as bytes; the model's encoder adds those that have had no lattice."""

        reader = None

        def __missing__(self, word: str) -> bytes:
            self.reader = self.reader or sentencepiece.SentencePieceProcessor(model_proto=pieces.model)
            # Behind a line feed no mark is put in front.
            ids = self.reader.encode("\n" + word.replace(MARK, " "))[len(self.reader.encode("\n")) :]
            self[word] = np.array(ids, np.int32).tobytes()
            return self[word]

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        cut, known, spell = pieces.cutter(), Known(), pieces.speller()
        for packed in words.column("packed").to_pylist():
            table = _unpack(packed).combine_chunks()
            lists = table.column("ids").chunk(0)
            ids, ends = lists.flatten().to_numpy().tobytes(), np.cumsum(lists.value_lengths().to_numpy()) * 4
            known.update(zip(table.column("word").to_pylist(), (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))
        done = []
        for packed in texts.column("packed").to_pylist():
            table = _unpack(packed)
            rows = [b"".join(map(known.__getitem__, cut(value))) for value in table.column(text).to_pylist()]
            offsets = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(rows), np.int32)))
            table = table.append_column("piece_ids", ids)
            done.append(table.append_column(decoded, spell(ids)) if decoded else table)
        return pa.concat_tables(done) if done else empty

    schema = StructType([*docs.schema.fields, StructField("piece_ids", ArrayType(IntegerType()))])
    if decoded:
        schema = schema.add(decoded, StringType())
    empty = spark.createDataFrame([], schema).toArrow()
    lookup = used.join(encoded, "word").select("block", "word", "ids").mapInArrow(pack_words, "block long, packed binary")
    packed = docs.mapInArrow(pack_texts, "block long, packed binary")
    return packed.groupBy("block").cogroup(lookup.groupBy("block")).applyInArrow(assemble, schema)


def decode(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add the text that the pieces spell; NULL ids give an empty text."""
    schema = StructType([*encoded.schema.fields, StructField(into, StringType())])
    names = encoded.columns

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell_ids = pieces.speller()
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(start, _DECODED_ROWS)
                yield pa.record_batch([*part.columns, spell_ids(part.column(ids))], [*names, into])

    return encoded.mapInArrow(spell, schema)
