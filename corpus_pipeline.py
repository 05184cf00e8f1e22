"""From raw documents to token ids: five stages, each a Spark job over all that the one before it kept.

Poor documents go, repeated lines go, one document of each near-duplicate group
stays, sources are mixed to their target weights, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import line_dedup, mixing, piece_encoding, quality, simhash
from shelfwise.llm.queries import default_model
from shelfwise.session import checkpoint_dir, fresh_dir, read_table

SHINGLE_WORDS = 3
MOST_DIFFERING_BITS = 3


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labelled ones scores below the threshold."""
    described = quality.describe(docs)
    model = quality.fit_quality(described, read_table(spark, data_dir, "labels"), ~quality.held_out(F.col("doc_id")))
    scored = quality.score_quality(quality.describe(docs, keep=docs.columns), model)
    return scored.where(F.col("score") >= quality.KEEP_FROM).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; documents of which nothing is left go."""
    joined = docs.join(line_dedup.repeated_lines(docs), "doc_id", "left")
    text = line_dedup.without_lines(F.col("text"), F.col("lines"))
    left = joined.withColumn("text", text).where(F.col("lines").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=SHINGLE_WORDS, radius=MOST_DIFFERING_BITS)
    first = groups.where("doc_id = component_id").select("doc_id").distinct().withColumn("_first", F.lit(True))
    kept = docs.join(first, "doc_id", "left").where(F.col("_first") | F.col("doc_id").isNull())
    return kept.withColumn("_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_key"]).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target; a row for each copy."""
    taken = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("_id"), "draw").agg(F.max("copies").alias("_copies"))
    keyed = docs.withColumn("_draw", mixing.draw(F.col("doc_id"), F.col("text")))
    joined = keyed.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_draw") == F.col("draw"))).where("_copies > 0")
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return piece_encoding.encode(docs, piece_encoding.Pieces.load(default_model()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_targets),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored as Parquet in the shared checkpoint folder."""
    root = fresh_dir(checkpoint_dir(spark), "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
