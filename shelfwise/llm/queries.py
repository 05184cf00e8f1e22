"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    disclosure,
    license_scan,
    line_dedup,
    mixing,
    piece_encoding,
    prefix_trie,
    quality,
    simhash,
    substring_dedup,
    topk_search,
    turn_repair,
)
from shelfwise.llm.ordered import joined_digests
from shelfwise.session import checkpoint_dir, read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    checkpoint_dir(spark)
    docs = quality.describe(read_table(spark, data_dir, "documents")).checkpoint()
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"), ~quality.held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data, and of terms that reveal it, in every document."""
    found = disclosure.find_personal_data(read_table(spark, data_dir, "documents"))
    direct = disclosure.KINDS[:-1]
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in direct],
        F.sha2(disclosure.span_list(direct).cast("binary"), 256).alias("base_sha256"),
        disclosure.span_list(disclosure.KINDS).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one, by exact inner product."""
    return topk_search.search_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it has and which of them repeat an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    removed = F.coalesce("lines", F.array().cast("array<int>"))
    return docs.select("doc_id", lines.alias("n_lines")).join(line_dedup.repeated_lines(docs), "doc_id", "left").select(
        "doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines")
    )


def piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    pieces = piece_encoding.Pieces.load(model_file or default_model())
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = piece_encoding.encode(docs, pieces, decoded="decoded")
    return decoded.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.col("text")).alias("round_trip")
    )


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document declares, where three plain notices stand, and how freely it may be reused."""
    basic = ("under the mit license", "apache license version 2", "cc by nc")
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    found = found.withColumn("_basic", F.filter("notices", lambda n: n["phrase"].isin(*basic)))
    starts = F.transform("_basic", lambda n: n["word"])
    names = F.array_sort(F.array_distinct(F.transform("_basic", lambda n: n["license"])))
    return found.select(
        "doc_id",
        "n_words",
        F.size("_basic").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(names, ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"),
        F.col("freedom").alias("score"),
        F.transform("expressions", lambda e: e["expression"]).alias("expressions"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of every listed conversation, its cheapest repair and a digest of the repaired turns.

    ``conversations`` has a row per conv_id, also for those without turns.
    """
    ordered = turn_repair.order_turns(turns)
    marked = turn_repair.mark_turns(ordered).checkpoint()
    plans = turn_repair.plan_repairs(marked).checkpoint()
    repaired = turn_repair.apply_repairs(ordered, marked, plans).withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = joined_digests(repaired, ["conv_id"], ["step"], "line", "\n", "repaired_sha256")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").join(plans, "conv_id", "left").join(digests, "conv_id", "left").select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("edits", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the listed conversations: how many share it, what that saves, and a digest of those that end there."""
    trie, ends = prefix_trie.build_trie(turns, conversations)
    listed = ends.withColumn("ending", F.col("conv_id").cast("string"))
    digests = joined_digests(listed, prefix_trie.NODE, ["conv_id"], "ending", ",", "ends_sha256")
    counts = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return trie.join(digests, prefix_trie.NODE, "left").select(
        *[F.col(c).cast("long").alias(c) for c in counts],
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
