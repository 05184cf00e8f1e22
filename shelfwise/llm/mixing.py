"""Mix document sources to target weights by Pareto order sampling.

Each source gets a target amount of words.  A target above the source's own
size first takes every document as often as it fits whole; the rest is a
sample without replacement.  For the sample each document draws a random
number U and is ranked by its odds U/(1-U) divided by the odds of its wanted
inclusion probability, which gives unequal-probability samples of a fixed
size.  The size is fixed in words: documents are taken in rank order until the
words still missing are reached, to half a document.

Ranks run over all sources at once with a distributed prefix sum, so a source
that holds most of the documents is spread over many tasks.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import with_running_offset

WEIGHT_CYCLE = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(doc_id: Column, text: Column, seed: int = SEED) -> Column:
    """64 random bits that depend only on the seed and the row."""
    return F.xxhash64(F.lit(seed), doc_id, text)


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHT_CYCLE,
    share: float = SHARE,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    ``share`` times the total size is dealt out by weight; weights repeat over
    the sources in code point order, NULL last.  A target stops at
    ``most_copies`` times its source's size, and what it can't take goes to the
    others by weight.  With the sources in order of cap per unit of weight, the
    capped ones come first, so the final level (words per unit of weight) is
    that of the first source that can take it.  The windows see one row per
    source.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    table = sizes.withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ).withColumn("_cap", F.col("source_size").cast("double") * most_copies)
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    ) / F.sum("_weight").over(onward)
    table = table.withColumn("_level", level).withColumn("_place", F.row_number().over(by_room))
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct("_place", "_level"))
    table = table.withColumn("_final", F.min(fits).over(everything)["_level"])
    return table.select(
        "source",
        "source_size",
        F.least("_cap", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_cap"))).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    id_column: str = "doc_id",
    preference: Column | None = None,
    seed: int = SEED,
    weights: tuple[float, ...] = WEIGHT_CYCLE,
    share: float = SHARE,
    most_copies: int = MOST_COPIES,
) -> DataFrame:
    """Per row: doc_id, size, source, source_size, target, ``copies`` (0 to ``most_copies``)
    and ``draw``, a hash of id and text that tells rows with one id apart.

    ``preference`` is a positive number per row that multiplies the odds of
    inclusion, for example a quality score; without it all documents of a
    source are equally likely.  The draw depends only on the seed, id and text,
    so reruns agree.  NULL and blank texts have size 0 and are never needed:
    they get only the whole copies of their source.  NULL sources form one
    source.  Rows that are equal in id and text are interchangeable.
    """
    liking = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    sized = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        liking.alias("_liking"),
        draw(F.col(id_column), F.col(text), seed).alias("_draw"),
    )
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies
    ).withColumn("_times", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    joined = sized.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    # 52 bits, shifted by half a step: strictly between 0 and 1.
    u = (F.shiftrightunsigned("_draw", 12).cast("double") + 0.5) / F.lit(float(1 << 52))
    chance = F.col("_times") - F.floor("_times")
    odds = chance / (1 - chance) * F.col("_liking")
    ranked = joined.withColumn(
        "_rank", F.when(odds > 0, u / (1 - u) / odds).otherwise(F.lit(float("inf")))
    ).drop("_liking")
    ranked = with_running_offset(ranked, ["source", "_rank", "doc_id", "_draw"], "size", "_before")
    starts = ranked.groupBy("source").agg(F.min("_before").alias("_start")).withColumnRenamed("source", "_s")
    missing = F.col("target") - F.floor("_times") * F.col("source_size")
    reached = F.col("_before") - F.col("_start") + F.col("size") / 2
    drawn = (F.col("size") > 0) & (F.col("_rank") < float("inf")) & (reached <= missing)
    return ranked.join(starts, F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        (F.floor("_times") + drawn.cast("int")).cast("int").alias("copies"),
        F.col("_draw").alias("draw"),
    )
