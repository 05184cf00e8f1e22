"""Structured Streaming of the till feed into daily units per SKU.

Entries recorded more than ``max_days_late`` days after their sale day are
not counted (they are tallied separately).  Each micro-batch commits its
counted entries and then recomputes the (date, sku_id) totals they touch from
all committed entries of those days.  Resent entries (equal in every column but
entry_id) count once however late the resend arrives, and the stream itself
keeps no state.  Readers take each key's latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import till as TILL
from shelfwise.sources.store import commit_table, committed_tables

FEED_SCHEMA = (
    "entry_id BIGINT, sku_id STRING, sold_on DATE, units DOUBLE, channel STRING, "
    "recorded_at TIMESTAMP_NTZ"
)
ENTRIES = "counted_entries"
TOTALS = "recorded_totals"
LATE = "late_entries"

DEFAULT_MAX_DAYS_LATE = 3


def on_time(max_days_late: int = DEFAULT_MAX_DAYS_LATE):
    """recorded_at before 00:00 of sold_on + max_days_late + 1."""
    deadline = F.to_timestamp_ntz(F.date_add("sold_on", max_days_late + 1).cast("string"))
    return F.col("recorded_at") < deadline


def changed_totals(batch: DataFrame, entries: DataFrame) -> DataFrame:
    """Daily units of the (date, sku_id) keys in ``batch``, over all ``entries``.

    Only the days between the batch's first and last are read.
    """
    first, last = batch.agg(F.min("sold_on"), F.max("sold_on")).first()
    touched = TILL.clean_entries(batch).select("date", "sku_id").distinct()
    of_days = entries.where(F.col("sold_on").between(F.lit(first), F.lit(last)))
    counted = TILL.clean_entries(TILL.distinct_entries(of_days))
    return TILL.daily_units(counted.join(touched, ["date", "sku_id"], "left_semi"))


def start_till_stream(
    spark: SparkSession,
    feed_dir: str,
    store_root: str,
    checkpoint_location: str,
    files_per_trigger: int = 1,
    max_days_late: int = DEFAULT_MAX_DAYS_LATE,
) -> list[StreamingQuery]:
    """Start the daily-units query and the late-entry tally; both stop when caught up."""
    root = store_root.rstrip("/")

    def source() -> DataFrame:
        return (
            spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(feed_dir)
        )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        name = f"batch-{batch_id:012d}"
        # Sorted by day, so that later batches skip the row groups of other days.
        counted = TILL.distinct_entries(batch).sortWithinPartitions("sold_on")
        new = session.read.parquet(commit_table(counted, root, f"{ENTRIES}/{name}"))
        entries = session.read.parquet(*[path for _, path in committed_tables(session, root, ENTRIES + "/")])
        totals = changed_totals(new, entries)
        commit_table(totals.select("*", F.lit(batch_id).alias("batch_id")), root, f"{TOTALS}/{name}")

    def tally(batch: DataFrame, batch_id: int) -> None:
        commit_table(
            batch.select("*", F.lit(batch_id).alias("batch_id")), root, f"{LATE}/batch-{batch_id:012d}"
        )

    totals = (
        source()
        .where(on_time(max_days_late))
        .writeStream
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint_location.rstrip('/')}/totals")
        .trigger(availableNow=True)
        .start()
    )
    late = (
        source()
        .where(~on_time(max_days_late))
        .groupBy()
        .agg(F.count(F.lit(1)).alias("late_entries"))
        .writeStream.outputMode("complete")
        .foreachBatch(tally)
        .option("checkpointLocation", f"{checkpoint_location.rstrip('/')}/late")
        .trigger(availableNow=True)
        .start()
    )
    return [totals, late]


def current_totals(spark: SparkSession, store_root: str) -> DataFrame | None:
    """Daily units per (date, sku_id) as of the latest committed batch of each key."""
    tables = committed_tables(spark, store_root, TOTALS + "/")
    if not tables:
        return None
    rows = spark.read.parquet(*[p for _, p in tables])
    latest = rows.groupBy("date", "sku_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["date", "sku_id", "batch_id"]).drop("batch_id")


def late_entry_count(spark: SparkSession, store_root: str) -> int:
    """Entries dropped as too late, as of the latest committed tally."""
    tables = committed_tables(spark, store_root, LATE + "/")
    if not tables:
        return 0
    rows = spark.read.parquet(*[p for _, p in tables])
    last = rows.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return int(last[0]["late_entries"]) if last else 0
