"""Session-level helpers: reading the input tables and finding shared folders.

Every job takes its input folder as an argument.  Output and lineage-cutting
folders come from the session: the checkpoint folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), or an explicit
``shelfwise.output.dir`` setting.  Only when neither is set (a local run)
does the library fall back to a folder under the SQL warehouse directory.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shelfwise.output.dir"


@dataclass(frozen=True)
class InventoryTables:
    """The four inputs of the replenishment jobs.

    workbooks: one row per file found under the raw folders (manifest).
    stock_rows / supply_rows: one row per data line of a workbook's first
    sheet, holding the raw cell texts in header order.
    sales_feed: till report entries, independent of the workbooks.
    """

    workbooks: DataFrame
    stock_rows: DataFrame
    supply_rows: DataFrame
    sales_feed: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_inventory_tables(spark: SparkSession, data_dir: str) -> InventoryTables:
    """Lazily open the inventory tables under ``data_dir``; nothing is read yet."""
    return InventoryTables(
        workbooks=read_table(spark, data_dir, "workbooks"),
        stock_rows=read_table(spark, data_dir, "stock_rows"),
        supply_rows=read_table(spark, data_dir, "supply_rows"),
        sales_feed=read_table(spark, data_dir, "sales_feed"),
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _warehouse_subdir(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write when no explicit path is given."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/shelfwise-output"


def fresh_dir(root: str, label: str) -> str:
    """A new, unique folder name under ``root`` for one run's outputs."""
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet into the checkpoint folder.

    Later plans take its size from the files.  A checkpoint keeps the size that was
    estimated for it, and a join multiplies those of its sides, so in a loop of joins
    the estimate's digits double every round until planning takes longer than the work.
    """
    spark = df.sparkSession
    path = fresh_dir(checkpoint_dir(spark), label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _warehouse_subdir(spark: SparkSession, name: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None) or os.path.abspath("spark-warehouse")
    return f"{warehouse.rstrip('/')}/{name}"
