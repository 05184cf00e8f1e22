"""One product kept under several codes: SKUs linked through shared names.

SKUs and product names form a bipartite graph (an edge per name a SKU is
read with).  Its connected components are found by repeated contraction, see
:mod:`shelfwise.operators.components`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rules import snapshot_priority
from shelfwise.operators.components import connected_components
from shelfwise.session import checkpoint_dir


def sku_name_edges(readings: DataFrame) -> DataFrame:
    """Distinct (sku_id, product) pairs with a known product name."""
    return readings.where(F.col("product").isNotNull()).select("sku_id", "product").distinct()


def component_labels(skus: DataFrame, edges: DataFrame) -> DataFrame:
    """(sku_id, label): label = the smallest sku_id in the SKU's component.

    SKUs and names are both nodes, so a name that many SKUs share is one node
    with many edges, not a group of pairs.
    """
    sku, name = F.concat(F.lit("s"), F.col("sku_id")), F.concat(F.lit("n"), F.col("product"))
    roots = connected_components(edges.select(sku.alias("a"), name.alias("b")))
    placed = skus.join(roots, sku == F.col("node"), "left").select("sku_id", F.coalesce("root", sku).alias("root")).checkpoint()
    lowest = placed.groupBy("root").agg(F.min("sku_id").alias("label"))
    return placed.join(lowest, "root").select("sku_id", "label").checkpoint()


def product_identity_groups(readings: DataFrame) -> DataFrame:
    """Per SKU: its group (smallest SKU of the component) and the group's size.

    A SKU read only with a NULL product is its own group with no names.
    """
    checkpoint_dir(readings.sparkSession)
    # One pass over the readings gives both the SKU list and the edges.
    pairs = readings.select("sku_id", "product").distinct().checkpoint(eager=True)
    skus = pairs.select("sku_id").distinct()
    edges = pairs.where(F.col("product").isNotNull())
    labels = component_labels(skus, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_skus"))
    names = (
        edges.join(labels, "sku_id")
        .select("label", "product")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("group_names"))
    )
    return (
        labels.join(sizes, "label")
        .join(names, "label", "left")
        .select(
            "sku_id",
            F.col("label").alias("group_id"),
            "group_skus",
            F.coalesce(F.col("group_names"), F.lit(0)).cast("long").alias("group_names"),
        )
    )


def sku_master(readings: DataFrame, deliveries: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per SKU over counts, deliveries and tills.

    ``readings`` come with their position, ``deliveries`` and ``entries`` have
    (date, sku_id).  Spreadsheets turn codes into decimals, so one ``.0`` at the end
    of a SKU's text is dropped; ``spellings`` counts the texts behind a SKU.  The
    product is that of the latest reading that names one.
    """
    at = F.struct("date", snapshot_priority("time_of_day"), "pos")
    named = F.max(F.when(F.col("product").isNotNull(), F.struct(at.alias("at"), "product"))).alias("named")
    dates = [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    # Each source is folded to one row per text before they meet.
    texts = readings.groupBy("sku_id").agg(*dates, named, F.lit(True).alias("counted"))
    for source, flag in ((deliveries, "delivered"), (entries, "sold")):
        texts = texts.unionByName(source.groupBy("sku_id").agg(*dates, F.lit(True).alias(flag)), allowMissingColumns=True)
    return (
        texts.withColumnRenamed("sku_id", "text")
        .withColumn("sku_id", F.regexp_replace("text", r"\.0\z", ""))
        .where("sku_id <> ''")
        .groupBy("sku_id")
        .agg(
            F.max("named")["product"].alias("product"),
            F.count_distinct("text").alias("spellings"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *[F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag in ("counted", "delivered", "sold")],
        )
    )
