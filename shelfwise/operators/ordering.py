"""Global positions without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row to one
task.  Running totals over a global order are instead computed the way a
parallel prefix sum is: range-partition by the order keys, total each
partition (one row per partition), prefix-sum those few totals, and add
each row's running total inside its own partition.  The range-partitioned
table is checkpointed so that both of its uses see the same partitions,
even if a stage has to be recomputed after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

_PART = "_range_part"


def _partition_count(spark: SparkSession, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def with_running_offset(
    df: DataFrame,
    order_by: list[str],
    weight: str,
    out: str = "offset",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows strictly before each row.

    Rows are ordered by ``order_by`` ascending (NULLs first); the order keys
    must be unique.  Works at any size: the only single-task step handles one
    row per range partition.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = _partition_count(spark, partitions)
    ranged = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(_PART).agg(F.sum(weight).alias("_part_total"))
    # One row per range partition: the prefix over partitions is bounded by
    # the partition count, not by the data.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        _PART, F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_part_start")
    )
    inside = Window.partitionBy(_PART).orderBy(
        *[F.col(c).asc_nulls_first() for c in order_by]
    ).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    return (
        local.join(F.broadcast(starts), _PART)
        .withColumn(out, F.col("_part_start") + F.col("_local"))
        .drop(_PART, "_part_start", "_local")
    )


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Quantiles per group with linear interpolation between order statistics.

    For n non-NULL values sorted ascending, quantile q is
    v[lo] + (q(n-1) - lo) * (v[hi] - v[lo]) with lo, hi the floor and
    ceiling of q(n-1) (0-based), as ``percentile`` and ``quantile_cont``
    define it.  Values are first folded into a frequency table (one row per
    distinct value, aggregated map-side), then ranked with
    :func:`with_running_offset`; the needed order statistics are picked by an
    equi-join on the group against a table of (group, rank) targets, which
    has at most two rows per quantile per group.  The group and target
    tables are broadcast, which suits the intended use: a few groups (the
    ledger's measures, the four decisions) over any number of values.
    """
    vals = df.select(F.col(group).alias("_g"), F.col(value).alias("_v")).where(
        F.col("_v").isNotNull()
    )
    freq = vals.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = with_running_offset(freq, ["_g", "_v"], "_cnt", "_off", partitions)
    firsts = ranked.groupBy("_g").agg(F.min("_off").alias("_g_start"), F.sum("_cnt").alias("_n"))
    # One row per group: broadcasting keeps a group's values spread over
    # tasks instead of hashing them all to one.
    ranked = ranked.join(F.broadcast(firsts.select("_g", "_g_start")), "_g").withColumn(
        "_lo_rank", F.col("_off") - F.col("_g_start")
    )
    targets = []
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        targets.append(
            firsts.select(
                "_g",
                F.lit(name).alias("_q"),
                F.floor(pos).cast("long").alias("_k_lo"),
                F.ceil(pos).cast("long").alias("_k_hi"),
                (pos - F.floor(pos)).alias("_frac"),
            )
        )
    target = targets[0]
    for t in targets[1:]:
        target = target.unionByName(t)
    points = target.select("_g", "_q", F.col("_k_lo").alias("_k"), F.lit("lo").alias("_side")).unionByName(
        target.select("_g", "_q", F.col("_k_hi").alias("_k"), F.lit("hi").alias("_side"))
    )
    hit = ranked.join(F.broadcast(points), "_g").where(
        (F.col("_k") >= F.col("_lo_rank")) & (F.col("_k") < F.col("_lo_rank") + F.col("_cnt"))
    )
    picked = hit.groupBy("_g", "_q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"),
    )
    result = picked.join(target.select("_g", "_q", "_frac"), ["_g", "_q"]).select(
        "_g",
        "_q",
        (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_qv"),
    )
    wide = result.groupBy("_g").pivot("_q", list(quantiles)).agg(F.first("_qv"))
    return wide.withColumnRenamed("_g", group)


def describe_by(
    df: DataFrame, group: str, value: str, partitions: int | None = None
) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 and max of ``value`` per group.

    The moments are ordinary partial aggregates; the quartiles come from
    :func:`exact_quantiles`.  ``std`` is NULL for fewer than two values.
    """
    moments = df.groupBy(group).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quartiles = exact_quantiles(df, group, value, {"p25": 0.25, "p50": 0.5, "p75": 0.75}, partitions)
    return moments.join(quartiles, group, "left").select(
        group, "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )
