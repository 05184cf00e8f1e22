"""Approximate aggregates for very large ledgers.

Sketch-based aggregates merge partial results map-side, so their cost is
one pass and a small, fixed-size state per group, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantiles reported for each ledger measure.
LEDGER_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
APPROX_MEASURES = ["stock", "supply", "sales"]

# percentile_approx's accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_ledger_quantiles(ledger: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Approximate quantiles of each measure; each is an actual value of it, or NULL if there is none."""
    measures = measures or APPROX_MEASURES
    qs = list(LEDGER_QUANTILES.values())
    # One row even over an empty ledger, so that every measure is reported.
    wide = ledger.agg(
        *[F.percentile_approx(F.col(m).cast("double"), qs, QUANTILE_ACCURACY).alias(m) for m in measures]
    )
    agg = wide.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("q")) for m in measures]))
    )
    return agg.select(
        "measure", *[F.col("q")[i].alias(name) for i, name in enumerate(LEDGER_QUANTILES)]
    )


def approx_distinct_skus_per_day(readings: DataFrame) -> DataFrame:
    """Estimated distinct SKUs counted per date over all times of day."""
    return readings.groupBy("date").agg(
        F.greatest(F.lit(1), F.approx_count_distinct("sku_id", DISTINCT_RSD)).cast("long").alias(
            "skus"
        )
    )
