"""Search forest settings for the lowest holdout error.

Every candidate is trained on the same positional training rows and scored
on the same test rows, so errors are comparable.  The loop over candidates
runs on the driver; each fit and evaluation is a distributed MLlib job.  Equal
rows are counted once for all candidates, which then read only the different ones.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.forecast import EQUAL_ROWS, ForestSettings, count_equal_rows, fit_forest, holdout_split, predict
from shelfwise.session import checkpoint_dir

# Candidate settings: tree depth, split bins and features tried per split.
DEPTHS = (5, 10)
BINS = (32, 64)
FEATURE_SUBSETS = ("all", "onethird")


def tune_forest(
    features: DataFrame,
    label: str = "sales",
    depths=DEPTHS,
    bins=BINS,
    subsets=FEATURE_SUBSETS,
) -> DataFrame:
    """One row per candidate: max_depth, max_bins, feature_subset, mae, rank (1 = best)."""
    spark = features.sparkSession
    checkpoint_dir(spark)
    marked = count_equal_rows(holdout_split(features), "is_test", label, *ForestSettings().features).checkpoint()
    train = marked.where(~F.col("is_test"))
    test = marked.where(F.col("is_test"))
    results = []
    for depth, nbins, subset in itertools.product(depths, bins, subsets):
        settings = ForestSettings(max_depth=depth, max_bins=nbins, feature_subset=subset)
        model = fit_forest(train, label, settings)
        off = F.abs(F.col(label) - F.col("_p"))
        mean = F.sum(off * F.col(EQUAL_ROWS)) / F.sum(F.when(off.isNotNull(), F.col(EQUAL_ROWS)))
        err = predict(model, test, "_p").agg(mean).first()[0]
        results.append((depth, nbins, subset, err))
    df = spark.createDataFrame(
        results, "max_depth INT, max_bins INT, feature_subset STRING, mae DOUBLE"
    )
    # One row per candidate: a handful of rows, ranked in one window.
    best_first = Window.orderBy(F.col("mae").asc_nulls_last(), "max_depth", "max_bins", "feature_subset")
    return df.withColumn("rank", F.rank().over(best_first))
