"""Frequent itemset mining."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, sort_array

from showledger.operators.cleaning import with_computed_once
from showledger.sources.scratch import checkpoint_to_scratch


def find_frequent_itemsets(
    df: DataFrame, items: Column, min_rows: int, min_support: float
) -> DataFrame:
    """Return each set of `items` that meets both thresholds, with its count `n` and `support`.

    Support is relative to the rows with at least one item. Items must be distinct within a row.
    """
    with_items = with_computed_once(df, "items", items)
    baskets = checkpoint_to_scratch(
        with_items.select("items").filter(array_size("items") > 0)
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(min_rows, math.ceil(Fraction(str(min_support)) * num_baskets), 1)
    # FP-growth rounds its count threshold up, so subtracting 0.5 yields exactly `min_count`.
    model = FPGrowth(minSupport=min((min_count - 0.5) / num_baskets, 1.0)).fit(baskets)
    return model.freqItemsets.filter(col("freq") >= min_count).select(
        sort_array("items").alias("items"),
        col("freq").alias("n"),
        (col("freq") / num_baskets).alias("support"),
    )
