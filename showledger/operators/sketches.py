"""Approximate aggregations using fixed-size sketches, for when exact counts are too expensive."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from showledger.functions.text import quoted
from showledger.operators.cleaning import add_placeholder_rows
from showledger.operators.ranking import top_k

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# Sketches are pre-merged in this many buckets so that no task receives one from every task.
_NUM_MERGE_BUCKETS = 256


def hll_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch that `hll_union_estimate` can merge.

    Values are hashed first, so any type is supported and nulls and empty strings are counted.
    """
    return expr(f"hll_sketch_agg(xxhash64({quoted(column)}), {_HLL_BITS})")


def hll_union_estimate(sketch: Column | str) -> Column:
    """Merge HyperLogLog sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return each column's exact `null_count` and `approx_distinct`, counting null as a value."""

    def summarise_column(name: str) -> Column:
        null_count = expr(f"count_if(isnull({quoted(name)})) AS nulls")
        return struct(null_count, hll_sketch(name).alias("sketch")).alias(name)

    bucket_sketches = (
        with_merge_bucket(df).groupBy("_lane").agg(*map(summarise_column, df.columns))
    )
    partial_stats = bucket_sketches.unpivot("_lane", None, "column_name", "part")
    return (
        add_placeholder_rows(partial_stats, "column_name", df.columns)
        .groupBy("column_name")
        .agg(
            expr("coalesce(sum(part.nulls), 0) AS null_count"),
            hll_union_estimate("part.sketch").alias("approx_distinct"),
        )
    )


def find_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find heavy hitters: values making up at least `share` of the `total` non-null count.

    Each `estimate` is within `error * total` of the true count. Every value at or above `share` is
    returned, and none below `share - error` is.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # A frequent-items sketch reporting m values has a count error of at most 4/m of its input size.
    # Per-bucket errors sum to half the error budget, so the threshold is midway between the bounds.
    max_items_tracked = math.ceil(8 / error)
    threshold = Decimal(str(share)) - Decimal(str(error)) / 2
    bucket_sketches = (
        with_merge_bucket(df.select(column).dropna())
        .groupBy("_lane")
        .agg(
            expr(
                f"approx_top_k({quoted(column)}, {max_items_tracked}, {max_items_tracked}) AS leaders"
            ),
            expr("count(*) AS seen"),
        )
    )
    # Store the total as the count of a null sentinel item to avoid a second scan.
    null_item = lit(None).cast(df.schema[column].dataType)
    total_entry = struct(null_item.alias("item"), col("seen").alias("count"))
    item_counts = inline(array_append("leaders", total_entry))
    estimates = (
        bucket_sketches.select(item_counts)
        .groupBy("item")
        .agg(expr("sum(count) AS estimate"))
    )
    # At most this many values can each make up `share - error` of the total.
    max_candidates = math.ceil(1 / (share - error))
    candidates = top_k(estimates, "estimate", "item", max_candidates + 1)
    return (
        candidates.selectExpr("*", "max(estimate) OVER () AS total")
        .filter(f"item IS NOT NULL AND estimate >= total * {threshold:f}")
        .withColumnRenamed("item", column)
    )


def with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add `_lane`, a bucket for pre-merging sketches so no task merges one from every task."""
    return df.withColumn("_lane", spark_partition_id() % _NUM_MERGE_BUCKETS)
