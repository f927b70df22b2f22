"""A `lead` window operation for skewed keys that may have too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import first, lead, struct


def with_lead(
    df: DataFrame, key: str, order_by: Sequence[str], range_bucket: Column
) -> DataFrame:
    """Add `next`: the `order_by` columns of the key's next row, or null for its last row.

    `range_bucket` must be non-decreasing in the sort order, e.g. a timestamp truncated to the hour.
    Each bucket of a key is sorted independently, and only its last row is shuffled to the second
    window, which spans all of the key's buckets.
    """
    sort_key = struct(*order_by)
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(*order_by)
    bucketed = df.withColumn("_stretch", range_bucket).withColumns(
        {
            "next": lead(sort_key).over(bucket_window),
            "_first": first(sort_key).over(bucket_window),
        }
    )
    key_window = Window.partitionBy(key).orderBy("_stretch")
    boundary_rows = bucketed.filter("next IS NULL").withColumn(
        "next", lead("_first").over(key_window)
    )
    return (
        bucketed.filter("next IS NOT NULL")
        .union(boundary_rows)
        .drop("_stretch", "_first")
    )
