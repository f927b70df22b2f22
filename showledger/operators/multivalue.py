"""Operators for multi-valued columns, such as a title's list of genres."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode_outer, expr, lit, sort_array

from showledger.functions.text import quoted
from showledger.operators.dedup import split_by_key_uniqueness
from showledger.operators.ranking import count_by


def explode_with_weights(df: DataFrame, items: Column, name: str) -> DataFrame:
    """Explode to one row per item, with 1-based `<name>_no`, list size `k` and `weight` 1/k."""
    columns = [quoted(column) for column in df.columns]
    with_items = df.withColumn("_items", items).selectExpr(
        "*", "array_size(_items) AS k"
    )
    # With a non-outer explode, Spark would evaluate each list twice more just to check it is non-empty.
    exploded = with_items.selectExpr("*", "posexplode_outer(_items) AS (_place, _item)")
    return exploded.filter("_place IS NOT NULL").selectExpr(
        *columns,
        f"_place + 1 AS {quoted(name + '_no')}",
        f"_item AS {quoted(name)}",
        "k",
        "1 / k AS weight",
    )


def count_items_by_list_size(
    df: DataFrame,
    keys: Sequence[str],
    items: Column,
    name: str,
    times: str | None = None,
) -> DataFrame:
    """Count the occurrences (`n`) of each item, grouped by `keys` and list size `k`.

    Each row counts once, or is weighted by the `times` column if given. The counts are integers,
    so they sum exactly across tasks and streaming batches, and can be retracted.
    """
    count = F.sum(times) if times else F.count("*")
    return (
        explode_with_weights(df, items, name)
        .groupBy(*keys, name, "k")
        .agg(count.alias("n"))
    )


def sum_item_weights(counts: DataFrame, places: int | None = None) -> DataFrame:
    """Sum `count_items_by_list_size` output into one `weight` per item.

    Weights are rounded half up if `places` is given.
    """
    keys = [name for name in counts.columns if name not in ("k", "n")]
    # Round to 18 places first so repeating decimals such as 1/3 and 1/6 sum to exactly 0.5.
    exact_weight = "round(sum(cast(n AS decimal(38,22)) / k), 18)"
    weight = exact_weight if places is None else f"round({exact_weight}, {places:d})"
    return counts.groupBy(*keys).agg(expr(f"double({weight}) AS weight"))


def count_co_occurrences(df: DataFrame, items: Column) -> DataFrame:
    """Count the rows (`n`) containing both `a` and `b`, for a <= b. If a = b, `n` is a's frequency.

    Items must be distinct within a row. No self-join is needed, and each distinct list is
    exploded once, however many rows share it.
    """
    list_counts = count_by(df, [sort_array(items).alias("items")], "n")
    exploded = list_counts.selectExpr("*", "posexplode_outer(items) AS (place, a)")
    pairs = exploded.selectExpr(
        "a", "explode(slice(items, place + 1, array_size(items))) AS b", "n"
    )
    return pairs.groupBy("a", "b").agg(expr("sum(n) AS n"))


def build_distinct_count_cube(
    df: DataFrame, key: str, dimensions: Mapping[str, Column], name: str
) -> DataFrame:
    """Compute the exact distinct count of non-null keys per cube cell; null means "all".

    Each dimension is an array of the row's distinct values. Spark's built-in `cube` with a distinct
    count would shuffle every key once per cell. Here only duplicate keys are carried into the
    cells; rows with unique keys are pre-aggregated before being exploded.
    """

    def explode_dimensions(rows: DataFrame) -> DataFrame:
        for dimension in dimensions:
            with_all = concat(dimension, array(lit(None)))
            rows = rows.withColumn(dimension, explode_outer(with_all))
        return rows

    projected = df.select(key, *dimensions.values()).toDF(key, *dimensions)
    unique_rows, duplicate_rows = split_by_key_uniqueness(projected, key)
    unique_counts = explode_dimensions(count_by(unique_rows, list(dimensions), "n"))
    deduplicated_counts = (
        explode_dimensions(duplicate_rows.distinct())
        .distinct()
        .select(*dimensions, lit(1).alias("n"))
    )
    return (
        unique_counts.union(deduplicated_counts)
        .groupBy(*dimensions)
        .agg(F.sum("n").alias(name))
    )
