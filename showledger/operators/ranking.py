"""Counting, ranking and top-k operators. Ties are broken by value for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, expr, row_number

from showledger.functions.text import quoted


def ranking_order(measure: str, label: str) -> list[Column]:
    """Return the sort order for all rankings: measure descending, then label with nulls last."""
    return [desc(measure), asc_nulls_last(label)]


def count_by(
    df: DataFrame, keys: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Count rows per key combination into `output_column`. Null keys are included."""
    return df.groupBy(*keys).agg(expr(f"count(*) AS {quoted(output_column)}"))


def top_k(df: DataFrame, measure: str, label: str, k: int) -> DataFrame:
    """Return the first k rows by `ranking_order`. Each task emits only its local top k."""
    return df.orderBy(*ranking_order(measure, label)).limit(k)


def top_k_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return a column's k most frequent values with their `count`. Null counts as a value."""
    return top_k(count_by(df, [column], "count"), "count", column, k)


def with_rank(
    df: DataFrame, keys: Sequence[str], measure: str, label: str
) -> DataFrame:
    """Add a 1-based `rank` within each group. Expects one row per group and label."""
    window = Window.partitionBy(*keys).orderBy(*ranking_order(measure, label))
    return df.withColumn("rank", row_number().over(window))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, label: str, k: int
) -> DataFrame:
    """Return each group's top k rows with their `rank`. Each task emits only its local top k."""
    return with_rank(df, keys, measure, label).filter(f"rank <= {k:d}")
