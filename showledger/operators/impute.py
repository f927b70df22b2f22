"""Imputation of missing values with the mode of their group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, isnull

from showledger.functions.text import is_in, quoted
from showledger.operators.joins import skew_aware_left_join
from showledger.operators.ranking import count_by


def mode_from_counts(column: str, per: str | None = None) -> Column:
    """Aggregate value counts `n` to the non-null mode, breaking ties by the smallest value.

    If `per` is given, returns a window expression partitioned by that column.
    """
    value = quoted(column)
    window = f"OVER (PARTITION BY {quoted(per)})" if per else ""
    return expr(
        f"(min(if({value} IS NULL, NULL, struct(-n, {value} AS value))) {window}).value"
    )


def mode_frequency(column: str) -> Column:
    """Aggregate value counts `n` to the frequency of the mode, or 0 if all values are null."""
    return expr(f"max(if({quoted(column)} IS NULL, 0, n))")


def missing_count(column: str) -> Column:
    """Aggregate value counts `n` to the number of nulls."""
    return expr(f"coalesce(sum(if({quoted(column)} IS NULL, n, 0)), 0)")


def compute_group_modes(df: DataFrame, group_key: str, column: str) -> DataFrame:
    """Return the column's `mode`, its `support` and the `missing` count per non-null group.

    Values are counted first because Spark's built-in `mode` holds all of a group's values in memory.
    """
    counts = count_by(df.filter(isnotnull(group_key)), [group_key, column], "n")
    return counts.groupBy(group_key).agg(
        mode_from_counts(column).alias("mode"),
        mode_frequency(column).alias("support"),
        missing_count(column).alias("missing"),
    )


def fill_with_mode(
    df: DataFrame,
    group_key: str,
    group_values: Sequence[str],
    column: str,
    into: str | None = None,
) -> DataFrame:
    """Fill nulls in `column` with the group's mode, for the groups listed in `group_values`.

    The list bounds the number of modes, so they are broadcast and the rows are not shuffled. For
    an unbounded set of groups, see `get_modes_for_null_rows`.
    """
    modes = compute_group_modes(
        df.filter(is_in(group_key, group_values)), group_key, column
    )
    joined = df.join(
        broadcast(modes.selectExpr(quoted(group_key), "mode AS _mode")),
        group_key,
        "left",
    )
    fill_exprs = {
        into or column: f"coalesce({quoted(column)}, _mode) AS {quoted(into or column)}"
    }
    return joined.selectExpr(
        *({name: quoted(name) for name in df.columns} | fill_exprs).values()
    )


def get_modes_for_null_rows(df: DataFrame, group_key: str, column: str) -> DataFrame:
    """Return the rows where `column` is null, with their group's `mode` and `support`, if any."""
    modes = compute_group_modes(df, group_key, column).filter("missing > 0")
    return skew_aware_left_join(
        df.filter(isnull(column)), modes, group_key, "missing"
    ).drop("missing")
