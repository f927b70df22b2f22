"""Column profiling. Each profile covers all columns in a single table scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from showledger.functions.lists import split_non_empty, count_items
from showledger.functions.numbers import percent
from showledger.functions.text import is_in, quoted, map_labels
from showledger.operators.cleaning import add_placeholder_rows
from showledger.operators.impute import mode_from_counts, mode_frequency, missing_count
from showledger.operators.ranking import count_by


def value_counts(df: DataFrame) -> DataFrame:
    """Count occurrences (`n`) of each `value`, cast to string, per `column_name`, including null."""
    return count_by(_unpivot_as_strings(df, df.columns), ["column_name", "value"], "n")


def compact_value_counts(df: DataFrame, in_full: Sequence[str] = ()) -> DataFrame:
    """Return `value_counts`, compacted to stay small even for free-text columns.

    Columns listed in `in_full` keep all their entries. Other columns keep one entry for null and
    one for the mode. Each entry records how many `distinct_values` and `cells` it represents.
    """
    retained_value = when(is_in("column_name", in_full), col("value")).alias("_kept")
    return (
        value_counts(df)
        .groupBy("column_name", expr("isnull(value) AS _null"), retained_value)
        .agg(
            mode_from_counts("value").alias("value"),
            expr("max(n) AS n"),
            expr("count(*) AS distinct_values"),
            expr("sum(n) AS cells"),
        )
        .drop("_null", "_kept")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's type, nulls, exact distinct count (including null) and mode."""
    return summarise_value_counts(compact_value_counts(df), dict(df.dtypes))


def summarise_value_counts(counts: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Build the `column_profile` result from `compact_value_counts`, for the columns in `dtypes`."""
    selected_counts = counts.filter(is_in("column_name", dtypes))
    return (
        add_placeholder_rows(selected_counts, "column_name", list(dtypes))
        .groupBy("column_name")
        .agg(
            map_labels("column_name", dtypes).alias("dtype"),
            missing_count("value").alias("null_count"),
            percent("sum(if(value IS NULL, n, 0))", "sum(cells)", places=2).alias(
                "null_pct"
            ),
            expr("coalesce(sum(distinct_values), 0) AS distinct_count"),
            mode_from_counts("value").alias("top_value"),
            mode_frequency("value").alias("top_count"),
        )
    )


def profile_list_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count non-null cells and total, empty and duplicate items per comma-separated column."""
    cells = _unpivot_as_strings(df, columns).filter("value IS NOT NULL")
    parsed = cells.withColumns(
        {"k": count_items("value"), "filled": split_non_empty("value")}
    )
    exploded = parsed.selectExpr(
        "column_name",
        "k",
        "array_size(filled) AS filled",
        "array_distinct(filled) AS members",
    ).selectExpr("*", "posexplode_outer(members) AS (place, member)")
    # Take cell-level metrics from the first exploded row only, to avoid double counting.
    item_stats = exploded.groupBy("column_name", "member").agg(
        expr("sum(if(place > 0, 0, 1)) AS cells"),
        expr("sum(if(place > 0, 0, k)) AS pieces"),
        expr("sum(if(place > 0, 0, filled)) AS filled"),
        expr("count(member) AS members"),
        expr("max(k) AS k"),
    )
    totals = (
        add_placeholder_rows(item_stats, "column_name", columns)
        .groupBy("column_name")
        .agg(
            expr("sum(cells) AS cells"),
            expr("sum(pieces) AS pieces"),
            expr("sum(pieces - filled) AS empty_pieces"),
            expr("sum(filled - members) AS repeated_pieces"),
            expr("count(member) AS distinct_values"),
            expr("max(k) AS max_pieces"),
        )
    )
    return totals.fillna(0)


def _unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    as_strings = df.selectExpr(
        *[f"string({name}) AS {name}" for name in map(quoted, columns)]
    )
    return as_strings.unpivot([], None, "column_name", "value")
