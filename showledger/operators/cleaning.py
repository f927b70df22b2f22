"""Row-level cleaning transformations. None of them triggers a shuffle."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from showledger.functions.text import to_sql_literals, quoted


def clean_text(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Trim string columns (all of them by default) and replace empty strings with null.

    Only spaces are trimmed. Tabs, line breaks and non-breaking spaces are preserved.
    """
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    cleaned = {
        name: f"nullif(trim({quoted(name)}), '') AS {quoted(name)}" for name in columns
    }
    return df.selectExpr(*[cleaned.get(name, quoted(name)) for name in df.columns])


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into every filter, so Spark evaluates it
    several times per row. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(value)))


def add_placeholder_rows(
    df: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Append one otherwise null row per label, so grouping by `column` includes every label."""
    placeholders = df.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(labels)})) AS {quoted(column)}"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
