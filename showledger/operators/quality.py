"""Data quality audits for nulls and duplicates, each computed in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnull, when

from showledger.functions.numbers import percent
from showledger.functions.text import concat_matching_names, is_in, quoted, row_digest
from showledger.operators.ranking import count_by


def fingerprint_rows(df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Reduce each row to the fingerprint used by the audits, plus the `keep` columns.

    A fingerprint consists of the row's `digest` and a `missing` struct of per-column null flags.
    """
    null_flags = ", ".join(
        f"isnull({name}) AS {name}" for name in map(quoted, df.columns)
    )
    return df.select(
        *keep,
        row_digest(df.columns).alias("digest"),
        expr(f"struct({null_flags})").alias("missing"),
    )


def repeats(column: str) -> Column:
    """Count duplicates beyond the first occurrence of each value, treating nulls as equal."""
    value = quoted(column)
    return expr(f"count(*) - count(DISTINCT {value}) - int(count(*) > count({value}))")


def audit_nulls(
    fingerprints: DataFrame, extra_metrics: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return `null_count` and `null_pct` per `column_name` from `fingerprint_rows` output.

    Each aggregate in `extra_metrics` adds a row with its result in `null_count`.
    """
    columns = fingerprints.schema["missing"].dataType.names
    wide = fingerprints.agg(
        expr("count(*) AS _rows"),
        *[expr(f"count_if(missing.{name}) AS {name}") for name in map(quoted, columns)],
        *[metric.alias(name) for name, metric in (extra_metrics or {}).items()],
    )
    null_pct = when(
        is_in("column_name", columns), percent("null_count", "_rows", places=2)
    )
    counts = wide.unpivot("_rows", None, "column_name", "null_count")
    return counts.select("column_name", "null_count", null_pct.alias("null_pct"))


def build_quality_report(fingerprints: DataFrame, key: str) -> DataFrame:
    """Return the `audit_nulls` result plus total row, duplicate row and duplicate key counts.

    `fingerprints` is the output of `fingerprint_rows` and must include the `key` column.
    """
    extra_metrics = {
        "TOTAL_ROWS": count("*"),
        "EXACT_DUPLICATE_ROWS": repeats("digest"),
        f"DUPLICATE_{key.upper()}": repeats(key),
    }
    return audit_nulls(fingerprints, extra_metrics)


def count_null_patterns(df: DataFrame, group_key: str) -> DataFrame:
    """Return the `row_count` and `share` of each combination of `missing_columns` per group."""
    pattern = concat_matching_names({name: isnull(name) for name in df.columns})
    counts = count_by(df, [group_key, pattern.alias("missing_columns")], "row_count")
    group_total = f"sum(row_count) OVER (PARTITION BY {quoted(group_key)})"
    return counts.selectExpr("*", f"row_count / {group_total} AS share")
