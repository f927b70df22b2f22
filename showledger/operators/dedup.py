"""Deduplication by row and by key. All comparisons treat nulls as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from showledger.functions.text import concat_matching_names, quoted, row_digest
from showledger.operators.joins import skew_aware_left_join
from showledger.operators.ranking import count_by


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in `copies`."""
    return count_by(df, df.columns, "copies")


def split_by_key_uniqueness(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique key and rows with a duplicate key, plus its `row_count`.

    Rows with a null key are excluded from both. Most keys are unique and cannot be double-counted,
    so a distinct key count only needs to deduplicate the second, much smaller DataFrame.
    """
    keyed_rows = df.filter(isnotnull(key))
    duplicate_keys = count_by(keyed_rows, [key], "row_count").filter("row_count > 1")
    with_counts = skew_aware_left_join(keyed_rows, duplicate_keys, key, "row_count")
    unique_rows = with_counts.filter("row_count IS NULL").drop("row_count")
    return unique_rows, with_counts.filter("row_count IS NOT NULL")


def first_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the first row for each non-null key, with the number of `dropped_rows`.

    Rows are ordered by all columns from left to right, nulls last, so the result does not
    depend on input order or partitioning.
    """
    value_columns = [quoted(name) for name in df.columns if name != key]
    sort_fields = ", ".join(f"isnull({name}), {name}" for name in value_columns)
    first_rows = (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            expr(f"min(struct({sort_fields})) AS _row"),
            expr("count(*) - 1 AS dropped_rows"),
        )
    )
    return first_rows.selectExpr(
        *_unpack_row_columns(df.columns, [key]), "dropped_rows"
    )


def get_latest_row_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row by `version_columns` for each non-null key. Nulls sort as oldest."""
    value_columns = [name for name in df.columns if name not in (key, *version_columns)]
    latest = expr(
        f"max(struct({', '.join(map(quoted, [*version_columns, *value_columns]))})) AS _row"
    )
    latest_rows = df.filter(isnotnull(key)).groupBy(key).agg(latest)
    return latest_rows.selectExpr(*_unpack_row_columns(df.columns, [key]))


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its `row_count`, distinct `versions` and `differing_columns`.

    Scans the input once. Long values are replaced by 16-byte digests before the shuffle.
    """

    def hash_if_long(name: str) -> Column:
        text = f"string({quoted(name)})"
        return expr(
            f"if(octet_length({text}) < 16, binary({text}), unhex(md5({text})))"
        )

    def has_conflict(name: str) -> Column:
        return expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")

    value_columns = [name for name in df.columns if name != key]
    differing_columns = concat_matching_names(
        {name: has_conflict(quoted(name)) for name in value_columns}
    )
    compact_rows = df.filter(isnotnull(key)).withColumns(
        {name: hash_if_long(name) for name in value_columns}
    )
    key_stats = (
        deduplicate_with_counts(compact_rows)
        .groupBy(key)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS versions"),
            differing_columns.alias("differing_columns"),
        )
    )
    return key_stats.filter("row_count > 1")


def compare_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return `left_rows`, `right_rows` and whether the row sets are the `same`, per non-null key."""
    digest = row_digest(left.columns).alias("digest")
    combined = left.select(key, digest, expr("true AS is_left")).union(
        right.select(key, digest, expr("false AS is_left"))
    )
    versions = (
        combined.filter(isnotnull(key))
        .groupBy(key, "digest")
        .agg(
            expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
        )
    )
    return versions.groupBy(key).agg(
        expr("sum(lefts) AS left_rows"),
        expr("sum(rights) AS right_rows"),
        expr("bool_and(lefts > 0 AND rights > 0) AS same"),
    )


def _unpack_row_columns(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    return [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in columns
    ]
