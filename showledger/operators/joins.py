"""Skew-aware joins for inputs where a single join key may account for much of the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from showledger.functions.text import quoted
from showledger.operators.cleaning import with_computed_once
from showledger.sources.scratch import checkpoint_to_scratch

HOT_KEY_ROW_THRESHOLD = 10_000
BROADCAST_THRESHOLD_BYTES = 64 << 20

_MAX_HOT_KEYS = 10_000
_HOT_ENTRY_BYTES = 4096
_HASHED_ROW_BYTES = 48
_NUM_SALT_BUCKETS = 64
_BLOOM_FILTER_BITS = 1 << 25


def skew_aware_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_column: str,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Left-join a table with one row per key, without shuffling a hot key into a single task.

    The table's `count_column` holds the number of left-side rows per key; a key is hot if that is
    at least `hot_key_rows`. Entries for the hottest keys are broadcast, with fixed limits on their
    number and size regardless of table size. All other keys go through a regular join with the
    full table. In that join, rows that are already matched or have a null key are salted to spread
    them across tasks.
    """
    join_key = quoted(key)
    value_columns = [quoted(name) for name in table.columns if name != key]
    entries = table.filter(isnotnull(key)).selectExpr(
        join_key, f"struct({', '.join(value_columns)}) AS _entry"
    )
    row_count = col("_entry")[count_column]
    is_small = (
        octet_length(struct(join_key, "_entry").cast("string")) <= _HOT_ENTRY_BYTES
    )
    hot_entries = (
        entries.filter((row_count >= hot_key_rows) & is_small)
        .orderBy(row_count.desc())
        .limit(_MAX_HOT_KEYS)
    )
    probed = rows.join(broadcast(hot_entries.toDF(key, "_hot")), key, "left")

    salt = f"if(_hot IS NOT NULL OR {join_key} IS NULL, spark_partition_id(), -1)"
    salted_rows = probed.selectExpr("*", f"{salt} AS _salt")
    # Spark would constant-fold a plain literal, removing the salt from the join keys.
    salted_entries = with_computed_once(entries, "_salt", lit(-1))
    value_exprs = [f"coalesce(_hot, _entry).{name} AS {name}" for name in value_columns]
    joined = salted_rows.join(salted_entries, [key, "_salt"], "left")
    return joined.selectExpr(*map(quoted, rows.columns), *value_exprs)


def join_table(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Inner- or left-join a table that may have multiple rows per key.

    Eagerly estimates the table's size and broadcasts it if it fits in `broadcast_bytes`. Otherwise
    each hot key's rows are spread over salt buckets, and its table rows are replicated to each.
    """
    size_bytes = F.sum(octet_length(struct("*").cast("string")) + _HASHED_ROW_BYTES)
    if (table.agg(size_bytes).first()[0] or 0) <= broadcast_bytes:
        return rows.join(broadcast(table), key, how)
    hot_keys = checkpoint_to_scratch(
        rows.groupBy(key).count().filter(col("count") >= hot_key_rows)
    )
    salt = f"if(_busy, pmod(hash({', '.join(map(quoted, rows.columns))}), {_NUM_SALT_BUCKETS}), 0) AS _lane"
    all_salts = f"explode(sequence(0, if(_busy, {_NUM_SALT_BUCKETS - 1}, 0))) AS _lane"
    salted_rows = (
        flag_matching_keys(rows, hot_keys, key, "_busy")
        .selectExpr("*", salt)
        .drop("_busy")
    )
    replicated_table = (
        flag_matching_keys(table, hot_keys, key, "_busy")
        .selectExpr("*", all_salts)
        .drop("_busy")
    )
    # Spark estimates size from the compressed files and might broadcast the replicated table.
    return salted_rows.join(replicated_table.hint("merge"), [key, "_lane"], how).drop(
        "_lane"
    )


def flag_matching_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    flag_column: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add a boolean `flag_column` for whether the row's key is in `table`. Null keys never match.

    Eagerly estimates the size of the table's keys. If they fit in `broadcast_bytes`, the rows are
    not shuffled. Otherwise a fixed-size Bloom filter eliminates most non-matching rows, and only
    the rest go through `skew_aware_left_join`.
    """
    keys = table.select(key).dropna()
    columns = [*map(quoted, rows.columns)]
    size_bytes = F.sum(octet_length(col(key).cast("string")) + _HASHED_ROW_BYTES)
    if (keys.agg(size_bytes).first()[0] or 0) <= broadcast_bytes:
        joined = rows.join(
            broadcast(keys.distinct().withColumn(flag_column, lit(1))), key, "left"
        )
        return joined.select(*columns, isnotnull(flag_column).alias(flag_column))
    candidates, unmatched = _split_by_bloom_filter(rows, keys, key)
    key_counts = candidates.groupBy(key).agg(count("*").alias(flag_column))
    joined = skew_aware_left_join(
        candidates, key_counts.join(keys.distinct(), key), key, flag_column
    )
    flagged = joined.select(*columns, isnotnull(flag_column).alias(flag_column))
    return flagged.union(unmatched.withColumn(flag_column, lit(False)))


def semi_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in `table`, using `flag_matching_keys` to handle skew."""
    return (
        flag_matching_keys(rows, table, key, "_matches")
        .filter("_matches")
        .drop("_matches")
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in `keys` and those whose key is definitely not."""
    # Equal values only hash identically if they share a type and have no collation.
    common_type = rows.select(key).union(keys).schema[0].dataType
    if " collate " in common_type.simpleString():
        return rows, rows.limit(0)
    bit_index = pmod(xxhash64(col(key).cast(common_type)), lit(_BLOOM_FILTER_BITS))
    word_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", expr("1L"), bit_index % 64)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return tuple(
        probed.filter(condition).drop("_word", "_bits")
        for condition in (might_match, ~might_match)
    )
