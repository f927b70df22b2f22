"""Read a large CSV file in parallel, even if it has multiline fields.

Spark reads such a file in a single task, because a block may start inside a quoted field. This
module reads it as plain lines, in blocks. Each block is evaluated for both initial quote states
(outside and inside quotes), then one summary row per block resolves the actual state. As in the
other readers, only a leading quote opens a quoted field, so stray quotes are harmless.

This requires a shuffle; prefer the standard reader for many moderately sized files.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from showledger.operators.joins import flag_matching_keys
from showledger.sources.scratch import checkpoint_to_scratch

MAX_RECORD_BYTES = 64 << 20

_BLOCK_KEYS = ["file_name", "block"]

# Matches a line that ends in an unterminated quoted field.
_UNCLOSED_QUOTE_PATTERN = r'\A\ufeff?+(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'


def split_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per CSV `record`, with `file_id`, `file_name` and `record_no`.

    The header is record 0, and empty lines are skipped. If a quoted field is never closed, or not
    within `max_record_bytes`, its lines are emitted as separate records with the same `record_no`.
    This avoids both losing lines and collecting the rest of the file in a single task.
    """
    lines_df = _read_numbered_lines(spark, path)
    fragments_df = checkpoint_to_scratch(lines_df.filter("began_inside OR ends_inside"))
    fragments_df = fragments_df.withColumn(
        "key", concat_ws(":", "file_name", "record_no")
    )
    record_stats_df = fragments_df.groupBy("key").agg(
        expr("sum(octet_length(value) + 1) AS size"),
        expr("bool_and(ends_inside) AS endless"),
    )
    malformed_df = record_stats_df.filter(
        col("endless") | (col("size") > max_record_bytes)
    )
    fragments_df = flag_matching_keys(fragments_df, malformed_df, "key", "broken")

    sorted_lines = sort_array(collect_list(struct("block", "line_no", "value")))
    multiline_df = fragments_df.filter("NOT broken").groupBy("file_name", "record_no")
    multiline_df = multiline_df.agg(
        array_join(sorted_lines["value"], "\n").alias("value")
    )
    single_line_df = lines_df.filter("NOT (began_inside OR ends_inside)").select(
        *multiline_df.columns
    )
    records_df = single_line_df.union(
        fragments_df.filter("broken").select(*multiline_df.columns)
    ).union(multiline_df)
    return records_df.filter(~_is_empty_line()).select(
        xxhash64("file_name").alias("file_id"),
        "file_name",
        "record_no",
        regexp_replace("value", r"\r\z", "").alias("record"),
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their `record_no` and quote state flags, `began_inside` and `ends_inside`."""
    lines_df = spark.read.text(str(path), lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_no"),
        "value",
    )
    end_states = array(
        *[
            concat(lit(prefix), "value").rlike(_UNCLOSED_QUOTE_PATTERN)
            for prefix in ("", '"')
        ]
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    lines_df = _propagate_quote_state(
        lines_df.withColumn("open", end_states), block_window
    )
    record_counts = [
        count_if(~col("open")[state] & ~_is_empty_line()).over(block_window)
        for state in (0, 1)
    ]
    previous_states = coalesce(lag("open").over(block_window), lit([False, True]))
    lines_df = checkpoint_to_scratch(
        lines_df.withColumns(
            {"ended": array(*record_counts), "was_open": previous_states}
        )
    )

    last_line_aggs = [max_by(name, "line_no").alias(name) for name in ("open", "ended")]
    file_window = Window.partitionBy("file_name").orderBy("block")
    blocks_df = _propagate_quote_state(
        lines_df.groupBy(*_BLOCK_KEYS).agg(*last_line_aggs), file_window
    )
    blocks_df = blocks_df.withColumn(
        "start", lag(col("open")[0], 1, False).over(file_window).cast("int")
    )
    record_offset = F.sum(expr("ended[start]")).over(file_window) - expr("ended[start]")
    return lines_df.join(
        blocks_df.select(*_BLOCK_KEYS, "start", record_offset.alias("earlier")),
        _BLOCK_KEYS,
    ).selectExpr(
        *_BLOCK_KEYS,
        "line_no",
        "value",
        "was_open[start] AS began_inside",
        "open[start] AS ends_inside",
        "earlier + ended[start] - int(NOT open[start]) AS record_no",
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate the quote state in `open` across consecutive segments (lines or blocks).

    On input, `open` holds whether a segment ends inside quotes when it starts outside (index 0) or
    inside (index 1). On output, it holds the same for all segments up to the current one. A segment
    either resets, preserves or toggles the state, so only toggles since the last reset matter.
    """
    from_outside = col("open")[0]
    from_inside = col("open")[1]
    toggle_count = count_if(from_outside & ~from_inside).over(window)
    segments_df = segments_df.withColumn("turned", toggle_count % 2 == 1)
    is_toggled = col("turned")
    reset_state = last(
        when(from_outside == from_inside, from_outside != is_toggled), True
    ).over(window)
    end_states = [
        coalesce(reset_state, lit(state)) != is_toggled for state in (False, True)
    ]
    return segments_df.withColumn("open", array(*end_states)).drop("turned")


def _is_empty_line() -> Column:
    return col("value").isin("", "\r")
