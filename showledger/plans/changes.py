"""Change data capture (CDC): apply a feed of upserts and withdrawals to the catalog.

Each update contains a full record. For each id, the latest `changed_at` wins (nulls are oldest),
with ties broken by the highest `update_id`. Results are therefore unaffected by out-of-order or
duplicate delivery.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    isnull,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from showledger.functions.dates import to_utc_date
from showledger.operators.dedup import first_row_per_key, get_latest_row_per_key
from showledger.operators.joins import semi_join
from showledger.operators.sequences import with_lead
from showledger.plans.catalog import is_show, get_searchable_shows
from showledger.schema import TITLE_COLUMNS, UPDATE_SCHEMA

VERSION_COLUMNS = ("changed_at", "update_id")
_METADATA_COLUMNS = (*VERSION_COLUMNS, "withdrawn")

# Sentinel `valid_to` for a version superseded by an update with a null `changed_at`.
UNKNOWN_TIME = "1800-01-01 00:00:00Z"


def is_listed() -> Column:
    """Return whether a version keeps its title in the catalog, i.e. is not a withdrawal."""
    return ~col("withdrawn").eqNullSafe(True)


def get_latest_updates(
    updates: DataFrame, columns: Sequence[str] = TITLE_COLUMNS
) -> DataFrame:
    """Return the latest update per id. Only `columns` and the update metadata are shuffled."""
    return get_latest_row_per_key(
        updates.select(*columns, *_METADATA_COLUMNS), "show_id", VERSION_COLUMNS
    )


def build_initial_versions(titles: DataFrame) -> DataFrame:
    """Deduplicate an export by id into initial versions that sort before any update."""
    null_metadata = {
        name: lit(None).cast(UPDATE_SCHEMA[name].dataType) for name in _METADATA_COLUMNS
    }
    return (
        first_row_per_key(titles, "show_id")
        .drop("dropped_rows")
        .withColumns(null_metadata)
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Project updates to the schema of `build_initial_versions`.

    Withdrawals are kept as tombstones so that a late-arriving older update cannot undo them.
    """
    return updates.select(*TITLE_COLUMNS, *_METADATA_COLUMNS)


def get_active_titles(versions: DataFrame) -> DataFrame:
    """Return the non-withdrawn versions as catalog rows, each with its `last_update_id`."""
    last_update_id = col("update_id").alias("last_update_id")
    return versions.filter(is_listed()).select(*TITLE_COLUMNS, last_update_id)


def build_version_history(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: each listed version with its `update_id` and validity period.

    A version is valid over [`valid_from`, `valid_to`). `valid_to` is null only when `is_current`.
    `valid_from` is null for versions from the export or from updates without a timestamp.
    """
    first_updates = updates.groupBy("show_id").agg(
        F.min(struct(*VERSION_COLUMNS)).alias("next")
    )
    initial_versions = build_initial_versions(titles).join(
        first_updates, "show_id", "left"
    )
    distinct_updates = (
        updates.filter("show_id IS NOT NULL").drop("received_at").distinct()
    )
    # To handle hot keys, sort in one-minute buckets, or `update_id` ranges for null timestamps.
    minute = floor(unix_seconds("changed_at") / 60)
    update_id_range = when(isnull("changed_at"), shiftright("update_id", 20))
    range_bucket = struct(minute, update_id_range)
    versions = initial_versions.unionByName(
        with_lead(distinct_updates, "show_id", VERSION_COLUMNS, range_bucket)
    )
    return versions.filter(is_listed()).selectExpr(
        *TITLE_COLUMNS,
        "update_id",
        "changed_at AS valid_from",
        f"nvl2(next, nvl(next.changed_at, TIMESTAMP '{UNKNOWN_TIME}'), NULL) AS valid_to",
        "next IS NULL AS is_current",
    )


def get_snapshot_as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the `build_version_history` rows valid at `timestamp`, at most one per id."""
    has_started = col("valid_from") <= timestamp
    has_ended = col("valid_to") <= timestamp
    return versions.filter(~has_started.eqNullSafe(False) & ~has_ended.eqNullSafe(True))


def compute_daily_counts(
    titles: DataFrame, updates: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Count listed ids (`n`) by `dimensions` at the end of each UTC day (`as_of`).

    The date range runs from the first update to the last. Updates are reduced to the latest per id
    and day, and ids are counted per date interval before the intervals are exploded into days.
    """
    columns = ["show_id", *dimensions, *_METADATA_COLUMNS]
    versions = (
        build_initial_versions(titles).select(*columns).union(updates.select(*columns))
    )
    day = unix_date(to_utc_date(col("changed_at"))).alias("day")
    latest_version = F.max(struct(*_METADATA_COLUMNS, *dimensions)).alias("version")
    daily_versions = (
        versions.filter("show_id IS NOT NULL")
        .groupBy("show_id", day)
        .agg(latest_version)
    )
    next_day = (
        lead("day").over(Window.partitionBy("show_id").orderBy("day")).alias("next_day")
    )
    intervals = daily_versions.select("day", next_day, "version.*").filter(is_listed())

    update_days = updates.filter("show_id IS NOT NULL").select(day)
    first_day = coalesce("day", update_days.agg(F.min("day")).scalar()).alias("first")
    last_day = coalesce(
        col("next_day") - 1, update_days.agg(F.max("day")).scalar()
    ).alias("last")
    interval_counts = intervals.groupBy("day", "next_day", *dimensions).count()
    bounded_intervals = interval_counts.select(
        first_day, last_day, *dimensions, "count"
    ).filter("first <= last")
    exploded = bounded_intervals.withColumn("day", explode(sequence("first", "last")))
    as_of_date = date_from_unix_date("day").alias("as_of")
    return exploded.groupBy(as_of_date, *dimensions).agg(F.sum("count").alias("n"))


def compute_row_deltas(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog rows that the updates remove (`sign` -1) and add (`sign` 1).

    All rows for an updated id are removed. Its latest update is added unless it is a withdrawal.
    """
    removed = semi_join(titles, updates, "show_id").withColumn("sign", lit(-1))
    added = (
        get_latest_updates(updates, titles.columns)
        .filter(is_listed())
        .select(*titles.columns)
    )
    return removed.unionByName(added.withColumn("sign", lit(1)))


def index_actions(titles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the `create`, `replace` and `delete` actions needed to sync the search index.

    Each action has the latest update's `update_id`, plus `_id` and `_source` as in an exported
    document. `_source` is null for deletes.
    """
    record = struct(*TITLE_COLUMNS)
    affected_titles = semi_join(titles, updates, "show_id")
    before = get_searchable_shows(affected_titles).select(
        "show_id", record.alias("indexed")
    )
    after = get_latest_updates(updates).select(
        "show_id", "update_id", when(is_listed() & is_show(), record).alias("document")
    )
    indexed = col("indexed")
    document = col("document")
    action = when(indexed.isNull(), "create").when(document.isNull(), "delete")
    changed = after.join(before, "show_id", "left").filter(
        ~indexed.eqNullSafe(document)
    )
    return changed.select(
        col("show_id").alias("_id"),
        action.otherwise("replace").alias("action"),
        "update_id",
        document.alias("_source"),
    )
