"""Jobs that keep stored tables in sync with the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.jobs import exports
from showledger.operators.cleaning import clean_text
from showledger.operators.multivalue import sum_item_weights
from showledger.operators.ranking import count_by
from showledger.plans import changes, genres
from showledger.plans.catalog import get_dated_shows
from showledger.schema import TITLE_SCHEMA, UPDATE_SCHEMA
from showledger.sources.documents import load_documents, write_json_lines
from showledger.sources.folders import join_path
from showledger.sources.scratch import staged
from showledger.sources.snapshots import SnapshotTable
from showledger.sources.tables import read_table, replace_partitions, write_table
from showledger.sources.versions import VersionLog

_COUNTS_TABLE = "exported_genre_counts"
_COUNT_SCHEMA = "year_added int, genre string, k int, n bigint"
_WEIGHT_INPUT_COLUMNS = ("show_id", "type", "date_added", "listed_in")
_WEIGHTS_TABLE = "yearly_genre_weights"
_WEIGHT_SCHEMA = "year_added int, genre string, weight double"


def upsert_catalog(records: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Upsert the updates into the stored `catalog` and return its current titles.

    `records` is only used to seed a catalog that does not exist yet. Updates may arrive in any
    order and across any number of calls. Each call appends only the latest versions alongside the
    existing files, so an interrupted run leaves either the old or the new catalog readable.
    """
    version_log = _catalog_log(records.sparkSession, output)
    if not version_log.steps():
        version_log.record(changes.build_initial_versions(clean_text(records)), step=0)
    version_log.record(
        changes.updates_to_versions(clean_text(updates)), version_log.steps()
    )
    return read_catalog(records.sparkSession, output)


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Read the active titles from the catalog maintained by `upsert_catalog`."""
    return changes.get_active_titles(_catalog_log(spark, output).current())


def store_history(records: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Write every version of each title, with its validity period, to `history`."""
    history_df = changes.build_version_history(clean_text(records), clean_text(updates))
    return write_table(history_df, join_path(output, "history"))


def sync_search_index(records: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Write the minimal set of upserts and deletes that updates the index to `index_actions`."""
    actions_df = changes.index_actions(clean_text(records), clean_text(updates))
    return write_json_lines(actions_df, join_path(output, "index_actions"))


def rebuild_search_index(
    records: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Write the exported documents and the index actions, then merge them into `index`.

    A document's `origin` is `change` if the updates modified or added it, and `export` otherwise.
    The index uses the same format as the export and is gzip-compressed.
    """
    exports.search_documents(records, output)
    sync_search_index(records, updates, output)
    folders = [join_path(output, name) for name in ("documents", "index_actions")]
    documents_df = load_documents(records.sparkSession, folders, TITLE_SCHEMA)
    index_df = documents_df.selectExpr(
        "_id", "_source", "if(folder_no = 0, 'export', 'change') AS origin"
    )
    return write_json_lines(index_df, join_path(output, "index"), gzip=True)


def store_yearly_weights(records: DataFrame, output: str) -> DataFrame:
    """Write the genre weights to `yearly_genre_weights`, partitioned by year.

    The underlying counts are written to `exported_genre_counts` as the baseline for every refresh.
    Any updates applied to a previous export are discarded.
    """
    empty_updates_df = records.sparkSession.createDataFrame([], UPDATE_SCHEMA).limit(0)
    _applied_updates_table(records.sparkSession, output).publish(
        changes.get_latest_updates(empty_updates_df, _WEIGHT_INPUT_COLUMNS)
    )
    counts_df = genres.count_cleaned_genres_by_year(
        get_dated_shows(clean_text(records))
    )
    weights_df = sum_item_weights(
        write_table(counts_df, join_path(output, _COUNTS_TABLE))
    )
    return write_table(
        weights_df.repartition("year_added"),
        join_path(output, _WEIGHTS_TABLE),
        ["year_added"],
    )


def refresh_yearly_weights(
    records: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Incrementally refresh the stored weights, overwriting only the stale year partitions.

    `records` must be the export the weights were built from. Updates may arrive in any order and
    across any number of calls, because `applied_updates` keeps the latest update per id. Only rows
    with updated ids are parsed. Deltas are always applied to the export's baseline counts, never to
    a previous refresh, so the job is idempotent and safe to interrupt.
    """
    spark = records.sparkSession
    path = join_path(output, _WEIGHTS_TABLE)
    applied_table = _applied_updates_table(spark, output)
    titles_df = clean_text(records.select(*_WEIGHT_INPUT_COLUMNS))
    all_updates_df = applied_table.read().unionByName(
        clean_text(updates), allowMissingColumns=True
    )
    latest_updates_df = applied_table.publish(
        changes.get_latest_updates(all_updates_df, _WEIGHT_INPUT_COLUMNS)
    )
    deltas_df = get_dated_shows(
        changes.compute_row_deltas(titles_df, latest_updates_df)
    )
    counts_df = (
        _read_exported_counts(spark, output)
        .unionByName(genres.count_cleaned_genres_by_year(deltas_df, times="sign"))
        .groupBy("year_added", "genre", "k")
        .agg(F.sum("n").alias("n"))
    )
    with staged(sum_item_weights(counts_df.filter("n > 0"))) as weights_df:
        combined_df = weights_df.unionByName(read_table(spark, path, _WEIGHT_SCHEMA))
        diff_df = count_by(combined_df, combined_df.columns, "sides").filter(
            "sides = 1"
        )
        # Safe to collect: years have four digits, which bounds the size of this list.
        stale_years = [
            row.year_added for row in diff_df.select("year_added").distinct().collect()
        ]
        replace_partitions(weights_df, path, "year_added", stale_years)
    return read_table(spark, path, _WEIGHT_SCHEMA).select(
        "year_added", "genre", "weight"
    )


def yearly_weight_changes(
    records: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Store the yearly weights, refresh them, and return each weight before and after."""
    store_yearly_weights(records, output)
    before_df = sum_item_weights(_read_exported_counts(records.sparkSession, output))
    after_df = refresh_yearly_weights(records, updates, output)
    return (
        before_df.withColumnRenamed("weight", "weight_before")
        .join(
            after_df.withColumnRenamed("weight", "weight_after"),
            ["year_added", "genre"],
            "full",
        )
        .fillna(0.0, ["weight_before", "weight_after"])
    )


def _catalog_log(spark: SparkSession, output: str) -> VersionLog:
    return VersionLog(
        spark, join_path(output, "catalog"), "show_id", changes.VERSION_COLUMNS
    )


def _applied_updates_table(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, join_path(output, "applied_updates"))


def _read_exported_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_table(spark, join_path(output, _COUNTS_TABLE), _COUNT_SCHEMA)
