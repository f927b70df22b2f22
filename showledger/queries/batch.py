"""Batch job entry points. Each result is read back from the job's output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from showledger.functions.dates import to_utc_date
from showledger.jobs import (
    analysis,
    etl,
    exports,
    incremental,
    intake,
    landing,
    maintenance,
    warehouse,
)
from showledger.plans.statistics import FEATURE_DISPLAY_NAMES
from showledger.queries.folder import read_export_records, create_output_path, table
from showledger.sources import csv_text
from showledger.sources.exports import LandedFiles
from showledger.sources.scratch import create_scratch_database


def dataset_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight statistics reports for the CSV export; return the numeric summaries."""
    reports = analysis.dataset_statistics(
        read_export_records(spark, data_dir), create_output_path(spark)
    )
    return reduce(
        DataFrame.union, [reports[f"numeric_{name}"] for name in FEATURE_DISPLAY_NAMES]
    )


def duration_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and impute the CSV export's durations; return the duration summary."""
    reports = analysis.duration_summary(
        read_export_records(spark, data_dir), create_output_path(spark)
    )
    return reports["duration_summary"]


def genre_duration_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV export's quality and trend reports; return each year's top genres."""
    reports = analysis.genre_duration_trends(
        read_export_records(spark, data_dir), create_output_path(spark)
    )
    return reports["yearly_top_genres"]


def country_contribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV export's country reports; return their union, with totals as type `All`."""
    reports = analysis.country_contribution(
        read_export_records(spark, data_dir), create_output_path(spark)
    )
    overall = reports["countries"].withColumn("type", lit("All"))
    return reports["countries_by_type"].unionByName(overall)


def raw_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV records into a typed raw table; return that table."""
    records = csv_text.read_titles(table(spark, data_dir, "title_files"))
    return intake.store_raw(records, create_output_path(spark))


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load titles, genres and countries as SQL tables; return their control totals."""
    titles = table(spark, data_dir, "titles")
    return warehouse.load(
        titles, create_output_path(spark), create_scratch_database(spark)
    )


def catalog_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL pipeline on the CSV export; return the row count of each output dataset."""
    return etl.run(
        read_export_records(spark, data_dir),
        create_output_path(spark),
        create_scratch_database(spark),
    )


def raw_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered exports as CSV files backing an SQL table; return their manifest."""
    files = table(spark, data_dir, "title_files")
    return landing.land_files(
        files, create_output_path(spark), create_scratch_database(spark)
    )


def etl_from_landed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older CSV files, then the latest day's incrementally; return the control totals."""
    files = table(spark, data_dir, "title_files")
    landed_day = unix_date(to_utc_date(col("landed_at")))
    older_files = files.filter(landed_day < files.agg(F.max(landed_day)).first()[0])
    output_path = create_output_path(spark)
    database = create_scratch_database(spark)
    incremental.load_new_files(LandedFiles(older_files), output_path, database)
    return incremental.load_new_files(LandedFiles(files), output_path, database)


def curated_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated shows as CSV; return the rows read back from the export."""
    return exports.curated_csv(
        table(spark, data_dir, "titles"), create_output_path(spark)
    )


def search_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per show id; return the documents read back from the export."""
    documents = exports.search_documents(
        table(spark, data_dir, "titles"), create_output_path(spark)
    )
    return documents.select(col("_id").alias("doc_id"), "_source.*").drop("show_id")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return distinct title counts for every combination of dashboard filters."""
    return exports.dashboard_totals(
        table(spark, data_dir, "titles"), create_output_path(spark)
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and upsert the updates into it; return the merged catalog."""
    return maintenance.upsert_catalog(
        *_read_titles_and_updates(spark, data_dir), create_output_path(spark)
    )


def title_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each title with its validity interval."""
    return maintenance.store_history(
        *_read_titles_and_updates(spark, data_dir), create_output_path(spark)
    )


def yearly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly genre weights and refresh the updated years; return old and new weights."""
    titles, updates = _read_titles_and_updates(spark, data_dir)
    return maintenance.yearly_weight_changes(titles, updates, create_output_path(spark))


def search_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actions that sync the search index; return them without document bodies."""
    titles, updates = _read_titles_and_updates(spark, data_dir)
    actions = maintenance.sync_search_index(titles, updates, create_output_path(spark))
    return actions.selectExpr("_id AS doc_id", "action", "update_id")


def search_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported documents and apply the changes; return the resulting index."""
    titles, updates = _read_titles_and_updates(spark, data_dir)
    index = maintenance.rebuild_search_index(titles, updates, create_output_path(spark))
    return index.selectExpr("_id AS doc_id", "_source.*", "origin").drop("show_id")


def _read_titles_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "titles"), table(spark, data_dir, "title_updates")
