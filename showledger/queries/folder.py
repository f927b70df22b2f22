"""Readers for a data folder's tables. Each is a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from showledger.operators.cleaning import clean_text
from showledger.plans.catalog import get_dated_shows
from showledger.schema import (
    RATING_BUCKET_SCHEMA,
    TITLE_FILE_SCHEMA,
    TITLE_SCHEMA,
    UPDATE_SCHEMA,
)
from showledger.sources.exports import read_export, read_files
from showledger.sources.folders import join_path
from showledger.sources.scratch import create_scratch_folder
from showledger.sources.tables import read_table, stream_table

SCHEMAS = {
    "titles": TITLE_SCHEMA,
    "title_files": TITLE_FILE_SCHEMA,
    "title_updates": UPDATE_SCHEMA,
    "rating_buckets": RATING_BUCKET_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return join_path(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, without cleaning."""
    return read_table(spark, table_path(data_dir, name), SCHEMAS[name])


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    return stream_table(spark, table_path(data_dir, name), SCHEMAS[name])


def read_cleaned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `titles` table, trimming strings and converting blanks to null."""
    return clean_text(table(spark, data_dir, "titles"))


def read_dated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned movies and TV shows in `titles` that have a parseable listing date."""
    return get_dated_shows(read_cleaned_titles(spark, data_dir))


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of all CSV files in the `title_files` table."""
    return read_export(spark, table_path(data_dir, "title_files"), "csv-table")


def read_export_files(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the CSV records in `title_files` with their source file, record number and raw text."""
    return read_files(
        spark, table_path(data_dir, "title_files"), "csv-table", streaming
    )


def create_output_path(spark: SparkSession) -> str:
    """Create a new output location in scratch storage and return its path."""
    return create_scratch_folder(spark, "output").path
