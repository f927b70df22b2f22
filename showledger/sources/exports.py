"""Read the raw catalog export in any supported storage format.

- `csv`: CSV files with a header, each read by one task.
- `large-csv`: the same files, read in blocks; intended for multi-gigabyte files.
- `csv-table`: a Parquet table that holds one whole CSV file per row.
- `parquet`: a Parquet table that already has the twelve title columns.

No CSV record is dropped: short records are padded with nulls, long ones are truncated, and a
non-integer year becomes null.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from showledger.schema import (
    EXPORT_HEADER,
    TITLE_COLUMNS,
    TITLE_FILE_SCHEMA,
    TITLE_SCHEMA,
)
from showledger.sources import csv_text, large_csv
from showledger.sources.folders import escape_glob
from showledger.sources.reports import CSV_QUOTE_OPTIONS
from showledger.sources.sql_tables import register_table
from showledger.sources.tables import read_table, create_stream_reader, stream_table

EXPORT_FORMATS = ("csv", "large-csv", "csv-table", "parquet")

_CSV_OPTIONS = {**CSV_QUOTE_OPTIONS, "header": "true", "multiLine": "true"}
_ALL_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in EXPORT_HEADER]
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_export(
    spark: SparkSession, path: str, export_format: str = "csv", streaming: bool = False
) -> DataFrame:
    """Read the export into the twelve title columns without cleaning it."""
    if export_format == "csv":
        reader = create_stream_reader(spark) if streaming else spark.read
        raw_df = reader.options(**_CSV_OPTIONS).csv(str(path), _ALL_STRING_SCHEMA)
        return csv_text.cast_release_year(raw_df.toDF(*TITLE_COLUMNS))
    if export_format == "parquet":
        return (stream_table if streaming else read_table)(spark, path, TITLE_SCHEMA)
    return csv_text.parse_title_records(
        _read_csv_records(spark, path, export_format, streaming)
    ).drop("file_id")


def read_files(
    spark: SparkSession, path: str, export_format: str = "csv", streaming: bool = False
) -> DataFrame:
    """Read CSV records with their source metadata and their twelve fields as strings.

    Each row has `file_id`, `file_name` and `record_no`, which is 0 for the row representing the
    file itself. Rows also have the raw `record` and its `field_count`, except when streaming plain
    CSV files, where records are also unnumbered. Plain files are never fully loaded into memory.
    """
    if export_format != "csv" or not streaming:
        return csv_text.with_parsed_fields(
            _read_csv_records(spark, path, export_format, streaming)
        )
    file_path = col("_metadata.file_path")
    file_columns = xxhash64(file_path).alias("file_id"), file_path.alias("file_name")
    raw_df = (
        create_stream_reader(spark)
        .options(**_CSV_OPTIONS)
        .csv(str(path), _ALL_STRING_SCHEMA)
    )
    records_df = raw_df.select(*file_columns, "*").toDF(
        "file_id", "file_name", *TITLE_COLUMNS
    )
    listing_df = (
        create_stream_reader(spark)
        .schema(_BINARY_FILE_SCHEMA)
        .load(str(path), "binaryFile")
    )
    files_df = listing_df.select(*file_columns, lit(0).alias("record_no"))
    return records_df.unionByName(files_df, allowMissingColumns=True)


class LandedFiles(NamedTuple):
    """A listing with one `file_id` row per landed file, and a reader for the listed files."""

    files: DataFrame
    read: Callable[[DataFrame], DataFrame] = csv_text.read_titles


def list_landed_files(
    spark: SparkSession, path: str, export_format: str = "csv"
) -> LandedFiles:
    """List the files at the path without reading their contents."""

    def read_records(files_df: DataFrame) -> DataFrame:
        paths = [escape_glob(row.path) for row in files_df.select("path").collect()]
        raw_df = (
            spark.read.options(**_CSV_OPTIONS)
            .csv(paths, _ALL_STRING_SCHEMA)
            .select(file_id, "*")
        )
        return csv_text.cast_release_year(raw_df.toDF("file_id", *TITLE_COLUMNS))

    file_id = xxhash64("_metadata.file_path").alias("file_id")
    if export_format == "csv":
        return LandedFiles(
            spark.read.load(str(path), "binaryFile").select(file_id, "path"),
            read_records,
        )
    if export_format == "csv-table":
        return LandedFiles(read_table(spark, path, TITLE_FILE_SCHEMA))
    raise ValueError(
        f"An export of the form {export_format!r} cannot be taken file by file"
    )


def _read_csv_records(
    spark: SparkSession, path: str, export_format: str, streaming: bool
) -> DataFrame:
    if export_format == "csv-table":
        read_fn = stream_table if streaming else read_table
        return csv_text.split_records(read_fn(spark, path, TITLE_FILE_SCHEMA))
    if export_format in ("csv", "large-csv") and not streaming:
        return large_csv.split_records(spark, path)
    raise ValueError(
        f"Cannot {'stream' if streaming else 'read'} CSV records of the form {export_format!r}"
    )


def register_export_table(
    spark: SparkSession,
    path: str,
    export_format: str = "csv",
    database: str | None = None,
) -> str:
    """Register the files as the external table `exported_titles` and return its qualified name.

    The files are neither copied nor modified.
    """
    options_by_format = {"csv": _CSV_OPTIONS, "parquet": {}}
    if export_format not in options_by_format:
        raise ValueError(
            f"An export of the form {export_format!r} cannot be an external table"
        )
    return register_table(
        spark,
        "exported_titles",
        path,
        TITLE_SCHEMA,
        database=database,
        file_format=export_format,
        options=options_by_format[export_format],
    )
