"""Exactly-once streaming ingestion of CSV files.

All rows are written to one table through Spark's transactional file sink, so each file is
committed atomically. The table is partitioned by `outcome`: cleaned shows are `loaded`, other
records are `skipped`, and every file produces one `receipt` row, even if it is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from showledger.operators.cleaning import clean_text
from showledger.plans.catalog import is_show
from showledger.schema import TITLE_FILE_SCHEMA, TITLE_SCHEMA
from showledger.sources import csv_text
from showledger.sources.folders import join_path
from showledger.sources.tables import read_table
from showledger.streaming.running import start

_SCHEMA = StructType([*TITLE_FILE_SCHEMA[:2], *TITLE_SCHEMA]).add("outcome", "string")


def ingest_files(
    files: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming file's cleaned records to `titles`, tagged with the file id and name.

    `files` is a streaming DataFrame from `sources.exports.read_files`.
    """
    records_df = csv_text.cast_release_year(files)
    outcome = when(col("record_no") == 0, "receipt").when(is_show(), "loaded")
    classified_df = clean_text(records_df).withColumn(
        "outcome", outcome.otherwise("skipped")
    )
    writer = (
        classified_df.select(*_SCHEMA.names)
        .writeStream.format("parquet")
        .partitionBy("outcome")
    )
    return start(writer.option("path", join_path(output, "titles")), output, every)


def read_loaded_titles(spark: SparkSession, output: str) -> DataFrame:
    """Return the cleaned shows loaded so far."""
    return (
        _read_ingested_records(spark, output)
        .filter("outcome = 'loaded'")
        .drop("outcome")
    )


def file_totals(spark: SparkSession, output: str) -> DataFrame:
    """Count the records, loaded rows and distinct loaded show ids for each ingested file."""
    is_loaded = col("outcome") == "loaded"
    return (
        _read_ingested_records(spark, output)
        .groupBy("file_id")
        .agg(
            count_if(col("outcome") != "receipt").alias("records"),
            count_if(is_loaded).alias("loaded_rows"),
            count_distinct(when(is_loaded, col("show_id"))).alias("distinct_ids"),
        )
    )


def _read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    return read_table(spark, join_path(output, "titles"), _SCHEMA)
