"""Streaming queries that process all available input and return results from the job's output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from showledger.queries.folder import (
    read_export_files,
    create_output_path,
    read_table_stream,
    table,
)
from showledger.streaming import catalog, feed, ingest
from showledger.streaming.running import create_small_state_session, read_report


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files as a stream and return the totals per file."""
    output_path = _process_available_input(
        ingest.ingest_files, read_export_files(spark, data_dir, streaming=True)
    )
    return ingest.file_totals(spark, output_path)


def stream_country_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and TV shows per country from the catalog stream."""
    titles_df = read_table_stream(create_small_state_session(spark), data_dir, "titles")
    return read_report(
        spark, _process_available_input(catalog.country_contribution, titles_df)
    )


def stream_yearly_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten genres per year from the catalog stream."""
    titles_df = read_table_stream(create_small_state_session(spark), data_dir, "titles")
    return read_report(
        spark, _process_available_input(catalog.yearly_top_genres, titles_df)
    )


def stream_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode and imputed mean of duration per type from the catalog stream."""
    titles_df = read_table_stream(create_small_state_session(spark), data_dir, "titles")
    return read_report(
        spark, _process_available_input(catalog.duration_summary, titles_df)
    )


def stream_live_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active titles per type and audience from the change feed."""
    updates_df = read_table_stream(spark, data_dir, "title_updates")
    buckets_df = table(spark, data_dir, "rating_buckets")
    return read_report(
        spark, _process_available_input(feed.live_rating_mix, updates_df, buckets_df)
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily duplicate deliveries, late arrivals and missing values in the change feed."""
    updates_df = read_table_stream(spark, data_dir, "title_updates")
    return read_report(spark, _process_available_input(feed.daily_quality, updates_df))


def _process_available_input(
    job: Callable[..., StreamingQuery], *input_dfs: DataFrame
) -> str:
    output_path = create_output_path(input_dfs[0].sparkSession)
    job(*input_dfs, output_path).awaitTermination()
    return output_path
