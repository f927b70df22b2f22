"""Catalog composition queries: types, durations, audiences, countries and people."""

from pyspark.sql import DataFrame, SparkSession

from showledger.jobs import exports
from showledger.plans import (
    audiences,
    countries,
    durations,
    genres,
    people,
    similarity,
    sql_reports,
)
from showledger.queries.folder import (
    read_cleaned_titles,
    create_output_path,
    table,
    table_path,
)
from showledger.sources.exports import register_export_table
from showledger.sources.scratch import create_scratch_database


def type_balance_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie and TV show counts and their ratio."""
    return sql_reports.type_balance(read_cleaned_titles(spark, data_dir))


def typical_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median duration of movies and of TV shows."""
    return durations.typical_lengths(
        durations.duration_counts(read_cleaned_titles(spark, data_dir))
    )


def season_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count TV shows by number of seasons."""
    return durations.season_distribution(read_cleaned_titles(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate box plot quantiles of duration per type and genre."""
    return durations.compute_box_plot_quantiles(read_cleaned_titles(spark, data_dir))


def maturity_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the maturity rating distribution from an external table over the stored files."""
    path = table_path(data_dir, "titles")
    table_name = register_export_table(
        spark, path, "parquet", create_scratch_database(spark)
    )
    return sql_reports.maturity_ratings(spark, table_name)


def rating_bucket_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audience's share of the catalog."""
    buckets = table(spark, data_dir, "rating_buckets")
    return audiences.compute_audience_shares(
        read_cleaned_titles(spark, data_dir), buckets
    )


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent genre combinations in the catalog."""
    return genres.find_frequent_combinations(read_cleaned_titles(spark, data_dir))


def country_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies and TV shows per country."""
    return countries.contribution(
        countries.count_by_country_and_type(read_cleaned_titles(spark, data_dir))
    )


def country_genre_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five genres, with their lift over the catalog-wide share."""
    return sql_reports.query_top_genres_by_country(read_cleaned_titles(spark, data_dir))


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the catalog covered by the top countries."""
    return countries.compute_concentration(read_cleaned_titles(spark, data_dir))


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-producing country pairs and the strength of their association."""
    return countries.count_coproductions(read_cleaned_titles(spark, data_dir))


def country_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's PageRank in the co-production graph."""
    return countries.compute_country_pagerank(read_cleaned_titles(spark, data_dir))


def top_people_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's ten most credited directors and cast members."""
    return people.get_top_credited_people(read_cleaned_titles(spark, data_dir))


def approx_frequent_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cast members with a sketch, avoiding an exact count per name."""
    return people.find_frequent_cast(read_cleaned_titles(spark, data_dir))


def approx_cast_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cast members per country and type, with totals."""
    return exports.cast_reach(
        table(spark, data_dir, "titles"), create_output_path(spark)
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of people who have worked together."""
    return people.find_collaboration_components(read_cleaned_titles(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's five most similar titles by people, genres and countries."""
    return similarity.most_similar(read_cleaned_titles(spark, data_dir))
