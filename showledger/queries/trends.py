"""Trends in genres, durations and catalog size by the year titles were added."""

from pyspark.sql import DataFrame, SparkSession

from showledger.operators.cleaning import clean_text
from showledger.plans import audiences, countries, durations, genres, growth
from showledger.queries.folder import read_cleaned_titles, read_dated_titles, table
from showledger.schema import MOVIE, TV_SHOW


def yearly_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres per year with their weight and share."""
    return genres.get_top_genres_by_year(read_dated_titles(spark, data_dir))


def yearly_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's weight and share of the titles added per year."""
    return genres.compute_yearly_shares(read_dated_titles(spark, data_dir))


def genre_diversity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure genre concentration among the titles added each year."""
    return genres.compute_diversity(read_dated_titles(spark, data_dir))


def genre_share_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in each genre's share."""
    return genres.compute_share_changes(read_dated_titles(spark, data_dir))


def movie_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movie duration in minutes by year and genre."""
    return durations.compute_genre_trend(read_dated_titles(spark, data_dir), MOVIE)


def tv_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize TV show season counts by year and genre."""
    return durations.compute_genre_trend(read_dated_titles(spark, data_dir), TV_SHOW)


def yearly_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movie and TV show durations by year across all genres."""
    return durations.yearly_trend(read_dated_titles(spark, data_dir))


def duration_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope of each genre's duration trend, in minutes or seasons per year."""
    return durations.compute_trend_slopes(read_dated_titles(spark, data_dir))


def yearly_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's title count, share and rank per year."""
    return countries.compute_yearly_trend(read_dated_titles(spark, data_dir))


def audience_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the movies and TV shows added each year by audience."""
    buckets_df = table(spark, data_dir, "rating_buckets")
    return audiences.compute_yearly_audience_mix(
        read_dated_titles(spark, data_dir), buckets_df
    )


def monthly_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly additions and cumulative catalog size, including months with no additions."""
    return growth.count_monthly_additions(read_dated_titles(spark, data_dir))


def release_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between a title's release and its addition to the catalog."""
    return growth.compute_release_lags(read_dated_titles(spark, data_dir))


def genre_mix_length_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate within-genre duration changes from the effect of a shifting genre mix."""
    return durations.compute_genre_mix_effect(read_dated_titles(spark, data_dir))


def catalog_mix_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's type and audience mix as of the end of each day in the change feed."""
    updates_df = clean_text(table(spark, data_dir, "title_updates"))
    buckets_df = table(spark, data_dir, "rating_buckets")
    return audiences.compute_daily_audience_mix(
        read_cleaned_titles(spark, data_dir), updates_df, buckets_df
    )
