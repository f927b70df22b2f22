"""Data preparation steps, each exposed as a standalone query."""

from pyspark.sql import DataFrame, SparkSession

from showledger.operators.dedup import deduplicate_with_counts, first_row_per_key
from showledger.plans import catalog, countries, durations, genres, repairs
from showledger.queries.folder import read_cleaned_titles


def clean_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cleaned row with its occurrence count."""
    return deduplicate_with_counts(read_cleaned_titles(spark, data_dir))


def one_row_per_show_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by `show_id`, keeping one whole record and counting the rows dropped."""
    return first_row_per_key(read_cleaned_titles(spark, data_dir), "show_id")


def title_cell_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired rows that had a misspelled type or rating, or a misplaced duration."""
    repaired = repairs.repair(read_cleaned_titles(spark, data_dir)).filter(
        "repaired != ''"
    )
    return repaired.select("show_id", "type", "rating", "duration", "repaired")


def duration_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's duration, imputing missing values with the mode for its type."""
    return durations.get_imputed_durations(read_cleaned_titles(spark, data_dir))


def duration_number_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each duration into a number and a unit."""
    return durations.parse_durations(read_cleaned_titles(spark, data_dir))


def added_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing date and report the date format that it matched."""
    return catalog.parse_listing_dates(read_cleaned_titles(spark, data_dir))


def genre_equal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each show into one equally weighted row per genre."""
    return genres.explode_genre_weights(read_cleaned_titles(spark, data_dir))


def country_impute_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing countries from other shows by the same director."""
    return countries.impute_country_from_director(read_cleaned_titles(spark, data_dir))
