"""Base catalog views shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from showledger.functions.dates import date_pattern_position, parse_date
from showledger.functions.durations import first_number
from showledger.functions.lists import members
from showledger.functions.text import is_in
from showledger.operators.cleaning import with_computed_once
from showledger.operators.dedup import first_row_per_key
from showledger.operators.impute import fill_with_mode
from showledger.operators.quality import fingerprint_rows
from showledger.schema import SHOW_TYPES, UNKNOWN


def is_show() -> Column:
    """Return whether the row is a movie or TV show, or null if its type is null."""
    return is_in("type", SHOW_TYPES)


def genres() -> Column:
    """Return a row's distinct genres, if any."""
    return members("listed_in")


def countries() -> Column:
    """Return a row's distinct countries, defaulting to a single `Unknown`."""
    return members("country", default=UNKNOWN)


def filter_shows(titles: DataFrame) -> DataFrame:
    """Keep only movies and TV shows."""
    return titles.filter(is_show())


def get_dated_shows(titles: DataFrame) -> DataFrame:
    """Return shows with a parseable `date_added`, adding `added_date` and `year_added`."""
    parsed = with_computed_once(
        filter_shows(titles), "added_date", parse_date("date_added")
    )
    return parsed.filter("added_date IS NOT NULL").withColumn(
        "year_added", F.year("added_date")
    )


def get_fingerprinted_shows(titles: DataFrame) -> DataFrame:
    """Return show fingerprints and the columns used for trends, dropping long text columns.

    `year_added` is null where `date_added` cannot be parsed.
    """
    year = F.year(parse_date("date_added")).alias("year_added")
    return fingerprint_rows(
        filter_shows(titles), keep=["show_id", "type", year, "duration", "listed_in"]
    )


def impute_durations(df: DataFrame, output_column: str = "duration") -> DataFrame:
    """Impute missing show durations with the mode for each type, computed over `df`."""
    return fill_with_mode(df, "type", SHOW_TYPES, "duration", output_column)


def curate_shows(titles: DataFrame) -> DataFrame:
    """Return shows with country and duration imputed, plus `added_date` and `duration_num`."""
    imputed = impute_durations(filter_shows(titles)).fillna({"country": UNKNOWN})
    return imputed.withColumns(
        {
            "added_date": parse_date("date_added"),
            "duration_num": first_number("duration"),
        }
    )


def get_searchable_shows(titles: DataFrame) -> DataFrame:
    """Return the shows for the search index, deduplicated by id."""
    return first_row_per_key(filter_shows(titles), "show_id").drop("dropped_rows")


def parse_listing_dates(titles: DataFrame) -> DataFrame:
    """Parse each row's `date_added` into a date, year and month, and report the matching format."""
    parsed = titles.select(
        "show_id",
        "date_added",
        date_pattern_position("date_added").alias("format_no"),
        parse_date("date_added").alias("added_date"),
    )
    return parsed.withColumns(
        {"year_added": F.year("added_date"), "month_added": month("added_date")}
    )
