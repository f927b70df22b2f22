"""Descriptive statistics for a catalog: column profiles, numeric summaries and top labels.

These describe the data as received, so they include rows of any type and impute nothing. Most
are derived from value `counts`: either `count_column_values`, which serves them all from a single
scan of the catalog, or `operators.profile.value_counts` on just the columns that a report needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from showledger.functions.durations import first_number
from showledger.functions.lists import pieces
from showledger.functions.text import is_in, map_labels
from showledger.operators import measures, profile
from showledger.operators.ranking import top_k
from showledger.schema import MOVIE, TV_SHOW, TITLE_SCHEMA

# Data types of the profiled columns: the export's columns plus the parsed numeric duration.
PROFILED_DTYPES = {
    field.name: field.dataType.simpleString() for field in TITLE_SCHEMA
} | {"duration_num": "int"}

# Maps each numeric feature to its display name in the medians table.
FEATURE_DISPLAY_NAMES = {
    "release_year": "Release year",
    "movie_duration_minutes": "Movie duration (minutes)",
    "tv_seasons": "TV seasons (count)",
}


def numeric_features() -> dict[str, Column]:
    """Release year, film minutes and series seasons; each is null where it does not apply."""
    duration_num = first_number("duration")
    return {
        "release_year": col("release_year"),
        "movie_duration_minutes": when(col("type") == MOVIE, duration_num),
        "tv_seasons": when(col("type") == TV_SHOW, duration_num),
    }


def count_column_values(titles: DataFrame) -> DataFrame:
    """Compute compact value counts for every column.

    Full counts are retained for ratings, genre lists and the numeric features.
    """
    with_features = _with_duration_num(titles).withColumns(numeric_features())
    return profile.compact_value_counts(
        with_features, in_full=["rating", "listed_in", *FEATURE_DISPLAY_NAMES]
    )


def count_feature_values(titles: DataFrame) -> DataFrame:
    """Compute value counts for the numeric features only."""
    return profile.value_counts(
        titles.withColumns(numeric_features()).select(*FEATURE_DISPLAY_NAMES)
    )


def build_overview(titles: DataFrame, source: str = "titles") -> DataFrame:
    """Return the catalog's source name, row count and profiled column count."""
    return _select_overview(titles, count("*"), source)


def build_overview_from_counts(counts: DataFrame, source: str = "titles") -> DataFrame:
    """Derive the `build_overview` result from the output of `count_column_values`."""
    return _select_overview(
        _filter_counts_by_column(counts, "show_id"),
        coalesce(F.sum("cells"), lit(0)),
        source,
    )


def column_summary(titles: DataFrame) -> DataFrame:
    """Return the data type, null count, distinct count and mode of each profiled column."""
    return profile.column_profile(_with_duration_num(titles))


def summarise_columns_from_counts(counts: DataFrame) -> DataFrame:
    """Derive the `column_summary` result from the output of `count_column_values`."""
    return profile.summarise_value_counts(counts, PROFILED_DTYPES)


def summarise_feature_counts(counts: DataFrame) -> DataFrame:
    """Compute moments, exact quartiles and outlier bounds for the three numeric features."""
    histogram = _filter_counts_by_column(counts, *FEATURE_DISPLAY_NAMES).selectExpr(
        "column_name AS feature", "try_cast(value AS double) AS value", "n"
    )
    return measures.summarise_counts(histogram, list(FEATURE_DISPLAY_NAMES))


def top_ratings(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the k most frequent ratings, counting null as a rating."""
    ratings = _filter_counts_by_column(counts, "rating").selectExpr(
        "value AS rating", "n AS count"
    )
    return top_k(ratings, "count", "rating", k)


def top_genres(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the k most frequent genres, counting every element of every genre list."""
    genres = _filter_counts_by_column(counts, "listed_in").select(
        explode(pieces("value")).alias("genre"), "n"
    )
    return top_k(
        genres.groupBy("genre").agg(F.sum("n").alias("count")), "count", "genre", k
    )


def estimate_feature_medians(titles: DataFrame) -> DataFrame:
    """Return the approximate median of each numeric feature, labelled with its display name."""
    return format_medians(measures.approximate_medians(titles, numeric_features()))


def format_medians(summary: DataFrame) -> DataFrame:
    """Build the medians table from any DataFrame with `feature` and `median` columns."""
    return summary.select(
        map_labels("feature", FEATURE_DISPLAY_NAMES).alias("feature"), "median"
    )


def find_outlier_titles(titles: DataFrame) -> DataFrame:
    """Find titles with a year, minutes or seasons outside the `summarise_feature_counts` bounds."""
    outliers = measures.find_outliers(titles, numeric_features(), keep=["show_id"])
    value = col("value").cast("int")
    return outliers.select("feature", "show_id", value, "lower_bound", "upper_bound")


def _with_duration_num(titles: DataFrame) -> DataFrame:
    return titles.withColumn("duration_num", first_number("duration"))


def _filter_counts_by_column(counts: DataFrame, *columns: str) -> DataFrame:
    return counts.filter(is_in("column_name", columns))


def _select_overview(df: DataFrame, row_count: Column, source: str) -> DataFrame:
    return df.select(
        lit(source).alias("source"),
        row_count.alias("row_count"),
        lit(len(PROFILED_DTYPES)).alias("column_count"),
    )
