"""Warehouse tables: curated titles, their genres and countries, and yearly aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, explode, monotonically_increasing_id, year

from showledger.operators.multivalue import explode_with_weights, sum_item_weights
from showledger.operators.ranking import count_by
from showledger.plans.catalog import countries, curate_shows, genres

# Title columns denormalised into the genre and country tables, so that most queries need no join.
_PASSTHROUGH_COLUMNS = ("title_key", "show_id", "type", "year_added")


def curated_titles(titles: DataFrame) -> DataFrame:
    """Return the curated shows with `year_added` and a surrogate `title_key`.

    Rows are rebalanced by year, so that a table partitioned by year gets a few large files rather
    than one per task and year. Spark splits any year that is too large for one task.

    The surrogate key is needed because ids can be duplicated or null. It is non-deterministic
    until the DataFrame is written, so derive the other tables from the stored table.
    """
    return (
        curate_shows(titles)
        .withColumn("year_added", year("added_date"))
        .hint("rebalance", "year_added")
        .withColumn("title_key", monotonically_increasing_id())
    )


def title_genres(stored_titles: DataFrame) -> DataFrame:
    """Return one row per title and genre, with `weight` split equally across a title's genres."""
    exploded = explode_with_weights(stored_titles, genres(), "genre")
    return exploded.select(*_PASSTHROUGH_COLUMNS, "genre", "k", "weight")


def title_countries(stored_titles: DataFrame) -> DataFrame:
    """Return one row per title and country."""
    return stored_titles.select(
        *_PASSTHROUGH_COLUMNS, explode(countries()).alias("country")
    )


def yearly_genres(stored_genres: DataFrame) -> DataFrame:
    """Sum `weight` per year and genre."""
    return sum_item_weights(
        count_by(_filter_dated_rows(stored_genres), ["year_added", "genre", "k"], "n")
    )


def yearly_countries(stored_countries: DataFrame) -> DataFrame:
    """Count titles per year and country."""
    return count_by(
        _filter_dated_rows(stored_countries), ["year_added", "country"], "titles"
    )


def yearly_durations(stored_titles: DataFrame) -> DataFrame:
    """Return the title count and mean duration (minutes or seasons) per year and type."""
    return (
        _filter_dated_rows(stored_titles)
        .groupBy("year_added", "type")
        .agg(count("*").alias("titles"), avg("duration_num").alias("mean_duration"))
    )


def _filter_dated_rows(rows: DataFrame) -> DataFrame:
    return rows.filter("year_added IS NOT NULL")
