"""Duration statistics for movies and TV shows, and their trends by year added."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, isnull, try_divide

from showledger.functions.durations import (
    SEASONS_MARKER,
    duration_unit,
    first_number,
    number_with_unit,
)
from showledger.functions.lists import pieces
from showledger.functions.numbers import INTEGRAL_DECIMAL_TYPE, percent, rounded_ratio
from showledger.functions.text import literal, map_labels
from showledger.operators.cleaning import with_computed_once, add_placeholder_rows
from showledger.operators.impute import mode_from_counts
from showledger.operators.measures import summarise_by_group, compute_slope_by_group
from showledger.operators.multivalue import explode_with_weights
from showledger.operators.quantiles import (
    quantile,
    approximate_quantiles,
    with_cumulative_counts,
)
from showledger.operators.ranking import count_by
from showledger.plans.catalog import impute_durations, genres, filter_shows
from showledger.schema import MOVIE, TV_SHOW, SHOW_TYPES

# Display name and duration unit for each type in the reports.
TYPE_DISPLAY_NAMES = {MOVIE: "Movies", TV_SHOW: "TV Shows"}
TYPE_UNITS = {MOVIE: "minutes", TV_SHOW: "seasons"}

BOX_PLOT_QUANTILES = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}

# Sum of values weighted by their counts. Uses a decimal because the result can exceed 64 bits.
_WEIGHTED_SUM_SQL = f"sum(value * cast(n AS {INTEGRAL_DECIMAL_TYPE}))"


def parse_durations(titles: DataFrame) -> DataFrame:
    """Parse each row's duration into a number and unit. `guarded_num` is null without a unit."""
    return titles.select(
        "show_id",
        "duration",
        first_number("duration").alias("duration_num"),
        duration_unit("duration").alias("unit"),
        number_with_unit("duration").alias("guarded_num"),
    )


def get_imputed_durations(titles: DataFrame) -> DataFrame:
    """Return each show's duration before and after imputation, with an `imputed` flag."""
    shows = impute_durations(
        filter_shows(titles).select("show_id", "type", "duration"), "duration_filled"
    )
    return shows.withColumn(
        "imputed", isnull("duration") & isnotnull("duration_filled")
    )


def duration_counts(titles: DataFrame) -> DataFrame:
    """Count shows (`n`) per type and duration string, including null durations."""
    return count_by(filter_shows(titles), ["type", "duration"], "n")


def typical_lengths(counts: DataFrame) -> DataFrame:
    """Compute each type's integer mean and median duration from `duration_counts`, or 0 if none."""
    imputed = _with_imputed_duration(
        add_placeholder_rows(filter_shows(counts), "type", SHOW_TYPES)
    )
    histogram = imputed.selectExpr("type", "value", "if(value IS NULL, NULL, n) AS n")
    mean = rounded_ratio(_WEIGHTED_SUM_SQL, "sum(n)", places=2)
    duration_stats = (
        with_cumulative_counts(histogram, ["type"])
        .groupBy("type")
        .agg(mean.alias("mean"), quantile(0.5).alias("median"))
    )
    return duration_stats.select(
        map_labels("type", TYPE_DISPLAY_NAMES).alias("type"),
        expr("coalesce(int(round(mean)), 0) AS mean"),
        expr("coalesce(median, 0) AS median"),
        map_labels("type", TYPE_UNITS).alias("unit"),
    )


def fill_summary(counts: DataFrame) -> DataFrame:
    """Summarise `duration_counts` per type: mode, imputed row count and mean after imputation."""
    return (
        _with_imputed_duration(counts)
        .groupBy("type")
        .agg(
            expr("sum(n) AS titles"),
            expr("max(mode) AS mode_duration"),
            expr("sum(if(duration IS NULL AND mode IS NOT NULL, n, 0)) AS filled"),
            expr(
                f"double({_WEIGHTED_SUM_SQL}) / sum(if(value IS NULL, NULL, n)) AS mean_duration"
            ),
        )
    )


def season_distribution(titles: DataFrame) -> DataFrame:
    """Count TV shows by number of seasons, with percentages for exactly and at least that many."""
    counts = _with_imputed_duration(
        duration_counts(titles.filter(col("type") == TV_SHOW))
    )
    histogram = (
        counts.filter(
            f"contains(duration_filled, {literal(SEASONS_MARKER)}) AND value IS NOT NULL"
        )
        .groupBy("type", "value")
        .agg(expr("sum(n) AS n"))
    )
    return with_cumulative_counts(histogram, ["type"]).select(
        expr("value AS seasons"),
        expr("n AS shows"),
        percent("n", "total").alias("pct"),
        percent("total - upto + n", "total").alias("at_least_pct"),
    )


def compute_genre_trend(dated: DataFrame, show_type: str) -> DataFrame:
    """Compute distinct titles and mean and median duration per year and genre for one type."""
    shows = _filter_numeric_durations(
        impute_durations(dated.filter(col("type") == show_type))
    )
    exploded = shows.withColumn("genre", explode(pieces("listed_in")))
    return _aggregate_durations(
        exploded, ["year_added", "genre"], TYPE_UNITS[show_type]
    )


def yearly_trend(dated: DataFrame) -> DataFrame:
    """Compute distinct titles and mean and median duration per type and year, across genres."""
    return _aggregate_durations(
        _filter_numeric_durations(impute_durations(dated)),
        ["type", "year_added"],
        "duration",
    )


def compute_trend_slopes(dated: DataFrame) -> DataFrame:
    """Compute each genre's duration slope in minutes or seasons per year, without imputation."""
    exploded = _filter_numeric_durations(dated).withColumn("genre", explode(genres()))
    slopes = compute_slope_by_group(
        exploded, ["type", "genre"], "year_added", "duration_num", places=6
    )
    return slopes.withColumnsRenamed({"n": "titles", "mean": "mean_duration"})


def compute_genre_mix_effect(dated: DataFrame) -> DataFrame:
    """Compare `mean_duration` per type and year with the mean expected from the genre mix alone.

    `mix_duration` holds each genre at its mean duration across all years. A `within_ratio` that
    rises year over year means durations are increasing within genres, beyond any shift towards
    longer genres. Missing durations are imputed.
    """
    exploded = explode_with_weights(
        _filter_numeric_durations(impute_durations(dated)), genres(), "genre"
    )
    genre_totals = exploded.groupBy("type", "year_added", "genre").agg(
        expr("count_if(genre_no = 1) AS titles"),
        expr("sum(weight) AS weight"),
        expr("sum(weight * duration_num) AS length"),
    )
    window_sql = "OVER (PARTITION BY type, genre)"
    genre_mean_sql = f"sum(length) {window_sql} / sum(weight) {window_sql}"
    yearly_groups = genre_totals.selectExpr("*", f"{genre_mean_sql} AS norm").groupBy(
        "type", "year_added"
    )
    means = yearly_groups.agg(
        expr("sum(titles) AS titles"),
        expr("sum(length) / sum(titles) AS mean_duration"),
        expr("sum(weight * norm) / sum(titles) AS mix_duration"),
    )
    return means.withColumn("within_ratio", try_divide("mean_duration", "mix_duration"))


def compute_box_plot_quantiles(titles: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles per type and genre, without imputation."""
    exploded = _filter_numeric_durations(filter_shows(titles)).withColumn(
        "genre", explode(genres())
    )
    quantiles = approximate_quantiles(
        exploded, ["type", "genre"], "duration_num", BOX_PLOT_QUANTILES
    )
    return quantiles.withColumnRenamed("n", "titles")


def _with_imputed_duration(counts: DataFrame) -> DataFrame:
    """Add `mode`, `duration_filled` and its `value`. Imputing on counts avoids a second scan."""
    return (
        counts.withColumn("mode", mode_from_counts("duration", per="type"))
        .selectExpr("*", "coalesce(duration, mode) AS duration_filled")
        .withColumn("value", number_with_unit("duration_filled"))
    )


def _filter_numeric_durations(df: DataFrame) -> DataFrame:
    parsed = with_computed_once(df, "duration_num", first_number("duration"))
    return parsed.filter("duration_num IS NOT NULL")


def _aggregate_durations(df: DataFrame, keys: Sequence[str], unit: str) -> DataFrame:
    return summarise_by_group(df, keys, "show_id", "duration_num").select(
        *keys,
        expr("entities AS titles"),
        rounded_ratio("sum", "n", places=1).alias(f"mean_{unit}"),
        expr(f"median AS median_{unit}"),
    )
