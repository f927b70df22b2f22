"""Catalog growth, release-to-listing lag and dashboard aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, expr

from showledger.functions.lists import members
from showledger.operators.multivalue import build_distinct_count_cube
from showledger.operators.quantiles import quantile, with_cumulative_counts
from showledger.operators.ranking import count_by
from showledger.plans.catalog import countries
from showledger.schema import SHOW_TYPES, UNKNOWN


def count_monthly_additions(dated_shows: DataFrame) -> DataFrame:
    """Count newly listed ids per type and month, with rolling 12-month and cumulative totals.

    Gaps in the monthly series are filled with zero additions.
    """
    first_listings = (
        dated_shows.filter("show_id IS NOT NULL")
        .groupBy("show_id", "type")
        .agg(expr("trunc(min(added_date), 'month') AS month"))
    )
    # Aggregate to one row per month, then expand each row to fill the gap before the next one.
    monthly_counts = first_listings.groupBy("month").agg(
        *[
            count_if(col("type") == show_type).alias(show_type)
            for show_type in SHOW_TYPES
        ]
    )
    gap_end = "coalesce(add_months(lead(month) OVER (ORDER BY month), -1), month)"
    gap_filled = (
        monthly_counts.selectExpr("*", f"{gap_end} AS gap_end")
        .selectExpr(
            "*", "explode(sequence(month, gap_end, INTERVAL 1 MONTH)) AS month_start"
        )
        .unpivot(["month", "month_start"], list(SHOW_TYPES), "type", "n")
        .selectExpr("type", "month_start", "if(month_start = month, n, 0) AS added")
    )
    window_spec = "PARTITION BY type ORDER BY month_start"
    return gap_filled.selectExpr(
        "*",
        f"sum(added) OVER ({window_spec} ROWS 11 PRECEDING) AS added_12m",
        f"sum(added) OVER ({window_spec}) AS catalog_size",
    )


def compute_release_lags(dated_shows: DataFrame) -> DataFrame:
    """Summarise the lag in years between release and listing, per type and year added."""
    keys = ["type", "year_added"]
    lag = expr("bigint(year_added) - release_year AS value")
    histogram = count_by(
        dated_shows.filter("release_year IS NOT NULL"), [*keys, lag], "n"
    )
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            expr("sum(n) AS titles"),
            expr("sum(if(value IN (0, 1), n, 0)) AS fresh_titles"),
            expr("sum(if(value < 0, n, 0)) AS negative_lags"),
            quantile(0.5).alias("median_lag"),
            quantile(0.9).alias("p90_lag"),
        )
    )


def build_dashboard_cube(dated_shows: DataFrame) -> DataFrame:
    """Build a cube of distinct title counts by year, type, genre and country; null means all."""
    dimensions = {
        "year_added": array("year_added"),
        "type": array("type"),
        "genre": members("listed_in", default=UNKNOWN),
        "country": countries(),
    }
    return build_distinct_count_cube(dated_shows, "show_id", dimensions, "titles")
