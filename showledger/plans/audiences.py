"""Audience reports. `rating_lookup` maps each maturity `rating` to an audience `bucket`.

Titles are aggregated by rating before joining the lookup table to avoid skew from hot keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from showledger.functions.numbers import percent
from showledger.functions.text import is_in
from showledger.operators.cleaning import add_placeholder_rows
from showledger.operators.ranking import count_by
from showledger.plans.catalog import filter_shows
from showledger.plans.changes import compute_daily_counts
from showledger.schema import UNMAPPED

AUDIENCES = ("kids_family", "guided", "mature", "restricted")


def compute_audience_shares(titles: DataFrame, rating_lookup: DataFrame) -> DataFrame:
    """Compute `titles` and `pct` for every bucket, including empty ones, over rows of any type."""
    rating_counts = count_by(titles, ["rating"], "n").join(
        rating_lookup, "rating", "full"
    )
    totals = (
        add_placeholder_rows(
            rating_counts.fillna({"bucket": UNMAPPED}), "bucket", [UNMAPPED]
        )
        .groupBy("bucket")
        .agg(expr("coalesce(sum(n), 0) AS titles"))
    )
    return totals.withColumn("pct", percent("titles", "sum(titles) OVER ()"))


def count_by_type_and_audience(
    counts: DataFrame, rating_lookup: DataFrame
) -> DataFrame:
    """Roll up counts `n` per rating to `titles` per bucket, keeping type and any other keys."""
    mapped = counts.join(rating_lookup, "rating", "left").fillna({"bucket": UNMAPPED})
    keys = counts.drop("rating", "n").columns
    return mapped.groupBy(*keys, "bucket").agg(F.sum("n").alias("titles"))


def compute_daily_audience_mix(
    titles: DataFrame, updates: DataFrame, rating_lookup: DataFrame
) -> DataFrame:
    """Compute end-of-day `titles` and `pct` per type and bucket over the updates' date range."""
    mix = count_by_type_and_audience(
        filter_shows(compute_daily_counts(titles, updates, ["type", "rating"])),
        rating_lookup,
    )
    return mix.withColumn(
        "pct", percent("titles", "sum(titles) OVER (PARTITION BY as_of)")
    )


def compute_yearly_audience_mix(
    dated: DataFrame, rating_lookup: DataFrame
) -> DataFrame:
    """Pivot title counts by audience for each year and type, and add the mature percentage."""
    counts = count_by(dated, ["year_added", "type", "rating"], "n")
    audience = when(is_in("bucket", AUDIENCES), col("bucket")).otherwise(UNMAPPED)
    pivot_exprs = [
        f"sum(if(audience = '{name}', n, 0)) AS {name}"
        for name in (*AUDIENCES, UNMAPPED)
    ]
    mix = (
        counts.join(rating_lookup, "rating", "left")
        .withColumn("audience", audience)
        .groupBy("year_added", "type")
        .agg(expr("sum(n) AS titles"), *map(expr, pivot_exprs))
    )
    return mix.withColumn("mature_pct", percent("mature", "titles"))
