"""Director and cast reports. Identical names are treated as the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    get,
    grouping,
    hll_union_agg,
    posexplode,
    posexplode_outer,
    when,
)

from showledger.functions.lists import members
from showledger.operators.components import connected_components
from showledger.operators.dedup import split_by_key_uniqueness
from showledger.operators.ranking import count_by, top_k_per_group
from showledger.operators.sketches import (
    hll_sketch,
    find_frequent_values,
    hll_union_estimate,
    with_merge_bucket,
)
from showledger.plans.catalog import countries, filter_shows


def get_top_credited_people(titles: DataFrame, k: int = 10) -> DataFrame:
    """Return each country's top k directors and top k cast members by distinct title count."""
    shows = filter_shows(titles).selectExpr(
        "show_id", "country", "director", "cast_members AS `cast`"
    )
    unique_rows, duplicate_rows = split_by_key_uniqueness(shows, "show_id")
    credits = _explode_credits(unique_rows).union(
        _explode_credits(duplicate_rows).distinct()
    )
    counts = count_by(credits, ["country", "credit", "person"], "titles")
    ranked = top_k_per_group(counts, ["country", "credit"], "titles", "person", k)
    return ranked.select("country", "credit", "rank", "person", "titles")


def find_frequent_cast(
    titles: DataFrame, min_share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find people with at least `min_share` of all cast credits, using a fixed-size sketch."""
    credits = titles.select(explode(members("cast_members")).alias("person"))
    frequent_cast = find_frequent_values(credits, "person", min_share, error)
    return frequent_cast.toDF("person", "approx_credits", "total_credits")


def build_cast_sketches(titles: DataFrame) -> DataFrame:
    """Build an HLL sketch of cast members and count titles with a cast, per country and type.

    `lead_titles` counts only titles that list the country first, so summing it across countries
    counts each title once.
    """
    credits = (
        filter_shows(titles)
        .select("type", "cast_members", countries().alias("countries"))
        .select("*", posexplode(members("cast_members")).alias("billing", "person"))
        .select("*", posexplode_outer("countries").alias("place", "country"))
    )
    is_first_credit = col("billing") == 0
    partials = (
        with_merge_bucket(credits)
        .groupBy("country", "type", "_lane")
        .agg(
            count_if(is_first_credit).alias("titles"),
            count_if(is_first_credit & (col("place") == 0)).alias("lead_titles"),
            hll_sketch("person").alias("people"),
        )
    )
    counts = [F.sum(name).alias(name) for name in ("titles", "lead_titles")]
    return partials.groupBy("country", "type").agg(
        *counts, hll_union_agg("people").alias("people")
    )


def estimate_distinct_cast(sketches: DataFrame) -> DataFrame:
    """Return title counts and estimated distinct cast per country and type; null means all.

    `sketches` is the output of `build_cast_sketches`.
    """
    title_count = when(grouping("country") == 1, F.sum("lead_titles")).otherwise(
        F.sum("titles")
    )
    return sketches.cube("country", "type").agg(
        title_count.alias("titles"), hll_union_estimate("people").alias("approx_people")
    )


def find_collaboration_components(titles: DataFrame) -> DataFrame:
    """Find each person's connected component in the graph of people who share a show."""
    crew = members(concat_ws(",", "director", "cast_members"))
    # Linking each crew to its first member gives the same components as linking every pair.
    crews = (
        filter_shows(titles).select(crew.alias("crew")).withColumn("a", get("crew", 0))
    )
    edges = crews.select("a", explode_outer("crew").alias("b")).filter("b IS NOT NULL")
    return connected_components(edges).withColumnRenamed("node", "person")


def _explode_credits(shows: DataFrame) -> DataFrame:
    """Explode to one row per show, country, `credit` type and `person`."""
    return (
        shows.withColumn("country", countries())
        .unpivot(["show_id", "country"], ["director", "cast"], "credit", "person")
        .withColumn("person", explode(members("person")))
        .withColumn("country", explode_outer("country"))
    )
