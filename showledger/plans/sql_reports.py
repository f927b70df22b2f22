"""Spark SQL reports for analysts, and the views they query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from showledger.operators.multivalue import explode_with_weights
from showledger.plans.catalog import countries, curate_shows, genres
from showledger.schema import MOVIE, TV_SHOW
from showledger.sources.sql_tables import register_views

TYPE_BALANCE_SQL = """
WITH counts AS (
    SELECT count_if(type = :film) AS movies, count_if(type = :series) AS tv_shows, count(*) AS n
    FROM clean_titles
)
SELECT
    movies,
    tv_shows,
    n - movies - tv_shows AS other_rows,
    try_divide(100 * movies, movies + tv_shows) AS movie_pct,
    try_divide(movies, tv_shows) AS movies_per_show
FROM counts
"""

# The unpartitioned windows run after aggregation, over just one row per rating.
MATURITY_RATINGS_SQL = """
WITH counts AS (
    SELECT rating, count(*) AS titles
    FROM (SELECT nullif(trim(rating), '') AS rating FROM IDENTIFIER(:raw_titles))
    GROUP BY rating
)
SELECT
    rating,
    titles,
    100 * titles / sum(titles) OVER () AS pct,
    row_number() OVER ranking AS rank,
    100 * sum(titles) OVER ranking / sum(titles) OVER () AS cumulative_pct
FROM counts
WINDOW ranking AS (ORDER BY titles DESC, rating NULLS LAST)
"""

# Each title has exactly one first genre, so counting those avoids a second pass to count titles.
TOP_GENRES_BY_COUNTRY_SQL = """
WITH pairs AS (
    SELECT country, genre, count(*) AS titles, count_if(place = 0) AS firsts
    FROM catalog_countries
    LATERAL VIEW OUTER posexplode(genres) AS place, genre
    WHERE genre IS NOT NULL
    GROUP BY country, genre
),
in_country AS (
    SELECT
        *,
        titles / sum(firsts) OVER (PARTITION BY country) AS share,
        row_number() OVER (PARTITION BY country ORDER BY titles DESC, genre) AS rank
    FROM pairs
),
in_catalog AS (
    SELECT genre, count(*) / sum(count_if(genre_no = 1)) OVER () AS overall_share
    FROM catalog_genres
    GROUP BY genre
)
SELECT country, rank, genre, titles, share, share / overall_share AS lift
FROM in_country JOIN in_catalog USING (genre)
WHERE rank <= :k
"""


def register_catalog_views(titles: DataFrame) -> None:
    """Register the curated shows as views for these reports and for ad hoc queries.

    `catalog_titles` has one row per show, with arrays of its `genres` and `countries`.
    `catalog_genres` and `catalog_countries` explode that row by `genre` and by `country`.
    """
    shows = curate_shows(titles).withColumns(
        {"genres": genres(), "countries": countries()}
    )
    register_views(
        {
            "catalog_titles": shows,
            "catalog_genres": explode_with_weights(shows, col("genres"), "genre"),
            "catalog_countries": shows.withColumn(
                "country", explode_outer("countries")
            ),
        }
    )


def type_balance(titles: DataFrame) -> DataFrame:
    """Register the `clean_titles` view and compare its movie and TV show counts."""
    register_views({"clean_titles": titles})
    return titles.sparkSession.sql(
        TYPE_BALANCE_SQL, args={"film": MOVIE, "series": TV_SHOW}
    )


def maturity_ratings(spark: SparkSession, table_name: str) -> DataFrame:
    """Return each rating's count, percentage, rank and cumulative percentage in a raw table."""
    return spark.sql(MATURITY_RATINGS_SQL, args={"raw_titles": table_name})


def query_top_genres_by_country(titles: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's top k genres, with their `lift` over the catalog-wide share."""
    register_catalog_views(titles)
    return titles.sparkSession.sql(TOP_GENRES_BY_COUNTRY_SQL, args={"k": k})
