"""Production country reports. A co-production counts in full for each of its countries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
)

from showledger.functions.lists import members, pieces_after_commas
from showledger.functions.text import literal
from showledger.operators.impute import get_modes_for_null_rows
from showledger.operators.joins import skew_aware_left_join
from showledger.operators.multivalue import count_co_occurrences
from showledger.operators.pagerank import pagerank
from showledger.operators.ranking import count_by, with_rank
from showledger.plans.catalog import countries, filter_shows
from showledger.schema import MOVIE, TV_SHOW, UNKNOWN


def impute_country_from_director(titles: DataFrame) -> DataFrame:
    """Return shows with no country, imputed with the director's most frequent one or `Unknown`.

    `director` and `country` are compared as whole strings, without splitting. `support` is the
    number of the director's shows with the imputed country.
    """
    shows = filter_shows(titles).select("show_id", "director", "country")
    imputed = get_modes_for_null_rows(shows, "director", "country").fillna(
        {"mode": UNKNOWN, "support": 0}
    )
    return imputed.select(
        "show_id", "director", col("mode").alias("country_filled"), "support"
    )


def count_by_country_and_type(titles: DataFrame) -> DataFrame:
    """Count `total_titles` per country and type, without cleaning or deduplicating list items."""
    country = explode(pieces_after_commas(coalesce("country", lit(UNKNOWN))))
    exploded = filter_shows(titles).select(country.alias("country"), "type")
    return count_by(exploded, ["country", "type"], "total_titles")


def contribution(by_type: DataFrame) -> DataFrame:
    """Pivot `count_by_country_and_type` to `movies`, `tv_shows` and `total_titles` per country."""
    return by_type.groupBy("country").agg(
        expr(f"sum(if(type = {literal(MOVIE)}, total_titles, 0)) AS movies"),
        expr(f"sum(if(type = {literal(TV_SHOW)}, total_titles, 0)) AS tv_shows"),
        expr("sum(total_titles) AS total_titles"),
    )


def compute_yearly_trend(dated: DataFrame) -> DataFrame:
    """Compute each country's yearly title count, `share` of that year's shows, and `rank`."""
    exploded = dated.select(
        "year_added", posexplode(countries()).alias("place", "country")
    )
    # Each show has exactly one country at position 0, so counting those gives the year's shows.
    shares = exploded.groupBy("year_added", "country").agg(
        expr("count(*) AS total_titles"),
        expr(
            "count(*) / sum(count_if(place = 0)) OVER (PARTITION BY year_added) AS share"
        ),
    )
    return with_rank(shares, ["year_added"], "total_titles", "country")


def compute_concentration(titles: DataFrame) -> DataFrame:
    """Rank countries by title count and compute the cumulative catalog `coverage` at each rank."""
    country_set_counts = count_by(
        filter_shows(titles), [sort_array(countries()).alias("lineup")], "n"
    )
    exploded = country_set_counts.selectExpr("*", "explode_outer(lineup) AS country")
    totals = exploded.groupBy("country").agg(
        expr("sum(n) AS total_titles"),
        expr("sum(if(array_size(lineup) = 1, n, 0)) AS sole_titles"),
        expr("sum(n / array_size(lineup)) AS weighted_titles"),
    )
    # For coverage, attribute each show to its highest-ranked country.
    marginal_coverage = (
        skew_aware_left_join(exploded, totals, "country", "total_titles")
        .groupBy("lineup", "n")
        .agg(expr("min(struct(-total_titles, country)).country AS country"))
        .groupBy("country")
        .agg(expr("sum(n) AS covered"))
    )
    # These unpartitioned windows process only one row per country.
    window_sql = "(ORDER BY total_titles DESC, country)"
    return totals.join(marginal_coverage, "country", "left").selectExpr(
        "country",
        f"row_number() OVER {window_sql} AS rank",
        "total_titles",
        "sole_titles",
        "weighted_titles",
        f"sum(covered) OVER {window_sql} / sum(covered) OVER () AS coverage",
    )


def count_coproductions(titles: DataFrame) -> DataFrame:
    """Count co-produced `titles` per country pair, with their Jaccard similarity as `overlap`."""
    country_total_sql = "max(if(a = b, n, 0))"
    union_size_sql = f"{country_total_sql} OVER (PARTITION BY a) + {country_total_sql} OVER (PARTITION BY b) - n"
    pairs = _count_country_pairs(titles).selectExpr("*", f"n / ({union_size_sql})")
    return pairs.filter("a < b").toDF("country_a", "country_b", "titles", "overlap")


def compute_country_pagerank(titles: DataFrame) -> DataFrame:
    """Compute each country's `partners` count and PageRank `score` in the co-production graph."""
    return pagerank(_count_country_pairs(titles)).withColumnRenamed("node", "country")


def _count_country_pairs(titles: DataFrame) -> DataFrame:
    return count_co_occurrences(
        filter_shows(titles), array_remove(members("country"), UNKNOWN)
    )
