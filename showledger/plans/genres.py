"""Genre prevalence and diversity by year added.

A title with k genres gives each a weight of 1/k, so its weights sum to 1. The yearly share and
top-genre reports use raw list items, including malformed and duplicate ones; the other reports
clean the list first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
)

from showledger.functions.lists import pieces
from showledger.functions.numbers import rounded_ratio
from showledger.operators.itemsets import find_frequent_itemsets
from showledger.operators.multivalue import (
    explode_with_weights,
    count_items_by_list_size,
    sum_item_weights,
)
from showledger.operators.ranking import top_k_per_group, with_rank
from showledger.plans.catalog import genres, filter_shows
from showledger.sources.scratch import checkpoint_to_scratch

_WEIGHT_DECIMAL_PLACES = 3


def explode_genre_weights(titles: DataFrame) -> DataFrame:
    """Explode each show's genre list into one row per item, with its position and weight."""
    exploded = explode_with_weights(filter_shows(titles), pieces("listed_in"), "genre")
    return exploded.select("show_id", "genre_no", "genre", "k", "weight")


def count_genres_by_year(dated: DataFrame) -> DataFrame:
    """Count occurrences of each genre by year and genre list size."""
    return count_items_by_list_size(dated, ["year_added"], pieces("listed_in"), "genre")


def compute_prevalence(counts: DataFrame) -> DataFrame:
    """Sum each genre's yearly weight from `count_genres_by_year` as `approx_title_count`."""
    return sum_item_weights(counts, _WEIGHT_DECIMAL_PLACES).withColumnRenamed(
        "weight", "approx_title_count"
    )


def compute_yearly_shares(dated: DataFrame) -> DataFrame:
    """Compute each genre's yearly weight and its `share` of that year's distinct ids.

    `titles_in_year` is the distinct id count, with null counted as one id. Grouping sets produce
    each year's genre list counts and distinct ids in a single scan. Each id is then treated as a
    list holding one null sentinel genre, so the weight of null equals the distinct id count.
    """
    grouping_sets = [["year_added", "listed_in"], ["year_added", "show_id"]]
    counts = dated.groupingSets(
        grouping_sets, "year_added", "listed_in", "show_id"
    ).agg(expr("if(grouping(listed_in) = 1, 1, count(listed_in)) AS times"))
    genre_list = coalesce(pieces("listed_in"), array(lit(None)))
    weights = compute_prevalence(
        count_items_by_list_size(
            counts, ["year_added"], genre_list, "genre", times="times"
        )
    )

    id_count_sql = (
        "max(if(genre IS NULL, approx_title_count, 0)) OVER (PARTITION BY year_added)"
    )
    scale = 10**_WEIGHT_DECIMAL_PLACES
    share = rounded_ratio(
        f"round(approx_title_count * {scale})", f"titles_in_year * {scale}", 4
    )
    return (
        weights.selectExpr("*", f"bigint({id_count_sql}) AS titles_in_year")
        .filter("genre IS NOT NULL")
        .withColumn("share", share)
    )


def rank_top_genres(weights: DataFrame, k: int = 10) -> DataFrame:
    """Rank each year's top k genres by weight.

    Expects the output of `compute_prevalence` or `compute_yearly_shares`.
    """
    ranked = top_k_per_group(weights, ["year_added"], "approx_title_count", "genre", k)
    return ranked.select("year_added", "rank", *weights.drop("year_added").columns)


def get_top_genres_by_year(dated: DataFrame, k: int = 10) -> DataFrame:
    """Return each year's top k genres with their weight and share."""
    return rank_top_genres(compute_yearly_shares(dated), k).drop("titles_in_year")


def count_cleaned_genres_by_year(
    dated: DataFrame, times: str | None = None
) -> DataFrame:
    """Count genres like `count_genres_by_year`, but over cleaned genre lists.

    `times` optionally names a column holding each row's frequency weight.
    """
    return count_items_by_list_size(dated, ["year_added"], genres(), "genre", times)


def compute_diversity(dated: DataFrame) -> DataFrame:
    """Compute each year's genre count, Herfindahl index, effective genre count and top-3 share."""
    return (
        with_rank(_compute_genre_fractions(dated), ["year_added"], "share", "genre")
        .groupBy("year_added")
        .agg(
            expr("count(*) AS genres"),
            expr("sum(share * share) AS concentration"),
            expr("least(exp(-sum(share * ln(share))), count(*)) AS effective_genres"),
            expr("sum(share) FILTER (WHERE rank <= 3) AS top3_share"),
        )
    )


def compute_share_changes(dated: DataFrame) -> DataFrame:
    """Compare each genre's share with the previous year in the data, using 0 where it is absent."""
    shares = checkpoint_to_scratch(_compute_genre_fractions(dated))
    year_pairs = (
        shares.select("year_added")
        .distinct()
        .selectExpr("*", "lag(year_added) OVER (ORDER BY year_added) AS previous_year")
        .filter("previous_year IS NOT NULL")
    )
    # Each pair joins to both of its years. Four-digit years bound the size of the broadcast.
    year_lookup = year_pairs.selectExpr(
        "*", "explode(array(year_added, previous_year)) AS year"
    )
    joined = shares.withColumnRenamed("year_added", "year").join(
        broadcast(year_lookup), "year"
    )
    comparison = joined.groupBy("year_added", "genre", "previous_year").agg(
        expr("sum(if(year = year_added, share, 0)) AS share"),
        expr("sum(if(year = previous_year, share, 0)) AS previous_share"),
    )
    return comparison.selectExpr("*", "try_divide(share, previous_share) AS growth")


def find_frequent_combinations(
    titles: DataFrame, min_titles: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of two or more genres that meet `min_titles` and `min_support`."""
    itemsets = find_frequent_itemsets(
        filter_shows(titles), genres(), min_titles, min_support
    )
    return itemsets.filter(array_size("items") >= 2).select(
        array_join("items", ",").alias("genre_set"),
        array_size("items").alias("set_size"),
        col("n").alias("titles"),
        "support",
    )


def _compute_genre_fractions(dated: DataFrame) -> DataFrame:
    share_sql = "weight / sum(weight) OVER (PARTITION BY year_added) AS share"
    return sum_item_weights(count_cleaned_genres_by_year(dated)).selectExpr(
        "year_added", "genre", share_sql
    )
