"""Detection of works listed in the catalog under more than one id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count

from showledger.functions.text import lower_ascii
from showledger.operators.components import connected_components
from showledger.operators.joins import skew_aware_left_join
from showledger.plans.catalog import filter_shows


def find_relisted_groups(titles: DataFrame) -> DataFrame:
    """Return every id that lists the same work as another, with its `group_id` and `group_size`.

    A work is keyed by type, release year and title, ignoring ASCII case. A renamed id has rows
    for several works and links them, so groups are transitive across any number of relistings.
    """
    work_key = concat_ws("|", lower_ascii("title"), "type", "release_year")
    valid_shows = filter_shows(titles).dropna(
        subset=["show_id", "title", "release_year"]
    )
    listings = valid_shows.select(work_key.alias("work"), "show_id")
    relisted = (
        listings.groupBy("work")
        .agg(F.min("show_id").alias("a"), count("*").alias("listings"))
        .filter("listings > 1")
    )
    edges = skew_aware_left_join(listings, relisted, "work", "listings").selectExpr(
        "a", "show_id AS b"
    )
    return connected_components(edges.filter("a != b")).withColumnRenamed(
        "node", "show_id"
    )
