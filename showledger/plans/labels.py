"""Counts, spelling variants and drift of report labels: types, ratings, countries and genres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode_outer, expr, when

from showledger.functions.lists import members
from showledger.functions.text import normalize_match_key, is_in
from showledger.operators.profile import value_counts
from showledger.schema import LIST_COLUMNS

LABEL_COLUMNS = ("type", "rating", "country", "listed_in")


def count_labels(
    titles: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Count titles of any type per `column_name` and `label`; missing labels count under null."""
    list_items = when(is_in("column_name", LIST_COLUMNS), members("value"))
    counts = value_counts(titles.select(*columns))
    return (
        counts.withColumn("label", explode_outer(list_items.otherwise(array("value"))))
        .groupBy("column_name", "label")
        .agg(expr("sum(n) AS titles"))
    )


def find_spelling_variants(
    titles: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return each spelling variant of a label, with the most frequent spelling as `preferred`.

    Reports match labels exactly, so variants cause a genre, country or rating to be undercounted.
    Spellings match if they differ only in case, accents, whitespace or punctuation.
    """
    variant_window = (
        "OVER (PARTITION BY column_name, loose ORDER BY titles DESC, label)"
    )
    return (
        count_labels(titles, columns)
        .withColumn("loose", normalize_match_key("label"))
        .selectExpr(
            "column_name",
            "label",
            "titles",
            f"first(label) {variant_window} AS preferred",
            f"first(titles) {variant_window} AS preferred_titles",
        )
        .filter("label != preferred")
    )


def compute_label_drift(titles: DataFrame, export: DataFrame) -> DataFrame:
    """Compare each column's label distribution between the catalog and a new export.

    `distance` is the column's total variation distance: 0 for identical distributions and 1 for
    disjoint ones. A spike reveals a renamed label or a shifted column before the export is
    loaded. If either input is empty, its shares and the distance are null.
    """
    window = "OVER (PARTITION BY column_name)"
    catalog_counts = count_labels(titles).withColumnRenamed("titles", "catalog")
    export_counts = count_labels(export).withColumnRenamed("titles", "export")
    shares = (
        catalog_counts.unionByName(export_counts, allowMissingColumns=True)
        .groupBy("column_name", "label")
        .agg(
            expr(
                f"coalesce(sum(catalog), 0) / sum(sum(catalog)) {window} AS catalog_share"
            ),
            expr(
                f"coalesce(sum(export), 0) / sum(sum(export)) {window} AS export_share"
            ),
        )
    )
    distance = f"sum(abs(export_share - catalog_share)) {window} / 2 AS distance"
    return shares.selectExpr("*", distance)
