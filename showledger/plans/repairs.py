"""Repairs for malformed values that have an unambiguous correction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from showledger.functions.text import normalize_match_key, concat_matching_names
from showledger.operators.joins import skew_aware_left_join
from showledger.plans.labels import find_spelling_variants
from showledger.schema import SHOW_TYPES

_DURATION_PATTERN = r"\A[0-9]+ (min|Seasons?)\z"


def repair(titles: DataFrame) -> DataFrame:
    """Return all rows with repairs applied; `repaired` lists the changed columns, or '' if none.

    Types such as `movie` are normalised so that reports include their rows. Ratings are mapped to
    their most frequent spelling. A duration found in `rating` is removed from that column and
    used to fill `duration` if it is null.
    """
    variants = find_spelling_variants(titles, ["rating"]).withColumnRenamed(
        "label", "rating"
    )
    joined = skew_aware_left_join(
        titles, variants.select("rating", "preferred", "titles"), "rating", "titles"
    )

    type_matches = [
        when(
            normalize_match_key("type") == normalize_match_key(lit(show_type)),
            show_type,
        )
        for show_type in SHOW_TYPES
    ]
    misplaced_duration = when(col("rating").rlike(_DURATION_PATTERN), col("rating"))
    repairs = {
        "type": coalesce(*type_matches, "type"),
        "rating": when(misplaced_duration.isNull(), coalesce("preferred", "rating")),
        "duration": coalesce("duration", misplaced_duration),
    }
    changed_columns = concat_matching_names(
        {name: ~value.eqNullSafe(col(name)) for name, value in repairs.items()}
    )
    return joined.withColumns({**repairs, "repaired": changed_columns}).select(
        *titles.columns, "repaired"
    )
