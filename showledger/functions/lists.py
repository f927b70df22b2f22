"""Column expressions for parsing comma-separated strings into arrays.

Prefer `members`, which trims and deduplicates items. The two `pieces` functions retain empty
and duplicate items because the existing genre and country reports count them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    rlike,
    split,
    when,
)

from showledger.functions.text import count_occurrences


def pieces(cell: Column | str) -> Column:
    """Split on commas and surrounding whitespace, keeping empty and duplicate items."""
    return split(cell, r"\s*,\s*")


def pieces_after_commas(cell: Column | str) -> Column:
    """Split like `pieces`, but preserve whitespace before each comma."""
    return split(cell, r",\s*")


def split_non_empty(cell: Column | str) -> Column:
    """Return the non-empty items with surrounding spaces trimmed, keeping duplicates."""
    return regexp_extract_all(cell, lit("[^, ](?:[^,]*[^, ])?"), 0)


def count_items(cell: Column | str) -> Column:
    """Count the comma-separated items, including empty ones."""
    return count_occurrences(cell, ",") + 1


def has_items(cell: Column | str) -> Column:
    """Check whether the value contains anything other than commas and spaces; false for null."""
    return coalesce(rlike(cell, lit("[^, ]")), lit(False))


def members(cell: Column | str, default: str | None = None) -> Column:
    """Return the distinct non-empty items in order of first occurrence; never null.

    If there are no items, return `[default]`, or an empty array when no default is given.
    """
    distinct_items = array_distinct(split_non_empty(cell))
    if default is None:
        return coalesce(distinct_items, array())
    return when(has_items(cell), distinct_items).otherwise(lit([default]))
