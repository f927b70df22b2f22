"""Column expressions for parsing durations such as `94 min` and `3 Seasons`."""

from pyspark.sql import Column
from pyspark.sql.functions import contains, lit, regexp_extract, when

# Case-sensitive substrings that identify the duration unit.
MINUTES_MARKER = "min"
SEASONS_MARKER = "Season"


def first_number(text: Column | str) -> Column:
    """Extract the first ASCII digit sequence as an int; null if absent or on 32-bit overflow."""
    return regexp_extract(text, "[0-9]+", 0).try_cast("int")


def duration_unit(text: Column | str) -> Column:
    """Return `minutes` or `seasons` based on the unit marker, or null if there is none."""
    has_minutes = contains(text, lit(MINUTES_MARKER))
    has_seasons = contains(text, lit(SEASONS_MARKER))
    return when(has_minutes, "minutes").when(has_seasons, "seasons")


def number_with_unit(text: Column | str) -> Column:
    """Return the first number if the text contains a known duration unit, otherwise null."""
    return when(duration_unit(text).isNotNull(), first_number(text))
