"""Strict date parsing with support for multiple patterns.

Spark's pattern parser throws and catches an exception for every non-matching pattern, and its
results depend on the session time zone and parser policy. This module avoids both problems by
validating the format with a regex and the calendar date with a plain cast.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, lit, pmod, unix_micros

from showledger.functions.text import quoted

# Listing date patterns used in catalog exports, in priority order.
LISTING_DATE_PATTERNS = (
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d-MMM-yy",
    "d-MMM-yyyy",
    "M/d/yyyy",
)

_MONTHS = (
    "january february march april may june july august september october november december"
).split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
_MONTH_NUMBER_SQL = (
    f"string(find_in_set(lower(substr({{}}, 1, 3)), '{','.join(_SHORT_MONTHS)}'))"
)


class _DateField(NamedTuple):
    shape: str  # Regex that the field must match
    digits: str  # SQL template that converts the field (`{}`) to digits


_DATE_FIELDS = {
    "d": _DateField("[0-9]{1,2}", "{}"),
    "M": _DateField("[0-9]{1,2}", "{}"),
    "MMM": _DateField(f"(?i:{'|'.join(_SHORT_MONTHS)})", _MONTH_NUMBER_SQL),
    "MMMM": _DateField(f"(?i:{'|'.join(_MONTHS)})", _MONTH_NUMBER_SQL),
    "yy": _DateField("[0-9]{2}", "concat('20', {})"),
    "yyyy": _DateField("(?!0000)[0-9]{4}", "{}"),
}

_MICROS_PER_DAY = 86_400_000_000


def parse_date(column: str, patterns: Sequence[str] = LISTING_DATE_PATTERNS) -> Column:
    """Parse with the first pattern that fully matches and yields a valid date, or return null.

    A pattern is a day (`d`), a month (`M`, `MMM` or `MMMM`; English, case-insensitive) and a year
    (`yyyy`, or `yy` for 2000-2099) in any order, separated by spaces or any of `,./-`.
    """
    return expr(
        f"coalesce({', '.join(_date_sql(column, pattern) for pattern in patterns)})"
    )


def date_pattern_position(
    column: str, patterns: Sequence[str] = LISTING_DATE_PATTERNS
) -> Column:
    """Return the 1-based position of the pattern `parse_date` uses, or null if none matches."""
    branches = [
        f"WHEN {_date_sql(column, pattern)} IS NOT NULL THEN {position}"
        for position, pattern in enumerate(patterns, start=1)
    ]
    return expr(f"CASE {' '.join(branches)} END")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def _date_sql(column: str, pattern: str) -> str:
    """Build SQL that validates the column against a pattern, reorders it to ISO and casts it."""
    parts = re.split("([ ,./-]+)", pattern)
    fields, separators = parts[::2], parts[1::2]
    if not set(fields) <= set(_DATE_FIELDS) or sorted(field[0] for field in fields) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(
            f"{pattern!r} is not a day, a month and a year with separators between"
        )

    column_sql = quoted(column)
    regex = "".join(
        _DATE_FIELDS[part].shape if part in _DATE_FIELDS else re.escape(part)
        for part in parts
    )
    digits = {
        field[0]: _DATE_FIELDS[field].digits.format(field_sql)
        for field, field_sql in zip(fields, _split_date_sql(column_sql, *separators))
    }
    iso_sql = f"concat_ws('-', {digits['y']}, {digits['M']}, {digits['d']})"
    return rf"if({column_sql} RLIKE r'\A{regex}\z', try_cast({iso_sql} AS DATE), NULL)"


def _split_date_sql(
    column_sql: str, first_sep: str, second_sep: str
) -> tuple[str, str, str]:
    """Build SQL for the three date fields delimited by two separators, which may be identical."""
    prefix_sql = f"substring_index({column_sql}, '{second_sep}', {first_sep.count(second_sep) + 1})"
    return (
        f"substring_index({column_sql}, '{first_sep}', 1)",
        f"substring_index({prefix_sql}, '{first_sep}', -1)",
        f"substring_index({column_sql}, '{second_sep}', -1)",
    )
