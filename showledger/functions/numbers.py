"""Ratio expressions that are deterministic across clusters and guard against division by zero.

Operands are column names or SQL expressions, such as `sum(n)`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"


def parse_strict_int(text: Column) -> Column:
    """Parse an optionally signed string of ASCII digits as an int, or return null if invalid."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero.

    Rounding uses integer arithmetic because a double cannot distinguish exact ties from near ties.
    Returns a double, or null if the denominator is 0.
    """
    num_sql = f"cast({numerator} AS {INTEGRAL_DECIMAL_TYPE})"
    denom_sql = f"cast({denominator} AS {INTEGRAL_DECIMAL_TYPE})"
    scale = 10**places
    rounding_offset = f"if({num_sql} < 0, -{denom_sql}, {denom_sql})"
    scaled_ratio = (
        f"({2 * scale} * {num_sql} + {rounding_offset}) div (2 * {denom_sql})"
    )
    return expr(f"if({denom_sql} > 0, ({scaled_ratio}) / {scale}, NULL)")


def percent(count: str, total: str, places: int | None = None) -> Column:
    """Return `count` as a percentage of `total`, rounded if `places` is set; 0 if `total` is 0."""
    if places is None:
        return expr(f"coalesce(try_divide(100 * ({count}), {total}), 0D)")
    return coalesce(rounded_ratio(f"100 * ({count})", total, places), lit(0.0))
