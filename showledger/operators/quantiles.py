"""Quantile computation without a global sort.

Quantiles use the nearest-rank method: the quantile at fraction p of n values is the value at
1-based rank ceil(p * n), with no interpolation. They are computed from a histogram, which is a
DataFrame with the count `n` of each `value`.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode_outer, when

from showledger.functions.text import quoted
from showledger.operators.sketches import with_merge_bucket

EXACT_BIN_ROWS = 200_000

# Significant bits used for binning in each successive pass. A double has 53.
_PRECISIONS = (9, 22, 35, 48)


def with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's cumulative count ordered by value (`upto`) and its `total` count."""
    window_sql = f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY value"
    return histogram.selectExpr(
        "*",
        f"sum(n) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS upto",
        f"sum(n) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) total",
    )


def quantile(fraction: float) -> Column:
    """Return an aggregate expression for a quantile over `with_cumulative_counts` output."""
    return expr(f"min(if({_quantile_reached_sql('upto', fraction)}, value, NULL))")


def build_histogram(df: DataFrame, bin_expr: Column) -> DataFrame:
    """Build a histogram of (`feature`, `value`) rows using the intervals defined by `bin_expr`.

    Each bin has a minimum (`value`), maximum (`highest`), count (`n`), `mean` and `variance`.
    """
    return df.groupBy("feature", bin_expr.alias("bin")).agg(
        expr("min(value) AS value"),
        expr("max(value) AS highest"),
        expr("count(*) AS n"),
        expr("avg(value) AS mean"),
        expr("var_pop(value) AS variance"),
    )


def find_quantile_bins(
    df: DataFrame, fractions: Sequence[float], exact_bin_rows: int = EXACT_BIN_ROWS
) -> Column:
    """Return a bin expression for `build_histogram` that isolates each quantile in its own bin.

    Intended for high-cardinality values, whose full histogram is as large as the data. Values are
    binned by their most significant bits, and each pass refines only the bins containing a
    quantile, until those have at most `exact_bin_rows` rows and can be split by exact value. This
    takes one pass for tens of millions of rows and never more than four. Each pass collects one
    row per quantile to the driver.
    """
    value = col("value")
    contains_quantile = " OR ".join(
        f"({_quantile_reached_sql('upto', p)} AND NOT {_quantile_reached_sql('upto - n', p)})"
        for p in fractions
    )

    bin_expr = _round_to_significant_bits(value, _PRECISIONS[0])
    for finer_bin in [
        *[_round_to_significant_bits(value, bits) for bits in _PRECISIONS[1:]],
        value,
    ]:
        bins = with_cumulative_counts(build_histogram(df, bin_expr), ["feature"])
        unresolved_bins = bins.filter(f"value < highest AND ({contains_quantile})")
        bins_to_split = unresolved_bins.select(
            "feature", "value", "highest", "n"
        ).collect()
        for feature, min_value, max_value, row_count in bins_to_split:
            in_bin = value.between(min_value, max_value) & (col("feature") == feature)
            bin_expr = when(
                in_bin, value if row_count <= exact_bin_rows else finer_bin
            ).otherwise(bin_expr)
        if all(row.n <= exact_bin_rows for row in bins_to_split):
            break
    return bin_expr


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each group's value count `n` and approximate quantiles in one fixed-memory pass.

    Each quantile is an actual value from the group, within `rank_error * n` of the exact rank.
    Sketches are merged per merge bucket, and each bucket emits evenly spaced quantile points.
    """
    num_points = round(2 / rank_error)
    # Stay just below each step so that rounding never moves a point to the next rank.
    percentiles_sql = ", ".join(
        f"{(step - 1e-6) / num_points!r}D" for step in range(1, num_points + 1)
    )
    sketch = expr(
        f"percentile_approx({quoted(column)}, array({percentiles_sql}), {num_points}) AS _points"
    )
    bucket_sketches = (
        with_merge_bucket(df)
        .groupBy(*keys, "_lane")
        .agg(count(column).alias("_rows"), sketch)
    )
    points = bucket_sketches.select(
        *keys, "_rows", posexplode_outer("_points").alias("_step", "value")
    )
    rank_bounds = [
        f"(({step}) * _rows + {num_points - 1}) div {num_points}"
        for step in ("_step + 1", "_step")
    ]
    weight = expr(f"coalesce(sum({' - '.join(rank_bounds)}), 0) AS n")
    histogram = with_cumulative_counts(points.groupBy(*keys, "value").agg(weight), keys)
    quantile_exprs = [
        quantile(fraction).alias(name) for name, fraction in fractions.items()
    ]
    return histogram.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_exprs)


def _quantile_reached_sql(rank_sql: str, fraction: float) -> str:
    exact_fraction = Fraction(str(fraction))
    return f"({rank_sql}) * {exact_fraction.denominator} >= total * {exact_fraction.numerator}"


def _round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round a double to `bits` significant bits using Veltkamp splitting. Preserves order."""
    scaled = value * (2.0 ** (53 - bits) + 1)
    return when(F.abs(value) < 2.0**960, scaled - (scaled - value)).otherwise(value)
