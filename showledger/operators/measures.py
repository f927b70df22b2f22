"""Summary statistics for numeric features. `features` maps each feature name to its expression."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from showledger.functions.numbers import INTEGRAL_DECIMAL_TYPE, rounded_ratio
from showledger.functions.text import quoted
from showledger.operators.cleaning import add_placeholder_rows
from showledger.operators.quantiles import (
    build_histogram,
    find_quantile_bins,
    quantile,
    approximate_quantiles,
    with_cumulative_counts,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def unpivot_features(
    df: DataFrame, features: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one (`feature`, `value`) row per finite value, retaining the `keep` columns."""
    wide = df.select(
        *keep, *[value.cast("double").alias(name) for name, value in features.items()]
    )
    values = wide.unpivot(list(keep), None, "feature", "value")
    return values.filter("abs(value) < double('infinity')")


def summarise_numeric_features(
    df: DataFrame, features: Mapping[str, Column], continuous: bool = False
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, exact quartiles and outlier bounds per feature.

    Low-cardinality features, such as years and minutes, take a single pass. Set `continuous` for
    high-cardinality features; the bins containing the quartiles are then located first.
    """
    values = unpivot_features(df, features)
    bin_expr = (
        find_quantile_bins(values, list(QUARTILES.values()))
        if continuous
        else col("value")
    )
    return summarise_bins(build_histogram(values, bin_expr), list(features))


def summarise_counts(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the `summarise_numeric_features` statistics from (`feature`, `value`, `n`) counts."""
    bins = counts.selectExpr("*", "value AS highest", "value AS mean", "0D AS variance")
    return summarise_bins(bins.filter("value IS NOT NULL"), features)


def summarise_bins(bins: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the `summarise_numeric_features` statistics from `build_histogram` output."""
    sum_of_squares = "sum(n * (variance + (mean - overall) * (mean - overall)))"
    summary = (
        with_cumulative_counts(
            add_placeholder_rows(bins, "feature", features), ["feature"]
        )
        .selectExpr("*", "sum(mean * n) OVER (PARTITION BY feature) / total AS overall")
        .groupBy("feature")
        .agg(
            expr("coalesce(sum(n), 0) AS count"),
            expr("max(overall) AS mean"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS sd"),
            expr("min(value) AS min"),
            *[quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
            expr("max(highest) AS max"),
        )
    )
    return summary.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS lower_bound",
        f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS upper_bound",
    )


def find_outliers(
    df: DataFrame, features: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Return each `value` strictly outside its feature's outlier bounds, along with the bounds."""
    # One row per feature, so this is safe to broadcast.
    bounds = summarise_numeric_features(df, features).select(
        "feature", "lower_bound", "upper_bound"
    )
    values = unpivot_features(df, features, keep).join(broadcast(bounds), "feature")
    return values.filter("value NOT BETWEEN lower_bound AND upper_bound")


def approximate_medians(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Estimate each feature's `median` with a quantile sketch; null if it has no values."""
    values = add_placeholder_rows(
        unpivot_features(df, features), "feature", list(features)
    )
    return approximate_quantiles(values, ["feature"], "value", {"median": 0.5}).drop(
        "n"
    )


def summarise_by_group(
    df: DataFrame, keys: Sequence[str], entity: str, measure: str
) -> DataFrame:
    """Count distinct `entities` and compute a measure's `n`, `sum` and exact `median` per group.

    Rows with a null measure are excluded. Grouping sets count by entity and by value in one pass,
    so neither count shuffles all of a group's rows into a single task.
    """
    rows = df.select(*keys, entity, measure).toDF(*keys, "entity", "value")
    grouping_sets = [[*keys, "entity"], [*keys, "value"]]
    counts = (
        rows.filter("value IS NOT NULL")
        .groupingSets(grouping_sets, *rows.columns)
        .count()
    )
    histogram = counts.groupBy(*keys, "value").agg(
        expr("count(entity) AS entities"),
        expr("sum(if(value IS NULL, NULL, count)) AS n"),
    )
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg(
            expr("sum(entities) AS entities"),
            expr("sum(n) AS n"),
            expr(f"sum(value * cast(n AS {INTEGRAL_DECIMAL_TYPE})) AS sum"),
            quantile(0.5).alias("median"),
        )
    )


def compute_slope_by_group(
    df: DataFrame, keys: Sequence[str], x: str, y: str, places: int
) -> DataFrame:
    """Compute `n`, the `mean` of y and the least-squares `slope` for each group.

    Groups with fewer than two distinct x values are omitted. Both columns must hold integers.
    The sums and the rounding of the slope are exact.
    """
    points = df.groupBy(*keys, col(x).alias("x")).agg(
        expr(f"cast(count({quoted(y)}) AS {INTEGRAL_DECIMAL_TYPE}) AS n"),
        expr(f"cast(sum({quoted(y)}) AS {INTEGRAL_DECIMAL_TYPE}) AS y"),
    )
    numerator = "sum(n) * sum(y * x) - sum(n * x) * sum(y)"
    denominator = "sum(n) * sum(n * x * x) - sum(n * x) * sum(n * x)"
    return (
        points.filter("x IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("bigint(sum(n)) AS n"),
            expr("try_divide(double(sum(y)), sum(n)) AS mean"),
            rounded_ratio(numerator, denominator, places).alias("slope"),
        )
        .filter("slope IS NOT NULL")
    )
