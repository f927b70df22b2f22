"""Test that sketch-based queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, when

from showledger.operators.sketches import (
    estimate_column_cardinalities,
    find_frequent_values,
)
from showledger.plans.durations import BOX_PLOT_QUANTILES
from showledger.queries.composition import (
    approx_cast_reach,
    approx_duration_quantiles,
    approx_frequent_cast,
)
from showledger.queries.profiling import approx_column_cardinality, feature_medians
from showledger.schema import TITLE_COLUMNS
from tests.support import (
    make_df,
    parse_list_cell,
    parse_first_int,
    collect_sorted,
    read_cleaned_rows,
    read_cleaned_shows,
)


def assert_near_quantile(estimate, values, quantile):
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    rank_tolerance = 0.01 * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance <= quantile * len(values) <= max_rank + rank_tolerance
    )


def test_feature_medians(spark, folder):
    rows = read_cleaned_rows(folder, "titles")

    def get_durations(title_type):
        return [
            parse_first_int(row["duration"])
            for row in rows
            if row["type"] == title_type
        ]

    features = {
        "Release year": [row["release_year"] for row in rows],
        "Movie duration (minutes)": get_durations("Movie"),
        "TV seasons (count)": get_durations("TV Show"),
    }
    medians = collect_sorted(feature_medians(spark, str(folder)))

    assert [name for name, _ in medians] == sorted(features)
    for name, median in medians:
        if values := [value for value in features[name] if value is not None]:
            assert_near_quantile(median, values, 0.5)
        else:
            assert median is None


def test_duration_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in read_cleaned_shows(folder):
        if (duration := parse_first_int(row["duration"])) is not None:
            for genre in parse_list_cell(row["listed_in"]):
                groups[row["type"], genre].append(duration)

    result = approx_duration_quantiles(spark, str(folder)).collect()

    assert sorted(row[:3] for row in result) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for row in result:
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in BOX_PLOT_QUANTILES.items():
            assert_near_quantile(row[name], groups[row.type, row.genre], quantile)


def test_column_cardinality(spark, folder):
    rows = read_cleaned_rows(folder, "titles")
    result = collect_sorted(approx_column_cardinality(spark, str(folder)))

    assert [name for name, *_ in result] == sorted(TITLE_COLUMNS)
    for name, null_count, estimate in result:
        values = [row[name] for row in rows]
        assert null_count == values.count(None)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_cardinality_counts_null_and_empty_string(spark):
    values_df = make_df(spark, [("",), (None,), (None,), ("a",)], "v string")
    assert collect_sorted(estimate_column_cardinalities(values_df)) == [("v", 2, 3)]


def test_cast_reach(spark, folder):
    title_counts = Counter()
    distinct_cast = defaultdict(set)
    for row in read_cleaned_shows(folder):
        if cast := parse_list_cell(row["cast_members"]):
            for country in [*(parse_list_cell(row["country"]) or ["Unknown"]), None]:
                for title_type in (row["type"], None):
                    title_counts[country, title_type] += 1
                    distinct_cast[country, title_type].update(cast)

    result = approx_cast_reach(spark, str(folder)).collect()

    assert len(result) == len(title_counts)
    assert {(row.country, row.type): row.titles for row in result} == title_counts
    for country, title_type, _, estimate in result:
        assert estimate == pytest.approx(
            len(distinct_cast[country, title_type]), rel=0.05, abs=3
        )


def test_frequent_cast(spark, folder):
    rows = read_cleaned_rows(folder, "titles")
    credit_counts = Counter(
        name for row in rows for name in parse_list_cell(row["cast_members"])
    )
    total = credit_counts.total()

    result = approx_frequent_cast(spark, str(folder)).collect()

    assert {name for name, n in credit_counts.items() if n >= 0.0005 * total} <= {
        r[0] for r in result
    }
    for person, estimate, reported_total in result:
        assert reported_total == total
        assert credit_counts[person] >= 0.0004 * total
        assert abs(estimate - credit_counts[person]) <= 0.0001 * total


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_frequent_values_when_sketch_capacity_is_exceeded(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    bucket = col("id") % 1000
    name = (
        when(bucket < 333, "star")
        .when(bucket < 343, "edge")
        .when(bucket < 350, "minor")
    )
    values_df = spark.range(200_000).select(
        coalesce(name, col("id").cast("string")).alias("v")
    )

    actual = {
        row.v: row.estimate
        for row in find_frequent_values(values_df, "v", 0.01, 0.002).collect()
    }

    assert actual == pytest.approx({"star": 66_600, "edge": 2_000}, abs=400)
