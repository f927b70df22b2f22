"""Tests for the generic operators on non-catalog data, including code paths specific to large inputs."""

import math
import random
import re
import statistics
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import array, col, spark_partition_id

from showledger.operators import (
    dedup,
    impute,
    joins,
    measures,
    multivalue,
    profile,
    quantiles,
)
from showledger.operators.cleaning import clean_text
from showledger.operators.quality import fingerprint_rows, audit_nulls, repeats
from showledger.operators.ranking import count_by, top_k_per_group, top_k_values
from showledger.sources.scratch import checkpoint_to_scratch
from tests.support import assert_same_rows, make_df, collect_sorted, shuffled

NO_AQE_OR_AUTO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_cleaning_trims_spaces_only(spark):
    df = make_df(
        spark, [(" a b ", "  ", 1), ("\t", "\xa0x ", None)], "x string, y string, n int"
    )
    assert collect_sorted(clean_text(df)) == [("\t", "\xa0x", None), ("a b", None, 1)]
    assert collect_sorted(clean_text(df, ["x"]))[1] == ("a b", "  ", 1)


def test_operators_accept_arbitrary_column_names(spark):
    df = make_df(spark, [(" a ", 1), ("a", None)], "x string, y int").toDF(
        "value", "a.b c"
    )
    assert collect_sorted(profile.column_profile(clean_text(df))) == [
        ("a.b c", "int", 1, 50.0, 2, "1", 1),
        ("value", "string", 0, 0.0, 1, "a", 2),
    ]
    assert collect_sorted(
        audit_nulls(fingerprint_rows(df), {"COPIES": repeats("digest")})
    ) == [
        ("COPIES", 0, None),
        ("a.b c", 1, 50.0),
        ("value", 0, 0.0),
    ]


def test_top_k_breaks_ties_by_ascending_value_with_nulls_last(spark):
    df = make_df(
        spark, [(v,) for v in ["b", "b", "a", "a", None, None, "c"]], "v string"
    )
    assert [row.v for row in top_k_values(df, "v", 3).collect()] == ["a", "b", None]

    rows = [(1, "b", 5), (1, "a", 5), (1, "c", 9), (2, "z", 1)]
    scores_df = make_df(spark, rows, "g int, v string, n int")
    top_k_df = top_k_per_group(scores_df, ["g"], "n", "v", 2).select("g", "rank", "v")
    assert collect_sorted(top_k_df) == [(1, 1, "c"), (1, 2, "a"), (2, 1, "z")]


def test_mode_imputation_fills_only_listed_groups_with_a_mode(spark):
    rows = [
        ("a", "90"),
        ("a", "110"),
        ("a", None),
        ("b", None),
        ("c", "7"),
        ("c", None),
    ]
    df = make_df(spark, rows, "g string, v string")
    imputed_df = impute.fill_with_mode(df, "g", ["a", "b"], "v", into="w").filter(
        "v IS NULL"
    )
    assert collect_sorted(imputed_df) == [
        ("a", None, "110"),
        ("b", None, None),
        ("c", None, None),
    ]


def test_deduplication_does_not_mix_values_across_rows(spark):
    rows = [
        ("k", None, 1),
        ("k", "b", 2),
        ("k", "a", None),
        ("k", "a", 9),
        (None, "a", 0),
    ]
    df = make_df(spark, rows, "key string, x string, y int")
    assert collect_sorted(dedup.first_row_per_key(df, "key")) == [("k", "a", 9, 3)]
    assert collect_sorted(dedup.get_latest_row_per_key(df, "key", ["x"])) == [
        ("k", "b", 2)
    ]
    assert collect_sorted(dedup.find_key_conflicts(df, "key")) == [("k", 4, 4, "x,y")]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split in thirds: one hot key, null keys and evenly distributed keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key"
    return spark.range(30_000, numPartitions=64).selectExpr("id", key_expr)


def test_skew_aware_join_matches_left_join_and_spreads_hot_keys(skewed, configure):
    configure(NO_AQE_OR_AUTO_BROADCAST_CONF)
    lookup_df = count_by(skewed, ["key"], "n").filter("key NOT LIKE '%7'")

    joined_df = joins.skew_aware_left_join(
        skewed, lookup_df, "key", "n", hot_key_rows=1_000
    )

    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", "left").select(*joined_df.columns)
    )
    for predicate in ("key = 'hot'", "key IS NULL"):
        partition_counts = (
            joined_df.withColumn("task", spark_partition_id())
            .filter(predicate)
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in partition_counts.collect()) < 3_000


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_THRESHOLD_BYTES])
def test_flags_are_the_same_with_and_without_broadcast(spark, skewed, broadcast_bytes):
    keys_df = make_df(
        spark, [("hot",), ("hot",), ("4",), ("absent",), (None,)], "key string"
    )
    flagged_df = joins.flag_matching_keys(
        skewed, keys_df, "key", "seen", broadcast_bytes
    )
    assert collect_sorted(flagged_df) == [
        (n, key, key in ("hot", "4")) for n, key in collect_sorted(skewed)
    ]


def test_flagging_avoids_shuffling_unmatched_rows(spark, configure):
    configure(NO_AQE_OR_AUTO_BROADCAST_CONF)
    keys_df = spark.range(0, 50_000, 100).selectExpr("int(id) AS id")
    with shuffled(spark) as shuffle_metrics:
        flagged_rows = collect_sorted(
            joins.flag_matching_keys(spark.range(50_000), keys_df, "id", "seen", 0)
        )
    assert (
        flagged_rows == [(n, n % 100 == 0) for n in range(50_000)]
        and shuffle_metrics["rows"] < 5_000
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_join_handles_duplicate_keys_with_and_without_broadcast(
    spark, skewed, broadcast_bytes
):
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("4", 3), (None, 4)], "key string, entry int"
    )
    joined_df = joins.join_table(
        skewed, lookup_df, "key", "left", broadcast_bytes, hot_key_rows=10
    )
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", "left")
    )


def test_oversized_table_is_not_broadcast_despite_small_file_size(spark, skewed):
    lookup_df = checkpoint_to_scratch(
        spark.range(1000).selectExpr("'hot' AS key", "id AS entry")
    )
    joined_df = joins.join_table(
        skewed, lookup_df, "key", broadcast_bytes=1000, hot_key_rows=10
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Join) .*_lane", plan) == ["SortMergeJoin"]


def test_summed_item_weights_round_half_up(spark):
    # 1/3 + 1/6 + 1/16 = 0.5625
    rows = [(["x"] + ["y"] * (k - 1),) for k in (3, 6, 16)] + [([],), (None,)]
    df = make_df(spark, rows, "items array<string>")
    counts = multivalue.count_items_by_list_size(df, [], col("items"), "item")
    assert collect_sorted(multivalue.sum_item_weights(counts, places=3)) == [
        ("x", 0.563),
        ("y", 2.438),
    ]


def test_cube_counts_each_key_once_per_cell(spark):
    rng = random.Random(2)
    keys = [None, *["hot"] * 60, *map(str, range(120))]
    rows = [
        (rng.choice(keys), rng.randrange(3), rng.sample("abcd", rng.randrange(1, 4)))
        for _ in range(200)
    ]
    keys_by_cell = defaultdict(set)
    for key, size, tags in rows:
        for cell in product([size, None], [*tags, None]) if key else ():
            keys_by_cell[cell].add(key)

    df = make_df(spark, rows, "key string, size int, tags array<string>")
    dimensions = {"size": array("size"), "tag": col("tags")}
    cube = multivalue.build_distinct_count_cube(df, "key", dimensions, "keys")

    assert_same_rows(
        cube, [(*cell, len(cell_keys)) for cell, cell_keys in keys_by_cell.items()]
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.gauss(0, 1) * 10 ** rng.randrange(-30, 30),
        lambda rng: 1e9 + rng.randrange(5_000) * 2.0**-23,
        lambda rng: rng.choice([7.0, rng.uniform(6.99, 7.01)]),
    ],
    ids=["wide", "adjacent doubles", "one hot value"],
)
def test_quartiles_stay_exact_over_several_passes(spark, draw):
    rng = random.Random(4)
    samples = sorted(draw(rng) for _ in range(3_001))
    df = make_df(
        spark, [("x", sample) for sample in samples], "feature string, value double"
    )
    probabilities = list(measures.QUARTILES.values())

    bin_expr = quantiles.find_quantile_bins(df, probabilities, exact_bin_rows=10)
    summary = measures.summarise_bins(
        quantiles.build_histogram(df, bin_expr), ["x"]
    ).first()

    expected = [samples[math.ceil(p * len(samples)) - 1] for p in probabilities]
    assert [summary.q1, summary.median, summary.q3] == expected
    assert (summary["count"], summary.min, summary.max) == (
        3_001,
        samples[0],
        samples[-1],
    )
    assert summary.mean == pytest.approx(statistics.fmean(samples), rel=1e-9)


def test_numeric_summary_with_one_or_no_finite_values(spark):
    df = make_df(
        spark, [(4.0, None), (float("nan"), float("inf"))], "x double, y double"
    )
    summary = measures.summarise_numeric_features(
        df, {"one": col("x"), "none": col("y")}
    )
    assert collect_sorted(summary) == [
        ("none", 0, *[None] * 10),
        ("one", 1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0, 0.0, 4.0, 4.0),
    ]


def test_slope_requires_two_distinct_x_values(spark):
    points = [
        ("up", 0, 1),
        ("up", 3, 2),
        ("up", 3, None),
        ("flat", 5, 1),
        ("flat", 5, 9),
    ]
    df = make_df(spark, points, "g string, a int, b int")
    assert collect_sorted(measures.compute_slope_by_group(df, ["g"], "a", "b", 3)) == [
        ("up", 2, 1.5, 0.333)
    ]
