"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from showledger.queries.folder import read_export_records
from showledger.queries.registry import QUERIES
from showledger.schema import TITLE_COLUMNS

TYPE_AND_DATE_COLUMNS = ("type", "date_added")

# Columns each query is expected to read, with one tuple per catalog scan.
EXPECTED_SCAN_COLUMNS = {
    "dataset_overview": [()],
    "top_ratings": [("rating",)],
    "top_genres": [("listed_in",)],
    "type_balance_sql": [("type",)],
    "maturity_rating_job": [("rating",)],
    "column_profile": [TITLE_COLUMNS],
    "data_quality_report": [TITLE_COLUMNS],
    "imputation_audit": [TITLE_COLUMNS],
    "duplicate_show_ids": [TITLE_COLUMNS],
    "catalog_numeric_summary": [("type", "release_year", "duration")],
    "typical_lengths": [("type", "duration")],
    "season_distribution": [("type", "duration")],
    "country_contribution": [("type", "country")],
    "coproduction_pairs": [("type", "country")],
    "approx_frequent_cast": [("cast_members",)],
    "yearly_top_genres": [("show_id", *TYPE_AND_DATE_COLUMNS, "listed_in")],
    "yearly_country_trend": [("type", "country", "date_added")],
    "release_lag_by_year": [(*TYPE_AND_DATE_COLUMNS, "release_year")],
    "monthly_catalog_growth": [("show_id", *TYPE_AND_DATE_COLUMNS)],
    "movie_duration_trend": [
        ("show_id", *TYPE_AND_DATE_COLUMNS, "duration", "listed_in"),
        (*TYPE_AND_DATE_COLUMNS, "duration"),
    ],
    "country_genre_sql": [("type", "country", "listed_in"), ("type", "listed_in")],
}


@pytest.fixture
def plan_of(spark, folders, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(name: str) -> str:
        QUERIES[name](spark, str(folders["realistic"])).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SCAN_COLUMNS)
def test_plan_prunes_columns_and_avoids_cross_joins_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    schemas = re.findall("ReadSchema: struct<(.*)>", plan)
    assert (
        sorted(tuple(re.findall(r"(\w+):", schema)) for schema in schemas)
        == EXPECTED_SCAN_COLUMNS[name]
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize("name", ["duration_mode_impute", "numeric_outliers"])
def test_aggregates_are_broadcast_without_shuffling_input_rows(plan_of, name):
    above_first_scan = plan_of(name).split("FileScan")[0]
    assert (
        "BroadcastHashJoin" in above_first_scan and "Exchange" not in above_first_scan
    )


@pytest.mark.parametrize("name", ["one_row_per_show_id", "clean_distinct_titles"])
def test_deduplication_partially_aggregates_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "Window" not in plan
    assert "partial_count" in plan.split("Exchange")[1]


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_people_by_country"))
    assert "TakeOrderedAndProject" in plan_of("top_genres")


def test_date_is_parsed_once_per_row(plan_of):
    assert plan_of("yearly_top_genres").count("january") == 1


def test_csv_files_are_scanned_once_without_shuffle(spark, folders, capsys):
    read_export_records(spark, str(folders["awkward"])).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
