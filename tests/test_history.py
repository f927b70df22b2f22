"""Test the SCD Type 2 version history against a Python reference that sorts versions per ID."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from showledger.plans import changes
from showledger.queries.batch import title_version_history
from showledger.queries.statements import statement
from showledger.schema import TITLE_COLUMNS
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
    read_cleaned_rows,
    title,
    make_titles_df,
    update,
    make_updates_df,
)

EPOCH_SECONDS_1800 = int(datetime(1800, 1, 1, tzinfo=timezone.utc).timestamp())


def test_history_matches_reference_and_current_versions_match_upsert(spark, folder):
    versions_by_id = defaultdict(set)
    for row in read_cleaned_rows(folder, "titles"):
        versions_by_id[row["show_id"]].add((None, None, False))
    for row in read_cleaned_rows(folder, "title_updates"):
        epoch_seconds = row["changed_at"] and int(row["changed_at"].timestamp() // 1)
        versions_by_id[row["show_id"]].add(
            (epoch_seconds, row["update_id"], bool(row["withdrawn"]))
        )
    versions_by_id.pop(None, None)
    expected = []
    for show_id, versions in versions_by_id.items():
        sorted_versions = sorted(
            versions, key=lambda version: [(v is not None, v) for v in version]
        )
        for (valid_from, update_id, withdrawn), next_version in pairwise(
            [*sorted_versions, None]
        ):
            if not withdrawn:
                valid_to = next_version and (
                    EPOCH_SECONDS_1800 if next_version[0] is None else next_version[0]
                )
                expected.append(
                    (show_id, update_id, valid_from, valid_to, next_version is None)
                )

    history_df = title_version_history(spark, str(folder))

    validity_exprs = ["unix_seconds(valid_from)", "unix_seconds(valid_to)"]
    assert_same_rows(
        history_df.selectExpr("show_id", "update_id", *validity_exprs, "is_current"),
        expected,
    )
    merged_rows = connect_duckdb(folder).execute(statement("catalog_upsert")).fetchall()
    assert_same_rows(
        history_df.filter("is_current").select(*TITLE_COLUMNS, "update_id"), merged_rows
    )


def test_snapshots_have_at_most_one_version_per_id_with_null_event_times(spark):
    titles_df = make_titles_df(
        spark, [title("s1", rating="G"), title("s2", rating="G")]
    )
    updates = [
        update(1, "s1", hour=None, rating="PG"),
        update(2, "s1", hour=None, rating="R"),
        update(3, "s1", hour=30, rating="X"),
        update(4, "s2", hour=1, withdrawn=True),
        update(5, "s2", hour=72, rating="R"),
    ]
    history_df = changes.build_version_history(
        titles_df, make_updates_df(spark, updates)
    )

    def get_ratings_as_of(hour):
        snapshot_df = changes.get_snapshot_as_of(
            history_df, BASE_TIMESTAMP + timedelta(hours=hour)
        )
        return " ".join(
            map(":".join, collect_sorted(snapshot_df.select("show_id", "rating")))
        )

    assert [get_ratings_as_of(hour) for hour in (0, 1, 30, 72)] == [
        "s1:R s2:G",
        "s1:R",
        "s1:X",
        "s1:X s2:R",
    ]
    daily_counts_df = changes.compute_daily_counts(
        titles_df, make_updates_df(spark, updates), ["rating"]
    )
    expected = [(1, "R", 1), (2, "X", 1), (3, "X", 1), (4, "R", 1), (4, "X", 1)]
    assert (
        collect_sorted(daily_counts_df.selectExpr("day(as_of)", "rating", "n"))
        == expected
    )
