"""Tests for load and maintenance job outputs, including failure recovery and reruns."""

import gzip
import json

import pytest
from pyspark.errors import PySparkException

from showledger.jobs import etl, exports, intake, maintenance, warehouse
from showledger.operators.cleaning import clean_text
from showledger.plans import warehouse as warehouse_plans
from showledger.queries.folder import read_export_files, table
from showledger.queries.statements import statement
from tests import awkward
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    with_failing_rows,
    read_report_lines,
    collect_sorted,
    title,
    make_titles_df,
    update,
    make_updates_df,
)

CATALOG = [
    title("s1", listed_in="Drama, Noir", country="Aland, Borland"),
    title("s1", duration=None),
    title("s2", date_added="1/1/2019", country=None),
    title("s3", date_added="TBD", listed_in=None),
    title("s4", type="Clip"),
]

ROW_COUNTS = {
    "raw": 5,
    "curated": 4,
    "documents": 3,
    "title_genres": 4,
    "title_countries": 5,
    "yearly_genres": 3,
    "yearly_countries": 3,
    "yearly_durations": 2,
}


def parts(folder) -> set:
    return set(folder.rglob("part-*"))


def read_json_lines(folder) -> list[dict]:
    return [
        json.loads(line)
        for part in parts(folder)
        for line in part.read_text().splitlines()
    ]


def test_failed_etl_run_resumes_after_completed_steps(spark, tmp_path, monkeypatch):
    records = make_titles_df(spark, CATALOG)
    original_title_genres = warehouse_plans.title_genres
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            warehouse_plans,
            "title_genres",
            lambda titles: with_failing_rows(original_title_genres(titles)),
        )
        etl.run(records, tmp_path, "resumed", run_id="monday")
    completed_files = parts(tmp_path / "raw") | parts(tmp_path / "curated")

    counts = etl.run(records, tmp_path, "resumed", run_id="monday")

    assert dict(counts.collect()) == ROW_COUNTS
    assert completed_files and completed_files <= parts(tmp_path)
    assert collect_sorted(spark.table("resumed.yearly_durations")) == [
        (2019, "Movie", 1, 90.0),
        (2021, "Movie", 2, 90.0),
    ]
    assert read_report_lines(tmp_path / "yearly_genres_csv") == [
        "year_added,genre,weight",
        "2019,Drama,1.0",
        "2021,Drama,1.5",
        "2021,Noir,0.5",
    ]

    counts = etl.run(make_titles_df(spark, [title()]), tmp_path, "resumed")

    assert dict(counts.collect()) == dict.fromkeys(ROW_COUNTS, 1)
    assert spark.table("resumed.curated_titles").count() == 1


def test_run_id_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError):
        etl.run(make_titles_df(spark, []), tmp_path, run_id="../up")


def test_warehouse_tables_join_by_key_and_are_overwritten_on_rerun(spark, tmp_path):
    warehouse.load(
        make_titles_df(spark, [title(date_added="1/1/1999")]), tmp_path, "loaded"
    )
    warehouse.load(make_titles_df(spark, CATALOG), tmp_path, "loaded")

    joined_df = spark.sql("""
        SELECT t.year_added, g.genre, c.country
        FROM loaded.curated_titles t
        JOIN loaded.title_genres g USING (title_key)
        JOIN loaded.title_countries c USING (title_key)
        """)
    assert collect_sorted(joined_df) == [
        (2019, "Drama", "Unknown"),
        (2021, "Drama", "Aland"),
        (2021, "Drama", "Aland"),
        (2021, "Drama", "Borland"),
        (2021, "Noir", "Aland"),
        (2021, "Noir", "Borland"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        intake.store_raw,
        exports.curated_csv,
        exports.search_documents,
        exports.dashboard_totals,
    ],
)
def test_rerun_does_not_duplicate_rows(spark, tmp_path, job):
    records = make_titles_df(spark, CATALOG)
    assert job(records, tmp_path).count() == job(records, tmp_path).count() > 0


def test_documents_are_json_lines_with_an_id(spark, tmp_path):
    row = title("s1", description='Two\n"lines" \\ é')
    exports.search_documents(make_titles_df(spark, [row, title(None)]), tmp_path)
    assert read_json_lines(tmp_path / "documents") == [{"_id": "s1", "_source": row}]


def test_every_row_is_either_accepted_or_quarantined(spark, folders, tmp_path):
    records = table(spark, folders["awkward"], "titles")
    tables = intake.validate_titles(records, tmp_path)
    combined_df = tables["accepted"].unionByName(tables["quarantine"].drop("reasons"))
    assert collect_sorted(combined_df) == collect_sorted(clean_text(records))


def test_malformed_records_keep_their_raw_text(spark, folders, tmp_path):
    quarantined_df = intake.quarantine_records(
        read_export_files(spark, folders["awkward"]), tmp_path
    )
    reasons = dict(quarantined_df.select("record", "reason").collect())
    assert set(reasons) <= set(awkward.MALFORMED_RECORDS)
    expected = ["too_few_fields", "too_many_fields", None, None, "bad_year"]
    assert [reasons.get(record) for record in awkward.MALFORMED_RECORDS[:5]] == expected


def test_upsert_handles_out_of_order_and_replayed_batches(spark, folders, tmp_path):
    records = table(spark, folders["awkward"], "titles")
    updates = awkward.build_edge_case_tables()["title_updates"]
    for batch in (updates[100:], updates[:100], updates[50:120]):
        merged_df = maintenance.upsert_catalog(
            records, make_updates_df(spark, batch), tmp_path
        )
    expected = connect_duckdb(folders["awkward"]).execute(statement("catalog_upsert"))
    assert_same_rows(merged_df, expected.fetchall())


def test_upsert_writes_only_changed_rows_and_preserves_existing_files(spark, tmp_path):
    records = make_titles_df(spark, [title(f"s{n}") for n in range(50)])
    maintenance.upsert_catalog(
        records, make_updates_df(spark, [update(1, "s1", hour=5)]), tmp_path
    )
    existing_files = parts(tmp_path)

    updates_df = make_updates_df(
        spark, [update(2, "s1", hour=1), update(3, "s2", rating="R")]
    )
    assert maintenance.upsert_catalog(records, updates_df, tmp_path).count() == 50

    assert existing_files < parts(tmp_path)
    appended_df = spark.read.parquet(*map(str, parts(tmp_path) - existing_files))
    assert collect_sorted(appended_df.select("show_id", "rating")) == [("s2", "R")]


def test_failed_upsert_leaves_catalog_unchanged(spark, tmp_path):
    records = make_titles_df(spark, [title("s1"), title("s2")])
    withdrawal_df = make_updates_df(spark, [update(1, "s2", hour=5, withdrawn=True)])
    late_updates_df = make_updates_df(spark, [update(2, "s2", hour=1), update(3, "s3")])
    maintenance.upsert_catalog(records, withdrawal_df, tmp_path)

    with pytest.raises(PySparkException):
        maintenance.upsert_catalog(
            records, with_failing_rows(late_updates_df), tmp_path
        )
    assert collect_sorted(
        maintenance.read_catalog(spark, tmp_path).select("show_id")
    ) == [("s1",)]

    merged_df = maintenance.upsert_catalog(records, late_updates_df, tmp_path)
    assert collect_sorted(merged_df.select("show_id", "last_update_id")) == [
        ("s1", None),
        ("s3", 3),
    ]


def test_index_actions_include_updated_documents(spark, tmp_path):
    records = make_titles_df(
        spark, [title(show_id) for show_id in ("same", "revised", "gone")]
    )
    updates = [
        update(1, "same", rating=" PG "),
        update(2, "revised", rating="R"),
        update(3, "gone", type="Clip"),
        update(4, "new"),
        update(5, "never listed", withdrawn=True),
    ]

    maintenance.sync_search_index(records, make_updates_df(spark, updates), tmp_path)

    lines = read_json_lines(tmp_path / "index_actions")
    assert {line["_id"]: (line["action"], line.get("_source")) for line in lines} == {
        "revised": ("replace", title("revised", rating="R")),
        "gone": ("delete", None),
        "new": ("create", title("new")),
    }


def test_rebuilt_index_is_stored_as_compressed_json_lines(spark, tmp_path):
    records = make_titles_df(
        spark, [title(show_id) for show_id in ("left", "same", "revised", "gone")]
    )
    updates = [
        update(1, "same"),
        update(2, "revised", rating="R"),
        update(3, "gone", type="Clip"),
    ]

    maintenance.rebuild_search_index(records, make_updates_df(spark, updates), tmp_path)

    index_bytes = b"".join(
        gzip.decompress(part.read_bytes()) for part in parts(tmp_path / "index")
    )
    assert [json.loads(line) for line in sorted(index_bytes.splitlines())] == [
        {"_id": "left", "_source": title("left"), "origin": "export"},
        {"_id": "revised", "_source": title("revised", rating="R"), "origin": "change"},
        {"_id": "same", "_source": title("same"), "origin": "export"},
    ]


def test_refresh_rewrites_only_stale_year_partitions(spark, tmp_path):
    def refresh(*updates):
        updates_df = make_updates_df(spark, updates)
        weights = maintenance.refresh_yearly_weights(records, updates_df, tmp_path)
        return {row.year_added: row.weight for row in weights.collect()}

    years = (2019, 2020, 2021)
    records = make_titles_df(
        spark, [title(f"s{year}", date_added=f"1/1/{year}") for year in years]
    )
    move_to_2030 = update(1, "s2020", date_added="1/1/2030")
    move_to_2021 = update(2, "s2020", hour=1, date_added="1/1/2021")
    weights_path = tmp_path / "yearly_genre_weights"
    maintenance.store_yearly_weights(records, tmp_path)
    unaffected_files = parts(weights_path / "year_added=2019")

    assert refresh(move_to_2030) == {2019: 1, 2021: 1, 2030: 1}
    assert refresh(move_to_2021) == {2019: 1, 2021: 2}
    files_before_replay = parts(weights_path)
    assert refresh(move_to_2030, move_to_2021) == {2019: 1, 2021: 2}
    assert unaffected_files and unaffected_files < files_before_replay == parts(
        weights_path
    )


def test_later_batch_does_not_undo_earlier_refresh(spark, tmp_path):
    records = make_titles_df(spark, [title("s1", date_added="1/1/2020"), title("s2")])
    maintenance.store_yearly_weights(records, tmp_path)
    for batch in (
        [update(1, "s1", hour=2, withdrawn=True)],
        [update(2, "s3"), update(3, "s1")],
    ):
        updates_df = make_updates_df(spark, batch)
        weights = maintenance.refresh_yearly_weights(records, updates_df, tmp_path)
    assert collect_sorted(weights) == [(2021, "Drama", 2)]

    maintenance.store_yearly_weights(records, tmp_path)
    weights = maintenance.refresh_yearly_weights(
        records, make_updates_df(spark, []), tmp_path
    )
    assert collect_sorted(weights) == [(2020, "Drama", 1), (2021, "Drama", 1)]
