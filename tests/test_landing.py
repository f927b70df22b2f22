"""Tests for landing source files and loading them incrementally."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from showledger.cli import main
from showledger.jobs import etl, incremental, landing, warehouse
from showledger.plans import warehouse as warehouse_plans
from showledger.queries.batch import etl_from_landed_changes
from showledger.schema import TITLE_FILE_SCHEMA
from showledger.sources import csv_text
from showledger.sources.exports import read_export, list_landed_files
from tests.awkward import to_csv_text
from tests.support import (
    assert_same_rows,
    with_failing_rows,
    make_df,
    collect_sorted,
    title,
)

TABLES = (
    "raw_titles curated_titles title_genres title_countries"
    " yearly_genres yearly_countries yearly_durations"
).split()


def make_movie(year, duration):
    return title(date_added=f" 1/1/{year}" if year else "TBD", duration=duration)


def test_files_are_stored_byte_for_byte_and_overwritten_on_rerun(spark, tmp_path):
    contents = [
        "\ufeff" + to_csv_text([title(description="é\r\n😀")], "\r\n").rstrip(),
        "",
        "",
    ]
    files_df = make_df(
        spark,
        [(file_id, "same.csv", text) for file_id, text in enumerate(contents)],
        TITLE_FILE_SCHEMA,
    )
    landing_dir = tmp_path / "with space" / "landing"
    landing_dir.mkdir(parents=True)
    (landing_dir / "1.csv").write_text("half,written\nfile")

    manifest = landing.land_files(files_df, landing_dir.parent, "delivered", show=0)

    assert [
        file.read_bytes().decode() for file in sorted(landing_dir.iterdir())
    ] == contents
    assert collect_sorted(manifest.select("file_id", "row_count")) == [
        (0, 1),
        (1, 0),
        (2, 0),
    ]


def test_incremental_loads_rewrite_only_stale_partitions_and_match_full_load(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "new files"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def run_incremental_load():
        totals = incremental.load_new_files(
            list_landed_files(spark, landing_dir), output_dir, "stepwise"
        )
        return {row.year_added: row.new_rows for row in totals.collect()}

    def list_partition_files(year):
        return set(output_dir.glob(f"*/year_added={year}/part-*"))

    (landing_dir / "a[1].csv").write_text(
        to_csv_text([make_movie(2019, "60 min"), make_movie(2020, None)])
    )
    main(
        [
            "load-new",
            "--input",
            str(landing_dir),
            "--output",
            str(output_dir),
            "--database",
            "stepwise",
        ]
    )
    files_2019 = list_partition_files(2019)
    files_2020 = list_partition_files(2020)

    (landing_dir / "b.csv").write_text(
        to_csv_text([make_movie(2021, "90 min"), make_movie(None, "90 min")])
    )
    original_title_genres = warehouse_plans.title_genres
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            warehouse_plans,
            "title_genres",
            lambda titles: with_failing_rows(original_title_genres(titles)),
        )
        run_incremental_load()
    assert run_incremental_load() == {2019: 0, 2020: 0, 2021: 1, None: 1}
    assert (
        files_2019 == list_partition_files(2019)
        and files_2020
        and not files_2020 & list_partition_files(2020)
    )

    files_before_rerun = set(output_dir.rglob("part-*"))
    assert set(run_incremental_load().values()) == {0} and files_before_rerun == set(
        output_dir.rglob("part-*")
    )

    etl.run(read_export(spark, landing_dir), tmp_path / "full", "at_once")
    for name in TABLES:
        full_load_df = spark.table(f"at_once.{name}").drop("title_key")
        assert_same_rows(
            spark.table(f"stepwise.{name}").select(full_load_df.columns),
            collect_sorted(full_load_df),
        )
    assert (
        spark.table("stepwise.curated_titles").select("title_key").distinct().count()
        == 4
    )


def test_incremental_load_totals_match_full_load(spark, folder, tmp_path):
    def load_and_collect_totals(files, database):
        records = csv_text.read_titles(make_df(spark, files, TITLE_FILE_SCHEMA)).drop(
            "file_id"
        )
        return (
            warehouse.load(records, tmp_path / database, database)
            .drop("genre_weight")
            .collect()
        )

    files = pq.read_table(folder / "title_files.parquet").to_pylist()
    last_day = max((file["landed_at"].date() for file in files), default=None)
    latest_totals = load_and_collect_totals(
        [file for file in files if file["landed_at"].date() == last_day], "latest"
    )
    new_row_counts = Counter({row[:2]: row.title_rows for row in latest_totals})
    expected = [
        (*row[:3], new_row_counts[row[:2]], *row[3:])
        for row in load_and_collect_totals(files, "entire")
    ]
    assert_same_rows(etl_from_landed_changes(spark, str(folder)), expected)
