"""Test the readers for each export format, write/read round trips and the storage layer."""

import csv
import io
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from showledger.concurrency import run_concurrently
from showledger.schema import TITLE_COLUMNS, TITLE_FILE_SCHEMA
from showledger.sources import csv_text, large_csv, scratch
from showledger.sources.documents import write_json_lines
from showledger.sources.exports import register_export_table, read_export, read_files
from showledger.sources.folders import ManagedFolder
from showledger.sources.reports import write_csv
from showledger.sources.snapshots import SnapshotTable
from showledger.sources.sql_tables import register_table
from showledger.sources.tables import write_table
from tests.awkward import to_csv_text
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    with_failing_rows,
    make_df,
    collect_sorted,
    title,
)

# Characters with special meaning to CSV and JSON parsers, used to build synthetic strings.
SPECIAL_CHARS = [*"a ,\"'\\\t\n#\x00\x1a\x85\u2028\ufeff\uffff😀", "\r\n"]


def generate_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(8)
    texts = (
        "".join(rng.choices(SPECIAL_CHARS, k=rng.randint(1, 4))) for _ in range(count)
    )
    return [text for text in texts if text != " "]


def parse_csv_records(text: str) -> list[tuple]:
    """Parse CSV text into records, using Python's csv module as the reference parser."""
    records = []
    for fields in filter(
        None, csv.reader(io.StringIO(text.lstrip("\ufeff"), newline=""))
    ):
        row = dict(
            zip(TITLE_COLUMNS, [field or None for field in fields] + [None] * 12)
        )
        year = row["release_year"] or ""
        is_int32 = re.fullmatch("[+-]?[0-9]+", year) and -(2**31) <= int(year) < 2**31
        records.append(
            tuple((row | {"release_year": int(year) if is_int32 else None}).values())
        )
    return records[1:]


@pytest.fixture(params=["realistic", "awkward"])
def landed(request, folders, tmp_path) -> tuple[Path, list[tuple]]:
    """Write CSV files to disk and return their directory and expected records."""
    texts = pq.read_table(folders[request.param] / "title_files.parquet")[
        "csv_text"
    ].to_pylist()
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    return tmp_path, [record for text in texts for record in parse_csv_records(text)]


def test_reads_csv_files(spark, landed):
    path, records = landed
    assert_same_rows(read_export(spark, path, "csv"), records)


def test_large_csv_reads_quoted_fields_across_block_boundaries(
    spark, landed, configure
):
    path, records = landed
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    assert_same_rows(read_export(spark, path, "large-csv"), records)


def test_record_numbers_match_between_file_and_table_sources(spark, landed, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    file_rows = [
        (0, file.name, file.read_bytes().decode()) for file in landed[0].glob("*.csv")
    ]
    table_records_df = csv_text.split_records(
        make_df(spark, file_rows, TITLE_FILE_SCHEMA)
    )
    columns = "substring_index(file_name, '/', -1)", "record_no", "record"
    actual, expected = (
        collect_sorted(records_df.filter("record_no > 0").selectExpr(*columns))
        for records_df in (read_files(spark, landed[0]), table_records_df)
    )
    assert actual == expected


def test_large_csv_preserves_all_records_with_unescaped_quotes(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    descriptions = ["INCHES", 'Two\n"lines"\n', "Plain"]
    rows = [title(f"s{n}", description=descriptions[n % 3]) for n in range(1000)]
    # Insert the quote after serialization so that it stays unescaped.
    text = to_csv_text(rows).replace("INCHES", 'a 12" single')
    (tmp_path / "export.csv").write_text(text)
    assert_same_rows(read_export(spark, tmp_path, "large-csv"), parse_csv_records(text))


@pytest.mark.parametrize("last", ["s4,Movie", 's4,closed far too late"'])
def test_lines_of_unterminated_or_oversized_field_are_not_merged(spark, tmp_path, last):
    # The second record is deliberately corrupted.
    records = ['s1,"a\nb"', 's2,"never closed', "s3,Movie", last]
    (tmp_path / "export.csv").write_text("\n".join([CSV_HEADER, *records]))
    result_df = large_csv.split_records(spark, tmp_path, max_record_bytes=40).filter(
        "record_no > 0"
    )
    assert collect_sorted(result_df.select("record_no", "record")) == list(
        zip([1, 2, 2, 2], records)
    )


def test_split_records_can_repartition_output(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    text = to_csv_text([title(f"s{n}") for n in range(400)])
    files_df = make_df(spark, [(0, "f", text)], TITLE_FILE_SCHEMA)

    repartitioned_df = csv_text.split_records(files_df, deal_out=True)

    assert collect_sorted(repartitioned_df) == collect_sorted(
        csv_text.split_records(files_df)
    )
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() == 8


def test_read_titles_preserves_special_characters(spark):
    rows = [
        title(text, title=text, description=text)
        for text in generate_edge_case_strings(1_000)
    ]
    texts = [
        to_csv_text(rows, "\r\n", quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    ]
    files_df = make_df(spark, [(1, "f", text) for text in texts], TITLE_FILE_SCHEMA)
    assert_same_rows(
        csv_text.read_titles(files_df), [(1, *row.values()) for row in rows * 2]
    )


def test_malformed_or_oversized_record_does_not_affect_other_files(spark):
    # The first three files are deliberately corrupted.
    bodies = [
        's1,"never closed\ns2,Movie',
        "s3" + "," * 50_000,
        '"' * 100_001,
        "s4,Movie",
    ]
    file_rows = [(n, "f", f"{CSV_HEADER}\n{body}") for n, body in enumerate(bodies)]
    records_df = csv_text.read_titles(
        make_df(spark, file_rows, TITLE_FILE_SCHEMA).coalesce(1)
    )
    parseable_df = records_df.filter("file_id IN (1, 3)").select("show_id", "type")
    assert collect_sorted(parseable_df) == [("s3", None), ("s4", "Movie")]


@pytest.mark.parametrize("write", [write_csv, write_json_lines])
def test_write_read_round_trip_preserves_rows(spark, tmp_path, write):
    rows = [
        (text, n, text)
        for n, text in enumerate([None, "", *generate_edge_case_strings(2_000)])
    ]
    assert_same_rows(
        write(make_df(spark, rows, "a string, n int, b string"), str(tmp_path)), rows
    )


@pytest.mark.parametrize("write", [write_csv, write_json_lines, write_table])
def test_writer_refuses_to_overwrite_its_input(spark, tmp_path, write):
    stored_df = write(spark.range(3), str(tmp_path / "raw data"))
    with pytest.raises(ValueError, match="the input lies there"):
        write(stored_df, str(tmp_path / "raw data"))
    for _ in range(2):
        assert write(stored_df, str(tmp_path / "raw")).count() == 3


def test_csv_output_follows_rfc_4180(spark, tmp_path):
    df = make_df(
        spark, [('say "hi", \\', "\ttwo\nlines", None)], "a string, b string, c int"
    )
    write_csv(df.coalesce(1), str(tmp_path))
    (part_file,) = tmp_path.glob("*.csv")
    assert part_file.read_text() == 'a,b,c\n"say ""hi"", \\","\ttwo\nlines",\n'


def test_external_table_does_not_modify_csv_files(spark, tmp_path):
    text = to_csv_text(
        [title("s1", description='Two\n"lines"'), title("s2", rating="R")]
    )
    (tmp_path / "export.csv").write_text(text)

    for _ in range(2):
        table = register_export_table(spark, tmp_path, "csv", "exposed")
    actual = collect_sorted(spark.sql(f"SELECT rating, description FROM {table}"))
    spark.sql(f"DROP TABLE {table}")

    assert actual == [("PG", 'Two\n"lines"'), ("R", "A tale.")]
    assert [path.read_text() for path in tmp_path.iterdir()] == [text]


def test_register_table_refuses_to_replace_managed_table(spark, tmp_path):
    df = spark.range(3)
    df.write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, "precious", tmp_path, df.schema)
    assert spark.table("precious").count() == 3


def test_write_table_replaces_all_partitions_in_dynamic_overwrite_mode(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for year in (2020, 2021):
        stored_df = write_table(
            make_df(spark, [(year, 1)], "year int, n int"), str(tmp_path), ["year"]
        )
    assert collect_sorted(stored_df) == [(2021, 1)]


def test_failed_publish_leaves_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(2))

    with pytest.raises(PySparkException):
        table.publish(with_failing_rows(spark.range(5)))
    assert collect_sorted(table.read()) == [(0,), (1,)]

    table.publish(table.read().filter("id > 0"))
    assert collect_sorted(table.read()) == [(1,)]


def test_snapshot_table_retains_latest_three_versions(spark, tmp_path):
    versions = [
        SnapshotTable(spark, tmp_path).publish(spark.range(n)) for n in range(1, 6)
    ]
    assert [version.count() for version in versions[2:]] == [3, 4, 5]
    assert SnapshotTable(spark, tmp_path).read().count() == 5
    assert len(list(tmp_path.iterdir())) == 3


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_runs(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "of-another-run").mkdir()
    file, *_ = scratch.checkpoint_to_scratch(spark.range(3)).inputFiles()
    database = scratch.create_scratch_database(spark)
    assert file.startswith(checkpoint_dir.as_uri())

    scratch.cleanup_scratch(spark)

    assert (checkpoint_dir / "of-another-run").exists() and not list(
        checkpoint_dir.glob("showledger-*")
    )
    assert not spark.catalog.databaseExists(database)


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "anything")


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, tmp_path.parent, tmp_path.name)


def test_run_concurrently_raises_failure_after_other_actions_finish(spark):
    row_counts = {}
    dfs = {"bad": with_failing_rows(spark.range(1)), "good": spark.range(4)}
    with pytest.raises(PySparkException):
        run_concurrently(dfs, lambda name, df: row_counts.update({name: df.count()}))
    assert row_counts == {"good": 4}
