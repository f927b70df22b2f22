"""Helpers for building small test datasets and comparing results."""

import math
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showledger.queries.folder import SCHEMAS
from showledger.queries.profiling import LINE_ITEM_MEASURES
from showledger.schema import EXPORT_HEADER, TITLE_SCHEMA, UPDATE_SCHEMA

CSV_HEADER = ",".join(EXPORT_HEADER)
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)

ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    "lineitem": pa.schema([(name, pa.float64()) for name in LINE_ITEM_MEASURES])
}


def title(show_id="s1", **overrides) -> dict:
    """Build a movie record from valid defaults and the given field overrides."""
    return {
        "show_id": show_id,
        "type": "Movie",
        "title": f"Work {show_id}",
        "director": "Ann",
        "cast_members": "Bo, Cy",
        "country": "Aland",
        "date_added": "March 5, 2021",
        "release_year": 2020,
        "rating": "PG",
        "duration": "90 min",
        "listed_in": "Drama",
        "description": "A tale.",
    } | overrides


def update(update_id, show_id, hour=0, delay=0, withdrawn=False, **overrides) -> dict:
    """Build a change event at `hour` hours into 2025, received `delay` hours later.

    If `hour` is None, the event time is null.
    """
    return title(show_id, **overrides) | {
        "update_id": update_id,
        "changed_at": None if hour is None else BASE_TIMESTAMP + timedelta(hours=hour),
        "received_at": BASE_TIMESTAMP + timedelta(hours=(hour or 0) + delay),
        "withdrawn": withdrawn,
    }


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_titles_df(spark, rows):
    return make_df(spark, rows, TITLE_SCHEMA)


def make_updates_df(spark, rows):
    return make_df(spark, rows, UPDATE_SCHEMA)


def append_parquet_file(folder: Path, table: str, rows) -> None:
    """Append dict rows to a table in the data folder as a single Parquet file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(
        pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table]), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(part_file)


def write_data_folder(folder: Path, **tables) -> Path:
    """Write a data folder with the given rows, leaving unspecified tables empty."""
    for name in ARROW_SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return folder


def read_cleaned_rows(folder: Path, table: str) -> list[dict]:
    """Read a table without Spark, trimming spaces and converting empty strings to None."""
    return [
        {k: (v.strip(" ") or None) if isinstance(v, str) else v for k, v in row.items()}
        for row in pq.read_table(folder / f"{table}.parquet").to_pylist()
    ]


def read_cleaned_shows(folder: Path) -> list[dict]:
    return [
        row
        for row in read_cleaned_rows(folder, "titles")
        if row["type"] in ("Movie", "TV Show")
    ]


def parse_list_cell(cell: str | None) -> list[str]:
    """Return the sorted, distinct, non-empty values of a comma-separated string."""
    return sorted({item.strip(" ") for item in (cell or "").split(",")} - {""})


def parse_first_int(text: str | None) -> int | None:
    """Parse the first digit sequence, returning None if it is missing or overflows int32."""
    digits = re.search("[0-9]+", text or "")
    return int(digits[0]) if digits and int(digits[0]) < 2**31 else None


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for name in ARROW_SCHEMAS:
        path = folder / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return _sorted(tuple(row) for row in df.collect())


def assert_same_rows(df, expected) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for doubles."""
    actual = collect_sorted(df)
    expected = _sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def read_report_lines(folder: Path) -> list[str]:
    """Return one header followed by the data lines of each CSV file, in filename order."""
    lines_per_file = [
        part_file.read_text().splitlines() for part_file in sorted(folder.glob("*.csv"))
    ]
    return lines_per_file[0][:1] + [
        line for lines in lines_per_file for line in lines[1:]
    ]


def with_failing_rows(df):
    """Add a filter that raises an error when any row is evaluated."""
    return df.where(
        "isnull(assert_true(spark_partition_id() < 0, 'stopped by the test'))"
    )


@contextmanager
def shuffled(spark):
    """Yield a Counter, populated on exit with the block's shuffle write `rows` and `bytes`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
    assert metrics["rows"] > 0


def _sorted(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
