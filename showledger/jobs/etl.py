"""End-to-end ETL pipeline from a raw export to SQL tables, CSV files and search documents."""

import logging
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from showledger.concurrency import run_concurrently
from showledger.jobs.warehouse import YEAR_PARTITION_COLUMNS
from showledger.operators.cleaning import clean_text
from showledger.plans import catalog, warehouse
from showledger.sources.documents import to_documents, read_json_lines, write_json_lines
from showledger.sources.folders import join_path, exists, touch
from showledger.sources.reports import to_single_partition, write_csv
from showledger.sources.sql_tables import register_table
from showledger.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

_PARTITIONED_TABLES = ("curated", "title_genres", "title_countries")
_CSV_EXPORT_TABLES = ("yearly_genres", "yearly_countries", "yearly_durations")
_TABLE_NAMES = {"raw": "raw_titles", "curated": "curated_titles"}


def run(
    records: DataFrame,
    output: str,
    database: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract, transform and load an export; return each written `dataset` with its `row_count`.

    Each step reads the stored output of earlier steps and overwrites its own directory, so an
    interrupted run is safe to retry. Reuse the same `run_id` to skip completed steps.
    New input requires a new id, which is generated by default.
    """
    writer = _CheckpointedWriter(output, database, run_id or uuid.uuid4().hex)
    datasets = writer.store(raw=records)
    titles = clean_text(datasets["raw"])
    datasets |= writer.store(
        curated=warehouse.curated_titles(titles),
        documents=to_documents(catalog.get_searchable_shows(titles), "show_id"),
    )
    datasets |= writer.store(
        title_genres=warehouse.title_genres(datasets["curated"]),
        title_countries=warehouse.title_countries(datasets["curated"]),
        yearly_durations=warehouse.yearly_durations(datasets["curated"]),
    )
    datasets |= writer.store(
        yearly_genres=warehouse.yearly_genres(datasets["title_genres"]),
        yearly_countries=warehouse.yearly_countries(datasets["title_countries"]),
    )
    counts = [
        df.select(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, df in datasets.items()
    ]
    return reduce(DataFrame.union, counts)


class _CheckpointedWriter:
    """Writes a run's datasets, each with a completion marker that the next overwrite removes."""

    def __init__(self, output: str, database: str | None, run_id: str):
        if not re.fullmatch(r"[A-Za-z0-9._-]+", run_id):
            raise ValueError(
                "A run id consists of letters, digits, dots, dashes and underscores."
            )
        self._output = output
        self._database = database
        self._marker = f"_RUN_{run_id}"

    def store(self, **datasets: DataFrame) -> dict[str, DataFrame]:
        """Write independent datasets concurrently and read them back from storage."""
        return run_concurrently(datasets, self._store)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        if name == "documents":
            path = self._once(name, df, write_json_lines)
            return read_json_lines(df.sparkSession, path, df.schema)
        table = self._table(name, df)
        if name in _CSV_EXPORT_TABLES:
            self._once(
                f"{name}_csv", to_single_partition(table, *table.columns), write_csv
            )
        return table

    def _table(self, name: str, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        partition_cols = YEAR_PARTITION_COLUMNS if name in _PARTITIONED_TABLES else ()
        path = self._once(
            name, dataset, lambda df, path: write_table(df, path, partition_cols)
        )
        table = _TABLE_NAMES.get(name, name)
        register_table(
            spark,
            table,
            path,
            dataset.schema,
            database=self._database,
            partition_by=partition_cols,
        )
        return read_table(spark, path, dataset.schema)

    def _once(
        self, name: str, df: DataFrame, write: Callable[[DataFrame, str], object]
    ) -> str:
        spark = df.sparkSession
        path = join_path(self._output, name)
        if exists(spark, join_path(path, self._marker)):
            log.info("%s was finished before the restart", name)
        else:
            write(df, path)
            touch(spark, join_path(path, self._marker))
            log.info("%s is written to %s", name, path)
        return path
