"""Incrementally load newly landed files, overwriting only the affected year partitions.

A *load* processes all files missing from the `loaded_files` ledger. It writes their records under
its load id, rebuilds stale year partitions from the stored records, and updates the ledger last.
An interrupted load is therefore retried on the next run, along with any files landed since.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, trim, when
from pyspark.sql.types import StructType

from showledger.concurrency import run_concurrently
from showledger.functions.dates import parse_date
from showledger.jobs.warehouse import YEAR_PARTITION_COLUMNS, CONTROL_TOTALS_SQL
from showledger.operators.cleaning import clean_text
from showledger.operators.impute import mode_from_counts
from showledger.operators.joins import flag_matching_keys
from showledger.operators.ranking import count_by
from showledger.plans import warehouse
from showledger.plans.catalog import filter_shows
from showledger.schema import TITLE_COLUMNS, TITLE_FILE_SCHEMA, TITLE_SCHEMA
from showledger.sources.exports import LandedFiles
from showledger.sources.folders import (
    join_path,
    make_folder,
    list_matching_names,
    touch,
)
from showledger.sources.scratch import staged
from showledger.sources.snapshots import SnapshotTable
from showledger.sources.sql_tables import register_table
from showledger.sources.tables import overwrite_partitions, read_table, write_table

_RAW_SCHEMA = StructType([TITLE_FILE_SCHEMA["file_id"], *TITLE_SCHEMA])
_RAW_SCHEMA.add("load", "integer").add("year_added", "integer")
_COUNT_SCHEMA = "type string, year_added int, duration string, n long, load int"

_STALE_MARKER = "_STALE_"
# Sentinel for a null year in lists of years. No parsed date has year 0.
_UNKNOWN_YEAR = 0


def load_new_files(
    landing: LandedFiles, output: str, database: str | None = None
) -> DataFrame:
    """Load unprocessed files into the raw, curated, genre, country and yearly tables.

    Returns control totals per type and year from those tables, including this run's `new_rows`.
    """
    spark = landing.files.sparkSession
    ledger = SnapshotTable(spark, join_path(output, "loaded_files"))
    load_id = ledger.version() + 1
    file_ids = landing.files.select("file_id")
    loaded_ids = ledger.read() if load_id > 1 else file_ids.limit(0)
    tables = _IncrementalTables(spark, output, database)
    with staged(file_ids.subtract(loaded_ids)) as new_ids:
        min_id, max_id = new_ids.agg(F.min("file_id"), F.max("file_id")).first()
        if has_new_files := min_id is not None:
            # The range filter lets Parquet skip the contents of most previously loaded files.
            candidate_files = landing.files.filter(
                col("file_id").between(min_id, max_id)
            )
            new_files = flag_matching_keys(
                candidate_files, new_ids, "file_id", "new"
            ).filter("new")
            tables.store_raw(landing.read(new_files), load_id)
        table_names = tables.rebuild(load_id)
        if has_new_files:
            ledger.publish(loaded_ids.union(new_ids))

    counts = tables.duration_counts().filter(col("load") == load_id)
    new_counts = counts.groupBy(struct("type", "year_added").alias("key")).agg(
        F.sum("n").alias("n")
    )
    totals = spark.sql(CONTROL_TOTALS_SQL, table_names).withColumn(
        "key", struct("type", "year_added")
    )
    return totals.join(new_counts, "key", "left").selectExpr(
        "key.*",
        "title_rows",
        "nvl(n, 0) AS new_rows",
        "duration_sum",
        "genre_rows",
        "country_rows",
    )


class _IncrementalTables:
    def __init__(self, spark: SparkSession, output: str, database: str | None):
        self._spark = spark
        self._output = output
        self._database = database

    def store_raw(self, records: DataFrame, load_id: int) -> None:
        """Write a load's records partitioned by year, plus the counts used for mode imputation."""
        trimmed_df = records.withColumn("day", trim("date_added"))
        dated_df = trimmed_df.withColumn("year_added", F.year(parse_date("day"))).drop(
            "day"
        )
        dated_df = dated_df.hint("rebalance", "year_added")
        raw_df = write_table(
            dated_df,
            join_path(self._output, "raw", f"load={load_id}"),
            YEAR_PARTITION_COLUMNS,
        )
        counts = count_by(
            filter_shows(clean_text(raw_df)), ["type", "year_added", "duration"], "n"
        )
        write_table(
            counts, join_path(self._output, "duration_counts", f"load={load_id}")
        )

    def duration_counts(self) -> DataFrame:
        """Return show counts (`n`) by type, year, duration and load."""
        return self._read("duration_counts", _COUNT_SCHEMA)

    def rebuild(self, load_id: int) -> dict[str, str]:
        """Overwrite the year partitions invalidated by a load and return all table names."""
        modes = self._modes(load_id)
        previous_modes = self._modes(load_id - 1)
        stale_years = self._stale_years(
            load_id, [key for key in modes if modes[key] != previous_modes.get(key)]
        )
        is_stale = _partition_year().isin(stale_years)
        table_names = {
            "raw": self._register(
                "raw", "raw_titles", _RAW_SCHEMA, ("load", *YEAR_PARTITION_COLUMNS)
            )
        }

        def overwrite_stale_partitions(name: str, df: DataFrame) -> DataFrame:
            if stale_years:
                overwrite_partitions(df, join_path(self._output, name), "year_added")
            table_names[name] = self._register(
                name, name, df.schema, YEAR_PARTITION_COLUMNS
            )
            return self._read(name, df.schema).filter(is_stale)

        titles = overwrite_stale_partitions(
            "curated_titles", self._curated(is_stale, modes)
        )
        detail_tables = {
            "title_genres": warehouse.title_genres(titles),
            "title_countries": warehouse.title_countries(titles),
        }
        written_tables = run_concurrently(detail_tables, overwrite_stale_partitions)
        yearly_tables = {
            "yearly_genres": warehouse.yearly_genres(written_tables["title_genres"]),
            "yearly_countries": warehouse.yearly_countries(
                written_tables["title_countries"]
            ),
            "yearly_durations": warehouse.yearly_durations(titles),
        }
        run_concurrently(yearly_tables, overwrite_stale_partitions)
        return table_names

    def _curated(self, is_stale: Column, modes: dict[str, str]) -> DataFrame:
        """Curate titles for stale years, imputing durations with per-type modes over all years."""
        records = clean_text(
            self._read("raw", _RAW_SCHEMA).filter(is_stale).select(*TITLE_COLUMNS)
        )
        fill_exprs = [
            when(col("type") == title_type, mode) for title_type, mode in modes.items()
        ]
        imputed_df = records.withColumn("duration", coalesce("duration", *fill_exprs))
        titles = warehouse.curated_titles(imputed_df)
        # Offset surrogate keys past the stored maximum to avoid collisions with other years.
        max_key = (
            self._read("curated_titles", titles.schema)
            .agg(F.max("title_key"))
            .first()[0]
            or 0
        )
        return titles.withColumn("title_key", col("title_key") + max_key + 1)

    def _modes(self, max_load_id: int) -> dict[str, str]:
        counts = self.duration_counts().filter(
            f"load <= {max_load_id:d} AND duration IS NOT NULL"
        )
        totals = counts.groupBy("type", "duration").agg(F.sum("n").alias("n"))
        return dict(totals.groupBy("type").agg(mode_from_counts("duration")).collect())

    def _stale_years(self, load_id: int, changed_mode_types: list[str]) -> list[int]:
        """Mark and return years with new rows, changed imputed values or an interrupted rebuild."""
        needs_reimputation = isnull("duration") & col("type").isin(changed_mode_types)
        changed_df = self.duration_counts().filter(
            (col("load") == load_id) | needs_reimputation
        )
        marker_dir = join_path(self._output, "attempts", str(load_id))
        # Safe to collect: four-digit years bound the size of the result.
        for (year,) in changed_df.select(_partition_year()).distinct().collect():
            touch(self._spark, join_path(marker_dir, f"{_STALE_MARKER}{year}"))
        markers = list_matching_names(self._spark, marker_dir, f"{_STALE_MARKER}*")
        return [int(name.removeprefix(_STALE_MARKER)) for name in markers]

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return read_table(self._spark, self._folder(name), schema)

    def _register(
        self, name: str, table: str, schema: StructType, partition_cols: tuple[str, ...]
    ) -> str:
        options = {"database": self._database, "partition_by": partition_cols}
        return register_table(self._spark, table, self._folder(name), schema, **options)

    def _folder(self, name: str) -> str:
        return make_folder(self._spark, join_path(self._output, name))


def _partition_year() -> Column:
    return coalesce("year_added", lit(_UNKNOWN_YEAR))
