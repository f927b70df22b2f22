"""Write reports as CSV with a header that round-trips losslessly, or print them to the console."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from showledger.concurrency import run_concurrently
from showledger.sources.folders import join_path, check_not_overwriting_input

# RFC 4180 quoting: quotes are escaped by doubling, and there is no other escape character.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Limit file size, because a multiline CSV file is read by a single task.
ROWS_PER_FILE = 500_000


def to_single_partition(report_df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Repartition an aggregated report into one sorted partition so it is written as one file.

    Unlike `coalesce(1)`, this preserves the parallelism of the upstream stage.
    """
    return report_df.repartition(1).sortWithinPartitions(*sort_columns)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Overwrite the folder with `df` as CSV with a header and read the result back."""
    check_not_overwriting_input(df, path)
    df.write.options(**CSV_QUOTE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path,
        mode="overwrite",
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv`: an empty field is null, and `""` is an empty string."""
    # The reader also treats `nullValue` as null. Cleaned text is never a single space.
    reader = spark.read.schema(schema).options(**CSV_QUOTE_OPTIONS)
    return reader.csv(path, header=True, multiLine=True, lineSep="\n", nullValue=" ")


def write_reports(
    reports: Mapping[str, DataFrame], output_path: str
) -> dict[str, DataFrame]:
    """Write the reports concurrently, each to a subfolder of `output_path` named after it."""
    return run_concurrently(
        reports, lambda name, df: write_csv(df, join_path(output_path, name))
    )


def show_reports(reports: Mapping[str, DataFrame], num_rows: int) -> None:
    """Print each report's name and first `num_rows` rows. Print nothing if `num_rows` is 0."""
    if not num_rows:
        return
    for name, report_df in reports.items():
        print(name)
        report_df.show(num_rows, truncate=False)
