"""Jobs that ingest, repair and validate records, and quarantine invalid ones."""

from pyspark.sql import DataFrame

from showledger.concurrency import run_concurrently
from showledger.operators.cleaning import clean_text
from showledger.plans import audits, repairs
from showledger.sources.folders import join_path
from showledger.sources.tables import write_table


def store_raw(records: DataFrame, output: str) -> DataFrame:
    """Write the records unchanged to the `raw` table so the CSV is parsed only once."""
    return write_table(records, join_path(output, "raw"))


def quarantine_records(files: DataFrame, output: str) -> DataFrame:
    """Write malformed CSV records, with their raw text and error reason, to `malformed_records`."""
    return write_table(
        audits.find_malformed_records(files), join_path(output, "malformed_records")
    )


def repair_titles(records: DataFrame, output: str) -> DataFrame:
    """Clean the records, fix misspelled and misplaced values, and write them to `repaired`."""
    return write_table(
        repairs.repair(clean_text(records)), join_path(output, "repaired")
    )


def validate_titles(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write valid cleaned rows to `accepted` and invalid ones, with reasons, to `quarantine`."""
    validated_df = audits.with_validation_errors(clean_text(records))
    tables = {
        "accepted": validated_df.filter("reasons = ''").drop("reasons"),
        "quarantine": validated_df.filter("reasons != ''"),
    }
    return run_concurrently(
        tables, lambda name, df: write_table(df, join_path(output, name))
    )
