"""Data quality audits for missing, duplicate and malformed data."""

from pyspark.sql import DataFrame, SparkSession

from showledger.jobs import intake
from showledger.operators.cleaning import clean_text
from showledger.operators.dedup import find_key_conflicts
from showledger.operators.profile import profile_list_columns
from showledger.operators.quality import count_null_patterns, build_quality_report
from showledger.plans import audits, catalog, labels, relistings
from showledger.queries.folder import (
    read_cleaned_titles,
    read_export_files,
    read_export_records,
    create_output_path,
    table,
)
from showledger.schema import LIST_COLUMNS


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shows' nulls per column, total count, exact duplicates and duplicate ids."""
    return build_quality_report(
        catalog.get_fingerprinted_shows(read_cleaned_titles(spark, data_dir)), "show_id"
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, duration modes, and missing values before and after imputation."""
    return audits.imputation_audit(
        audits.count_durations_and_duplicates(read_cleaned_titles(spark, data_dir))
    )


def duplicate_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and the columns in which their rows conflict."""
    return find_key_conflicts(read_cleaned_titles(spark, data_dir), "show_id")


def relisted_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that list the same work, following relistings and renames transitively."""
    return relistings.find_relisted_groups(read_cleaned_titles(spark, data_dir))


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combinations of columns that are null together, for movies and for TV shows."""
    return count_null_patterns(
        catalog.filter_shows(read_cleaned_titles(spark, data_dir)), "type"
    )


def list_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stray commas and duplicate values in each list column."""
    return profile_list_columns(read_cleaned_titles(spark, data_dir), LIST_COLUMNS)


def export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV export against the loaded catalog by id."""
    export = clean_text(read_export_records(spark, data_dir))
    return audits.reconcile_export(read_cleaned_titles(spark, data_dir), export)


def export_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure type, rating, country and genre drift between the catalog and the CSV export."""
    export = clean_text(read_export_records(spark, data_dir))
    return labels.compute_label_drift(read_cleaned_titles(spark, data_dir), export)


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the less frequent spelling variants of types, ratings, countries and genres."""
    return labels.find_spelling_variants(read_cleaned_titles(spark, data_dir))


def malformed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed CSV records; return their locations and errors."""
    records = read_export_files(spark, data_dir)
    return intake.quarantine_records(records, create_output_path(spark)).drop(
        "file_name", "record"
    )


def title_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split titles into accepted and quarantined; return the quarantined rows with reasons."""
    tables = intake.validate_titles(
        table(spark, data_dir, "titles"), create_output_path(spark)
    )
    return tables["quarantine"].select("show_id", "title", "reasons")
