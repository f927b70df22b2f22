"""Data quality audits for missing, duplicate and malformed catalog data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from showledger.functions.dates import parse_date
from showledger.functions.durations import MINUTES_MARKER, SEASONS_MARKER, first_number
from showledger.functions.lists import has_items
from showledger.functions.numbers import parse_strict_int
from showledger.functions.text import literal, concat_matching_names
from showledger.operators.cleaning import with_computed_once
from showledger.operators.dedup import compare_by_key
from showledger.operators.impute import mode_from_counts, missing_count
from showledger.operators.quality import fingerprint_rows, repeats
from showledger.plans.catalog import is_show
from showledger.schema import MOVIE, TV_SHOW, TITLE_COLUMNS


def count_durations_and_duplicates(titles: DataFrame) -> DataFrame:
    """Count rows (`n`) and exact `duplicates` per type and duration string, for all types."""
    return (
        fingerprint_rows(titles, keep=["type", "duration"])
        .groupBy("type", "duration")
        .agg(expr("count(*) AS n"), repeats("digest").alias("duplicates"))
    )


def imputation_audit(counts: DataFrame) -> DataFrame:
    """Report total and duplicate row counts, and the effect of imputing missing show durations.

    Expects the output of `count_durations_and_duplicates`.
    """
    type_stats = counts.groupBy("type").agg(
        expr("sum(n) AS n"),
        expr("sum(duplicates) AS duplicates"),
        mode_from_counts("duration").alias("mode"),
        when(is_show(), missing_count("duration")).alias("missing"),
    )
    audit = type_stats.selectExpr(
        "sum(n) AS total_rows",
        "sum(duplicates) AS duplicate_rows",
        f"max(mode) FILTER (WHERE type = {literal(MOVIE)}) AS movie_mode",
        f"max(mode) FILTER (WHERE type = {literal(TV_SHOW)}) AS tv_mode",
        "sum(missing) AS missing_before",
        "sum(missing) FILTER (WHERE mode IS NULL) AS missing_after",
        "sum(missing) FILTER (WHERE mode IS NOT NULL) AS filled",
    )
    return audit.fillna(0)


def with_validation_errors(titles: DataFrame) -> DataFrame:
    """Add `reasons`: all errors that would make reports drop or misread the row, or '' if none."""
    show_type = col("type")
    duration = col("duration")
    expected_unit = when(show_type == MOVIE, MINUTES_MARKER).when(
        show_type == TV_SHOW, SEASONS_MARKER
    )
    is_invalid_duration = first_number(duration).isNull() | ~duration.contains(
        expected_unit
    )
    error_conditions = {
        "missing_id": isnull("show_id"),
        "bad_type": show_type.isNull() | ~is_show(),
        "bad_date": parse_date("date_added").isNull(),
        "bad_duration": duration.isNotNull() & is_invalid_duration,
        "no_genre": ~has_items("listed_in"),
    }
    return with_computed_once(
        titles, "reasons", concat_matching_names(error_conditions)
    )


def find_malformed_records(raw_records: DataFrame) -> DataFrame:
    """Return `read_files` records that permissive parsing would pad, truncate or null, and why."""
    records = raw_records.filter("record_no > 0")
    field_count = col("field_count")
    year = col("release_year")
    reason = (
        when(field_count < len(TITLE_COLUMNS), "too_few_fields")
        .when(field_count > len(TITLE_COLUMNS), "too_many_fields")
        .when(year.isNotNull() & parse_strict_int(year).isNull(), "bad_year")
    )
    malformed = records.withColumn("reason", reason).filter("reason IS NOT NULL")
    return malformed.select(
        "file_id",
        "file_name",
        "record_no",
        "field_count",
        "reason",
        "show_id",
        "record",
    )


def reconcile_export(titles: DataFrame, export: DataFrame) -> DataFrame:
    """Classify each id as missing, added, unchanged or changed in a new export."""
    status = (
        when(col("right_rows") == 0, "only_catalog")
        .when(col("left_rows") == 0, "only_export")
        .when(col("same"), "same")
        .otherwise("changed")
    )
    return compare_by_key(titles, export, "show_id").select(
        "show_id",
        status.alias("status"),
        col("left_rows").alias("catalog_rows"),
        col("right_rows").alias("export_rows"),
    )
