"""Jobs that export the cleaned catalog for spreadsheets, the search index and dashboards."""

from pyspark.sql import DataFrame

from showledger.operators.cleaning import clean_text
from showledger.plans import catalog, growth, people
from showledger.sources.documents import to_documents, write_json_lines
from showledger.sources.folders import join_path
from showledger.sources.reports import ROWS_PER_FILE, write_csv
from showledger.sources.tables import write_table


def curated_csv(records: DataFrame, output: str) -> DataFrame:
    """Export the curated shows to `curated_csv`, using the same quoting as the raw export."""
    curated = catalog.curate_shows(clean_text(records))
    return write_csv(curated, join_path(output, "curated_csv"), ROWS_PER_FILE)


def search_documents(records: DataFrame, output: str) -> DataFrame:
    """Export one JSON document per show id to `documents`, ready for bulk loading."""
    documents = to_documents(
        catalog.get_searchable_shows(clean_text(records)), "show_id"
    )
    return write_json_lines(documents, join_path(output, "documents"))


def dashboard_totals(records: DataFrame, output: str) -> DataFrame:
    """Write distinct title counts for every combination of dashboard filters."""
    totals = growth.build_dashboard_cube(catalog.get_dated_shows(clean_text(records)))
    return write_table(totals, join_path(output, "dashboard_totals"))


def cast_reach(records: DataFrame, output: str) -> DataFrame:
    """Write `cast_sketches` by country and type, and roll them up into distinct cast estimates."""
    sketches = people.build_cast_sketches(clean_text(records))
    return people.estimate_distinct_cast(
        write_table(sketches, join_path(output, "cast_sketches"))
    )
