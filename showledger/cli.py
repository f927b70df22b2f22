"""CLI with one subcommand per job, plus `query`, `sql` and `expose` for ad hoc analysis."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from showledger.jobs import (
    analysis,
    etl,
    exports,
    incremental,
    intake,
    landing,
    maintenance,
    predictions,
    warehouse,
)
from showledger.operators.cleaning import clean_text
from showledger.plans.sql_reports import register_catalog_views
from showledger.queries.registry import QUERIES
from showledger.schema import RATING_BUCKET_SCHEMA, TITLE_FILE_SCHEMA, UPDATE_SCHEMA
from showledger.session import get_session
from showledger.sources.exports import (
    EXPORT_FORMATS,
    register_export_table,
    read_export,
    read_files,
    list_landed_files,
)
from showledger.sources.folders import join_path
from showledger.sources.reports import ROWS_PER_FILE, show_reports, write_csv
from showledger.sources.scratch import cleanup_scratch
from showledger.sources.tables import read_table, stream_table
from showledger.streaming import catalog, feed, ingest
from showledger.streaming.running import create_small_state_session

JOBS = {
    "statistics": analysis.dataset_statistics,
    "duration-summary": analysis.duration_summary,
    "trends": analysis.genre_duration_trends,
    "countries": analysis.country_contribution,
    "balance": analysis.catalog_balance,
    "etl": etl.run,
    "land": landing.land_files,
    "load-new": incremental.load_new_files,
    "ingest": intake.store_raw,
    "quarantine": intake.quarantine_records,
    "repair": intake.repair_titles,
    "validate": intake.validate_titles,
    "warehouse": warehouse.load,
    "export-csv": exports.curated_csv,
    "export-documents": exports.search_documents,
    "dashboard-totals": exports.dashboard_totals,
    "cast-reach": exports.cast_reach,
    "upsert": maintenance.upsert_catalog,
    "history": maintenance.store_history,
    "sync-index": maintenance.sync_search_index,
    "rebuild-index": maintenance.rebuild_search_index,
    "store-weights": maintenance.store_yearly_weights,
    "refresh-weights": maintenance.refresh_yearly_weights,
    "predict-lengths": predictions.film_lengths,
    "predict-ratings": predictions.ratings,
    "predict-genres": predictions.genres,
}

STREAMS = {
    "stream-ingest": ingest.ingest_files,
    "stream-countries": catalog.country_contribution,
    "stream-top-genres": catalog.yearly_top_genres,
    "stream-durations": catalog.duration_summary,
    "stream-rating-mix": feed.live_rating_mix,
    "stream-feed-quality": feed.daily_quality,
}

# Command options are derived from the job's signature. Maps parameter name to (flag, help text).
_OPTIONS = {
    "records": ("--input", "the catalog export"),
    "files": ("--input", "the CSV files of the catalog export"),
    "landing": ("--input", "the folder in which CSV files land"),
    "deliveries": (
        "--deliveries",
        "the Parquet table that holds one whole CSV file per row",
    ),
    "updates": ("--updates", "the Parquet table of changes"),
    "buckets": ("--buckets", "the Parquet table that maps ratings to audiences"),
    "output": ("--output", "the folder under which the job keeps what it writes"),
    "database": (
        "--database",
        "the database for the SQL tables (default: the current one)",
    ),
    "run_id": ("--run-id", "repeat the id of a stopped run to skip its finished steps"),
    "every": (
        "--every",
        "keep running at this interval, e.g. '1 minute' (default: catch up once)",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("showledger").setLevel(logging.INFO)
    spark = get_session(f"showledger {arguments.command}", dict(arguments.conf))
    try:
        arguments.handler(spark, arguments)
    finally:
        cleanup_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="showledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, function: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(handler=handler, job=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in _OPTIONS:
                _add_option(
                    command, parameter.name, parameter.default is parameter.empty
                )
        command.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        if handler is not _run_stream:
            command.add_argument(
                "--show", type=int, default=10, help="rows to print (default: 10)"
            )
        return command

    for name, job in JOBS.items():
        add_command(name, job, _run_job)
    for name, job in STREAMS.items():
        add_command(name, job, _run_stream)

    expose = add_command(
        "expose", _run_create_external_table, _run_create_external_table
    )
    _add_option(expose, "records", required=True)
    _add_option(expose, "database", required=False)
    query = add_command("query", _run_query, _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(fn)}" for name, fn in QUERIES.items()
    )
    query.add_argument("--data", required=True, help="the folder of Parquet tables")
    sql = add_command("sql", _run_sql, _run_sql)
    sql.add_argument("statement")
    _add_option(sql, "records", required=True)
    for command in (query, sql):
        command.add_argument(
            "--output", help="also write the result as CSV under this folder"
        )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _add_option(
    command: argparse.ArgumentParser, parameter: str, required: bool
) -> None:
    flag, help_text = _OPTIONS[parameter]
    command.add_argument(flag, dest=parameter, required=required, help=help_text)
    if flag == "--input":
        command.add_argument(
            "--form",
            choices=EXPORT_FORMATS,
            default="csv",
            help="how the input is stored",
        )


def _build_job_kwargs(
    spark: SparkSession, arguments: argparse.Namespace, streaming: bool
) -> dict:
    """Build the job's keyword arguments from CLI options, loading input paths as DataFrames."""
    read_feed = stream_table if streaming else read_table
    readers = {
        "records": lambda path: read_export(spark, path, arguments.form, streaming),
        "files": lambda path: read_files(spark, path, arguments.form, streaming),
        "landing": lambda path: list_landed_files(spark, path, arguments.form),
        "deliveries": lambda path: read_table(spark, path, TITLE_FILE_SCHEMA),
        "updates": lambda path: read_feed(spark, path, UPDATE_SCHEMA),
        "buckets": lambda path: read_table(spark, path, RATING_BUCKET_SCHEMA),
    }
    options = vars(arguments) | {"source": getattr(arguments, "records", None)}
    kwargs = {
        name: options[name] for name in inspect.signature(arguments.job).parameters
    }
    return {
        name: readers[name](arg) if name in readers else arg
        for name, arg in kwargs.items()
    }


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    kwargs = _build_job_kwargs(spark, arguments, streaming=False)
    result = arguments.job(**kwargs)
    # Jobs that accept `show` have already printed their reports in a job-specific order.
    if "show" not in kwargs:
        reports = result if isinstance(result, dict) else {arguments.command: result}
        show_reports(reports, arguments.show)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if inspect.getmodule(arguments.job) is catalog:
        spark = create_small_state_session(spark)
    arguments.job(
        **_build_job_kwargs(spark, arguments, streaming=True)
    ).awaitTermination()


def _run_create_external_table(
    spark: SparkSession, arguments: argparse.Namespace
) -> None:
    """Register the raw files as the external table exported_titles without modifying them."""
    table = register_export_table(
        spark, arguments.records, arguments.form, arguments.database
    )
    show_reports({table: spark.table(table)}, arguments.show)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named query against a directory of tables."""
    _output_result(
        QUERIES[arguments.name](spark, arguments.data), arguments.name, arguments
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run SQL against the catalog_titles, catalog_genres and catalog_countries views."""
    register_catalog_views(
        clean_text(read_export(spark, arguments.records, arguments.form))
    )
    _output_result(spark.sql(arguments.statement), "result", arguments)


def _output_result(result: DataFrame, name: str, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result = write_csv(result, join_path(arguments.output, name), ROWS_PER_FILE)
    show_reports({name: result}, arguments.show)
