"""Standard analysis jobs for a catalog export. Each writes CSV reports with headers.

Each job parses the export once, stages only the data it needs, and writes its reports concurrently.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from showledger.operators.cleaning import clean_text
from showledger.operators.quality import build_quality_report
from showledger.operators.ranking import ranking_order
from showledger.plans import (
    audiences,
    audits,
    catalog,
    countries,
    durations,
    genres,
    sql_reports,
    statistics,
)
from showledger.schema import MOVIE, TV_SHOW, TITLE_COLUMNS
from showledger.sources.reports import to_single_partition, show_reports, write_reports
from showledger.sources.scratch import staged


def dataset_statistics(
    records: DataFrame, output: str, source: str = "titles"
) -> dict[str, DataFrame]:
    """Profile an export: overview, columns, three numeric summaries, medians and top labels."""
    with (
        staged(statistics.count_column_values(clean_text(records))) as counts,
        staged(statistics.summarise_feature_counts(counts)) as stats,
    ):
        reports = {
            "overview": statistics.build_overview_from_counts(counts, source),
            "column_summary": _sort_by_column_position(
                statistics.summarise_columns_from_counts(counts)
            ),
            "medians": to_single_partition(statistics.format_medians(stats), "feature"),
            "top_ratings": _sort_by_count(statistics.top_ratings(counts), "rating"),
            "top_genres": _sort_by_count(statistics.top_genres(counts), "genre"),
        }
        for feature in statistics.FEATURE_DISPLAY_NAMES:
            reports[f"numeric_{feature}"] = stats.filter(
                col("feature") == feature
            ).coalesce(1)
        return write_reports(reports, output)


def duration_summary(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write duration statistics by type and an audit of duplicates and imputed values."""
    with staged(audits.count_durations_and_duplicates(clean_text(records))) as counts:
        reports = {
            "imputation_audit": audits.imputation_audit(counts),
            "duration_summary": to_single_partition(
                durations.typical_lengths(counts), "type"
            ),
        }
        return write_reports(reports, output)


def genre_duration_trends(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write reports on data quality, yearly top ten genres, and film and series duration trends."""
    sort_cols = ["year_added", *ranking_order("titles", "genre")]
    with staged(catalog.get_fingerprinted_shows(clean_text(records))) as shows:
        dated_shows = shows.filter("year_added IS NOT NULL")
        reports = {
            "data_quality": _sort_by_column_position(
                build_quality_report(shows, "show_id")
            ),
            "yearly_top_genres": to_single_partition(
                genres.get_top_genres_by_year(dated_shows), "year_added", "rank"
            ),
            "film_trends": to_single_partition(
                durations.compute_genre_trend(dated_shows, MOVIE), *sort_cols
            ),
            "series_trends": to_single_partition(
                durations.compute_genre_trend(dated_shows, TV_SHOW), *sort_cols
            ),
        }
        return write_reports(reports, output)


def country_contribution(
    records: DataFrame, output: str, show: int = 10
) -> dict[str, DataFrame]:
    """Write title counts per country, overall and by type; print the top `show` rows of each."""
    with staged(countries.count_by_country_and_type(clean_text(records))) as by_type:
        overall = countries.contribution(by_type).select("country", "total_titles")
        reports = {"countries": overall, "countries_by_type": by_type}
        written_reports = write_reports(_sort_by_total_titles(reports), output)
    show_reports(_sort_by_total_titles(written_reports), show)
    return written_reports


def catalog_balance(
    records: DataFrame, buckets: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write the distribution of titles by type, season count, maturity rating and audience."""
    with staged(clean_text(records.select("type", "rating", "duration"))) as titles:
        titles.createOrReplaceTempView("rated_titles")
        ratings = sql_reports.maturity_ratings(records.sparkSession, "rated_titles")
        reports = {
            "type_balance": sql_reports.type_balance(titles),
            "seasons": to_single_partition(
                durations.season_distribution(titles), "seasons"
            ),
            "maturity_ratings": to_single_partition(ratings, "rank"),
            "audiences": to_single_partition(
                audiences.compute_audience_shares(titles, buckets), "bucket"
            ),
        }
        return write_reports(reports, output)


def _sort_by_total_titles(reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        name: report.orderBy(desc("total_titles"), *report.columns[:-1])
        for name, report in reports.items()
    }


def _sort_by_count(report: DataFrame, label_col: str) -> DataFrame:
    return to_single_partition(report, *ranking_order("count", label_col))


def _sort_by_column_position(report: DataFrame) -> DataFrame:
    position = array_position(lit(list(TITLE_COLUMNS)), col("column_name"))
    return to_single_partition(report, position == 0, position, desc("column_name"))
