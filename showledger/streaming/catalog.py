"""Streaming reports over catalog rows.

These share their logic with the batch reports. The state holds only counts per label, never rows,
so read the input with a session from `running.create_small_state_session`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showledger.operators.cleaning import clean_text
from showledger.plans import countries, durations, genres
from showledger.plans.catalog import get_dated_shows
from showledger.streaming.running import start_report_stream


def country_contribution(
    records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain movie and TV show counts per country."""
    counts_df = countries.count_by_country_and_type(clean_text(records))
    return start_report_stream(counts_df, countries.contribution, output, every)


def yearly_top_genres(
    records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ten genres per year."""
    counts_df = genres.count_genres_by_year(get_dated_shows(clean_text(records)))
    return start_report_stream(
        counts_df,
        lambda df: genres.rank_top_genres(genres.compute_prevalence(df)),
        output,
        every,
    )


def duration_summary(
    records: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each type's duration mode and imputed mean; a new mode revises past imputations."""
    counts_df = durations.duration_counts(clean_text(records))
    return start_report_stream(counts_df, durations.fill_summary, output, every)
