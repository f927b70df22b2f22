"""Train the imputation models and write their predictions and evaluation metrics.

Each job writes a `predictions` table and a `scores` CSV report to its own subfolder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from showledger.learning import fills, scores
from showledger.operators.cleaning import clean_text
from showledger.sources.folders import join_path
from showledger.sources.reports import write_csv
from showledger.sources.tables import write_table


def film_lengths(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Predict each movie's duration in minutes and evaluate against the mode baseline."""
    predictions_df = fills.predict_minutes(clean_text(records))
    return _store(
        predictions_df, scores.minutes_error, join_path(output, "learned_lengths")
    )


def ratings(
    records: DataFrame, buckets: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Predict each show's maturity rating and evaluate against the mode baseline."""
    predictions_df = fills.predict_ratings(clean_text(records), buckets)
    return _store(
        predictions_df, scores.rating_accuracy, join_path(output, "learned_ratings")
    )


def genres(records: DataFrame, output: str) -> dict[str, DataFrame]:
    """Predict a genre for each show and evaluate against the per-type mode baseline."""
    predictions_df = fills.predict_genres(clean_text(records))
    return _store(
        predictions_df, scores.genre_hit_rate, join_path(output, "learned_genres")
    )


def _store(
    predictions_df: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> dict[str, DataFrame]:
    stored_df = write_table(predictions_df, join_path(output, "predictions"))
    return {
        "predictions": stored_df,
        "scores": write_csv(evaluate(stored_df), join_path(output, "scores")),
    }
