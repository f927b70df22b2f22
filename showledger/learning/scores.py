"""Evaluate the predictions from `fills` on the test split against a mode baseline.

Each evaluation returns a single row with the `metric` name, the number of `test_rows`, and the
`model` and `baseline` scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    split,
)

from showledger.operators.impute import compute_group_modes
from showledger.operators.ranking import top_k_values
from showledger.schema import SHOW_TYPES


def minutes_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error in minutes."""
    with_baseline_df = _with_mode_baseline(predictions, "minutes")
    errors = [
        F.abs(col(name) - col("minutes")) for name in ("predicted_minutes", "mode")
    ]
    return _evaluate_metric(with_baseline_df, "mean_absolute_error", *errors)


def rating_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of ratings that are predicted correctly."""
    with_baseline_df = _with_mode_baseline(predictions, "known_rating")
    hits = [col(name) == col("known_rating") for name in ("predicted_rating", "mode")]
    return _evaluate_metric(with_baseline_df, "accuracy", *hits)


def genre_hit_rate(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of shows that list their predicted genre, with a per-type baseline."""
    actual_genres = split("genre_set", ",")
    train_df = predictions.filter(
        (col("split") == "train") & col("type").isin(*SHOW_TYPES)
    )
    modes_df = compute_group_modes(
        train_df.withColumn("genre", explode(actual_genres)), "type", "genre"
    )
    with_baseline_df = predictions.join(broadcast(modes_df), "type", "left")
    hits = [
        array_contains(actual_genres, col(name)) for name in ("predicted_genre", "mode")
    ]
    return _evaluate_metric(with_baseline_df, "hit_rate", *hits)


def _with_mode_baseline(predictions: DataFrame, label_col: str) -> DataFrame:
    mode_df = top_k_values(predictions.filter("split = 'train'"), label_col, 1).select(
        label_col
    )
    return predictions.withColumn("mode", mode_df.scalar())


def _evaluate_metric(
    df: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    return df.filter("split = 'test'").select(
        lit(metric).alias("metric"),
        count("*").alias("test_rows"),
        avg(model_score.cast("double")).alias("model"),
        avg(baseline_score.cast("double")).alias("baseline"),
    )
