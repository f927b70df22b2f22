"""Machine learning queries over the catalog."""

from pyspark.sql import DataFrame, SparkSession

from showledger.jobs import predictions
from showledger.learning import segments, themes
from showledger.queries.folder import read_cleaned_titles, create_output_path, table


def learned_duration_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's actual and predicted duration in minutes."""
    outputs = predictions.film_lengths(
        table(spark, data_dir, "titles"), create_output_path(spark)
    )
    return outputs["predictions"]


def learned_rating_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's actual and predicted maturity rating."""
    titles = table(spark, data_dir, "titles")
    buckets = table(spark, data_dir, "rating_buckets")
    return predictions.ratings(titles, buckets, create_output_path(spark))[
        "predictions"
    ]


def learned_genre_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each show's genres and one suggested genre predicted from its text."""
    outputs = predictions.genres(
        table(spark, data_dir, "titles"), create_output_path(spark)
    )
    return outputs["predictions"].drop("type")


def catalog_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog's genre combinations into eight segments."""
    return segments.cluster_genre_sets(read_cleaned_titles(spark, data_dir))


def description_themes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly shares and diversity of themes learned from the descriptions."""
    return themes.yearly_themes(read_cleaned_titles(spark, data_dir))
