"""Model-based imputation of durations, ratings and genres, to improve on mode imputation.

Every row gets a prediction and a `split`: `unlabelled` if the true value is missing, `test` if the
id ends in 0, and `train` otherwise. Splitting by id keeps duplicates of a title from leaking between
train and test, and models are fitted on the train split only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract,
    sort_array,
    transform,
    when,
    year,
)

from showledger.functions.dates import parse_date
from showledger.functions.lists import has_items
from showledger.functions.text import words
from showledger.learning.bayes import fit_classifier
from showledger.learning.regression import fit_regression
from showledger.operators.cleaning import with_computed_once
from showledger.operators.joins import flag_matching_keys
from showledger.plans.catalog import countries, genres, filter_shows
from showledger.schema import MOVIE

MAX_MINUTES = 999


def predict_minutes(titles: DataFrame) -> DataFrame:
    """Return each movie's actual `minutes` and a prediction from genres, countries and years."""
    minutes = regexp_extract("duration", r"\A([0-9]{1,3}) min\z", 1).try_cast("int")
    category_terms = _categorical_terms(
        type=col("type"),
        listed=year(parse_date("date_added")),
        decade=floor(col("release_year") / 10),
    )
    country_terms = transform(
        countries(), lambda country: concat(lit("country="), country)
    )
    examples_df = _build_examples(
        titles.filter(col("type") == MOVIE),
        minutes,
        category_terms,
        genres(),
        country_terms,
    )
    predict = fit_regression(_filter_train_split(examples_df))
    clipped_minutes = least(greatest("prediction", lit(0.0)), lit(MAX_MINUTES))
    return predict(examples_df).select(
        "show_id",
        "split",
        col("label").alias("minutes"),
        when(isnotnull("prediction"), F.round(clipped_minutes, 2)).alias(
            "predicted_minutes"
        ),
    )


def predict_ratings(titles: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return each show's rating, if in `buckets`, and a prediction from genres and description."""
    shows_df = flag_matching_keys(filter_shows(titles), buckets, "rating", "known")
    known_rating = when(col("known"), col("rating"))
    examples_df = _build_examples(
        shows_df,
        known_rating,
        _categorical_terms(type=col("type")),
        genres(),
        words("description"),
    )
    predict = fit_classifier(
        _filter_train_split(examples_df).withColumn("labels", array("label"))
    )
    return predict(examples_df).selectExpr(
        "show_id", "split", "label AS known_rating", "prediction AS predicted_rating"
    )


def predict_genres(titles: DataFrame) -> DataFrame:
    """Return each show's sorted `genre_set` and a genre predicted from type, title and description."""
    genre_set = when(has_items("listed_in"), sort_array(genres()))
    text = concat_ws(" ", "title", "description")
    examples_df = _build_examples(
        filter_shows(titles),
        genre_set,
        _categorical_terms(type=col("type")),
        words(text),
    )
    predict = fit_classifier(
        _filter_train_split(examples_df).withColumnRenamed("label", "labels")
    )
    return predict(examples_df).selectExpr(
        "show_id",
        "type",
        "split",
        "array_join(label, ',') AS genre_set",
        "prediction AS predicted_genre",
    )


def _build_examples(df: DataFrame, label: Column, *terms: Column) -> DataFrame:
    split = when(isnull("label"), "unlabelled").when(
        col("show_id").endswith("0"), "test"
    )
    columns = split.otherwise("train").alias("split"), concat(*terms).alias("terms")
    return with_computed_once(df, "label", label).select(
        "show_id", "type", "label", *columns
    )


def _filter_train_split(examples_df: DataFrame) -> DataFrame:
    return examples_df.filter("split = 'train'")


def _categorical_terms(**features: Column) -> Column:
    return array(
        *[concat_ws("", lit(f"{name}="), value) for name, value in features.items()]
    )
