"""Data profiling queries for the catalog as received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from showledger.operators import measures, sketches
from showledger.operators.profile import value_counts
from showledger.plans import statistics
from showledger.queries.folder import read_cleaned_titles, table, table_path

LINE_ITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's source name, row count and profiled column count."""
    return statistics.build_overview(table(spark, data_dir, "titles"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, null count, distinct count and mode."""
    return statistics.column_summary(read_cleaned_titles(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count and approximate cardinality, without shuffling values."""
    return sketches.estimate_column_cardinalities(read_cleaned_titles(spark, data_dir))


def catalog_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, exact quartiles and outlier bounds for release year, minutes and seasons."""
    return statistics.summarise_feature_counts(
        statistics.count_feature_values(read_cleaned_titles(spark, data_dir))
    )


def numeric_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments, exact quartiles and outlier bounds for continuous `lineitem` measures."""
    line_items = spark.read.parquet(table_path(data_dir, "lineitem"))
    features = {name: col(name) for name in LINE_ITEM_MEASURES}
    return measures.summarise_numeric_features(line_items, features, continuous=True)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate medians of release year, movie minutes and TV seasons."""
    return statistics.estimate_feature_medians(read_cleaned_titles(spark, data_dir))


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles whose release year, minutes or seasons fall outside the outlier bounds."""
    return statistics.find_outlier_titles(read_cleaned_titles(spark, data_dir))


def top_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent maturity ratings."""
    return statistics.top_ratings(
        value_counts(read_cleaned_titles(spark, data_dir).select("rating"))
    )


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent genres."""
    return statistics.top_genres(
        value_counts(read_cleaned_titles(spark, data_dir).select("listed_in"))
    )
