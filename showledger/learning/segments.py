"""Cluster the catalog's thousands of genre combinations into a few segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, lit, sort_array

from showledger.functions.lists import has_items
from showledger.learning.vectors import fit_vectorizer
from showledger.operators.ranking import count_by
from showledger.plans.catalog import genres, filter_shows
from showledger.sources.scratch import checkpoint_to_scratch


def cluster_genre_sets(titles: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Return each distinct `genre_set` with its number of `titles` and its k-means `segment`.

    Each show is an L1-normalized multi-hot vector of its genres. Identical genre sets are counted
    first and clustered with that count as the weight, so the catalog is scanned only once.
    """
    shows_df = filter_shows(titles).filter(has_items("listed_in"))
    genre_sets_df = checkpoint_to_scratch(
        count_by(shows_df, [sort_array(genres()).alias("genres")], "titles")
    )
    if genre_sets_df.isEmpty():
        clustered_df = genre_sets_df.withColumn("segment", lit(0))
    else:
        encoded_df = fit_vectorizer(genre_sets_df, "genres", "marks")(genre_sets_df)
        features_df = Normalizer(p=1, inputCol="marks", outputCol="features").transform(
            encoded_df
        )
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9, solver="row")
        kmeans.setWeightCol("titles").setPredictionCol("segment")
        clustered_df = kmeans.fit(features_df).transform(features_df)
    return clustered_df.select(
        array_join("genres", ",").alias("genre_set"), "titles", "segment"
    )
