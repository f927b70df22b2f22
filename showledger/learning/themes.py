"""Cluster descriptions into themes to measure diversity independently of the genre labels."""

import math

import numpy as np
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, Normalizer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    ln,
    map_from_arrays,
    sort_array,
    struct,
)

from showledger.functions.text import words
from showledger.learning.vectors import fit_vectorizer
from showledger.operators.ranking import count_by, top_k_per_group
from showledger.plans.catalog import get_dated_shows
from showledger.sources.scratch import checkpoint_to_scratch, staged

TOP_WORDS_PER_THEME = 8

_NUM_WORD_FEATURES = 1 << 18
_ROWS_PER_TASK = 500_000
_MIN_TASKS = 4
# Added to every IDF weight so that a description with only zero-IDF words has a nonzero vector.
_MIN_WEIGHT = 1e-3
# Minimum number of clusters to fit beyond the number of themes, before merging.
_EXTRA_CLUSTERS = 6


def yearly_themes(titles: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Return the `top_words`, number of `titles` and yearly `share` for each year and `theme`.

    Descriptions are clustered by the cosine similarity of their TF-IDF vectors, with no words
    filtered out. Shows with no words get a null theme, so each year's counts sum to its dated
    shows. `effective_themes` is the exponential of the entropy of the year's shares, and decreases
    as additions concentrate in fewer themes. Results are independent of input partitioning, but
    different data yields different themes, so only compare years within a single result.
    """
    distinct_words = array_distinct(words("description")).alias("words")
    tokenized_df = checkpoint_to_scratch(
        get_dated_shows(titles).select("year_added", distinct_words)
    )
    nonempty_df = tokenized_df.filter("size(words) > 0")
    assignments_df = tokenized_df.filter("size(words) = 0").withColumn(
        "theme", lit(None).cast("int")
    )
    if num_docs := nonempty_df.count():
        assignments_df = assignments_df.unionByName(
            _assign_themes(nonempty_df, num_docs, k, seed)
        )

    year_window = Window.partitionBy("year_added")
    share = col("share")
    counts_df = count_by(assignments_df, ["year_added", "theme"], "titles")
    shares_df = counts_df.join(
        _top_words_per_theme(assignments_df, num_docs), "theme", "left"
    ).select(
        "year_added",
        "theme",
        "top_words",
        "titles",
        (col("titles") / F.sum("titles").over(year_window)).alias("share"),
    )
    return shares_df.withColumn(
        "effective_themes", exp(-F.sum(share * ln(share)).over(year_window))
    )


def _assign_themes(df: DataFrame, num_docs: int, k: int, seed: int) -> DataFrame:
    """Over-cluster with bisecting k-means, then merge the most similar clusters into themes.

    Standard k-means initializes from single descriptions, which are too sparse to be good centroids.
    Bisecting alone would fragment a dominant theme before separating two small ones.
    """
    encoded_df = fit_vectorizer(df, "words", "marks", _NUM_WORD_FEATURES)(df)
    # The partition count affects the random splits, so it must not depend on input partitioning.
    num_partitions = max(math.ceil(num_docs / _ROWS_PER_TASK), _MIN_TASKS)
    idf_weights = IDF(inputCol="marks").fit(encoded_df).idf.toArray() + _MIN_WEIGHT
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="marks", outputCol="weighted"
    )
    normalizer = Normalizer(inputCol="weighted", outputCol="features")
    features_df = normalizer.transform(idf_scaler.transform(encoded_df))
    with staged(
        features_df.drop("marks", "weighted").repartition(num_partitions)
    ) as features_df:
        kmeans = BisectingKMeans(
            k=max(k + _EXTRA_CLUSTERS, 16),
            seed=seed,
            distanceMeasure="cosine",
            maxIter=10,
        )
        clustered_df = kmeans.fit(features_df).transform(features_df)
        cluster_stats_df = clustered_df.groupBy("prediction").agg(
            count("*"), Summarizer.mean(col("features"))
        )
        cluster_ids, sizes, centroids = zip(
            *cluster_stats_df.orderBy("prediction").collect()
        )
        theme_ids = _merge_clusters(
            np.array(sizes), np.array([centroid.toArray() for centroid in centroids]), k
        )
        theme = map_from_arrays(lit(list(cluster_ids)), lit(theme_ids))[
            col("prediction")
        ]
        return checkpoint_to_scratch(
            clustered_df.select(*df.columns, theme.alias("theme"))
        )


def _merge_clusters(sizes: np.ndarray, centroids: np.ndarray, k: int) -> list[int]:
    """Merge by average-linkage cosine similarity and return each cluster's theme (0 is largest)."""
    similarities = centroids @ centroids.T
    membership = np.diag(sizes)
    while len(membership) > k:
        weights = membership / membership.sum(axis=1, keepdims=True)
        left, right = np.triu_indices(len(membership), 1)
        best_pair = (weights @ similarities @ weights.T)[left, right].round(12).argmax()
        membership[left[best_pair]] += membership[right[best_pair]]
        membership = np.delete(membership, right[best_pair], axis=0)
    return (
        membership[np.argsort(-membership.sum(axis=1), kind="stable")]
        .argmax(axis=0)
        .tolist()
    )


def _top_words_per_theme(assignments_df: DataFrame, num_docs: int) -> DataFrame:
    """Return each theme's most distinctive words: highly weighted in it and rare in the others."""
    word_counts_df = count_by(
        assignments_df.withColumn("word", explode("words")), ["theme", "word"], "n"
    )
    doc_freq = F.sum("n").over(Window.partitionBy("word"))
    distinctiveness = col("n") ** 2 / doc_freq * ln((num_docs + 1) / doc_freq)
    scored_df = word_counts_df.withColumn("telling", distinctiveness)
    top_words_df = top_k_per_group(
        scored_df, ["theme"], "telling", "word", TOP_WORDS_PER_THEME
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))
    return top_words_df.groupBy("theme").agg(
        array_join(ranked_words["word"], " ").alias("top_words")
    )
