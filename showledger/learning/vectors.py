"""Encode term arrays as sparse feature vectors for MLlib estimators."""

from collections.abc import Callable

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, transform, xxhash64

NUM_FEATURES = 1 << 22


def fit_vectorizer(
    train_df: DataFrame,
    input_col: str,
    output_col: str,
    num_features: int = NUM_FEATURES,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a multi-hot vector of each row's terms.

    Terms are not filtered by frequency. They are hashed into `num_features` buckets, which bounds
    the size of downstream models. Vectors have one dimension per bucket seen in `train_df`.
    """
    hashed_terms = transform(
        input_col, lambda term: pmod(xxhash64(term), lit(num_features)).cast("string")
    )
    # Fitting a CountVectorizer would make the order of frequency ties depend on partitioning.
    vocabulary = sorted(
        train_df.select(explode(hashed_terms)).distinct().toArrow()[0].to_pylist()
    )
    model = CountVectorizerModel.from_vocabulary(
        vocabulary, "_slots", output_col, binary=True
    )
    return lambda df: model.transform(df.withColumn("_slots", hashed_terms)).drop(
        "_slots"
    )
