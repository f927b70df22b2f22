"""Ridge regression using an array column of `terms` as features."""

from collections.abc import Callable

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sort_array

from showledger.learning.vectors import fit_vectorizer
from showledger.sources.scratch import staged


def fit_regression(
    train_df: DataFrame, l2_penalty: float = 5
) -> Callable[[DataFrame], DataFrame]:
    """Regress an integer `label` on `terms`, and return a function that adds a `prediction` column.

    All terms are used, each regularized as if about `l2_penalty` extra rows showed it had no effect.
    Unseen terms are ignored. If the training set is empty, all predictions are null.
    """
    # Aggregate rows with identical terms into one row with the mean label, weighted by row count.
    aggregated_df = train_df.groupBy(sort_array("terms").alias("terms")).agg(
        avg("label").alias("label"), count("*").alias("weight")
    )
    with staged(aggregated_df) as weighted_df:
        moments = [F.sum(col("weight") * col("label") ** power) for power in range(3)]
        total_weight, label_sum, label_sum_sq = weighted_df.agg(*moments).first()
        if not total_weight:
            return lambda df: df.withColumn("prediction", lit(None).cast("double"))
        vectorize = fit_vectorizer(weighted_df, "terms", "features")
        # MLlib divides the loss by the total weight and the penalty by the label standard deviation.
        label_std = (
            max(label_sum_sq / total_weight - (label_sum / total_weight) ** 2, 1e-6)
            ** 0.5
        )
        estimator = LinearRegression(
            regParam=l2_penalty * label_std / total_weight,
            weightCol="weight",
            standardization=False,
        )
        model = estimator.fit(vectorize(weighted_df))
    return lambda df: model.transform(vectorize(df))
