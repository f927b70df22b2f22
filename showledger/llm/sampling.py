"""Bounded samples of labelled rows for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 20


def sample_within_budget(
    df: DataFrame, key: Column, cost: Column, budget: int
) -> DataFrame:
    """Return a uniform sample whose total `cost` is at most `budget`, or all rows if they fit.

    Rows are sampled by a hash of `key`, so the result is independent of partitioning and row order.
    """
    df = df.filter(cost <= budget)
    total_cost = df.agg(F.sum(cost)).first()[0] or 0
    if total_cost <= budget:
        return df
    # Aggregate only enough buckets to cover about twice the budget, regardless of table size.
    num_buckets = max(_HASH_BUCKETS, total_cost // budget * 1024)
    bucket = pmod(xxhash64(key), lit(num_buckets))
    candidate_buckets = df.filter(
        bucket <= 2 * budget * num_buckets // total_cost
    ).groupBy(bucket.alias("lot"))
    bucket_costs = (
        candidate_buckets.agg(F.sum(cost).alias("cost")).toArrow().sort_by("lot")
    )
    selected_buckets = bucket_costs["lot"].to_numpy()[
        bucket_costs["cost"].to_numpy().cumsum() <= budget
    ]
    return df.filter(bucket <= int(selected_buckets.max(initial=-1)))
