"""Connected components by iterative graph contraction.

In each iteration, every task merges its edges into local components, which also collapses
high-degree nodes. A node that appears in several local components connects them to a randomly
chosen leader among them, and those edges form the next iteration's graph. Randomisation shrinks
the graph geometrically whatever its shape, so even a long chain takes a logarithmic number of
iterations (based on Bögeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020).
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lit, row_number, xxhash64

from showledger.operators.joins import join_table
from showledger.sources.scratch import checkpoint_to_scratch, staged

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` of the non-null edges (`a`, `b`) with its `group_id` and `group_size`.

    The id is the smallest node in the component. To include an isolated node in the result, give
    it a self-loop.
    """
    node_roots = connected_component_roots(edges, edges_per_task)
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_table(node_roots, checkpoint_to_scratch(components), "root").drop(
        "root"
    )


def connected_component_roots(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` with its `root`, the representative node of its component.

    A task holds at most roughly `edges_per_task` edges in memory. Every iteration is checkpointed
    to scratch storage, so losing an executor does not recompute earlier iterations. Only the final
    checkpoint is retained.
    """
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        leader_mappings = []
        for seed in count():
            # A retried task may chunk its input differently, so materialise its components first.
            with staged(_parts(edges, edges_per_task)) as local_components:
                assignments = stage(_assign_leaders(local_components, seed))
            leader_mappings.append(
                assignments.filter("place = 1").select("node", "leader")
            )
            contracted_edges = assignments.filter("part != leader").selectExpr(
                "leader AS a", "part AS b"
            )
            edges = stage(contracted_edges.distinct())
            num_partitions = math.ceil(edges.count() / edges_per_task)
            if num_partitions <= 1:
                break
            # Range partitioning co-locates a leader's edges but can still split a skewed leader.
            edges = edges.repartitionByRange(num_partitions, "a", "b")

        roots = _parts(edges.coalesce(1), edges_per_task)
        for leaders in reversed(leader_mappings):
            joined = join_table(
                leaders, stage(roots.toDF("leader", "root")), "leader", "left"
            )
            roots = joined.select("node", coalesce("root", "leader").alias("root"))
        return checkpoint_to_scratch(roots)


def _parts(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Label each `node` in each chunk of edges with its local component's root (`part`)."""

    # Both functions are nested so they are pickled by value and executors don't need this package.
    def label_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in chunk]
        ).dictionary_encode()
        a, b = np.split(endpoints.indices.to_numpy(), 2)
        parent = np.arange(len(endpoints.dictionary))
        while (unmerged := parent[a] != parent[b]).any():
            a, b = parent[a[unmerged]], parent[b[unmerged]]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return pa.record_batch(
            {"node": endpoints.dictionary, "part": endpoints.dictionary.take(parent)}
        )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += len(batch)
            if size >= edges_per_chunk:
                yield label_chunk(chunk)
                chunk, size = [], 0
        if chunk:
            yield label_chunk(chunk)

    pairs = edges.select("a", "b")
    return pairs.mapInArrow(
        label_partition, pairs.toDF("node", "part").schema.toNullable()
    )


def _assign_leaders(local_components: DataFrame, seed: int) -> DataFrame:
    """Pick a random `leader` among each node's local components (at most one row per chunk)."""
    random_order = Window.partitionBy("node").orderBy(xxhash64(lit(seed), "part"))
    running_window = random_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return local_components.withColumns(
        {
            "leader": first("part").over(running_window),
            "place": row_number().over(random_order),
        }
    )
