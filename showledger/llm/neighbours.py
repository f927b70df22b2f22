"""Approximate nearest neighbours by inner product, using an IVF index and an adaptive scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated
and split into equal-sized shards, so a skewed list spans several shards. A query is routed to the
shards of the lists it probes, where `dimension_scan` prunes most candidates early. The number of
lists to probe is calibrated against a brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from showledger.llm.arrays import lengths_to_offsets, concat_ranges
from showledger.llm.dimension_scan import (
    TopKCandidates,
    Vectors,
    embeddings_to_matrix,
    scan_list,
    normalize_rows,
)
from showledger.operators.joins import join_table
from showledger.sources.scratch import checkpoint_to_scratch, staged

SAMPLE_VALUES = 1 << 22
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192
CALIBRATION_QUERIES = 256

_KMEANS_STEPS = 8
_SAMPLE_ROWS_PER_LIST = 16
_BATCH_ROWS = 1024

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: the `rows` (`vec_id`, `embedding`, `list`, `shard`) and in-memory metadata."""

    rows: DataFrame
    centroids: np.ndarray
    rotation: np.ndarray
    list_offsets: np.ndarray
    shard_rows: int


def build_index(
    vectors: DataFrame, sample_values: int = SAMPLE_VALUES, shard_rows: int = SHARD_ROWS
) -> VectorIndex:
    """Index every valid (`vec_id`, `embedding`) row in scratch storage.

    Centroids are fitted on a uniform sample with at most `sample_values` components in total.
    Rows with a null id are dropped, as are vectors that are null, zero, not of the most common
    length, or contain a null or non-finite component. Duplicate ids keep the greatest vector.
    Other columns are ignored, and empty input gives an index that returns no results.
    """
    with staged(_clean_vectors(vectors)) as valid:
        lengths = valid.groupBy(F.size("embedding").alias("length")).count()
        dimensions, count = lengths.orderBy(desc("count"), "length").first() or (1, 0)
        valid = valid.filter(F.size("embedding") == dimensions)
        sampled = valid.orderBy(xxhash64("vec_id")).limit(
            max(sample_values // dimensions, 1)
        )
        sample = normalize_rows(
            embeddings_to_matrix(sampled.toArrow()["embedding"], dimensions)
        )
        centroids = _fit_centroids(
            sample, min(math.isqrt(count), len(sample) // _SAMPLE_ROWS_PER_LIST)
        )

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                similarity = (
                    normalize_rows(embeddings_to_matrix(batch["embedding"], dimensions))
                    @ centroids.T
                )
                yield batch.append_column("list", pa.array(similarity.argmax(axis=1)))

        assigned = checkpoint_to_scratch(
            valid.mapInArrow(assign_lists, f"{valid.schema.toDDL()}, list long")
        )

    sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in assigned.groupBy("list").count().collect():
        sizes[list_id] = size
    offsets = lengths_to_offsets(sizes)
    bounds = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    start = bounds[col("list").cast("int")]
    end = bounds[col("list").cast("int") + 1]
    position = start + pmod(xxhash64("vec_id"), end - start)
    # Balance the shard sizes so that the last shard is not a small remainder.
    shard_rows = (
        math.ceil(count / math.ceil(count / shard_rows)) if count else shard_rows
    )
    rows = assigned.withColumn("shard", floor(position / shard_rows))
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    )
    return VectorIndex(
        rows, centroids, rotation.astype(np.float32), offsets, shard_rows
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate top `k` by inner product for each valid query (`vec_id`, `embedding`).

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the inner product of the original
    vectors in double precision. A query never matches the row with its own id, and ties go to
    the smaller `vec_id`. Each query gets `k` rows, or all candidates if there are fewer.
    Queries are validated by the same rules as in `build_index`.
    """
    queries = checkpoint_to_scratch(
        _clean_vectors(queries).filter(F.size("embedding") == len(index.rotation))
    )
    n_probes = _calibrate_probes(index, queries, k, target_recall)
    worker = _SearchWorker(
        index.centroids,
        index.rotation,
        index.list_offsets,
        index.shard_rows,
        n_probes,
        k,
    )
    routed = checkpoint_to_scratch(
        queries.mapInArrow(worker.route, f"{queries.schema.toDDL()}, shard long")
    )
    # Replicate each shard only once per block of queries routed to it.
    n_blocks = ceil(F.count("*") / query_block_rows).alias("blocks")
    block_counts = checkpoint_to_scratch(routed.groupBy("shard").agg(n_blocks))
    routed = join_table(routed, block_counts, "shard").selectExpr(
        "*", "pmod(hash(vec_id), blocks) block"
    )
    candidates = join_table(index.rows, block_counts, "shard")
    candidates = candidates.selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS block"
    ).drop("blocks")
    cogrouped = routed.groupBy("shard", "block").cogroup(
        candidates.groupBy("shard", "block")
    )
    return _rank_top_k(
        cogrouped.applyInArrow(
            lambda query_block, shard: worker.scan(query_block, shard), _RESULT_SCHEMA
        ),
        k,
    )


def exact_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    sample_queries: int = CALIBRATION_QUERIES,
) -> DataFrame:
    """Find the exact neighbours of a uniform sample of queries by brute force over all rows."""
    dimensions = len(index.rotation)
    valid = _clean_vectors(queries).filter(F.size("embedding") == dimensions)
    sampled = valid.orderBy(xxhash64("vec_id")).limit(sample_queries).toArrow()
    query_vectors = Vectors.of(sampled, index.rotation)
    rotation = index.rotation

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(query_vectors, k)
        for batch in _split_batches(batches):
            top_k.compare_all(Vectors.of(batch, rotation))
        yield from top_k.table().to_batches()

    return _rank_top_k(
        index.rows.select("vec_id", "embedding").mapInArrow(
            scan_partition, _RESULT_SCHEMA
        ),
        k,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


def _fit_centroids(sample: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run spherical k-means on randomly ordered unit vectors, returning at least one centroid."""
    if n_centroids < 2:
        return np.ones((1, sample.shape[1]), np.float32)
    centroids = sample[:n_centroids]
    for _ in range(_KMEANS_STEPS):
        totals = centroids * np.float32(1e-3)
        for chunk in np.array_split(sample, math.ceil(len(sample) / _BATCH_ROWS)):
            nearest = (chunk @ centroids.T).argmax(axis=1)
            totals += (nearest == np.arange(n_centroids)[:, None]).astype(
                np.float32
            ) @ chunk
        centroids = normalize_rows(totals)
    return centroids


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _calibrate_probes(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float
) -> int:
    """Return the smallest probe count that reaches `target_recall` on a sample of queries."""
    with staged(exact_neighbours(index, queries, k)) as exact:
        neighbour_lists = index.rows.select("vec_id", "list").join(
            broadcast(exact), "vec_id"
        )
        query_lists = neighbour_lists.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("list")
        )
        sampled = queries.join(broadcast(query_lists), "vec_id").collect()
    required_probes = [np.ones(0 if sampled else 1, np.int64)]
    for _, embedding, neighbour_lists in sampled:
        similarity = index.centroids @ np.array(embedding)
        required_probes.append(
            (similarity >= similarity[neighbour_lists][:, None]).sum(axis=1)
        )
    return int(
        np.quantile(np.concatenate(required_probes), target_recall, method="higher")
    )


@dataclass(frozen=True)
class _SearchWorker:
    """Executor-side query routing and shard scanning for one search."""

    centroids: np.ndarray
    rotation: np.ndarray
    list_offsets: np.ndarray
    shard_rows: int
    probes: int
    k: int

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query once per shard that overlaps any of its probed lists."""
        first_shards = self.list_offsets[:-1] // self.shard_rows
        spans = (self.list_offsets[1:] - 1) // self.shard_rows - first_shards + 1
        for batch in _split_batches(batches):
            rows, lists = np.nonzero(self._probed(batch))
            routes = np.repeat(rows, spans[lists]) << 32 | concat_ranges(
                first_shards[lists], spans[lists]
            )
            routes = np.unique(routes)
            for chunk in np.array_split(routes, len(routes) // (8 * _BATCH_ROWS) + 1):
                yield batch.take(chunk >> 32).append_column(
                    "shard", pa.array(chunk & 0xFFFFFFFF)
                )

    def scan(self, queries: pa.Table, rows: pa.Table) -> pa.Table:
        """Return the top `k` rows of one shard for each query in a block."""
        top_k = TopKCandidates(Vectors.of(queries, self.rotation), self.k)
        if len(queries) and len(rows):
            rows = rows.sort_by([("list", "ascending"), ("vec_id", "ascending")])
            probe_mask = np.vstack(
                [self._probed(batch) for batch in queries.to_batches(_BATCH_ROWS)]
            )
            lists = np.unique(
                rows["list"].to_numpy(), return_index=True, return_counts=True
            )
            for list_id, start, count in zip(*lists):
                candidates = Vectors.of(rows.slice(start, count), self.rotation)
                scan_list(top_k, np.flatnonzero(probe_mask[:, list_id]), candidates)
        return top_k.table()

    def _probed(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-list mask of the nearest lists, extended to cover `k` other vectors."""
        normalized = normalize_rows(
            embeddings_to_matrix(queries["embedding"], len(self.rotation))
        )
        order = np.argsort(
            -normalized.astype(np.float64) @ self.centroids.T, axis=1, kind="stable"
        )
        sizes = np.diff(self.list_offsets)[order]
        needs_candidates = sizes.cumsum(axis=1) - sizes <= self.k
        should_probe = (np.arange(order.shape[1]) < self.probes) | needs_candidates
        probe_mask = np.empty(order.shape, bool)
        np.put_along_axis(probe_mask, order, should_probe & (sizes > 0), axis=1)
        return probe_mask
