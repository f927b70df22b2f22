"""Scan nearest-neighbour candidates one block of dimensions at a time, with early pruning.

Based on Gao and Long, "High-dimensional approximate nearest neighbor search: with reliable and
efficient distance comparison operations" (SIGMOD 2023). Under a random rotation, the first d of D
coordinates account for about d/D of any squared distance. To exceed a query's k-th best inner
product, a normalized candidate must lie within a certain distance of the normalized query. After
each block, that hypothesis is tested on the partial distance and rejected candidates are pruned.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showledger.llm.arrays import run_offsets

BLOCK_COLUMNS = 16
# In standard deviations. Each test prunes a true neighbour at most about 1 time in 2,000.
SIGNIFICANCE = 3.3

_ROUNDING_TOLERANCE = 1e-5
_CANDIDATES_PER_BATCH = 256
_VALUES_PER_BATCH = 1 << 22


def embeddings_to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dimensions)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32. Rows must be non-zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class Vectors:
    """Original vectors and their normalized, rotated copies in contiguous column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    @staticmethod
    def of(rows: pa.Table | pa.RecordBatch, rotation: np.ndarray) -> "Vectors":
        """Build vectors from (`vec_id`, `embedding`) rows."""
        originals = embeddings_to_matrix(rows["embedding"], len(rotation))
        split_points = range(BLOCK_COLUMNS, len(rotation), BLOCK_COLUMNS)
        blocks = [
            block.copy()
            for block in np.hsplit(normalize_rows(originals) @ rotation, split_points)
        ]
        norms = np.linalg.norm(originals, axis=1)
        return Vectors(rows["vec_id"].to_numpy(), originals, norms, blocks)


class TopKCandidates:
    """The running top `k` candidates per query, by exact score with ties broken by smaller id."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self._k = queries, k
        self._scores = np.full((len(queries.ids), k), -np.inf)
        self._ids = np.zeros((len(queries.ids), k), np.int64)

    def scores_to_beat(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the current k-th best score for each given query."""
        return self._scores[query_idx, -1]

    def offer(
        self, query_idx: np.ndarray, candidates: Vectors, candidate_idx: np.ndarray
    ) -> None:
        """Score query-candidate pairs on the original vectors and update the top k."""
        # Sum sequentially so identical vectors get exactly the same score regardless of position.
        products = (
            self.queries.originals[query_idx] * candidates.originals[candidate_idx]
        )
        scores = products.cumsum(axis=1)[:, -1]
        ids = candidates.ids[candidate_idx]
        eligible = (scores >= self.scores_to_beat(query_idx)) & (
            ids != self.queries.ids[query_idx]
        )
        updated_idx = np.unique(query_idx[eligible])
        query_idx = np.r_[np.repeat(updated_idx, self._k), query_idx[eligible]]
        scores = np.r_[self._scores[updated_idx].ravel(), scores[eligible]]
        ids = np.r_[self._ids[updated_idx].ravel(), ids[eligible]]
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[run_offsets(query_idx[order])[:-1, None] + np.arange(self._k)]
        self._scores[updated_idx], self._ids[updated_idx] = scores[top_k], ids[top_k]

    def compare_all(self, candidates: Vectors) -> None:
        """Compare every query with every candidate by brute force."""
        scores = self.queries.originals @ candidates.originals.T
        cutoff_idx = max(scores.shape[1] - self._k - 1, 0)
        thresholds = np.maximum(
            np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx], self._scores[:, -1]
        )
        tolerance = 1e-12 * np.outer(self.queries.norms, candidates.norms)
        pairs = np.argwhere(scores + tolerance >= thresholds[:, None])
        num_batches = (
            len(pairs) * candidates.originals.shape[1] // _VALUES_PER_BATCH + 1
        )
        for batch in np.array_split(pairs, num_batches):
            self.offer(batch[:, 0], candidates, batch[:, 1])

    def table(self) -> pa.Table:
        """Return the results as (`query_id`, `vec_id`, `score`) rows."""
        found = self._scores > -np.inf
        query_ids = np.repeat(self.queries.ids, found.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[found],
                "score": self._scores[found],
            }
        )


def scan_list(
    top_k: TopKCandidates, query_idx: np.ndarray, candidates: Vectors
) -> None:
    """Scan one inverted list and update the given queries' top k with the unpruned candidates."""
    batch_size = max(
        _VALUES_PER_BATCH // (_CANDIDATES_PER_BATCH * candidates.originals.shape[1]), 1
    )
    for offset in range(0, len(candidates.ids), _CANDIDATES_PER_BATCH):
        candidate_idx = np.arange(
            offset, min(offset + _CANDIDATES_PER_BATCH, len(candidates.ids))
        )
        for start in range(0, len(query_idx), batch_size):
            pair_queries, pair_candidates = prune_candidates(
                top_k, query_idx[start : start + batch_size], candidates, candidate_idx
            )
            top_k.offer(pair_queries, candidates, pair_candidates)


def prune_candidates(
    top_k: TopKCandidates,
    query_idx: np.ndarray,
    candidates: Vectors,
    candidate_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that pass every partial-distance test."""
    queries = top_k.queries
    dimensions = candidates.originals.shape[1]
    thresholds = top_k.scores_to_beat(query_idx) / queries.norms[query_idx]
    sq_radii = 2 - 2 * np.clip(
        thresholds[:, None] / candidates.norms[candidate_idx], -1, 2
    )
    sq_radii, pairs = sq_radii.astype(np.float32).ravel(), np.arange(sq_radii.size)
    partial_dists = np.zeros(len(pairs), np.float32)
    scanned_dims = 0
    for query_block, candidate_block in zip(queries.blocks, candidates.blocks):
        partial_dists += _squared_distances(
            query_block[query_idx], candidate_block[candidate_idx], pairs
        )
        scanned_dims += query_block.shape[1]
        fraction = scanned_dims / dimensions
        bound = (
            fraction**0.5 + SIGNIFICANCE * ((1 - fraction) / (2 * dimensions)) ** 0.5
        ) ** 2
        active = np.flatnonzero(
            partial_dists <= sq_radii * min(bound, 1) + _ROUNDING_TOLERANCE
        )
        pairs = pairs[active]
        partial_dists = partial_dists[active]
        sq_radii = sq_radii[active]
    return (
        query_idx[pairs // len(candidate_idx)],
        candidate_idx[pairs % len(candidate_idx)],
    )


def _squared_distances(
    queries: np.ndarray, candidates: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute squared distances by flat pair index. A matrix product is faster for many pairs."""
    if 16 * len(pairs) > len(queries) * len(candidates):
        sq_norm_sums = (queries**2).sum(axis=1)[:, None] + (candidates**2).sum(axis=1)
        return (sq_norm_sums - 2 * queries @ candidates.T).ravel()[pairs]
    differences = (
        queries[pairs // len(candidates)] - candidates[pairs % len(candidates)]
    )
    return np.einsum("ij,ij->i", differences, differences)
