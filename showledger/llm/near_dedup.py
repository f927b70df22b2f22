"""Near-duplicate detection with MinHash sketches, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Those that share an LSH band, directly or transitively, form a candidate *cluster*.
3. Each cluster is verified in one task, which compares full shingle sets and returns only groups.

A cluster too large for one task is first split by prefix filtering on rare shingles, which loses
no matches. Any cluster still too large consists of near duplicates and is split into blocks. Each
block is compared with a pivot, the cluster's most typical member, and only members not connected
to the pivot are compared with all other blocks.
No step enumerates the pairs in an LSH bucket, and the result does not depend on the block size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from showledger.llm.arrays import segment_ids, run_offsets, repeat_per_segment
from showledger.llm.shingles import (
    band_keys,
    hash_shingles,
    assign_shingle_ids,
    similarity_sketches,
)
from showledger.llm.texts import (
    TextBuffer,
    select_id_and_bytes,
    list_array,
    rebatch_by_bytes,
)
from showledger.operators.components import (
    connected_components,
    connected_component_roots,
)
from showledger.operators.joins import flag_matching_keys, join_table
from showledger.sources.scratch import checkpoint_to_scratch, staged

BLOCK_BYTES = 2 << 20
MISS_PROBABILITY = 1e-7

_BAND_ROWS = 5
# Bytes added to each document's size, to cap the number of documents per block.
_DOCUMENT_OVERHEAD = 2048
_MATRIX_CELLS = 1 << 22

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least `threshold`.

    Every match is verified on the full sets of word shingles (see `shingles`). The number of bands
    is chosen so that a pair at the threshold is missed with probability about `MISS_PROBABILITY`.

    Returns, for each input row: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id`
    in its connected component) and `kept`, which is true when `doc_id` equals `component_id`.

    A text that is null or has no words matches nothing. Neither does a row with a null `doc_id`,
    which is kept and has a null component. Duplicate rows get the same result, and rows that share
    only their `doc_id` share their matches. Texts are never truncated, other columns are ignored,
    and empty input gives an empty result.
    """
    if shingle_words < 1 or not 0.5 <= threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold between 0.5 and 1."
        )
    worker = _JaccardWorker(shingle_words, Fraction(str(threshold)))
    texts = select_id_and_bytes(docs)
    sketches = checkpoint_to_scratch(texts.mapInArrow(worker.sketch, _SKETCH_SCHEMA))
    by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    annotated = join_table(
        sketches,
        checkpoint_to_scratch(digest_stats.filter("copies > 1")),
        "digest",
        "left",
    )
    annotated = annotated.withColumn("first", coalesce("first", "doc_id"))

    representatives = annotated.filter("doc_id = first AND n_shingles > 0")
    clusters = _cluster_by_shared_keys(
        representatives.select("doc_id", explode("bands").alias("key"))
    )
    with staged(join_table(texts, clusters, "doc_id")) as members:
        roots = (
            _ClusterVerifier(worker, block_bytes).roots(members).toDF("first", "root")
        )
        roots = checkpoint_to_scratch(
            roots.groupBy("first").agg(F.min("root").alias("root"))
        )

    component = when(isnotnull("doc_id"), coalesce("root", "first")).alias(
        "component_id"
    )
    result = join_table(annotated, roots, "first", "left").select(
        "doc_id", "n_shingles", component
    )
    return result.withColumn("kept", expr("doc_id <=> component_id"))


def _cluster_by_shared_keys(doc_keys: DataFrame) -> DataFrame:
    """Assign a `cluster` to each `doc_id` that shares a `key` with another document."""
    key_stats = doc_keys.groupBy("key").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("holders")
    )
    with staged(key_stats.filter("holders > 1").drop("holders")) as shared_keys:
        edges = join_table(doc_keys, shared_keys, "key").filter("doc_id != b")
        return connected_component_roots(edges.selectExpr("doc_id AS a", "b")).toDF(
            "doc_id", "cluster"
        )


@dataclass(frozen=True)
class _JaccardWorker:
    """Executor-side shingling, sketching and exact Jaccard comparison."""

    width: int
    threshold: Fraction

    @property
    def bands(self) -> int:
        band_miss_prob = max(1 - float(self.threshold) ** _BAND_ROWS, MISS_PROBABILITY)
        return math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob))

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, set digest (null if empty) and LSH band keys."""
        for batch in rebatch_by_bytes(batches):
            hashes, offsets = hash_shingles(TextBuffer.of(batch["text"]), self.width)
            sketches = similarity_sketches(hashes, offsets, self.bands * _BAND_ROWS)
            keys = band_keys(sketches, _BAND_ROWS)
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end]) if start < end else None
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "bands": list_array(
                        keys.ravel(), np.arange(len(keys) + 1) * self.bands
                    ),
                }
            )

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle hashes and the minimum overlap required for a match."""
        for batch in rebatch_by_bytes(batches):
            hashes, offsets = hash_shingles(TextBuffer.of(batch["text"]), self.width)
            min_overlap = -(
                -np.diff(offsets)
                * self.threshold.numerator
                // self.threshold.denominator
            )
            keys = list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "needed": min_overlap, "keys": keys}
            )

    def roots(self, rows: pa.Table) -> pa.Table:
        """Return each row's `root`, the first document of its component within its `block`.

        A cluster's pivot sorts first in each of its blocks, followed by the `later` rows by id.
        """
        sort_keys = "cluster", "block", "later", "doc_id"
        rows = rows.sort_by([(name, "ascending") for name in sort_keys])
        doc_ids = rows["doc_id"].to_numpy()
        block_offsets = run_offsets(
            rows["cluster"].to_numpy(), rows["block"].to_numpy()
        )
        block_ids = segment_ids(block_offsets)
        shingles, row_ids = assign_shingle_ids(
            TextBuffer.of(rows["text"]), self.width, block_ids
        )
        sizes = np.bincount(row_ids, minlength=len(rows))
        runs = run_offsets(shingles)
        is_shared = repeat_per_segment(np.diff(runs) > 1, runs)
        shingles = segment_ids(run_offsets(shingles[is_shared]))
        row_ids = row_ids[is_shared]
        bounds = np.searchsorted(block_ids[row_ids], np.arange(len(block_offsets)))
        roots = np.arange(len(rows))
        for (first, last), (start, end) in zip(
            pairwise(block_offsets), pairwise(bounds)
        ):
            if start < end:
                overlap = _intersection_counts(
                    row_ids[start:end] - first, shingles[start:end], last - first
                )
                union = sizes[first:last, None] + sizes[first:last] - overlap
                adjacency = (
                    overlap * self.threshold.denominator
                    >= union * self.threshold.numerator
                )
                roots[first:last] = first + _component_roots(adjacency)
        return pa.table({"doc_id": doc_ids, "root": doc_ids[roots]})


def _intersection_counts(
    holders: np.ndarray, shingles: np.ndarray, count: int
) -> np.ndarray:
    """Count the shingles shared by each pair of `count` texts. Shingle ids must be contiguous."""
    overlap = np.zeros((count, count), np.int64)
    step = max(_MATRIX_CELLS // count, 1)
    for first in range(shingles[0], shingles[-1] + 1, step):
        start, end = np.searchsorted(shingles, [first, first + step])
        incidence = np.zeros((count, shingles[end - 1] + 1 - first), np.float32)
        incidence[holders[start:end], shingles[start:end] - first] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each node of a symmetric adjacency matrix to the smallest node in its component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


@dataclass(frozen=True)
class _ClusterVerifier:
    """Finds verified duplicate groups in candidate clusters of (`doc_id`, `cluster`, `text`)."""

    measure: _JaccardWorker
    block_bytes: int

    def roots(self, members: DataFrame) -> DataFrame:
        """Map each matched `doc_id` to its `root`, the smallest id in its group."""
        members = members.withColumn("load", octet_length("text") + _DOCUMENT_OVERHEAD)
        large_clusters = checkpoint_to_scratch(
            members.groupBy("cluster").agg(self._blocks()).filter("blocks > 1")
        )
        members = flag_matching_keys(members, large_clusters, "cluster", "large")
        single_block = members.filter("NOT large").selectExpr(
            "*", "0 AS block", "NULL AS pivot"
        )
        roots = self._compared(single_block)
        if large_clusters.isEmpty():
            return roots
        subclusters = self._split_by_rare_shingles(
            members.filter("large").drop("large")
        )
        with staged(subclusters) as subclusters:
            return roots.union(self._family_roots(subclusters))

    def _blocks(self, name: str = "blocks", condition: str = "true") -> Column:
        return ceil(expr(f"sum(if({condition}, load, 0))") / self.block_bytes).alias(
            name
        )

    def _compared(self, members: DataFrame) -> DataFrame:
        """Compare the rows within each (`cluster`, `block`). Small blocks share a UDF call."""
        n_calls = math.ceil(
            (members.agg(F.sum("load")).first()[0] or 1) / self.block_bytes
        )
        call_id = pmod(
            xxhash64("cluster") % n_calls + col("block"), lit(n_calls)
        ).alias("call")
        not_pivot = expr("NOT doc_id <=> pivot AS later")
        grouped = members.select(
            call_id, "cluster", "block", not_pivot, "doc_id", "text"
        ).groupBy("call")
        # The closure must not capture `self`, whose methods depend on the rest of the library.
        worker = self.measure
        return grouped.applyInArrow(
            lambda group: worker.roots(group), "doc_id long, root long"
        )

    def _split_by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Split clusters by prefix filtering and score how `typical` each member is.

        Matching documents share at least `needed` shingles, so the rarest of those cannot be among
        either one's `needed` - 1 most frequent. Documents that share only a passage are dropped.
        """
        shingle_sets = members.select("doc_id", "text").mapInArrow(
            self.measure.shingles, "doc_id long, needed long, keys array<long>"
        )
        doc_shingles = shingle_sets.selectExpr(
            "doc_id", "needed", "explode(keys) AS key"
        )
        doc_window = Window.partitionBy("doc_id")
        rank = (
            row_number().over(doc_window.orderBy(desc("count"), "key")).alias("place")
        )
        typicality = (F.sum("count").over(doc_window) / col("needed")).alias("typical")
        with staged(
            doc_shingles.groupBy("key").count().filter("count > 1")
        ) as shared_shingles:
            ranked = join_table(doc_shingles, shared_shingles, "key").select(
                "*", rank, typicality
            )
            with staged(ranked.filter("place >= needed")) as rare_shingles:
                clusters = _cluster_by_shared_keys(
                    rare_shingles.select("doc_id", "key")
                )
                scores = rare_shingles.groupBy("doc_id").agg(
                    F.max("typical").alias("typical")
                )
                clusters = checkpoint_to_scratch(join_table(scores, clusters, "doc_id"))
        return join_table(members.drop("cluster"), clusters, "doc_id")

    def _family_roots(self, members: DataFrame) -> DataFrame:
        pivot = max_by("doc_id", struct("typical", "doc_id")).alias("pivot")
        cluster_stats = checkpoint_to_scratch(
            members.groupBy("cluster").agg(self._blocks(), pivot)
        )
        members = join_table(members, cluster_stats, "cluster")
        block_ids = "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(hash(doc_id), blocks)))"
        edges = checkpoint_to_scratch(
            self._compared(members.selectExpr("*", f"explode({block_ids}) AS block"))
        )

        non_roots = edges.filter("doc_id != root")
        multi_block = join_table(
            members.filter("blocks > 1"), non_roots, "doc_id", "left"
        )
        multi_block = multi_block.withColumn(
            "is_apart", coalesce("root", "doc_id") != col("pivot")
        )
        unmatched_blocks = checkpoint_to_scratch(
            multi_block.groupBy("cluster").agg(self._blocks("apart", "is_apart"))
        )
        if not (unmatched_blocks := unmatched_blocks.filter("apart > 0")).isEmpty():
            edges = edges.union(
                self._compared(
                    _build_block_pairs(
                        join_table(multi_block, unmatched_blocks, "cluster")
                    )
                )
            )
        return connected_components(edges.toDF("a", "b")).select("node", "group_id")


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block of members not connected to the pivot with every block in its cluster."""
    own_block = (
        "if(is_apart, pmod(hash(doc_id), apart), apart + pmod(hash(doc_id), blocks))"
    )
    other_blocks = "sequence(0, apart - 1 + if(is_apart, blocks, 0))"
    paired = members.selectExpr(
        "*", f"{own_block} AS own", f"explode({other_blocks}) AS other"
    )
    return paired.withColumn(
        "block", expr("greatest(own, other) * apart + least(own, other)")
    )
