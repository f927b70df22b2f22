"""Byte-level substring deduplication using suffix arrays.

Suffixes that share their first `min_bytes` bytes are adjacent in a suffix array. Spark partitions
the suffixes so that each such group lands in one task, and prunes those that provably have no
match in another document. Each task sorts its suffixes blockwise and scans for runs of matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from showledger.llm.arrays import (
    exceeds_segment_min,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sliding_min,
    repeat_per_segment,
    segment_sums,
)
from showledger.llm.repeats import (
    SHARD_BYTES,
    Fragments,
    concat_fragments,
    remove_repeats,
)
from showledger.llm.suffix_array import SuffixSorter
from showledger.llm.texts import Spans, TextBuffer, binary_array

_HASH_CHUNK_BYTES = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    anchor_bytes: int = 24,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_bytes` bytes also found in a document with a smaller `doc_id`.

    Texts are encoded as UTF-8. Duplicates are detected against the original input and never cross
    document boundaries. The result is exact regardless of `anchor_bytes` and `shard_bytes`.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    (zero-based, half-open `start` and `end` byte offsets) and `kept_bytes`, which is binary because
    a span may start or end inside a multi-byte character.

    Null text is treated as empty. Rows with a null `doc_id` are excluded from matching. Rows
    sharing a `doc_id` are processed independently and not deduplicated against each other, and
    repetition within a text does not count as a duplicate. Texts are never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    if min(min_bytes, anchor_bytes) < 1:
        raise ValueError("min_bytes and anchor_bytes must be positive.")
    return remove_repeats(
        docs, _ByteWindows(min_bytes, min(anchor_bytes, min_bytes)), shard_bytes
    )


def _chunk_starts(length: int) -> list[int]:
    """Return the offsets of eight-byte reads that cover a string without overrunning it."""
    return [*range(0, length - 8, 8), max(length - 8, 0)]


@dataclass(frozen=True)
class _ByteWindows:
    length: int
    anchor: int

    result_columns = (
        "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>,"
        " kept_bytes binary"
    )

    def fragments(self, texts: TextBuffer) -> Fragments:
        n_windows = texts.offsets[-1] - self.length + 1
        # Also split fragments where windows start or stop crossing a text boundary.
        boundaries = np.sort(np.r_[texts.offsets, texts.offsets - self.length + 1])
        chunk_fragments = []
        for chunk_start in range(0, n_windows, _HASH_CHUNK_BYTES):
            chunk_end = min(chunk_start + _HASH_CHUNK_BYTES, n_windows)
            anchors = self._anchors(texts, chunk_start, chunk_end)
            is_boundary = np.r_[True, anchors[1:] != anchors[:-1], True]
            is_boundary[
                boundaries[
                    slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))
                ]
                - chunk_start
            ] = True
            runs = np.flatnonzero(is_boundary)
            starts = chunk_start + runs[:-1]
            ends = chunk_start + runs[1:] - 1 + self.length
            in_bounds = ends <= texts.offsets[texts.rows_at(starts) + 1]
            chunk_fragments.append(
                Fragments(starts, ends, anchors[runs[:-1]]).take(in_bounds)
            )
        return concat_fragments(chunk_fragments)

    def unanchored(self) -> "_ByteWindows":
        return _ByteWindows(self.length, self.length)

    def repeated(
        self, texts: TextBuffer, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        window_counts = np.maximum(np.diff(texts.offsets) - self.length + 1, 0)
        suffixes = []
        boundary_masks = [[True]]
        prev_suffix = np.empty(0, np.int64)
        for bucket in SuffixSorter(texts).buckets(
            concat_ranges(texts.offsets[:-1], window_counts)
        ):
            adjacent_suffixes = np.r_[prev_suffix, bucket]
            suffixes.append(bucket.astype(np.int32))
            boundary_masks.append(self._differ(texts, adjacent_suffixes))
            prev_suffix = adjacent_suffixes[-1:]
        suffixes = np.concatenate(suffixes)
        runs = np.flatnonzero(np.concatenate([*boundary_masks, [True]]))
        starts = suffixes[
            exceeds_segment_min(
                repeat_per_segment(doc_ids, texts.offsets)[suffixes], runs
            )
        ]
        return starts, starts + self.length

    def remove(
        self, texts: TextBuffer, duplicate_mask: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        spans = Spans.of(duplicate_mask, texts.offsets)
        n_bytes = np.diff(texts.offsets)
        n_removed = segment_sums(spans.ends - spans.starts, spans.offsets)
        return {
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": spans.relative_to(texts.offsets),
            "kept_bytes": binary_array(
                texts.data[~duplicate_mask], lengths_to_offsets(n_bytes - n_removed)
            ),
        }

    def _anchors(self, texts: TextBuffer, start: int, end: int) -> np.ndarray:
        """Return the minimum n-gram hash of each window starting in [start, end)."""
        chunk_size = min(self.anchor, 8)
        chunk_hashes = mix64(
            texts.leading_bytes(
                slice(start, end + self.length - chunk_size), chunk_size
            )
        )
        anchor_hashes = ngram_hashes(chunk_hashes, _chunk_starts(self.anchor))
        return sliding_min(anchor_hashes, self.length - self.anchor + 1)

    def _differ(self, texts: TextBuffer, suffixes: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent suffixes differs in its first `length` bytes."""
        differs = np.zeros(max(len(suffixes) - 1, 0), bool)
        for offset in _chunk_starts(self.length):
            chunks = texts.leading_bytes(suffixes + offset, self.length)
            differs |= chunks[1:] != chunks[:-1]
        return differs
