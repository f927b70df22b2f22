"""Spark plan that finds every text window that also occurs in an earlier document.

Each window selects an *anchor* within itself based only on its content, so identical windows select
identical anchors. Consecutive windows with the same anchor form a *fragment*. There are three steps:

1. Count anchors across the corpus. An anchor found in only one document cannot yield a duplicate.
2. Shuffle the fragments of the remaining anchors into buckets by anchor and compare their text.
3. Join the duplicate spans back to their documents.

Hashes only select candidates for comparison, so a collision costs time but never changes the
result. Documents are shuffled into shards once, and all three steps reuse that shuffle.

To avoid bucket skew from common passages, each shard emits identical texts and fragments only for
the earliest document, and the windows of a hot anchor are repartitioned by their full content.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, when, xxhash64

from showledger.llm.arrays import (
    merge_overlapping_intervals,
    mix64,
    lengths_to_offsets,
    iter_chunk_bounds,
    run_offsets,
    sort_with_indices,
    repeat_per_segment,
    segment_sums,
)
from showledger.llm.parcels import pack, unpack
from showledger.llm.texts import TextBuffer, binary_array, select_id_and_bytes
from showledger.operators.joins import flag_matching_keys
from showledger.sources.scratch import checkpoint_to_scratch, staged

SHARD_BYTES = 8 << 20

_ROW_OVERHEAD_BYTES = 16
_LOAD_BYTES = 256
_COMPARE_CHUNK_BYTES = 1 << 18

_ANCHOR_SCHEMA = "shard long, bucket long, keys binary, loads binary, several binary"
_SHARED_KEY_SCHEMA = "shard long, bucket long, keys binary, hot binary"
_FRAGMENT_SCHEMA = (
    "shard long, bucket long, lanes binary, doc_ids binary, starts binary, lengths binary,"
    " text binary"
)
_REPEAT_SCHEMA = "shard long, starts binary, lengths binary"


class Fragments(NamedTuple):
    """Byte ranges, each with the hash of the anchor shared by all of its windows."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray) -> "Fragments":
        """Select fragments by index array or boolean mask."""
        return Fragments(*(field[selector] for field in self))


def concat_fragments(parts: list[Fragments]) -> Fragments:
    """Concatenate a possibly empty list of `Fragments`."""
    empty = Fragments(
        np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    )
    return Fragments(*map(np.concatenate, zip(empty, *parts)))


class Windows(Protocol):
    """Strategy for defining windows, comparing them and handling duplicates."""

    result_columns: str

    def fragments(self, texts: TextBuffer) -> Fragments:
        """Return fragments that together cover every window of the texts."""

    def unanchored(self) -> "Windows":
        """Return a variant in which each window is its own anchor."""

    def repeated(
        self, texts: TextBuffer, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of windows that also occur in a text with a smaller id."""

    def remove(
        self, texts: TextBuffer, duplicate_mask: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Build the result columns from a mask of the bytes covered by duplicate windows."""


def remove_repeats(
    docs: DataFrame, windows: Windows, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Deduplicate windows and return each row's `doc_id` with the result columns of `windows`.

    Task memory is a small multiple of `shard_bytes`, or of the longest text. The corpus size is
    computed eagerly; the rest is one lazy, deterministic plan that Spark can recompute.
    """
    sharded_df, num_shards = _assign_shards(select_id_and_bytes(docs), shard_bytes)
    worker = _DedupWorker(
        windows, math.ceil(num_shards / 2), hot_load=shard_bytes // _LOAD_BYTES
    )

    def group_by(df: DataFrame, key: str):
        # Fresh attribute ids allow a DataFrame to be cogrouped with one derived from it.
        return df.toDF(*df.columns).groupBy(key)

    anchors_df = group_by(sharded_df, "shard").applyInArrow(
        lambda shard: worker.anchors(shard), _ANCHOR_SCHEMA
    )
    shared_keys_df = group_by(anchors_df, "bucket").applyInArrow(
        lambda bucket: worker.shared(bucket), _SHARED_KEY_SCHEMA
    )
    shards_with_keys = group_by(sharded_df, "shard").cogroup(
        group_by(shared_keys_df, "shard")
    )
    fragments_df = shards_with_keys.applyInArrow(
        lambda shard, keys: worker.fragments(shard, keys), _FRAGMENT_SCHEMA
    )
    spans_df = group_by(fragments_df, "bucket").applyInArrow(
        lambda bucket: worker.repeats(bucket), _REPEAT_SCHEMA
    )
    shards_with_spans = group_by(sharded_df, "shard").cogroup(
        group_by(spans_df, "shard")
    )
    return shards_with_spans.applyInArrow(
        lambda shard, spans: worker.results(shard, spans),
        f"doc_id long, {windows.result_columns}",
    )


def _assign_shards(texts_df: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the texts with a `shard` column, and the number of shards.

    Identical texts share a shard, unless their total size would skew it. Those are salted by id.
    """
    keyed_df = texts_df.withColumn("key", xxhash64("text"))
    sizes_df = keyed_df.groupBy("key").agg(
        F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    )
    with staged(sizes_df) as sizes_df:
        num_shards = math.ceil(
            (sizes_df.agg(F.sum("size")).first()[0] or 1) / shard_bytes
        )
        hot_keys_df = checkpoint_to_scratch(
            sizes_df.filter(col("size") > shard_bytes // 8)
        )
    salted_hash = xxhash64("key", when(col("crowded"), col("doc_id")))
    flagged_df = flag_matching_keys(keyed_df, hot_keys_df, "key", "crowded")
    return (
        flagged_df.select(
            "doc_id", "text", pmod(salted_hash, lit(num_shards)).alias("shard")
        ),
        num_shards,
    )


def _has_earlier_copy(values: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    encoded = values.dictionary_encode()
    value_ids = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), 2**63 - 1)
    np.minimum.at(min_doc_ids, value_ids, doc_ids)
    return doc_ids > min_doc_ids[value_ids]


class _Shard:
    """A shard's rows in deterministic order, so that byte offsets are stable across steps.

    The `texts` to compare come first, then their exact duplicates (`copies`), in which every
    window is a duplicate, and finally the rows with a null id.
    """

    def __init__(self, rows: pa.Table):
        self.number = rows["shard"][0].as_py()
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = rows["doc_id"].drop_null().to_numpy()
        is_duplicate = _has_earlier_copy(
            rows["text"].combine_chunks()[: len(doc_ids)], doc_ids
        )
        rows = rows.take(
            np.r_[np.argsort(is_duplicate, kind="stable"), len(doc_ids) : len(rows)]
        )
        self.all_ids = rows["doc_id"]
        self.all_texts = TextBuffer.of(rows["text"])
        self.doc_ids = doc_ids[~is_duplicate]
        self.texts = self.all_texts.rows(0, len(self.doc_ids))
        self.copies = self.all_texts.rows(len(self.doc_ids), len(doc_ids))

    def ids_of(self, fragments: Fragments) -> np.ndarray:
        return self.doc_ids[self.texts.rows_at(fragments.starts)]

    def split_copies(self, fragments: Fragments) -> tuple[Fragments, Fragments]:
        """Split fragments into originals and those also in an earlier document of this shard."""
        fragment_texts = self.texts.cut(fragments.starts, fragments.ends)
        is_duplicate = _has_earlier_copy(fragment_texts, self.ids_of(fragments))
        return fragments.take(~is_duplicate), fragments.take(is_duplicate)


@dataclass(frozen=True)
class _DedupWorker:
    windows: Windows
    buckets: int
    hot_load: int

    def anchors(self, rows: pa.Table) -> pa.Table:
        """Aggregate a shard by anchor: its text volume and whether it is in multiple documents."""
        shard = _Shard(rows)
        fragments = self.windows.fragments(shard.texts)
        codes, order = sort_with_indices(self._codes(fragments))
        offsets = run_offsets(codes)
        doc_ids = shard.ids_of(fragments)[order]
        loads = segment_sums(
            (fragments.ends - fragments.starts)[order] // _LOAD_BYTES + 1, offsets
        )
        in_multiple_docs = doc_ids[offsets[:-1]] != doc_ids[offsets[1:] - 1]
        codes = codes[offsets[:-1]]
        return pack(
            {"shard": shard.number, "bucket": codes >> 32},
            {
                "keys": codes.astype(np.uint32),
                "loads": loads.astype(np.uint32),
                "several": in_multiple_docs,
            },
        )

    def shared(self, packed_anchors: pa.Table) -> pa.Table:
        """Return, for each shard, its anchors in this bucket that occur in multiple documents."""
        unpacked = unpack(packed_anchors, keys=np.uint32, loads=np.uint32, several=bool)
        keys, order = sort_with_indices(unpacked["keys"])
        offsets = run_offsets(keys)
        is_shared, is_hot = np.empty((2, len(keys)), bool)
        is_shared[order] = repeat_per_segment(np.diff(offsets) > 1, offsets)
        is_hot[order] = repeat_per_segment(
            segment_sums(unpacked["loads"][order], offsets) > self.hot_load, offsets
        )
        is_shared |= unpacked["several"]
        return pack(
            {
                "shard": unpacked["shard"][is_shared],
                "bucket": unpacked["bucket"][is_shared],
            },
            {"keys": unpacked["keys"][is_shared], "hot": is_hot[is_shared]},
        )

    def fragments(self, rows: pa.Table, packed_keys: pa.Table) -> pa.Table:
        """Return a shard's fragments with shared anchors, keyed by comparison bucket."""
        shard = _Shard(rows)
        unpacked = unpack(packed_keys, keys=np.uint32, hot=bool)
        shared_codes = unpacked["bucket"] << 32 | unpacked["keys"]
        fragments = self.windows.fragments(shard.texts)
        originals, duplicates = shard.split_copies(
            fragments.take(self._among(fragments, shared_codes))
        )
        is_hot = self._among(originals, shared_codes[unpacked["hot"]])
        candidates = [self._addressed(shard, originals.take(~is_hot))]
        known_duplicates = [duplicates]
        hot_fragments = originals.take(is_hot)
        for chunk_start, chunk_end in iter_chunk_bounds(
            lengths_to_offsets(hot_fragments.ends - hot_fragments.starts),
            _COMPARE_CHUNK_BYTES,
        ):
            windows = self._single_windows(
                shard, hot_fragments.take(np.arange(chunk_start, chunk_end))
            )
            originals, duplicates = shard.split_copies(windows)
            candidates.append(self._addressed(shard, originals))
            known_duplicates.append(duplicates)
        return pa.concat_tables(
            [
                *candidates,
                self._settled(
                    shard, concat_fragments(known_duplicates), candidates[0].schema
                ),
            ]
        )

    def repeats(self, packed_fragments: pa.Table) -> pa.Table:
        """Return the duplicate spans among a bucket's fragments, keyed by source shard."""
        if packed_fragments["bucket"][0].as_py() < 0:
            return packed_fragments.select(["shard", "starts", "lengths"])
        unpacked = unpack(
            packed_fragments,
            lanes=np.uint8,
            doc_ids=np.int64,
            starts="u4",
            lengths="u4",
        )
        fragment_texts = binary_array(
            TextBuffer.of(packed_fragments["text"]).data,
            lengths_to_offsets(unpacked["lengths"]),
        )
        sub_buckets, order = sort_with_indices(unpacked["lanes"])
        bounds, spans = run_offsets(sub_buckets), []
        # Equal anchors share a sub-bucket (`lanes`), so sub-buckets can be processed in chunks.
        for chunk_start, chunk_end in iter_chunk_bounds(
            lengths_to_offsets(unpacked["lengths"][order])[bounds], _COMPARE_CHUNK_BYTES
        ):
            indices = order[bounds[chunk_start] : bounds[chunk_end]]
            texts = TextBuffer.of(fragment_texts.take(indices))
            starts, ends = merge_overlapping_intervals(
                *self.windows.repeated(texts, unpacked["doc_ids"][indices])
            )
            span_rows = texts.rows_at(starts)
            base_offsets = (
                unpacked["starts"][indices[span_rows]] - texts.offsets[span_rows]
            )
            spans.append(
                (
                    unpacked["shard"][indices[span_rows]],
                    starts + base_offsets,
                    ends - starts,
                )
            )
        shard_ids, starts, lengths = map(np.concatenate, zip(*spans))
        shard_ids, order = sort_with_indices(shard_ids)
        fields = {
            "starts": starts[order].astype("u4"),
            "lengths": lengths[order].astype("u4"),
        }
        return pack({"shard": shard_ids}, fields)

    def results(self, rows: pa.Table, packed_spans: pa.Table) -> pa.Table:
        """Build a shard's result rows from its duplicate spans."""
        shard = _Shard(rows)
        unpacked = unpack(packed_spans, starts="u4", lengths="u4")
        duplicates = self.windows.fragments(shard.copies)
        base_offset = shard.texts.offsets[-1]
        starts, ends = merge_overlapping_intervals(
            np.r_[unpacked["starts"], base_offset + duplicates.starts],
            np.r_[
                unpacked["starts"] + unpacked["lengths"], base_offset + duplicates.ends
            ],
        )
        bounds = np.r_[
            0, np.column_stack([starts, ends]).ravel(), shard.all_texts.offsets[-1]
        ]
        duplicate_mask = repeat_per_segment(np.arange(len(bounds) - 1) % 2 == 1, bounds)
        return pa.table(
            {"doc_id": shard.all_ids}
            | self.windows.remove(shard.all_texts, duplicate_mask)
        )

    def _codes(self, fragments: Fragments) -> np.ndarray:
        """Encode each anchor with its bucket in the high 32 bits and a hash in the low 32 bits."""
        hashes = mix64(fragments.anchors)
        bucket = (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        return bucket.view(np.int64) << 32 | hashes.astype(np.uint32)

    def _among(self, fragments: Fragments, codes: np.ndarray) -> np.ndarray:
        return pc.is_in(self._codes(fragments), pa.array(codes)).to_numpy(
            zero_copy_only=False
        )

    def _single_windows(self, shard: _Shard, fragments: Fragments) -> Fragments:
        texts = TextBuffer.of(shard.texts.cut(fragments.starts, fragments.ends))
        starts, ends, anchors = self.windows.unanchored().fragments(texts)
        base_offsets = (fragments.starts - texts.offsets[:-1])[texts.rows_at(starts)]
        return Fragments(starts + base_offsets, ends + base_offsets, anchors)

    def _addressed(self, shard: _Shard, fragments: Fragments) -> pa.Table:
        codes = self._codes(fragments)
        buckets, order = sort_with_indices(codes >> 32)
        fragments = fragments.take(order)
        fields = {
            "lanes": codes[order].astype(np.uint8),
            "doc_ids": shard.ids_of(fragments),
            "starts": fragments.starts.astype("u4"),
            "lengths": (fragments.ends - fragments.starts).astype("u4"),
            "text": TextBuffer.of(shard.texts.cut(fragments.starts, fragments.ends)),
        }
        return pack({"shard": shard.number, "bucket": buckets}, fields)

    def _settled(
        self, shard: _Shard, duplicates: Fragments, schema: pa.Schema
    ) -> pa.Table:
        """Pack known duplicate spans under a negative bucket id, which bypasses comparison."""
        starts, ends = merge_overlapping_intervals(duplicates.starts, duplicates.ends)
        packed_row = {
            "shard": shard.number,
            "bucket": -1 - shard.number,
            "starts": starts.astype("u4").tobytes(),
            "lengths": (ends - starts).astype("u4").tobytes(),
        }
        return pa.Table.from_pylist([packed_row], schema)
