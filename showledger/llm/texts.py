"""Flat byte buffers for text batches, so tasks avoid allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    repeat_per_segment,
)

BATCH_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the UTF-8 bytes of `text`, treating null text as empty."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of the non-null `text` column.

    Unused memory is released to the OS after the last batch.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_chunk_bounds(lengths_to_offsets(lengths), size):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS so that a reused worker does not hold it in later stages."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer allocate from the system pool.
    pa.system_memory_pool().release_unused()


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of a flat array."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Spans:
    """Half-open ranges in a flat array, grouped into rows by `offsets`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(mask: np.ndarray, offsets: np.ndarray) -> Spans:
        """Find the maximal runs of true values in `mask`, split at segment boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, offsets))

    def relative_to(self, offsets: np.ndarray) -> pa.Array:
        """Return a list of (`start`, `end`) structs per row, relative to the start of that row."""
        row_starts = repeat_per_segment(offsets[:-1], self.offsets)
        bounds = [self.starts - row_starts, self.ends - row_starts]
        return list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), self.offsets
        )


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts. The `padded` buffer extends at least eight bytes past the last text."""

    padded: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
        padded = np.zeros(offsets[-1] + 8, np.uint8)
        if offsets[-1]:
            _, offsets_buffer, data_buffer = column.buffers()
            data_start = np.frombuffer(offsets_buffer, np.int64, 1, 8 * column.offset)[
                0
            ]
            padded[:-8] = np.frombuffer(data_buffer, np.uint8, offsets[-1], data_start)
        return TextBuffer(padded, offsets)

    @property
    def data(self) -> np.ndarray:
        """The text bytes, excluding padding."""
        return self.padded[: self.offsets[-1]]

    @property
    def eights(self) -> np.ndarray:
        """A sliding view of the eight bytes at each position as a little-endian uint64."""
        return np.ndarray(self.offsets[-1] + 1, "<u8", self.padded, strides=(1,))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def rows(self, start: int, end: int) -> TextBuffer:
        """Return a zero-copy view of the texts in rows [start, end)."""
        base_offset = self.offsets[start]
        return TextBuffer(
            self.padded[base_offset:], self.offsets[start : end + 1] - base_offset
        )

    def slices(self, size: int = BATCH_BYTES) -> Iterator[tuple[int, TextBuffer]]:
        """Yield (byte offset, chunk) pairs of about `size` bytes without splitting any text."""
        for start, end in iter_chunk_bounds(self.offsets, size):
            yield self.offsets[start], self.rows(start, end)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges, which may overlap."""
        views = pa.LargeListViewArray.from_arrays(
            starts, ends - starts, pa.array(self.data)
        )
        return binary_array(
            views.flatten().to_numpy(), lengths_to_offsets(ends - starts)
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        data = self.data
        return Spans.of((data != 0x20) & ((data < 0x09) | (data > 0x0D)), self.offsets)

    def ascii_lower(self) -> TextBuffer:
        """Return a copy with A-Z converted to lowercase."""
        is_upper = (self.padded >= ord("A")) & (self.padded <= ord("Z"))
        return TextBuffer(
            self.padded + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def spellings(self, words: Spans) -> pa.Array:
        """Return the bytes of each word."""
        bounds = np.append(
            np.column_stack([words.starts, words.ends]), self.offsets[-1]
        )
        return binary_array(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))

    def word_numbers(self, words: Spans) -> np.ndarray:
        """Dictionary-encode the words. Ids are collision-free but local to this buffer."""
        return self.spellings(words).dictionary_encode().indices.to_numpy()

    def leading_bytes(
        self, starts: np.ndarray | slice, n_bytes: np.ndarray | int
    ) -> np.ndarray:
        """Read `n_bytes` bytes (at most eight) from each start as a little-endian integer."""
        return self.eights[starts] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]

    def word_hashes(self, words: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each full word, deterministic across tasks."""
        lengths = words.ends - words.starts
        hashes = (
            self.leading_bytes(words.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, chunk_counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_word_idx), chunk_counts)
        tail_chunks = self.leading_bytes(
            words.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        tail_chunks = mix64(
            tail_chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(chunk_counts)[:-1]
        )
        return mix64(hashes)
