"""NumPy helpers for code that runs on executors.

A ragged array is stored as a flat array of values plus `offsets`, which holds the start index of
each segment followed by the total length.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, shifts: Iterable[int]) -> np.ndarray:
    """Compute an n-gram hash per position by combining the hashes at the given `shifts` from it."""
    shifts = list(shifts)
    num_ngrams = max(len(hashes) - max(shifts), 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for shift in shifts:
        ngrams += hashes[shift : shift + num_ngrams]
        ngrams *= GOLDEN_RATIO_64
    return ngrams


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def repeat_per_segment(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Repeat each segment's value once for every element in that segment."""
    return np.repeat(values, np.diff(offsets))


def exceeds_segment_min(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of elements greater than their segment's minimum. Segments must be nonempty."""
    return values > repeat_per_segment(
        np.minimum.reduceat(values, offsets[:-1]), offsets
    )


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Pack key and index into one integer, as a plain sort is several times faster than `argsort`.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def tuple_ranks(*columns: np.ndarray) -> np.ndarray:
    """Return zero-based dense ranks of rows. Columns must hold integers between 0 and 2**31."""
    keys = np.zeros(len(columns[0]), np.int64)
    upper_bound = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if upper_bound * radix >= 1 << 63:
            keys, upper_bound = _dense_ranks(keys), len(keys)
        keys = keys * radix + column
        upper_bound = upper_bound * radix
    return _dense_ranks(keys)


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    sorted_keys, order = sort_with_indices(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = segment_ids(run_offsets(sorted_keys))
    return ranks


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def merge_overlapping_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open intervals and merge overlapping ones. Adjacent intervals stay separate."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield segment index ranges of at most `chunk_size` elements, excluding their last segment."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())
