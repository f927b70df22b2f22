"""Word shingling and fast similarity sketches of shingle sets.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A shingle is a sequence of `width`
consecutive words. A text with fewer words produces a single shingle containing all of them.
"""

from itertools import pairwise

import numpy as np

from showledger.llm.arrays import (
    GOLDEN_RATIO_64,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    tuple_ranks,
)
from showledger.llm.texts import TextBuffer

_VALUE_BITS = np.uint64(44)
_EMPTY_SENTINEL = np.iinfo(np.uint64).max


def hash_shingles(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    texts = texts.ascii_lower()
    words = texts.words()
    padded, shingle_starts, offsets = _pad_short_texts(
        texts.word_hashes(words), words.offsets, width
    )
    hashes = ngram_hashes(padded, range(width))[shingle_starts]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(hashes, segment_ids(offsets))[:-1]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def assign_shingle_ids(
    texts: TextBuffer, width: int, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text index) pairs as two arrays.

    Ids are exact rather than hash-based. Texts in different `groups` never share a shingle id,
    and earlier groups get smaller ids.
    """
    texts = texts.ascii_lower()
    words = texts.words()
    padded, shingle_starts, offsets = _pad_short_texts(
        texts.word_numbers(words) + 1, words.offsets, width
    )
    text_indices = segment_ids(offsets)
    shingle_ids = tuple_ranks(
        groups[text_indices], *(padded[shingle_starts + i] for i in range(width))
    )
    pairs = np.sort(shingle_ids << 32 | text_indices)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def similarity_sketches(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch per set. Coordinates match with probability equal to Jaccard similarity.

    Based on Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017). In each of the
    first `size` rounds, every element is hashed to a random bin, and each bin keeps the minimum
    value from the earliest round that hit it. Each of the next `size` rounds assigns all elements
    to one fixed bin, which guarantees that every bin is filled. The number of matching coordinates
    obeys Chernoff bounds, as with independent hash functions, but a large set needs only one round.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_SENTINEL)
    set_sizes = np.diff(offsets)
    pending_sets = np.flatnonzero(set_sizes)
    next_round = 0
    while len(pending_sets):
        # Extra rounds do not change the result, so small sets run them in growing batches.
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * size), dtype=np.uint64
        )[:, None]
        elements = hashes[concat_ranges(offsets[pending_sets], set_sizes[pending_sets])]
        round_hashes = mix64(elements + (rounds + np.uint64(1)) * GOLDEN_RATIO_64)
        bins = ((round_hashes >> _VALUE_BITS).view(np.int64) * size) >> (
            64 - int(_VALUE_BITS)
        )
        uses_fixed_bin = rounds[:, 0] >= size
        bins[uses_fixed_bin] = rounds[uses_fixed_bin].view(np.int64) - size
        bins += np.repeat(pending_sets * size, set_sizes[pending_sets])
        values = rounds << _VALUE_BITS | round_hashes & (
            (np.uint64(1) << _VALUE_BITS) - np.uint64(1)
        )
        np.minimum.at(sketches.reshape(-1), bins.ravel(), values.ravel())
        pending_sets = pending_sets[
            (sketches[pending_sets] == _EMPTY_SENTINEL).any(axis=1)
        ]
        next_round = next_round + len(rounds)
    return sketches


def band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` coordinates, seeded with the band index."""
    keys = np.arange(sketches.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys * GOLDEN_RATIO_64 + sketches[:, row::rows_per_band])
    return keys.view(np.int64)


def _pad_short_texts(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad short texts. Return the padded words, shingle starts and per-text shingle offsets."""
    word_counts = np.diff(offsets)
    padded_lengths = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    padded_offsets = lengths_to_offsets(padded_lengths)
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    padded = np.zeros(padded_offsets[-1], words.dtype)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words
    return (
        padded,
        concat_ranges(padded_offsets[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )
