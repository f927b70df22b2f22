"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes at
cover positions are ranked first. For any two positions, some shift smaller than the period moves
both into the cover, so comparing two suffixes takes only a one-period prefix and two cover ranks,
however long their common prefix is. The remaining suffixes can thus be sorted one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from showledger.llm.arrays import run_offsets, sort_with_indices, repeat_per_segment
from showledger.llm.texts import TextBuffer

# A perfect difference cover: every non-zero residue is the difference of exactly one pair.
PERIOD = 7
DIFFERENCE_COVER = (0, 1, 3)

BUCKET_SUFFIXES = 1 << 15

_MAX_BUCKETS = 32
_SAMPLES_PER_BUCKET = 32

_COVER_MASK = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_COVER_MASK) - 1
_COVER_WINDOWS = np.lib.stride_tricks.sliding_window_view(_COVER_MASK, PERIOD)[:PERIOD]
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_COVER_SHIFT = (_COVER_WINDOWS[:, None] & _COVER_WINDOWS[None]).argmax(axis=2)


class SuffixSorter:
    """Sorts text suffixes, breaking ties by position. Suffixes never cross text boundaries."""

    def __init__(self, texts: TextBuffer):
        self._texts = texts
        self._ends = repeat_per_segment(
            texts.offsets[1:].astype(np.int32), texts.offsets
        )
        self._ranks = self._rank_cover()

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in consecutive, lazily sorted buckets.

        Each bucket holds about `bucket_size` suffixes or 1/32 of the total, whichever is larger.
        """
        n_buckets = min(-(-len(positions) // bucket_size), _MAX_BUCKETS)
        prefix_keys = self._heads(positions)
        if n_buckets > 1:
            sample = positions[
                :: max(len(positions) // (n_buckets * _SAMPLES_PER_BUCKET), 1)
            ]
            sample = self._sorted(sample, self._heads(sample))
            for splitter in sample[np.arange(1, n_buckets) * len(sample) // n_buckets]:
                in_bucket = self._precede(positions, prefix_keys, splitter)
                yield self._sorted(positions[in_bucket], prefix_keys[in_bucket])
                positions = positions[~in_bucket]
                prefix_keys = prefix_keys[~in_bucket]
        yield self._sorted(positions, prefix_keys)

    def _heads(self, positions: np.ndarray) -> np.ndarray:
        """Build prefix sort keys: the first `PERIOD` bytes, then length capped at `PERIOD + 1`."""
        lengths = np.minimum(self._ends[positions] - positions, PERIOD + 1)
        prefixes = self._texts.leading_bytes(positions, np.minimum(lengths, PERIOD))
        return prefixes.byteswap() | lengths.view(np.uint64)

    def _rank_cover(self) -> np.ndarray:
        """Rank the cover suffixes by prefix doubling, re-sorting only those that are still tied."""
        period_starts = np.arange(0, len(self._ends), PERIOD)
        positions = (period_starts[:, None] + DIFFERENCE_COVER).ravel()
        positions = positions[positions < len(self._ends)]
        prefix_keys = self._heads(positions)
        lengths = self._ends[positions] - positions
        tied = np.argsort(prefix_keys)
        keys = prefix_keys[tied]
        output_idx = np.arange(len(tied))
        ranks, depth = np.empty(len(tied), np.int64), 1
        while len(tied):
            runs = run_offsets(keys)
            group_ranks = repeat_per_segment(output_idx[runs[:-1]], runs)
            ranks[tied] = group_ranks
            unresolved = np.flatnonzero(repeat_per_segment(np.diff(runs) > 1, runs))
            tied = tied[unresolved]
            output_idx = output_idx[unresolved]
            next_ranks = ranks.take(tied + depth * len(DIFFERENCE_COVER), mode="clip")
            next_ranks = np.where(lengths[tied] > depth * PERIOD, next_ranks, tied)
            keys, order = sort_with_indices(
                group_ranks[unresolved] * len(ranks) + next_ranks
            )
            tied, depth = tied[order], 2 * depth
        return ranks

    def _tie_breakers(
        self, positions: np.ndarray, shifts: np.ndarray | int
    ) -> np.ndarray:
        """Return the cover rank at each shifted position, or the position for a short suffix."""
        shifted = positions + shifts
        period_idx = shifted // PERIOD
        cover_idx = (
            period_idx * len(DIFFERENCE_COVER)
            + _COVER_INDEX[shifted - period_idx * PERIOD]
        )
        is_short = self._ends[positions] - positions <= PERIOD
        return np.where(is_short, positions, self._ranks.take(cover_idx, mode="clip"))

    def _precede(
        self, positions: np.ndarray, prefix_keys: np.ndarray, splitter: int
    ) -> np.ndarray:
        """Return a mask of the suffixes that sort before the suffix at `splitter`."""
        splitter_key = self._heads(np.array([splitter]))[0]
        is_before = prefix_keys < splitter_key
        tied = np.flatnonzero(prefix_keys == splitter_key)
        shifts = _COMMON_COVER_SHIFT[positions[tied] % PERIOD, splitter % PERIOD]
        splitter_ranks = self._tie_breakers(np.full(len(tied), splitter), shifts)
        is_before[tied] = self._tie_breakers(positions[tied], shifts) < splitter_ranks
        return is_before

    def _sorted(self, positions: np.ndarray, prefix_keys: np.ndarray) -> np.ndarray:
        """Sort by prefix key, resolving ties by counting each suffix's predecessors in its group.

        Each shift orders the suffixes it moves into the cover. A pair of suffixes is compared at
        one shift if their residues differ, and at `len(DIFFERENCE_COVER)` shifts otherwise.
        """
        order = np.argsort(prefix_keys)
        positions = positions[order]
        runs = run_offsets(prefix_keys[order])
        group_starts = repeat_per_segment(runs[:-1], runs)
        residues = positions % PERIOD
        cover_ranks = self._tie_breakers(
            positions, _COMMON_COVER_SHIFT.diagonal()[residues]
        )
        output_idx = group_starts - (len(DIFFERENCE_COVER) - 1) * self._places_within(
            group_starts * PERIOD + residues, cover_ranks
        )
        for shift in range(PERIOD):
            covered = np.flatnonzero(_COVER_MASK[shift:][residues])
            output_idx[covered] += self._places_within(
                group_starts[covered], self._tie_breakers(positions[covered], shift)
            )
        suffixes = np.empty_like(positions)
        suffixes[output_idx] = positions
        return suffixes

    def _places_within(self, groups: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        _, order = sort_with_indices(groups * len(self._ends) + ranks)
        runs = run_offsets(groups[order])
        ranks_in_group = np.empty_like(order)
        ranks_in_group[order] = np.arange(len(order)) - repeat_per_segment(
            runs[:-1], runs
        )
        return ranks_in_group
