"""Word-level substring deduplication using seed-and-extend matching.

Candidate matches share an anchor n-gram selected by winnowing (Schleimer, Wilkerson and Aiken,
"Winnowing", SIGMOD 2003). All occurrences of an anchor are extended together, one word at a time
in both directions, and split into equivalence classes where their words differ. This finds the
same matches as pairwise extension without being quadratic in the number of occurrences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from showledger.llm.arrays import (
    exceeds_segment_min,
    ngram_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sliding_min,
    sort_with_indices,
    segment_sums,
    tuple_ranks,
)
from showledger.llm.repeats import (
    SHARD_BYTES,
    Fragments,
    concat_fragments,
    remove_repeats,
)
from showledger.llm.texts import Spans, TextBuffer, list_array


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of `min_words` words also found in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    against the original input. The result is exact regardless of `anchor_words` and `shard_bytes`.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    (zero-based, half-open `start` and `end` word offsets) and `kept_text`, the remaining words
    joined by single spaces.

    A null or empty text has no words. Rows with a null `doc_id` are excluded from matching. Rows
    sharing a `doc_id` are processed independently and not deduplicated against each other, and
    repetition within a text does not count as a duplicate. Texts are never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("min_words and anchor_words must be positive.")
    deduped_df = remove_repeats(
        docs, _WordWindows(min_words, min(anchor_words, min_words)), shard_bytes
    )
    return deduped_df.withColumn("kept_text", col("kept_text").cast("string"))


@dataclass(frozen=True)
class _WordWindows:
    length: int
    anchor: int

    result_columns = (
        "n_words long, n_removed long, spans array<struct<start: long, end: long>>,"
        " kept_text binary"
    )

    @property
    def reach(self) -> int:
        """Number of words in a window outside its anchor."""
        return self.length - self.anchor

    def fragments(self, texts: TextBuffer) -> Fragments:
        chunk_fragments = []
        for chunk_offset, chunk in texts.slices():
            words = chunk.words()
            window_starts = self._window_starts(words)
            anchors = sliding_min(self._grams(chunk, words), self.reach + 1)[
                window_starts
            ]
            runs = run_offsets(anchors, segment_ids(words.offsets)[window_starts])
            starts = words.starts[window_starts[runs[:-1]]]
            ends = words.ends[window_starts[runs[1:] - 1] + self.length - 1]
            chunk_fragments.append(
                Fragments(
                    starts + chunk_offset, ends + chunk_offset, anchors[runs[:-1]]
                )
            )
        return concat_fragments(chunk_fragments)

    def unanchored(self) -> "_WordWindows":
        return _WordWindows(self.length, self.length)

    def repeated(
        self, texts: TextBuffer, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        word_ids = texts.word_numbers(words)
        seeds = self._seeds(texts, words)
        seed_rows = segment_ids(words.offsets)[seeds]
        anchor_ranks = tuple_ranks(
            *(word_ids[seeds + step] for step in range(self.anchor))
        )

        # Seeds have equal `left_ranks[n]` if they match on the anchor and the n words before it.
        left_ranks = [anchor_ranks]
        right_ranks = [anchor_ranks]
        for step in range(self.reach):
            left_idx = seeds - 1 - step
            right_idx = seeds + self.anchor + step
            left_ranks.append(
                tuple_ranks(left_ranks[-1], word_ids.take(left_idx, mode="clip"))
            )
            right_ranks.append(
                tuple_ranks(right_ranks[-1], word_ids.take(right_idx, mode="clip"))
            )

        duplicate_starts = []
        for n_left in range(self.reach + 1):
            starts = seeds - n_left
            in_bounds = (starts >= words.offsets[seed_rows]) & (
                starts + self.length <= words.offsets[seed_rows + 1]
            )
            match_keys = (
                left_ranks[n_left] * len(seeds) + right_ranks[self.reach - n_left]
            )
            match_keys, order = sort_with_indices(match_keys[in_bounds])
            is_duplicate = exceeds_segment_min(
                doc_ids[seed_rows[in_bounds][order]], run_offsets(match_keys)
            )
            duplicate_starts.append(starts[in_bounds][order][is_duplicate])
        starts = np.concatenate(duplicate_starts)
        return words.starts[starts], words.ends[starts + self.length - 1]

    def remove(
        self, texts: TextBuffer, duplicate_mask: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        words = texts.words()
        is_removed = duplicate_mask[words.starts]
        n_words = np.diff(words.offsets)
        n_removed = segment_sums(is_removed, words.offsets)
        kept_words = Spans(
            words.starts[~is_removed],
            words.ends[~is_removed],
            lengths_to_offsets(n_words - n_removed),
        )
        return {
            "n_words": n_words,
            "n_removed": n_removed,
            "spans": Spans.of(is_removed, words.offsets).relative_to(words.offsets),
            "kept_text": pc.binary_join(
                list_array(texts.spellings(kept_words), kept_words.offsets), b" "
            ),
        }

    def _grams(self, texts: TextBuffer, words: Spans) -> np.ndarray:
        return ngram_hashes(texts.word_hashes(words), range(self.anchor))

    def _window_starts(self, words: Spans) -> np.ndarray:
        return concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - self.length + 1, 0)
        )

    def _seeds(self, texts: TextBuffer, words: Spans) -> np.ndarray:
        """Return anchor start positions, selecting the leftmost minimum-hash n-gram per window."""
        hashes = self._grams(texts, words)
        packed_keys = (hashes >> np.uint64(33)).view(np.int64) << 32 | np.arange(
            len(hashes)
        )
        seeds = (
            sliding_min(packed_keys, self.reach + 1)[self._window_starts(words)]
            & 0xFFFFFFFF
        )
        return seeds[run_offsets(seeds)[:-1]]
