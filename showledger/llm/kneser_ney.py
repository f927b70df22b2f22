"""Interpolated Kneser-Ney bigram models for two text classes, plus a shared model of both.

A bigram backs off to its last word, and a word to its stem (its first four bytes). Following
Kneser and Ney, the lower levels use continuation counts instead of frequencies: a word counts once
per distinct preceding word, and a stem once per distinct word that starts with it. Duplicate
passages therefore do not affect these levels, and an unseen inflection of a known word gets
probability from its stem. Each class's stem level backs off to the shared counts.

The models are stored as a Spark table of counts that grows with the corpus. A task builds
`LanguageModels` from either the whole table or only the entries its texts need.
"""

from dataclasses import dataclass
from enum import IntEnum, auto

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from showledger.llm.arrays import mix64, segment_ids
from showledger.llm.texts import Spans, TextBuffer
from showledger.sources.scratch import checkpoint_to_scratch, staged

MODELS = ("ordinary", "toxic", "shared")

# Larger than the usual discounts, because counts of one or two within a class are mostly noise.
BIGRAM_DISCOUNT = 3
WORD_DISCOUNT = 1
STEM_DISCOUNT = 2

_STEM_BYTES = 4
_UNSEEN_STEM_COUNT = 100_000

# SQL equivalent of `_bigram_keys`.
_BIGRAM_KEY_SQL = "(shiftleft(previous, 32) | shiftrightunsigned(previous, 32)) ^ word"


class Level(IntEnum):
    """The type of count stored in an entry. Totals (`ALL_WORDS` onward) use key 0."""

    BIGRAM_SURPLUS = auto()
    CONTEXT_SURPLUS = auto()
    CONTEXT = auto()
    FREED_BY_CONTEXT = auto()
    WORD = auto()
    STEM = auto()
    ALL_WORDS = auto()
    FREED_BY_WORDS = auto()
    ALL_STEMS = auto()
    FREED_BY_STEMS = auto()
    STEM_KINDS = auto()


@dataclass(frozen=True)
class Bigrams:
    """The distinct bigrams of each text in a batch, stored as word keys with per-text offsets.

    A key is the word's stem followed by 32 bits of its hash. Key 0 is the start-of-text context.
    """

    previous: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(strings: pa.Array) -> "Bigrams":
        """Extract bigrams after lowercasing and tokenizing on whitespace and punctuation."""
        texts = TextBuffer.of(pc.utf8_lower(strings))
        spans = Spans.of(_word_byte_mask(texts), texts.offsets)
        stems = texts.leading_bytes(
            spans.starts, np.minimum(spans.ends - spans.starts, _STEM_BYTES)
        )
        words = (
            stems << np.uint64(32) | texts.word_hashes(spans) >> np.uint64(32)
        ).view(np.int64)
        previous = np.r_[0, words]
        previous[spans.offsets] = 0
        previous = previous[:-1]
        # Deduplicate bigrams within each text, since a repeated line adds no new evidence.
        bigram_hashes = mix64(_bigram_keys(previous, words).view(np.uint64)).view(
            np.int64
        )
        unique_idx = np.flatnonzero(
            ~pd.Index(bigram_hashes ^ segment_ids(spans.offsets)).duplicated()
        )
        return Bigrams(
            previous[unique_idx],
            words[unique_idx],
            np.searchsorted(unique_idx, spans.offsets),
        )

    def entry_keys(self) -> np.ndarray:
        """Return the keys of all model entries needed to score these bigrams."""
        bigram_keys = _bigram_keys(self.previous, self.words)
        return pd.unique(np.r_[0, self.words >> 32, self.words, bigram_keys])


def _word_byte_mask(texts: TextBuffer) -> np.ndarray:
    data = texts.data
    mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # UTF-8 lead byte C2 starts Latin-1 punctuation; E2 starts general punctuation and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def estimate(counts: DataFrame) -> DataFrame:
    """Compute model entries from bigram counts keyed by (`previous`, `word`).

    Every other column holds one model's counts and is returned alongside `level` and `key`. Counts
    at or below the discount only contribute backoff weight, so those entries are pruned without
    changing the models' probabilities.
    """
    model_cols = counts.drop("previous", "word").columns
    indicator_sql = "least({}, 1)"
    discounted_sql = f"greatest({{}} - {BIGRAM_DISCOUNT}, 0)"
    bigram_aggs = {
        Level.BIGRAM_SURPLUS: (_BIGRAM_KEY_SQL, discounted_sql),
        Level.CONTEXT_SURPLUS: ("previous", discounted_sql),
        Level.CONTEXT: ("previous", "{}"),
        Level.WORD: ("word", indicator_sql),
    }
    context_aggs = {
        Level.CONTEXT: ("key", f"if(level = {Level.CONTEXT:d}, {{0}}, 0)"),
        Level.FREED_BY_CONTEXT: (
            "key",
            f"if(level = {Level.CONTEXT:d}, {{0}}, -{{0}})",
        ),
    }
    word_aggs = {
        Level.STEM: ("shiftright(key, 32)", indicator_sql),
        Level.ALL_WORDS: ("0L", "{}"),
        Level.FREED_BY_WORDS: ("0L", f"least({{}}, {WORD_DISCOUNT})"),
    }
    stem_aggs = {
        Level.ALL_STEMS: ("0L", "{}"),
        Level.FREED_BY_STEMS: ("0L", f"least({{}}, {STEM_DISCOUNT})"),
        Level.STEM_KINDS: ("0L", indicator_sql),
    }
    with staged(_aggregate_levels(counts, model_cols, bigram_aggs)) as upper_levels:
        words = _filter_level(upper_levels, Level.WORD)
        discounted_contexts = _filter_level(upper_levels, Level.CONTEXT_SURPLUS)
        contexts = (
            _filter_level(upper_levels, Level.CONTEXT)
            .join(discounted_contexts, "key", "left_semi")
            .unionByName(discounted_contexts)
        )
        lower_levels = _aggregate_levels(words, model_cols, word_aggs)
        entries = (
            _filter_level(upper_levels, Level.BIGRAM_SURPLUS)
            .union(_aggregate_levels(contexts, model_cols, context_aggs))
            .union(words.where(greatest(*model_cols) > WORD_DISCOUNT))
            .union(lower_levels)
            .union(
                _aggregate_levels(
                    _filter_level(lower_levels, Level.STEM), model_cols, stem_aggs
                )
            )
        )
        float_cols = [col(name).cast("float") for name in model_cols]
        return checkpoint_to_scratch(
            entries.select(col("level").cast("byte"), "key", *float_cols)
        )


def _filter_level(entries: DataFrame, level: Level) -> DataFrame:
    return entries.where(f"level = {level:d}")


def _aggregate_levels(
    rows: DataFrame, model_cols: list[str], level_aggs: dict[Level, tuple[str, str]]
) -> DataFrame:
    """Aggregate several levels in one shuffle, given each level's SQL key and value template."""
    stack_rows = [
        ", ".join([f"{level:d}", key_sql, *map(value_template.format, model_cols)])
        for level, (key_sql, value_template) in level_aggs.items()
    ]
    stacked = rows.selectExpr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
    stacked = stacked.toDF("level", "key", *model_cols).where(
        greatest(*map(F.abs, model_cols)) > 0
    )
    return stacked.groupBy("level", "key").agg(
        *[F.sum(name).alias(name) for name in model_cols]
    )


class _LookupTable:
    """Numeric rows indexed by 64-bit key, with a final default row for missing keys."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray):
        self._keys = pd.Index(keys)
        self._rows = rows.astype(np.float32, copy=False)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._rows.take(self._keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class LanguageModels:
    """Lookup tables of the interpolation terms for the three `MODELS`."""

    by_stem: _LookupTable
    by_word: _LookupTable
    by_bigram: _LookupTable
    by_context: _LookupTable

    @staticmethod
    def of(entries: pa.Table) -> "LanguageModels":
        """Build models from the output of `estimate`, optionally filtered to `entry_keys`."""

        def sum_level(level: Level) -> np.ndarray:
            return _level_counts(entries, level)[1].sum(axis=0)

        stems, counts = _level_counts(entries, Level.STEM)
        stem_probs = _discounted_probabilities(
            counts, STEM_DISCOUNT, sum_level(Level.ALL_STEMS)
        )
        backoff_mass = _backoff_weight(
            sum_level(Level.FREED_BY_STEMS), sum_level(Level.ALL_STEMS)
        )
        shared_probs = stem_probs[:, -1:] + backoff_mass[-1] / (
            sum_level(Level.STEM_KINDS)[-1] + 1 + _UNSEEN_STEM_COUNT
        )
        # Split each stem's probability evenly among its known words and one unknown word.
        by_stem = np.hstack(
            [stem_probs[:, :-1] + backoff_mass[:-1] * shared_probs, shared_probs]
        ) / (counts[:, -1:] + 1)
        by_stem *= _backoff_weight(
            sum_level(Level.FREED_BY_WORDS), sum_level(Level.ALL_WORDS)
        )

        words, counts = _level_counts(entries, Level.WORD)
        by_word = _discounted_probabilities(
            counts, WORD_DISCOUNT, sum_level(Level.ALL_WORDS)
        )

        contexts, backoff_mass = _level_counts(entries, Level.FREED_BY_CONTEXT)
        count_keys, counts = _level_counts(entries, Level.CONTEXT)
        context_counts = counts[np.r_[pd.Index(count_keys).get_indexer(contexts), -1]]
        by_context = np.hstack(
            [
                1 / np.maximum(context_counts, 1),
                _backoff_weight(backoff_mass, context_counts),
            ]
        )
        return LanguageModels(
            _LookupTable(stems, by_stem),
            _LookupTable(words, by_word),
            _LookupTable(*_level_counts(entries, Level.BIGRAM_SURPLUS)),
            _LookupTable(contexts, by_context),
        )

    def probabilities(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | previous) for each bigram, with one column per model."""
        unigram_probs = self.by_word[words] + self.by_stem[words >> 32]
        inverse_counts, backoff = np.hsplit(self.by_context[previous], 2)
        return (
            self.by_bigram[_bigram_keys(previous, words)] * inverse_counts
            + backoff * unigram_probs
        )


def _level_counts(entries: pa.Table, level: Level) -> tuple[np.ndarray, np.ndarray]:
    """Return a level's keys and counts, with a trailing row of zero counts for unseen keys."""
    mask = pc.equal(entries["level"], pa.scalar(int(level), pa.int8()))
    keys = entries["key"].filter(mask).to_numpy()
    counts = np.zeros((len(keys) + 1, len(MODELS)), np.float32)
    for column, name in enumerate(MODELS):
        counts[:-1, column] = entries[name].filter(mask)
    return keys, counts


def _discounted_probabilities(
    counts: np.ndarray, discount: int, totals: np.ndarray
) -> np.ndarray:
    return np.maximum(counts - discount, 0) / np.maximum(totals, 1)


def _backoff_weight(backoff_mass: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.where(totals > 0, backoff_mass / np.maximum(totals, 1), 1)


def _bigram_keys(previous: np.ndarray, words: np.ndarray) -> np.ndarray:
    """XOR each word's hash with the other's stem, so the bigram key uses all 64 hash bits."""
    return (previous << 32 | previous >> 32 & 0xFFFFFFFF) ^ words
