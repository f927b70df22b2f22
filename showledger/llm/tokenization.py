"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer

from showledger.llm.arrays import lengths_to_offsets, concat_ranges
from showledger.llm.texts import binary_array, rebatch_by_bytes

_BATCH_BYTES = 3 << 20
_CACHE_BYTES = 16 << 20
_PARTS_PER_CALL = 48

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PROBE_TEXT = (
    " It's  12 o'clock.\n\tÉté,\x0b\x0c(naïve)\r\n\u0301x  - 中文 Again again?! "
)

# Flattened token ids for several texts or words, and the offsets that delimit them.
_RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, loaded on the driver and broadcast to executors."""

    definition: str
    size: int
    special_as_text: bool

    @staticmethod
    def from_file(path: str, special_as_text: bool = False) -> "Vocabulary":
        """Load a tokenizer file. With `special_as_text`, special tokens encode as plain text."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        return Vocabulary(tokenizer.to_str(), vocab_size, special_as_text)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def tokenize(docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, ending in `end_id`, as packed bytes.

    Ids are stored as `vocabulary.id_type`. Null text is treated as empty, and invalid UTF-8 becomes
    the replacement character. If the tokenizer ignores case and spacing, each task caches the
    encoding of each distinct word, which is several times faster and produces the same ids.
    """
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"end_id must be an id of the vocabulary, not {end_id}.")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )
    id_type = vocabulary.id_type
    special_as_text = vocabulary.special_as_text

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_definition.value)
        tokenizer.encode_special_tokens = special_as_text
        word_encoder = _WordEncoder(tokenizer)
        encode_fn = (
            word_encoder.encode
            if word_encoder.is_faithful()
            else partial(_encode_full_texts, tokenizer)
        )
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            ids, offsets = encode_fn(batch["text"])
            ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
            packed_ids = binary_array(ids_with_eos, offsets + np.arange(len(offsets)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed_ids})

    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    texts_df = docs.select(col("doc_id").cast("long"), text.alias("text"))
    return texts_df.mapInArrow(encode_batches, "doc_id long, ids binary")


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> _RaggedArray:
    encodings = (
        tokenizer.encode(text.as_py(), add_special_tokens=False) for text in texts
    )
    ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
    return np.concatenate(ids), lengths_to_offsets([len(text_ids) for text_ids in ids])


def _take(ragged: _RaggedArray, indices: np.ndarray) -> _RaggedArray:
    ids, offsets = ragged
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


class _WordEncoder:
    """Encodes texts from cached word parts, calling the tokenizer only on cache misses.

    A word of Latin letters is split into two parts: its lowercased letters and its trailing
    punctuation. Any other word is a single, unmodified part.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def is_faithful(self) -> bool:
        """Check that encoding by parts matches full-text encoding on a probe text.

        This requires a tokenizer that ignores case and spacing.
        """
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(
            self.encode(probe)[0], _encode_full_texts(self._tokenizer, probe)[0]
        )

    def encode(self, texts: pa.Array) -> _RaggedArray:
        """Return the token ids of each text."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, offsets = _take(
            self._encode_words(words.dictionary), words.indices.to_numpy()
        )
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _forget(self) -> None:
        self._parts = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_words(self, words: pa.Array) -> _RaggedArray:
        is_latin = pc.match_substring_regex(words, f"^[{_LATIN_LETTERS}]+[[:punct:]]*$")
        normalized_words = pc.if_else(
            is_latin, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), words
        )
        trailing_punct = pc.if_else(is_latin, pc.utf8_ltrim(words, _LATIN_LETTERS), "")
        parts = (
            pa.concat_arrays([normalized_words, trailing_punct])
            .cast(pa.string())
            .dictionary_encode()
        )
        cache_idx = self._numbers_of(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _take(
            (self._ids, self._offsets), cache_idx.reshape(2, -1).T.ravel()
        )
        return ids, offsets[::2]

    def _numbers_of(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct part, encoding and caching any misses."""
        if self._parts.nbytes > _CACHE_BYTES:
            self._forget()
        part_idx = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_idx = np.full(len(parts), -1)
        cache_idx[part_idx[part_idx >= 0]] = np.flatnonzero(part_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._parts) + np.arange(len(misses))
        self._learn(parts.take(misses))
        return cache_idx

    def _learn(self, parts: pa.Array) -> None:
        ids = array("I")
        token_ends = array("q")
        token_counts = array("q")
        for batch_start in range(0, len(parts), _PARTS_PER_CALL):
            batch_text = " ".join(parts.slice(batch_start, _PARTS_PER_CALL).to_pylist())
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_ends.fromlist([end for _, end in encoding.offsets])
            token_counts.append(len(encoding))
        # Assign each token to the part in which it ends.
        part_starts = lengths_to_offsets(pc.utf8_length(parts).to_numpy() + 1)
        absolute_ends = np.asarray(token_ends) + np.repeat(
            part_starts[:-1:_PARTS_PER_CALL], token_counts
        )
        self._offsets = np.r_[
            self._offsets,
            len(self._ids) + np.searchsorted(absolute_ends, part_starts[1:]),
        ]
        self._ids = np.r_[self._ids, np.asarray(ids)]
        self._parts = pa.concat_arrays([self._parts, parts])
