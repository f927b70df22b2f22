"""Pack related documents into training sequences using BM25 retrieval.

Based on Zhao et al., "Analysing the impact of sequence composition on language model pre-training"
(ACL 2024). Documents are partitioned into shards of bounded size, each with a BM25 inverted index
over token ids. Document frequencies and the mean length are computed over the whole corpus. Within
a shard, each context window starts with a seed document and is filled with its highest-scoring
unused neighbours. The document that overflows is split, and its remainder seeds the next window.

Each document belongs to exactly one shard, so shards are packed independently and in parallel. The
shard is determined by the document's *topic*, one of its terms sampled by weighted MinHash: the
more term weight two documents share, the likelier they are to get the same topic and be co-located.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    isnull,
    pmod,
    struct,
    when,
    xxhash64,
)

from showledger.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    iter_chunk_bounds,
    concat_ranges,
    run_offsets,
)
from showledger.llm.texts import TextBuffer, binary_array
from showledger.llm.tokenization import Vocabulary, tokenize
from showledger.sources.scratch import checkpoint_to_scratch

SHARD_TOKENS = 4 << 20
QUERY_TERMS = 32

# BM25 parameters: term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# Tokens added to each document's size, to cap the number of documents per shard.
_DOCUMENT_OVERHEAD = 64
_SORT_CHUNK_TOKENS = 1 << 18

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 4096,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack each document's token ids, followed by `end_id`, into sequences of `window` tokens.

    The remainder of each shard is split into sequences whose lengths are powers of two, so that
    they can be batched by length without padding.

    Returns one row per piece of a document: `doc_id`, the piece's `start` and `length` within the
    document's `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its `ids` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    A null or empty text yields only `end_id`. Duplicate rows and rows with a null `doc_id` are
    packed like any other. Ties go to the smaller `doc_id`, and the result does not depend on input
    order or partitioning. A long text spans as many sequences as it needs, other columns are
    ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    tokens = checkpoint_to_scratch(tokenize(docs, vocabulary, end_id))
    stats = _corpus_statistics(tokens, vocabulary, end_id)
    sharded = _assign_shards(tokens, stats, shard_tokens).groupBy("shard")
    return sharded.applyInArrow(
        lambda rows: _pack_shard(rows, stats, window), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    piece = struct("offset", "doc_id", "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        array_sort(collect_list(piece)).alias("pieces")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


@dataclass(frozen=True)
class _CorpusStats:
    """Corpus-wide statistics for BM25. Memory use is proportional to the vocabulary size."""

    id_type: np.dtype
    documents: int
    tokens: int
    idf: np.ndarray


def _decode_id_lists(
    encoded_ids: pa.Array, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    buffer = TextBuffer.of(encoded_ids)
    return buffer.data.view(id_type), buffer.offsets // id_type.itemsize


def _term_counts(ids: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield 3-row chunks of (document index, term, term frequency), sorted by document."""
    for start, end in iter_chunk_bounds(offsets, _SORT_CHUNK_TOKENS):
        rows = start + segment_ids(offsets[start : end + 1])
        pairs = np.sort(rows << 32 | ids[offsets[start] : offsets[end]])
        runs = run_offsets(pairs)
        pairs = pairs[runs[:-1]]
        yield np.array([pairs >> 32, pairs & 0xFFFFFFFF, np.diff(runs)], np.int32)


def _corpus_statistics(
    tokens: DataFrame, vocabulary: Vocabulary, end_id: int
) -> _CorpusStats:
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq, term_freq = np.zeros((2, vocab_size), np.int64)
        for batch in batches:
            for _, terms, counts in _term_counts(
                *_decode_id_lists(batch["ids"], id_type)
            ):
                doc_freq += np.bincount(terms, minlength=vocab_size)
                term_freq += np.bincount(terms, counts, vocab_size).astype(np.int64)
        terms = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {"term": terms, "holders": doc_freq[terms], "uses": term_freq[terms]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_terms, "term long, holders long, uses long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("uses")
    )
    terms, doc_counts, term_freq = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    doc_freq = np.zeros(vocab_size, np.int64)
    doc_freq[terms] = doc_counts
    n_docs = int(doc_freq[end_id])
    idf = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    return _CorpusStats(id_type, n_docs, int(term_freq.sum()), idf.astype(np.float32))


def _assign_topics(
    tokens: DataFrame, stats: _CorpusStats, columns: list[str]
) -> DataFrame:
    """Return `columns` plus each document's `topic`, a term sampled by weighted MinHash."""
    term_hashes = np.random.default_rng(0).exponential(size=len(stats.idf)) / stats.idf

    def sample_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = []
            for rows, terms, counts in _term_counts(
                *_decode_id_lists(batch["ids"], stats.id_type)
            ):
                weighted_hashes = (term_hashes[terms] * (1 + _K1 / counts)).astype(
                    np.float32
                )
                # Positive floats sort in the same order as their bit patterns.
                sort_keys = (
                    weighted_hashes.view(np.int32).astype(np.int64) << 32 | terms
                )
                topics.append(
                    np.minimum.reduceat(sort_keys, run_offsets(rows)[:-1]) & 0xFFFFFFFF
                )
            yield batch.select(columns).append_column(
                "topic", pa.array(np.concatenate(topics))
            )

    return tokens.mapInArrow(
        sample_topics, f"{tokens.select(columns).schema.toDDL()}, topic long"
    )


def _assign_shards(
    tokens: DataFrame, stats: _CorpusStats, shard_tokens: int
) -> DataFrame:
    """Range-partition documents into shards by topic. A large topic spans several shards."""
    load = expr(
        f"octet_length(ids) div {stats.id_type.itemsize} + {_DOCUMENT_OVERHEAD} AS load"
    )
    by_topic = _assign_topics(tokens.select("ids", load), stats, ["load"]).groupBy(
        "topic"
    )
    totals = by_topic.agg(F.sum("load").alias("load")).toArrow().sort_by("topic")
    starts = pa.array(lengths_to_offsets(totals["load"].to_numpy())[:-1])
    # Safe to broadcast: the number of topics is bounded by the vocabulary size.
    layout = broadcast(
        tokens.sparkSession.createDataFrame(totals.append_column("first", starts))
    )
    doc_hash = xxhash64("doc_id", when(isnull("doc_id"), col("ids")))
    shard = floor((col("first") + pmod(doc_hash, "load")) / shard_tokens).alias("shard")
    joined = _assign_topics(tokens, stats, tokens.columns).join(layout, "topic")
    return joined.select(*tokens.columns, shard)


class _InvertedIndex:
    """One shard's BM25 weights, indexed by term for scoring and by document for query building."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, stats: _CorpusStats):
        rows, self._terms, counts = np.concatenate(
            list(_term_counts(ids, offsets)), axis=1
        )
        relative_lengths = np.diff(offsets) * (stats.documents / stats.tokens)
        length_norm = (_K1 * (1 - _B + _B * relative_lengths)).astype(np.float32)
        counts = counts.astype(np.float32)
        self._weights = (
            stats.idf[self._terms] * counts * (_K1 + 1) / (counts + length_norm[rows])
        )
        self._by_row = lengths_to_offsets(np.bincount(rows))
        self._by_term = lengths_to_offsets(np.bincount(self._terms))
        order = np.argsort(self._terms.astype(stats.id_type), kind="stable")
        self._posted_rows, self._posted_weights = rows[order], self._weights[order]

    def scores(self, seed_row: int) -> np.ndarray:
        """Score every document against a query of the seed document's highest-weighted terms."""
        span = slice(self._by_row[seed_row], self._by_row[seed_row + 1])
        terms = self._terms[span][
            np.argsort(-self._weights[span], kind="stable")[:QUERY_TERMS]
        ]
        postings = concat_ranges(
            self._by_term[terms], self._by_term[terms + 1] - self._by_term[terms]
        )
        rows = self._posted_rows[postings]
        weights = self._posted_weights[postings]
        return np.bincount(rows, weights, len(self._by_row) - 1)


def _retrieval_order(
    index: _InvertedIndex, lengths: list[int], window: int
) -> list[int]:
    """Return the document indices in packing order."""
    used = np.zeros(len(lengths), bool)
    order, filled_tokens = [0], lengths[0]
    used[0] = True
    while len(order) < len(lengths):
        filled_tokens %= window
        scores = index.scores(order[-1])
        scores[used] = -1
        while filled_tokens < window and len(order) < len(lengths):
            best = int(scores.argmax())
            order.append(best)
            filled_tokens += lengths[best]
            used[best], scores[best] = True, -1
    return order


def _sequence_bounds(n_tokens: int, window: int) -> np.ndarray:
    n_full, remainder = divmod(n_tokens, window)
    powers = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return lengths_to_offsets([window] * n_full + powers)


def _pack_shard(rows: pa.Table, stats: _CorpusStats, window: int) -> pa.Table:
    rows = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids, offsets = _decode_id_lists(rows["ids"], stats.id_type)
    lengths = np.diff(offsets).tolist()
    rows = rows.take(
        _retrieval_order(_InvertedIndex(ids, offsets, stats), lengths, window)
    )

    ids, offsets = _decode_id_lists(rows["ids"], stats.id_type)
    sequence_offsets = _sequence_bounds(len(ids), window)
    piece_offsets = np.union1d(offsets, sequence_offsets)
    row_indices = np.searchsorted(offsets, piece_offsets[:-1], "right") - 1
    sequence_indices = (
        np.searchsorted(sequence_offsets, piece_offsets[:-1], "right") - 1
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"].take(row_indices),
            "start": piece_offsets[:-1] - offsets[row_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(offsets)[row_indices],
            "sequence_id": rows["shard"][0].as_py() << 32 | sequence_indices,
            "offset": piece_offsets[:-1] - sequence_offsets[sequence_indices],
            "ids": binary_array(ids.astype("<u4"), piece_offsets),
        }
    )
