"""Test sequence packing by reconstructing documents from the packed sequences."""

import os
import random
import re
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from showledger.llm import queries
from showledger.llm.packing import assemble_sequences, pack_by_retrieval
from showledger.llm.tokenization import Vocabulary, tokenize
from tests.llm.corpora import (
    get_data_folder,
    documents,
    make_edge_case_rows,
    prose,
    read_test_table,
)
from tests.support import assert_same_rows, collect_sorted

EOS_TOKEN_ID = 2


def get_tokenizer_path(name="word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path())


def tokenize_rows(rows, path=None) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path or get_tokenizer_path())
    return [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, EOS_TOKEN_ID])
        for i, t in rows
    ]


def assert_contiguous(pieces, group_col, offset_col) -> dict:
    """Assert that each group's pieces are contiguous from offset 0, and return each group's length."""
    spans_by_group = defaultdict(list)
    for piece in pieces:
        spans_by_group[piece[group_col]].append((piece[offset_col], piece["length"]))
    for spans in spans_by_group.values():
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths)][:-1] and min(lengths) > 0
    return {
        key: sum(length for _, length in spans) for key, spans in spans_by_group.items()
    }


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(9)
    fragments = [*" \t\n\x1c\x85\xa0'sΣİé1-", "<|endoftext|>", "'ll", "🙂"]
    rows = [
        (i, "".join(rng.choices(fragments, k=30))) for i in range(300)
    ] + make_edge_case_rows()
    result_df = tokenize(
        documents(spark, rows),
        Vocabulary.from_file(get_tokenizer_path(name)),
        EOS_TOKEN_ID,
    )
    expected = tokenize_rows(rows, get_tokenizer_path(name))
    assert_same_rows(
        result_df, [(i, np.array(ids, "<u2").tobytes()) for i, ids in expected]
    )


def test_documents_round_trip_through_unpadded_sequences(spark, vocabulary):
    rng = random.Random(10)
    rows = [
        (i, " ".join(prose(rng, rng.randrange(90)))) for i in range(300)
    ] + make_edge_case_rows()[:18]
    packed_df = pack_by_retrieval(
        documents(spark, rows), vocabulary, EOS_TOKEN_ID, 256, shard_tokens=50_000
    )
    pieces = packed_df.collect()
    reconstructed = defaultdict(list)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in sorted(pieces):
        token_ids = np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece["length"], 4 * piece.offset
        )
        reconstructed[piece.doc_id] += token_ids.tolist()
    assert reconstructed == dict(tokenize_rows(rows))
    assert assert_contiguous(pieces, "doc_id", "start") == {
        p.doc_id: p.doc_tokens for p in pieces
    }
    assert set(assert_contiguous(pieces, "sequence_id", "offset").values()) <= {
        2**n for n in range(9)
    }
    repacked_df = pack_by_retrieval(
        documents(spark, rows[::-1]), vocabulary, EOS_TOKEN_ID, 256, 50_000
    )
    assert collect_sorted(repacked_df) == collect_sorted(packed_df)


def test_same_topic_documents_are_packed_together(spark, vocabulary):
    rng = random.Random(11)
    topics = [
        "ship sail ocean harbor",
        "bread oven flour butter",
        "piano violin opera choir",
    ]
    topic_words = [f"the of {topic}".split() for topic in topics]
    rows = [(i, " ".join(rng.choices(topic_words[i % 3], k=20))) for i in range(90)]
    packed_df = pack_by_retrieval(
        documents(spark, rows), vocabulary, EOS_TOKEN_ID, window=64
    )
    topic_order = [
        row.doc_id % 3 for row in packed_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) <= 6


def test_most_related_documents_are_colocated_with_many_shards(spark, vocabulary):
    rng = random.Random(12)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    words = sorted(
        word[:-4] for word in tokenizer.get_vocab() if re.fullmatch("[a-z]+</w>", word)
    )
    topics = [rng.sample(words, 40) for _ in range(200)]
    rows = [(i, " ".join(topics[i % 200] + rng.sample(words, 5))) for i in range(400)]
    packed_df = pack_by_retrieval(
        documents(spark, rows), vocabulary, EOS_TOKEN_ID, 64, shard_tokens=3000
    )
    shard_by_doc = dict(
        packed_df.selectExpr("doc_id", "shiftright(sequence_id, 32)").collect()
    )
    assert len(set(shard_by_doc.values())) > 10
    assert sum(shard_by_doc[i] == shard_by_doc[i + 200] for i in range(200)) > 130


def test_duplicate_rows_null_ids_and_empty_tables(spark, vocabulary):
    rows = [(1, None), (1, None), (None, ""), (None, None)]
    packed_df = pack_by_retrieval(documents(spark, rows), vocabulary, EOS_TOKEN_ID)
    assert_same_rows(
        packed_df.select("doc_id", "offset"), [(1, 0), (1, 1), (None, 2), (None, 3)]
    )
    assert (
        pack_by_retrieval(documents(spark, []), vocabulary, EOS_TOKEN_ID).collect()
        == []
    )


def test_query_on_stored_documents(spark):
    tokens_by_doc = dict(tokenize_rows(read_test_table("documents", "doc_id", "text")))
    pieces = queries.packed_pieces(spark, str(get_data_folder())).collect()
    assert assert_contiguous(pieces, "doc_id", "start") == {
        i: len(ids) for i, ids in tokens_by_doc.items()
    }
    assert max(assert_contiguous(pieces, "sequence_id", "offset").values()) == 4096
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
