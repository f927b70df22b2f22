"""Test word- and byte-level span deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showledger.llm import queries
from showledger.llm.substring_dedup import remove_repeated_passages
from showledger.llm.suffix_array import SuffixSorter
from showledger.llm.suffix_dedup import remove_repeated_bytes
from showledger.llm.texts import TextBuffer
from tests.llm.corpora import (
    get_data_folder,
    documents,
    mutate_words,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    read_test_table,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_span_dedup(rows, tokenize, window_size, detokenize):
    """Yield (doc_id, token count, removed count, removed spans, retained content) per row."""
    rows, min_doc_ids = [(doc_id, tokenize(text)) for doc_id, text in rows], {}
    for doc_id, tokens in sorted(row for row in rows if row[0] is not None):
        for start in range(len(tokens) - window_size + 1):
            min_doc_ids.setdefault(tokens[start : start + window_size], doc_id)
    for doc_id, tokens in rows:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[tokens[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = detokenize(
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        )
        yield doc_id, len(tokens), sum(removal_mask), tuple(
            (r[0], r[-1] + 1) for r in runs
        ), retained


def brute_force_word_dedup(rows, window_size):
    return brute_force_span_dedup(
        rows, lambda text: tuple(split_words(text)), window_size, " ".join
    )


def brute_force_byte_dedup(rows, window_size):
    return brute_force_span_dedup(
        rows, lambda text: (text or "").encode(), window_size, bytes
    )


def results(df) -> Counter:
    return Counter(
        (*row[:3], tuple(map(tuple, row[3])), row[4]) for row in df.collect()
    )


def build_corpus():
    """Build a corpus with exact and near duplicates, a shared passage and low-vocabulary texts."""
    rng = random.Random(1)
    shared_passage, texts = prose(rng, 20), []
    for i in range(150):
        words = prose(rng, rng.randint(5, 60), rng.choice([2, 3, 100_000]))
        if i % 3 == 0:
            words[4:4] = shared_passage[rng.randrange(6) :]
        texts += [words, mutate_words(rng, words, 1), words][: rng.choice([1, 1, 2, 3])]
    texts += [texts[1]] * 60
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    "length, anchor, shard", [(13, 5, 1 << 23), (13, 5, 8000), (1, 5, 1 << 17)]
)
def test_passage_dedup_matches_brute_force(spark, length, anchor, shard):
    result_df = remove_repeated_passages(
        documents(spark, build_corpus()), length, anchor, shard
    )
    assert results(result_df) == Counter(brute_force_word_dedup(build_corpus(), length))


@pytest.mark.parametrize(
    "length, anchor, shard", [(50, 24, 1 << 23), (50, 13, 8000), (6, 3, 1 << 17)]
)
def test_byte_dedup_matches_brute_force(spark, length, anchor, shard):
    result_df = remove_repeated_bytes(
        documents(spark, build_corpus()), length, anchor, shard
    )
    assert results(result_df) == Counter(brute_force_byte_dedup(build_corpus(), length))


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_table_and_null_or_empty_text(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    result_df = remove(documents(spark, [(1, None), (2, ""), (None, None)]))
    assert_same_rows(
        result_df.select("doc_id", "n_removed"), [(None, 0), (1, 0), (2, 0)]
    )


def test_does_not_deduplicate_within_same_doc_id(spark):
    rows = [(1, "a b c x"), (1, "y a b c"), (2, "z y a b")]
    result_df = remove_repeated_passages(documents(spark, rows), min_words=3)
    assert_same_rows(result_df.select("doc_id", "kept_text"), [*rows[:2], (2, "z")])


def test_byte_dedup_scans_documents_once(spark):
    result_df = queries.repeated_bytes(spark, str(get_data_folder("sf0.001")))
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan parquet [doc_id") == 1


def test_queries_match_brute_force_on_stored_documents(spark):
    rows = read_test_table("documents", "doc_id", "text")
    folder = str(get_data_folder())
    assert_same_rows(
        queries.repeated_passages(spark, folder),
        [
            (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
            for row in brute_force_word_dedup(rows, 13)
        ],
    )
    assert_same_rows(
        queries.repeated_bytes(spark, folder),
        [
            (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
            for row in brute_force_byte_dedup(rows, 50)
        ],
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=12).map(lambda s: s * 9), max_size=6),
    st.integers(1, 200),
)
def test_concatenated_buckets_equal_suffix_array(strings, bucket_size):
    text_buffer = TextBuffer.of(pa.array(strings, pa.string()))
    suffixes = [text[start:] for text in strings for start in range(len(text))]
    buckets = list(
        SuffixSorter(text_buffer).buckets(np.arange(len(suffixes)), bucket_size)
    )
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert np.concatenate(buckets).tolist() == expected


def test_buckets_stay_balanced_for_long_common_prefix():
    sorter = SuffixSorter(TextBuffer.of(pa.array(["a" * 10_000])))
    assert max(map(len, sorter.buckets(np.arange(10_000), 1000))) < 1200
