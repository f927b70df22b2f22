"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from showledger.llm import near_dedup, queries
from showledger.llm.near_dedup import find_near_duplicate_groups
from showledger.llm.shingles import similarity_sketches
from showledger.operators.joins import join_table
from tests.llm.corpora import (
    ascii_lower,
    get_data_folder,
    documents,
    mutate_words,
    make_edge_case_rows,
    prose,
    make_shingles,
    read_test_table,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_near_dedup(rows, width, threshold):
    min_jaccard = Fraction(str(threshold))
    shingle_sets = [
        (i, make_shingles(split_words(ascii_lower(text or "")), width))
        for i, text in rows
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets, 2):
        overlap = len(set_a & set_b)
        if (
            None not in (a, b)
            and overlap
            and overlap >= min_jaccard * (len(set_a) + len(set_b) - overlap)
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles), min(groups[i]), min(groups[i]) == i)
        for i, shingles in shingle_sets
    ]


def build_corpus():
    """Build variants on both sides of the threshold, a transitive chain and texts sharing a passage."""
    rng = random.Random(2)
    original, chain_doc, shared_passage = (
        prose(rng, 150),
        prose(rng, 100),
        prose(rng, 80),
    )
    texts = [original] * 20 + [
        mutate_words(rng, original, rng.randint(1, 7)) for _ in range(100)
    ]
    texts += [mutate_words(rng, words, 1) for words in texts[80:]]
    texts += [chain_doc := mutate_words(rng, chain_doc, 2) for _ in range(40)]
    texts += [shared_passage + prose(rng, rng.randint(1, 30)) for _ in range(80)]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    "width, threshold, block", [(5, 0.8, 2_000_000), (3, 0.85, 50_000)]
)
def test_groups_match_brute_force(spark, width, threshold, block):
    result_df = find_near_duplicate_groups(
        documents(spark, build_corpus()), width, threshold, block
    )
    assert_same_rows(
        result_df, brute_force_near_dedup(build_corpus(), width, threshold)
    )


def test_groups_match_brute_force_without_broadcast_joins(spark, monkeypatch):
    shuffle_join = partial(join_table, broadcast_bytes=-1, hot_key_rows=15)
    monkeypatch.setattr(near_dedup, "join_table", shuffle_join)
    result_df = find_near_duplicate_groups(documents(spark, build_corpus()))
    assert_same_rows(result_df, brute_force_near_dedup(build_corpus(), 5, 0.8))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result_df = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=1, threshold=0.85
    )
    assert_same_rows(result_df, [(1, 20, 1, True), (2, 17, 1, False), (3, 16, 3, True)])


def test_empty_tables_and_blank_documents(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    result_df = find_near_duplicate_groups(documents(spark, [(1, None), (2, " ")]))
    assert_same_rows(result_df, [(1, 0, 1, True), (2, 0, 2, True)])


def test_query_on_stored_documents(spark):
    expected = brute_force_near_dedup(
        read_test_table("documents", "doc_id", "text"), 3, 0.85
    )
    assert_same_rows(queries.near_duplicates(spark, str(get_data_folder())), expected)


@pytest.mark.parametrize("third", [1, 20, 1000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(third):
    num_pairs, sketch_size = 200, 160
    elements = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, 3, third), np.uint64
    )
    flat_sets = elements[:, [0, 1, 1, 2]].ravel()
    sketches = similarity_sketches(
        flat_sets, np.arange(0, len(flat_sets) + 1, 2 * third), sketch_size
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches < np.iinfo(np.uint64).max).all()
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.15 * (2 / 9 / sketch_size) ** 0.5
