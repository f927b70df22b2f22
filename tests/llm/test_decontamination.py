"""Test the containment search against a brute-force comparison of all document-item pairs."""

import random
import re
from fractions import Fraction

import pytest

from showledger.llm import decontamination, queries
from showledger.llm.decontamination import find_contamination
from tests.llm.corpora import (
    get_data_folder,
    documents,
    mutate_words,
    make_edge_case_rows,
    prose,
    uses_python_udf,
    make_shingles,
    read_test_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def brute_force_contamination(docs, items, threshold=0.8):
    def tokenize_rows(rows):
        rows = [
            (i, re.findall(r"[^\W_]+", (text or "").lower())) for i, text in set(rows)
        ]
        return [(i, words) for i, words in rows if i is not None and words]

    items = [
        (i, min(len(words), 5), make_shingles(words, 5))
        for i, words in tokenize_rows(items)
    ]
    for doc_id, words in tokenize_rows(docs):
        doc_shingles = {
            width: make_shingles(words, width) for width in {item[1] for item in items}
        }
        for item_id, width, item_shingles in items:
            overlap = len(item_shingles & doc_shingles[width])
            if overlap and Fraction(overlap, len(item_shingles)) >= Fraction(
                str(threshold)
            ):
                yield doc_id, item_id, len(item_shingles), overlap, overlap / len(
                    item_shingles
                )


def build_corpus():
    """Inject items of varied lengths: verbatim, edited, truncated, reformatted and in a long text."""
    rng = random.Random(3)
    items = [prose(rng, size) for size in (1, 3, 5, 6, 9, 14, 21, 36, 37, 70, 300)]
    texts = [prose(rng, 40_000) + items[5] + prose(rng, 5)]
    for item in items:
        for variant in (
            item,
            mutate_words(rng, item, 1),
            item[: len(item) * 6 // 7],
            item[:7] * 9,
        ):
            texts += [prose(rng, rng.randrange(200)) + variant + prose(rng, 3), variant]
        texts.append([f"{word.upper()},\n" for word in item])
    docs = [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ] + make_edge_case_rows()
    items = [
        (item_id, " ".join(words)) for item_id, words in enumerate([*items, items[6]])
    ]
    return docs, items + [
        items[4],
        (None, items[5][1]),
        (50, None),
        (51, "?!"),
        (52, "é é 日本語"),
    ]


@pytest.mark.parametrize("threshold, broadcast_bytes", [(0.8, 1 << 20), (0.5, 0)])
def test_pairs_match_brute_force(spark, threshold, broadcast_bytes):
    docs, items = build_corpus()
    input_dfs = documents(spark, docs), make_benchmark_df(spark, items)
    result_df = find_contamination(
        *input_dfs, threshold=threshold, broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(result_df, brute_force_contamination(docs, items, threshold))


def test_shared_instruction_adds_no_spurious_candidates(spark, monkeypatch):
    rng = random.Random(5)
    original_verify = decontamination._verified
    candidates = []

    def verify_spy(pairs_df, *args):
        candidates.extend(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    instruction = prose(rng, 30)
    items = [instruction + prose(rng, rng.randint(8, 30)) for _ in range(200)]
    # This item is almost entirely the instruction, so every document is a true match.
    items.append(instruction + prose(rng, 2))
    texts = [instruction * 3 + prose(rng, 50) for _ in range(200)] + items[:5]
    docs, items = (list(enumerate(map(" ".join, rows))) for rows in (texts, items))

    result_df = find_contamination(
        documents(spark, docs), make_benchmark_df(spark, items)
    )

    assert_same_rows(result_df, brute_force_contamination(docs, items))
    assert len(candidates) == len(docs) + 5


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, docs, items):
    assert (
        find_contamination(
            documents(spark, docs), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_query_on_stored_documents(spark):
    result_df = queries.contaminated_documents(spark, str(get_data_folder()))
    docs = read_test_table("documents", "doc_id", "text")
    items = read_test_table("benchmark", "item_id", "text")
    assert_same_rows(result_df, brute_force_contamination(docs, items))
    assert result_df.count() > 0 and not uses_python_udf(result_df)
