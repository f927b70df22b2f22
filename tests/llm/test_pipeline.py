"""Test the five pipeline stages on a corpus seeded with a case for each stage."""

import random

import pytest

import corpus_pipeline
from showledger.llm.secret_scan import PLACEHOLDER
from showledger.sources.scratch import checkpoint_to_scratch
from tests.llm.corpora import mutate_words, prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

TOXIC_DOC_IDS = set(range(0, 320, 8))
COPY, NEAR_COPY, LEAK, WITH_SECRET = range(400, 404)
# The password and the insult are synthetic test data.
PASSWORD, INSULT = "9f3c1a77e20b4d5c68", "zurgle"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(12)
    folder = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: prose(rng, 150, 400) for doc_id in range(320)}
    benchmark_item = prose(rng, 20, 400)
    for doc_id in TOXIC_DOC_IDS:
        texts[doc_id][10::40] = [INSULT] * 4
    texts[COPY], texts[NEAR_COPY] = texts[1], mutate_words(rng, texts[2], 1)
    texts[LEAK] = prose(rng, 50_000, 400) + benchmark_item
    texts[WITH_SECRET] = ["use", f"password={PASSWORD}"]
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(280)]
    rows = [
        (i, " ".join(words), "en", "web", len(" ".join(words)))
        for i, words in texts.items()
    ]
    rows += [
        (500, None, None, None, None),
        (501, "", None, None, 7),
        (None, "w1", "en", "web", 2),
    ]
    rows.append(rows[3])
    tables = {
        "documents": with_conflicting_columns(make_df(spark, rows, SCHEMA)),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(
            spark, [(0, " ".join(benchmark_item))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), tables["documents"]


def test_each_stage_affects_only_targeted_documents(spark, corpus):
    folder, docs_df = corpus
    expected = [tuple(row) for row in docs_df.collect()]
    for (_, stage_fn), removed_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, {COPY, NEAR_COPY}, {LEAK}]
    ):
        docs_df = checkpoint_to_scratch(stage_fn(spark, docs_df, folder))
        expected = [row for row in expected if row[0] not in removed_ids]
        assert_same_rows(docs_df, expected)

    redacted_text = f"use password={PLACEHOLDER}"
    redacted_row = (WITH_SECRET, redacted_text, "en", "web", len(redacted_text))
    expected = [
        redacted_row + row[5:] if row[0] == WITH_SECRET else row for row in expected
    ]
    docs_df = corpus_pipeline.redact(spark, docs_df, folder)
    assert_same_rows(docs_df, expected)
    assert docs_df.dtypes == corpus[1].dtypes


def test_full_run_packs_remaining_documents(spark, corpus):
    folder, docs_df = corpus
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    assert packed_ids == {row.doc_id for row in docs_df.collect()} - TOXIC_DOC_IDS - {
        COPY,
        NEAR_COPY,
        LEAK,
    }


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert stage_fn(spark, make_df(spark, [], SCHEMA), corpus[0]).collect() == []
