"""Test the toxicity scorer's held-out accuracy and probability invariants."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from showledger.llm import queries
from showledger.llm.kneser_ney import BIGRAM_DISCOUNT, Bigrams, LanguageModels, estimate
from showledger.llm.sampling import sample_within_budget
from showledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    get_data_folder,
    documents,
    make_edge_case_rows,
    prose,
    read_test_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

# Synthetic insults used as toxic vocabulary.
TOXIC_WORDS = ("grobnak", "grobnik", "grobnul", "grobbet", "zurgle")


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "doc_id long, toxic int"))


def text(rng, is_toxic):
    words = prose(rng, rng.randint(40, 200), 300)
    for _ in range(is_toxic * (2 + len(words) // 50)):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    docs = [
        (doc_id, text(rng, is_toxic)) for doc_id, is_toxic in labels
    ] + make_edge_case_rows()
    edge_case_labels = [(0, 0), (1, None), (None, 1), (77_777, 1), (9000, 0), (9010, 0)]
    return train_toxicity(
        documents(spark, docs), make_labels_df(spark, labels + edge_case_labels)
    )


def scores(spark, model, texts) -> list[float]:
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [row.score for row in sorted(scored_df.collect())]


def test_classifies_unseen_texts_correctly(spark, model):
    rng = random.Random(5)
    labels = [i % 2 == 0 for i in range(200)]
    actual = scores(spark, model, [text(rng, is_toxic) for is_toxic in labels])
    assert [score >= 0.3 for score in actual] == labels


def test_scoring_is_robust_to_case_punctuation_and_unseen_inflections(spark, model):
    plain, styled, inflected, benign = scores(
        spark,
        model,
        ["w1 zurgle w2", "w1, “ZURGLE”! w2", "w1 grobniks w2", "w1 flowers w2"],
    )
    assert plain == styled and inflected > 0.3 > benign


def test_detects_toxicity_at_end_of_long_text(spark, model):
    words = prose(random.Random(6), 300_000)
    long_text = " ".join(words)
    toxic_suffix = " zurgle ".join(words[:8000])
    assert (
        np.diff(scores(spark, model, [long_text, f"{long_text} {toxic_suffix}"]))[0]
        > 0.5
    )


def test_score_is_invariant_to_line_repetition(spark, model):
    baseline_score, repeated_score = scores(
        spark, model, ["w1 grobniks w2 w3\n" * n for n in (2, 500)]
    )
    assert baseline_score == repeated_score


def test_scores_all_edge_case_rows(spark, model):
    rows = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.3 for row in rows
    )
    assert {row.score for row in rows if row.n_bigrams == 0} == {
        min(row.score for row in rows)
    }
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_join_fallback_matches_broadcast_scores(spark, model):
    rng = random.Random(7)
    docs_df = documents(
        spark, [(i, text(rng, i % 3 == 0)) for i in range(60)] + make_edge_case_rows()
    )
    join_scores_df = score_toxicity(
        docs_df, model, broadcast_entries=0, block_bytes=10_000
    )
    assert_same_rows(join_scores_df, score_toxicity(docs_df, model).collect())
    assert (
        score_toxicity(documents(spark, []), model, broadcast_entries=0).collect() == []
    )


def test_model_grows_with_training_data_but_ignores_duplicates(spark):
    def train_and_collect_entries(rows, **train_kwargs):
        labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id, _ in rows])
        return sorted(
            train_toxicity(
                documents(spark, rows), labels_df, **train_kwargs
            ).entries.collect()
        )

    rng = random.Random(8)
    rows = [(doc_id, " ".join(prose(rng, 100, 5000))) for doc_id in range(100)]
    all_entries = train_and_collect_entries(rows)
    assert (
        train_and_collect_entries(
            rows * 2 + [(doc_id + 100, doc_text) for doc_id, doc_text in rows]
        )
        == all_entries
    )
    assert (
        len(train_and_collect_entries(rows, max_training_bytes=10_000))
        < len(all_entries) / 2
    )


def test_empty_training_set_predicts_non_toxic(spark):
    empty_model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert max(scores(spark, empty_model, ["zurgle", None])) < 0.1


def test_backoff_weight_equals_discounted_probability_mass(spark):
    a, b, c, unseen = Bigrams.of(pa.array(["a b c unseen"])).words.tolist()
    counts = [(a, b, 10, 1), (a, c, 2, 7), (b, c, 1, 0), (c, c, 0, 1)]
    counts = make_df(
        spark, counts, "previous long, word long, ordinary long, toxic long"
    )
    entries_df = estimate(counts.selectExpr("*", "ordinary + toxic AS shared"))
    models = LanguageModels.of(entries_df.toArrow())
    bigram_probs, backoff_probs = (
        models.probabilities(np.full(2, w), np.array([b, c])) for w in (a, unseen)
    )
    observed_counts = np.array([[10, 1, 11], [2, 7, 9]])
    discounted_probs = np.maximum(
        observed_counts - BIGRAM_DISCOUNT, 0
    ) / observed_counts.sum(axis=0)
    assert bigram_probs == pytest.approx(
        discounted_probs + (1 - discounted_probs.sum(axis=0)) * backoff_probs
    )
    # "b" is frequent but has only one preceding context, so its continuation probability is lower.
    assert (backoff_probs[0] < backoff_probs[1]).all() and (
        backoff_probs.sum(axis=0) < 1
    ).all()


def test_sample_respects_budget_and_is_independent_of_partitioning(spark):
    def sample_ids(num_partitions):
        df = spark.range(0, 5000, numPartitions=num_partitions)
        return {
            row.id
            for row in sample_within_budget(df, col("id"), lit(10), 1000).collect()
        }

    assert sample_ids(1) == sample_ids(7) and 95 <= len(sample_ids(1)) <= 100


def test_query_precision_and_recall_on_held_out_documents(spark):
    labels = dict(read_test_table("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = queries.toxicity_scores(spark, str(get_data_folder("sf0.1"))).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    pairs = [(row.predicted, labels.get(row.doc_id)) for row in rows if row.held_out]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
