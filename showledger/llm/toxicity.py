"""Toxicity scoring with separate language models for toxic and ordinary texts.

Both are Kneser-Ney models (see `kneser_ney`), interpolated with a shared model of all labelled
texts so that an n-gram unseen in one class does not get zero probability in that class.

Most words in a toxic text are ordinary, and their small likelihood differences would outweigh the
few informative ones. Each word therefore contributes only the part of its log-likelihood ratio
that exceeds a margin. This evidence is normalized by text length and mapped to a probability by a
logistic calibration curve fitted on held-out texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from showledger.llm.arrays import (
    segment_ids,
    run_offsets,
    repeat_per_segment,
    segment_sums,
)
from showledger.llm.kneser_ney import MODELS, Bigrams, LanguageModels, estimate
from showledger.llm.parcels import CompressedTable
from showledger.llm.sampling import sample_within_budget
from showledger.llm.texts import rebatch_by_bytes
from showledger.operators.joins import join_table
from showledger.sources.scratch import staged

# Each entry takes about 10 bytes to broadcast and about 40 bytes of task memory.
MAX_BROADCAST_ENTRIES = 4_000_000
BLOCK_BYTES = 16 << 20

# A word counts as evidence once it is e**2 times as likely in toxic text as in ordinary text.
_MARGIN = 2.0
# Fraction of a toxic-only n-gram's probability that the ordinary model gets via the shared model.
_LEAK = 0.02
# Pseudocount added to each length so that one ambiguous word cannot dominate a very short text.
_PRIOR_WORDS = 30
# Per-word evidence that maps to a calibration input of 1, and the prior for when labels are scarce.
_EVIDENCE_UNIT = 4e-4
_CALIBRATION_PRIOR = (-3.0, 1.0)
_CALIBRATION_FOLDS = 4
_ROW_OVERHEAD_BYTES = 64
_COUNT_BATCH_BYTES = 3 << 20
_COUNTS_PER_BATCH = 1 << 14

# SQL predicate selecting the texts for each count column.
_CLASS_FILTERS = {
    "ordinary": "NOT toxic",
    "toxic": "toxic",
    "trial_ordinary": "NOT toxic AND NOT unseen",
    "trial_toxic": "toxic AND NOT unseen",
}
_EVIDENCE_SCHEMA = "n_bigrams long, log_ratio double, evidence double"


@dataclass(frozen=True)
class ToxicityModel:
    """Language model entries, the shared model's weight, and the calibration (intercept, slope)."""

    entries: DataFrame
    shared_weight: float
    curve: tuple[float, float] = _CALIBRATION_PRIOR


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_bytes: int | None = None
) -> ToxicityModel:
    """Train on all documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The model is written to scratch storage and grows with the training data. To limit its size,
    set `max_training_bytes` to train on a uniform sample of whole documents within that budget.

    Null ids and null labels are ignored, and conflicting labels for a `doc_id` resolve to toxic.
    Duplicate texts count once per label. With no toxic labels, every text gets the same low score.
    """
    texts_df = docs.filter("doc_id IS NOT NULL").select("doc_id", _valid_text())
    with staged(_deduplicate_labelled_texts(texts_df, labels)) as selected_df:
        if max_training_bytes is not None:
            selected_df = sample_within_budget(
                selected_df, col("doc_id"), col("size"), max_training_bytes
            )
        toxic_fraction, has_duplicates = selected_df.selectExpr(
            "avg(int(toxic))", "any(count > 1)"
        ).first()
        training_df = join_table(
            texts_df, selected_df.select("doc_id", "digest", "toxic"), "doc_id"
        )
        training_df = training_df.filter("xxhash64(text) = digest").selectExpr(
            "text", "toxic", f"pmod(digest, {_CALIBRATION_FOLDS}) = 0 AS unseen"
        )
        return _fit_model(
            training_df.distinct() if has_duplicates else training_df,
            toxic_fraction or 0,
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each text in full. The score depends on no other column.

    A model with at most `broadcast_entries` entries is broadcast to avoid a shuffle. For a larger
    model, texts are hash-partitioned into blocks of about `block_bytes`, and each block is joined
    with the entries it needs. Both strategies produce the same scores.

    Returns one row per input row: `doc_id`, `n_bigrams` (distinct count), `log_ratio` (toxic minus
    ordinary log-likelihood, per bigram), `evidence` (the portion above the margin) and `score`,
    the probability that the text is toxic.

    A null or empty text has no evidence and gets the lowest score. Duplicate rows and rows with a
    null `doc_id` are scored normally, other columns are ignored, and empty input produces an
    empty result.
    """
    evidence_df = _with_evidence(
        docs.select("doc_id", _valid_text()), model, broadcast_entries, block_bytes
    )
    intercept, slope = model.curve
    return evidence_df.withColumn(
        "score", 1 / (1 + exp(-intercept - slope * _evidence_strength()))
    )


def _valid_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def _evidence_strength() -> Column:
    return sqrt(col("evidence") / _EVIDENCE_UNIT)


def _deduplicate_labelled_texts(texts_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the smallest `doc_id` per text `digest` and label, with its row `count` and `size`."""
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    size = (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    row_counts_df = texts_df.groupBy(
        "doc_id", xxhash64("text").alias("digest"), size
    ).count()
    first_doc = F.min(struct("doc_id", "count", "size")).alias("first")
    duplicate_groups = row_counts_df.join(valid_labels_df, "doc_id").groupBy(
        "digest", "toxic"
    )
    return duplicate_groups.agg(first_doc).select("digest", "toxic", "first.*")


def _fit_model(training_df: DataFrame, toxic_fraction: float) -> ToxicityModel:
    """Fit the full models and, in the same pass, trial models that hold out the `unseen` texts."""
    flagged_df = training_df.selectExpr(
        "text",
        *[f"{predicate} AS {name}" for name, predicate in _CLASS_FILTERS.items()],
    )
    schema = "word long, previous long, " + ", ".join(
        f"{name} int" for name in _CLASS_FILTERS
    )
    # Range partitioning co-locates a word's bigrams, which shrinks both shuffles, but can still
    # split a frequent word across partitions.
    partial_counts_df = flagged_df.mapInArrow(
        _count_bigrams, schema
    ).repartitionByRange("word", "previous")
    counts_df = partial_counts_df.groupBy("word", "previous").agg(
        *[F.sum(n).alias(n) for n in _CLASS_FILTERS]
    )
    shared_exprs = (
        "ordinary + toxic AS shared",
        "trial_ordinary + trial_toxic AS trial_shared",
    )
    entries_df = estimate(counts_df.selectExpr("*", *shared_exprs))
    trial_entries_df = entries_df.select(
        "level", "key", *[col(f"trial_{name}").alias(name) for name in MODELS]
    )
    trial_model = ToxicityModel(
        trial_entries_df, shared_weight=_LEAK / max(toxic_fraction, 2 * _LEAK)
    )

    # The finite range of a float ratio keeps strength below 500, so rounding bounds the number of
    # rows collected to the driver.
    evidence_df = _with_evidence(
        training_df.filter("unseen"), trial_model, MAX_BROADCAST_ENTRIES, BLOCK_BYTES
    )
    histogram = (
        evidence_df.groupBy(F.round(_evidence_strength(), 2).alias("strength"), "toxic")
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by([("strength", "ascending"), ("toxic", "ascending")])
    curve = _fit_calibration_curve(*(column.to_numpy() for column in histogram.columns))
    return replace(
        trial_model, entries=entries_df.select("level", "key", *MODELS), curve=curve
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _COUNT_BATCH_BYTES):
        bigrams = Bigrams.of(batch["text"])
        order = np.lexsort((bigrams.previous, bigrams.words))
        words = bigrams.words[order]
        previous = bigrams.previous[order]
        runs = run_offsets(words, previous)
        counts = pa.table({"word": words[runs[:-1]], "previous": previous[runs[:-1]]})
        for name in _CLASS_FILTERS:
            in_class = repeat_per_segment(np.asarray(batch[name]), bigrams.offsets)[
                order
            ]
            counts = counts.append_column(
                name, [segment_sums(in_class, runs).astype(np.int32)]
            )
        yield from counts.to_batches(_COUNTS_PER_BATCH)


def _fit_calibration_curve(
    strengths: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit logistic regression by damped Newton steps, with unit-variance Gaussian weight priors."""
    features = np.column_stack([np.ones(len(strengths)), strengths])
    weights = np.array(_CALIBRATION_PRIOR)
    for _ in range(200):
        predicted = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (counts * (predicted - is_toxic))
            + weights
            - _CALIBRATION_PRIOR
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(features @ step).max(initial=0), 1)
    return float(weights[0]), max(float(weights[1]), 0.0)


def _with_evidence(
    df: DataFrame, model: ToxicityModel, broadcast_entries: int, block_bytes: int
) -> DataFrame:
    """Replace the `text` column with the columns in `_EVIDENCE_SCHEMA`."""
    shared_weight = model.shared_weight
    schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(_EVIDENCE_SCHEMA)]
    )
    if model.entries.count() <= broadcast_entries:
        compressed_entries = CompressedTable.of(model.entries)
        return df.mapInArrow(
            lambda batches: _compute_evidence(
                batches, compressed_entries.read(), shared_weight
            ),
            schema,
        )

    def compute_block_evidence(block: pa.Table, entries: pa.Table) -> pa.Table:
        batches = block.drop_columns("block").to_batches()
        return pa.Table.from_batches(_compute_evidence(batches, entries, shared_weight))

    total_bytes = (
        df.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 1
    )
    block = pmod(xxhash64(*df.columns), lit(math.ceil(total_bytes / block_bytes)))
    blocks = df.withColumn("block", block).groupBy("block")
    # Lookup keys are deduplicated per block, so even the most frequent word does not skew the join.
    block_entries_df = blocks.applyInArrow(
        _block_lookup_keys, "block long, key long"
    ).join(model.entries, "key")
    return blocks.cogroup(block_entries_df.groupBy("block")).applyInArrow(
        compute_block_evidence, schema
    )


def _block_lookup_keys(block: pa.Table) -> pa.Table:
    batch_keys = [
        Bigrams.of(batch["text"]).entry_keys()
        for batch in rebatch_by_bytes(block.to_batches())
    ]
    keys = pa.chunked_array(batch_keys).unique()
    return pa.table({"block": pa.repeat(block["block"][0], len(keys)), "key": keys})


def _compute_evidence(
    batches: Iterable[pa.RecordBatch], entries: pa.Table, shared_weight: float
) -> Iterator[pa.RecordBatch]:
    language_models = LanguageModels.of(entries)
    for batch in rebatch_by_bytes(batches):
        bigrams = Bigrams.of(batch["text"])
        p_ordinary, p_toxic, p_shared = language_models.probabilities(
            bigrams.previous, bigrams.words
        ).T
        smoothing = p_shared * np.float32(shared_weight / (1 - shared_weight))
        log_ratios = np.log((p_toxic + smoothing) / (p_ordinary + smoothing))
        row_idx = segment_ids(bigrams.offsets)
        n_bigrams = np.diff(bigrams.offsets)
        total_evidence = np.bincount(
            row_idx, np.maximum(log_ratios - _MARGIN, 0), len(batch)
        )
        passthrough_columns = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        evidence_columns = {
            "n_bigrams": n_bigrams,
            "log_ratio": np.bincount(row_idx, log_ratios, len(batch))
            / np.maximum(n_bigrams, 1),
            "evidence": total_evidence / (n_bigrams + _PRIOR_WORDS),
        }
        yield pa.record_batch(passthrough_columns | evidence_columns)
