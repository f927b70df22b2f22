"""Multinomial naive Bayes using an array column of `terms` as features.

The model is a table with one row per term, listing the labels that the term occurs with. Training
is a single grouped count. For prediction, the input is partitioned into blocks, and each block is
joined to the model rows for the terms it contains. Each block is scored in its own task, so Spark
never materializes a row per (example, label) pair.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from showledger.operators.joins import join_table
from showledger.operators.multivalue import explode_with_weights
from showledger.sources.scratch import checkpoint_to_scratch, staged

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_TERMS = 2_000_000
_RUNS_PER_BLOCK = 64

# Added to every row, so its count per label is that label's prior weight.
_BIAS_TERM = ""

# Weights and logarithms use fixed-point integers, so results do not depend on summation order.
_COUNT_SCALE = 720_720
_LOG_SCALE = 1 << 30


def fit_classifier(
    train_df: DataFrame, smoothing: float = 0.5, block_terms: int = BLOCK_TERMS
) -> Callable[[DataFrame], DataFrame]:
    """Fit on `terms` and `labels`, and return a function that adds a `prediction` column.

    A row with k labels contributes a weight of 1/k to each. Unseen terms are ignored, and ties
    resolve to the smallest label. If the training set is empty, all predictions are null. Rows are
    scored in blocks of about `block_terms` terms; the block size does not affect the predictions.
    """
    model_df = _estimate_parameters(train_df, smoothing)

    def predict(df: DataFrame) -> DataFrame:
        blocks_df, num_blocks = _assign_blocks(df, block_terms)
        # Deduplicate terms per block so that frequent words do not skew the join.
        term = explode_outer(_distinct_terms()).alias("term")
        lookup_keys_df = blocks_df.select(col("_block").alias("asker"), term).distinct()
        # Force a sort-merge join: the model is far smaller on disk, so Spark might broadcast it.
        block_params_df = lookup_keys_df.join(
            model_df.hint("merge"), "term"
        ).repartitionById(num_blocks, "asker")
        partitioned_df = blocks_df.repartitionById(num_blocks, "_block")
        cogrouped = partitioned_df.groupBy("_block").cogroup(
            block_params_df.groupBy("asker")
        )
        return cogrouped.applyInArrow(
            _predict_block, StructType([*df.schema]).add("prediction", "string")
        )

    return predict


def _assign_blocks(df: DataFrame, block_terms: int) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based `_block` id, along with the number of blocks.

    Short runs of consecutive rows are packed into blocks by their actual term counts. A block
    therefore exceeds `block_terms` by less than one run, even when long texts are clustered.
    """
    row_size = expr("nvl(array_size(terms), 0) + 1")
    indexed_df = checkpoint_to_scratch(
        df.withColumns({"_row": monotonically_increasing_id(), "_size": row_size})
    )
    num_rows, num_terms = indexed_df.selectExpr(
        "count(*)", "nvl(sum(_size), 1)"
    ).first()
    num_blocks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_terms / block_terms),
    )
    rows_per_run = max(num_rows // (num_blocks * _RUNS_PER_BLOCK), 1)
    indexed_df = indexed_df.withColumn("_run", expr(f"_row div {rows_per_run}"))
    run_sizes_df = indexed_df.groupBy("_run").agg(F.sum("_size").alias("_size"))
    offset_sql = "sum(_size) OVER (ORDER BY _run) - _size"
    assignments_df = run_sizes_df.selectExpr(
        "_run", f"int(({offset_sql}) div {math.ceil(num_terms / num_blocks)}) AS _block"
    )
    return (
        indexed_df.join(broadcast(assignments_df), "_run").drop(
            "_run", "_row", "_size"
        ),
        num_blocks,
    )


def _distinct_terms() -> Column:
    return array_union("terms", lit([_BIAS_TERM]))


def _fixed_point_log(value: Column) -> Column:
    return F.round(ln(value) * _LOG_SCALE).cast("long")


def _estimate_parameters(train_df: DataFrame, smoothing: float) -> DataFrame:
    """Build the model table: each `term` with its label ids (`labels`) and log-likelihood `gains`.

    The `_BIAS_TERM` row holds `priors` instead. For each label in order, it lists the `name`, the
    `prior` and the `floor`, which is the log-likelihood of a term never seen with that label.
    """
    terms_df = train_df.select("labels", _distinct_terms().alias("terms"))
    examples_df = explode_with_weights(terms_df, col("labels"), "name")
    pairs_df = examples_df.selectExpr(
        "name", "explode_outer(terms) AS term", f"{_COUNT_SCALE} div k AS units"
    )
    with staged(
        pairs_df.groupBy("name", "term").agg(F.sum("units").alias("units"))
    ) as counts_df:
        is_feature = col("term") != _BIAS_TERM
        scaled_count = col("units")
        vocab_size = counts_df.filter(is_feature).select("term").distinct().count()
        smoothed_total = F.sum(
            when(is_feature, scaled_count).otherwise(0)
        ) / _COUNT_SCALE + smoothing * max(vocab_size, 1)
        priors_df = counts_df.groupBy("name").agg(
            _fixed_point_log(F.sum(when(~is_feature, scaled_count))).alias("prior"),
            _fixed_point_log(smoothing / smoothed_total).alias("floor"),
        )
        label_id = row_number().over(Window.orderBy("name")) - 1
        with staged(
            priors_df.dropna().select(label_id.alias("label"), "*")
        ) as labels_df:
            gain = _fixed_point_log(
                1 + scaled_count / (_COUNT_SCALE * smoothing)
            ).alias("gain")
            gains_df = (
                join_table(
                    counts_df.filter(is_feature),
                    labels_df.select("name", "label"),
                    "name",
                )
                .groupBy("term")
                .agg(sort_array(collect_list(struct("label", gain))).alias("own"))
                .selectExpr("term", "own.label AS labels", "own.gain AS gains")
            )
            sorted_priors = sort_array(collect_list(struct("*"))).alias("priors")
            bias_df = labels_df.agg(lit(_BIAS_TERM).alias("term"), sorted_priors)
            return checkpoint_to_scratch(
                gains_df.unionByName(bias_df, allowMissingColumns=True)
            )


def _predict_block(block: pa.Table, entries: pa.Table) -> pa.Table:
    predictions = _predict_labels(block["terms"].combine_chunks(), entries)
    return block.drop_columns("_block").append_column("prediction", [predictions])


def _predict_labels(terms: pa.ListArray, entries: pa.Table) -> pa.Array:
    """Return each row's best label, scoring one label at a time to avoid a row-by-label matrix."""
    priors = entries["priors"].combine_chunks().flatten()
    if not len(priors):
        return pa.nulls(len(terms), priors.field("name").type)
    entries = entries.filter(entries["gains"].is_valid())
    row_indices, term_indices = _lookup_known_terms(
        terms, entries["term"].combine_chunks()
    )
    known_term_counts = np.bincount(row_indices, minlength=len(terms))
    nonempty_rows = np.flatnonzero(known_term_counts)
    row_starts = np.searchsorted(row_indices, nonempty_rows)

    label_lists = entries["labels"].combine_chunks()
    label_ids = label_lists.flatten().to_numpy()
    entry_indices = label_lists.value_parent_indices().to_numpy()
    gains = entries["gains"].combine_chunks().flatten().to_numpy()
    label_ends = np.cumsum(np.bincount(label_ids, minlength=len(priors)))
    indices_by_label = np.split(np.argsort(label_ids, kind="stable"), label_ends[:-1])

    best_scores = np.full(len(terms), np.iinfo(np.int64).min)
    best_labels = np.zeros(len(terms), np.int64)
    for label_params, gain_indices in zip(priors.to_pylist(), indices_by_label):
        term_gains = np.zeros(len(entries), np.int64)
        term_gains[entry_indices[gain_indices]] = gains[gain_indices]
        scores = label_params["prior"] + label_params["floor"] * known_term_counts
        scores[nonempty_rows] += np.add.reduceat(term_gains[term_indices], row_starts)
        best_labels[scores > best_scores] = label_params["label"]
        best_scores = np.maximum(best_scores, scores)
    return priors.field("name").take(
        pa.array(best_labels, mask=np.asarray(terms.is_null()))
    )


def _lookup_known_terms(
    terms: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, `vocabulary` index) pairs as two arrays, sorted by row."""
    term_indices = pc.index_in(terms.flatten(), vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(
        np.arange(len(terms)), terms.value_lengths().fill_null(0).to_numpy()
    )
    packed_pairs = np.sort((row_indices << 32 | term_indices)[term_indices >= 0])
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
