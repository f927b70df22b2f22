"""Extract the main text of web pages with a graphical model over their DOM trees.

Each element and text node is a binary variable indicating whether it is or contains content.
Parent-child potentials propagate evidence: a long paragraph raises the content probability of its
container, and so of a one-word sibling, while a comments section lowers it for all its descendants
(see `tree_model`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
)

from showledger.llm.dom import DomForest, parse_pages
from showledger.llm.dom_features import ROLES, NUM_FEATURES, extract_node_features
from showledger.llm.sampling import sample_within_budget
from showledger.llm.texts import rebatch_by_bytes
from showledger.llm.tree_model import TreeModel, FeatureTrees, fit_tree_model

MAX_TRAINING_BYTES = 16 << 20

_LABELS = {"content": 1, "boilerplate": 2}


def train_extractor(
    labelled_pages: DataFrame, max_training_bytes: int = MAX_TRAINING_BYTES
) -> TreeModel:
    """Learn from pages whose `html` marks the main text with `data-label="content"`.

    A label holds for all inside its element, up to any `data-label="boilerplate"`. Text under no
    label is boilerplate. A uniform sample of whole pages within `max_training_bytes` is used.
    Without any content to learn from, the model extracts nothing.
    """
    pages = labelled_pages.select(_valid_html())
    sample = sample_within_budget(
        pages, col("text"), octet_length("text") + 64, max_training_bytes
    )
    forest = parse_pages(
        sorted(sample.toArrow()["text"].to_pylist()) or ["<p>none</p>"]
    )
    labels = np.array([_LABELS.get(kind.label, 0) for kind in forest.kinds])[
        forest.kind
    ]
    is_content_text = (forest.inherit(labels) == _LABELS["content"]) & (
        forest.kind == 0
    )
    return fit_tree_model(
        _build_feature_trees(forest),
        forest.sum_upward(is_content_text) > 0,
        NUM_FEATURES,
        len(ROLES),
    )


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Extract the text nodes with a content probability above 0.5 from each page's full `html`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. No shuffle is required.

    Returns one row per input row, with `page_id`, `url`, `text` and `n_chars`.

    Pages that are null, empty or have no content produce an empty string. Malformed HTML is parsed
    roughly as a browser would parse it. Null ids and URLs are passed through, duplicate rows are
    preserved, other columns are ignored, and an empty input produces an empty result.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            forest = parse_pages(batch["text"].to_pylist())
            is_content = model.marginals(_build_feature_trees(forest)) > 0.5
            yield batch.set_column(
                2, "text", pa.array(_join_content_text(forest, is_content), pa.string())
            )

    input_df = pages.select("page_id", col("url").cast("string"), _valid_html())
    extracted = input_df.mapInArrow(extract_batches, input_df.schema.toNullable())
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _valid_html() -> Column:
    return make_valid_utf8(coalesce(col("html").cast("string"), lit(""))).alias("text")


def _build_feature_trees(forest: DomForest) -> FeatureTrees:
    return FeatureTrees(forest.parent, *extract_node_features(forest), forest.levels)


def _join_content_text(forest: DomForest, is_content: np.ndarray) -> list[str]:
    page_texts = [[] for _ in forest.levels[0]]
    page_indices = forest.page[forest.leaves].tolist()
    keep_mask = is_content[forest.leaves].tolist()
    for page_idx, keep, text in zip(page_indices, keep_mask, forest.texts):
        page_texts[page_idx].append(text if keep else " ")
    return [" ".join("".join(texts).split()) for texts in page_texts]
