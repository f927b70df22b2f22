"""Train random forests with MLlib and compile them to SQL expressions."""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def fit_forest_sql(
    df: DataFrame, label_col: str, struct_col: str, num_trees: int, max_depth: int
) -> str:
    """Fit a random forest to the 0/1 `label_col`, using all other columns as numeric features.

    Returns a SQL expression for the fraction of trees that predict 1. The expression reads each
    feature from the field of the same name in `struct_col`.
    """
    feature_cols = [name for name in df.columns if name != label_col]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        df
    )
    classifier = RandomForestClassifier(
        labelCol=label_col,
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.4",
        seed=1,
    )
    fields = [f"{struct_col}.{name}" for name in feature_cols]
    nodes = _TREE_NODE_PATTERN.finditer(classifier.fit(assembled).toDebugString)
    tree_exprs = [_subtree_to_sql(nodes, fields) for _ in range(num_trees)]
    return f"({' + '.join(tree_exprs)}) / {num_trees}"


def _subtree_to_sql(nodes: Iterator[re.Match], fields: Sequence[str]) -> str:
    """Convert the next subtree in MLlib's debug string to SQL. Nodes are listed in preorder."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return str(int(float(prediction)))
    left = _subtree_to_sql(nodes, fields)
    right = _subtree_to_sql(nodes, fields)
    return f"if({fields[int(feature)]} <= {threshold}D, {left}, {right})"
