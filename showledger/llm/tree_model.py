"""A tree-structured conditional random field that labels nodes as content or non-content.

The score of a labelling sums each content node's feature weights and a pairwise potential that
depends on the node's role and its parent's label. Sum-product message passing, up to the roots and
back down, gives exact marginals. Each level is vectorized across all trees in a batch.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.15
_REGULARIZATION = 0.2
# Decay rates for the moving averages of the gradient and the squared gradient.
_ADAM_BETAS = 0.8, 0.95


@dataclass(frozen=True)
class FeatureTrees:
    """A batch of trees: each node's `parent`, feature `slots` and `role`, and nodes by depth."""

    parent: np.ndarray
    slots: np.ndarray
    role: np.ndarray
    levels: list[np.ndarray]


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: a weight per feature slot and a potential per (role, parent label) pair."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, trees: FeatureTrees) -> np.ndarray:
        """Return the probability that each node is content."""
        return self.joint_marginals(trees).sum(axis=1)

    def joint_marginals(self, trees: FeatureTrees) -> np.ndarray:
        """Return P(content, non-content parent) and P(content, content parent) for each node.

        A root is treated as the child of a content node.
        """
        log_odds = self.weights[trees.slots].sum(axis=1)
        beliefs = self.potentials[trees.role]
        for depth, level in reversed(list(enumerate(trees.levels))):
            scores = beliefs[level] + log_odds[level, None]
            log_normalizers = np.maximum(scores, 0) + np.log1p(np.exp(-np.abs(scores)))
            beliefs[level] = np.exp(scores - log_normalizers)
            if depth:
                np.add.at(
                    log_odds,
                    trees.parent[level],
                    log_normalizers[:, 1] - log_normalizers[:, 0],
                )

        p_content = np.ones(len(log_odds))
        for level in trees.levels:
            p_parent = p_content[trees.parent[level]]
            joint = beliefs[level] * np.column_stack([1 - p_parent, p_parent])
            beliefs[level], p_content[level] = joint, joint[:, 0] + joint[:, 1]
        return beliefs


def fit_tree_model(
    trees: FeatureTrees, is_content: np.ndarray, n_slots: int, n_roles: int
) -> TreeModel:
    """Fit the CRF with Adam, maximizing the L2-regularized log-likelihood of `is_content`."""
    used_slots, compact_slots = np.unique(trees.slots, return_inverse=True)
    trees = FeatureTrees(
        trees.parent, compact_slots.reshape(trees.slots.shape), trees.role, trees.levels
    )
    parent_is_content = is_content[trees.parent] | (
        trees.parent == np.arange(len(is_content))
    )
    observed = np.column_stack(
        [is_content & ~parent_is_content, is_content & parent_is_content]
    )

    params, first_moment, second_moment = np.zeros((3, len(used_slots) + 2 * n_roles))
    model = TreeModel(
        params[: len(used_slots)], params[len(used_slots) :].reshape(n_roles, 2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        errors = model.joint_marginals(trees) - observed
        node_gradients = np.repeat(errors[:, 0] + errors[:, 1], trees.slots.shape[1])
        role_gradients = np.column_stack(
            [np.bincount(trees.role, column, n_roles) for column in errors.T]
        )
        gradient = np.r_[
            np.bincount(trees.slots.ravel(), node_gradients, len(used_slots)),
            role_gradients.ravel(),
        ]
        gradient = gradient + _REGULARIZATION * params
        first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-8
        params -= (
            _LEARNING_RATE * first_moment / (1 - _ADAM_BETAS[0] ** step) / gradient_rms
        )

    weights = np.zeros(n_slots)
    weights[used_slots] = model.weights
    return TreeModel(weights, model.potentials.copy())
