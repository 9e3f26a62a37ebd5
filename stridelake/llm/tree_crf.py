"""A tree-structured conditional random field (CRF) with binary states and a shared parent-child potential."""

from dataclasses import dataclass

import numpy as np

from stridelake.llm.arrays import run_bounds

_TRAINING_STEPS = 120


@dataclass(frozen=True)
class TreeCRFModel:
    """CRF parameters. State 1 adds ``features @ weights`` to the log potential; each edge adds ``edges[parent, child]``."""

    weights: np.ndarray
    edges: np.ndarray


class Forest:
    """A batch of trees stored as flat node arrays. A root has depth zero and is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray, features: np.ndarray):
        self.parents, self.features = parents, features
        depth_order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            depth_order, run_bounds(depths[depth_order])[1:-1]
        )

    def marginals(self, model: TreeCRFModel) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's probability of state 1 and the expected edge counts per state pair using sum-product."""
        # Upward pass: sum the child messages to get each node's log odds given its subtree.
        log_odds = self.features @ model.weights
        for level in reversed(self.levels):
            message_0, message_1 = (
                np.logaddexp(potential[0], potential[1] + log_odds[level])
                for potential in model.edges
            )
            np.add.at(log_odds, self.parents[level], message_1 - message_0)
        # Downward pass: given its parent, a node is conditionally independent of everything outside its subtree.
        beliefs = np.zeros(len(log_odds))
        edge_counts = np.zeros((2, 2))
        beliefs[self.roots] = _sigmoid(log_odds[self.roots])
        for level in self.levels:
            parent_beliefs = beliefs[self.parents[level]]
            for counts, potential, parent_prob in zip(
                edge_counts, model.edges, (1 - parent_beliefs, parent_beliefs)
            ):
                joint_prob = parent_prob * _sigmoid(
                    potential[1] - potential[0] + log_odds[level]
                )
                beliefs[level] += joint_prob
                counts += (parent_prob - joint_prob).sum(), joint_prob.sum()
        return beliefs, edge_counts


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit(
    forest: Forest, labels: np.ndarray, prior: TreeCRFModel, prior_strength: float
) -> TreeCRFModel:
    """Fit the MAP estimate under a Gaussian prior centred on ``prior``, using resilient propagation (Rprop)."""
    labels = labels.astype(np.int64)
    children = np.flatnonzero(forest.parents != np.arange(len(labels)))
    observed_counts = np.bincount(
        2 * labels[forest.parents[children]] + labels[children], minlength=4
    )
    prior_mean = np.append(prior.weights, prior.edges)
    params = prior_mean.copy()
    step_sizes = np.full(len(prior_mean), 0.1)
    prev_direction = np.zeros(len(prior_mean))
    model = TreeCRFModel(params[:-4], params[-4:].reshape(2, 2))
    for _ in range(_TRAINING_STEPS):
        beliefs, expected_counts = forest.marginals(model)
        gradient = np.append(
            (labels - beliefs) @ forest.features,
            observed_counts - expected_counts.ravel(),
        )
        direction = np.sign(gradient - prior_strength * (params - prior_mean))
        step_sizes *= np.choose(
            (direction * prev_direction).astype(int) + 1, (0.5, 1.0, 1.2)
        )
        prev_direction = np.where(direction * prev_direction < 0, 0, direction)
        params += prev_direction * step_sizes
    return model
