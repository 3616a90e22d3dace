"""Vector space partitioning learned from the k-NN graph of a sample (Dong et al., 2020)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablepulse.llm.descent import minimize

_NUM_NEIGHBORS = 10
_HIDDEN_UNITS = 128
_SMOOTHING_STEPS = 64
_DISTANCE_BATCH_SIZE = 2**22
# Clipping bound for standardized components, so that an outlier cannot dominate the fit.
_REACH = 8.0


@dataclass(frozen=True)
class Router:
    """A single-hidden-layer network that predicts which partitions hold a vector's neighbors."""

    center: np.ndarray
    scale: float
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int) -> Router:
        """Split the sample's k-NN graph into balanced partitions and learn to predict them.

        Each vector's soft label is the distribution of its own and its neighbors' partitions, so
        the router's lower-ranked predictions are meaningful too.
        """
        rng = np.random.default_rng(0)
        neighbors = _build_knn_graph(sample)
        partition_ids = partition_graph(neighbors, num_partitions)
        targets = np.zeros((len(sample), num_partitions), np.float32)
        for neighbor in neighbors.T:
            targets[np.arange(len(sample)), partition_ids[neighbor]] += (
                1 / neighbors.shape[1]
            )

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.standard_normal((fan_in, fan_out), np.float32) / fan_in**0.5

        center = np.median(sample, axis=0)
        scale = np.median(np.abs(sample - center).mean(axis=1)) or 1.0
        w1 = init_weights(sample.shape[1], _HIDDEN_UNITS)
        w2 = init_weights(_HIDDEN_UNITS, num_partitions)
        biases = [np.zeros(weights.shape[1], np.float32) for weights in (w1, w2)]
        router = cls(center, scale, (w1, biases[0], w2, biases[1]))
        inputs = router._standardized(sample).astype(np.float32)

        def objective() -> tuple[float, list[np.ndarray]]:
            hidden, scores = router._forward(inputs)
            scores -= scores.max(axis=1, keepdims=True)
            scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
            dz2 = (np.exp(scores) - targets) / len(inputs)
            dz1 = dz2 @ w2.T * (hidden > 0)
            gradients = [
                inputs.T @ dz1,
                dz1.sum(axis=0),
                hidden.T @ dz2,
                dz2.sum(axis=0),
            ]
            return -(targets * scores).sum() / len(inputs), gradients

        minimize(objective, router.layers, rate=0.02, tolerance=5e-3)
        return router

    @property
    def partitions(self) -> int:
        return len(self.layers[-1])

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        scores = self._forward(self._standardized(vectors))[1]
        return np.argsort(-scores, axis=1, kind="stable").astype(np.int32)

    def _standardized(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.center) / self.scale).clip(-_REACH, _REACH)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return hidden, hidden @ w2 + b2


def partition_graph(neighbors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign nodes to ``num_partitions`` equal-sized partitions, keeping the edge cut small."""
    partition_ids = np.zeros(len(neighbors), np.intp)
    pending = [(np.arange(len(neighbors)), num_partitions)]
    while pending:
        nodes, num_parts = pending.pop()
        if num_parts > 1:
            local_ids = np.full(len(neighbors), -1)
            local_ids[nodes] = np.arange(len(nodes))
            neighbor_ids = local_ids[neighbors[nodes]]
            source, column = np.nonzero(
                (neighbor_ids >= 0) & (neighbor_ids != local_ids[nodes, None])
            )
            edges = np.stack([source, neighbor_ids[source, column]])
            lower_parts = num_parts // 2
            is_upper = _bisect(edges, len(nodes), len(nodes) * lower_parts // num_parts)
            partition_ids[nodes[is_upper]] += lower_parts
            pending += [
                (nodes[~is_upper], lower_parts),
                (nodes[is_upper], num_parts - lower_parts),
            ]
    return partition_ids


def _bisect(edges: np.ndarray, num_nodes: int, lower_size: int) -> np.ndarray:
    """Approximate a spectral bisection, then swap nodes as long as that reduces the edge cut."""
    source, target = np.hstack([edges, edges[::-1]])
    degree = np.bincount(source, minlength=num_nodes) + 1
    values = np.random.default_rng(0).standard_normal(num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        values = (values + np.bincount(source, values[target], num_nodes)) / degree
        values = (values - values.mean()) / (values.std() or 1)
    is_upper = np.argsort(np.argsort(values)) >= lower_size
    num_swaps = max(min(lower_size, num_nodes - lower_size) // 8, 1)
    while num_swaps:
        is_cut = is_upper[source] != is_upper[target]
        by_gain = np.argsort(
            degree - 2 * np.bincount(source, is_cut, num_nodes), kind="stable"
        )
        candidate = is_upper.copy()
        candidate[by_gain[is_upper[by_gain]][:num_swaps]] = False
        candidate[by_gain[~is_upper[by_gain]][:num_swaps]] = True
        if np.count_nonzero(candidate[source] != candidate[target]) < is_cut.sum():
            is_upper = candidate
        else:
            num_swaps //= 2
    return is_upper


def _build_knn_graph(sample: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's nearest neighbors, including the vector itself."""
    centered = sample - np.median(sample, axis=0)
    half_sq_norms = (centered**2).sum(axis=1) / 2
    k = min(_NUM_NEIGHBORS + 1, len(sample))
    batches = np.array_split(centered, len(sample) ** 2 // _DISTANCE_BATCH_SIZE + 1)
    nearest = (
        np.argpartition(half_sq_norms - batch @ centered.T, k - 1) for batch in batches
    )
    return np.vstack([indices[:, :k].copy() for indices in nearest])
