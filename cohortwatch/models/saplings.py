"""Level-wise growth of a classification tree: class histograms and Gini split selection."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np

from cohortwatch.models.trees import BLOCK, Tree
from cohortwatch.names import CLASSES

LEAF = -1
# Relative gains below this are treated as rounding error.
_MIN_GAIN = 1e-6


def as_tree(nodes: np.ndarray) -> Tree:
    """Build a ``Tree`` from one column per node, in level order: feature, threshold, class counts."""
    is_split = nodes[0] != LEAF
    left = np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split)))
    thresholds = np.where(is_split, nodes[1], np.iinfo(nodes.dtype).max)
    return Tree(np.maximum(nodes[0], 0, dtype=int), thresholds, left, nodes[2:].T)


def _purity(counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return the weighted node size times (1 - Gini impurity). ``counts`` has one row per class."""
    total = counts[0] * class_weights[0]
    squares = np.square(total)
    for risk in range(1, CLASSES):
        weighted = counts[risk] * class_weights[risk]
        total += weighted
        squares += np.square(weighted, out=weighted)
    total += 1e-20
    return np.divide(squares, total, out=squares)


class GrowingTree:
    """A level-wise tree builder. ``candidates`` holds the features sampled for each ``open`` node.

    A node in the last level is open if it has several classes and over ``max_leaf_size`` students.
    """

    def __init__(
        self,
        counts: np.ndarray,
        width: int,
        max_leaf_size: int,
        rng: np.random.Generator,
    ):
        self._width = width
        self._enough = max_leaf_size
        self._random = rng
        self.levels: list[np.ndarray] = []
        self._add_level(counts[:, None])

    def nodes(self) -> np.ndarray:
        return np.hstack(self.levels)

    def histograms(self, binned: np.ndarray, sample: tuple, bins: int) -> np.ndarray:
        """Count students per bin, class, candidate feature and open node.

        ``sample`` holds their row offsets into ``binned``, node indices, labels and sample weights.
        """
        row_offsets, node, labels, sample_weights = sample
        num_candidates, num_nodes = self.candidates.shape
        counts = np.zeros((bins, CLASSES, num_candidates, num_nodes), np.float32)
        index_type = np.min_scalar_type(counts.size).type
        class_node_offsets = (labels * (num_candidates * num_nodes) + node).astype(
            index_type
        )
        candidate_offsets = np.arange(
            0, num_candidates * num_nodes, num_nodes, dtype=index_type
        )[:, None]
        sample_weights = (
            np.ones(len(node), counts.dtype)
            if sample_weights is None
            else sample_weights
        )
        # Read all candidate features for a small chunk of rows at a time, for CPU cache locality.
        chunk_size = BLOCK // num_candidates + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(node), chunk_size)
        ):
            indices = self.candidates.take(node[chunk], axis=1, mode="wrap")
            indices += row_offsets[chunk]
            buckets = binned.take(indices, mode="wrap").astype(index_type)
            buckets *= index_type(counts[0].size)
            buckets += class_node_offsets[chunk]
            buckets += candidate_offsets
            indices[:] = buckets
            np.add.at(
                counts.ravel(),
                indices.ravel(),
                sample_weights[None, chunk].repeat(num_candidates, 0).ravel(),
            )
        return counts

    def split(
        self, histograms: np.ndarray, class_weights: np.ndarray, min_leaf: int
    ) -> tuple:
        """Apply the split that most reduces each open node's weighted Gini impurity.

        Returns the features, the thresholds, and each child's index among the new open nodes, or -1.
        """
        num_bins = len(histograms)
        node_ids = np.arange(len(self.open))
        class_weights = class_weights.astype(histograms.dtype)
        cumsum_matrix = np.tri(num_bins, dtype=histograms.dtype)
        by_class = histograms.reshape(num_bins, CLASSES, -1).swapaxes(0, 1)
        scores = np.empty_like(by_class[0])
        chunk_size = BLOCK // 2 // num_bins + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, scores.shape[1], chunk_size)
        ):
            left = cumsum_matrix @ by_class[:, :, chunk]
            right = left[:, -1:].repeat(num_bins, axis=1)
            right -= left
            purity = _purity(left, class_weights)
            purity += _purity(right, class_weights)
            purity *= (
                np.minimum(reduce(np.add, left), reduce(np.add, right)) >= min_leaf
            )
            scores[:, chunk] = purity
        threshold, candidate = np.divmod(
            scores.reshape(-1, len(node_ids)).argmax(axis=0), len(self.candidates)
        )
        best_columns = candidate * len(node_ids) + node_ids
        feature = self.candidates[candidate, node_ids]
        left = cumsum_matrix @ by_class[:, :, best_columns]
        best_left = left[:, threshold, node_ids]
        parent = left[:, -1]
        has_gain = scores[threshold, best_columns] > (1 + _MIN_GAIN) * _purity(
            parent, class_weights
        )
        self.levels[-1][:2, self.open[has_gain]] = (
            feature[has_gain],
            threshold[has_gain],
        )
        child_counts = np.concatenate([best_left, parent - best_left]).T
        self._add_level(child_counts[has_gain].reshape(-1, CLASSES).T)
        child_index = np.full(2 * len(node_ids), -1)
        child_index[np.flatnonzero(has_gain.repeat(2))[self.open]] = np.arange(
            len(self.open)
        )
        return feature, threshold, child_index

    def _add_level(self, counts: np.ndarray) -> None:
        self.levels.append(
            np.vstack([np.full_like(counts[:2], LEAF), counts]).astype(np.int32)
        )
        sizes = counts.sum(axis=0)
        self.open = np.flatnonzero(
            (sizes > self._enough) & (sizes > counts.max(axis=0))
        )
        # Sample features without replacement (Floyd's algorithm), vectorised over all open nodes.
        upper_bounds = np.arange(
            self._width - math.ceil(math.sqrt(self._width)), self._width
        )
        draws = (
            self._random.random((len(upper_bounds), len(self.open))).T
            * (upper_bounds + 1)
        ).T
        self.candidates = draws.astype(int)
        is_selected = np.zeros(len(self.open) * self._width, bool)
        node_offsets = np.arange(0, len(is_selected), self._width)
        for features, upper_bound in zip(self.candidates, upper_bounds, strict=True):
            features[is_selected[features + node_offsets]] = upper_bound
            is_selected[features + node_offsets] = True
