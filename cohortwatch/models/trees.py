"""Gradient boosting (Friedman 2001) for a single model, run inside one Spark task.

Spark ML's boosting supports neither multiclass labels nor leaf regularisation, and launches a job
for every level of every tree: 16,000 jobs for one of the 400 models in a full run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

from cohortwatch.models.settings import BoostingSettings
from cohortwatch.names import CLASSES
from cohortwatch.operators.folds import balanced_weights

# The per-class gradients sum to zero, so projecting them onto the complex plane is lossless.
_GRADIENT_PLANE = np.exp(2j * np.pi * np.arange(CLASSES) / CLASSES)
# A split must reduce the loss by more than this.
MIN_GAIN = 1e-6
# Approximate number of elements processed per block, sized to fit in the CPU cache.
BLOCK = 1 << 15
# Hessian quantisation step for split finding on large cohorts; leaf values use exact Hessians.
_HESSIAN_STEP = 2.0**-14


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node.

    A row goes to child ``left``, or to ``left + 1`` if its value exceeds the threshold. Leaves
    point to themselves and hold a row of ``values``, one per class.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    values: np.ndarray

    def descend(
        self, features: np.ndarray, nodes: np.ndarray, depth: int
    ) -> np.ndarray:
        """Traverse from ``nodes``, whose last axis indexes ``features`` rows, to the leaves."""
        values = features.ravel()
        offsets = np.arange(len(features)) * features.shape[1]
        for _ in range(depth):
            is_above = values.take(
                offsets + self.feature.take(nodes)
            ) > self.threshold.take(nodes)
            nodes = self.left.take(nodes) + is_above
        return nodes

    def swapped_sums(
        self,
        feature_pairs: np.ndarray,
        groups: np.ndarray,
        roots: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Sum leaf values per student and feature group, with that group's features permuted.

        ``feature_pairs`` stacks the original and replacement features; ``groups`` is a
        feature-by-group membership mask. A permuted path is traversed only from the node where it
        diverges from the student's original path.
        """
        (_, num_rows, num_features), num_groups = feature_pairs.shape, groups.shape[1]

        def advance(nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
            values = feature_pairs.take(rows * num_features + self.feature.take(nodes))
            return self.left.take(nodes) + (values > self.threshold.take(nodes))

        nodes, row_idx = roots.repeat(num_rows), np.tile(
            np.arange(num_rows), len(roots)
        )
        is_on_path = np.ones((len(nodes), num_groups), bool)
        diverged_nodes = path = group = np.empty(0, int)
        for _ in range(depth):
            is_swapped = groups.take(
                self.feature.take(diverged_nodes) * num_groups + group
            )
            diverged_nodes = advance(
                diverged_nodes, row_idx.take(path) + num_rows * is_swapped
            )
            original = advance(nodes, row_idx)
            swapped = advance(nodes, row_idx + num_rows)
            forks = np.flatnonzero(original != swapped)
            group_mask = groups.take(self.feature.take(nodes[forks]), axis=0)
            fork_idx, group_idx = np.divmod(
                np.flatnonzero(group_mask & is_on_path[forks]), num_groups
            )
            is_on_path[forks[fork_idx], group_idx] = False
            path = np.append(path, forks[fork_idx])
            group = np.append(group, group_idx)
            nodes, diverged_nodes = original, np.append(
                diverged_nodes, swapped[forks[fork_idx]]
            )
        baseline = self.values.take(nodes, axis=0)
        deltas = self.values.take(diverged_nodes, axis=0) - baseline.take(path, axis=0)
        cells = row_idx.take(path) * num_groups + group
        delta_sums = np.column_stack(
            [np.bincount(cells, delta, num_rows * num_groups) for delta in deltas.T]
        )
        return baseline.reshape(-1, num_rows, 1, CLASSES).sum(
            axis=0
        ) + delta_sums.reshape(num_rows, num_groups, -1)


# Result of one boosting round: (tree, mean training log loss, mean validation log loss).
Round = tuple[Tree, float, float | None]


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def drawn(rng: np.random.Generator, count: int, share: float) -> np.ndarray:
    return np.sort(rng.permutation(count)[: max(1, round(share * count))])


def gradients_and_hessians(
    probs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-student negative gradients and Hessians, with one row per class like ``probs``."""
    one_hot = labels == np.arange(CLASSES)[:, None]
    # The K / (K - 1) factor compensates for updating all K classes at once.
    return weights * (one_hot - probs), weights * probs * (1 - probs) * CLASSES / (
        CLASSES - 1
    )


def newton_steps(
    gradient_sums: np.ndarray, hessian_sums: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Compute regularised leaf values from per-leaf gradient and Hessian sums."""
    soft_thresholded = gradient_sums - np.clip(
        gradient_sums, -settings.l1_penalty, settings.l1_penalty
    )
    return (
        settings.learning_rate
        * soft_thresholded
        / np.maximum(hessian_sums + settings.l2_penalty, 1e-6)
    )


def threshold_quantiles(bins: int) -> list[float]:
    """Return the quantile levels for split thresholds, spaced more densely in the tails."""
    return ((1 - np.cos(np.pi * np.arange(1, bins) / bins)) / 2).tolist()


def candidate_thresholds(features: np.ndarray, bins: int) -> np.ndarray:
    """Return one row of ascending split thresholds per feature."""
    levels = np.array(threshold_quantiles(bins))
    cuts = np.full((features.shape[1], bins), np.inf)
    for thresholds, column in zip(cuts, np.sort(features.T.astype(float)), strict=True):
        values = np.unique(column)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > bins:
            quantiles = column[(levels * len(column)).astype(int)]
            lower_idx = np.unique(np.searchsorted(values[:-2], quantiles))
        thresholds[: len(lower_idx)] = (values[lower_idx] + values[lower_idx + 1]) / 2
    return cuts


def bin_numbers(features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return each value's bin index (the number of ``cuts`` it exceeds), one row per feature."""
    binned = np.empty(features.shape[::-1], np.min_scalar_type(cuts.shape[1]))
    for feature_bins, thresholds, column in zip(binned, cuts, features.T, strict=True):
        feature_bins[:] = np.searchsorted(thresholds, column)
    return binned


def _left_sums(
    cells: np.ndarray,
    amounts: np.ndarray,
    rows: np.ndarray,
    node: np.ndarray,
    nodes: int,
    bins: int,
) -> np.ndarray:
    """Build cumulative histograms over ``rows``, indexed by statistic, node, bin and feature."""
    num_features = len(cells)
    step = min(num_features, BLOCK // (len(rows) + 1) + 1)
    offsets = node * (bins * num_features)
    tiled_stats = np.tile(amounts.take(rows, axis=1), step)
    sums = np.zeros((2, nodes * bins * num_features), np.complex64)
    for start in range(0, num_features, step):
        indices = (cells[start : start + step].take(rows, axis=1) + offsets).ravel()
        np.add.at(sums[0], indices, tiled_stats[0, : len(indices)])
        np.add.at(sums[1], indices, tiled_stats[1, : len(indices)])
    return _cumulative_bin_sums(sums.reshape(2, nodes, bins, num_features))


def _packed_left_sums(
    binned: Sequence[np.ndarray], amounts: np.ndarray, bins: int
) -> Callable[[np.ndarray, np.ndarray, int], np.ndarray]:
    """Return a ``_left_sums`` variant for large cohorts that sums all four statistics in one pass.

    Counts and Hessians are packed into the high bits of two doubles, and gradients into the low
    bits. Two features share a joint histogram when there are at least as many rows as joint cells.
    """
    unit = 2.0 ** np.ceil(np.log2(2 * np.abs(amounts[0]).sum() + 2))
    hessians = np.rint(amounts[1].real / _HESSIAN_STEP).astype(float)
    packed = amounts[0] + unit * (hessians + 1j)
    pairs = _pair_feature_bins(binned, bins)

    def compute_left_sums(rows: np.ndarray, node: np.ndarray, nodes: int) -> np.ndarray:
        row_stats = packed.take(rows)
        num_features = len(binned)
        ones = np.ones(bins, complex)
        use_joint = len(rows) >= nodes * bins**2
        cells_per_node = bins**2 if use_joint else bins
        offsets = (node * cells_per_node).astype(
            np.min_scalar_type(nodes * cells_per_node)
        )
        unpacked = np.empty((4, num_features, nodes, bins), np.float32)
        step = BLOCK // (4 * nodes * bins)
        for start in range(0, len(pairs), step + 1):
            block = pairs[start : start + step + 1]
            sums = np.zeros((len(block), 2, nodes, bins), complex)
            for (major_hist, minor_hist), cells in zip(sums, block, strict=True):
                cells = cells.take(rows, mode="wrap")
                if use_joint:
                    joint_hist = np.zeros((nodes, bins, bins), complex)
                    np.add.at(
                        joint_hist.ravel(), (cells + offsets).astype(np.intp), row_stats
                    )
                    np.matmul(
                        joint_hist.reshape(-1, bins), ones, out=major_hist.ravel()
                    )
                    np.matmul(ones, joint_hist, out=minor_hist)
                else:
                    major = cells // bins
                    minor = cells - major * bins
                    np.add.at(
                        major_hist.ravel(), (major + offsets).astype(np.intp), row_stats
                    )
                    np.add.at(
                        minor_hist.ravel(), (minor + offsets).astype(np.intp), row_stats
                    )
            out = unpacked[:, 2 * start : 2 * (start + len(block))]
            _unpack_sums(sums.reshape(-1, nodes, bins)[: out.shape[1]], unit, out)
        return np.tri(bins, dtype=np.float32) @ unpacked.transpose(0, 2, 3, 1)

    return compute_left_sums


def _unpack_sums(sums: np.ndarray, unit: float, out: np.ndarray) -> None:
    """Unpack the four ``_packed_left_sums`` statistics into ``out``, overwriting ``sums``."""
    grad_x, hessian, grad_y, counts = out
    low = sums.view(float)
    high = low * (1 / unit)
    np.rint(high, out=high)
    hessian[:], counts[:] = high[..., ::2], high[..., 1::2]
    hessian *= _HESSIAN_STEP
    high *= unit
    low -= high
    grad_x[:], grad_y[:] = sums.real, sums.imag


def _cumulative_bin_sums(sums: np.ndarray) -> np.ndarray:
    return np.tri(sums.shape[2], dtype=np.float32) @ np.concatenate(
        [sums.real, sums.imag]
    )


def _pair_feature_bins(binned: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Return each student's joint histogram index, one row per feature pair."""
    pairs = np.empty((len(binned[::2]), len(binned[0])), np.min_scalar_type(bins**2))
    for cells, major, minor in zip_longest(
        pairs, binned[::2], binned[1::2], fillvalue=0
    ):
        cells[:] = major
        cells *= bins
        cells += minor
    return pairs


def _find_best_splits(
    left: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split, as a flat (bin, feature) index into ``left``, and its gain."""

    def score_leaf(stats: np.ndarray) -> np.ndarray:
        grad_x, hessian, grad_y, counts = stats
        score = np.square(grad_x)
        denominator = hessian + settings.l2_penalty
        score += np.square(grad_y)
        denominator += 1e-3
        score /= denominator
        too_small = counts < settings.min_leaf
        too_small |= hessian < settings.min_leaf_weight
        np.copyto(score, -1e30, where=too_small)
        return score

    num_nodes = left.shape[1]
    step = BLOCK // 2 // left[0, 0].size + 1
    best_idx = np.empty(num_nodes, int)
    best_scores = np.empty(num_nodes, left.dtype)
    for block in (slice(start, start + step) for start in range(0, num_nodes, step)):
        left_stats = left[:, block]
        right_stats = left_stats[:, :, -1:].repeat(left_stats.shape[2], axis=2)
        right_stats -= left_stats
        scores = (score_leaf(left_stats) + score_leaf(right_stats)).reshape(
            left_stats.shape[1], -1
        )
        best_idx[block], best_scores[block] = scores.argmax(axis=1), scores.max(axis=1)
    return best_idx, best_scores - np.abs(score_leaf(left[:, :, -1, 0]))


def _grow_tree(
    binned: np.ndarray,
    amounts: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Grow one tree level-wise; return each node's index in ``columns``, split bin and left child.

    ``binned`` has one row per feature and, like ``amounts``, one column per student.
    """
    num_rows, num_features = len(rows), len(columns)
    if num_rows > BLOCK:
        compute_left_sums = _packed_left_sums(
            [binned[col] for col in columns], amounts, settings.bins
        )
    else:
        cells = np.multiply(
            binned[columns],
            num_features,
            dtype=np.min_scalar_type(settings.bins * num_features),
        )
        cells += np.arange(num_features, dtype=cells.dtype)[:, None]
        compute_left_sums = partial(_left_sums, cells, amounts, bins=settings.bins)
    max_leaves = min(settings.max_leaves or num_rows, 2**settings.max_depth, num_rows)
    structure = np.array([[0], [settings.bins - 1], [0]]).repeat(2 * max_leaves, axis=1)
    structure[2] = np.arange(2 * max_leaves)
    node = np.zeros(num_rows, int)
    frontier = np.array([0])
    num_nodes = 1
    left = compute_left_sums(rows, node, 1)
    for depth in range(1, settings.max_depth + 1):
        best, gain = _find_best_splits(left, settings)
        to_split = np.argsort(-gain)[
            : min(np.sum(gain > MIN_GAIN), max_leaves - (num_nodes + 1) // 2)
        ]
        children = num_nodes + np.arange(2 * len(to_split))
        structure[:, frontier[to_split]] = (
            best[to_split] % num_features,
            best[to_split] // num_features,
            children[::2],
        )
        num_nodes += len(children)
        if (
            not len(to_split)
            or depth == settings.max_depth
            or num_nodes == 2 * max_leaves - 1
        ):
            break
        split_rank = np.full(len(best), -1)
        split_rank[to_split] = np.arange(len(to_split))
        if len(to_split) < len(best):
            active_idx = np.flatnonzero((split_rank >= 0).take(node))
            rows = rows.take(active_idx)
            node = node.take(active_idx)
        row_bins = binned.take(
            (columns[best % num_features] * binned.shape[1]).take(node) + rows
        )
        child = (2 * split_rank).take(node) + (
            row_bins > (best // num_features).astype(row_bins.dtype).take(node)
        )

        # Histogram subtraction: sum only the smaller child and derive its sibling from the parent.
        sizes = np.bincount(child)
        smaller = np.arange(0, len(sizes), 2) + (sizes[1::2] < sizes[::2])
        smaller_idx = np.flatnonzero(
            (smaller.repeat(2) == np.arange(len(sizes))).take(child)
        )
        sums = compute_left_sums(
            rows.take(smaller_idx), child.take(smaller_idx) >> 1, len(to_split)
        )
        is_splittable = sizes >= 2 * settings.min_leaf
        keep_smaller = is_splittable[smaller]
        keep_larger = is_splittable[smaller ^ 1]
        active_children = np.concatenate(
            [smaller[keep_smaller], smaller[keep_larger] ^ 1]
        )
        if not len(active_children):
            break
        parent_sums = left
        left = np.empty((4, len(active_children), *left.shape[2:]), left.dtype)
        for i, pair in enumerate((active_children >> 1).tolist()):
            if active_children[i] == smaller[pair]:
                left[:, i] = sums[:, pair]
            else:
                np.subtract(
                    parent_sums[:, to_split[pair]], sums[:, pair], out=left[:, i]
                )
        frontier_idx = np.zeros(len(sizes), int)
        frontier_idx[active_children] = np.arange(len(active_children))
        if len(active_children) < len(sizes):
            active_idx = np.flatnonzero(is_splittable.take(child))
            rows = rows.take(active_idx)
            child = child.take(active_idx)
        node = frontier_idx.take(child)
        frontier = children[active_children]
    return structure[:, :num_nodes]


class BinnedFeatures(NamedTuple):
    """Thresholds fitted on the training students, and all students' bins, one row per feature."""

    cuts: np.ndarray
    by_feature: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, is_validation: np.ndarray, bins: int
    ) -> BinnedFeatures:
        cuts = candidate_thresholds(features[~is_validation], bins)
        return cls(cuts, bin_numbers(features, cuts))

    def leaves(self, tree: Tree, depth: int) -> np.ndarray:
        """Return each student's leaf index in a tree whose thresholds are bin indices."""
        num_rows = self.by_feature.shape[1]
        offsets = tree.feature * num_rows
        split_bin = tree.threshold.astype(self.by_feature.dtype)
        nodes = tree.left[0] + (self.by_feature[tree.feature[0]] > split_bin[0])
        rows = np.arange(num_rows)
        for _ in range(depth - 1):
            is_above = self.by_feature.take(
                offsets.take(nodes) + rows
            ) > split_bin.take(nodes)
            nodes = tree.left.take(nodes) + is_above
        return nodes


def boost(
    features: np.ndarray,
    labels: np.ndarray,
    is_validation: np.ndarray,
    settings: BoostingSettings,
) -> Iterator[Round]:
    """Yield each round's tree with the resulting mean training and validation log loss."""
    return boost_binned(
        BinnedFeatures.of(features, is_validation, settings.bins),
        labels,
        is_validation,
        settings,
    )


def boost_binned(
    binned: BinnedFeatures,
    labels: np.ndarray,
    is_validation: np.ndarray,
    settings: BoostingSettings,
) -> Iterator[Round]:
    """Like ``boost``, but on pre-binned features that several models can share."""
    cuts, by_feature = binned
    train_idx, (num_features, num_rows) = (
        np.flatnonzero(~is_validation),
        by_feature.shape,
    )
    class_weights = balanced_weights(dict(enumerate(np.bincount(labels[train_idx]))))
    weights = np.array(class_weights if settings.balanced else [1.0] * CLASSES)[labels]
    margins = np.zeros((CLASSES, num_rows))
    probs = softmax(margins.T).T
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.rounds):
        rows = train_idx[drawn(rng, len(train_idx), settings.row_share)]
        columns = drawn(rng, num_features, settings.feature_share)
        gradients, hessians = gradients_and_hessians(probs, labels, weights)
        amounts = np.array(
            [_GRADIENT_PLANE @ gradients, hessians.mean(axis=0) + 1j], "complex64"
        )
        feature, split_bin, left = _grow_tree(
            by_feature, amounts, rows, columns, settings
        )

        tree = Tree(columns[feature], split_bin, left, np.zeros((len(left), CLASSES)))
        leaves = binned.leaves(tree, settings.max_depth)
        # Assign unsampled rows to a dummy leaf whose sums are discarded.
        leaf_idx = np.full(num_rows, len(left))
        leaf_idx[rows] = leaves.take(rows)
        sums = [
            np.bincount(leaf_idx, stat, len(left) + 1)[:-1]
            for stat in (*gradients, *hessians)
        ]
        sums = np.column_stack(sums)
        leaf_values = newton_steps(sums[:, :CLASSES], sums[:, CLASSES:], settings)
        margins += leaf_values.T.take(leaves, axis=1)
        probs = softmax(margins.T).T
        losses = -np.log(probs[labels, np.arange(num_rows)])
        validation_loss = losses[is_validation].mean() if is_validation.any() else None
        tree = tree._replace(
            threshold=cuts[tree.feature, split_bin], values=leaf_values
        )
        yield tree, losses[train_idx].mean(), validation_loss
