"""Distributed histogram-based gradient boosting for cohorts of any size (Panda et al. 2009).

Each tree level takes one aggregation. Partitions sum their gradients per node, feature and bin, a
shuffle merges those histograms, and a window over the bins finds each node's best split. Student
rows are never shuffled, and only one row per node is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortwatch.functions.constants import double_array_literal
from cohortwatch.models.settings import BoostingSettings
from cohortwatch.models.trees import (
    MIN_GAIN,
    Round,
    Tree,
    bin_numbers,
    threshold_quantiles,
    drawn,
    newton_steps,
    gradients_and_hessians,
    softmax,
)
from cohortwatch.names import CLASSES, FEATURES, LABEL, STUDENT, VALIDATES
from cohortwatch.operators.coarse_tallies import coarse_tallies
from cohortwatch.operators.folds import balanced_weights, class_counts
from cohortwatch.operators.matrices import to_list_array, to_matrix
from cohortwatch.operators.quantiles import QUANTILES, quantiles_from_counts
from cohortwatch.session import ship_package
from cohortwatch.sources.scratch import ScratchTable

_MARGINS = [f"margin_{risk}" for risk in range(CLASSES)]
_GRADIENTS = [f"gradient_{risk}" for risk in range(CLASSES)]
_HESSIANS = [f"curvature_{risk}" for risk in range(CLASSES)]
_HISTOGRAM_STATS = [*_GRADIENTS, *_HESSIANS, "students"]
# Rounds between margin checkpoints. Trees added since the last one are re-evaluated on every pass.
_CHECKPOINT_INTERVAL = 5
# Correction factor for updating all classes at once.
_JOINT_STEP = CLASSES / (CLASSES - 1)


@dataclass
class _Node:
    """A tree node with its histogram totals in ``amounts``. A leaf is its own ``left`` child."""

    left: int
    amounts: Sequence[float]
    feature: int = 0
    cut: int = -1


def _candidate_thresholds(training: DataFrame, bins: int) -> np.ndarray:
    """Return ascending thresholds per feature: midpoints if its cardinality is low, else quantiles."""
    value_counts = coarse_tallies(
        training, col(FEATURES), threshold_quantiles(bins), variety=bins
    )
    value_counts = value_counts.withColumnRenamed("place", "feature")
    cardinality = dict(value_counts.groupBy("feature").count().collect())
    is_low_cardinality = col("feature").isin(
        [feature for feature in cardinality if cardinality[feature] <= bins]
    )
    thresholds = np.full((len(cardinality), bins), np.inf)
    distinct_values = (
        value_counts.filter(is_low_cardinality)
        .groupBy("feature")
        .agg(sort_array(collect_list("value")))
    )
    for feature, values in distinct_values.collect():
        thresholds[feature, : len(values) - 1] = np.add(values[:-1], values[1:]) / 2
    feature_quantiles = quantiles_from_counts(
        value_counts.filter(~is_low_cardinality),
        ["feature"],
        "value",
        threshold_quantiles(bins),
    )
    for feature, quantiles in feature_quantiles.select(
        "feature", array_distinct(QUANTILES)
    ).collect():
        thresholds[feature, : len(quantiles)] = sorted(quantiles)
    return thresholds


def _bin_features(thresholds: np.ndarray) -> Column:
    """Pack each feature's bin index (the number of thresholds its value exceeds) into bytes."""

    @arrow_udf("binary")
    def pack_bins(vectors: pa.Array) -> pa.Array:
        bins = np.ascontiguousarray(
            bin_numbers(to_matrix(vectors), np.nan_to_num(thresholds)).T
        )
        return pa.array([row.tobytes() for row in bins], pa.binary())

    return pack_bins(FEATURES)


def _unpack_bins(packed: pa.Array, settings: BoostingSettings) -> np.ndarray:
    buffer = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.min_scalar_type(settings.bins)).reshape(
        len(packed), -1
    )


def _leaves(tree: Tree, bins: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return tree.descend(bins, np.zeros(len(bins), int), settings.max_depth)


def _update_margins(
    margins: Sequence[pa.Array],
    trees: Sequence[Tree],
    bins: np.ndarray,
    settings: BoostingSettings,
) -> np.ndarray:
    """Add the predictions of ``trees`` to the margins, returning one row per class."""
    updates = (
        tree.values.T.take(_leaves(tree, bins, settings), axis=1) for tree in trees
    )
    return sum(updates, np.array([margin.to_numpy() for margin in margins]))


def _class_probabilities() -> list[Column]:
    exp_margins = [exp(col(name) - greatest(*_MARGINS)) for name in _MARGINS]
    return [value / sum(exp_margins) for value in exp_margins]


def _build_histograms(
    students: DataFrame,
    pending_trees: Sequence[Tree],
    partial_tree: Tree,
    first_open: int,
    features: np.ndarray,
    settings: BoostingSettings,
) -> DataFrame:
    """Sum each partition's statistics by ``node`` (from ``first_open``), ``feature`` and ``cut``."""
    num_nodes = len(partial_tree.left) - first_open
    num_bins = settings.bins + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros(
            (len(_HISTOGRAM_STATS), len(features), num_nodes * num_bins)
        )
        for batch in batches:
            bins = _unpack_bins(batch["bins"], settings)
            probabilities = softmax(
                _update_margins(
                    batch.select(_MARGINS).columns, pending_trees, bins, settings
                ).T
            ).T
            node = _leaves(partial_tree, bins, settings) - first_open
            rows = np.flatnonzero(node >= 0)
            derivatives = gradients_and_hessians(
                probabilities, batch[LABEL].to_numpy(), batch["weight"].to_numpy()
            )
            stats = [*np.vstack(derivatives).take(rows, axis=1), None]
            node_offsets = node[rows] * num_bins
            for feature_index, feature_bins in enumerate(bins[rows].T[features]):
                buckets = node_offsets + feature_bins
                for histogram, stat in zip(
                    histograms[:, feature_index], stats, strict=True
                ):
                    histogram += np.bincount(buckets, stat, len(histogram))
        feature_index, bucket = np.nonzero(histograms[-1])
        keys = {
            "node": first_open + bucket // num_bins,
            "feature": features[feature_index],
            "cut": bucket % num_bins,
        }
        yield pa.record_batch(
            keys
            | dict(
                zip(_HISTOGRAM_STATS, histograms[:, feature_index, bucket], strict=True)
            )
        )

    stats_schema = ", ".join(f"{name} double" for name in _HISTOGRAM_STATS)
    inputs = students.select("bins", LABEL, "weight", *_MARGINS)
    return inputs.mapInArrow(
        aggregate_partition, f"node long, feature long, cut long, {stats_schema}"
    )


class _SplitFinder:
    """Finds the best split for every node in a single query."""

    def __init__(self, settings: BoostingSettings):
        def score_node(stats: list[Column]) -> Column:
            squared_gradients = _JOINT_STEP * sum(
                gradient * gradient for gradient in stats[:CLASSES]
            )
            hessian = sum(stats[CLASSES:-1]) / CLASSES
            is_valid = (stats[-1] >= settings.min_leaf) & (
                hessian >= settings.min_leaf_weight
            )
            return when(
                is_valid, squared_gradients / (hessian + settings.l2_penalty + 1e-3)
            )

        histogram_window = Window.partitionBy("node", "feature")
        self._sums = [F.sum(name).alias(name) for name in _HISTOGRAM_STATS]
        self._sides = {
            side: array(*[F.sum(name).over(window) for name in _HISTOGRAM_STATS])
            for side, window in (
                ("below", histogram_window.orderBy("cut")),
                ("whole", histogram_window),
            )
        }
        left, parent = (
            [col(side)[i] for i in range(len(_HISTOGRAM_STATS))] for side in self._sides
        )
        right = [total - left_sum for total, left_sum in zip(parent, left, strict=True)]
        # Round off floating-point noise from the partition merge order, so ties break consistently.
        gain = F.round(
            coalesce(
                score_node(left) + score_node(right) - score_node(parent), lit(0.0)
            ),
            8,
        )
        self._best = F.max(struct(gain.alias("gain"), "feature", "cut", *self._sides))

    def best_cuts(self, histograms: DataFrame) -> list[Row]:
        """Return each node's best split and gain, with left (``below``) and parent (``whole``) totals."""
        return (
            histograms.groupBy("node", "feature", "cut")
            .agg(*self._sums)
            .withColumns(self._sides)
            .groupBy("node")
            .agg(self._best.alias("best"))
            .select("node", "best.*")
            .collect()
        )


def _grow_tree(
    students: DataFrame,
    pending_trees: Sequence[Tree],
    features: np.ndarray,
    split_finder: _SplitFinder,
    settings: BoostingSettings,
) -> list[_Node]:
    nodes = [_Node(0, [0.0] * len(_HISTOGRAM_STATS))]
    first_open = 0
    max_nodes = 2 * (settings.max_leaves or 2**settings.max_depth) - 1
    for _ in range(settings.max_depth):
        partial_tree = _as_tree(nodes, settings)
        histograms = _build_histograms(
            students, pending_trees, partial_tree, first_open, features, settings
        )
        splits = split_finder.best_cuts(histograms)
        first_open = len(nodes)
        for split in sorted(splits, key=lambda split: (-split.gain, split.node)):
            nodes[split.node].amounts = split.whole
            if split.gain > MIN_GAIN and len(nodes) < max_nodes:
                left = len(nodes)
                right_stats = np.subtract(split.whole, split.below)
                nodes[split.node] = _Node(left, split.whole, split.feature, split.cut)
                nodes += [_Node(left, split.below), _Node(left + 1, right_stats)]
        if len(nodes) in (first_open, max_nodes):
            break
    return nodes


def _as_tree(nodes: Sequence[_Node], settings: BoostingSettings) -> Tree:
    """Build a ``Tree`` with bin indices as thresholds. Leaves get a threshold no bin exceeds."""
    feature, threshold, left = np.array(
        [(node.feature, node.cut, node.left) for node in nodes]
    ).T
    stats = np.array([node.amounts for node in nodes])
    steps = newton_steps(stats[:, :CLASSES], stats[:, CLASSES:-1], settings)
    return Tree(feature, np.where(threshold < 0, settings.bins, threshold), left, steps)


def _with_updated_margins(
    students: DataFrame, trees: Sequence[Tree], settings: BoostingSettings
) -> DataFrame:
    @arrow_udf("array<double>")
    def apply_trees(*columns: pa.Array) -> pa.Array:
        bins = _unpack_bins(columns[0], settings)
        return to_list_array(_update_margins(columns[1:], trees, bins, settings).T)

    updated = students.withColumn("moved", apply_trees("bins", *_MARGINS))
    margins = {name: col("moved")[risk] for risk, name in enumerate(_MARGINS)}
    return updated.withColumns(margins).drop("moved")


def boost_distributed(
    labelled: DataFrame, settings: BoostingSettings
) -> Iterator[Round]:
    """Yield each round's tree with the resulting mean training and validation log loss.

    Each round samples students with probability ``row_share``, using a hash of id, round and seed.
    Yields nothing for empty input.
    """
    early_stopping = (
        settings.patience is not None and not labelled.filter(~col(VALIDATES)).isEmpty()
    )
    is_validation = col(VALIDATES) & lit(early_stopping)
    labelled = labelled.withColumn(FEATURES, col(FEATURES).cast("array<float>"))
    counts = class_counts(labelled.filter(~is_validation))
    if not counts:
        return
    ship_package(labelled.sparkSession)
    bin_edges = _candidate_thresholds(labelled.filter(~is_validation), settings.bins)
    class_weights = double_array_literal(
        balanced_weights(counts) if settings.balanced else [1.0] * CLASSES
    )
    initial_columns = dict.fromkeys(_MARGINS, lit(0.0)) | {
        "weight": class_weights[col(LABEL)]
    }
    binned = labelled.select(
        STUDENT, LABEL, VALIDATES, _bin_features(bin_edges).alias("bins")
    )
    checkpoint = ScratchTable(binned.withColumns(initial_columns), "boosting-margins")

    pending_trees = ()
    split_finder = _SplitFinder(settings)
    rng = np.random.default_rng(settings.seed)
    loss = -log(array(*_class_probabilities())[col(LABEL)])
    losses = [
        avg(when(condition, loss)) for condition in (~is_validation, is_validation)
    ]
    for round_no in range(1, settings.rounds + 1):
        sample_hash = (
            xxhash64(STUDENT, lit(round_no), lit(settings.seed)) / 2.0**64 + 0.5
        )
        training = checkpoint.rows.filter(
            ~is_validation & (sample_hash <= settings.row_share)
        )
        features = drawn(rng, len(bin_edges), settings.feature_share)
        tree = _as_tree(
            _grow_tree(training, pending_trees, features, split_finder, settings),
            settings,
        )
        pending_trees = (*pending_trees, tree)
        students = _with_updated_margins(checkpoint.rows, pending_trees, settings)
        if round_no % _CHECKPOINT_INTERVAL == 0:
            previous = checkpoint
            checkpoint = ScratchTable(students, "boosting-margins")
            previous.discard()
            students, pending_trees = checkpoint.rows, ()
        thresholds = bin_edges[
            tree.feature, np.minimum(tree.threshold, settings.bins - 1)
        ]
        yield tree._replace(threshold=thresholds), *students.agg(*losses).first()
