"""Large random forests, trained as shared top trees and per-tree subtrees (Gieseke and Igel 2018).

A *trunk* is a top tree shared by several trees. It is grown with one aggregation over all students
per level, until each of its leaves, a *cell*, fits in a single task. Students are then shuffled by
cell, and every tree grows its own subtree, a *branch*, in each cell. The branches are materialized
as a table, and scoring uses the same shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.models.saplings import LEAF, GrowingTree, as_tree
from cohortwatch.models.settings import ForestSettings
from cohortwatch.models.trees import bin_numbers
from cohortwatch.names import CLASSES, FEATURES, LABEL, PROBABILITIES, STUDENT
from cohortwatch.operators.matrices import Summands, sum_arrays, to_matrix
from cohortwatch.session import ship_package
from cohortwatch.sources import files
from cohortwatch.sources.scratch import ScratchTable, materialize

CELL_STUDENTS = 1 << 15
_MAX_TREES_PER_TRUNK, _MIN_TRUNKS = 50, 8
_SCORED_CELLS_PER_TASK = 4
# Votes are fixed-point integers, so their sum does not depend on the aggregation order.
_VOTE_SCALE = 1 << 36
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
_ROW = "_row_no"
_BLOCKS_SCHEMA = pa.schema({"key": pa.int32(), "block": pa.binary()})
_VOTES_SCHEMA = pa.schema(dict.fromkeys([_ROW, *PROBABILITIES], pa.int64()))

Blocks = Iterable[tuple[int, np.ndarray]]


def _serialize_blocks(blocks: Blocks) -> pa.RecordBatch:
    rows = [
        {"key": key, "block": pa.compress(block.tobytes(), "zstd", asbytes=True)}
        for key, block in blocks
    ]
    return pa.RecordBatch.from_pylist(rows, _BLOCKS_SCHEMA)


def _deserialize_blocks(
    blocks: Iterable[pa.BinaryScalar], dtype: np.dtype
) -> np.ndarray:
    chunks = (pa.input_stream(block.as_buffer(), "zstd").read() for block in blocks)
    return np.frombuffer(b"".join(chunks), dtype)


def _to_blocks(
    df: DataFrame, build_blocks: Callable[[pa.RecordBatch], Iterable[Blocks]]
) -> DataFrame:
    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_blocks(blocks)
            for batch in batches
            for blocks in build_blocks(batch)
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(serialize_partition, from_arrow_schema(_BLOCKS_SCHEMA))


def _sample_open_nodes(
    students: np.ndarray, node: np.ndarray, seed: Sequence[int] | None
) -> tuple:
    """Select the students in open nodes, with Poisson bootstrap weights if ``seed`` is given."""
    sample_weights, mask = None, node >= 0
    if seed is not None:
        salt, multiplier = np.random.SeedSequence(seed).generate_state(2, np.uint64)
        hashes = (students["id"].view(np.uint64) ^ salt) * (multiplier | 1)
        sample_weights = np.searchsorted(_POISSON_CDF, hashes / 2.0**64).astype(
            np.float32
        )
        mask &= sample_weights > 0
        sample_weights = sample_weights[mask]
    rows = np.flatnonzero(mask)
    row_offsets = rows * students["bins"].shape[1]
    return row_offsets, node[rows], students["label"][rows].astype(int), sample_weights


@dataclass(frozen=True)
class Trunks:
    """The shared top trees: each has a ``trees`` count, a ``part`` index into ``cuts``, and nodes."""

    settings: ForestSettings
    weights: np.ndarray
    cuts: np.ndarray
    trees: np.ndarray
    part: np.ndarray
    nodes: Sequence[np.ndarray] = ()

    @property
    def record(self) -> np.dtype:
        _, num_features, num_thresholds = self.cuts.shape
        bins_field = "bins", np.min_scalar_type(num_thresholds), (num_features,)
        return np.dtype([("id", np.int64), ("label", np.int8), bins_field])

    def cells(self) -> np.ndarray:
        """Return one row per cell, holding its trunk index and leaf node index."""
        leaves_by_trunk = (np.flatnonzero(nodes[0] == LEAF) for nodes in self.nodes)
        return np.array(
            [
                (trunk, leaf)
                for trunk, leaves in enumerate(leaves_by_trunk)
                for leaf in leaves
            ]
        )

    def binned(
        self, students: DataFrame, id_col: Column, label_col: Column
    ) -> DataFrame:
        """Bin the features and return blocks of student records keyed by part."""

        def bin_batch(batch: pa.RecordBatch) -> Iterator[Blocks]:
            for part, thresholds in enumerate(self.cuts):
                block = np.empty(len(batch), self.record)
                block["id"], block["label"] = np.asarray(batch[0]), np.asarray(batch[1])
                block["bins"] = bin_numbers(to_matrix(batch[2]), thresholds).T
                yield [(part, block)]

        inputs = students.select(id_col, label_col, col(FEATURES).cast("array<float>"))
        return _to_blocks(inputs.toDF("id", LABEL, FEATURES), bin_batch)

    def grown(
        self, binned: DataFrame, counts: np.ndarray, max_cell_size: int
    ) -> Trunks:
        """Grow all trunks together, with a single pass over the students per level."""
        _, num_features, num_thresholds = self.cuts.shape
        rngs = (
            np.random.default_rng(self._seed(trunk)) for trunk in range(len(self.trees))
        )
        builders = [
            GrowingTree(counts, num_features, max_cell_size, rng) for rng in rngs
        ]

        def build_histograms(batch: pa.RecordBatch) -> Summands:
            for trunk, students, bins in self._by_trunk(batch):
                builder = builders[trunk]
                nodes = builders[trunk].nodes()
                if len(builder.open):
                    open_index = np.full(nodes.shape[1], -1)
                    open_index[builder.open - builder.levels[-1].shape[1]] = range(
                        len(builder.open)
                    )
                    seed = self._seed(trunk) if self.settings.bootstrap else None
                    sample = _sample_open_nodes(
                        students, open_index[self._leaves(nodes, bins)], seed
                    )
                    yield trunk, builder.histograms(bins, sample, num_thresholds + 1)

        for _ in range(self.settings.max_depth):
            if not any(len(builder.open) for builder in builders):
                break
            for trunk, histograms in sum_arrays(binned, build_histograms).items():
                histograms = histograms.reshape(
                    num_thresholds + 1, CLASSES, *builders[trunk].candidates.shape
                )
                builders[trunk].split(histograms, self.weights, self.settings.min_leaf)
        return replace(self, nodes=[builder.nodes() for builder in builders])

    def routed(self, binned: DataFrame, max_cell_size: float = math.inf) -> DataFrame:
        """Key student blocks by cell, skipping cells with a training size above ``max_cell_size``."""
        cell_ids = {
            (trunk, leaf): cell
            for cell, (trunk, leaf) in enumerate(self.cells().tolist())
        }

        def route_batch(batch: pa.RecordBatch) -> Iterator[Blocks]:
            for trunk, students, bins in self._by_trunk(batch):
                leaf_ids = self._leaves(self.nodes[trunk], bins)
                leaves, sizes = np.unique(leaf_ids, return_counts=True)
                groups = np.split(
                    students.take(np.argsort(leaf_ids)), np.cumsum(sizes)[:-1]
                )
                within_limit = self.nodes[trunk][2:].sum(axis=0) <= max_cell_size
                pairs = zip(leaves.tolist(), groups, strict=True)
                yield [
                    (cell_ids[trunk, leaf], group)
                    for leaf, group in pairs
                    if within_limit[leaf]
                ]

        return _to_blocks(binned, route_batch)

    def branches(
        self, trunk: int, leaf: int, students: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Grow one branch per tree of ``trunk`` on all students in a cell, and yield its nodes."""
        settings, top_tree, (_, num_features, num_thresholds) = (
            self.settings,
            as_tree(self.nodes[trunk]),
            self.cuts.shape,
        )
        bins = np.ascontiguousarray(students["bins"])
        root_ids = np.zeros(len(students), int)
        depth = 0
        while top_tree.descend(bins[:1], root_ids[:1], depth)[0] != leaf:
            depth += 1
        for tree in range(self.trees[trunk]):
            seed = self._seed(trunk, leaf, tree + 1)
            rng = np.random.default_rng(seed)
            builder = GrowingTree(
                top_tree.values[leaf], num_features, 2 * settings.min_leaf - 1, rng
            )
            sample = _sample_open_nodes(
                students, root_ids, seed if settings.bootstrap else None
            )
            while (
                len(builder.open) and depth + len(builder.levels) <= settings.max_depth
            ):
                histograms = builder.histograms(bins, sample, num_thresholds + 1)
                feature, threshold, child_index = builder.split(
                    histograms, self.weights, settings.min_leaf
                )
                row_offsets, node, *rest = sample
                goes_right = bins.take(
                    row_offsets + feature.take(node)
                ) > threshold.take(node)
                next_sample = (
                    row_offsets,
                    child_index.take(2 * node + goes_right),
                    *rest,
                )
                active_rows = np.flatnonzero(next_sample[1] >= 0)
                sample = tuple(
                    None if array is None else array.take(active_rows)
                    for array in next_sample
                )
            yield builder.nodes()

    def votes(self, branches: Sequence[np.ndarray], students: np.ndarray) -> np.ndarray:
        """Sum each student's class-weighted leaf probabilities over the branches, in fixed point."""
        bins = np.ascontiguousarray(students["bins"])
        votes = np.zeros((len(students), CLASSES), np.int64)
        for nodes in branches:
            weighted = nodes[2:].T * self.weights
            node_votes = _VOTE_SCALE * weighted / weighted.sum(axis=1, keepdims=True)
            votes += node_votes.astype(np.int64, "C").take(
                self._leaves(nodes, bins), axis=0
            )
        return votes

    def _seed(self, trunk: int, leaf: int = 0, tree: int = 0) -> list[int]:
        return [trunk, leaf, tree, self.settings.seed % 2**64]

    def _leaves(self, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
        depth = min(self.settings.max_depth, nodes.shape[1] // 2)
        return as_tree(nodes).descend(bins, np.zeros(len(bins), int), depth)

    def _by_trunk(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for part, block in zip(batch["key"].to_pylist(), batch["block"], strict=True):
            students = _deserialize_blocks([block], self.record)
            bins = np.ascontiguousarray(students["bins"])
            for trunk in np.flatnonzero(self.part == part).tolist():
                yield trunk, students, bins


@dataclass(frozen=True)
class BranchedForest:
    """A forest with one row in ``branches`` per cell and tree. Unsplittable cells need no rows."""

    trunks: Trunks
    branches: DataFrame

    @classmethod
    def fit(
        cls,
        students: DataFrame,
        settings: ForestSettings,
        counts: Sequence[int],
        class_weights: Sequence[float],
        parts: Sequence[tuple[int, np.ndarray]],
    ) -> BranchedForest:
        """Fit a forest. Each of ``parts`` pairs a tree count with ascending thresholds per feature."""
        trees_per_trunk = min(
            _MAX_TREES_PER_TRUNK, math.ceil(settings.trees / _MIN_TRUNKS)
        )
        layout = [
            (min(trees_per_trunk, num_trees - start), part)
            for part, (num_trees, _) in enumerate(parts)
            for start in range(0, num_trees, trees_per_trunk)
        ]
        thresholds = np.array([part_thresholds for _, part_thresholds in parts])
        unfitted = Trunks(
            settings, np.array(class_weights), thresholds, *np.transpose(layout)
        )
        binned = ScratchTable(
            unfitted.binned(students, xxhash64(STUDENT), col(LABEL)), "binned"
        )
        trunks = unfitted.grown(binned.rows, np.array(counts), CELL_STUDENTS)
        cells = trunks.cells()

        def grow_branches(blocks: pa.Table) -> pa.Table:
            cell = blocks["key"][0].as_py()
            cell_branches = trunks.branches(
                *cells[cell], _deserialize_blocks(blocks["block"], trunks.record)
            )
            return pa.table(_serialize_blocks((cell, nodes) for nodes in cell_branches))

        by_cell = trunks.routed(binned.rows, CELL_STUDENTS).repartitionById(
            len(cells), "key"
        )
        branches = by_cell.groupBy("key").applyInArrow(
            grow_branches, from_arrow_schema(_BLOCKS_SCHEMA)
        )
        branches = materialize(branches, "forest-branches")
        binned.discard()
        return cls(trunks, branches)

    def score(self, students: DataFrame) -> DataFrame:
        """Replace ``features`` with the class probabilities averaged over all trees."""
        trunks, cells = self.trunks, self.trunks.cells()

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_cell, branches = None, []
            for batch in batches:
                keys = zip(
                    batch["key"].to_pylist(),
                    batch["is_scored"].to_pylist(),
                    strict=True,
                )
                rows = zip(keys, batch["block"], strict=True)
                for (cell, is_scored), group in groupby(rows, itemgetter(0)):
                    if cell != current_cell:
                        current_cell, branches = cell, []
                    blocks, (trunk, leaf) = [block for _, block in group], cells[cell]
                    if not is_scored:
                        branches += [
                            _deserialize_blocks([b], "i4").reshape(2 + CLASSES, -1)
                            for b in blocks
                        ]
                        continue
                    records = _deserialize_blocks(blocks, trunks.record)
                    fallback_branches = [trunks.nodes[trunk][:, [leaf]]] * trunks.trees[
                        trunk
                    ]
                    votes = trunks.votes(branches or fallback_branches, records)
                    yield pa.record_batch(
                        [records["id"].copy(), *votes.T], _VOTES_SCHEMA
                    )

        downcast = students.withColumn(FEATURES, col(FEATURES).cast("array<float>"))
        indexed = materialize(
            downcast.withColumn(_ROW, monotonically_increasing_id()), "scored"
        )
        routed = trunks.routed(trunks.binned(indexed, col(_ROW), lit(0)))
        total_votes = sum(map(F.sum, PROBABILITIES))
        probabilities = (
            self.branches.withColumn("is_scored", lit(False))
            .unionByName(routed.withColumn("is_scored", lit(True)))
            .repartitionById(math.ceil(len(cells) / _SCORED_CELLS_PER_TASK), "key")
            .sortWithinPartitions("key", "is_scored")
            .mapInArrow(score_partition, from_arrow_schema(_VOTES_SCHEMA))
            .groupBy(_ROW)
            .agg(*[(F.sum(name) / total_votes).alias(name) for name in PROBABILITIES])
        )
        return (
            indexed.drop(FEATURES, *PROBABILITIES).join(probabilities, _ROW).drop(_ROW)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.branches.write.parquet(f"{folder}/branches")
        fields = asdict(self.trunks)
        settings = fields.pop("settings")
        nodes = fields.pop("nodes")
        arrays = {name: array.tolist() for name, array in fields.items()}
        payload = [settings, [trunk.tolist() for trunk in nodes], arrays]
        files.write_json(spark, f"{folder}/trunks.json", payload)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{folder}/trunks.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BranchedForest:
        settings, nodes, arrays = files.read_json(spark, f"{folder}/trunks.json")
        arrays = {name: np.array(values) for name, values in arrays.items()}
        trunks = Trunks(
            ForestSettings(**settings),
            nodes=[np.array(trunk) for trunk in nodes],
            **arrays,
        )
        return cls(trunks, spark.read.parquet(f"{folder}/branches"))
