"""Parallel training and distributed scoring of boosted models.

Boosting is a long sequence of small dependent steps, so training is parallelized by model and fold:
a shuffle gives each task one training set, capped at ``BoostingSettings.max_students``, and the
settings to fit on it. Uncapped models are partitioned by student instead (``histogram_boosting``).
In both cases the trees are materialized as a table with one row per round.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache, partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    posexplode_outer,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwatch.models.histogram_boosting import boost_distributed
from cohortwatch.models.settings import BoostingSettings
from cohortwatch.models.trees import (
    BLOCK,
    BinnedFeatures,
    Round,
    Tree,
    boost_binned,
    softmax,
)
from cohortwatch.names import (
    CLASSES,
    FEATURES,
    LABEL,
    PROBABILITIES,
    STUDENT,
    VALIDATES,
)
from cohortwatch.operators.matrices import to_list_array, to_matrix
from cohortwatch.session import ship_package
from cohortwatch.sources import files
from cohortwatch.sources.scratch import materialize

FIT = "fit"
# Maximum combined size of the models broadcast for one scoring pass.
MAX_BROADCAST_BYTES = 128 << 20

_NODE_BYTES = 28
_TASKS_PER_CORE = 5
_TREES_PER_BATCH = 64
_ROUNDS_SCHEMA = pa.schema(
    {
        FIT: pa.int32(),
        "round_no": pa.int32(),
        "train_loss": pa.float64(),
        "validation_loss": pa.float64(),
        "is_kept": pa.bool_(),
        "feature": pa.list_(pa.int32()),
        "threshold": pa.list_(pa.float64()),
        "left": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    }
)


def _union_with_index(dfs: Sequence[DataFrame]) -> DataFrame:
    indexed_dfs = [df.withColumn("set_no", lit(index)) for index, df in enumerate(dfs)]
    return reduce(DataFrame.unionByName, indexed_dfs)


def _sample_and_bin(
    students: pa.Table, most: int, watches: bool, bins: int
) -> tuple[BinnedFeatures, np.ndarray, np.ndarray]:
    """Sample students by lowest ``draw``; return binned features, labels and a validation mask."""
    students = students.sort_by([("draw", "ascending"), (LABEL, "ascending")])[:most]
    validation_mask = np.asarray(students[VALIDATES])
    if not watches or validation_mask.all():
        validation_mask = np.zeros_like(validation_mask)
    binned = BinnedFeatures.of(to_matrix(students[FEATURES]), validation_mask, bins)
    return binned, np.asarray(students[LABEL]), validation_mask


def _fit_sequentially(
    students: pa.Table, fits: Iterable[tuple[int, BoostingSettings]]
) -> Iterator[pa.Table]:
    """Fit each model in turn and yield its rounds, reusing the binned sample where possible."""
    get_sample = lru_cache(1)(partial(_sample_and_bin, students))
    for fit_id, config in fits:
        sample = get_sample(
            config.max_students, config.patience is not None, config.bins
        )
        yield _run_boosting_rounds(
            fit_id, boost_binned(*sample, config), config.patience
        )


def _run_boosting_rounds(
    fit_id: int, results: Iterable[Round], patience: int | None
) -> pa.Table:
    """Run boosting with early stopping, setting ``is_kept`` to false for rounds after the best."""
    rounds, best_round = [], 0
    for result in results:
        rounds.append(result)
        if not best_round or result[2] is None or result[2] < rounds[best_round - 1][2]:
            best_round = len(rounds)
        elif len(rounds) - best_round >= patience:
            break
    if not rounds:
        return _ROUNDS_SCHEMA.empty_table()
    trees, *losses = zip(*rounds, strict=True)
    round_nos = np.arange(1, len(rounds) + 1)
    nodes = [
        pa.array([array.ravel() for array in arrays])
        for arrays in zip(*trees, strict=True)
    ]
    columns = [
        np.full(len(rounds), fit_id),
        round_nos,
        *losses,
        round_nos <= best_round,
        *nodes,
    ]
    return pa.table(columns, _ROUNDS_SCHEMA.names).cast(_ROUNDS_SCHEMA, safe=False)


def _fit_sampled_models(
    training_sets: Sequence[DataFrame], settings: Sequence[BoostingSettings]
) -> DataFrame:
    """Fit the models that set ``max_students`` in parallel and return their rounds."""
    spark = training_sets[0].sparkSession
    ship_package(spark)
    capped_configs = [
        pair for pair in enumerate(settings) if pair[1].max_students is not None
    ]
    sample_key = (xxhash64(STUDENT) / 2.0**64 + 0.5).alias("draw")
    columns = [sample_key, LABEL, VALIDATES, col(FEATURES).cast("array<float>")]
    students = _union_with_index([df.select(columns) for df in training_sets])

    # Filter before the shuffle, oversampling so that enough of the lowest hashes almost surely remain.
    sizes = dict(students.groupBy("set_no").count().collect())
    target_size = 1.05 * max(config.max_students for _, config in capped_configs) + 1000
    fractions = lit(
        [target_size / sizes.get(index, 1) for index in range(len(training_sets))]
    )
    sampled = students.where(col("draw") <= fractions[col("set_no")])

    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    tasks_per_set = min(
        len(capped_configs), math.ceil(target_tasks / len(training_sets))
    )

    def fit_task_models(rows: pa.Table) -> pa.Table:
        set_no, offset = divmod(rows["task"][0].as_py(), tasks_per_set)
        fits = [
            (set_no * len(settings) + i, config)
            for i, config in capped_configs[offset::tasks_per_set]
        ]
        return pa.concat_tables(_fit_sequentially(rows, fits))

    first_task = col("set_no") * tasks_per_set
    return (
        sampled.withColumn(
            "task", explode(sequence(first_task, first_task + tasks_per_set - 1))
        )
        .repartitionById(tasks_per_set * len(training_sets), "task")
        .groupBy("task")
        .applyInArrow(fit_task_models, from_arrow_schema(_ROUNDS_SCHEMA))
    )


def _iter_scoring_blocks(
    trees: pa.Table, students: int
) -> Iterator[tuple[Tree, np.ndarray, slice]]:
    """Yield the concatenated trees with every combination of root batch and student row slice."""
    sizes = np.asarray(pc.list_value_length(trees["left"]))
    roots = np.cumsum(sizes) - sizes
    feature, threshold, left, values = (
        np.asarray(pc.list_flatten(trees[n])) for n in Tree._fields
    )
    left = left + np.repeat(roots, sizes)
    ensemble = Tree(
        feature.astype(int), threshold, left, values.reshape(-1, CLASSES).astype(float)
    )
    step = BLOCK // _TREES_PER_BATCH // 2
    for tree, row in product(
        range(0, len(roots), _TREES_PER_BATCH), range(0, students, step)
    ):
        yield ensemble, roots[tree : tree + _TREES_PER_BATCH], slice(row, row + step)


def _predict_margins(trees: pa.Table, features: np.ndarray, depth: int) -> np.ndarray:
    margins = np.zeros((len(features), CLASSES))
    for ensemble, roots, row_slice in _iter_scoring_blocks(trees, len(features)):
        leaves = ensemble.descend(features[row_slice], roots[:, None], depth)
        margins[row_slice] += ensemble.values.take(leaves, axis=0).sum(axis=0)
    return margins


def _predict_permuted_margins(
    trees: pa.Table,
    features: np.ndarray,
    donors: np.ndarray,
    groups: np.ndarray,
    depth: int,
) -> np.ndarray:
    margins = np.zeros((len(features), len(groups), CLASSES))
    groups_by_feature = groups.T.copy()
    for ensemble, roots, row_slice in _iter_scoring_blocks(trees, len(features)):
        pairs = np.stack([features[row_slice], donors[row_slice]])
        margins[row_slice] += ensemble.swapped_sums(
            pairs, groups_by_feature, roots, depth
        )
    return margins


def _with_probability_columns(students: DataFrame) -> DataFrame:
    probability_cols = {
        name: col(FEATURES)[index] for index, name in enumerate(PROBABILITIES)
    }
    return students.withColumns(probability_cols).drop(FEATURES)


@dataclass(frozen=True)
class BoostedModels:
    """Boosted models, one for each combination of training set and entry in ``settings``.

    ``rounds`` holds the tree and losses of every completed round. Its ``fit`` column identifies
    the model as ``set_index * len(settings) + settings_index``.
    """

    settings: Sequence[BoostingSettings]
    rounds: DataFrame

    @classmethod
    def fit(
        cls, training_sets: Sequence[DataFrame], settings: Sequence[BoostingSettings]
    ) -> BoostedModels:
        """Fit every entry in ``settings`` on every training set.

        Each set needs ``student_id``, ``dropout_risk``, ``validates`` and ``features``, which
        must have no missing values.
        """
        spark = training_sets[0].sparkSession
        round_dfs = [
            spark.createDataFrame(
                _run_boosting_rounds(
                    fit_id, boost_distributed(students, config), config.patience
                )
            )
            for fit_id, (students, config) in enumerate(
                product(training_sets, settings)
            )
            if config.max_students is None
        ]
        if any(config.max_students is not None for config in settings):
            round_dfs.append(_fit_sampled_models(training_sets, settings))
        return cls(
            settings,
            materialize(reduce(DataFrame.unionByName, round_dfs), "boosting-rounds"),
        )

    def score(self, students: DataFrame) -> DataFrame:
        """Replace ``features`` with the class probabilities predicted by the first model."""
        return self._apply(students.withColumn(FIT, lit(0)), self._first_model).drop(
            FIT
        )

    def score_swapped(self, students: DataFrame, groups: np.ndarray) -> DataFrame:
        """Predict like ``score`` once per ``group_no``, taking that group's features from ``donor``.

        ``groups`` holds one feature mask row per group.
        """
        trees = self._first_model
        depth = self.settings[0].max_depth

        @arrow_udf("array<array<double>>")
        def predict_proba(vectors: pa.Array, donors: pa.Array) -> pa.Array:
            pairs = to_matrix(vectors), to_matrix(donors)
            margins = _predict_permuted_margins(
                trees.value, *pairs, groups, depth
            ).reshape(-1, CLASSES)
            offsets = np.arange(0, len(margins) + 1, len(groups), np.int32)
            return pa.ListArray.from_arrays(offsets, to_list_array(softmax(margins)))

        predictions = predict_proba(
            *[col(name).cast("array<float>") for name in (FEATURES, "donor")]
        )
        other_cols = students.drop(FEATURES, "donor").columns
        per_group = posexplode_outer("found").alias("group_no", FEATURES)
        return _with_probability_columns(
            students.withColumn("found", predictions).select(*other_cols, per_group)
        )

    def score_sets(self, datasets: Sequence[DataFrame]) -> DataFrame:
        """Score each dataset with all models of the corresponding training set, adding ``fit``."""
        first_fit = col("set_no") * len(self.settings)
        fit_ids = explode(sequence(first_fit, first_fit + len(self.settings) - 1))
        students = _union_with_index(datasets).withColumn(FIT, fit_ids).drop("set_no")
        scored_dfs = []
        for fit_range in self._waves(len(datasets) * len(self.settings)):
            batch = students.where(col(FIT).between(fit_range[0], fit_range[-1]))
            scored_dfs.append(
                materialize(
                    self._apply(batch, self._shared(fit_range)), "boosted-scores"
                )
            )
        return reduce(DataFrame.unionByName, scored_dfs)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.rounds.where("is_kept").write.parquet(f"{folder}/rounds")
        payload = [asdict(config) for config in self.settings]
        files.write_json(spark, f"{folder}/boosting.json", payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModels:
        settings = [
            BoostingSettings(**config)
            for config in files.read_json(spark, f"{folder}/boosting.json")
        ]
        return cls(settings, spark.read.parquet(f"{folder}/rounds"))

    @cached_property
    def _first_model(self) -> Broadcast:
        """The first model's trees, broadcast once and reused across streaming micro-batches."""
        return self._shared(next(self._waves(1)))

    def _waves(self, num_fits: int) -> Iterator[range]:
        """Yield ranges of fit ids within the broadcast limit, sized without collecting the trees."""
        rounds_by_fit = self.rounds.where("is_kept").groupBy(FIT)
        sizes = dict(rounds_by_fit.agg(F.sum(size("left")) * _NODE_BYTES).collect())
        if max(sizes.values(), default=0) > MAX_BROADCAST_BYTES:
            raise ValueError(
                "a model is too large to broadcast; give it fewer rounds or leaves"
            )
        first_fit, batch_bytes = 0, 0
        for fit_id in range(num_fits):
            batch_bytes += sizes.get(fit_id, 0)
            if batch_bytes > MAX_BROADCAST_BYTES:
                yield range(first_fit, fit_id)
                first_fit, batch_bytes = fit_id, sizes[fit_id]
        yield range(first_fit, num_fits)

    def _shared(self, fit_range: range) -> Broadcast:
        """Broadcast the retained trees for ``fit_range``, sorted by fit and round."""
        spark = self.rounds.sparkSession
        ship_package(spark)
        trees = self.rounds.where(
            col(FIT).between(fit_range[0], fit_range[-1]) & col("is_kept")
        ).toArrow()
        trees = trees.sort_by([(FIT, "ascending"), ("round_no", "ascending")])
        return spark.sparkContext.broadcast(trees)

    def _apply(self, students: DataFrame, trees: Broadcast) -> DataFrame:
        """Score each row with the model identified by its ``fit``.

        A model fitted on an empty training set has no trees and predicts uniform probabilities.
        """
        depth = max(config.max_depth for config in self.settings)

        @arrow_udf("array<double>")
        def predict_proba(fit_ids: pa.Array, vectors: pa.Array) -> pa.Array:
            fit_ids = np.asarray(fit_ids)
            features = to_matrix(vectors)
            margins = np.zeros((len(fit_ids), CLASSES))
            for fit_id in np.unique(fit_ids):
                start, stop = np.searchsorted(trees.value[FIT], [fit_id, fit_id + 1])
                mask = fit_ids == fit_id
                margins[mask] = _predict_margins(
                    trees.value[start:stop], features[mask], depth
                )
            return to_list_array(softmax(margins))

        predictions = predict_proba(FIT, col(FEATURES).cast("array<float>"))
        return _with_probability_columns(students.withColumn(FEATURES, predictions))
