"""The feature matrix: roster, attendance and note features in one imputed array per student."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, concat, expr, lit

from cohortwatch.attendance import features as attendance_features
from cohortwatch.attendance.subjects import SUBJECT_VECTOR
from cohortwatch.functions.missing import quote_identifier
from cohortwatch.limits import compute_bound_partition_count
from cohortwatch.names import FEATURES, LABEL, ROSTER, STUDENT, TRAIN
from cohortwatch.notes import features as note_features
from cohortwatch.notes.sentiment_rules import SentimentRules
from cohortwatch.notes.topics import TOPIC_VECTOR
from cohortwatch.operators.folds import SHUFFLED_RANK, with_shuffled_rank
from cohortwatch.operators.scaling import MedianImputer, RobustScaler
from cohortwatch.plans.histories import HistoryFeatures, HistoryFeatureSpec
from cohortwatch.plans.inputs import StudentRecords, WordLists
from cohortwatch.plans.interactions import extra_features
from cohortwatch.roster import features as roster_features
from cohortwatch.session import run_concurrently
from cohortwatch.sources.scratch import materialize

_NON_FEATURE_COLUMNS = (ROSTER, STUDENT, LABEL, SHUFFLED_RANK)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for building the feature matrix.

    Attributes:
        extra_features: Add streak, note and low-grade counts, and cross-source interactions.
        full_rule_sentiment: Apply sentiment rules for capitals, punctuation, contrast and idioms.
        fit_text_on_labelled: Fit vocabulary and components on labelled students' notes only.
        whole_word_cues: Match cue terms as whole words only.
    """

    extra_features: bool = False
    full_rule_sentiment: bool = False
    fit_text_on_labelled: bool = False
    whole_word_cues: bool = False


@dataclass(frozen=True)
class FeatureLayout:
    """Layout of the feature array: scalars, then subjects, then latent components."""

    scalars: list[str]
    subjects: list[str]
    components: int

    @classmethod
    def of(cls, roster: DataFrame, spec: HistoryFeatureSpec) -> FeatureLayout:
        """Derive the layout from a table of roster features and a history feature spec."""
        roster_cols = [
            name for name in roster.columns if name not in _NON_FEATURE_COLUMNS
        ]
        scalars = [
            *roster_cols,
            *attendance_features.SCALAR_FEATURES,
            *note_features.SCALAR_FEATURES,
        ]
        return cls(scalars, spec.subjects, spec.topics.components)

    @property
    def names(self) -> list[str]:
        subjects = [f"{SUBJECT_VECTOR}_{subject}" for subject in self.subjects]
        return [
            *self.scalars,
            *subjects,
            *[f"{TOPIC_VECTOR}_{i}" for i in range(self.components)],
        ]

    @property
    def origins(self) -> list[tuple[str, str]]:
        """The (source, feature name) pair for each index; an array's elements share one name."""
        sources = {SUBJECT_VECTOR: "attendance", TOPIC_VECTOR: "notes"}
        sources |= dict.fromkeys(attendance_features.SCALAR_FEATURES, "attendance")
        sources |= dict.fromkeys(note_features.SCALAR_FEATURES, "notes")
        array_names = [SUBJECT_VECTOR] * len(self.subjects) + [
            TOPIC_VECTOR
        ] * self.components
        return [
            (sources.get(name, "roster"), name)
            for name in [*self.scalars, *array_names]
        ]

    def assemble(self, roster: DataFrame, histories: HistoryFeatures) -> DataFrame:
        """Assemble roster and history features into ``features``, with nulls for missing values."""

        def array_or_nulls(name: str, length: int) -> Column:
            return coalesce(name, array_repeat(lit(None).cast("double"), length))

        scalars_sql = ", ".join(
            f"double({quote_identifier(name)})" for name in self.scalars
        )
        vector = concat(
            expr(f"array({scalars_sql})"),
            array_or_nulls(SUBJECT_VECTOR, len(self.subjects)),
            array_or_nulls(TOPIC_VECTOR, self.components),
        )
        passthrough_cols = [
            name for name in _NON_FEATURE_COLUMNS if name in roster.columns
        ]
        return histories.attach_to(roster).select(
            *passthrough_cols, vector.alias(FEATURES)
        )


@dataclass(frozen=True)
class FeatureMatrix:
    """Per-student feature vectors and their layout.

    ``rows`` has the columns ``roster``, ``student_id``, ``dropout_risk`` and ``features``.
    """

    rows: DataFrame
    layout: FeatureLayout
    types: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(
        cls, roster: DataFrame, spec: HistoryFeatureSpec, histories: HistoryFeatures
    ) -> FeatureMatrix:
        """Join roster features with history features and materialize the result."""
        layout = FeatureLayout.of(roster, spec)
        types = dict(histories.attach_to(roster).dtypes)
        return cls(
            materialize(layout.assemble(roster, histories), "feature-matrix"),
            layout,
            types,
        )

    def scalars(self, names: Sequence[str]) -> DataFrame:
        """Select the named scalar features per student, cast back to their original types."""
        indices = {name: self.layout.scalars.index(name) for name in names}
        values = [
            col(FEATURES)[i].cast(self.types[name]).alias(name)
            for name, i in indices.items()
        ]
        return self.rows.select(STUDENT, *values)

    def imputed(self) -> FeatureMatrix:
        """Impute missing values with the training roster's medians."""
        return self._through(MedianImputer)

    def scaled(self) -> FeatureMatrix:
        """Scale by the training roster's medians and interquartile ranges."""
        return self._through(RobustScaler)

    def as_columns(self) -> DataFrame:
        """Expand ``features`` into scalar columns and the ``att_subj`` and ``tfidf_svd`` arrays."""
        scalars = self.layout.scalars
        subjects = self.layout.subjects
        components = self.layout.components
        return self.rows.selectExpr(
            *self.rows.drop(FEATURES).columns,
            *[
                f"{FEATURES}[{i}] as {quote_identifier(name)}"
                for i, name in enumerate(scalars)
            ],
            f"slice({FEATURES}, {len(scalars) + 1}, {len(subjects)}) as {SUBJECT_VECTOR}",
            f"slice({FEATURES}, {-components}, {components}) as {TOPIC_VECTOR}",
        )

    def _through(
        self, transformer_cls: type[MedianImputer | RobustScaler]
    ) -> FeatureMatrix:
        train_df = self.rows.filter(col(ROSTER) == TRAIN)
        vector = col(FEATURES)
        transformer = transformer_cls.fit(train_df, vector, len(self.layout.names))
        return replace(
            self, rows=self.rows.withColumn(FEATURES, transformer.apply(vector))
        )


def join_features(
    records: StudentRecords,
    word_lists: WordLists,
    shuffle_seed: int | None = None,
    options: FeatureOptions = FeatureOptions(),
) -> FeatureMatrix:
    """Build the feature matrix for all roster students, with nulls for missing values or sources.

    Subjects and latent components are fitted on the full attendance log and all notes, and each
    roster is encoded independently. ``RiskModel`` fits the same features on labelled students only.

    With a ``shuffle_seed``, rows are shuffled for training as in ``shuffle_students``, which avoids
    materializing them twice.
    """

    def build_roster_features() -> DataFrame:
        features = roster_features.build_features(records.rosters)
        features = materialize(features, "roster-features")
        return (
            features
            if shuffle_seed is None
            else with_shuffled_rank(features, shuffle_seed)
        )

    def build_history_features() -> tuple[HistoryFeatureSpec, HistoryFeatures]:
        cues = replace(word_lists.cues, whole_words=options.whole_word_cues)
        train_df = records.rosters.filter(col(ROSTER) == TRAIN)
        return HistoryFeatureSpec.fit_and_apply(
            records,
            replace(word_lists, cues=cues),
            topics_of=train_df if options.fit_text_on_labelled else None,
            rules=SentimentRules() if options.full_rule_sentiment else None,
        )

    spark = records.rosters.sparkSession
    roster, (spec, histories) = run_concurrently(
        spark, [build_roster_features, build_history_features]
    )
    if options.extra_features:
        roster = roster.join(extra_features(records, histories), STUDENT)
    num_partitions = max(
        compute_bound_partition_count(histories.topics),
        compute_bound_partition_count(records.rosters),
    )
    return FeatureMatrix.of(
        roster.repartition(num_partitions, STUDENT), spec, histories
    )


def read_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    labelled_only: bool = False,
    shuffle_seed: int | None = None,
) -> FeatureMatrix:
    """Build the imputed feature matrix from the input tables in ``data_dir``."""
    tasks = [
        lambda: StudentRecords.read(spark, data_dir, labelled_only),
        lambda: WordLists.read(spark, data_dir),
    ]
    records, word_lists = run_concurrently(spark, tasks)
    return join_features(records, word_lists, shuffle_seed).imputed()
