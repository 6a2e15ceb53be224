"""Build each student's document: their notes in ``note_id`` order, joined by single spaces.

Phrases, negations and cue terms may span note boundaries, so text features are defined on the
document. A normal-sized document is built in full as one *passage*. A document too long for a
single task is stored as multiple passages of consecutive notes, each with the preceding few words
or characters as context. Every feature is a sum or a union over passages.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from cohortwatch.limits import compute_bound_partition_count, task_rows
from cohortwatch.names import STUDENT
from cohortwatch.operators.groups import (
    Groups,
    split_by_known_size,
    union_groups,
    split_by_size,
)
from cohortwatch.operators.ordered import (
    GROUP_SIZE,
    POSITION,
    SERIAL,
    OrderedGroups,
    with_serial,
)
from cohortwatch.operators.small_tables import JoinSide
from cohortwatch.sources.scratch import materialize

NOTE = "note_id"
TEXT = "note_text"

PASSAGE = "passage_no"
UNITS = "units"
CONTEXT = "context"
IS_LAST = "is_last"

# Bytes of text that count as one row when checking a document against the group size limit.
_BYTES_PER_ROW = 8
_NOTES_PER_PASSAGE = 200
# Row equivalents a task gets for each of its ``task_rows``: by default 32 MB of text per task.
_STEPS_PER_TASK_ROW = 8

Splitter = Callable[[Column], Column]


@dataclass(frozen=True)
class Documents:
    """``whole`` has one row per normal-sized document; ``oversized`` has passages for the rest."""

    whole: DataFrame
    oversized: DataFrame | None

    @classmethod
    def of(cls, notes: DataFrame) -> Documents:
        """Build documents. Drop null student IDs, treat null text as empty, and keep duplicates."""
        cost = 1 + octet_length(TEXT) / _BYTES_PER_ROW
        groups = split_by_size(_clean_notes(notes), [STUDENT], cost=cost)
        # Text processing is CPU-heavy for its size, so partitions must not be coalesced by size.
        num_partitions = max(
            compute_bound_partition_count(notes), _estimate_task_count(notes, cost)
        )
        whole = _join_texts(
            groups.small.repartition(num_partitions, STUDENT), [STUDENT], NOTE
        )
        if groups.large is None:
            return cls(whole, None)

        notes_per_passage = max(1, min(_NOTES_PER_PASSAGE, groups.limit // 4))
        numbered_notes = (
            with_serial(groups.large, [col(STUDENT), col(NOTE)])
            .withColumn(PASSAGE, expr(f"{SERIAL} div {notes_per_passage}"))
            .repartition(num_partitions, STUDENT, PASSAGE)
        )
        passages = _join_texts(numbered_notes, [STUDENT, PASSAGE], SERIAL)
        return cls(whole, materialize(passages, "passages"))

    def stored(self) -> Documents:
        """Materialize the documents for jobs that derive several kinds of feature from them."""
        return Documents(materialize(self.whole, "documents"), self.oversized)

    def of_students(self, students: DataFrame) -> Documents:
        """Filter the documents to those belonging to ``students``."""
        student_ids = students.select(STUDENT)
        whole = self.whole.join(student_ids, STUDENT, "left_semi")
        if self.oversized is None:
            return Documents(whole, None)
        oversized_ids = (
            self.oversized.select(STUDENT)
            .distinct()
            .join(student_ids, STUDENT, "left_semi")
        )
        return Documents(
            whole, self.oversized.join(JoinSide(oversized_ids).rows, STUDENT)
        )

    def students(self) -> DataFrame:
        """Return the student IDs, one row per document."""
        oversized_ids = (
            None
            if self.oversized is None
            else self.oversized.select(STUDENT).distinct()
        )
        return union_groups(self.whole.select(STUDENT), oversized_ids)

    def texts(self) -> DataFrame:
        """Return each passage's ``note_text``, for counts that need no context."""
        oversized_texts = (
            None if self.oversized is None else self.oversized.drop(PASSAGE)
        )
        return union_groups(self.whole, oversized_texts)

    def oversized_in_context(self, splitter: Splitter, reach: int) -> DataFrame:
        """Return the ``oversized`` passages with the preceding ``reach`` units as ``context``.

        ``splitter`` splits text into an array of units, none of which may span two notes.
        ``is_last`` flags a document's last passage with units. ``context`` and ``is_last`` are null
        for a passage without units.
        """

        def last_units(units: Column) -> Column:
            return reverse(F.slice(reverse(units), 1, reach))

        def preceding_units(window: WindowSpec) -> Column:
            # Every suffix has at least one unit, so looking back ``reach`` rows is enough.
            preceding_suffixes = collect_list("ending").over(
                window.rowsBetween(-reach, -1)
            )
            return last_units(flatten(preceding_suffixes))

        non_empty_suffix = F.filter(
            array(last_units(splitter(col(TEXT)))), lambda x: size(x) > 0
        )
        suffixes = self.oversized.select(
            STUDENT, PASSAGE, explode(non_empty_suffix).alias("ending")
        )
        student_groups = split_by_known_size(
            suffixes, [STUDENT], self.oversized.count()
        )
        contexts = (
            OrderedGroups.of(student_groups, [PASSAGE])
            .with_lookback(CONTEXT, reach, preceding_units)
            .rows()
            .withColumn(IS_LAST, col(POSITION) == col(GROUP_SIZE) - 1)
            .select(STUDENT, PASSAGE, CONTEXT, IS_LAST)
        )
        return self.oversized.join(JoinSide(contexts).rows, [STUDENT, PASSAGE], "left")

    def passages(self, splitter: Splitter, reach: int) -> Groups:
        """Tokenize all passages into word arrays (``units``), as input for ``words_in_context``.

        ``passage_no`` orders a student's passages.
        """
        empty_context = array().cast("array<string>")
        whole = self.whole.withColumns(
            {PASSAGE: lit(0).cast("long"), CONTEXT: empty_context, IS_LAST: lit(True)}
        )
        oversized = (
            None
            if self.oversized is None
            else self.oversized_in_context(splitter, max(1, reach))
        )
        columns = {
            UNITS: splitter(col(TEXT)),
            CONTEXT: coalesce(CONTEXT, empty_context) if reach else empty_context,
        }
        passages = Groups((STUDENT,), whole, oversized)
        return passages.transform(lambda df: df.withColumns(columns).drop(TEXT))


def words_in_context(passages: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Explode passages into one row per ``word``, with its neighbours as columns.

    The passages must have been built with a ``reach`` of ``before + after``. The neighbour columns
    are ``before_1`` (the nearest) to ``before_N`` and ``after_1`` to ``after_N``, null beyond the
    document boundaries. ``passage_no`` and ``word_no`` order a student's words. Some rows have a
    null ``word``; they keep documents without words in the result.
    """

    def null_padding(count: Column) -> Column:
        return array_repeat(lit(None).cast("string"), count)

    # A word is emitted by the passage that contains the last of its following neighbours.
    reach = before + after
    end_padding = null_padding(when(col(IS_LAST), after).otherwise(0))
    padded = concat(null_padding(reach - size(CONTEXT)), CONTEXT, UNITS, end_padding)
    shifted_arrays = [
        F.slice("padded", before + offset + 1, size("padded") - reach).alias(
            neighbour_column(offset)
        )
        for offset in range(-before, after + 1)
    ]
    passthrough_columns = passages.drop(UNITS, CONTEXT, IS_LAST).columns
    return (
        passages.withColumn("padded", padded)
        .select(
            *passthrough_columns,
            posexplode_outer(arrays_zip(*shifted_arrays)).alias("word_no", "frame"),
        )
        .select(*passthrough_columns, "word_no", "frame.*")
    )


def neighbour_column(offset: int) -> str:
    """Return the ``words_in_context`` column name for the word at the relative ``offset``."""
    if offset == 0:
        return "word"
    return f"before_{-offset}" if offset < 0 else f"after_{offset}"


def note_lengths(notes: DataFrame) -> DataFrame:
    """Return each student's note count and mean and maximum note length in code points."""
    length = F.length(TEXT).cast("long")
    return (
        _clean_notes(notes)
        .groupBy(STUDENT)
        .agg(
            F.count("*").alias("note_count"),
            avg(length).alias("mean_note_chars"),
            F.max(length).alias("max_note_chars"),
        )
    )


def document_texts(notes: DataFrame) -> DataFrame:
    """Return each student's document as a single human-readable string, ``notes``.

    An oversized document is sorted and concatenated into passages in parallel, but the final string
    is one value and so cannot exceed Spark's 2 GB limit. No feature depends on it.
    """
    documents = Documents.of(notes)
    passages = documents.oversized
    oversized_texts = (
        None if passages is None else _join_texts(passages, [STUDENT], PASSAGE)
    )
    return union_groups(documents.whole, oversized_texts).withColumnRenamed(
        TEXT, "notes"
    )


def _clean_notes(notes: DataFrame) -> DataFrame:
    return (
        notes.filter(col(STUDENT).isNotNull())
        .select(STUDENT, NOTE, TEXT)
        .fillna({TEXT: ""})
    )


def _estimate_task_count(notes: DataFrame, cost: Column) -> int:
    """Estimate the task count from uncompressed text size, as tasks sort notes and count terms."""
    total_cost = _clean_notes(notes).agg(F.sum(cost)).first()[0] or 0
    return math.ceil(total_cost / (_STEPS_PER_TASK_ROW * task_rows(notes.sparkSession)))


def _join_texts(texts: DataFrame, keys: list[str], order_column: str) -> DataFrame:
    sorted_texts = sort_array(collect_list(struct(order_column, TEXT)))[TEXT]
    return texts.groupBy(*keys).agg(array_join(sorted_texts, " ").alias(TEXT))
