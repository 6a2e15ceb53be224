"""Streaming monitors for the attendance feed. None of them drops late-arriving entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    window,
    xxhash64,
)
from pyspark.sql.types import StructType

from cohortwatch.attendance.levels import summary_aggregates
from cohortwatch.attendance.register import RECENCY, SLOT
from cohortwatch.attendance.series import (
    ENTRY,
    RECORDED_AT,
    SEMESTER,
    SUBJECT,
    VALUE,
    WEEK,
    clean_entries,
    is_low,
)
from cohortwatch.attendance.streaks import (
    merge_streak_segments,
    merge_semester_streaks,
    semester_sort_key,
    semester_streaks,
)
from cohortwatch.functions.missing import nan_to_null
from cohortwatch.names import STUDENT
from cohortwatch.operators.groups import join_on_keys, union_groups
from cohortwatch.operators.small_tables import JoinSide
from cohortwatch.sources.batch_log import BatchLog, KeyedTable, PartitionedLog
from cohortwatch.sources.schemas import SCHEMAS
from cohortwatch.sources.scratch import materialize
from cohortwatch.streaming.monitor import Monitor, TotalsMonitor


class AttendanceSummary(Monitor):
    """Maintain running statistics per student. State is limited to a few values per student."""

    feed_schema = SCHEMAS["attendance_series"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, KeyedTable(spark, f"{folder}/summary", [STUDENT])
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        return (
            clean_entries(feed)
            .groupBy(STUDENT)
            .agg(
                count("*").alias("row_count"),
                *summary_aggregates(),
                (count_if(is_low()) / count("*")).alias("att_pct_below_75"),
                F.max(RECORDED_AT).alias("last_recorded_at"),
            )
        )


class WeeklyAttendance(TotalsMonitor):
    """Aggregate attendance by calendar week and subject. Late entries update their week."""

    feed_schema = SCHEMAS["attendance_series"]

    def __init__(self, spark: SparkSession, folder: str):
        weekly_table = KeyedTable(spark, f"{folder}/weeks", ["week_start", SUBJECT])
        super().__init__(spark, folder, weekly_table, ENTRY)

    def transform(self, feed: DataFrame) -> DataFrame:
        entries = clean_entries(feed).dropna(subset=SUBJECT)
        # Windows align to the epoch, a Thursday in UTC. Offset by four days to start on Monday.
        week = window(RECORDED_AT, "7 days", startTime="4 days")
        return entries.select(ENTRY, week["start"].alias("week_start"), SUBJECT, VALUE)

    def totals(self, records: DataFrame) -> DataFrame:
        return records.groupBy("week_start", SUBJECT).agg(
            count("*").alias("entry_count"),
            count_if(col(VALUE).isNull()).alias("missing_count"),
            count_if(is_low()).alias("low_count"),
            avg(VALUE).alias("mean_attendance"),
        )

    def merged(self) -> list[Column]:
        counts = [
            F.sum(name).alias(name)
            for name in ("entry_count", "missing_count", "low_count")
        ]
        n_non_null = col("entry_count") - col("missing_count")
        mean = try_divide(F.sum(n_non_null * col("mean_attendance")), F.sum(n_non_null))
        return [*counts, mean.alias("mean_attendance")]


class CurrentAttendance(Monitor):
    """Track the latest value per slot. Invalid entries go to ``quarantine`` with a reason."""

    feed_schema = SCHEMAS["attendance_series"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, KeyedTable(spark, f"{folder}/current", SLOT, RECENCY)
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine")

    def transform(self, feed: DataFrame) -> DataFrame:
        has_null_key = greatest(*[col(name).isNull() for name in SLOT])
        out_of_range = ~nan_to_null(col(VALUE)).between(0, 1)
        reason = when(has_null_key, "bad_key").when(out_of_range, "bad_value")
        return feed.withColumn("reason", reason)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_df.filter(col("reason").isNotNull()), batch_id)
        valid_df = clean_entries(batch_df.filter(col("reason").isNull()))
        self.table.append(valid_df.select(*SLOT, ENTRY, RECORDED_AT, VALUE), batch_id)


class AttendanceStreaks(Monitor):
    """Track each student's low-attendance streaks.

    A late entry can split a streak anywhere, so individual entries must be retained. They are
    stored in a table partitioned by semester and student hash bucket (``buckets`` in total) rather
    than in per-student state, where a skewed key would overload one task. In-order entries are
    merged incrementally into the stored semester summary. Only late entries trigger a recompute of
    their semester.
    """

    feed_schema = SCHEMAS["attendance_series"]
    _KEY = (STUDENT, SEMESTER)
    _KEPT = (*_KEY, WEEK, ENTRY, VALUE)

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        super().__init__(
            spark, folder, KeyedTable(spark, f"{folder}/streaks", [STUDENT])
        )
        schema = StructType([self.feed_schema[name] for name in self._KEPT]).add(
            "bucket", "long"
        )
        self._entries = PartitionedLog(
            spark, f"{folder}/entries", schema, [SEMESTER, "bucket"]
        )
        self._semesters = KeyedTable(spark, f"{folder}/semesters", self._KEY)
        self._bucket = pmod(xxhash64(STUDENT), lit(buckets)).alias("bucket")

    def transform(self, feed: DataFrame) -> DataFrame:
        return clean_entries(feed).select(*self._KEPT, self._bucket)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.append(batch_df, batch_id)
        if batch_id not in self._semesters.numbers():
            new_entries = self._entries.read_batch(batch_id)
            self._semesters.append(self._updated_semesters(new_entries), batch_id)
        updated_students = self._semesters.read_batch(batch_id).select(STUDENT)
        student_semesters = self._semesters.read().join(
            updated_students, STUDENT, "left_semi"
        )
        self.table.append(merge_semester_streaks(student_semesters), batch_id)

    def _updated_semesters(self, new_entries: DataFrame) -> DataFrame:
        """Extend or recompute the affected semester summaries, sorting each new entry only once."""
        if not self._semesters.numbers():
            return semester_streaks(new_entries)
        # Lower bound on the new entries' sort keys. Underestimating only costs an extra recompute.
        lower_bound = semester_sort_key(F.min(WEEK), F.min(ENTRY)).alias("start")
        bounds = new_entries.groupBy(*self._KEY, "bucket").agg(lower_bound)
        summaries = self._semesters.read().select(
            *self._KEY, struct("*").alias("stored")
        )
        joined = materialize(
            join_on_keys(bounds, summaries, self._KEY, "inner"), "semester-pairs"
        )
        out_of_order = joined.filter(col("start") < col("stored.last_place"))
        stale_keys = JoinSide(out_of_order.select(*self._KEY))
        if stale_keys.is_empty:
            return self._continued(joined, new_entries)
        if not stale_keys.is_small:
            # Recompute whole partitions: filtering to this many students would shuffle them again.
            stale_keys = JoinSide(out_of_order.select(SEMESTER, "bucket").distinct())

        def join_stale(df: DataFrame, how: str) -> DataFrame:
            return join_on_keys(df, stale_keys.rows, stale_keys.table.columns, how)

        extended = self._continued(
            join_stale(joined, "left_anti"), join_stale(new_entries, "left_anti")
        )
        recomputed = semester_streaks(
            join_stale(self._entries.read_partitions(out_of_order), "left_semi")
        )
        return union_groups(extended, recomputed)

    def _continued(self, joined: DataFrame, new_entries: DataFrame) -> DataFrame:
        stored = joined.select("stored.*", lit(0).alias("turn"))
        segments = union_groups(
            semester_streaks(new_entries).withColumn("turn", lit(1)), stored
        )
        return merge_streak_segments(segments, self._KEY, "turn")
