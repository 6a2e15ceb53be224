"""Attendance jobs that read from a directory of input tables.

Jobs that write output take an ``output_dir``; if it is omitted, they create a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortwatch.attendance import levels, semesters, streaks, subjects, trends
from cohortwatch.attendance.feature_store import AttendanceFeatureStore
from cohortwatch.attendance.features import build_features
from cohortwatch.attendance.series import RECORDED_AT
from cohortwatch.attendance.snapshots import semester_snapshots
from cohortwatch.sources.outputs import publish_table
from cohortwatch.sources.scratch import resolve_output_folder
from cohortwatch.sources.tables import read_table

AUTUMN_2025 = datetime(2025, 8, 1, tzinfo=UTC)


def _read_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attendance_series")


def attendance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full set of attendance features for each student."""
    return build_features(_read_attendance(spark, data_dir))


def attendance_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, skewness and kurtosis of each student's attendance."""
    return levels.moments(_read_attendance(spark, data_dir))


def attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's exact 10th, 25th, 50th, 75th and 90th attendance percentiles."""
    return levels.quantiles(_read_attendance(spark, data_dir))


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each student's attendance quantiles in a single pass."""
    return levels.approximate_quantiles(_read_attendance(spark, data_dir))


def attendance_threshold_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each student is below the warning thresholds or near full attendance."""
    return levels.threshold_shares(_read_attendance(spark, data_dir))


def attendance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of each student's attendance series."""
    return trends.trend(_read_attendance(spark, data_dir))


def attendance_recent_vs_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the means of each student's last four and first four entries."""
    return trends.recent_vs_early(_read_attendance(spark, data_dir))


def attendance_rolling_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest drop in each student's moving average."""
    return trends.rolling_drop(_read_attendance(spark, data_dir))


def attendance_mid_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's overall mean minus the mean of the middle half of their series."""
    return trends.mid_dip(_read_attendance(spark, data_dir))


def attendance_rolling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry with its position, moving average, step change and streak length."""
    return trends.rolling_series(_read_attendance(spark, data_dir))


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's longest and current low-attendance streaks and streak count."""
    return streaks.streaks(_read_attendance(spark, data_dir))


def attendance_low_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every low-attendance streak for counsellors to review."""
    return streaks.low_spells(_read_attendance(spark, data_dir))


def semester_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of attendance per student and semester."""
    return semesters.semester_summaries(_read_attendance(spark, data_dir))


def semester_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag students whose attendance is lower in their last semester than in their first."""
    return semesters.decline(_read_attendance(spark, data_dir))


def semester_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's within-semester attendance volatility."""
    return semesters.volatility(_read_attendance(spark, data_dir))


def attendance_semester_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time attendance features as of the end of each semester."""
    return semester_snapshots(_read_attendance(spark, data_dir))


def subject_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each student's best and worst attended subjects."""
    return subjects.spread(_read_attendance(spark, data_dir))


def approx_students_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all and low-attendance students per semester and subject."""
    return subjects.approximate_students_at_risk(_read_attendance(spark, data_dir))


def subject_attendance_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the student-by-subject pivot of mean attendance and return it in long format."""
    attendance = _read_attendance(spark, data_dir)
    subject_names = subjects.list_subjects(attendance)
    folder = resolve_output_folder(spark, "subject-pivot", output_dir)
    wide = publish_table(
        subjects.pivot(attendance, subject_names), folder, "subject_means"
    )
    return subjects.unpivot_subjects(wide, subject_names)


def attendance_features_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = AUTUMN_2025,
) -> DataFrame:
    """Store features from entries before ``since``, then refresh incrementally with the rest."""
    attendance = _read_attendance(spark, data_dir)
    is_new = col(RECORDED_AT) >= lit(since)
    folder = resolve_output_folder(spark, "attendance-features", output_dir)
    store = AttendanceFeatureStore(spark, f"{folder}/attendance_features")
    store.initialise(attendance.filter(~is_new))
    store.refresh(attendance.filter(~is_new), attendance.filter(is_new))
    return store.read()
