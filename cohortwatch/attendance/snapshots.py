"""Point-in-time attendance features as of the end of each semester, for early warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    percentile,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cohortwatch.attendance.series import (
    SEMESTER,
    VALUE,
    group_by_student,
    order_series,
    is_low,
)
from cohortwatch.attendance.streaks import LOW_RUN, with_low_run
from cohortwatch.names import STUDENT
from cohortwatch.operators.ordered import POSITION, OrderedGroups
from cohortwatch.operators.quantiles import QUANTILES, quantiles_from_counts
from cohortwatch.operators.small_tables import JoinSide
from cohortwatch.sources.scratch import materialize

_SNAPSHOT_KEY = [STUDENT, SEMESTER]


def semester_snapshots(attendance: DataFrame) -> DataFrame:
    """Return one row per student and semester, covering that semester and all earlier ones."""
    series = order_series(
        group_by_student(attendance.filter(col(SEMESTER).isNotNull()))
    )
    totals = _running_totals(with_low_run(_with_running_median(series)).rows())

    n_entries = col("entries").cast("double")
    n_values = col("values")
    ss_between = col("squared_shifts") - F.pow("shifts", 2) / n_values
    variance = (col("squares_within") + greatest(ss_between, lit(0.0))) / (n_values - 1)
    centred_moment = col("moment") - col("total") * (n_entries - 1) / 2
    slope = 12 * centred_moment / (n_entries * (n_entries * n_entries - 1))
    return totals.select(
        *_SNAPSHOT_KEY,
        n_values.alias("att_count"),
        try_divide("total", n_values).alias("att_mean"),
        col("median").alias("att_median"),
        when(n_values >= 2, sqrt(variance)).alias("att_std"),
        (col("low") / n_entries).alias("att_pct_below_75"),
        col("longest").alias("att_max_streak"),
        when(n_entries < 2, 0.0).when(n_values == n_entries, slope).alias("att_trend"),
    )


def _cumulative_semester_window() -> WindowSpec:
    return Window.partitionBy(STUDENT).orderBy(asc_nulls_last(SEMESTER))


def _running_totals(entries: DataFrame) -> DataFrame:
    """Aggregate by student and semester, then compute cumulative totals across semesters."""
    semesters = entries.groupBy(*_SNAPSHOT_KEY).agg(
        count("*").alias("entries"),
        count(VALUE).alias("values"),
        F.sum(VALUE).alias("total"),
        avg(VALUE).alias("mean"),
        (var_pop(VALUE) * count(VALUE)).alias("squares_within"),
        F.sum(col(POSITION) * col(VALUE)).alias("moment"),
        count_if(is_low()).alias("low"),
        F.max(LOW_RUN).alias("longest"),
        first("median").alias("median"),
    )
    window = _cumulative_semester_window()
    # Shift by the first semester's mean for numerical stability, so that a constant series has
    # zero variance.
    shift = col("mean") - first("mean", ignorenulls=True).over(window)
    shifts = {
        "shifts": col("values") * shift,
        "squared_shifts": col("values") * shift * shift,
    }
    sum_cols = [
        "entries",
        "values",
        "total",
        "squares_within",
        "moment",
        "low",
        *shifts,
    ]
    totals = {name: F.sum(name).over(window) for name in sum_cols}
    totals["longest"] = F.max("longest").over(window)
    return semesters.withColumns(shifts).withColumns(totals)


def _with_running_median(series: OrderedGroups) -> OrderedGroups:
    """Add the student's cumulative ``median`` as of the end of each entry's semester."""

    def add_median_from_counts(entries: DataFrame) -> DataFrame:
        # Medians are not additive, so replicate each semester's value counts to its own snapshot
        # and all later ones.
        semesters = entries.groupBy(STUDENT).agg(
            collect_set(SEMESTER).alias("semesters")
        )
        snapshot_semesters = F.filter(
            "semesters", lambda semester: semester >= col(SEMESTER)
        )
        value_counts = (
            entries.groupBy(*_SNAPSHOT_KEY, VALUE)
            .count()
            .join(JoinSide(semesters).rows, STUDENT)
            .withColumn(SEMESTER, explode(snapshot_semesters))
            .groupBy(*_SNAPSHOT_KEY, VALUE)
            .agg(F.sum("count").alias("count"))
        )
        quantiles = quantiles_from_counts(
            materialize(value_counts, "value-tallies"), _SNAPSHOT_KEY, VALUE, [0.5]
        )
        medians = quantiles.select(*_SNAPSHOT_KEY, col(QUANTILES)[0].alias("median"))
        return entries.join(JoinSide(medians).rows, _SNAPSHOT_KEY)

    window_median = percentile(VALUE, 0.5).over(_cumulative_semester_window())
    return series.extend({"median": window_median}, add_median_from_counts)
