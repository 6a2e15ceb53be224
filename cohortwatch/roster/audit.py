"""Data quality reports to review before building features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, map_from_arrays, when

from cohortwatch.functions.constants import string_array_literal
from cohortwatch.names import STUDENT
from cohortwatch.operators.profiling import profile_columns
from cohortwatch.roster.columns import role_of


def profile_roster(roster: DataFrame) -> DataFrame:
    """Return one row per column with its feature role, missing and distinct counts, min and max."""
    roles = map_from_arrays(
        string_array_literal(roster.columns),
        string_array_literal(map(role_of, roster.schema)),
    )
    role = roles[col("column_name")]
    return profile_columns(roster).select(
        "column_name",
        role.alias("column_role"),
        "row_count",
        "missing_count",
        "distinct_count",
        *[
            when(role != "id", col(name)).alias(name)
            for name in ("min_value", "max_value")
        ],
    )


def source_coverage(
    train: DataFrame,
    test: DataFrame,
    attendance: DataFrame,
    notes: DataFrame,
    template: DataFrame,
) -> DataFrame:
    """Report which tables contain each student ID, with a coverage status and a template check.

    The tables are unioned and counted in one pre-aggregated shuffle instead of being joined.
    """
    sources = {
        "in_train": train,
        "in_test": test,
        "attendance_rows": attendance,
        "note_rows": notes,
        "template_rows": template,
    }
    tagged_dfs = [
        df.select(STUDENT, lit(tag).alias("source"))
        for tag, df in enumerate(sources.values())
    ]
    counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .filter(col(STUDENT).isNotNull())
        .groupBy(STUDENT)
        .agg(
            *[
                count_if(col("source") == tag).alias(name)
                for tag, name in enumerate(sources)
            ]
        )
        .withColumns({name: col(name) > 0 for name in ("in_train", "in_test")})
    )
    has_attendance = col("attendance_rows") > 0
    has_notes = col("note_rows") > 0
    coverage = (
        when(~col("in_train") & ~col("in_test"), "unknown")
        .when(has_attendance & has_notes, "complete")
        .when(has_attendance, "no_notes")
        .when(has_notes, "no_attendance")
        .otherwise("roster_only")
    )
    template_ok = col("template_rows") == col("in_test").cast("long")
    return counts_df.withColumns({"coverage": coverage, "template_ok": template_ok})
