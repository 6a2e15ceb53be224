"""Submission output: a CSV with a header and one predicted risk class per unlabelled student."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortwatch.names import LABEL, PREDICTED, RISK_NAMES, STUDENT
from cohortwatch.operators.folds import class_sizes
from cohortwatch.report import Report
from cohortwatch.scores import blending, multipliers
from cohortwatch.sources.csv_files import read_csv, write_csv
from cohortwatch.sources.outputs import publish
from cohortwatch.sources.scratch import materialize


def tune_and_predict(scored_df: DataFrame, report: Report) -> DataFrame:
    """Tune class multipliers on the labelled rows, apply them to all and add ``predicted_risk``."""
    scored_df = materialize(scored_df, "final-scores")
    best_point = multipliers.select_best_point(multipliers.search(scored_df))
    report.add("multipliers", best_point)
    return blending.with_predicted_risk(best_point.apply(scored_df))


def select_submission_rows(predictions: DataFrame) -> DataFrame:
    """Select the unlabelled rows of the ``tune_and_predict`` output, in the submission schema."""
    return predictions.filter(col(LABEL).isNull()).select(
        STUDENT, col(PREDICTED).alias(LABEL)
    )


def class_distribution(submission: DataFrame) -> DataFrame:
    """Return the student count and share for each class present in the submission."""
    risk_names = lit([f"{risk}-{name}" for risk, name in enumerate(RISK_NAMES)])
    risk_name = risk_names[col(LABEL)].alias("risk_name")
    return class_sizes(submission).select(
        LABEL, risk_name, "student_count", "class_share"
    )


def write_submission(
    submission: DataFrame, output_dir: str, report: Report
) -> DataFrame:
    """Write ``output_dir/submission``, replacing any previous output, and read it back."""
    spark = submission.sparkSession
    folder = publish(spark, output_dir, "submission", partial(write_csv, submission))
    written_df = read_csv(
        spark, folder, submission.schema.toNullable(), line_breaks=False
    )
    counts = dict(
        class_distribution(written_df).select("risk_name", "student_count").collect()
    )
    report.add(
        "submission",
        {"folder": folder, "rows": sum(counts.values()), "classes": counts},
    )
    return written_df
