"""Read, fingerprint and profile the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from cohortwatch.operators.profiling import profile_columns
from cohortwatch.sources import files
from cohortwatch.sources.csv_files import read_csv, read_roster_csv
from cohortwatch.sources.schemas import SCHEMAS, MissingInputError, require_columns

INPUT_TABLES = (
    "students_train",
    "students_test",
    "attendance_series",
    "counsellor_notes",
    "submission_template",
)

# Source tables for model features and labels.
TRAINING_TABLES = (
    "students_train",
    "attendance_series",
    "counsellor_notes",
    "cue_terms",
    "stop_words",
    "sentiment_lexicon",
)

# Required roster columns. Other attributes vary by college and are discovered from the schema.
_ROSTER_KEYS = {
    "students_train": ["student_id", "dropout_risk"],
    "students_test": ["student_id"],
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return any(
        files.exists(spark, f"{data_dir}/{name}.{ext}") for ext in ("parquet", "csv")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, falling back to ``NAME.csv``; each may be a file or a folder."""
    base_path = f"{data_dir}/{name}"
    if files.exists(spark, f"{base_path}.parquet"):
        df = spark.read.parquet(f"{base_path}.parquet")
    elif not files.exists(spark, f"{base_path}.csv"):
        raise MissingInputError(
            f"{data_dir} holds neither {name}.parquet nor {name}.csv"
        )
    elif name in _ROSTER_KEYS:
        df = read_roster_csv(spark, f"{base_path}.csv", SCHEMAS[name])
    else:
        df = read_csv(spark, f"{base_path}.csv", SCHEMAS[name])
    require_columns(base_path, df.columns, _ROSTER_KEYS.get(name, SCHEMAS[name].names))
    return df


def read_scores_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored model scores and known labels of a prior intake."""
    scores = read_table(spark, data_dir, "prior_scores")
    return scores, read_table(spark, data_dir, "prior_outcomes")


def fingerprint_tables(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Compute a checksum of the tables' rows, independent of row order and file layout."""
    hashes = [
        read_table(spark, data_dir, n).select(xxhash64(lit(n), "*")) for n in names
    ]
    hash_df = reduce(DataFrame.union, hashes).toDF("hash")
    return str(hash_df.agg(F.sum(col("hash").cast("decimal(28)"))).first()[0])


def profile_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, missing values and cardinality for each column of the five input tables."""

    def profile_table(name: str) -> DataFrame:
        stats_df = profile_columns(read_table(spark, data_dir, name)).drop(
            "min_value", "max_value"
        )
        return stats_df.select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(profile_table, INPUT_TABLES))
