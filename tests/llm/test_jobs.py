"""Tests for the corpus jobs: parity with their SQL definitions, query plans and the CLI."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from cohortwatch.llm import queries
from cohortwatch.llm.__main__ import main
from cohortwatch.sql_definitions import SqlDefinitions
from tests.llm.corpora import SCHEMAS
from tests.support import assert_same_rows
from tests.test_plans import get_query_plan


@pytest.mark.parametrize(
    "job",
    [queries.nearest_embeddings, queries.url_verdicts, queries.benchmark_contamination],
)
def test_jobs_match_sql_definitions(spark, corpus, job):
    with duckdb.connect() as connection:
        for name, columns in SCHEMAS.items():
            query = f"SELECT {', '.join(columns)} FROM '{corpus}/{name}.parquet'"
            connection.execute(f"CREATE VIEW {name} AS {query}")
        expected = connection.sql(
            SqlDefinitions().statement(job.__name__)
        ).to_arrow_table()
    assert_same_rows(job(spark, corpus), expected)


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plan of every DataFrame written to Parquet during a test."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_plans


@pytest.mark.parametrize("job", [queries.source_mix, queries.personal_data_spans])
def test_mixing_and_pii_jobs_run_entirely_in_jvm(spark, small_dir, plans, job):
    plans.append(get_query_plan(job(spark, small_dir)))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", "".join(plans)
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.nearest_embeddings,
        queries.simhash_groups,
        queries.repeated_passage_removal,
    ],
)
def test_pairwise_jobs_avoid_cross_joins_and_single_partition_stages(
    spark, small_dir, plans, job
):
    plans.append(get_query_plan(job(spark, small_dir)))
    assert not re.search("Cartesian|NestedLoop|SinglePartition", "".join(plans))


def test_cli_runs_job_and_writes_output(spark, small_dir, tmp_path):
    main(["url_verdicts", "--input", small_dir, "--output", str(tmp_path)])
    actual = spark.read.parquet(str(tmp_path / "url_verdicts"))
    assert_same_rows(actual, queries.url_verdicts(spark, small_dir))
