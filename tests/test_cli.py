from __future__ import annotations

import pytest

from cohortwatch.catalogue import JOBS
from cohortwatch.cli import main
from cohortwatch.sources.tables import read_table
from cohortwatch.streaming.attendance import AttendanceSummary
from tests.support import session_settings


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_handles_edge_case_rows_and_is_deterministic(spark, odd_dir, tmp_path):
    submissions = []
    for _ in range(2):
        main(["run", "--no-tuning", "--input", odd_dir, "--output", str(tmp_path)])
        submissions.append(
            sorted(spark.read.csv(str(tmp_path / "submission"), header=True).collect())
        )
    assert len(submissions[0]) == read_table(spark, odd_dir, "students_test").count()
    assert submissions[0] == submissions[1]


def test_watch_processes_feed_with_rocksdb_state_store(spark, odd_dir, tmp_path):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "summary")
    read_table(spark, odd_dir, "attendance_series").write.parquet(feed_dir)
    state_store_key = "spark.sql.streaming.stateStore.providerClass"
    with session_settings(spark, {state_store_key: spark.conf.get(state_store_key)}):
        main(
            ["watch", "attendance-summary", "--feed", feed_dir, "--output", output_dir]
        )
        assert "RocksDB" in spark.conf.get(state_store_key)
    assert not AttendanceSummary(spark, output_dir).read().isEmpty()


def test_missing_model_argument_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["watch", "risk-scores", "--feed", "f", "--output", "o", "--input", "i"])
    assert "--model" in capsys.readouterr().err
