"""Command-line interface: run ``python -m cohortwatch``, or ``__main__.py`` with spark-submit."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from cohortwatch.catalogue import JOBS
from cohortwatch.notes.cues import CueTerms
from cohortwatch.plans.end_to_end import (
    FULL_METHOD,
    RunSettings,
    predict_dropout_risk,
    predict_from_exports,
)
from cohortwatch.plans.risk_model import score_students, train_model
from cohortwatch.report import Report
from cohortwatch.session import build_session
from cohortwatch.sources.exports import Exports, import_exports
from cohortwatch.sources.outputs import publish_table
from cohortwatch.sources.tables import read_table
from cohortwatch.streaming import attendance
from cohortwatch.streaming.notes import RiskCues
from cohortwatch.streaming.scoring import RiskScores

_ATTENDANCE_MONITORS = {
    "attendance-summary": attendance.AttendanceSummary,
    "attendance-streaks": attendance.AttendanceStreaks,
    "weekly-attendance": attendance.WeeklyAttendance,
    "current-attendance": attendance.CurrentAttendance,
}
# Streaming state grows without bound, so store it in RocksDB instead of on the executor heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
_PATHS = {
    "input": "folder of input tables, each NAME.parquet or NAME.csv",
    "output": "folder for the results",
    "model": "folder of the saved model",
    "feed": "folder into which Parquet files arrive",
    "train": "CSV export of the labelled roster",
    "test": "CSV export of the roster to be scored",
    "attendance": "CSV export of the attendance log",
    "notes": "CSV export of the counsellors' notes",
}


def _import(options: Namespace) -> None:
    """Import raw CSV exports into a folder of input tables."""
    exports = Exports(options.train, options.test, options.attendance, options.notes)
    import_exports(build_session(), exports, options.output)


def _build_settings(options: Namespace) -> RunSettings:
    settings = FULL_METHOD if options.full_method else RunSettings()
    return replace(settings, searches={}) if options.no_tuning else settings


def _run(options: Namespace) -> None:
    """Run the full pipeline on the raw tables to produce a submission and a report."""
    predict_dropout_risk(
        build_session(), options.input, options.output, _build_settings(options)
    )


def _run_exports(options: Namespace) -> None:
    """Run the full pipeline on four raw CSV exports to produce a submission and a report."""
    exports = Exports(options.train, options.test, options.attendance, options.notes)
    settings = _build_settings(options)
    predict_from_exports(
        build_session(), exports, options.output, settings, options.word_lists
    )


def _train(options: Namespace) -> None:
    """Fit a model with its preprocessing and save it."""
    train_model(build_session(), options.input, options.model)


def _score(options: Namespace) -> None:
    """Score both rosters with a saved model."""
    score_students(build_session(), options.input, options.model, options.output)


def _list(_: Namespace) -> None:
    """List the jobs that can be run individually."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _job(options: Namespace) -> None:
    """Run a single job and write its result as Parquet."""
    spark = build_session()
    job = JOBS[options.name]
    report = Report()
    optional_args = {"output_dir": options.output, "report": report}
    kwargs = {
        name: optional_args[name]
        for name in inspect.signature(job).parameters
        if name in optional_args
    }
    publish_table(job(spark, options.input, **kwargs), options.output, options.name)
    if report.sections:
        report.save(spark, options.output)


def _watch(options: Namespace) -> None:
    """Run a streaming job that incrementally updates a table from a feed."""
    spark = build_session(settings=_ROCKSDB_STATE_CONFIG)
    if options.name == "risk-cues":
        cues = CueTerms.from_table(read_table(spark, options.input, "cue_terms"))
        monitor = RiskCues(spark, options.output, cues)
    elif options.name == "risk-scores":
        monitor = RiskScores(spark, options.output, options.model, options.input)
    else:
        monitor = _ATTENDANCE_MONITORS[options.name](spark, options.output)
    monitor.start(
        options.feed, options.files_per_batch, options.every
    ).awaitTermination()


def _add_path_arguments(parser: ArgumentParser, *paths: str) -> ArgumentParser:
    for path in paths:
        parser.add_argument(f"--{path}", required=True, help=_PATHS[path])
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cohortwatch", description="Dropout-risk jobs on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[Namespace], None], *paths: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return _add_path_arguments(subparser, *paths)

    add_command("import", _import, "train", "test", "attendance", "notes", "output")
    exports_parser = add_command(
        "run-exports", _run_exports, "train", "test", "attendance", "notes", "output"
    )
    exports_parser.add_argument(
        "--word-lists", help="folder of word lists that replace the default ones"
    )
    for run_parser in (add_command("run", _run, "input", "output"), exports_parser):
        run_parser.add_argument(
            "--no-tuning", action="store_true", help="keep the default model settings"
        )
        run_parser.add_argument(
            "--full-method", action="store_true", help="turn on every refinement"
        )
    add_command("train", _train, "input", "model")
    add_command("score", _score, "input", "model", "output")
    add_command("list", _list)
    add_command("job", _job, "input", "output").add_argument(
        "name", choices=JOBS, metavar="NAME"
    )

    monitors = add_command("watch", _watch).add_subparsers(dest="name", required=True)
    required_paths = dict.fromkeys(_ATTENDANCE_MONITORS, ())
    required_paths |= {"risk-cues": ("input",), "risk-scores": ("input", "model")}
    for name, paths in required_paths.items():
        monitor = _add_path_arguments(
            monitors.add_parser(name), "feed", "output", *paths
        )
        monitor.add_argument(
            "--files-per-batch", type=int, help="most files in a micro-batch"
        )
        monitor.add_argument(
            "--every", help="keep running and poll this often, e.g. '5 minutes'"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortwatch").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.action(options)
