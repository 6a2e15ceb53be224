"""Run one corpus job: ``python -m cohortwatch.llm JOB --input TABLES --output FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from cohortwatch.llm import queries
from cohortwatch.session import build_session
from cohortwatch.sources.outputs import publish_table

_JOBS = (
    queries.license_scan,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.source_mix,
    queries.url_verdicts,
    queries.page_main_text,
    queries.repeated_passage_removal,
    queries.personal_data_spans,
    queries.benchmark_contamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="cohortwatch.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--input", required=True, help="folder of tables, each NAME.parquet"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    publish_table(args.job(build_session(), args.input), args.output, args.job.__name__)


if __name__ == "__main__":
    main()
