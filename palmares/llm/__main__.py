"""CLI entry point: ``python -m palmares.llm JOB PATH`` runs a corpus job and shows its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from palmares.llm import jobs, warc
from palmares.session import build_session

JOBS = (
    jobs.derive_from_archives,
    jobs.extract_articles,
    jobs.identify_languages,
    jobs.judge_quality,
    jobs.score_toxicity,
    jobs.group_near_duplicates,
    jobs.find_benchmark_leaks,
    jobs.plan_curriculum,
    jobs.shard_documents,
    jobs.format_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="palmares.llm", description="Run a job on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("path")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet or WARC"
        )
    args = parser.parse_args(argv)
    result = args.job(build_session(), args.path)
    if not args.save:
        result.show(truncate=60)
    elif args.job is jobs.derive_from_archives:
        warc.write_archives(result, args.save)
    else:
        result.write.parquet(args.save)


if __name__ == "__main__":
    main()
