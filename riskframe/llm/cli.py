"""Command-line interface: ``python -m riskframe.llm JOB --data FOLDER --output LOCATION``."""

import argparse
from collections.abc import Sequence

from riskframe.llm import queries
from riskframe.runtime import temporary_tables
from riskframe.session import build_session

JOBS = (
    queries.quality,
    queries.toxicity,
    queries.jaccard_classes,
    queries.benchmark_leaks,
    queries.licenses,
    queries.language_model_scores,
    queries.piece_tokens,
    queries.main_texts,
    queries.chat_perspectives,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="riskframe.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=job.__doc__
        )
        job_parser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="the folder of Parquet tables",
        )
        job_parser.add_argument(
            "--output", required=True, metavar="LOCATION", help="must not exist yet"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"riskframe {args.job.__name__}")
    with temporary_tables(spark):
        args.job(spark, args.data).write.parquet(args.output)
