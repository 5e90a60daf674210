"""Run one job over a corpus folder and write its result: ``python -m rentmart.llm JOB IN OUT``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rentmart.llm.jobs import JOBS
from rentmart.runtime.session import get_or_create_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs_help = "\n".join(
        f"{name:26}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = ArgumentParser(
        "python -m rentmart.llm",
        epilog=jobs_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job", help="one of those below")
    parser.add_argument(
        "corpus", help="the folder that holds the corpus's Parquet tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or get_or_create_session(), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
