"""CLI for the corpus jobs: ``python -m millwright.llm JOB SOURCE``."""

from __future__ import annotations

from collections.abc import Sequence

from millwright import cli
from millwright.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from ``millwright.llm.jobs`` and print its first rows or write the full result."""
    description = "Jobs that prepare a text corpus on Apache Spark."
    cli.main(
        argv,
        cli.build_job_parser(cli.discover_jobs(jobs), "millwright.llm", description),
    )


if __name__ == "__main__":
    main()
