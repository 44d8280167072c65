"""CLI entry point for listing and running corpus jobs: ``python -m offerlens.llm``."""

from __future__ import annotations

from collections.abc import Sequence

from offerlens import cli
from offerlens.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the shared CLI with the corpus jobs."""
    corpus_jobs = {
        name: job
        for name, job in cli.find_jobs([jobs]).items()
        if job is not jobs.corpus_table
    }
    cli.main(argv, corpus_jobs, "offerlens.llm")


if __name__ == "__main__":
    main()
