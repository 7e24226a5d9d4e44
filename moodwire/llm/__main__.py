"""Run the corpus jobs: ``python -m moodwire.llm list`` and ``python -m moodwire.llm run JOB``."""

import argparse
from collections.abc import Sequence

from moodwire.cli import add_job_commands, run_cli
from moodwire.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodwire.llm", description=__doc__)
    add_job_commands(parser.add_subparsers(required=True), JOBS)
    run_cli(parser, argv)


if __name__ == "__main__":
    main()
