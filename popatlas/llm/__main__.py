"""Command-line entry point: ``python -m popatlas.llm JOB SOURCE [--output FOLDER] [options]``."""

import argparse

from popatlas.__main__ import build_job_parser, main
from popatlas.jobs import find_module_jobs
from popatlas.llm import queries


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the corpus jobs."""
    return build_job_parser(
        "popatlas.llm",
        "Cleaning, deduplicating and packing text corpora on Spark.",
        find_module_jobs(queries),
    )


if __name__ == "__main__":
    main(parser=build_parser())
