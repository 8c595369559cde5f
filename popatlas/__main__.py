"""Command-line entry point: ``python -m popatlas JOB SOURCE [--output FOLDER] [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from popatlas.jobs import discover_jobs
from popatlas.runtime import start_session, temporary_scratch
from popatlas.sources.store import Store


def build_job_parser(
    prog: str, description: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job parameter."""
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        help_text = inspect.getdoc(job).replace("%", " percent")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            help="folder of the input tables, or the output folder of an earlier job",
        )
        subparser.add_argument(
            "--output",
            help="folder for the job's tables and report; without it the report is shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                is_string = parameter.annotation in (str, str | None)
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=str if is_string else json.loads,
                    default=parameter.default,
                    metavar="TEXT" if is_string else "JSON",
                    help=f"default: {json.dumps(parameter.default, ensure_ascii=False)}",
                )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the map jobs."""
    return build_job_parser(
        "popatlas", "Population density tables and maps on Spark.", discover_jobs()
    )


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job and write its report to the output directory, or print the report if no directory is given."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_dir = options["output"]
    if "output" not in inspect.signature(job).parameters:
        del options["output"]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("popatlas").setLevel(logging.INFO)
    spark = start_session(f"popatlas {job.__name__}")
    with temporary_scratch(spark):
        report_df = job(spark, **options)
        if output_dir:
            Store(spark, output_dir).replace(f"{job.__name__}_report", report_df)
        else:
            report_df.show()


if __name__ == "__main__":
    main()
