"""Tests for the command-line interface to the corpus jobs."""

from popatlas.jobs import find_module_jobs
from popatlas.llm import queries
from popatlas.llm.__main__ import build_parser


def test_registers_subcommands_for_jobs_but_not_helpers():
    jobs = find_module_jobs(queries)
    assert len(jobs) == 10 and "read_corpus_table" not in jobs
    assert {
        name: build_parser().parse_args([name, "corpus"]).job for name in jobs
    } == jobs


def test_exposes_keyword_arguments_as_cli_options():
    parser = build_parser()
    assert (
        parser.parse_args(
            ["document_licenses", "corpus", "--license-folder", "spdx"]
        ).license_folder
        == "spdx"
    )
    assert (
        parser.parse_args(["token_round_trip", "corpus"]).rank_file == queries.RANK_FILE
    )
