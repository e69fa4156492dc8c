"""Tests for the command-line interface."""

import pytest

from phreatic import cli
from phreatic.catalog import JOBS
from phreatic.sources.stored import VersionedTable
from tests.rows import make_poll
from tests.support import index_by_key


def test_runs_job_with_options_and_writes_result(spark, given, tmp_path, capsys):
    data_dir = given(
        task_polls=[make_poll(1, "a", 0, "PENDING"), make_poll(2, "a", 60, "COMPLETED")]
    )
    cli.main(
        [
            "task_outcomes",
            "--data-dir",
            data_dir,
            "--out-dir",
            str(tmp_path / "out"),
            "--wait-seconds",
            "60",
        ]
    )

    assert "COMPLETED" in capsys.readouterr().out
    result_df = VersionedTable(
        spark, str(tmp_path / "out/results/task_outcomes")
    ).read()
    assert index_by_key(result_df, "task_uuid", "completed") == {"a": True}


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    delivery_args = parse(
        "resume_level_delivery --data-dir in --out-dir out --party 007 --chunk-size 10".split()
    )
    ingest_args = parse(
        [
            "ingest_well_records",
            "--landing-dir",
            "in",
            "--out-dir",
            "out",
            "--overrides",
            '{"a": "int"}',
        ]
    )

    assert (
        delivery_args.chunk_size,
        delivery_args.keep_censored,
        delivery_args.party,
    ) == (10, False, "007")
    assert ingest_args.overrides == {"a": "int"}


def test_out_dir_and_party_are_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["deliver_level_additions", "--data-dir", "in", "--keep-censored"])
    assert "required: --out-dir, --party" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
