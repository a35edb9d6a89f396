"""Tests for the command-line interface."""

from datetime import date

import pytest

from coverdesk import cli
from tests.builders import make_asset_line, request, collect_sorted_rows


def test_options_are_parsed_as_job_parameter_types():
    arguments = (
        "back_up_tables in --output-dir out --run-date 2024-06-01 --pairs a b=c".split()
    )
    options = cli.build_parser().parse_args(arguments)
    assert (options.run_date, options.pairs) == (date(2024, 6, 1), ["a", "b=c"])


def test_write_job_requires_output_dir_run_date_and_run_id(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["account_report_run", "in"])
    assert "required: --output-dir, --run-date, --run-id" in capsys.readouterr().err


def test_main_runs_job_and_writes_result(spark, inputs, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    source_dir = inputs(requests=[request(1)], installed_base=[make_asset_line()])
    result_dir = output / "result"
    path_args = ["--output-dir", output.path, "--result-dir", result_dir.path]
    run_args = ["--run-date", "2024-06-01", "--run-id", "noon"]
    cli.main(["tracker_update", source_dir, *path_args, *run_args, "--user", "kim"])
    assert collect_sorted_rows(
        result_dir.read(), "assigned_da", "op_complete_date"
    ) == [("kim", "2024-06-01")]
    assert (
        output / "published_requests" / "run_date=2024-06-01" / "run_id=noon"
    ).exists()
