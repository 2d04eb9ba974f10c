"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from emberbook import cli
from tests import awkward
from tests.helpers import JOBS, read_parquet_records


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser(JOBS)
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_parameters_without_defaults_are_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["reload_month", "--data-dir", "somewhere", "--year", "2024"])
    assert "--month" in capsys.readouterr().err


def test_search_command_writes_matching_rows(build, tmp_path):
    filters = [{"id": 7, "field": "floors", "type": "between", "values": ["2", "2.5"]}]
    cli.main(
        [
            "building_template_search",
            *("--data-dir", str(build(building=awkward.BUILDINGS).folder)),
            *("--filters", json.dumps(filters), "--template", "7"),
            *("--columns", "building_id", "floors"),
            *("--result-dir", str(tmp_path / "found")),
        ]
    )
    assert read_parquet_records(tmp_path / "found") == [
        {"building_id": 11, "floors": 2.5}
    ]
