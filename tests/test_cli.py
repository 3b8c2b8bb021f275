"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from tests.builders import StoreBuilder, utc, write_tables
from windrow.cli import build_parser, main
from windrow.plans.catalog import all_jobs


@pytest.fixture
def store_dir(spark, tmp_path) -> str:
    builder = StoreBuilder()
    builder.put("cpu", {"host": "a"}, utc("2025-03-01 12:00"), 1.5)
    builder.put("cpu", {"host": "b"}, utc("2025-03-01 12:00"), 2.5)
    return write_tables(
        tmp_path / "store", cells=builder.cells, uid_cells=builder.uid_cells
    )


def test_metric_query_writes_to_result_path(store_dir, tmp_path, capsys):
    query_args = [
        "--metric",
        "cpu",
        "--tags",
        "host->b",
        "--start",
        "0103202500:00",
        "--end",
        "*",
    ]
    output_args = ["--result", str(tmp_path / "result"), "--result-format", "json"]
    assert main(["metric_query", store_dir, *query_args, *output_args]) == 0
    files = Path(capsys.readouterr().out.strip()).glob("*.json")
    rows = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert rows == [{"epoch_s": 1740830400, "value": 2.5}]


def test_unknown_metric_prints_error_and_exits_nonzero(store_dir, capsys):
    assert main(["metric_query", store_dir, "--metric", "disk", "--tags", "*"]) == 1
    assert "no such metric: 'disk'" in capsys.readouterr().err


def test_options_are_parsed_as_job_parameter_types():
    command = ["series_autoregression", "in", "--out", "out", "--lags", "1", "48"]
    options = build_parser().parse_args([*command, "--min-examples", "9"])
    assert (options.lags, options.min_examples, options.out_dir) == ([1, 48], 9, "out")
    assert build_parser().parse_args(["align_flatten", "in", "--nested"]).nested


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out
