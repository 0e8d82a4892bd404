"""End-to-end CLI tests, from TLE ingestion to the dashboard."""

from pathlib import Path
from tempfile import mkdtemp

import pytest

from nearpass.cli import build_parser, main
from tests.tables import at, collect_sorted_tuples, write_crossing_orbits, write_lines

pytestmark = pytest.mark.usefixtures("spark")


def test_stage_commands_run_in_sequence(spark, tmp_path, capsys):
    write_crossing_orbits(tmp_path, 0)
    for command in (
        "build-catalog --input {0}/raw --output {0}/catalog",
        "propagate --input {0}/catalog --output {0}/states --start 2026-01-01 --days 0.02 --model flattened-earth",
        "screen --states {0}/states --catalog {0}/catalog --owners {0}/owners.csv --output {0}/events",
        "load-owners --input {0}/owners.csv --output {0}/countries",
        "dashboard --events {0}/events --search b$ --top 5",
    ):
        assert main([arg.format(tmp_path) for arg in command.split()]) == 0
    assert "SAT B" in capsys.readouterr().out
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "countries")), "country"
    ) == [("AA",), ("BB",)]


def test_daily_run_populates_dashboard_and_failures_set_exit_code(spark, tmp_path):
    base_args = ["--base", str(tmp_path)]
    write_crossing_orbits(tmp_path, 0)
    write_lines(tmp_path / "raw" / "2026-01-02" / "active.tle", [])
    assert main(["dashboard", *base_args]) == 1
    assert (
        main(
            [
                "daily",
                *base_args,
                "--date",
                "2026-01-01",
                "--days",
                "0.02",
                "--model",
                "sgp4",
                "--limit-km",
                "25",
            ]
        )
        == 0
    )
    assert main(["catch-up", *base_args]) == 1
    assert main(["dashboard", *base_args, "--output", str(tmp_path / "page")]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "page" / "key_figures")), "conjunctions"
    ) == [(1,)]


def test_propagate_rejects_non_positive_step(tmp_path):
    assert (
        main(
            [
                "propagate",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "states"),
                "--step",
                "0",
            ]
        )
        == 1
    )


def test_report_and_stream_commands(spark, usual_tables, tmp_path):
    assert (
        main(
            [
                "report",
                "top_involved_objects",
                "--tables",
                usual_tables,
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 20
    write_crossing_orbits(tmp_path, 0)
    stream_args = [
        "--landing",
        str(tmp_path / "raw"),
        "--folder",
        str(tmp_path / "job"),
        "--once",
    ]
    assert (
        main(["stream", "element-sets", *stream_args]),
        main(["stream", "alerts", *stream_args]),
    ) == (0, 1)


def test_default_model_is_sgp4():
    assert build_parser().parse_args(["daily", "--base", "anywhere"]).model == "sgp4"
