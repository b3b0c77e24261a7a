"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from railtally import cli
from tests.compare import assert_rows


def test_prints_result(spark, small_dir, capsys):
    cli.main(["daily_ticket_counts", small_dir, "--first", "01.04.2024"])
    stdout = capsys.readouterr().out
    assert "2024-04-01" in stdout and "2023" not in stdout


def test_saves_result(spark, small_dir, out):
    cli.main(["seat_inventory", small_dir, "--stride", "4", "--save", out])
    seats = spark.read.parquet(out).where("ride_id = 1")
    assert_rows(seats, [(1, 1, 1), (1, 1, 5), (1, 1, 9)])


def test_parses_assignments_and_flags(spark, small_dir):
    update_args = [
        "--where",
        "ride_id = 4",
        "--values",
        "actual_departure_time='2000-01-01'",
    ]
    with pytest.raises(ValueError, match="rejected"):
        cli.main(["update_timetable", small_dir, *update_args, "--strict"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []
