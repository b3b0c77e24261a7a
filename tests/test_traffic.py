"""Compare the ridership reports with hand-computed results for a small dataset."""

from datetime import date
from pathlib import Path

import pytest

from railtally import Railway
from railtally.operators import statements
from railtally.operators.traffic import daily_traffic, running_totals
from railtally.plans import traffic, traffic_sql
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.stopping import run_with_restarts

EXPECTED_REPORT = [
    ("day", date(2022, 12, 30), 4, 2022, 1, 2, 230),
    ("day", date(2022, 12, 31), 4, 2022, 2, 3, 260),
    ("quarter", None, 4, 2022, 2, 3, 260),
    ("year", None, None, 2022, 2, 3, 260),
    ("day", date(2023, 1, 2), 1, 2023, 1, 1, 150),
    ("quarter", None, 1, 2023, 1, 1, 150),
    ("day", date(2023, 4, 16), 2, 2023, 1, 2, 190),
    ("quarter", None, 2, 2023, 1, 2, 190),
    ("year", None, None, 2023, 2, 3, 340),
    ("day", date(2024, 4, 1), 2, 2024, 1, 1, 100),
    ("quarter", None, 2, 2024, 1, 1, 100),
    ("year", None, None, 2024, 1, 1, 100),
    ("total", None, None, None, 5, 7, 700),
]


def test_trip_date_comes_from_start_stop(spark, small_dir):
    assert_rows(
        traffic.ticket_trips(spark, small_dir),
        [
            (1, 1, date(2022, 12, 30), 180),
            (2, 1, date(2022, 12, 30), 50),
            (3, 1, date(2022, 12, 31), 30),
            (4, 2, date(2023, 1, 2), 150),
            (5, 3, date(2023, 4, 16), 120),
            (6, 3, date(2023, 4, 16), 70),
            (7, 4, date(2024, 4, 1), 100),
        ],
    )


def test_traffic_report(spark, small_dir):
    assert_rows(traffic.traffic_report(spark, small_dir), EXPECTED_REPORT)


def test_report_without_tickets_returns_single_null_total_row(spark, empty_dir):
    assert_rows(traffic.traffic_report(spark, empty_dir), [("total", *[None] * 6)])


@pytest.mark.parametrize(
    ("reset", "passengers"),
    [("quarter", [2, 3, 1, 2, 1]), ("year", [2, 3, 1, 3, 1]), (None, [2, 3, 4, 6, 7])],
)
def test_running_totals_reset(small, reset, passengers):
    totals = running_totals(daily_traffic(small), reset).orderBy("date")
    assert [row.passengers for row in totals.collect()] == passengers


def test_statement_groups_by_year_and_quarter(small):
    lines = statements.traffic_statement(
        daily_traffic(small), "2022-12-30", "2024-04-01", False
    )
    assert_rows(
        lines,
        [(line_no, *row) for line_no, row in enumerate(EXPECTED_REPORT[:-1], start=1)],
    )


def test_calendar_statement_is_written_as_text(spark, small_dir, out):
    period = ("31.12.2022", "2023-01-03")
    run_with_restarts(
        lambda: traffic.traffic_statement_calendar(spark, small_dir, *period, out)
    )
    (part_file,) = Path(out, "statement.txt").glob("part-*")
    assert part_file.read_text().splitlines() == [
        "     2022-12-31 |               1 |               1 |              30",
        "Q4         |          1 |               1 |              30",
        "Y2022      |               1 |          1 |              30",
        "     2023-01-01 |               0 |               0 |               0",
        "     2023-01-02 |               1 |               1 |             150",
        "     2023-01-03 |               1 |               1 |             150",
        "Q1         |          1 |               1 |             150",
        "Y2023      |               1 |          1 |             150",
    ]


def test_statement_is_empty_for_reversed_date_range(spark, small_dir):
    statement = traffic.traffic_statement_calendar(
        spark, small_dir, "2023-01-03", "2022-12-31"
    )
    assert statement.isEmpty()


def test_invalid_date_format_raises_value_error(spark, small_dir):
    with pytest.raises(ValueError, match="not a date"):
        traffic.daily_ticket_counts(spark, small_dir, first="12/31/2022")


def test_daily_counts_are_sorted_by_date(spark, small_dir, cluster_like):
    counts = traffic.daily_ticket_counts(
        spark, small_dir, "31.12.2022", date(2023, 4, 16)
    )
    assert collect_rows(counts) == [
        (date(2022, 12, 31), 1, 1),
        (date(2023, 1, 2), 1, 1),
        (date(2023, 4, 16), 1, 2),
    ]


def test_daily_traffic_refresh_matches_full_recompute(spark, messy_dir, out, written):
    corrections = run_with_restarts(
        lambda: traffic.refresh_traffic_after_delays(spark, messy_dir, out)
    )
    assert not corrections.isEmpty()
    assert_matches_sql(corrections, traffic_sql.REFRESH_TRAFFIC_AFTER_DELAYS, messy_dir)
    recomputed_df = daily_traffic(
        Railway(spark, messy_dir, timetable=written("timetable"))
    )
    assert_rows(written("daily_traffic"), recomputed_df)
