"""Test that monthly timetable updates are atomic and touch only the affected partitions."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from railtally import Railway
from railtally.operators.timetable import absorb_delays
from railtally.plans import listings, monthly, monthly_sql, timetable
from railtally.sources.monthly import MonthlyTimetable
from tests import brute_force, railways
from tests.compare import assert_matches_sql, assert_rows
from tests.plans import get_scan_metric
from tests.railways import MINUTE
from tests.stopping import run_until_crash


def stop(ride_id: int, planned: str | None, actual: str | None) -> tuple:
    planned, actual = (
        time and datetime.fromisoformat(time) for time in (planned, actual)
    )
    return ride_id, 1, planned, None, actual, None


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory) -> str:
    """Write edge cases: delays empty March and create July, and a stop is over two weeks early."""
    stops = [
        stop(1, "2023-01-10 08:00", "2023-01-10 08:09"),
        stop(2, "2023-03-31 23:58", "2023-04-01 00:07"),
        stop(3, "2023-04-16 12:00", "2023-04-16 12:30"),
        stop(4, "2023-04-16 13:00", "2023-02-28 13:00"),
        stop(5, "2023-06-30 23:59", "2023-07-01 00:01"),
        stop(6, "2023-06-30 10:00", None),
        stop(7, None, "2023-04-16 09:00"),
    ]
    return railways.write(tmp_path_factory.mktemp("edges"), timetable=stops)


def snapshot_files(directory: str) -> dict[Path, tuple]:
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in paths}


def corrupt_other_months(output_dir: str, *intact_months: str) -> None:
    for path in Path(output_dir).glob("timetable.parquet/*/month=*/*.parquet"):
        if path.parent.name.removeprefix("month=") not in intact_months:
            # Corrupt the file so that the update fails if it reads this partition.
            path.write_bytes(b"not Parquet")


def noon_in_month(month: int, offset_minutes: int = 0) -> datetime:
    return datetime(2023, month, 10, 12) + offset_minutes * MINUTE


@pytest.fixture
def monthly_rides(tmp_path) -> str:
    """Write rides 1 to 3, where ride n runs in month n and is planned to take 10 * n minutes.

    The first delivery adds a stop in May and an off-route stop. The second sets ride 3's arrival
    before its departure. Ride 1's actual travel time is 50 minutes.
    """
    rides = (1, 2, 3)
    return railways.write(
        tmp_path / "in",
        routes_info=[(1, 3)],
        ride_info=[(ride, 1) for ride in rides],
        timetable=[
            (ride, 1, noon_in_month(ride, -5), noon_in_month(ride)) for ride in rides
        ]
        + [
            (ride, 2, noon_in_month(ride, 10 * ride), None, noon_in_month(ride, 50))
            for ride in rides
        ],
        timetable_changes=[
            (1, 1, noon_in_month(1), 2, 3, noon_in_month(5)),
            (2, 1, noon_in_month(1), 2, 4, noon_in_month(6)),
            (3, 2, noon_in_month(1), 3, 2, noon_in_month(3, -60)),
        ],
    )


def test_updates_are_atomic_across_crashes(spark, edge_dir, out):
    job = partial(monthly.maintain_monthly_timetable, spark, edge_dir, output_dir=out)
    expected_df = Railway(spark, edge_dir).timetable
    snapshot = {}
    for num_tables, days in [
        (2, []),
        (1, ["2023-04-16"]),
        (1, ["2023-03-31", "2023-06-30"]),
    ]:
        summaries = run_until_crash(job, num_tables)
        for day in days:
            expected_df = absorb_delays(expected_df, day).drop("absorbed")
        assert_rows(Railway(spark, out).timetable, expected_df)
        assert snapshot.items() <= (snapshot := snapshot_files(out)).items()
    assert_matches_sql(summaries, monthly_sql.MONTHLY_UPDATE_ACCOUNTS, edge_dir)

    table = MonthlyTimetable(spark, f"{out}/timetable.parquet")
    for update_no in (1, 2):
        summary_df = table.account(update_no)
        nonempty_df = summary_df.where("stops > 0")
        assert_rows(
            nonempty_df.select("month", "stops"),
            table.read(update_no).groupBy("month").count(),
        )
        partitions = {
            path.name for path in Path(table.path).glob(f"update={update_no}/month=*")
        }
        assert partitions == {
            f"month={row.month}" for row in nonempty_df.where("rewritten").collect()
        }
    assert date(2023, 3, 1) not in table.months(2)
    assert (
        get_scan_metric(
            listings.stops_of_day(spark, out, "2023-04-01"), "numPartitions"
        )
        == 1
    )


def test_update_reads_only_affected_partitions(spark, edge_dir, out):
    monthly.maintain_monthly_timetable(spark, edge_dir, "", out)
    corrupt_other_months(out, "2023-03-01", "2023-04-01")
    summary_df = monthly.absorb_stored_delays(spark, out, ["31.03.2023"])
    assert_rows(
        summary_df.where("rewritten").drop("rewritten"),
        [(1, date(2023, 3, 1), 1, 1, 0, 0, 0), (1, date(2023, 4, 1), 0, 0, 1, 3, 2)],
    )
    assert_rows(monthly.absorb_stored_delays(spark, out, "2023-03-31"), summary_df)
    with pytest.raises(FileExistsError, match="another one"):
        monthly.absorb_stored_delays(spark, out, "2023-04-16", update_no=1)
    with pytest.raises(ValueError, match="next update"):
        monthly.absorb_stored_delays(spark, out, "2023-04-16", update_no=3)


def test_single_row_edit_applies_write_path_validation(spark, small_dir, out):
    monthly.maintain_monthly_timetable(spark, small_dir, "", out)
    edit = partial(monthly.edit_stored_stops, spark, out, small_dir, "2024-04-01")
    predicate = "ride_id = 4 AND station_order = 2"
    values = timetable.OPENING_DAY_ARRIVAL
    assert_rows(
        edit(predicate, values).where("rewritten").select("month"),
        [(date(2024, 4, 1),)],
    )
    with pytest.raises(ValueError, match="ride 4, stop 2 is rejected: planned_dwell"):
        edit(predicate, {"planned_departure_time": "planned_arrival_time"})
    expected_df = timetable.update_timetable(spark, small_dir, predicate, values)
    assert_rows(Railway(spark, out).timetable, expected_df.drop("status"))


def test_repair_uses_current_travel_times_without_reading_unchanged_partitions(
    spark, monthly_rides, out
):
    monthly.maintain_monthly_timetable(spark, monthly_rides, "", out)
    summary_df = monthly.upsert_stored_stops(spark, out, monthly_rides, 1)
    assert_rows(
        summary_df.where("rewritten"), [(1, date(2023, 5, 1), 0, 0, 0, 1, 1, 0, True)]
    )
    rejected_df = monthly.rejected_stored_changes(spark, out, 1)
    assert_rows(
        rejected_df.select("change_id", "reason", "update_no"), [(2, "off_route", 1)]
    )
    monthly.absorb_stored_delays(spark, out, "2023-01-10")

    # January is read again to update the leg totals with its absorbed delay.
    corrupt_other_months(out, "2023-01-01", "2023-03-01")
    monthly.upsert_stored_stops(spark, out, monthly_rides, 2)
    march_df = MonthlyTimetable(spark, f"{out}/timetable.parquet").read(
        days=[noon_in_month(3).date()]
    )
    repaired_df = march_df.where("station_order = 2").select("planned_arrival_time")
    assert_rows(repaired_df, [(noon_in_month(3, (50 + 20) // 2),)])


def test_travel_times_are_recomputed_after_ride_is_rerouted(spark, monthly_rides, out):
    monthly.maintain_monthly_timetable(spark, monthly_rides, "", out)
    with pytest.raises(ValueError, match="ride 2, stop 4 is rejected: off_route"):
        monthly.upsert_stored_stops(spark, out, monthly_rides, 1, strict=True)
    rerouted = [(1, 1), (2, 9), (3, 1)]
    railways.write_file(Path(monthly_rides, "ride_info.parquet"), "ride_info", rerouted)
    monthly.upsert_stored_stops(spark, out, monthly_rides, 2, update_no=1)
    repaired_df = Railway(spark, out).timetable.where(
        "ride_id = 3 AND station_order = 2"
    )
    assert_rows(repaired_df.select("planned_arrival_time"), [(noon_in_month(3, 10),)])


def test_upsert_recovers_from_crash_between_table_and_totals_writes(
    spark, monthly_rides, out
):
    job = partial(monthly.upsert_monthly_timetable, spark, monthly_rides, out)
    assert run_until_crash(job, 4) is None
    assert MonthlyTimetable(spark, f"{out}/timetable.parquet").newest_update() == 1
    expected = brute_force.upsert_monthly_timetable(monthly_rides)
    assert_rows(run_until_crash(job, 3), expected)
    assert_rows(run_until_crash(job, 0), expected)
