"""Tests for timetable maintenance: validation, repair, upserts and delay absorption."""

from datetime import date, datetime, time

import pytest

from railtally import Railway
from railtally.operators import upsert
from railtally.operators.repair import repair_times
from railtally.operators.rides import arrives_before_previous_departure, ride_stops
from railtally.operators.timetable import absorb_delays
from railtally.plans import timetable, timetable_sql
from railtally.sources.schemas import SCHEMAS
from tests import railways
from tests.compare import assert_matches_sql, assert_rows
from tests.stopping import run_with_restarts

RIDE_DAYS = {2: date(2023, 1, 2), 3: date(2023, 4, 16), 4: date(2024, 4, 1)}


def stop(ride_id: int, station_order: int, times: str) -> tuple:
    """Build a timetable row on the ride's date from planned times such as ``08:00 08:05``."""
    planned = [
        datetime.combine(RIDE_DAYS[ride_id], time.fromisoformat(t))
        for t in times.split()
    ]
    return (ride_id, station_order, *planned, None, None)


REPAIR_CASES = {
    "arrival only": ("route", [(4, 2, "08:00 09:35", "09:30 09:35")]),
    "one repair causes the next": (
        "route",
        [(4, 2, "08:00 08:05", "09:30 09:33"), (4, 3, "09:10 09:15", "09:58 10:01")],
    ),
    "a gap ends the chain": (
        "route",
        [(4, 2, "08:00 12:00", "09:30 12:00"), (4, 4, "10:30 10:35", "10:30 10:35")],
    ),
    "no other ride on the route": ("route", [(3, 2, "07:00 07:05", "08:15 08:18")]),
    "other rides between the stations": (
        "stations",
        [(3, 2, "07:00 07:05", "08:30 08:33")],
    ),
    "reverse ride": ("route", [(2, 3, "09:00 09:05", "10:15 10:18")]),
    "correct reverse ride": ("route", [(2, 3, "10:30 10:35", "10:30 10:35")]),
    "arrival at the previous departure": (
        "route",
        [(4, 2, "09:05 09:35", "09:05 09:35")],
    ),
    "departure at the new arrival": ("route", [(4, 2, "08:00 09:30", "09:30 09:33")]),
    "first stop": ("route", [(4, 1, "05:00 05:05", "05:00 05:05")]),
}


@pytest.mark.parametrize(("by", "cases"), REPAIR_CASES.values(), ids=REPAIR_CASES)
def test_repair_times(spark, small, by, cases):
    incoming_df = spark.createDataFrame(
        [stop(*case[:3]) for case in cases], SCHEMAS["timetable"]
    )
    expected = [
        (*stop(ride, order, new), new != old) for ride, order, old, new in cases
    ]
    assert_rows(repair_times(incoming_df, small, by), expected)


def test_validate_stops_flags_off_route_stops_and_unknown_rides(spark, small):
    expected = [
        (1, 4, None),
        (1, 100, "off_route"),
        (1, 0, "off_route"),
        (1, None, "off_route"),
        (3, 4, "off_route"),
        (99, 1, "unknown_ride"),
    ]
    incoming_df = spark.createDataFrame(
        [row[:2] for row in expected], "ride_id long, station_order int"
    )
    assert_rows(upsert.validate_stops(incoming_df, small), expected)


def test_validation_splits_distinct_input_into_accepted_and_rejected(
    spark, messy_dir, out, written
):
    timetable.validate_stops(spark, messy_dir, out)
    combined_df = written("accepted_changes").union(
        written("rejected_changes").drop("reason")
    )
    assert_rows(combined_df, Railway(spark, messy_dir).timetable_changes.distinct())


def test_absorb_delays_updates_only_delayed_stop(spark, small_dir):
    absorbed_df = timetable.absorb_delays(spark, small_dir, "16.04.2023").where(
        "absorbed"
    )
    rescheduled_stop = stop(3, 2, "08:37 08:42")[:4]
    assert_rows(absorbed_df, [(*rescheduled_stop, *rescheduled_stop[2:], True)])


def test_absorb_delays_is_idempotent(spark, messy_dir):
    absorbed_df = absorb_delays(Railway(spark, messy_dir).timetable, "2023-04-16")
    assert not absorbed_df.where("absorbed").isEmpty()
    assert_rows(
        absorb_delays(absorbed_df, "2023-04-16").drop("absorbed"),
        absorbed_df.drop("absorbed"),
    )


def test_build_timetable_writes_full_schema(spark, small_dir, out, written):
    timetable.build_timetable(spark, small_dir, "2023-03-26 00:00", out)
    assert written("timetable").schema == SCHEMAS["timetable"]
    # 02:00 does not exist on this date in the session time zone (DST gap).
    first_stop = (
        2,
        4,
        datetime(2023, 3, 26, 2),
        datetime(2023, 3, 26, 2, 5),
        None,
        None,
    )
    assert_rows(
        written("timetable").where("ride_id = 2 AND station_order = 4"), [first_stop]
    )


def test_upsert_merges_or_rejects_every_change_across_restarts(
    spark, messy_dir, out, written
):
    merged_df = run_with_restarts(
        lambda: timetable.upsert_timetable(spark, messy_dir, output_dir=out)
    )
    assert_matches_sql(merged_df, timetable_sql.UPSERT_TIMETABLE, messy_dir)

    changes = Railway(spark, messy_dir).timetable_changes.distinct()
    rejected_df = written("rejected_changes")
    assert_rows(
        rejected_df.select(*changes.columns),
        changes.join(merged_df, "change_id", "left_anti"),
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "unknown_ride",
        "unknown_route",
        "off_route",
        "duplicate_key",
        "planned_dwell",
        "actual_dwell",
    }


def test_strict_upsert_merges_nothing_if_a_change_is_rejected(spark, messy_dir, out):
    with pytest.raises(ValueError, match="rejected"):
        timetable.upsert_timetable(spark, messy_dir, strict=True, output_dir=out)
    assert "timetable" not in Railway(spark, out)


def test_update_repairs_invalid_times(spark, small, small_dir):
    updates = {
        "planned_arrival_time": "'2024-04-01 08:00'",
        "planned_departure_time": "planned_departure_time + INTERVAL 1 MINUTE",
    }
    updated_df = timetable.update_timetable(
        spark, small_dir, "ride_id = 4 AND station_order = 2", updates, strict=True
    )
    assert_rows(
        updated_df.where("status != 'unmatched'").select("status"), [("repaired",)]
    )
    changed_df = (
        updated_df.drop("status")
        .exceptAll(small.timetable)
        .select(*updated_df.columns[:4])
    )
    assert_rows(changed_df, [stop(4, 2, "09:30 09:36")[:4]])
    assert updated_df.count() == small.timetable.count()


def test_update_rejects_ride_id_change(spark, small_dir):
    with pytest.raises(ValueError, match="only the times"):
        timetable.update_timetable(spark, small_dir, "true", {"ride_id": "1"})


def _assert_no_repairs_needed(spark, input_dir: str, out: str) -> None:
    Railway(spark, input_dir).ride_info.write.parquet(f"{out}/ride_info.parquet")
    legs = ride_stops(Railway(spark, out)).withColumn(
        "backward", arrives_before_previous_departure()
    )
    assert legs.where("backward").isEmpty()
    assert timetable.repair_stored_timetable(spark, out).isEmpty()


def test_negative_duration_legs_are_excluded_from_travel_times(
    spark, tmp_path, out, written
):
    rides = [(ride, 1, 1, 1, "forward") for ride in (2, 3)]
    stops = [stop(ride, 1, "09:00 09:05") for ride in (2, 3)]
    stops += [stop(ride, 2, "07:00 07:05") for ride in (2, 3)]
    input_dir = railways.write(tmp_path / "in", ride_info=rides, timetable=stops)
    run_with_restarts(
        lambda: timetable.repair_timetable_in_place(spark, input_dir, out)
    )
    assert_rows(
        written("repaired_stops"), [stop(ride, 2, "09:15 09:18") for ride in (2, 3)]
    )
    _assert_no_repairs_needed(spark, input_dir, out)


def test_single_repair_run_fixes_entire_sample_timetable(
    spark, test_data, out, written
):
    timetable.repair_timetable_in_place(spark, str(test_data / "sf0.1"), out)
    assert not written("repaired_stops").isEmpty()
    _assert_no_repairs_needed(spark, str(test_data / "sf0.1"), out)
