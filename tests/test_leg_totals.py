"""Test that incremental leg totals match a full recompute and that cost scales with batch size."""

from datetime import datetime
from functools import partial

import pytest

from railtally import Railway
from railtally.operators.repair import leg_travel_times
from railtally.plans import streams, streams_sql
from railtally.sources.outputs import OutputFolder
from railtally.sources.schemas import LONG, SCHEMAS, STOP_KEY
from railtally.streaming.inbox import MIN_DELIVERY_SENTINEL
from railtally.streaming.legs import TimetableWithLegTotals
from tests import brute_force, railways
from tests.compare import assert_matches_sql, assert_rows
from tests.plans import (
    collect_job_plans,
    describe_job_steps,
    scanned,
    get_scanned_columns,
)
from tests.railways import MINUTE

NOON = datetime(2024, 1, 1, 12)


def deliver(input_dir, delivery_no: int, changes: list[tuple]) -> None:
    path = input_dir / "timetable_changes.parquet" / f"{delivery_no}.parquet"
    railways.write_file(path, "timetable_changes", changes)


def test_totals_match_full_recompute_after_each_delivery(spark, tmp_path, out):
    tables = railways.small()
    input_dir = tmp_path / "in"
    railways.write(input_dir, **tables, timetable_changes=None)
    later = NOON + MINUTE
    deliveries = [
        # The travel time of route 4's only leg becomes null, and a stop is added to ride 3.
        [(5, 1, later, 5, 2, None, None), (6, 1, later, 3, 4, NOON, NOON)],
        # A stale change and a duplicate arrive late, and ride 4 changes after being rerouted.
        [
            (9, 2, NOON, 5, 2, NOON, NOON),
            (6, 1, later, 3, 4, NOON, NOON),
            (8, 2, NOON, 4, 1, NOON),
        ],
        # Route 4's leg is restored with a negative travel time.
        [(7, 3, later, 5, 2, NOON, NOON)],
    ]
    for delivery_no, changes in enumerate(deliveries):
        deliver(input_dir, delivery_no, changes)
        totals_df = streams.stream_leg_totals(spark, str(input_dir), out)
        assert_matches_sql(totals_df, streams_sql.STREAM_LEG_TOTALS, input_dir)
        rerouted = [
            (4, 2, 1, 2, "reverse") if r[0] == 4 else r for r in tables["ride_info"]
        ]
        railways.write_file(input_dir / "ride_info.parquet", "ride_info", rerouted)


@pytest.mark.parametrize("name", ["stream_leg_totals", "stream_timetable_ingest"])
def test_delivery_scans_ride_info_once_and_writes_only_changed_stops(
    spark, tmp_path, out, name
):
    input_dir = tmp_path / "in"
    railways.write(input_dir, **railways.small(), timetable_changes=None)
    job = partial(getattr(streams, name), spark, str(input_dir), out)
    deliver(input_dir, 0, [])
    job()

    deliver(input_dir, 1, [(1, 1, NOON, 1, 2, NOON, NOON + MINUTE)])
    assert len(get_scanned_columns("ride_info", *collect_job_plans(job))) == 1
    stored_df = spark.read.parquet(f"{out}/timetable/changes")
    assert_rows(stored_df.select(*STOP_KEY, "change_id"), [(1, 2, 1)])


def test_timetable_and_totals_handle_invalid_changes_and_rerouted_rides(
    spark, tmp_path, out
):
    tables = railways.small()
    input_dir = tmp_path / "in"
    railways.write(input_dir, **tables, timetable_changes=None)
    times = (NOON, NOON + MINUTE)
    # A duplicate, null times, null keys and an unknown ride, then a fully rejected delivery.
    first = [(1, 1, NOON, 1, 2, *times)] * 2 + [
        (2, 1, NOON, 2, 3),
        (3, 1, NOON, None, 1, *times),
    ]
    first += [(4, 1, NOON, 3, None, *times), (5, 1, NOON, 99, 1, *times)]
    second = [(6, 2, NOON, 1, 100, *times)]
    deliver(input_dir, 1, first + second)
    reference_dir = railways.write(
        tmp_path / "whole", **tables, timetable_changes=first + second
    )
    job = partial(streams.stream_timetable_ingest, spark, str(input_dir), out)
    assert_rows(job(), brute_force.stream_timetable_ingest(reference_dir))

    # Reverse the direction of ride 1 and delete ride 3.
    rides = [
        (*r[:4], "reverse") if r[0] == 1 else r
        for r in tables["ride_info"]
        if r[0] != 3
    ]
    railways.write_file(input_dir / "ride_info.parquet", "ride_info", rides)
    deliver(input_dir, 2, [(7, 3, NOON, 1, 1, *times), (8, 3, NOON, 3, 1, *times)])
    db = Railway(spark, str(input_dir), timetable=job().drop("change_id"))
    output = OutputFolder(
        spark, out, "stream_timetable_ingest", True, data_dir=str(input_dir)
    )
    totals_df = TimetableWithLegTotals(
        db, output, MIN_DELIVERY_SENTINEL, change_id=LONG
    ).totals()
    assert_rows(totals_df, leg_travel_times(db).drop("avg_us"))


@pytest.mark.parametrize("name", ["stream_leg_totals", "stream_timetable_ingest"])
def test_delivery_reads_changed_rides_without_scanning_entire_route(
    spark, tmp_path, out, name
):
    input_dir, num_rides = tmp_path / "in", 30_000
    railways.write(
        input_dir, routes_info=[(1, 20)], timetable=None, timetable_changes=None
    )
    railways.write_file(
        input_dir / "ride_info.parquet", "ride_info", [(n, 1) for n in range(num_rides)]
    )
    arrival_expr = f"TIMESTAMP_NTZ'{NOON}' + id % 20 * INTERVAL 30 MINUTES"
    stops_df = spark.range(20 * num_rides).selectExpr(
        f"id div 20 * 7919 % {num_rides} AS ride_id",
        "int(id % 20 + 1) AS station_order",
        f"{arrival_expr} AS planned_arrival_time",
        f"{arrival_expr} + INTERVAL 5 MINUTES AS planned_departure_time",
    )
    stops_df.to(SCHEMAS["timetable"]).write.parquet(
        str(input_dir / "timetable.parquet")
    )
    job = partial(getattr(streams, name), spark, str(input_dir), out)
    deliver(input_dir, 0, [])
    job()

    deliver(
        input_dir,
        1,
        [(ride_id, 1, NOON, ride_id, 2, NOON, NOON) for ride_id in (11, 29_000)],
    )
    *rows_read, _ = describe_job_steps(
        lambda: job().limit(0), partial(scanned, path="/timetable")
    )
    assert 0 < sum(rows_read) < 20 * num_rides / 50
    if name == "stream_timetable_ingest":
        repaired_df = job().dropna(subset="change_id").select("planned_arrival_time")
        assert_rows(repaired_df, [(NOON + 30 * MINUTE,)] * 2)
