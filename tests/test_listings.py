"""Tests for published listings and for tables stored by date and ride."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from railtally import Railway
from railtally.operators.listings import passenger_manifests
from railtally.operators.traffic import daily_traffic
from railtally.plans import listings, listings_sql, timetable
from tests import railways
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.plans import plan_of, get_scan_metric
from tests.stopping import run_with_restarts


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        (
            listings.station_departure_boards,
            "departure_boards",
            ["station_id", "date", "line_no"],
        ),
        (listings.passenger_manifests, "passenger_manifests", ["ride_id", "line_no"]),
    ],
)
def test_listings_are_sorted_across_files(
    spark, cluster_like, messy_dir, out, job, table, order
):
    job(spark, messy_dir, out)
    part_files = sorted(Path(out).glob(f"{table}.parquet/*.parquet"))
    rows = [
        row
        for path in part_files
        for row in collect_rows(pq.read_table(path, columns=order))
    ]
    assert len(part_files) > 1 and rows == sorted(rows)


def test_long_manifests_are_numbered_across_partitions(spark, cluster_like, messy_dir):
    manifests_df = passenger_manifests(Railway(spark, messy_dir), page_lines=30)
    assert_matches_sql(manifests_df, listings_sql.PASSENGER_MANIFESTS, messy_dir)
    ride_partitions = manifests_df.selectExpr(
        "ride_id", "spark_partition_id()"
    ).collect()
    assert (
        len({partition_id for ride_id, partition_id in ride_partitions if ride_id == 1})
        > 1
    )


def test_manifests_shuffle_tickets_by_passenger_then_ride(cluster_like, small):
    plan_above_scan = plan_of(passenger_manifests(small)).partition("/tickets.parquet")[
        0
    ]
    shuffle_keys = re.findall(r"Exchange \w+\((\w+)", plan_above_scan)
    assert shuffle_keys == ["ride_id", "passenger_id"]


def test_manifests_exclude_duplicates_and_unknown_rides(spark, cluster_like, tmp_path):
    tickets = [
        (1, 1, 1, 1, 1, 2),
        (2, 1, 1, 1, 2, 3),
        (3, 1, 1, 9, 1, 2),
        (4, 1, 1, None, 1, 2),
    ]
    rides = [(1, 1, 1, 1, "reverse"), (2, 1, 1, 1, None)]
    input_dir = railways.write(tmp_path, ride_info=rides, tickets=tickets * 3)
    manifests_df = passenger_manifests(Railway(spark, input_dir))
    assert_rows(
        manifests_df.select("ride_id", "line_no", "ticket_id"), [(1, 1, 2), (1, 2, 1)]
    )
    assert "AS from_station" in plan_of(manifests_df).partition("Exchange")[0]


def test_day_and_ride_lookups_avoid_full_scans(spark, cluster_like, messy_dir, out):
    directory_df = run_with_restarts(
        lambda: listings.store_by_date_and_ride(spark, messy_dir, out)
    )
    assert_matches_sql(directory_df, listings_sql.RIDE_DIRECTORY, messy_dir)
    raw_db = Railway(spark, messy_dir)
    stored_db = Railway(spark, out)
    assert_rows(stored_db.timetable, raw_db.timetable)
    assert_rows(stored_db.tickets, raw_db.tickets.distinct())

    day_stops_df = listings.stops_of_day(spark, out, "16.04.2023")
    assert get_scan_metric(day_stops_df, "numPartitions") == 1
    assert_rows(
        day_stops_df,
        raw_db.timetable.where("date(planned_arrival_time) = '2023-04-16'"),
    )
    combined_db = stored_db.replace(ride_info=raw_db.ride_info, routes=raw_db.routes)
    report_df = daily_traffic(combined_db, "2023-04-16", "2023-04-16")
    assert "PartitionFilters: [isnotnull(month" in plan_of(report_df)
    assert_rows(report_df, daily_traffic(raw_db, "2023-04-16", "2023-04-16"))

    ride_tickets_df = stored_db.tickets.where("ride_id = 40")
    assert (
        get_scan_metric(ride_tickets_df, "numOutputRows")
        < stored_db.tickets.count() / 2
    )
    assert_rows(listings.tickets_of_ride(spark, messy_dir, 40), ride_tickets_df)


def test_stop_moved_to_another_month_is_not_duplicated(spark, small_dir, tmp_path, out):
    updated_dir = str(tmp_path / "moved")
    july = datetime(2024, 7, 1)
    assignments = {
        "planned_arrival_time": f"'{july}'",
        "planned_departure_time": "NULL",
    }
    predicate = "ride_id = 5 AND station_order = 2"
    timetable.update_timetable(
        spark, small_dir, predicate, assignments, output_dir=updated_dir
    )
    Railway(spark, small_dir).tickets.write.parquet(f"{updated_dir}/tickets.parquet")
    (ride,) = (
        listings.store_by_date_and_ride(spark, updated_dir, out)
        .where("ride_id = 5")
        .collect()
    )
    assert [month.month for month in ride.months] == [5, 7] and ride.stops == 2
    assert_rows(
        listings.stops_of_day(spark, out, "2024-05-01").select("station_order"), [(1,)]
    )
    assert_rows(listings.stops_of_day(spark, out, july).select("station_order"), [(2,)])
