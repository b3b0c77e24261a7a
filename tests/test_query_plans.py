"""Physical plan checks for scalability: pruning, pushdown, shuffles and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from railtally import Railway
from railtally.operators import graphs
from railtally.operators.joins import (
    salted_left_join,
    splittable_join,
    skew_safe_anti_join,
)
from railtally.operators.traffic import daily_traffic
from railtally.plans import (
    appends,
    checks,
    fleet,
    loading,
    network,
    punctuality,
    ridership,
    seats,
    timetable,
    traffic,
)
from tests.compare import assert_rows
from tests.plans import collect_job_plans, get_final_plan, plan_of, get_scanned_columns
from tests.settings import settings

pytestmark = pytest.mark.usefixtures("cluster_like")

# Treat partitions of a few kilobytes as skewed, and disable forced skew join optimization.
SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize(
    "job",
    [
        traffic.traffic_report,
        traffic.top_routes_per_quarter,
        traffic.report_reconciliation,
        ridership.passenger_journeys,
        ridership.passenger_travel_summary,
        ridership.track_section_traffic,
        seats.leg_occupancy,
        seats.free_seat_stretches,
        timetable.repair_times_by_stations,
        punctuality.transfer_connections,
        punctuality.station_peak_trains,
        fleet.crew_workload,
        checks.check_references,
        checks.check_value_domains,
    ],
)
def test_plan_has_no_python_udf_single_partition_cross_join_or_broadcast(
    spark, small_dir, job
):
    forbidden_operators = (
        "Python|Pandas|SinglePartition|Cartesian|NestedLoop|BroadcastExchange"
    )
    assert not re.search(forbidden_operators, plan_of(job(spark, small_dir)))


def test_traffic_report_scans_tickets_once_with_column_pruning(spark, small_dir):
    plan = plan_of(traffic.traffic_report(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    (ticket_columns,) = [
        re.sub(r"#\w+", "", scan) for scan in scans if "end_station_order" in scan
    ]
    assert ticket_columns == "id,ride_id,start_station_order,end_station_order"


def test_date_range_is_pushed_down_to_both_large_scans(spark, small_dir):
    plan = plan_of(traffic.daily_traffic(spark, small_dir, "2023-01-01", "2023-01-31"))
    assert "GreaterThanOrEqual(planned_arrival_time" in plan
    assert "GreaterThanOrEqual(ride_id,2), LessThanOrEqual(ride_id,2)" in plan


def test_splittable_join_to_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = spark.range(1000).groupBy((col("id") % 100).alias("key")).count()
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" not in get_final_plan(df.join(lookup, "key").distinct())
        assert "skew=true" in get_final_plan(
            splittable_join(df, lookup, "key").distinct()
        )


def test_daily_traffic_uses_skew_join_for_skewed_ride(spark, small_dir):
    tickets = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 1, id) AS ride_id",
        "1 AS start_station_order",
        "int(id) AS end_station_order",
    )
    db = Railway(spark, small_dir, tickets=tickets)
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(daily_traffic(db))


@pytest.mark.parametrize("hub", [0, 2999])
def test_connected_components_avoids_skew_on_star_graph(spark, monkeypatch, hub):
    max_partition_sizes = []

    def join_spy(*args):
        joined_df = salted_left_join(*args)
        row_counts = Counter(
            row[-1] for row in joined_df.select("*", spark_partition_id()).collect()
        )
        max_partition_sizes.append(max(row_counts.values()))
        return joined_df

    monkeypatch.setattr(graphs, "salted_left_join", join_spy)
    nodes = spark.range(3000).toDF("node")
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        components = graphs.connected_components(
            nodes, nodes.selectExpr(f"{hub}L AS a", "node AS b")
        )
        assert_rows(components, [(node, 0, 3000) for node in range(3000)])
    assert len(max_partition_sizes) >= 3 and max(max_partition_sizes) < 900


def test_repair_scans_changes_once_and_computes_leg_times_once(spark, messy_dir):
    plans = collect_job_plans(lambda: timetable.repair_times_by_route(spark, messy_dir))
    expected_scans = {"timetable_changes": 1, "timetable": 2, "ride_info": 2}
    assert {
        table: len(get_scanned_columns(table, *plans)) for table in expected_scans
    } == expected_scans
    assert (
        len(re.findall(r"Window \[.*lag\(planned_departure_time", "\n".join(plans)))
        == 1
    )


def test_valid_changes_skip_travel_time_computation(spark, small_dir):
    updates = {"planned_departure_time": "planned_departure_time + INTERVAL 1 MINUTE"}
    plans = collect_job_plans(
        lambda: timetable.update_timetable(spark, small_dir, "true", updates)
    )
    assert not any("leg_us" in plan or "collect_list" in plan for plan in plans)


def test_append_copies_existing_tickets_without_shuffle(spark, small_dir):
    columns = [
        "id AS booking_id",
        "1L AS ride_id",
        "1 AS from_position",
        "2 AS to_position",
    ]
    bookings = spark.range(3).selectExpr(*columns)
    copy_plan, *other_plans = collect_job_plans(
        lambda: appends.append_bookings(spark, small_dir, bookings)
    )
    assert get_scanned_columns("tickets", copy_plan) and "Exchange" not in copy_plan
    assert sum("Range (0, 3" in plan for plan in other_plans) == 1


def test_cascade_delete_filters_to_affected_rides_before_counting(spark, small_dir):
    _, count_plan, *_ = collect_job_plans(
        lambda: fleet.delete_trains_cascade(spark, small_dir, [1])
    )
    for table in ("tickets", "timetable"):
        plan_above_scan = count_plan.partition(f"/{table}.parquet")[0]
        assert plan_above_scan.rfind("LeftSemi") > plan_above_scan.rfind(
            "HashAggregate"
        )


def test_anti_join_distributes_duplicate_rows_across_partitions(spark):
    key_exprs = ["if(id % 2 = 0, 0, if(id % 4 = 1, 1, nullif(id, 7))) AS key"]
    df = spark.range(0, 8000, numPartitions=16).selectExpr(*key_exprs)
    unmatched_df = skew_safe_anti_join(df, spark.range(1, 100).toDF("key"), "key")
    assert_rows(unmatched_df, df.where("key IS NULL OR key NOT BETWEEN 1 AND 99"))
    key_partitions = (
        unmatched_df.select("key", spark_partition_id()).distinct().collect()
    )
    assert sum(key == 0 for key, _ in key_partitions) > 2


def test_unique_key_check_scans_only_key_columns(spark, small_dir):
    plans = collect_job_plans(lambda: checks.check_unique_keys(spark, small_dir))
    assert get_scanned_columns("passengers", *plans) == [["passenger_id"]]
    assert get_scanned_columns("tickets", *plans) == [["id"]]


def test_approx_distinct_travellers_avoids_exact_aggregation(spark, small_dir):
    plan = plan_of(ridership.approx_distinct_travellers(spark, small_dir))
    assert not re.search(r"keys=\[[^]]*passenger_id", plan)


def test_load_scans_raw_tickets_once(spark, small_dir):
    *write_plans, _ = collect_job_plans(lambda: loading.load_database(spark, small_dir))
    assert len(get_scanned_columns("tickets", *write_plans)) == 1


def test_earliest_arrivals_pushes_down_increasing_time_bounds(spark, small_dir):
    plans = collect_job_plans(lambda: network.earliest_arrivals(spark, small_dir))
    bounds = re.findall(r"GreaterThanOrEqual\(over_at,([^)]*)\)", "\n".join(plans))
    assert len(set(bounds)) > 1 and bounds == sorted(bounds)


def test_load_shuffles_tickets_and_stops_only_for_output_layout(spark, small_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plans = collect_job_plans(lambda: loading.load_database(spark, small_dir))
    plans = [plan for plan in plans if "FileScan" in plan]
    shuffles = {
        column: [
            re.findall(r" Exchange (\w+)", plan)
            for plan in plans
            if f"{column}#" in plan
        ]
        for column in ("price", "planned_arrival_time")
    }
    assert shuffles["price"] == [[], ["hashpartitioning"], ["rangepartitioning"]]
    assert shuffles["planned_arrival_time"] == [[], ["rangepartitioning"]]


def test_ticket_date_and_distance_use_single_join(small):
    plan = plan_of(daily_traffic(small))
    assert not re.search(r"Exchange \w+\([^)]*(start|end)_station_order", plan)


def test_page_rank_does_not_broadcast_scores(spark):
    edges = spark.range(50).selectExpr(
        "id AS source", "(id + 1) % 50 AS target", "2L AS weight"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plans = collect_job_plans(lambda: graphs.page_rank(edges, 3, 0.85))
    assert not any("Broadcast" in plan for plan in plans)
    assert sum("ShuffledHashJoin" in plan for plan in plans) == 3
