"""Partition counts scale with input size, keeping partition sizes bounded and results unchanged."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from railtally.operators.tickets import deduplicate_tickets
from railtally.plans import (
    ridership,
    ridership_sql,
    seats,
    seats_sql,
    streams,
    streams_sql,
)
from railtally.sources.partitions import ranged_distinct
from tests.compare import assert_matches_sql, assert_rows
from tests.plans import collect_job_plans, plan_of
from tests.settings import settings


@pytest.fixture(autouse=True)
def small_tasks(spark):
    overrides = {
        "spark.railtally.rowsPerTask": "100",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, overrides):
        yield


def get_fixed_shuffle_keys(*plans: str) -> set[str]:
    """Return the hash keys of shuffles with a fixed partition count, which AQE cannot coalesce."""
    keys = re.findall(
        r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", "\n".join(plans)
    )
    return {re.sub(r"#\w+", "", key) for key in keys}


@pytest.mark.parametrize("size", [500, 3000])
def test_ticket_partition_size_stays_bounded_as_input_grows(spark, size):
    deduped_df = deduplicate_tickets(
        spark.range(size).selectExpr("id", "1L AS ride_id"), "ride_id"
    )
    row_counts = [
        n for _, n in deduped_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == size and max(row_counts) < 150


def test_duplicate_tickets_are_partially_aggregated_before_shuffle(spark):
    tickets = spark.range(2000).selectExpr(
        "if(id < 300, nullif(id, 0), 7) AS id", "1L AS ride_id"
    )
    deduped_df = deduplicate_tickets(tickets, "ride_id")
    assert re.search(r"ENSURE_REQUIREMENTS.*\n.*partial_max", plan_of(deduped_df))
    assert_rows(deduped_df, [(ticket_id or None, 1) for ticket_id in range(300)])


def test_ranged_distinct_preaggregates_and_keeps_distinct_rows_with_same_id(spark):
    df = spark.range(2000).selectExpr(
        "if(id < 300, nullif(id % 100, 0), 7) AS id", "id % 3 AS n"
    )
    deduped_df = ranged_distinct(df, 20, "id")
    assert "HashAggregate" in plan_of(deduped_df).partition("rangepartitioning")[2]
    assert_rows(
        deduped_df,
        [(ticket_id or None, n) for ticket_id in range(100) for n in range(3)],
    )


def test_origin_destination_partitions_scale_with_ticket_count(spark, messy_dir):
    matrix = ridership.origin_destination_matrix(spark, messy_dir)
    pair_key = "from_station_id, to_station_id"
    stop_keys = ["route_id, boarding_order", "route_id, alighting_order"]
    assert get_fixed_shuffle_keys(plan_of(matrix)) == {
        "id",
        *stop_keys,
        f"{pair_key}, passenger_id",
        pair_key,
    }
    assert_matches_sql(matrix, ridership_sql.ORIGIN_DESTINATION_MATRIX, messy_dir)


def test_leg_totals_partitions_scale_with_stop_count(spark, messy_dir, out):
    job = partial(streams.stream_leg_totals, spark, messy_dir, out)
    with settings(spark, {"spark.railtally.rowsPerTask": "30"}):
        lag_plans = [plan for plan in collect_job_plans(job) if "lag(" in plan]
    expected_keys = {"ride_id", "route_id, from_order, to_order"}
    assert [get_fixed_shuffle_keys(plan) for plan in lag_plans] == [
        expected_keys,
        expected_keys,
    ]
    assert_matches_sql(job(), streams_sql.STREAM_LEG_TOTALS, messy_dir)


def test_leg_occupancy_partitions_scale_with_ticket_count(spark, messy_dir):
    legs = seats.leg_occupancy(spark, messy_dir)
    assert get_fixed_shuffle_keys(plan_of(legs)) == {"id", "ride_id, leg_no", "ride_id"}
    assert_matches_sql(legs, seats_sql.LEG_OCCUPANCY, messy_dir)


def test_delay_alert_partitions_scale_with_ticket_batch_size(spark, messy_dir, out):
    job = partial(streams.stream_ticket_delay_alerts, spark, messy_dir, out)
    expected_keys = {"id", "ride_id, station_order, ticket_id, passenger_id"}
    assert get_fixed_shuffle_keys(*collect_job_plans(job)) == expected_keys
    assert_matches_sql(job(), streams_sql.STREAM_TICKET_DELAY_ALERTS, messy_dir)


def test_station_boardings_partitions_scale_with_ticket_count(spark, messy_dir):
    boardings = ridership.station_boardings(spark, messy_dir)
    expected_keys = {"id", "ride_id, station_order", "station_id, month"}
    assert get_fixed_shuffle_keys(plan_of(boardings)) == expected_keys
    assert_matches_sql(boardings, ridership_sql.STATION_BOARDINGS, messy_dir)
