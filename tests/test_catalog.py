"""Tests for catalog tables bucketed by ride: shuffle avoidance, file pruning and safe restarts."""

import re
import uuid
from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, regexp_extract, regexp_replace

from railtally import Railway
from railtally.operators.traffic import daily_traffic, traffic_report
from railtally.plans import catalog, catalog_sql, traffic_sql
from railtally.sources import catalog as tables
from railtally.sources.catalog import RIDE_RANGE, RideCatalog
from tests import railways
from tests.compare import assert_matches_sql, assert_rows
from tests.plans import get_final_plan, plan_of, scanned
from tests.settings import settings
from tests.stopping import run_until_crash

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def schema() -> str:
    return f"rail_{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> tuple[str, str, str]:
    """Publish 400 rides with 5 tickets each, one ride per day starting on 2023-01-01.

    Train n runs the 40 rides starting at ID 40n, except for ride 7, which train 99 runs.
    """
    base_dir = tmp_path_factory.mktemp("published")
    data_dir = railways.write(
        base_dir / "in",
        ride_info=[
            (ride, 1, 1, 99 if ride == 7 else ride // 40, None) for ride in range(400)
        ],
        routes=[(1, 1, 0, 1), (1, 2, 30, 2)],
        timetable=[
            (ride, 1, datetime(2023, 1, 1) + timedelta(ride)) for ride in range(400)
        ],
        tickets=[(ticket, 1, 1, ticket % 400, 1, 2) for ticket in range(2000)],
    )
    catalog.publish_ride_accounts(spark, data_dir, "by_ride", str(base_dir / "out's"))
    return data_dir, "by_ride", str(base_dir / "out's")


def test_ride_accounts_join_requires_no_shuffle(spark, published):
    plan = plan_of(catalog.publish_ride_accounts(spark, *published))
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 3
    assert set(re.findall(r"spark_catalog\.by_ride\.(\w+)", plan)) == set(
        tables._ORDERS
    )


def test_report_does_not_shuffle_tickets_or_timetable(spark, published):
    report = catalog.published_traffic_report(spark, *published)
    plan = plan_of(report)
    assert len(re.findall(r"\.(tickets|timetable)\[.*Bucketed: true", plan)) == 2
    # Rides are shuffled once to match the buckets; other shuffles are of routes or daily metrics.
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*ride_id", plan)) == 1
    assert_matches_sql(report, traffic_sql.TRAFFIC_REPORT, published[0])


def test_single_month_report_prunes_ticket_files(spark, published):
    month = ("2023-03-01", "2023-03-31")
    report = catalog.published_traffic_report(spark, *published, *month)
    assert 0 < scanned(report, "tickets", "numFiles") <= 8
    assert_rows(
        report, traffic_report(daily_traffic(Railway(spark, published[0]), *month))
    )
    empty_range_report = catalog.published_traffic_report(
        spark, *published, last="2020-01-01"
    )
    assert_rows(empty_range_report.select("level"), [("total",)])


def test_ticket_lookup_by_train_prunes_files(spark, published, monkeypatch):
    data_dir, *catalog_args = published
    all_tickets = Railway(spark, data_dir).tickets
    assert len(list(Path(catalog_args[1]).glob("tickets.parquet/*/*.parquet"))) > 55

    # These rides span every bucket, so only dynamic partition pruning can skip files.
    train_tickets = catalog.tickets_of_train(spark, data_dir, 3, *catalog_args)
    assert scanned(train_tickets, "tickets", "numFiles") <= 16
    assert "dynamicpruningexpression(ride_range" in get_final_plan(train_tickets)
    assert_rows(train_tickets, all_tickets.where("ride_id BETWEEN 120 AND 159"))

    assert (
        scanned(catalog.tickets_of_train(spark, data_dir, 99, *catalog_args), "tickets")
        <= 75
    )
    assert catalog.tickets_of_train(spark, data_dir, 50, *catalog_args).isEmpty()

    monkeypatch.setattr(tables, "_MOST_BROADCAST_RIDES", 10)
    bucket_join_tickets = catalog.tickets_of_train(spark, data_dir, 3, *catalog_args)
    assert "Exchange" not in plan_of(bucket_join_tickets)
    assert_rows(bucket_join_tickets, train_tickets)


def test_publish_rejects_conflicting_or_invalid_schema_name(
    spark, published, small_dir, out
):
    with pytest.raises(FileExistsError, match="by_ride.ride_info"):
        catalog.publish_ride_accounts(spark, small_dir, "by_ride", out)
    with pytest.raises(ValueError, match="letters"):
        catalog.publish_ride_accounts(spark, small_dir, "a`b", out)


def test_existing_tables_are_registered_without_being_rewritten(
    spark, published, schema
):
    data_dir, _, output_dir = published
    job = partial(catalog.publish_ride_accounts, spark, data_dir, schema, output_dir)
    assert_matches_sql(run_until_crash(job, 0), catalog_sql.RIDE_ACCOUNTS, data_dir)


def test_tables_publish_atomically_and_skewed_rides_are_split(
    spark, messy_dir, schema, out
):
    job = partial(
        catalog.publish_ride_accounts,
        spark,
        messy_dir,
        schema,
        out,
        8,
        2,
        min_crowd=100,
    )
    assert run_until_crash(job, 3) is None
    assert (
        len(spark.sql(f"SHOW TABLES IN {schema}").where("NOT isTemporary").collect())
        == 1
    )

    accounts = job()
    ride_catalog = RideCatalog(spark, schema)
    raw = Railway(spark, messy_dir)
    assert_matches_sql(accounts, catalog_sql.RIDE_ACCOUNTS, messy_dir)
    assert ride_catalog.crowded_rides() == [1]
    assert re.search(
        r"\.tickets\[.*Bucketed: false.*EqualTo\(ride_id,1\)", plan_of(accounts)
    )
    report = catalog.published_traffic_report(spark, messy_dir, schema, out)
    assert re.search(
        r"\.tickets\[.*Bucketed: false.*EqualTo\(ride_id,1\)", plan_of(report)
    )
    assert_matches_sql(report, traffic_sql.TRAFFIC_REPORT, messy_dir)
    partition_and_bucket = regexp_replace(
        input_file_name(), r".*=(\d+)/.*_(\d{5})\..*", "$1 $2"
    )
    ride_locations = set()
    for name in tables._ORDERS:
        assert_rows(ride_catalog[name].drop(RIDE_RANGE), raw[name].distinct())
        ride_locations |= set(
            ride_catalog[name].select("ride_id", partition_and_bucket).collect()
        )
    assert len(ride_locations) == len({ride for ride, _ in ride_locations})


@pytest.mark.parametrize(("tickets", "stops"), [(40_000_000, 0), (1000, 40_000_000)])
def test_bucket_size_is_bounded_as_tickets_or_stops_grow(spark, small, tickets, stops):
    sizes = {"tickets": tickets, "timetable": stops}
    db = small.replace(
        **{name: spark.range(size).toDF("ride_id") for name, size in sizes.items()}
    )
    layout = tables.RideLayout.fitting(db, min_crowd=tickets)
    assert (tickets + stops) / layout.buckets <= 1_200_000


def test_report_bucket_count_scales_with_row_count(spark, published):
    with settings(spark, {"spark.railtally.rowsPerTask": "80"}):
        report = catalog.published_traffic_report(spark, published[0])
    assert re.search(
        r"\.tickets\[.*SelectedBucketsCount: 16 out of 16", plan_of(report)
    )
    assert_matches_sql(report, traffic_sql.TRAFFIC_REPORT, published[0])


@pytest.mark.parametrize("size", [1000, 3000])
def test_rows_per_write_task_are_bounded_regardless_of_table_size(
    spark, tmp_path, schema, out, size
):
    """A third of the tickets share a ride, a third have a null ride, one is heavily duplicated."""
    tickets = [
        (ticket, 1, 1, (1, None, ticket)[ticket % 3], 1, 2) for ticket in range(size)
    ]
    data_dir = railways.write(
        tmp_path / "in",
        ride_info=[(ride, 1, 1, 1, None) for ride in range(size)],
        routes=[(1, 1, 0, 1), (1, 2, 30, 2)],
        timetable=[(ride, 1, datetime(2023, 1, 1 + ride % 5)) for ride in range(size)],
        tickets=tickets + tickets[:20] + [tickets[8]] * 500,
    )
    with settings(spark, {"spark.railtally.rowsPerTask": "100"}):
        report = catalog.published_traffic_report(spark, data_dir, schema, out)
    assert_matches_sql(report, traffic_sql.TRAFFIC_REPORT, data_dir)
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)-", 1)
    for name in tables._ORDERS:
        rows_per_task = Counter(
            RideCatalog(spark, schema)[name].select(task_id).collect()
        )
        assert rows_per_task.total() == size and max(rows_per_task.values()) < 150


@pytest.mark.parametrize("ranges", [1, 8])
def test_large_ticket_table_is_shuffled_once_without_map_side_aggregation(
    spark, published, monkeypatch, ranges
):
    plans = {}
    original_save = DataFrameWriter.saveAsTable

    def save_spy(
        writer: DataFrameWriter, table: str, *args: object, **kwargs: object
    ) -> None:
        plans[table] = plan_of(writer._df)
        original_save(writer, table, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    with settings(spark, {"spark.railtally.rowsPerTask": "200"}):
        accounts = catalog.publish_ride_accounts(spark, published[0], ranges=ranges)
    (plan,) = (plan for table, plan in plans.items() if "tickets" in table)
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )
    assert_matches_sql(accounts, catalog_sql.RIDE_ACCOUNTS, published[0])
