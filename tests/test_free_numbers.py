"""Tests that range-based allocation matches a sequential search and never reuses a number."""

from functools import partial
from itertools import count, islice

import pytest
from pyspark.sql.functions import spark_partition_id

from railtally.operators import free_numbers
from railtally.operators.free_numbers import free_ranges, get_lowest_free_numbers
from railtally.plans import routes, routes_sql, streams
from tests import railways
from tests.compare import assert_matches_sql, assert_rows
from tests.plans import collect_job_plans, get_scanned_columns
from tests.stopping import run_until_crash, run_with_restarts

LONG_MAX = 2**63 - 1


def create_route_ids_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "route_id long")


def test_free_ranges_cover_gaps_up_to_long_max(spark, cluster_like):
    used_ids = spark.range(1, 200_000).union(
        create_route_ids_df(spark, None, -5, 0, 7, 10**18, 10**18)
    )
    ranges = free_ranges(used_ids)
    assert_rows(
        ranges, [(200_000, 10**18 - 1, 0), (10**18 + 1, None, 10**18 - 200_000)]
    )
    assert_rows(
        free_ranges(
            create_route_ids_df(spark, 9, 200_000, 200_002, 10**18, LONG_MAX),
            among=ranges,
        ),
        [
            (200_001, 200_001, 0),
            (200_003, 10**18 - 1, 1),
            (10**18 + 1, LONG_MAX - 1, 10**18 - 200_002),
        ],
    )


def test_large_range_is_allocated_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(free_numbers, "_NUMBERS_PER_TASK", 100)
    allocated = get_lowest_free_numbers(
        free_ranges(create_route_ids_df(spark, 2, 3, 500)), 1000
    )
    assert_rows(
        allocated,
        enumerate((n for n in range(1, 1004) if n not in (2, 3, 500)), start=1),
    )
    assert allocated.select(spark_partition_id()).distinct().count() > 3


def test_allocates_numbers_from_stored_ranges_exactly_once(
    spark, tmp_path, out, written
):
    tables = railways.messy(seed=4)
    data_dir = railways.write(tmp_path / "in", **tables)
    result = run_with_restarts(
        partial(routes.free_route_ranges, spark, data_dir, out), 3
    )
    assert_matches_sql(result, routes_sql.FREE_ROUTE_RANGES, data_dir)

    id_columns = {"routes_info": 0, "ride_info": 1, "route_drafts": 2}
    used_ids = {
        row[column] for table, column in id_columns.items() for row in tables[table]
    }
    free_ids = (number for number in count(1) if number not in used_ids)
    unassigned_drafts = sorted(
        draft[0] for draft in tables["route_drafts"] if draft[2] is None
    )
    assert_rows(written("draft_numbers"), list(zip(unassigned_drafts, free_ids)))

    allocate = partial(routes.take_route_numbers, spark, out)
    assert run_until_crash(partial(allocate, 2, 5), 0) is None
    second_allocation = list(enumerate(islice(free_ids, 5), start=1))
    assert_rows(allocate(2, 5), second_allocation)
    assert_rows(allocate(7, 3), enumerate(islice(free_ids, 3), start=1))
    assert_rows(allocate(2, 5), second_allocation)
    for request_id, size in [(2, 6), (4, 1), (8, -1)]:
        with pytest.raises(ValueError, match="request"):
            allocate(request_id, size)


def test_stream_scans_used_numbers_once_per_run(spark, tmp_path, out):
    tables = railways.small()
    data_dir = tmp_path / "in"
    railways.write(data_dir, **tables, route_drafts=None)
    job = partial(streams.stream_route_registration, spark, str(data_dir), out)
    railways.write_file(
        data_dir / "route_drafts.parquet/1.parquet", "route_drafts", [(1, 1), (2, 2)]
    )
    assert len(get_scanned_columns("ride_info", *collect_job_plans(job))) == 1

    railways.write_file(
        data_dir / "ride_info.parquet", "ride_info", [*tables["ride_info"], (9, 6)]
    )
    railways.write_file(
        data_dir / "route_drafts.parquet/2.parquet", "route_drafts", [(3, 3)]
    )
    assert_rows(job().select("draft_id", "route_id"), [(1, 3), (2, 5), (3, 7)])
