"""Tests for operators that handle skewed groups and long chains across many partitions."""

import random
from datetime import datetime
from itertools import combinations
from unittest.mock import patch

import pytest

from railtally.operators import graphs
from railtally.operators.ordering import (
    SplitWindow,
    running_max,
    running_min,
    number_rows,
    total,
)
from railtally.operators.ranges import expand_range, find_overlapping_pairs
from railtally.plans import (
    punctuality,
    punctuality_sql,
    ridership,
    ridership_sql,
    timetable,
    timetable_sql,
)
from tests import railways
from tests.compare import assert_matches_sql, assert_rows
from tests.railways import MINUTE
from tests.settings import settings

START = datetime(2022, 12, 30, 23)

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def iterations():
    """Yield a callable that returns how many iterations a graph algorithm has materialized."""
    with patch.object(
        graphs, "materialize_measuring", wraps=graphs.materialize_measuring
    ) as spy:
        yield lambda: spy.call_count


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 2000)
    numbered = number_rows(
        spark.createDataFrame(zip(keys), "key long"), ["key"], "no", start=7
    )
    assert numbered.size == 2000
    assert_rows(
        numbered.rows,
        [(key, number) for number, key in enumerate(sorted(keys), start=7)],
    )


def test_split_window_aggregates_across_slices_of_skewed_group(spark):
    rng = random.Random(2)
    keys = rng.choices([*range(9), *[5] * 27], k=400)
    rows = [(key, index, rng.randint(-9, 9)) for index, key in enumerate(keys)]
    window = SplitWindow(["key"], ["at"])
    sliced_df = window.split(spark.createDataFrame(rows, "key int, at int, value int"))
    assert (
        max(size for _, size in sliced_df.groupBy("_slice").count().collect())
        < len(rows) / 3
    )

    running_df = window.before(
        sliced_df, summed=total("value"), peak=running_max("value")
    )
    expected = []
    for key, index, value in rows:
        preceding = [row[2] for row in rows[:index] if row[0] == key]
        following = [row[2] for row in rows[index + 1 :] if row[0] == key]
        extremes = (max(preceding, default=None), min(following, default=None))
        expected.append((key, index, value, sum(preceding), *extremes))
    assert_rows(
        window.after(running_df, trough=running_min("value")).drop("_slice"), expected
    )


@pytest.mark.parametrize("stride", [1, 3])
def test_long_ranges_expand_across_chunks(spark, stride):
    upper_bounds = [None, -1, 0, 1, 4096, 4097, 13_000]
    df = spark.createDataFrame(zip(upper_bounds), "last int")
    expected = [
        (last, n) for last in upper_bounds for n in range(1, (last or 0) + 1, stride)
    ]
    assert_rows(expand_range(df, "n", 1, df["last"], stride), expected)


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(3)
    starts = [rng.randrange(300) for _ in range(300)]
    intervals = [
        (i % 5 == 0, i, s, s + rng.choice([1, 2, 5, 90])) for i, s in enumerate(starts)
    ]
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    df = spark.createDataFrame(intervals, "key boolean, id int, start int, end int")
    assert_rows(find_overlapping_pairs(df, ["key"]), expected)


@pytest.mark.parametrize(
    ("other_end", "most"), [("id - 1", 20), ("0L", 4)], ids=["chain", "star"]
)
def test_connected_components_converge_in_few_iterations(
    spark, iterations, other_end, most
):
    edges_df = spark.range(1, 2000).selectExpr("id AS a", f"{other_end} AS b")
    components_df = graphs.connected_components(
        spark.range(2001).toDF("node"), edges_df
    )
    assert_rows(
        components_df, [(node, 0, 2000) for node in range(2000)] + [(2000, 2000, 1)]
    )
    assert iterations() <= most


def test_deep_chains_and_long_cycles_take_few_iterations(spark, iterations):
    chain = [(node, node - 1 if node else None) for node in range(1025)]
    cycle = [(2000 + node, 2000 + (node + 1) % 500) for node in range(600)]
    traced_df = graphs.trace_to_root(
        spark.createDataFrame(chain + cycle, "node long, parent long")
    )
    assert_rows(
        traced_df,
        [(node, "rooted", 0, node, 1024 - node) for node, _ in chain]
        + [(node, "cycle", None, None, None) for node, _ in cycle],
    )
    assert iterations() <= 13


def test_graph_algorithms_delete_superseded_checkpoints(spark, tmp_path):
    chain_df = spark.range(6).selectExpr("id AS node", "nullif(id - 1, -1) AS parent")
    edges_df = chain_df.dropna().toDF("a", "b")
    start_df = edges_df.where("b = 0").toDF("node", "cost")
    weighted_edges_df = edges_df.selectExpr("a AS source", "b AS target", "1 AS weight")

    def expand_frontier(frontier_df):
        return frontier_df.where("node < 4").selectExpr(
            "node + 1 AS node", "cost + 1 AS cost"
        )

    algorithms = {
        "components": (
            1,
            lambda: graphs.connected_components(chain_df.select("node"), edges_df),
        ),
        "costs": (1, lambda: graphs.compute_min_costs(start_df, expand_frontier)),
        "chains": (1, lambda: graphs.trace_to_root(chain_df)),
        "ranks": (3, lambda: graphs.page_rank(weighted_edges_df, 4, 0.85)),
    }
    for name, (expected_checkpoints, run_algorithm) in algorithms.items():
        with settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with settings(spark, {"spark.checkpoint.dir": str(tmp_path / name)}):
                assert run_algorithm().collect()
        assert len(list(tmp_path.glob(f"{name}/*/step-*"))) == expected_checkpoints


def _make_shuttle_tables(
    arrivals: list[int], delays: list[int | None]
) -> railways.Tables:
    """Build tables for rides on three loop routes at station 1, offset by `arrivals` minutes."""
    stops = []
    for ride_id, (minute, delay) in enumerate(zip(arrivals, delays)):
        for order in (1, 2):
            planned = [
                START + (minute + 6 * order + dwell) * MINUTE for dwell in (0, 5)
            ]
            actual = [
                None if delay is None else time + delay * MINUTE for time in planned
            ]
            stops.append((ride_id, order, *planned, *actual))
    return {
        "routes": [
            (route_id, 1, 1, order) for route_id in range(3) for order in (1, 2)
        ],
        "ride_info": [
            (ride_id, ride_id % 3, 1, 1, "forward") for ride_id in range(len(arrivals))
        ],
        "timetable": stops,
        "tickets": [
            (ride_id, 1, 1, ride_id, 1, 2, 1, None) for ride_id in range(len(arrivals))
        ],
    }


def test_transfer_connections_match_sql_for_skewed_station(spark, tmp_path):
    rng = random.Random(4)
    arrivals = rng.choices(range(200), k=700)
    delays = rng.choices([None, *range(-3, 70)], k=700)
    input_dir = railways.write(tmp_path, **_make_shuttle_tables(arrivals, delays))
    connections_df = punctuality.transfer_connections(spark, input_dir)
    assert_matches_sql(connections_df, punctuality_sql.TRANSFER_CONNECTIONS, input_dir)


def test_journeys_spanning_many_hours_match_sql(spark, tmp_path):
    arrivals = random.Random(5).choices(range(6000), k=500)
    input_dir = railways.write(tmp_path, **_make_shuttle_tables(arrivals, [0] * 500))
    journeys_df = ridership.passenger_journeys(spark, input_dir)
    assert_matches_sql(journeys_df, ridership_sql.PASSENGER_JOURNEYS, input_dir)
    assert journeys_df.count() > 5 and not journeys_df.where("tickets > 30").isEmpty()


def test_repairs_propagate_across_block_boundaries(spark, tmp_path):
    stops = [
        (ride, order)
        for ride in (1, 2)
        for order in range(-2100, 6200)
        if order != 6143
    ]
    changes = [
        (change_id, 1, START, *stop, START, START + MINUTE, None, None)
        for change_id, stop in enumerate(stops)
    ]
    rides = [(1, 1, 1, 1, "forward"), (2, 1, 1, 1, "reverse")]
    input_dir = railways.write(tmp_path, ride_info=rides, timetable_changes=changes)
    repaired_df = timetable.repair_times_by_route(spark, input_dir)
    assert_matches_sql(repaired_df, timetable_sql.REPAIR_TIMES_BY_ROUTE, input_dir)
    assert repaired_df.where("NOT repaired").count() == 4
