"""Samples are valid, uniformly distributed and deterministic for a given seed."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from railtally.operators.sampling import sample_per_parent
from railtally.plans import sampling
from tests import railways
from tests.compare import assert_rows, collect_rows
from tests.settings import CLUSTER_LIKE_SETTINGS, settings

JOBS = [
    sampling.sample_crew_bases,
    sampling.sample_route_stations,
    sampling.sample_train_wagons,
    sampling.assign_ride_references,
    sampling.assign_managers,
]


@pytest.fixture(scope="module")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


def ids(input_dir: str, table: str) -> list[int]:
    return sorted(row[0] for row in railways.read(input_dir, table))


def assert_share(successes: int, trials: int, p: float) -> None:
    assert abs(successes - trials * p) <= 5 * math.sqrt(trials * p * (1 - p))


def assert_uniform(samples: Iterable[int], pool: Sequence[int]) -> None:
    """Assert that all samples come from the pool and each decile is sampled proportionally."""
    counts = Counter(samples)
    assert counts.keys() <= set(pool)
    for decile in range(10):
        members = pool[len(pool) * decile // 10 : len(pool) * (decile + 1) // 10]
        assert_share(
            sum(counts[m] for m in members), counts.total(), len(members) / len(pool)
        )


@pytest.mark.parametrize("job", JOBS)
def test_sample_depends_on_seed_not_row_order_or_spark_config(
    spark, messy_dir, tmp_path, job
):
    samples = collect_rows(job(spark, messy_dir))
    reordered = {name: rows[::-1] for name, rows in railways.messy(seed=1).items()}
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_rows(job(spark, railways.write(tmp_path, **reordered)), samples)
    assert set(collect_rows(job(spark, messy_dir, seed=7))) != set(samples)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_empty_pool_returns_no_rows_or_null_references(spark, tmp_path):
    input_dir = railways.write(
        tmp_path, routes_info=[(5, 3)], ride_info=[(1, 2, 3, 4, None)]
    )
    assert sampling.sample_route_stations(spark, input_dir).isEmpty()
    assert_rows(sampling.assign_ride_references(spark, input_dir), [(1, 5, None, None)])


def test_crew_bases(spark, large_dir, small_dir):
    crews, stations = zip(*collect_rows(sampling.sample_crew_bases(spark, large_dir)))
    assert sorted(crews) == list(range(1, 101)) and len(set(stations)) == 100
    assert_uniform(stations, ids(large_dir, "stations"))
    assert sampling.sample_crew_bases(spark, small_dir).count() == 5


def test_route_stations(spark, large_dir):
    stops = collect_rows(sampling.sample_route_stations(spark, large_dir))
    routes = railways.read(large_dir, "routes_info")
    expected_keys = [
        (route, order) for route, size in routes for order in range(1, (size or 0) + 1)
    ]
    assert_rows([stop[:2] for stop in stops], expected_keys)
    assert len({(route, station) for route, _, station in stops}) == len(stops)
    assert_uniform([station for *_, station in stops], ids(large_dir, "stations"))


def test_permutations_of_small_pool_are_equally_likely(spark):
    parents = spark.range(12_000)
    pool = spark.range(10, 14).toDF("member")
    samples = sorted(
        collect_rows(sample_per_parent(parents, "id", lit(9), pool, seed=1))
    )
    counts = Counter(
        tuple(row[2] for row in samples[i : i + 4]) for i in range(0, len(samples), 4)
    )
    assert counts.total() == 12_000
    for permutation in permutations(range(10, 14)):
        assert_share(counts[permutation], 12_000, 1 / 24)


def test_train_wagons(spark, large_dir):
    wagons = collect_rows(sampling.sample_train_wagons(spark, large_dir))
    assert len({(train, wagon) for train, _, wagon in wagons}) == len(wagons)
    assert_uniform(Counter(train for train, *_ in wagons).values(), range(1, 11))
    assert_uniform([wagon for *_, wagon in wagons], ids(large_dir, "wagons"))


def test_ride_references(spark, large_dir):
    rides, routes, crews, trains = zip(
        *collect_rows(sampling.assign_ride_references(spark, large_dir))
    )
    assert sorted(rides) == ids(large_dir, "ride_info")
    assert_uniform(routes, ids(large_dir, "routes_info"))
    assert_uniform(trains, ids(large_dir, "trains"))
    assert_uniform(
        crews,
        sorted({e.crew_id for e in railways.read(large_dir, "employees")} - {None}),
    )


def test_managers_form_one_tree(spark, large_dir):
    rank = {
        employee: index for index, employee in enumerate(ids(large_dir, "employees"))
    }
    (root, root_manager), *edges = sorted(
        collect_rows(sampling.assign_managers(spark, large_dir))
    )
    assert (rank[root], root_manager, len(edges)) == (0, None, len(rank) - 1)
    assert all(rank[manager] < rank[employee] for employee, manager in edges)
    lower_half_count = sum(
        rank[manager] < rank[employee] / 2 for employee, manager in edges
    )
    assert_share(lower_half_count, len(edges), 0.5)
