"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from railtally.operators.punctuality import DELAY_QUANTILES
from railtally.plans import punctuality, punctuality_sql, ridership, ridership_sql
from tests.compare import connect, collect_rows


@pytest.fixture(params=["large", "messy", "empty"])
def folder(request, test_data) -> str:
    """Return each dataset directory, including the largest, where sketches are no longer exact."""
    if request.param == "large":
        return str(test_data / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_travellers(spark, folder):
    with connect(folder) as connection:
        counts = connection.sql(ridership_sql.DISTINCT_TRAVELLERS).fetchall()
    exact = {row[:-1]: row[-1] for row in counts}
    estimates = collect_rows(ridership.approx_distinct_travellers(spark, folder))
    assert len(estimates) == len(exact)
    errors = [(abs(row[-1] - exact[row[:-1]]), exact[row[:-1]]) for row in estimates]
    assert all(error <= max(0.05 * count, 2) for error, count in errors)


def test_delay_percentiles(spark, folder):
    with connect(folder) as connection:
        delays = dict(connection.sql(punctuality_sql.STATION_DELAYS).fetchall())
    estimates = collect_rows(punctuality.approx_delay_percentiles(spark, folder))
    assert len(estimates) == len(delays)
    for station, sample_count, *quantiles in estimates:
        assert sample_count == len(delays[station])
        for probability, estimate in zip(DELAY_QUANTILES.values(), quantiles):
            assert (
                bisect_left(delays[station], estimate) / sample_count
                <= probability + 0.005
            )
            assert (
                bisect_right(delays[station], estimate) / sample_count
                >= probability - 0.005
            )
