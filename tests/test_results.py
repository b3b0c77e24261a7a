"""Compare every job that has an exact result with its SQL or brute-force reference."""

import importlib
import importlib.util

import pytest

from railtally.cli import find_jobs
from railtally.plans import (
    catalog_sql,
    deletions_sql,
    listings_sql,
    monthly_sql,
    ridership_sql,
    traffic_sql,
)
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows

JOBS = find_jobs()


def _find_reference_query(job_name: str) -> str | None:
    """Return the query named after the job in its sibling ``_sql`` module, or None if missing."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


REFERENCE_QUERIES = {
    name: sql for name in JOBS if (sql := _find_reference_query(name))
} | {
    "approx_frequent_station_pairs": ridership_sql.FREQUENT_STATION_PAIRS,
    "store_by_date_and_ride": listings_sql.RIDE_DIRECTORY,
    "publish_ride_accounts": catalog_sql.RIDE_ACCOUNTS,
    "published_traffic_report": traffic_sql.TRAFFIC_REPORT,
    "maintain_monthly_timetable": monthly_sql.MONTHLY_UPDATE_ACCOUNTS,
    "delete_unreferenced_rows": deletions_sql.DELETED_AND_BLOCKED_ROWS,
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), REFERENCE_QUERIES[name], data_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if hasattr(brute_force, name)])
def test_job_matches_brute_force(results, data_dir, name):
    assert_rows(results[name].result(), getattr(brute_force, name)(data_dir))
