"""Tests for route ID assignment and route registration."""

import pytest

from railtally import Railway
from railtally.operators.routes import assign_route_ids
from railtally.plans import routes, routes_sql
from tests.compare import assert_matches_sql, assert_rows
from tests.stopping import run_with_restarts


@pytest.mark.parametrize(
    ("asked", "settled"),
    [
        ([None, None, None], [(3, "assigned"), (5, "assigned"), (6, "assigned")]),
        ([None, 3], [(5, "assigned"), (3, "kept")]),
        ([4, 9, 9, -1], [(4, "rejected"), (9, "kept"), (9, "rejected"), (-1, "kept")]),
        ([2**63 - 1, None], [(2**63 - 1, "kept"), (3, "assigned")]),
    ],
)
def test_assign_route_ids_fills_gaps_first(spark, small, asked, settled):
    drafts = spark.createDataFrame(
        list(enumerate(asked)), "draft_id long, route_id long"
    )
    assert_rows(
        assign_route_ids(drafts, small), [(i, *row) for i, row in enumerate(settled)]
    )


def test_registration_recovers_after_restarts(spark, messy_dir, out, written):
    result_df = run_with_restarts(lambda: routes.register_routes(spark, messy_dir, out))
    assert_matches_sql(result_df, routes_sql.REGISTER_ROUTES, messy_dir)

    accepted_df = result_df.where("status != 'rejected'").select(
        "route_id", "count_stations"
    )
    routes_df = written("routes_info")
    assert_rows(routes_df, Railway(spark, messy_dir).routes_info.union(accepted_df))
    assert routes_df.count() == routes_df.select("route_id").distinct().count()
    assert (
        written("rejected_drafts").count()
        == result_df.count() - accepted_df.count()
        > 0
    )
