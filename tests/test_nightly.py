"""Tests for the nightly close job."""

from railtally import Railway
from railtally.operators.checks import check_references
from railtally.plans import nightly, timetable_sql, traffic_sql
from railtally.sources.schemas import SCHEMAS
from tests import railways
from tests.compare import assert_matches_sql, assert_rows, connect
from tests.stopping import run_with_restarts


def test_nightly_close_is_consistent_after_repeated_crashes(
    spark, messy_dir, out, written
):
    report_df = run_with_restarts(
        lambda: nightly.nightly_close(spark, messy_dir, output_dir=out), 8
    )
    assert_matches_sql(report_df, traffic_sql.TRAFFIC_REPORT, out)
    assert_matches_sql(
        written("statement"), traffic_sql.TRAFFIC_STATEMENT_CALENDAR, out
    )
    assert check_references(Railway(spark, out)).isEmpty()

    with connect(out) as conn:
        columns = ", ".join(SCHEMAS["timetable"].names)
        conn.read_parquet(f"{out}/loaded/timetable.parquet/*.parquet").create_view(
            "timetable"
        )
        conn.read_parquet(f"{messy_dir}/timetable_changes.parquet").create_view(
            "timetable_changes"
        )
        conn.sql(timetable_sql.UPSERT_TIMETABLE).create("merged")
        conn.sql(f"SELECT {columns} FROM merged").create_view("timetable")
        expected = conn.sql(timetable_sql.ABSORB_DELAYS).project(columns).fetchall()
    assert_rows(written("timetable").drop("month"), expected)


def test_nightly_close_creates_routes_and_stops_from_drafts(
    spark, tmp_path, out, written
):
    drafts = [(1, 1, None, 3, [5, 4, 99], [7, 20, 30]), (2, 1, 1, 2, [1, 2], [0, 5])]
    input_dir = railways.write(
        tmp_path / "raw", **railways.small(), route_drafts=drafts
    )
    nightly.nightly_close(spark, input_dir, output_dir=out)
    assert_rows(written("routes").where("route_id = 3"), [(3, 5, 0, 1), (3, 4, 20, 2)])
    assert_rows(written("rejected_draft_stops"), [(3, 99, 30, 3, "station_id_unknown")])
    assert_rows(written("rejected_drafts").select("draft_id"), [(2,)])
