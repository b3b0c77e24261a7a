"""Tests for deleting trains."""

from datetime import datetime
from functools import partial

import pytest

from railtally import Railway
from railtally.plans import fleet
from tests.compare import assert_rows
from tests.stopping import run_until_crash

NOON = datetime(2025, 5, 20, 12)


def test_restrict_deletes_only_trains_without_rides(spark, small_dir, out, written):
    report = fleet.delete_trains_restrict(spark, small_dir, [1, 4, 99], out)
    assert_rows(report, [(1, "T1", 2, "refused"), (4, "T4", 0, "deleted")])
    assert_rows(written("trains").select("id"), [(1,), (2,), (3,)])


def test_cascade_logs_trains_above_threshold(spark, small, small_dir, out, written):
    report = fleet.delete_trains_cascade(
        spark, small_dir, [1, 2, 4], "ada", NOON, 3, out
    )
    assert_rows(
        report,
        [(1, "T1", 2, 8, 4, 1), (2, "T2", 2, 7, 3, None), (4, "T4", 0, 0, 0, None)],
    )
    assert_rows(written("log_trains"), [(1, 1, "T1", 4, "ada", NOON)])
    assert_rows(written("trains"), small.trains.where("id = 3"))
    for table in ("ride_info", "timetable", "tickets"):
        assert_rows(written(table), small[table].where("ride_id = 5"))
    with pytest.raises(FileExistsError, match="another run"):
        fleet.delete_trains_cascade(spark, small_dir, [1, 2, 4], "bo", NOON, 3, out)


def test_cascade_preserves_rows_not_referencing_deleted_trains(
    spark, messy_dir, out, written
):
    fleet.delete_trains_cascade(spark, messy_dir, [], output_dir=out)
    for table in ("trains", "ride_info", "timetable", "tickets"):
        assert_rows(written(table), Railway(spark, messy_dir)[table])


def test_audit_log_is_written_exactly_once_before_deletes(
    spark, small_dir, out, written
):
    job = partial(
        fleet.delete_trains_cascade, spark, small_dir, [1], threshold=0, output_dir=out
    )
    while run_until_crash(job, tables=1) is None:
        output_db = Railway(spark, out)
        published = [
            name in output_db
            for name in ("trains", "ride_info", "timetable", "tickets")
        ]
        assert "log_trains" in output_db or not any(published)
    (entry,) = written("log_trains").collect()
    assert (
        entry.author == spark.sparkContext.sparkUser()
        and entry.data_of_change is not None
    )


def test_subsequent_delete_appends_to_audit_log(
    spark, small_dir, tmp_path, out, written
):
    first_run_dir = str(tmp_path / "earlier")
    fleet.delete_trains_cascade(spark, small_dir, [2], "ada", NOON, 0, first_run_dir)
    fleet.delete_trains_cascade(spark, first_run_dir, "id < 3", "bo", NOON, 0, out)
    assert_rows(
        written("log_trains"),
        [(1, 2, "T2", 3, "ada", NOON), (2, 1, "T1", 4, "bo", NOON)],
    )
