"""Tests that deletes from any table preserve referential integrity, wherever the job crashes."""

from functools import partial
from itertools import count
from pathlib import Path

import pytest

from railtally.operators.constraints import FOREIGN_KEYS
from railtally.plans import deletions_sql
from railtally.plans.deletions import (
    DEFAULT_DELETE_CONDITIONS,
    delete_unreferenced_rows,
)
from railtally.sources.schemas import OPTIONAL_TABLES
from tests import railways
from tests.compare import assert_matches_sql, assert_rows
from tests.stopping import run_until_crash


def read_current_rows(table: str, *data_dirs: str) -> list[tuple]:
    """Read a table's rows from the first directory that contains it."""
    data_dir = next(
        path for path in data_dirs if Path(path, f"{table}.parquet").exists()
    )
    return railways.read(data_dir, table)


def find_dangling_references(*data_dirs: str) -> set[tuple]:
    foreign_keys = [
        key for key in FOREIGN_KEYS if not {key.table, key.parent} & OPTIONAL_TABLES
    ]
    return {
        (key, value)
        for key in foreign_keys
        for value in {
            getattr(row, key.column) for row in read_current_rows(key.table, *data_dirs)
        }
        - {row[0] for row in read_current_rows(key.parent, *data_dirs)}
    }


def test_crashes_introduce_no_dangling_references(spark, tmp_path, out):
    tables = railways.messy(seed=3)
    tables["passengers"] += [(500,), (500,)]
    tables["employees"] += [(500, *[None] * 6, 29)]
    data_dir = railways.write(tmp_path / "in", **tables)
    job = partial(delete_unreferenced_rows, spark, data_dir, output_dir=out)
    for attempt in count():
        report = run_until_crash(job, 2 if attempt == 0 else 3)
        assert find_dangling_references(out, data_dir) <= find_dangling_references(
            data_dir
        )
        if report is not None:
            break
    assert_matches_sql(report, deletions_sql.DELETED_AND_BLOCKED_ROWS, data_dir)
    deleted_keys = {row[:2] for row in report.where("status = 'deleted'").collect()}
    assert {table for table, _ in deleted_keys} == DEFAULT_DELETE_CONDITIONS.keys()
    for table in DEFAULT_DELETE_CONDITIONS:
        key_template = "{0}:{3}" if table == "routes" else "{0}"
        expected = {
            row
            for row in read_current_rows(table, data_dir)
            if (table, key_template.format(*row)) not in deleted_keys
        }
        assert_rows(read_current_rows(table, out), expected)


def test_blocks_deletes_transitively_and_removes_unreferenced_cycles(
    spark, tmp_path, out, written
):
    managers = {n: n + 1 for n in range(40)}
    managers |= {40: 38, 50: 51, 51: 52, 52: 50, 60: 60, 61: 61, 62: 61}
    employees = [
        (employee, *[None] * 5, manager) for employee, manager in managers.items()
    ]
    data_dir = railways.write(tmp_path / "in", employees=employees)
    report = delete_unreferenced_rows(
        spark, data_dir, {"employees": "id NOT IN (5, 62)"}, out
    )
    assert_rows(written("employees").select("id"), zip([*range(5, 41), 61, 62]))
    blockers = report.where("key_value IN ('38', '61')").select(
        "key_value", "blocker_key"
    )
    assert_rows(blockers, [("38", "37"), ("38", "40"), ("61", "62")])


def test_accepts_delete_requests_for_any_table(spark, small_dir, out, written):
    requests = {
        "trains": spark.range(2, 9),
        "ride_info": "ride_id >= 4",
        "timetable": "ride_id IN (SELECT ride_id FROM ride_info WHERE train_id > 1)",
        "stations": "station_name LIKE '%{5}'",
    }
    report = delete_unreferenced_rows(spark, small_dir, requests, out)
    assert_rows(
        report.where("table_name <> 'timetable'"),
        [
            ("ride_info", "4", "refused", "tickets", "ride_id", "7"),
            ("ride_info", "5", "deleted", None, None, None),
            ("trains", "2", "refused", "ride_info", "train_id", "3"),
            ("trains", "2", "refused", "ride_info", "train_id", "4"),
            ("trains", "3", "deleted", None, None, None),
            ("trains", "4", "deleted", None, None, None),
        ],
    )
    assert (
        written("timetable").count() == 8 and not Path(out, "stations.parquet").exists()
    )
    with pytest.raises(FileExistsError):
        delete_unreferenced_rows(
            spark, small_dir, requests | {"trains": spark.range(1, 8)}, out
        )
    with pytest.raises(ValueError, match="not railway tables"):
        delete_unreferenced_rows(spark, small_dir, {"trams": "true"})
