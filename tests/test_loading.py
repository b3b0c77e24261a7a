"""Tests for load and append jobs. All personal and passport data is synthetic."""

import json
from decimal import Decimal

from railtally import Railway
from railtally.operators import checks
from railtally.operators.constraints import FOREIGN_KEYS, row_rule
from railtally.plans import appends, loading, loading_sql, ridership
from railtally.plans.checks import (
    check_references,
    check_required_values,
    check_value_domains,
)
from railtally.sources.partitions import ROWS_PER_TASK_SETTING
from tests import railways
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.plans import plan_of, get_scanned_columns
from tests.settings import settings
from tests.stopping import run_with_restarts

BOOKING_SCHEMA = "booking_id long, ride_id long, from_position int, to_position int"
PERSON_SCHEMA = (
    "person_id long, first_name string, last_name string, passport string, email string"
)


def test_parent_tables_load_before_child_tables():
    load_order = {
        table: i for i, tables in enumerate(loading.LOAD_WAVES) for table in tables
    }
    for fk in FOREIGN_KEYS:
        assert fk.parent == fk.table or load_order[fk.parent] < load_order[fk.table]


def test_load_recovers_from_crashes_and_passes_checks(spark, messy_dir, out, written):
    summary_df = run_with_restarts(
        lambda: loading.load_database(spark, messy_dir, out), tables=5
    )
    assert_matches_sql(summary_df, loading_sql.LOAD_DATABASE, messy_dir)
    assert written("log_trains").isEmpty()
    assert (
        written("rejected/tickets")
        .where("reason IS NULL OR table_name != 'tickets'")
        .isEmpty()
    )

    db = Railway(spark, out)
    assert checks.check_references(db).isEmpty()
    assert checks.find_violations(db).isEmpty()
    assert checks.check_unique_keys(db).where("table_name != 'wagon_types'").isEmpty()


def test_load_counts_duplicates_and_rejects_on_write(
    spark, cluster_like, tmp_path, out, written
):
    tables = railways.small()
    valid = tables["tickets"][0]
    null_key = (None, *tables["tickets"][0][1:])
    id_only = (900,)
    tables["tickets"] += [valid] * 200 + [null_key, id_only] * 2
    tables["timetable"] += [tables["timetable"][0], (None, 1), (99, 1), (99, 1)]
    input_dir = railways.write(tmp_path / "raw", **tables | {"employees": []})
    # Set rows per task low enough that the duplicated ticket counts as a hot key.
    with settings(spark, {ROWS_PER_TASK_SETTING: "20"}):
        summary_df = loading.load_database(spark, input_dir, out)

    plan = plan_of(summary_df)
    assert (
        out not in plan
        and not get_scanned_columns("tickets", plan)
        and not get_scanned_columns("timetable", plan)
    )
    counts = {name: tuple(metrics) for name, *metrics in collect_rows(summary_df)}
    num_stops = len(tables["timetable"])
    assert counts["tickets"] == (211, 202, 2, 7)
    assert counts["timetable"] == (num_stops, 0, 3, num_stops - 3)
    assert counts["employees"] == (0, 0, 0, 0)
    assert_rows(written("tickets"), railways.small()["tickets"])
    # A rerun writes nothing, so it computes the counts by reading the tables.
    assert_rows(loading.load_database(spark, input_dir, out), summary_df)


def test_find_violations_supports_custom_rules(small):
    rule = row_rule("routes", "short_leg", "distance < 100")
    assert_rows(
        checks.find_violations(small, [rule]), [("routes", "short_leg", "1:2", "row")]
    )


def test_optional_tables_are_validated_when_present(spark, tmp_path, out, written):
    tables = railways.small() | {
        "crews": [(1, 99)],
        "categories": [(3, "slow"), (None, "x")],
    }
    input_dir = railways.write(tmp_path / "raw", **tables)
    assert_rows(
        checks.check_references(Railway(spark, input_dir)),
        [("crews", "head_station_id", "1", 99)],
    )
    summary_df = loading.load_database(spark, input_dir, out)
    counts = dict(collect_rows(summary_df.select("table_name", "rows_loaded")))
    assert [counts[name] for name in ("categories", "trains", "crews", "tickets")] == [
        1,
        4,
        0,
        0,
    ]
    assert_rows(
        written("rejected/ride_info").select("reason").distinct(),
        [("crew_id_unknown",)],
    )


def test_rows_with_null_keys_are_rejected(spark, tmp_path, out, written):
    rows = [
        (None, None, email, None)
        for email in ("a@mail.test", "a@mail.test", "b@mail.test")
    ]
    loading.load_database(spark, railways.write(tmp_path / "raw", passengers=rows), out)
    assert written("passengers").isEmpty()
    assert_rows(
        written("rejected/passengers").select("reason"), [("passenger_id_key",)] * 2
    )


def test_ticket_load_is_idempotent(spark, small_dir, tmp_path, out, written):
    tables = railways.small()
    valid = (8, 1, 1, 5, 1, 2, None, Decimal(-1))
    invalid = (9, 1, 1, 5, 2, 2, 1, Decimal(1))
    next_delivery_dir = railways.write(
        tmp_path / "later",
        **tables | {"tickets": [tables["tickets"][0], valid, valid, invalid]},
    )
    run_with_restarts(lambda: loading.load_tickets(spark, small_dir, out))
    for _ in range(2):
        loading.load_tickets(spark, next_delivery_dir, out)
    assert_rows(Railway(spark, out).tickets, [*tables["tickets"], valid])
    assert_rows(written("quarantine").drop("batch"), [(*invalid, "bad_span")])


def test_passenger_load_preserves_source_values(spark, messy_dir, out, written):
    for _ in range(2):
        loading.load_passengers(spark, messy_dir, out)
    raw_df = Railway(spark, messy_dir).passengers
    output_df = Railway(spark, out).passengers.union(
        written("quarantine").select(*raw_df.columns)
    )
    assert_rows(output_df, raw_df.distinct())


def test_append_bookings_creates_each_ticket_once(spark, small_dir, out, written):
    def append(*rows: tuple):
        return appends.append_bookings(
            spark, small_dir, spark.createDataFrame(rows, BOOKING_SCHEMA), out
        )

    bookings = [(50, 2, 1, 2), (51, 1, 1, 2), (52, 3, 1, 4), (53, 99, 1, 2)] * 2
    expected_tickets = [(51, 8, 1, 1, 2), (50, 9, 2, 3, 4)]
    assert_rows(run_with_restarts(lambda: append(*bookings)), expected_tickets)
    assert_rows(append(*bookings, (1, 5, 1, 2)), [*expected_tickets, (1, 10, 5, 1, 2)])
    assert_rows(
        written("tickets").select("id"), [(ticket_id,) for ticket_id in range(1, 11)]
    )
    assert_rows(
        written("invalid_bookings").select("booking_id", "reason"),
        [(52, "bad_span"), (53, "unknown_route")],
    )


def test_appended_passenger_names_round_trip_through_json(
    spark, empty_dir, out, written
):
    people = [(7, 'Q"\\\n', " Ж😀", "X7", "q@mail.test"), (3, None, None, "X3", None)]
    for _ in range(2):
        appends.append_passengers(
            spark, empty_dir, spark.createDataFrame(people, PERSON_SCHEMA), out
        )
    stored_rows = written("passengers").orderBy("passenger_id").collect()
    assert [
        (row.passenger_id, json.loads(row.passport_info)) for row in stored_rows
    ] == [
        (1, {"fullName": "", "passport": "X3"}),
        (2, {"fullName": 'Q"\\\n  Ж😀', "passport": "X7"}),
    ]


def test_json_validation_handles_documents_beyond_parser_limits(spark, tmp_path):
    # Synthetic documents that exceed common parser limits, each with a malformed variant.
    fields = [
        '"n":' + "1" * 1200,
        '"deep":' + "[" * 1100 + "]" * 1100,
        f'"{"k" * 60_000}":0',
    ]
    valid = [
        f'{{"passport":"old",{x},"pass\\u0070ort":"X\\n1","fullName":""}}'
        for x in fields
    ]
    malformed = [
        valid[0].replace(":1", ":01"),
        valid[1].replace("]]", "]", 1),
        valid[2] + ",",
    ]
    tables = railways.small()
    tables["passengers"] = [
        (n, text, None, None) for n, text in enumerate(valid + malformed, 1)
    ]
    input_dir = railways.write(tmp_path, **tables)

    assert_rows(
        loading.load_passengers(spark, input_dir),
        [(n, "loaded", "", "X\n1") for n in (1, 2, 3)]
        + [(n, "bad_json", None, None) for n in (4, 5, 6)],
    )
    assert_rows(check_value_domains(spark, input_dir).select("key_value"), zip("456"))
    people_df = ridership.duplicate_passengers(spark, input_dir).select(
        "passenger_id", "person_id"
    )
    assert_rows(people_df, enumerate([1, 1, 1, 4, 5, 6], 1))
    counts = dict(
        collect_rows(
            loading.load_database(spark, input_dir).select("table_name", "rows_loaded")
        )
    )
    assert (counts["passengers"], counts["tickets"]) == (3, 7)


def test_wagon_types_require_unique_non_null_names(spark, tmp_path, out, written):
    wagons = [
        (1, 1, "coach", 9),
        (2, 1, "coach", 10),
        (3, 1, "coach", 10),
        (4, 2, "coach", 20),
    ]
    input_dir = railways.write(
        tmp_path / "raw", wagons=[*wagons, (5, 3, None, 5), (6, 4, "", None)]
    )
    run_with_restarts(
        lambda: loading.split_wagon_types(spark, input_dir, out), tables=3
    )
    assert_rows(written("wagon_types"), [(1, "coach", 10), (4, "", None)])
    assert_rows(written("wagons"), [(2, 1), (3, 1), (6, 4)])
    assert_rows(
        written("quarantine/wagons").select("id", "reason"),
        [(1, "conflict"), (4, "repeated_name"), (5, "missing_name")],
    )
    assert_rows(written("quarantine/wagon_types").select("id"), [(2,), (3,)])

    for check, wagon_ids in [(check_required_values, "5"), (check_references, "45")]:
        assert check(spark, input_dir).isEmpty()
        assert_rows(
            check(spark, input_dir, wagon_types=True).select("key_value"),
            zip(wagon_ids),
        )
