"""Seat assignment preserves existing reservations and creates no double bookings."""

import random
import shutil
import tracemalloc
from functools import partial

import pyarrow as pa

from railtally import Railway
from railtally.operators import seating
from railtally.operators.seats import train_consist
from railtally.plans import seats, seats_sql
from tests import brute_force, railways
from tests.compare import assert_rows, connect
from tests.stopping import run_with_restarts


def test_seat_assignments_are_persisted_and_rerun_assigns_none(spark, messy_dir, out):
    assignments = run_with_restarts(
        partial(seats.assign_seats, spark, messy_dir, out), 2
    ).collect()
    seat_by_ticket = {row.ticket_id: row[2:4] for row in assignments}
    assert {row.status for row in assignments} == {"seated", "no_seat"}
    input_tickets = set(railways.read(messy_dir, "tickets"))
    assert_rows(
        railways.read(out, "tickets"),
        [(t.id, *seat_by_ticket.get(t.id, t[1:3]), *t[3:]) for t in input_tickets],
    )
    for table in ("ride_info", "trains", "wagons"):
        shutil.copy(f"{messy_dir}/{table}.parquet", out)
    assert seats.assign_seats(spark, out).where("status = 'seated'").isEmpty()
    conflicts = (
        connect(d).sql(seats_sql.DOUBLE_BOOKED_SEATS).fetchall()
        for d in (out, messy_dir)
    )
    assert_rows(*conflicts)


def test_assign_seats_handles_overbooked_ride_and_max_wagon_capacity(
    spark, cluster_like, tmp_path
):
    rng = random.Random(0)
    spans = [(start, end) for start in range(1, 5) for end in range(start + 1, 6)]
    tickets = [
        (n, rng.choice([None, 1, 3]), None, 1, *rng.choice(spans))
        for n in range(20_000)
    ]
    input_dir = railways.write(
        tmp_path,
        wagons=[(1, 1, "coach", 3), (2, 1, "endless", railways.INT_MAX)],
        trains=[(1, "T1", 1, 1, [1, None, 1]), (2, "T2", 1, 1, [2, 2])],
        ride_info=[(1, 1, 1, 1), (2, 1, 1, 2)],
        tickets=tickets
        + [(-1, 1, 1, 2, 1, 3), (-2, 1, 10**9, 2, 1, 3), (-3, None, None, 2, 2, 4)],
    )
    db = Railway(spark, input_dir)
    assert_rows(seating.assign_seats(db), brute_force.assign_seats(input_dir))

    pending_df = db.tickets.withColumnRenamed("id", "ticket_id").join(
        db.ride_info, "ride_id"
    )
    seatable_df, _ = seating._filter_seatable_tickets(
        pending_df.where("ride_id = 1"), train_consist(db)
    )
    assert seatable_df.count() == len(spans) * (6 + 3 + 3)


def test_first_fit_udf_deserializes_one_ride_at_a_time(spark):
    def repeat_per_ride(*rows: tuple) -> pa.Array:
        return pa.array([[dict(zip("abcd", row)) for row in rows]] * 500)

    reservations = repeat_per_ride(*[(1, seat, 1, 2) for seat in range(1, 400)])
    batch = (
        repeat_per_ride((1, 400)),
        reservations,
        repeat_per_ride((8, 0, 1, 2), (9, 0, 1, 2)),
    )
    first_fit = seating._make_first_fit_udf().func
    tracemalloc.start()
    try:
        assignments = first_fit(*batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        assignments.to_pylist() == [[{"ticket_id": 8, "wagon": 1, "seat": 400}]] * 500
    )
    assert peak_bytes < 2_000_000
