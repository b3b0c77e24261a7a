"""Assign seats to tickets that have none.

Each assignment changes availability for the next ticket, so a ride's pending tickets are processed
sequentially in a small Python UDF. Its input is bounded by the train's seat count times the ride's
distinct spans, regardless of how many tickets were sold: reservations are deduplicated, and
identical requests are capped at the number of eligible seats, since no more than that can succeed.
"""

from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from railtally.functions.columns import explode_rows
from railtally.functions.travel import covers_any_leg
from railtally.operators.joins import skew_safe_semi_join, splittable_join
from railtally.operators.ordering import SplitWindow, total
from railtally.operators.seats import train_consist
from railtally.operators.tickets import deduplicate_tickets
from railtally.sources.railway import Railway
from railtally.sources.schemas import SEAT_KEY, SPAN_COLUMNS

SEATED = "seated"
NO_SEAT = "no_seat"

# Sentinel for a ticket that accepts any wagon; real wagon numbers start at 1.
_ANY_WAGON = 0
_SEAT_COLUMNS = ["wagon_number", "seat_number"]


def _make_first_fit_udf() -> Callable[..., Column]:
    """Build the UDF from nested functions, pickled by value so executors don't need this package."""
    assignment_type = pa.struct(
        {"ticket_id": pa.int64(), "wagon": pa.int32(), "seat": pa.int32()}
    )

    def to_tuples(structs: pa.ListScalar) -> list[tuple]:
        fields = structs.values.flatten() if structs.is_valid else []
        return list(zip(*(field.to_numpy().tolist() for field in fields)))

    def assign_ride_seats(wagons: list, reservations: list, queue: list) -> list:
        """Assign seats on one ride, tracking the occupied seats of each leg in a bitmask."""
        # Seats fill from the lowest number, so each wagon can be capped at the number of tickets.
        sizes = {
            wagon: min(seats, len(reservations) + len(queue)) for wagon, seats in wagons
        }
        wagon_numbers = list(sizes)
        offsets = [0, *accumulate(sizes.values())]
        wagon_offset = dict(zip(wagon_numbers, offsets))
        wagon_masks = {
            wagon: (1 << size) - 1 << wagon_offset[wagon]
            for wagon, size in sizes.items()
        }
        wagon_masks[_ANY_WAGON] = sum(wagon_masks.values())
        stops = sorted(
            {order for ticket in (*reservations, *queue) for order in ticket[2:]}
        )
        leg_index = {order: leg for leg, order in enumerate(stops)}
        occupied = [0] * len(stops)

        for wagon, seat, start, end in reservations:
            for leg in (
                range(leg_index[start], leg_index[end]) if seat <= sizes[wagon] else ()
            ):
                occupied[leg] |= 1 << wagon_offset[wagon] + seat - 1
        assignments = []
        for ticket_id, requested_wagon, start, end in queue:
            free_mask = wagon_masks[requested_wagon]
            legs = range(leg_index[start], leg_index[end])
            for leg in legs:
                free_mask &= ~occupied[leg]
            if lowest_bit := free_mask & -free_mask:
                for leg in legs:
                    occupied[leg] |= lowest_bit
                wagon = wagon_numbers[
                    bisect_right(offsets, lowest_bit.bit_length() - 1) - 1
                ]
                assignments.append(
                    (ticket_id, wagon, lowest_bit.bit_length() - wagon_offset[wagon])
                )
        return assignments

    @arrow_udf("array<struct<ticket_id: long, wagon: int, seat: int>>")
    def first_fit(
        wagons: pa.Array, reservations: pa.Array, queue: pa.Array
    ) -> pa.Array:
        """Assign seats, converting one ride at a time to Python objects as a batch has thousands."""
        rides = zip(wagons, reservations, queue)
        return pa.array(
            (assign_ride_seats(*map(to_tuples, ride)) for ride in rides),
            pa.list_(assignment_type),
        )

    # Prevent Spark from evaluating the UDF a second time to filter out rides with no assignments.
    return first_fit.asNondeterministic()


def assign_seats(db: Railway) -> DataFrame:
    """Return each unseated ticket that covers a leg, as ``seated`` with its new seat or ``no_seat``.

    Tickets are processed in id order. Each gets the lowest wagon, then the lowest seat, that is
    free on every leg of its span. A ticket that specifies a wagon is only seated in that wagon.
    Existing reservations are never changed.
    """
    tickets = db.tickets.where(covers_any_leg())
    unseated = tickets.where(isnull("seat_number"))
    pending = deduplicate_tickets(unseated, "ride_id", "wagon_number", *SPAN_COLUMNS)
    rides = db.ride_info.select("ride_id", "train_id")
    wagons = train_consist(db).where(col("max_seat_number") > 0)

    queue, candidates = _filter_seatable_tickets(pending.join(rides, "ride_id"), wagons)
    reservations = (
        tickets.select(*SEAT_KEY, *SPAN_COLUMNS)
        .distinct()
        .join(skew_safe_semi_join(rides, candidates, "ride_id"), "ride_id")
        .join(wagons, ["train_id", "wagon_number"])
        .where(col("seat_number").between(1, col("max_seat_number")))
    )
    per_ride = (
        _collect_sorted_structs(
            queue, ["ride_id"], "queue", "ticket_id", "wish", *SPAN_COLUMNS
        )
        .join(
            _collect_sorted_structs(
                reservations, ["ride_id"], "holds", *_SEAT_COLUMNS, *SPAN_COLUMNS
            ),
            "ride_id",
            "left",
        )
        .join(rides, "ride_id")
    )
    consists = _collect_sorted_structs(
        wagons, ["train_id"], "wagons", "wagon_number", "max_seat_number"
    )
    assignments = splittable_join(per_ride, consists, "train_id").select(
        inline(_make_first_fit_udf()("wagons", "holds", "queue"))
    )
    return pending.join(assignments, "ticket_id", "left").select(
        "ticket_id",
        "ride_id",
        coalesce("wagon", "wagon_number").alias("wagon_number"),
        col("seat").alias("seat_number"),
        when(isnull("seat"), NO_SEAT).otherwise(SEATED).alias("status"),
    )


def _filter_seatable_tickets(
    pending: DataFrame, wagons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pending tickets that can still get a seat, and the materialized candidates.

    Candidates are all pending tickets whose requested wagon (``wish``) has any seats.
    """
    wagon_options = explode_rows(["wagon_number"], [_ANY_WAGON]).alias("wish")
    join_keys = ["train_id", "wish"]
    capacity = (
        wagons.select("*", wagon_options).groupBy(*join_keys).sum("max_seat_number")
    )
    wagon_number = col("wagon_number")
    requested_wagon = when(wagon_number.isNull(), _ANY_WAGON).when(
        wagon_number > 0, wagon_number
    )
    requests = splittable_join(
        pending.withColumn("wish", requested_wagon),
        capacity.toDF(*join_keys, "room"),
        join_keys,
    )
    request_window = SplitWindow(["ride_id", "wish", *SPAN_COLUMNS], ["ticket_id"])
    candidates = request_window.split(requests)
    return (
        request_window.before(candidates, ahead=total(lit(1))).where("ahead < room"),
        candidates,
    )


def _collect_sorted_structs(
    df: DataFrame, key: list[str], output_col: str, *fields: str
) -> DataFrame:
    return df.groupBy(*key).agg(
        sort_array(collect_list(struct(*fields))).alias(output_col)
    )


def with_assigned_seats(tickets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Deduplicate tickets and fill in the seats from :func:`assign_seats`."""
    seats = assignments.select(
        col("ticket_id").alias("id"), struct(*_SEAT_COLUMNS).alias("place")
    )
    seat_updates = {name: coalesce(col("place")[name], name) for name in _SEAT_COLUMNS}
    return (
        tickets.distinct()
        .join(seats, "id", "left")
        .withColumns(seat_updates)
        .drop("place")
    )
