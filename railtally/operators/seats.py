"""Train consists, seat inventory, occupancy and seat booking validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_divide,
    when,
)

from railtally.functions.columns import (
    first_matching_reason,
    coalesce_zero,
    explode_rows,
)
from railtally.functions.travel import covers_any_leg
from railtally.operators.joins import splittable_join
from railtally.operators.ranges import expand_range, find_overlapping_pairs
from railtally.operators.rides import rides_with_station_count
from railtally.operators.routes import route_lengths
from railtally.operators.tickets import (
    covered_distance,
    get_endpoint_distances,
    deduplicate_tickets,
)
from railtally.sources.partitions import (
    aggregate_by_key,
    crowded,
    repartition_by_key,
    estimate_task_count,
)
from railtally.sources.railway import Railway
from railtally.sources.schemas import SEAT_KEY, SPAN_COLUMNS


def _explode_wagon_positions(trains: DataFrame) -> DataFrame:
    wagon_positions = posexplode("wagons_ids").alias("wagon_number", "wagon_id")
    zero_based = trains.select(
        col("id").alias("train_id"), "wagons_ids", wagon_positions
    )
    return zero_based.withColumn("wagon_number", col("wagon_number") + 1)


def train_consist(db: Railway) -> DataFrame:
    """Return one row per position in each train's wagon list, left-joined to the wagon's columns."""
    wagons = db.wagons.withColumnRenamed("id", "wagon_id")
    return (
        _explode_wagon_positions(db.trains)
        .drop("wagons_ids")
        .join(wagons, "wagon_id", "left")
    )


def find_consist_errors(db: Railway) -> DataFrame:
    """Return wagon list positions with a null, unknown or duplicate wagon id."""
    known_wagons = db.wagons.select(
        col("id").alias("wagon_id"), lit(True).alias("known")
    )
    reason = first_matching_reason(
        missing_wagon=isnull("wagon_id"),
        unknown_wagon=isnull("known"),
        repeated_wagon=array_position("wagons_ids", col("wagon_id"))
        < col("wagon_number"),
    )
    return (
        _explode_wagon_positions(db.trains)
        .join(known_wagons, "wagon_id", "left")
        .select("train_id", "wagon_number", "wagon_id", reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def with_seat_count(rides: DataFrame, db: Railway) -> DataFrame:
    """Add the train's capacity as ``seats``; unknown trains, wagons and capacities count as 0."""
    capacities = (
        train_consist(db)
        .where(col("max_seat_number") > 0)
        .groupBy("train_id")
        .agg(F.sum("max_seat_number").alias("seats"))
    )
    return splittable_join(rides, capacities, "train_id", "left").fillna({"seats": 0})


def _explode_seats(rides: DataFrame, db: Railway, stride: int = 1) -> DataFrame:
    wagons = rides.join(train_consist(db), "train_id")
    seats = expand_range(wagons, "seat_number", 1, col("max_seat_number"), stride)
    return seats.withColumn("seat_number", col("seat_number").cast("int"))


def seat_inventory(db: Railway, stride: int = 1) -> DataFrame:
    """Return seats 1, 1 + stride, ... for every wagon of every ride."""
    return _explode_seats(db.ride_info, db, stride).select(*SEAT_KEY)


def with_on_board_count(
    legs: DataFrame,
    spans: DataFrame,
    key: str,
    num_partitions: int | None = None,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Add ``on_board``, the number of ticket spans covering each ``leg_no`` of a ride or route.

    Each span emits +1 at its start and -1 at its end. These deltas are summed per stop before the
    running total, so the window size depends on stops rather than tickets. Both steps use
    ``num_partitions``; spans matching ``is_hot_key`` are pre-aggregated before the shuffle.
    """
    endpoints = explode_rows(["start_station_order", 1], ["end_station_order", -1])
    events = spans.where(covers_any_leg() & isnotnull(key)).select(
        key, endpoints.alias("leg_no", "change")
    )
    deltas = aggregate_by_key(
        events,
        [key, "leg_no"],
        [F.sum("change").alias("change")],
        num_partitions,
        is_hot_key,
    )
    on_board = F.sum("change").over(Window.partitionBy(key).orderBy("leg_no"))
    return (
        repartition_by_key(
            legs.unionByName(deltas, allowMissingColumns=True), num_partitions, key
        )
        .withColumn("on_board", coalesce_zero(on_board))
        .where(col("change").isNull())
        .drop("change")
    )


def leg_occupancy(db: Railway) -> DataFrame:
    """Return the passenger count, seat capacity and load factor for every leg of every ride."""
    last_leg = col("count_stations").cast("long") - 1
    legs = expand_range(
        with_seat_count(rides_with_station_count(db), db), "leg_no", 1, last_leg
    ).select("ride_id", col("leg_no").cast("int"), "seats")
    spans = deduplicate_tickets(db.tickets, "ride_id", *SPAN_COLUMNS)
    num_partitions = estimate_task_count(db.tickets)
    is_hot_key = crowded(db.tickets, num_partitions, "ride_id")
    return with_on_board_count(
        legs, spans, "ride_id", num_partitions, is_hot_key
    ).select(
        "ride_id",
        "leg_no",
        "on_board",
        "seats",
        try_divide("on_board", "seats").alias("load_factor"),
    )


def route_load_factor(db: Railway) -> DataFrame:
    """Compute passenger-km sold over seat-km offered for each route that has stops and rides."""
    offered = (
        with_seat_count(db.ride_info, db)
        .groupBy("route_id")
        .agg(count("*").alias("rides"), F.sum("seats").alias("seats"))
        .join(route_lengths(db.routes), "route_id")
        .select("route_id", "rides", (col("seats") * col("length")).alias("seat_km"))
    )
    sold = (
        deduplicate_tickets(
            db.tickets.where(covers_any_leg()), "ride_id", *SPAN_COLUMNS
        )
        .join(db.ride_info, "ride_id")
        .groupBy("route_id", *SPAN_COLUMNS)
        .count()
        .join(
            get_endpoint_distances(db.routes, "start"),
            ["route_id", "start_station_order"],
        )
        .join(
            get_endpoint_distances(db.routes, "end"), ["route_id", "end_station_order"]
        )
        .groupBy("route_id")
        .agg(F.sum(col("count") * covered_distance()).alias("passenger_km"))
    )
    return (
        offered.join(sold, "route_id", "left")
        .withColumn("passenger_km", coalesce_zero("passenger_km"))
        .withColumn("load_factor", try_divide("passenger_km", "seat_km"))
    )


def free_seat_stretches(db: Railway) -> DataFrame:
    """Return each maximal interval of a ride over which a seat is unsold.

    Every seat gets a sentinel span at the last stop. With a seat's spans sorted by start, there is
    a gap wherever a span starts after the maximum end of all preceding spans.
    """
    sold_spans = (
        db.tickets.where(covers_any_leg())
        .dropna(subset=SEAT_KEY)
        .groupBy(*SEAT_KEY, col("start_station_order").alias("start"))
        .agg(F.max("end_station_order").alias("end"))
    )
    last_stop = col("count_stations")
    sentinels = _explode_seats(
        rides_with_station_count(db).where(last_stop >= 2), db
    ).select(*SEAT_KEY, last_stop, last_stop.alias("start"), last_stop.alias("end"))
    seat_window = Window.partitionBy(*SEAT_KEY).orderBy("start")
    preceding_window = seat_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = seat_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sentinels.unionByName(sold_spans, allowMissingColumns=True)
        .select(
            *SEAT_KEY,
            greatest(F.max("end").over(preceding_window), lit(1)).alias("from_order"),
            col("start").alias("to_order"),
            F.max(last_stop).over(full_window).alias("last_order"),
        )
        .where(col("from_order") < col("to_order"))
        .where(col("to_order") <= col("last_order"))
        .drop("last_order")
    )


def ticket_seat_check(db: Railway) -> DataFrame:
    """Return tickets sold for a wagon or seat that the ride's train lacks, with a ``reason``."""
    trains = db.trains.select(
        col("id").alias("train_id"),
        coalesce_zero(array_size("wagons_ids")).alias("wagon_count"),
    )
    rides = db.ride_info.select("ride_id", "train_id").join(trains, "train_id")
    reason = first_matching_reason(
        unknown_train=isnull("train_id"),
        no_such_wagon=~col("wagon_number").between(1, col("wagon_count")),
        unknown_capacity=isnull("max_seat_number"),
        no_such_seat=~col("seat_number").between(1, col("max_seat_number")),
    )
    return (
        deduplicate_tickets(
            db.tickets.where(col("wagon_number").isNotNull()), *SEAT_KEY
        )
        .join(rides, "ride_id", "left")
        .join(train_consist(db), ["train_id", "wagon_number"], "left")
        .select("ticket_id", *SEAT_KEY, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def _find_double_booking_candidates(reservations: DataFrame) -> DataFrame:
    """Return a superset of the double-booked seats, using a single aggregation.

    Each ticket sets one bit per leg it covers. A seat has no overlap if the number of set bits
    equals the number of legs sold. Spans that do not fit the 64-bit mask set no bits, so their
    seats remain candidates.
    """
    start, end = (col(column).cast("long") for column in SPAN_COLUMNS)
    leg_mask = expr(
        "shiftleft(1L, end_station_order) - shiftleft(1L, start_station_order)"
    )
    covered_mask = bit_or(when((start >= 0) & (end < 63), leg_mask).otherwise(0))
    return (
        reservations.groupBy(*SEAT_KEY)
        .agg((F.sum(end - start) > bit_count(covered_mask)).alias("contested"))
        .where("contested")
    )


def double_booked_seats(tickets: DataFrame) -> DataFrame:
    """Return pairs of tickets that reserve the same seat on overlapping legs of a ride."""
    reservations = deduplicate_tickets(
        tickets.where(covers_any_leg()).dropna(subset=SEAT_KEY),
        *SEAT_KEY,
        *SPAN_COLUMNS,
    )
    candidates = splittable_join(
        reservations,
        _find_double_booking_candidates(reservations),
        SEAT_KEY,
        "left_semi",
    )
    spans = candidates.select("ticket_id", *SEAT_KEY, *SPAN_COLUMNS).toDF(
        "id", *SEAT_KEY, "start", "end"
    )
    return find_overlapping_pairs(spans, SEAT_KEY).select(
        col("first_id").alias("first_ticket_id"),
        col("second_id").alias("second_ticket_id"),
        *SEAT_KEY,
        "overlap_start",
        "overlap_end",
    )
