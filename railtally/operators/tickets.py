"""Enrich tickets with dates, distances and stations.

Tickets are by far the largest table. The stop-level lookup tables are therefore joined together
first, so that tickets take part in as few joins as possible and with as few columns as possible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    map_contains_key,
    try_element_at,
)

from railtally.functions.times import DateLike, truncate_to_day
from railtally.functions.travel import (
    alighting_order,
    boarding_order,
    map_by_station_order,
    covers_any_leg,
)
from railtally.operators.joins import splittable_join
from railtally.operators.routes import route_distances, route_stations
from railtally.sources.partitions import (
    aggregate_by_key,
    crowded,
    repartition_by_key,
    estimate_task_count,
)
from railtally.sources.railway import Railway
from railtally.sources.schemas import SPAN_COLUMNS

START_STOP_KEY = ["ride_id", "start_station_order"]
STATION_PAIR_KEY = ["from_station_id", "to_station_id"]


def deduplicate_tickets(tickets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ticket, with ``ticket_id`` and the given columns.

    Rows sharing an id are identical, so any aggregate returns their values. Heavily duplicated ids
    are pre-aggregated before the shuffle, and grouping by id alone avoids skew from hot rides.
    """
    agg_exprs = [F.max(column).alias(column) for column in columns]
    num_partitions = estimate_task_count(tickets)
    deduplicated = aggregate_by_key(
        tickets,
        ["id"],
        agg_exprs,
        num_partitions,
        crowded(tickets, num_partitions, "id"),
    )
    return deduplicated.withColumnRenamed("id", "ticket_id")


def count_tickets_per_ride(tickets: DataFrame) -> DataFrame:
    """Count the distinct ``tickets`` of each ride, including invalid ones."""
    return tickets.groupBy("ride_id").agg(count_distinct("id").alias("tickets"))


def prefilter_tickets_by_date(
    db: Railway, first: DateLike | None, last: DateLike | None
) -> DataFrame:
    """Return a superset of the tickets in a date range by filtering on its min and max ride id.

    Ride ids tend to increase over time, so a short range reads and shuffles few tickets.
    """
    if first is None and last is None:
        return db.tickets
    stops = db.stops_between(first, last)
    min_ride_id, max_ride_id = stops.agg(F.min("ride_id"), F.max("ride_id")).first()
    return db.tickets.where(col("ride_id").between(min_ride_id, max_ride_id))


def get_start_stop_dates(
    db: Railway, first: DateLike | None = None, last: DateLike | None = None
) -> DataFrame:
    """Return the ticket ``date`` for each stop of a known ride, keyed by ``START_STOP_KEY``.

    A ticket is dated by the planned arrival at its lower-numbered stop, in both directions.
    """
    return (
        db.stops_between(first, last)
        .select(
            "ride_id",
            col("station_order").alias("start_station_order"),
            truncate_to_day("planned_arrival_time").alias("date"),
        )
        .join(db.ride_info.select("ride_id", "route_id", "train_id"), "ride_id")
    )


def get_endpoint_distances(routes: DataFrame, endpoint: str) -> DataFrame:
    """Return route distances for a ticket's ``start`` or ``end``, as ``start_km`` or ``end_km``."""
    return route_distances(routes).toDF(
        "route_id", f"{endpoint}_station_order", f"{endpoint}_km"
    )


def covered_distance() -> Column:
    """Return a ticket's distance; requires :func:`get_endpoint_distances` joined for both ends."""
    return col("end_km") - col("start_km")


def ticket_trips(
    db: Railway,
    *columns: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Return each ticket with its ride, route, train, ``date``, ``distance`` and the given columns.

    A ticket is dropped if its ride is unknown, the timetable lacks its start stop, or the route
    lacks either of its stops. Dates and distances are collected into map columns, one row per ride,
    so the tickets need only a single join.
    """
    distance_map = map_by_station_order(col("sum_distance")).alias("km")
    date_map = map_by_station_order(truncate_to_day("planned_arrival_time")).alias(
        "dates"
    )
    distances_by_route = (
        route_distances(db.routes).groupBy("route_id").agg(distance_map)
    )
    rides = splittable_join(db.ride_info, distances_by_route, "route_id").join(
        db.stops_between(first, last).groupBy("ride_id").agg(date_map), "ride_id"
    )
    tickets = deduplicate_tickets(
        prefilter_tickets_by_date(db, first, last), "ride_id", *SPAN_COLUMNS, *columns
    )
    start, end = map(col, SPAN_COLUMNS)
    return (
        splittable_join(tickets, rides, "ride_id")
        .where(map_contains_key("dates", start))
        .where(map_contains_key("km", start) & map_contains_key("km", end))
        .select(
            *tickets.columns,
            "route_id",
            "train_id",
            try_element_at("dates", start).alias("date"),
            (try_element_at("km", end) - try_element_at("km", start)).alias("distance"),
        )
    )


def directed_tickets(db: Railway, *columns: str) -> DataFrame:
    """Return tickets covering a leg of a known ride, with their boarding and alighting orders."""
    return (
        deduplicate_tickets(
            db.tickets.where(covers_any_leg()), "ride_id", *SPAN_COLUMNS, *columns
        )
        .join(db.ride_info, "ride_id")
        .select(
            "ticket_id",
            "ride_id",
            "route_id",
            boarding_order().alias("boarding_order"),
            alighting_order().alias("alighting_order"),
            *columns,
        )
    )


def with_station_pair(
    trips: DataFrame, routes: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add the stations at the boarding and alighting orders, dropping rows that lack either.

    If ``num_partitions`` is set, a shuffle hash join is used instead of a broadcast, so each task
    holds only its own partition of the stops.
    """
    stations = route_stations(routes)
    for order_col, station_col in zip(
        ("boarding_order", "alighting_order"), STATION_PAIR_KEY
    ):
        join_key = ["route_id", order_col]
        lookup = stations.toDF(*join_key, station_col)
        if num_partitions:
            lookup = repartition_by_key(lookup, num_partitions, *join_key).hint(
                "shuffle_hash"
            )
        trips = repartition_by_key(trips, num_partitions, *join_key).join(
            lookup, join_key
        )
    return trips


def station_flows(db: Railway) -> DataFrame:
    """Count the ``tickets`` for each origin-destination station pair."""
    num_partitions = estimate_task_count(db.tickets)
    span_key = ["route_id", "boarding_order", "alighting_order"]
    span_counts = aggregate_by_key(
        directed_tickets(db), span_key, [count("*").alias("sold")], num_partitions
    )
    pairs = with_station_pair(span_counts, db.routes, num_partitions)
    return aggregate_by_key(
        pairs, STATION_PAIR_KEY, [F.sum("sold").alias("tickets")], num_partitions
    )
