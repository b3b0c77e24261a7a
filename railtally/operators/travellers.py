"""Passenger-level operators: travel summaries, journeys and duplicate record detection."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    translate,
    trim,
    when,
)

from railtally.functions.columns import holds, to_money, coalesce_zero, integer_divide
from railtally.functions.passports import get_json_string_field
from railtally.functions.times import HOUR_US, MINUTE_US, epoch_micros, micros_between
from railtally.functions.travel import covers_any_leg, is_reverse
from railtally.operators.graphs import connected_components
from railtally.operators.joins import splittable_join
from railtally.operators.rides import station_stops
from railtally.operators.tickets import deduplicate_tickets, ticket_trips
from railtally.sources.railway import Railway
from railtally.sources.schemas import SPAN_COLUMNS
from railtally.sources.scratch import materialize

# Columns that a ticket chain takes from its first and last ticket, respectively.
_CHAIN_START_COLUMNS = (
    "first_ticket_id",
    "first_ride_id",
    "from_station_id",
    "departure_time",
    "hour",
)
_CHAIN_END_COLUMNS = ("last_ride_id", "to_station_id", "arrival_time")


def passenger_travel_summary(db: Railway) -> DataFrame:
    """Summarize tickets, rides, distance, spending, travel dates and top route per passenger.

    Tickets are aggregated per ride, then per route, and finally per passenger to mitigate skew: an
    account that holds a large share of all tickets is spread over many tasks.
    """
    per_route = (
        ticket_trips(db, "passenger_id", "price")
        .where(col("passenger_id").isNotNull())
        .groupBy("passenger_id", "route_id")
        .agg(
            count("*").alias("tickets"),
            count_distinct("ride_id").alias("rides"),
            F.sum("distance").alias("distance"),
            F.sum("price").alias("spent"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    metric_columns = ("tickets", "rides", "distance")
    per_passenger = per_route.groupBy("passenger_id").agg(
        *[F.sum(name).alias(name) for name in (*metric_columns, "spent")],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        min_by("route_id", struct(-col("tickets"), "route_id")).alias("top_route_id"),
    )
    return (
        db.passengers.select("passenger_id", "email")
        .distinct()
        .join(per_passenger, "passenger_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in metric_columns}
            | {"spent": to_money("spent")}
        )
    )


def _build_single_ticket_chains(db: Railway) -> DataFrame:
    """Build a single-ticket chain for each ticket with a known passenger, stations and times."""
    stop_struct = struct("station_id", "planned_arrival_time", "planned_departure_time")
    stops = station_stops(db).select(
        "ride_id", "station_order", stop_struct, "direction"
    )
    start_stops = stops.toDF("ride_id", "start_station_order", "start", "direction")
    end_stops = stops.drop("direction").toDF("ride_id", "end_station_order", "end")
    boarding = when(is_reverse(), col("end")).otherwise(col("start"))
    alighting = when(is_reverse(), col("start")).otherwise(col("end"))
    return (
        deduplicate_tickets(
            db.tickets.where(covers_any_leg()), "ride_id", *SPAN_COLUMNS, "passenger_id"
        )
        .where(col("passenger_id").isNotNull())
        .join(start_stops, ["ride_id", "start_station_order"])
        .join(end_stops, ["ride_id", "end_station_order"])
        .select(
            "passenger_id",
            col("ticket_id").alias("first_ticket_id"),
            col("ride_id").alias("first_ride_id"),
            col("ride_id").alias("last_ride_id"),
            boarding["station_id"].alias("from_station_id"),
            alighting["station_id"].alias("to_station_id"),
            boarding["planned_departure_time"].alias("departure_time"),
            alighting["planned_arrival_time"].alias("arrival_time"),
            lit(1).alias("tickets"),
        )
        .dropna()
        .withColumn(
            "hour", integer_divide(epoch_micros("departure_time"), lit(HOUR_US))
        )
    )


def _merge_chains(chains: DataFrame, max_wait_minutes: int) -> DataFrame:
    """Merge each ``linkable`` chain into the previous one if it continues that journey.

    Chains are partitioned by passenger and ``part``. The ``opens`` and ``closes`` columns flag the
    first and last merged chain of each partition.
    """
    window = Window.partitionBy("passenger_id", "part").orderBy(
        "departure_time", "first_ticket_id"
    )
    wait_us = micros_between(lag("arrival_time").over(window), "departure_time")
    continues_previous = (
        col("linkable")
        & (col("first_ride_id") != lag("last_ride_id").over(window))
        & (col("from_station_id") == lag("to_station_id").over(window))
        & wait_us.between(0, max_wait_minutes * MINUTE_US)
    )
    return (
        chains.withColumns(
            {
                "turn": row_number().over(window),
                "is_last": lead("first_ticket_id").over(window).isNull(),
                "is_start": ~holds(continues_previous),
            }
        )
        .withColumn("chain", count_if("is_start").over(window))
        .groupBy("passenger_id", "part", "chain")
        .agg(
            *[min_by(name, "turn").alias(name) for name in _CHAIN_START_COLUMNS],
            *[max_by(name, "turn").alias(name) for name in _CHAIN_END_COLUMNS],
            F.sum("tickets").alias("tickets"),
            (F.min("turn") == 1).alias("opens"),
            F.max("is_last").alias("closes"),
        )
    )


def passenger_journeys(db: Railway, max_wait_minutes: int = 120) -> DataFrame:
    """Sessionize each passenger's tickets into journeys, ordered by departure time.

    A ticket continues the previous one if it boards a different ride at the station where that one
    ends, within ``max_wait_minutes``. Tickets are first chained within each departure hour. Only
    the first and last chain of an hour can extend into another hour, so the second pass compares
    only those. This keeps a high-volume shared account from being processed by a single task.
    """
    tickets = _build_single_ticket_chains(db).withColumns(
        {"part": col("hour"), "linkable": lit(True)}
    )
    hourly_chains = _merge_chains(tickets, max_wait_minutes)
    interior_chain_hour = when(~col("opens") & ~col("closes"), col("hour"))
    second_pass_chains = hourly_chains.withColumns(
        {"part": interior_chain_hour, "linkable": col("opens")}
    )
    return _merge_chains(second_pass_chains, max_wait_minutes).select(
        "first_ticket_id",
        "passenger_id",
        "from_station_id",
        "to_station_id",
        "departure_time",
        "arrival_time",
        "tickets",
    )


def _normalize_text(text: Column) -> Column:
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def duplicate_passengers(passengers: DataFrame) -> DataFrame:
    """Cluster passenger records that are transitively linked by a shared passport or email.

    Each record is linked to the lowest id with the same value, so a value shared by n records
    produces n edges rather than one per pair.
    """
    passport = get_json_string_field("passport_info", "passport")
    records = materialize(
        passengers.select(
            "passenger_id",
            _normalize_text(passport).alias("passport"),
            _normalize_text(col("email")).alias("email"),
        ).distinct()
    )
    identifiers = records.select(
        col("passenger_id").alias("a"),
        posexplode(array("passport", "email")).alias("kind", "mark"),
    ).where(col("mark") != "")
    shared_identifiers = (
        identifiers.groupBy("kind", "mark")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = splittable_join(identifiers, shared_identifiers, ["kind", "mark"]).select(
        "a", "b"
    )
    components = connected_components(
        records.select(col("passenger_id").alias("node")), edges
    )
    return components.toDF("passenger_id", "person_id", "records")
