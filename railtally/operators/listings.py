"""Human-readable listings: departure boards, passenger manifests and the ride directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_entries,
    nth_value,
    reverse,
    row_number,
    sort_array,
    struct,
    try_element_at,
)

from railtally.functions.columns import coalesce_zero, integer_divide
from railtally.functions.passports import get_json_string_field
from railtally.functions.times import truncate_to_day, truncate_to_month
from railtally.functions.travel import (
    alighting_order,
    boarding_order,
    covers_any_leg,
    travel_step,
)
from railtally.operators.joins import splittable_join
from railtally.operators.ordering import SplitWindow, total
from railtally.operators.rides import station_stops
from railtally.operators.routes import route_stations
from railtally.operators.tickets import deduplicate_tickets
from railtally.sources.partitions import ranged, estimate_task_count
from railtally.sources.railway import Railway
from railtally.sources.schemas import SEAT_KEY, SPAN_COLUMNS
from railtally.sources.scratch import materialize_measuring


def _with_line_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = SplitWindow(group_by, order_by)
    counted_df = window.before(window.split(df), lines_above=total(lit(1)))
    return counted_df.select(
        *df.columns, (col("lines_above") + 1).cast("int").alias("line_no")
    )


def departure_boards(db: Railway) -> DataFrame:
    """Return each planned departure towards a later station, numbered per station and day."""
    reverse_window = Window.partitionBy("ride_id").orderBy(desc("position"))
    later_stops = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    departures = (
        station_stops(db)
        .select(
            *["ride_id", "station_order", "station_id", "train_id"],
            truncate_to_day("planned_departure_time").alias("date"),
            col("planned_departure_time").alias("departure_time"),
            reverse(collect_list("station_id").over(later_stops)).alias("calls_at"),
            first("station_id").over(later_stops).alias("destination_id"),
            first("planned_arrival_time").over(later_stops).alias("destination_time"),
        )
        .dropna(subset=["departure_time", "destination_id"])
    )
    board_key = ["station_id", "date"]
    trains = db.trains.select(col("id").alias("train_id"), "train_number")
    return (
        _with_line_numbers(
            departures, board_key, ["departure_time", "ride_id", "station_order"]
        )
        .join(trains, "train_id", "left")
        .join(
            db.stations.toDF("destination_id", "destination_name"),
            "destination_id",
            "left",
        )
        .select(
            *[
                "ride_id",
                "station_order",
                *board_key,
                "line_no",
                "departure_time",
                "train_number",
            ],
            *["calls_at", "destination_name", "destination_time"],
        )
        .orderBy(*board_key, "line_no")
    )


def passenger_manifests(db: Railway, page_lines: int = 1 << 18) -> DataFrame:
    """Return each ticket that covers a leg of a known ride, in that ride's manifest order.

    Tickets are shuffled by passenger, then into the range partitions in which they are
    deduplicated, numbered and written. Station names and times are shuffled only once per manifest,
    as a header row. Only manifests longer than ``page_lines`` are first split into pages, each with
    its own header row.
    """
    valid_tickets = db.tickets.where(covers_any_leg() & isnotnull("ride_id"))
    passengers = db.passengers.select(
        "passenger_id",
        get_json_string_field("passport_info", "fullName").alias("full_name"),
        get_json_string_field("passport_info", "passport").alias("passport"),
    )
    headers = _build_itineraries(db).select(
        "ride_id", struct("direction", "names", "times").alias("heading")
    )
    columns = [*SEAT_KEY, *SPAN_COLUMNS, "passenger_id"]
    if (pages := _assign_pages(valid_tickets, db.ride_info, page_lines)) is None:
        page_key, line_offset = ["ride_id"], lit(0)
        tickets = valid_tickets.select(col("id").alias("ticket_id"), *columns)
    else:
        page_key = ["ride_id", "page"]
        line_offset = coalesce_zero("page") * page_lines
        matched = deduplicate_tickets(valid_tickets, *columns).join(
            db.ride_info, "ride_id", "left_semi"
        )
        tickets = matched.join(pages.drop("ride_id"), "ticket_id", "left")
        headers = headers.join(pages.select(*page_key).distinct(), "ride_id", "left")
    enriched = splittable_join(tickets, passengers.distinct(), "passenger_id", "left")

    header_first = Window.partitionBy(*page_key).orderBy(asc_nulls_first("ticket_id"))
    full_page = header_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_ticket = ~lag("ticket_id").over(header_first).eqNullSafe(col("ticket_id"))
    with_headers = (
        ranged(
            enriched.unionByName(headers, allowMissingColumns=True),
            estimate_task_count(valid_tickets),
            *page_key,
        )
        .withColumns(
            {
                "heading": nth_value("heading", 1).over(full_page),
                "listed": is_new_ticket,
            }
        )
        .where(col("listed") & isnotnull("heading"))
        .select(*enriched.columns, "heading.*")
    )
    from_order = boarding_order()
    to_order = alighting_order()
    lines = with_headers.select(
        *[
            "ticket_id",
            *page_key,
            _manifest_sort_key(),
            "passenger_id",
            "full_name",
            "passport",
        ],
        try_element_at("names", from_order).alias("from_station"),
        try_element_at("names", to_order).alias("to_station"),
        try_element_at("times", from_order)["planned_departure_time"].alias(
            "departure_time"
        ),
        try_element_at("times", to_order)["planned_arrival_time"].alias("arrival_time"),
    )
    page_window = Window.partitionBy(*page_key).orderBy("place", "ticket_id")
    line_no = line_offset + row_number().over(page_window)
    return lines.select(
        *["ticket_id", "ride_id", line_no.cast("int").alias("line_no")],
        *[
            "place.wagon_number",
            "place.seat_number",
            "passenger_id",
            "full_name",
            "passport",
        ],
        *["from_station", "to_station", "departure_time", "arrival_time"],
    )


def _manifest_sort_key() -> Column:
    """Return the manifest sort key: wagon and seat (nulls last), then boarding order."""
    return struct(
        isnull("wagon_number").alias("no_wagon"),
        "wagon_number",
        isnull("seat_number").alias("no_seat"),
        "seat_number",
        (boarding_order() * travel_step()).alias("boards_at"),
    ).alias("place")


def _assign_pages(
    tickets: DataFrame, rides: DataFrame, page_lines: int
) -> DataFrame | None:
    """Return each ticket's zero-based ``page`` for multi-page manifests, or None if there are none."""
    ticket_counts = tickets.groupBy("ride_id").count().where(col("count") > page_lines)
    with_direction = ticket_counts.join(rides, "ride_id", "left")
    large_rides, large_ride_count = materialize_measuring(with_direction, count("*"))
    if not large_ride_count:
        return None
    deduplicated = deduplicate_tickets(
        tickets.join(large_rides, "ride_id"), *SEAT_KEY, *SPAN_COLUMNS, "direction"
    )
    with_sort_key = deduplicated.select("ticket_id", "ride_id", _manifest_sort_key())
    page = integer_divide(col("line_no") - 1, lit(page_lines)).alias("page")
    numbered = _with_line_numbers(with_sort_key, ["ride_id"], ["place", "ticket_id"])
    return numbered.select("ticket_id", "ride_id", page)


def _build_itineraries(db: Railway) -> DataFrame:
    """Return each ride with its stops' ``names`` and planned ``times``, keyed by station order."""

    def collect_by_order(value: Column | str, name: str) -> Column:
        return map_from_entries(collect_set(struct("station_order", value))).alias(name)

    stops = route_stations(db.routes).join(
        db.stations.toDF("station_id", "name"), "station_id"
    )
    names = stops.groupBy("route_id").agg(collect_by_order("name", "names"))
    planned_times = struct("planned_arrival_time", "planned_departure_time")
    times = db.timetable.groupBy("ride_id").agg(
        collect_by_order(planned_times, "times")
    )
    return splittable_join(db.ride_info, names, "route_id", "left").join(
        times, "ride_id", "left"
    )


def ride_directory(timetable: DataFrame, tickets: DataFrame) -> DataFrame:
    """Summarize months, arrival times and row counts per ride ID in either table, including null."""
    arrival = col("planned_arrival_time")
    return (
        timetable.select("ride_id", arrival, lit(1).alias("stop"))
        .unionByName(
            tickets.select("ride_id", lit(1).alias("ticket")), allowMissingColumns=True
        )
        .groupBy("ride_id")
        .agg(
            sort_array(collect_set(truncate_to_month(arrival))).alias("months"),
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
            count("stop").alias("stops"),
            (count("stop") - count(arrival)).alias("undated_stops"),
            count("ticket").alias("tickets"),
        )
    )
