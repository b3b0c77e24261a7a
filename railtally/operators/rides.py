"""Shared joins and window expressions over rides and their stops, stations and routes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, when

from railtally.functions.columns import ColumnOrName
from railtally.functions.travel import travel_position
from railtally.operators.routes import route_stations
from railtally.sources.railway import Railway


def ride_stops(db: Railway) -> DataFrame:
    """Return timetable rows of known rides, with the ride's columns and the travel ``position``."""
    return db.timetable.join(db.ride_info, "ride_id").withColumn(
        "position", travel_position()
    )


def station_stops(db: Railway) -> DataFrame:
    """Return :func:`ride_stops` with ``station_id``, dropping stops that have no station."""
    return ride_stops(db).join(route_stations(db.routes), ["route_id", "station_order"])


def rides_with_station_count(db: Railway) -> DataFrame:
    """Return rides on a registered route, with that route's ``count_stations``."""
    return db.ride_info.join(db.routes_info, "route_id")


def ride_periods(db: Railway) -> DataFrame:
    """Return rides that have a positive duration, with their planned ``start`` and ``end``."""
    return (
        db.timetable.groupBy("ride_id")
        .agg(
            F.min("planned_arrival_time").alias("start"),
            F.max("planned_departure_time").alias("end"),
        )
        .where(col("start") < col("end"))
        .join(db.ride_info, "ride_id")
    )


def ride_window() -> WindowSpec:
    """Return a window partitioned by ride and ordered by travel position."""
    return Window.partitionBy("ride_id").orderBy("position")


def at_previous_stop(column: ColumnOrName) -> Column:
    """Return ``column`` at the ride's adjacent previous stop, or null if that stop is missing."""
    is_adjacent = lag("position").over(ride_window()) == col("position") - 1
    return when(is_adjacent, lag(column).over(ride_window()))


def at_next_stop(column: ColumnOrName) -> Column:
    """Return ``column`` at the ride's adjacent next stop, or null if that stop is missing."""
    is_adjacent = lead("position").over(ride_window()) == col("position") + 1
    return when(is_adjacent, lead(column).over(ride_window()))


def arrives_before_previous_departure() -> Column:
    """Return whether a stop's planned arrival precedes the previous stop's planned departure."""
    return col("planned_arrival_time") < at_previous_stop("planned_departure_time")


def consecutive_stop_group_id() -> Column:
    """Return an id for each run of consecutive stops within a ride (gaps and islands)."""
    return col("position") - row_number().over(ride_window())
