"""Column expressions for ride direction, travel order and delays.

A route is stored once but runs in both directions, and ``station_order`` always uses the route's
own numbering. These expressions convert that numbering to the ride's actual order of travel.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, collect_set, map_from_entries, struct, when

from railtally.functions.times import SECOND_US, micros_between

FORWARD = "forward"
REVERSE = "reverse"

# Maximum arrival delay that still counts as on time.
ON_TIME_SECONDS = 300
# Minimum delay that warrants a passenger warning.
SERIOUS_DELAY_SECONDS = 900


def is_reverse() -> Column:
    """Check whether the ride runs from stop n to 1. Any other direction, or null, is forward."""
    return col("direction").eqNullSafe(REVERSE)


def travel_step() -> Column:
    """Return the change in ``station_order`` between consecutive stops of the ride (1 or -1)."""
    return when(is_reverse(), -1).otherwise(1).cast("long")


def travel_position() -> Column:
    """Return a sort key for travel order; adjacent stops differ by exactly 1."""
    return col("station_order") * travel_step()


def reverse_station_order(order_col: str) -> Column:
    """Return the stop's position counted from the opposite end of the route."""
    return col("count_stations") - col(order_col) + 1


def covers_any_leg() -> Column:
    """Check whether a ticket covers at least one leg."""
    return col("start_station_order") < col("end_station_order")


def boarding_order() -> Column:
    """Return the ``station_order`` at which the ticket holder boards."""
    return when(is_reverse(), col("end_station_order")).otherwise(
        col("start_station_order")
    )


def alighting_order() -> Column:
    """Return the ``station_order`` at which the ticket holder alights."""
    return when(is_reverse(), col("start_station_order")).otherwise(
        col("end_station_order")
    )


def map_by_station_order(value: Column) -> Column:
    """Aggregate the stops of a ride or route into a map from ``station_order`` to ``value``."""
    return map_from_entries(collect_set(struct("station_order", value)))


def is_off_schedule() -> Column:
    """Check whether an arrival was late or early; null if either arrival time is null."""
    return col("actual_arrival_time") != col("planned_arrival_time")


def arrival_delay_us() -> Column:
    """Return actual minus planned arrival time in microseconds; null if either is null."""
    return micros_between("planned_arrival_time", "actual_arrival_time")


def arrival_delay() -> Column:
    """Return actual minus planned arrival time in seconds; null if either is null."""
    return arrival_delay_us() / SECOND_US


def departure_delay_seconds() -> Column:
    """Return actual minus planned departure time in seconds; null if either is null."""
    return micros_between("planned_departure_time", "actual_departure_time") / SECOND_US
