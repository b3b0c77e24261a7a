"""Per-ride sales, passenger-hour and traffic metrics, computed from tables bucketed by ride."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    greatest,
    isnotnull,
    map_keys,
    struct,
    try_element_at,
    when,
)

from railtally.functions.columns import to_money, coalesce_zero
from railtally.functions.times import HOUR_US, truncate_to_day, micros_between
from railtally.functions.travel import (
    alighting_order,
    boarding_order,
    map_by_station_order,
    covers_any_leg,
)
from railtally.operators.joins import splittable_join
from railtally.operators.routes import route_distances
from railtally.sources.schemas import SPAN_COLUMNS, STOP_TIME_COLUMNS


def compute_ride_metrics(
    rides: DataFrame,
    timetable: DataFrame,
    tickets: DataFrame,
    crowded: Sequence[int] = (),
) -> DataFrame:
    """Compute the ``tickets`` count, ``revenue`` and passenger hours for each ride.

    ``tickets`` must be deduplicated. A ticket counts toward ``timed_tickets`` if it covers at least
    one leg and has both planned and actual departure and arrival times. Only those tickets
    contribute to ``planned_hours`` and ``actual_hours``, so the two are comparable.

    All joins and aggregations are keyed by ride, so tables bucketed by ride are not shuffled.
    ``crowded`` lists skewed ride IDs, whose tickets are instead aggregated per span across a number
    of tasks that scales with their size.
    """
    return _aggregate_with_skew_split(
        _aggregate_ride_metrics, rides, timetable, tickets, crowded
    )


def compute_daily_ride_metrics(
    rides: DataFrame,
    timetable: DataFrame,
    tickets: DataFrame,
    routes: DataFrame,
    crowded: Sequence[int] = (),
) -> DataFrame:
    """Compute ``passengers`` and ``distance`` per ride and ``date``, as defined by the reports.

    Inputs are as for :func:`compute_ride_metrics`. Route distances are joined to rides before the
    bucketed join, so rides and routes are shuffled, but tickets and timetable rows are not.
    """
    return _aggregate_with_skew_split(
        partial(_aggregate_daily_ride_metrics, routes),
        rides,
        timetable,
        tickets,
        crowded,
    )


def _aggregate_with_skew_split(
    aggregate_fn: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    rides: DataFrame,
    timetable: DataFrame,
    tickets: DataFrame,
    crowded: Sequence[int],
) -> DataFrame:
    if not crowded:
        return aggregate_fn(rides, timetable, tickets)
    is_skewed = col("ride_id").isin(*crowded)
    non_skewed_dfs = [df.where(~is_skewed) for df in (rides, timetable, tickets)]
    # A no-op expression on the key hides bucketing from the planner, so it splits the scan by size.
    unbucketed_tickets = tickets.where(is_skewed).withColumn(
        "ride_id", greatest("ride_id", "ride_id")
    )
    skewed_metrics = aggregate_fn(
        rides.where(is_skewed), timetable.where(is_skewed), unbucketed_tickets
    )
    return aggregate_fn(*non_skewed_dfs).union(skewed_metrics)


def _aggregate_daily_ride_metrics(
    routes: DataFrame, rides: DataFrame, timetable: DataFrame, tickets: DataFrame
) -> DataFrame:
    km_by_stop = map_by_station_order(col("sum_distance")).alias("km")
    date_by_stop = map_by_station_order(truncate_to_day("planned_arrival_time")).alias(
        "dates"
    )
    distances_by_route = route_distances(routes).groupBy("route_id").agg(km_by_stop)
    start, end = map(col, SPAN_COLUMNS)
    distance = try_element_at("km", end) - try_element_at("km", start)
    return (
        tickets.groupBy("ride_id", *SPAN_COLUMNS)
        .agg(count("*").alias("sold"))
        .join(timetable.groupBy("ride_id").agg(date_by_stop), "ride_id")
        .join(splittable_join(rides, distances_by_route, "route_id"), "ride_id")
        .where(array_contains(map_keys("dates"), start) & distance.isNotNull())
        .groupBy(try_element_at("dates", start).alias("date"), "ride_id")
        .agg(
            F.sum("sold").alias("passengers"),
            F.sum(col("sold") * distance).alias("distance"),
        )
    )


def _aggregate_ride_metrics(
    rides: DataFrame, timetable: DataFrame, tickets: DataFrame
) -> DataFrame:
    times_by_stop = map_by_station_order(struct(*STOP_TIME_COLUMNS))
    stops_by_ride = timetable.groupBy("ride_id").agg(times_by_stop.alias("stops"))
    sales_by_span = tickets.groupBy("ride_id", *SPAN_COLUMNS).agg(
        count("*").alias("sold"), F.sum("price").alias("takings")
    )
    timed_count = when(
        covers_any_leg() & isnotnull("planned") & isnotnull("actual"), col("sold")
    )

    def sum_passenger_hours(kind: str) -> Column:
        total_micros = F.sum(
            timed_count.cast("decimal(18,0)") * col(kind).cast("decimal(19,0)")
        )
        return (coalesce_zero(total_micros).cast("double") / HOUR_US).alias(
            f"{kind}_hours"
        )

    return (
        rides.join(stops_by_ride, "ride_id", "left")
        .join(sales_by_span, "ride_id", "left")
        .withColumns({kind: _time_on_board(kind) for kind in ("planned", "actual")})
        .groupBy("ride_id", "route_id", "train_id")
        .agg(
            coalesce_zero(F.sum("sold")).alias("tickets"),
            to_money(F.sum("takings")).alias("revenue"),
            coalesce_zero(F.sum(timed_count)).alias("timed_tickets"),
            sum_passenger_hours("planned"),
            sum_passenger_hours("actual"),
        )
    )


def _time_on_board(kind: str) -> Column:
    boarding_stop = try_element_at("stops", boarding_order())
    alighting_stop = try_element_at("stops", alighting_order())
    return micros_between(
        boarding_stop[f"{kind}_departure_time"], alighting_stop[f"{kind}_arrival_time"]
    )
