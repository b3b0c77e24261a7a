"""Delay metrics for routes, rides, stations and passengers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    percentile_approx,
    try_divide,
    when,
)

from railtally.functions.columns import holds, to_money
from railtally.functions.times import SECOND_US, truncate_to_day, truncate_to_month
from railtally.functions.travel import ON_TIME_SECONDS, arrival_delay, arrival_delay_us
from railtally.operators.ordering import SplitWindow, total
from railtally.operators.rides import (
    at_next_stop,
    ride_stops,
    consecutive_stop_group_id,
    station_stops,
)
from railtally.operators.tickets import directed_tickets
from railtally.sources.railway import Railway
from railtally.sources.schemas import STOP_KEY

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Bounds the rank error of a quantile by 1 / 2000.
_QUANTILE_ACCURACY = 2000


def route_punctuality(db: Railway) -> DataFrame:
    """Return the on-time share and the mean, median and maximum arrival delay per route and month.

    The median is exact, but no task has to hold all of a group's delays. They are aggregated into a
    histogram, where a value is a middle value if its count is at least the absolute difference
    between the counts below and above it.
    """
    group_key = ["route_id", "month"]
    histogram = (
        ride_stops(db)
        .select(
            "route_id",
            truncate_to_month("planned_arrival_time").alias("month"),
            arrival_delay(),
        )
        .toDF(*group_key, "delay")
        .dropna(subset=group_key)
        .groupBy(*group_key, "delay")
        .agg(count("*").alias("stops"), count("delay").alias("measured"))
    )
    delay_window = SplitWindow(group_key, ["delay"])
    ranked = delay_window.before(delay_window.split(histogram), below=total("measured"))
    ranked = delay_window.after(ranked, above=total("measured"))

    delay = col("delay")
    measured_count = col("measured")
    on_time_count = when(delay <= ON_TIME_SECONDS, measured_count).otherwise(0)
    is_middle_value = F.abs(col("below") - col("above")) <= measured_count
    return ranked.groupBy(*group_key).agg(
        F.sum("stops").alias("stops"),
        F.sum(measured_count).alias("measured"),
        try_divide(F.sum(on_time_count), F.sum(measured_count)).alias("on_time_share"),
        try_divide(F.sum(delay * measured_count), F.sum(measured_count)).alias(
            "mean_delay"
        ),
        avg(when(is_middle_value, delay)).alias("median_delay"),
        F.max(delay).alias("max_delay"),
    )


def delay_episodes(db: Railway) -> DataFrame:
    """Return each ride's maximal runs of late stops, and whether the next stop was on time."""
    return (
        ride_stops(db)
        .withColumn("delay", arrival_delay())
        .withColumn("next_on_time", holds(at_next_stop("delay") <= ON_TIME_SECONDS))
        .where(col("delay") > ON_TIME_SECONDS)
        .withColumn("run", consecutive_stop_group_id())
        .groupBy("ride_id", "run")
        .agg(
            min_by("station_order", "position").alias("first_order"),
            max_by("station_order", "position").alias("last_order"),
            count("*").alias("stops"),
            F.max("delay").alias("max_delay"),
            F.max("next_on_time").alias("recovered"),
        )
        .drop("run")
    )


def approx_delay_percentiles(db: Railway) -> DataFrame:
    """Estimate the median and tail arrival delays per station using mergeable quantile sketches."""
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return (
        station_stops(db)
        .withColumn("delay", arrival_delay())
        .where(col("delay").isNotNull())
        .groupBy("station_id")
        .agg(count("*").alias("measured"), quantiles.alias("quantiles"))
        .select("station_id", "measured", *quantile_columns)
    )


def passenger_delay_totals(db: Railway) -> DataFrame:
    """Return daily passenger delay totals, measured at each passenger's alighting stop."""
    arrivals = db.timetable.select(
        *STOP_KEY,
        truncate_to_day("planned_arrival_time").alias("date"),
        arrival_delay_us().alias("delay_us"),
    ).where(col("delay_us").isNotNull())
    is_late = col("delay_us") > ON_TIME_SECONDS * SECOND_US
    # Sum as double: whole microseconds stay exact up to 2**53, and there is no bigint overflow.
    lost_us = greatest("delay_us", lit(0)).cast("double")
    return (
        directed_tickets(db, "price")
        .withColumnRenamed("alighting_order", "station_order")
        .join(arrivals, STOP_KEY)
        .groupBy("date")
        .agg(
            count("*").alias("passengers"),
            count_if(is_late).alias("late_passengers"),
            (F.sum(lost_us) / SECOND_US).alias("lost_seconds"),
            to_money(F.sum(when(is_late, col("price")))).alias("late_revenue"),
        )
    )
