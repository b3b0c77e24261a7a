"""Daily ridership metrics: rides, passengers and passenger-km, with running totals and subtotals."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from railtally.functions.columns import first_matching_reason, to_money, coalesce_zero
from railtally.functions.times import DateLike, truncate_to_day
from railtally.operators.joins import skew_safe_semi_join
from railtally.operators.subtotals import (
    CALENDAR_LEVELS,
    rollup_with_subtotals,
    with_calendar,
)
from railtally.operators.tickets import (
    START_STOP_KEY,
    get_start_stop_dates,
    deduplicate_tickets,
    ticket_trips,
    prefilter_tickets_by_date,
)
from railtally.sources.railway import Railway
from railtally.sources.schemas import SPAN_COLUMNS
from railtally.sources.scratch import materialize

METRICS = ("rides", "passengers", "distance")

_RESET_COLUMNS = {"quarter": ["year", "quarter"], "year": ["year"], None: []}


def sum_metrics() -> list[Column]:
    """Return a sum expression for each metric, aliased to the metric's name."""
    return [F.sum(metric).alias(metric) for metric in METRICS]


def _with_running_totals(df: DataFrame, period_window: WindowSpec) -> DataFrame:
    running_window = period_window.orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {metric: F.sum(metric).over(running_window) for metric in METRICS}
    )


def ride_day_traffic(
    db: Railway, first: DateLike | None = None, last: DateLike | None = None
) -> DataFrame:
    """Return ``passengers`` (ticket count) and total ``distance`` per ride and date."""
    return (
        ticket_trips(db, first=first, last=last)
        .groupBy("date", "ride_id")
        .agg(count("*").alias("passengers"), F.sum("distance").alias("distance"))
    )


def daily_traffic(
    db: Railway, first: DateLike | None = None, last: DateLike | None = None
) -> DataFrame:
    """Return metrics for each date with tickets. Without a range, undated tickets share one row."""
    return aggregate_daily_traffic(ride_day_traffic(db, first, last))


def aggregate_daily_traffic(ride_traffic: DataFrame) -> DataFrame:
    """Aggregate ``passengers`` and ``distance`` per ride and date into daily metrics."""
    daily = ride_traffic.withColumn("rides", lit(1)).groupBy("date").agg(*sum_metrics())
    return with_calendar(daily).select("date", "quarter", "year", *METRICS)


def daily_ticket_counts(db: Railway, first: DateLike, last: DateLike) -> DataFrame:
    """Count rides and passengers per date, sorted by date, including off-route tickets."""
    return (
        deduplicate_tickets(prefilter_tickets_by_date(db, first, last), *START_STOP_KEY)
        .groupBy(*START_STOP_KEY)
        .count()
        .join(get_start_stop_dates(db, first, last), START_STOP_KEY)
        .groupBy("date")
        .agg(
            count_distinct("ride_id").alias("rides"), F.sum("count").alias("passengers")
        )
        .orderBy("date")
    )


def running_totals(
    daily: DataFrame, reset: Literal["quarter", "year"] | None = "quarter"
) -> DataFrame:
    """Compute running totals of daily metrics, resetting each quarter, each year or never.

    The window holds one row per date, regardless of ticket volume.
    """
    return _with_running_totals(daily, Window.partitionBy(*_RESET_COLUMNS[reset]))


def traffic_report(daily: DataFrame) -> DataFrame:
    """Return quarter-to-date metrics for each day, with quarter, year and grand totals.

    Totals are sums of the daily metrics, so a ride with tickets on two dates counts twice.
    """
    rolled_up = rollup_with_subtotals(daily, CALENDAR_LEVELS, *sum_metrics())
    # Each subtotal is the only row in its window partition, so only day rows accumulate.
    report = _with_running_totals(
        rolled_up, Window.partitionBy("level", "year", "quarter")
    )
    return report.select("level", "date", "quarter", "year", *METRICS)


def period_totals(daily: DataFrame) -> DataFrame:
    """Roll up daily metrics into quarter, year and grand totals."""
    totals = rollup_with_subtotals(
        daily, {"year": "year", "quarter": "quarter"}, *sum_metrics()
    )
    return totals.select("level", "quarter", "year", *METRICS)


def top_routes_per_quarter(db: Railway, top_n: int) -> DataFrame:
    """Return each quarter's ``top_n`` routes by passenger-km, with their share of its total."""
    quarter_key = ["year", "quarter"]
    route_totals = (
        with_calendar(ticket_trips(db))
        .dropna(subset=["date"])
        .groupBy(*quarter_key, "route_id")
        .agg(count("*").alias("passengers"), F.sum("distance").alias("distance"))
    )
    rank_order = [desc("distance"), asc("route_id")]
    # Two-stage top-N: rank within hash buckets, then rank the remaining candidates per quarter.
    # The quarter total is the sum of the bucket totals, read from each bucket's top row.
    bucket_window = Window.partitionBy(
        *quarter_key, pmod(xxhash64("route_id"), lit(256))
    )
    quarter_window = Window.partitionBy(*quarter_key)
    candidates = route_totals.withColumns(
        {
            "heat_place": row_number().over(bucket_window.orderBy(*rank_order)),
            "heat_distance": F.sum("distance").over(bucket_window),
        }
    ).where(col("heat_place") <= top_n)
    quarter_distance = F.sum(when(col("heat_place") == 1, col("heat_distance"))).over(
        quarter_window
    )
    return candidates.select(
        *quarter_key,
        row_number().over(quarter_window.orderBy(*rank_order)).alias("place"),
        "route_id",
        "passengers",
        "distance",
        try_divide("distance", quarter_distance).alias("share"),
    ).where(col("place") <= top_n)


def report_reconciliation(db: Railway) -> DataFrame:
    """Sum tickets and revenue by date and ``outcome``: counted in reports, or why excluded."""

    def get_route_stops(endpoint: str) -> DataFrame:
        station_order = col("station_order").alias(f"{endpoint}_station_order")
        return db.routes.select(
            "route_id", station_order, lit(True).alias(f"has_{endpoint}")
        )

    rides = db.ride_info.select("ride_id", "route_id", lit(True).alias("has_ride"))
    stops = db.timetable.select(
        "ride_id",
        col("station_order").alias("start_station_order"),
        truncate_to_day("planned_arrival_time").alias("stop_date"),
        lit(True).alias("has_stop"),
    )
    outcome = first_matching_reason(
        no_ride=isnull("has_ride"),
        no_timetable_stop=isnull("has_stop"),
        no_route_stop=isnull("has_start") | isnull("has_end"),
        counted=lit(True),
    )
    return (
        deduplicate_tickets(db.tickets, "ride_id", *SPAN_COLUMNS, "price")
        .join(rides, "ride_id", "left")
        .join(stops, START_STOP_KEY, "left")
        .join(get_route_stops("start"), ["route_id", "start_station_order"], "left")
        .join(get_route_stops("end"), ["route_id", "end_station_order"], "left")
        .groupBy(
            when(col("has_ride"), col("stop_date")).alias("date"),
            outcome.alias("outcome"),
        )
        .agg(count("*").alias("tickets"), to_money(F.sum("price")).alias("revenue"))
    )


def traffic_corrections(
    daily: DataFrame, db: Railway, new_timetable: DataFrame, changed_stops: DataFrame
) -> DataFrame:
    """Return the old and new metrics for each date affected by a timetable change.

    ``daily`` is the traffic under ``db.timetable``. Every metric is additive over rides, so only
    rides with ``changed_stops`` are recomputed: their old values are subtracted and new ones added.
    """
    rides = materialize(skew_safe_semi_join(db.ride_info, changed_stops, "ride_id"))
    tickets = materialize(db.tickets.join(rides, "ride_id", "left_semi"))
    affected_db = db.replace(ride_info=rides, tickets=tickets)

    def with_weights(df: DataFrame, old: int, new: int) -> DataFrame:
        return df.select("date", *METRICS, lit(old).alias("old"), lit(new).alias("new"))

    def get_metric_columns(version: str) -> list[str]:
        return [f"{version}_{metric}" for metric in METRICS]

    weighted_sums = [
        coalesce_zero(F.sum(col(metric) * col(version))).alias(f"{version}_{metric}")
        for version in ("old", "new")
        for metric in METRICS
    ]
    return (
        with_weights(daily, old=1, new=1)
        .union(with_weights(daily_traffic(affected_db), old=0, new=-1))
        .union(
            with_weights(
                daily_traffic(affected_db.replace(timetable=new_timetable)),
                old=0,
                new=1,
            )
        )
        .where(col("date").isNotNull())
        .groupBy("date")
        .agg(*weighted_sums)
        .where(array(*get_metric_columns("old")) != array(*get_metric_columns("new")))
    )


def apply_corrections(daily: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrected dates into the daily traffic, removing those left with no passengers."""
    corrected = corrections.where(col("new_passengers") > 0).select(
        "date", *[col(f"new_{metric}").alias(metric) for metric in METRICS]
    )
    return daily.join(corrections, "date", "left_anti").unionByName(
        with_calendar(corrected)
    )
