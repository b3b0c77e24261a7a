"""Ridership and revenue aggregates by period, station, station pair and track section."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    try_divide,
    when,
)

from railtally.functions.columns import to_money, coalesce_zero, explode_rows
from railtally.functions.times import truncate_to_month
from railtally.functions.travel import covers_any_leg, is_reverse
from railtally.operators.rides import station_stops
from railtally.operators.routes import route_legs
from railtally.operators.seats import with_on_board_count
from railtally.operators.subtotals import (
    CALENDAR_LEVELS,
    rollup_with_subtotals,
    with_calendar,
)
from railtally.operators.tickets import (
    START_STOP_KEY,
    STATION_PAIR_KEY,
    get_start_stop_dates,
    directed_tickets,
    deduplicate_tickets,
    station_flows,
    with_station_pair,
)
from railtally.sources.partitions import (
    aggregate_by_key,
    crowded,
    repartition_by_key,
    estimate_task_count,
)
from railtally.sources.railway import Railway
from railtally.sources.schemas import SPAN_COLUMNS, STOP_KEY
from railtally.sources.scratch import materialize_measuring

# HyperLogLog sketches with 2**14 registers have a 0.8% standard error and take 16 KB per day.
_SKETCH_PRECISION = 14


def revenue_rollup(db: Railway) -> DataFrame:
    """Roll up ticket count, revenue and mean price by year, quarter and train category."""
    categories = db.trains.select(col("id").alias("train_id"), "category_id")
    start_stops = (
        get_start_stop_dates(db)
        .where(col("date").isNotNull())
        .join(categories, "train_id", "left")
    )
    sales = (
        deduplicate_tickets(db.tickets, *START_STOP_KEY, "price")
        .groupBy(*START_STOP_KEY)
        .agg(
            count("*").alias("sold"),
            count("price").alias("priced"),
            F.sum("price").alias("takings"),
        )
    )
    return rollup_with_subtotals(
        with_calendar(sales.join(start_stops, START_STOP_KEY)),
        {"year": "year", "quarter": "quarter", "category": "category_id"},
        coalesce_zero(F.sum("sold")).alias("tickets"),
        to_money(F.sum("takings")).alias("revenue"),
        try_divide(F.sum("takings").cast("double"), F.sum("priced")).alias(
            "mean_price"
        ),
    ).select(
        "level", "year", "quarter", "category_id", "tickets", "revenue", "mean_price"
    )


def approx_distinct_travellers(db: Railway) -> DataFrame:
    """Estimate the number of distinct passengers per day, quarter and year, and overall.

    Builds one HyperLogLog sketch per day and merges the daily sketches for longer periods.
    """
    daily_sketches = (
        db.tickets.select(*START_STOP_KEY, "passenger_id")
        .dropna()
        .join(get_start_stop_dates(db).where(col("date").isNotNull()), START_STOP_KEY)
        .groupBy("date")
        .agg(hll_sketch_agg("passenger_id", _SKETCH_PRECISION).alias("sketch"))
    )
    travellers = coalesce_zero(hll_sketch_estimate(hll_union_agg("sketch"))).alias(
        "travellers"
    )
    periods = rollup_with_subtotals(
        with_calendar(daily_sketches), CALENDAR_LEVELS, travellers
    )
    return periods.select("level", "date", "quarter", "year", "travellers")


def station_boardings(db: Railway) -> DataFrame:
    """Count boardings and alightings per station and month."""
    endpoints = explode_rows(["start_station_order", 1, 0], ["end_station_order", 0, 1])
    num_tasks = estimate_task_count(db.tickets, db.timetable)
    spans = deduplicate_tickets(
        db.tickets.where(covers_any_leg()), "ride_id", *SPAN_COLUMNS
    )
    per_stop = aggregate_by_key(
        spans.select("ride_id", endpoints.alias("station_order", "starts", "ends")),
        STOP_KEY,
        [F.sum("starts").alias("starts"), F.sum("ends").alias("ends")],
        num_tasks,
        crowded(db.tickets, num_tasks, "ride_id"),
    )
    boardings = when(is_reverse(), col("ends")).otherwise(col("starts"))
    alightings = when(is_reverse(), col("starts")).otherwise(col("ends"))
    zero = lit(0).cast("long")
    movements = explode_rows(
        [truncate_to_month("planned_departure_time"), boardings, zero],
        [truncate_to_month("planned_arrival_time"), zero, alightings],
    )
    dated_movements = (
        per_stop.join(
            repartition_by_key(station_stops(db), num_tasks, *STOP_KEY), STOP_KEY
        )
        .select("station_id", movements.alias("month", "on", "off"))
        .where(col("month").isNotNull() & (col("on") + col("off") > 0))
    )
    aggs = [F.sum("on").alias("boardings"), F.sum("off").alias("alightings")]
    return aggregate_by_key(dated_movements, ["station_id", "month"], aggs, num_tasks)


def origin_destination_matrix(db: Railway) -> DataFrame:
    """Return ticket count, distinct travellers and revenue for each ordered station pair."""
    num_tasks = estimate_task_count(db.tickets)
    trips = with_station_pair(
        directed_tickets(db, "passenger_id", "price"), db.routes, num_tasks
    )
    sales_aggs = [count("*").alias("sold"), F.sum("price").alias("takings")]
    per_traveller = aggregate_by_key(
        trips, [*STATION_PAIR_KEY, "passenger_id"], sales_aggs, num_tasks
    )
    pair_aggs = [
        coalesce_zero(F.sum("sold")).alias("tickets"),
        count("passenger_id").alias("travellers"),
        to_money(F.sum("takings")).alias("revenue"),
    ]
    return aggregate_by_key(per_traveller, STATION_PAIR_KEY, pair_aggs, num_tasks)


def frequent_station_pairs(db: Railway, min_share: float) -> DataFrame:
    """Return the ordered station pairs that account for more than ``min_share`` of all tickets.

    Tickets are pre-aggregated to one row per route and span before the station lookup. At that size
    a sketch would be no cheaper, so the counts are exact.
    """
    flows, total_tickets = materialize_measuring(
        station_flows(db), coalesce_zero(F.sum("tickets"))
    )
    return flows.where(col("tickets") > min_share * total_tickets)


def track_section_traffic(db: Railway) -> DataFrame:
    """Count the routes, rides and passengers on each track section, combining both directions."""
    rides = db.ride_info.select("ride_id", "route_id")
    spans = deduplicate_tickets(db.tickets, "ride_id", *SPAN_COLUMNS).join(
        rides, "ride_id"
    )
    return (
        with_on_board_count(route_legs(db.routes), spans, "route_id")
        .join(rides.groupBy("route_id").count(), "route_id", "left")
        .groupBy(
            least(*STATION_PAIR_KEY).alias("low_station_id"),
            greatest(*STATION_PAIR_KEY).alias("high_station_id"),
        )
        .agg(
            count_distinct("route_id").alias("route_count"),
            coalesce_zero(F.sum("count")).alias("ride_passes"),
            F.sum("on_board").alias("passenger_passes"),
        )
    )
