"""Timetable generation, delay adjustment, completeness checks and version history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from railtally.functions.columns import holds, coalesce_zero
from railtally.functions.times import (
    DateLike,
    timestamp_ntz_literal,
    minutes_interval,
    is_in_date_range,
)
from railtally.functions.travel import (
    is_off_schedule,
    is_reverse,
    reverse_station_order,
)
from railtally.operators.ordering import (
    SplitWindow,
    running_max,
    running_min,
    number_rows,
    total,
)
from railtally.operators.ranges import expand_range
from railtally.operators.rides import (
    arrives_before_previous_departure,
    ride_stops,
    rides_with_station_count,
)
from railtally.sources.railway import Railway
from railtally.sources.schemas import STOP_KEY, STOP_TIME_COLUMNS, TIMESTAMP_NTZ
from railtally.sources.scratch import materialize


def build_timetable(
    db: Railway,
    base_time: datetime | str,
    headway_minutes: int = 90,
    step_minutes: int = 30,
    dwell_minutes: int = 5,
) -> DataFrame:
    """Generate the planned stops of every ride, with null actual times.

    Rides start ``headway_minutes`` apart in ``ride_id`` order, reach a stop every ``step_minutes``
    and wait there for ``dwell_minutes``. A ride with an unknown route gets no stops but keeps its
    slot.
    """
    slots = number_rows(
        db.ride_info.select("ride_id", "route_id", "direction"),
        ["ride_id"],
        "slot",
        start=0,
    )
    rides = slots.rows.join(db.routes_info, "route_id")
    station_order = when(is_reverse(), reverse_station_order("position")).otherwise(
        col("position")
    )
    offset_minutes = col("slot") * headway_minutes + col("position") * step_minutes
    arrival = timestamp_ntz_literal(base_time) + minutes_interval(offset_minutes)
    return expand_range(rides, "position", 1, col("count_stations")).select(
        "ride_id",
        station_order.cast("int").alias("station_order"),
        arrival.alias("planned_arrival_time"),
        (arrival + minutes_interval(dwell_minutes)).alias("planned_departure_time"),
        lit(None).cast(TIMESTAMP_NTZ).alias("actual_arrival_time"),
        lit(None).cast(TIMESTAMP_NTZ).alias("actual_departure_time"),
    )


def absorb_delays(timetable: DataFrame, date: DateLike | None = None) -> DataFrame:
    """Overwrite planned times with actual times for stops on ``date`` that arrived off schedule.

    Stops are matched on planned arrival date; without a date, all stops are considered. Early
    arrivals count; departure-only delays do not. All rows are returned, with an ``absorbed`` flag.
    """
    should_update = holds(
        is_off_schedule() & is_in_date_range("planned_arrival_time", date, date)
    )
    updated_times = {
        f"planned_{event}_time": when(
            should_update, col(f"actual_{event}_time")
        ).otherwise(col(f"planned_{event}_time"))
        for event in ("arrival", "departure")
    }
    return timetable.withColumns({**updated_times, "absorbed": should_update})


def timetable_completeness(db: Railway) -> DataFrame:
    """Return rides with missing stops, off-route stops or an arrival before the prior departure."""
    stop_summary = (
        ride_stops(db)
        .withColumn("backward", arrives_before_previous_departure())
        .groupBy("ride_id")
        .agg(
            sort_array(collect_list("station_order")).alias("orders"),
            count_if("backward").alias("backward_legs"),
        )
    )
    actual_orders = coalesce("orders", array())
    expected_orders = sequence(lit(1), "count_stations")
    error_count = size("missing_orders") + size("extra_orders") + col("backward_legs")
    return (
        rides_with_station_count(db)
        .where(col("count_stations") >= 1)
        .join(stop_summary, "ride_id", "left")
        .select(
            "ride_id",
            array_except(expected_orders, actual_orders).alias("missing_orders"),
            array_except(actual_orders, expected_orders).alias("extra_orders"),
            coalesce_zero("backward_legs").alias("backward_legs"),
        )
        .where(error_count > 0)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each stop, ordered by ``changed_at`` and then ``change_id``.

    This is a plain aggregation, so it also runs on a stream and is unaffected by duplicate or
    out-of-order records.
    """
    latest_change = F.max(struct("changed_at", "change_id", *STOP_TIME_COLUMNS))
    return (
        changes.dropna(subset=STOP_KEY)
        .groupBy(*STOP_KEY)
        .agg(latest_change.alias("newest"))
        .select(*STOP_KEY, "newest.*")
        .select(*STOP_KEY, "change_id", "changed_at", *STOP_TIME_COLUMNS)
    )


def timetable_history(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of stop times, with ``version``, ``valid_from`` and ``valid_to``.

    The original row comes first, followed by its changes in chronological order. A change that
    alters no times does not create a version. Stops without changes skip the sort entirely.
    """
    changes = changes.dropna(subset=STOP_KEY).drop("batch_no")
    unchanged = timetable.join(
        changes.select(*STOP_KEY).distinct(), STOP_KEY, "left_anti"
    )
    originals = timetable.join(
        changes.select(*STOP_KEY).distinct(), STOP_KEY, "left_semi"
    )

    # The original row is null in both sort columns, so it sorts first.
    sort_cols = ["changed_at", "change_id"]
    stop_window = SplitWindow(STOP_KEY, sort_cols)
    change_log = stop_window.split(
        originals.unionByName(changes.distinct(), allowMissingColumns=True)
    )
    stop_times = struct(*STOP_TIME_COLUMNS)
    versions = materialize(
        stop_window.before(
            change_log,
            previous=running_max(struct(*sort_cols, stop_times.alias("times"))),
        )
        .where(~stop_times.eqNullSafe(col("previous.times")))
        .drop("previous")
    )
    versions = stop_window.after(
        stop_window.before(versions, older=total(lit(1))),
        valid_to=running_min("changed_at"),
    )
    return versions.select(
        *STOP_KEY,
        (col("older") + 1).cast("int").alias("version"),
        *STOP_TIME_COLUMNS,
        col("changed_at").alias("valid_from"),
        "valid_to",
    ).unionByName(unchanged.withColumn("version", lit(1)), allowMissingColumns=True)
