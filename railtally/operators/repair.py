"""Running times of legs, and the repair of arrivals that precede the previous departure."""

from collections.abc import Callable
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from railtally.functions.columns import (
    holds,
    coalesce_zero,
    integer_divide,
    explode_rows,
)
from railtally.functions.times import (
    MINUTE_US,
    micros_interval,
    micros_between,
    minutes_interval,
)
from railtally.functions.travel import travel_position, travel_step
from railtally.operators.joins import skew_safe_semi_join, splittable_join
from railtally.operators.rides import (
    ride_window,
    arrives_before_previous_departure,
    at_previous_stop,
    ride_stops,
)
from railtally.operators.routes import route_stations
from railtally.sources.railway import Railway
from railtally.sources.scratch import materialize, materialize_measuring

LegKind = Literal["route", "stations"]

# Key columns that identify a leg across rides: by route and stop orders, or by station pair.
LEG_KEYS = {
    "route": ["route_id", "from_order", "to_order"],
    "stations": ["from_station_id", "to_station_id"],
}

# Maximum number of a ride's stops collected into a single row.
_BLOCK_SIZE = 4096


class LegTotalsCache(NamedTuple):
    """Up-to-date running time totals by route, so that a repair need not recompute them.

    ``totals`` returns ``n`` and ``total_us`` for the legs on the routes of the given rows. ``own``
    holds the :func:`compute_leg_times` rows that the rides under repair contribute to those totals.
    """

    totals: Callable[[DataFrame], DataFrame]
    own: DataFrame


def _with_leg_orders(stops: DataFrame) -> DataFrame:
    from_order = (col("station_order") - travel_step()).try_cast("int")
    return stops.withColumns(
        {"from_order": from_order, "to_order": col("station_order")}
    )


def _with_leg_key(stops: DataFrame, db: Railway, by: LegKind) -> DataFrame:
    """Add the key columns of each stop's inbound leg; unknown values are null."""
    stops = _with_leg_orders(stops)
    if by == "stations":
        for endpoint in ("from", "to"):
            join_keys = ["route_id", f"{endpoint}_order"]
            stations = route_stations(db.routes).toDF(
                *join_keys, f"{endpoint}_station_id"
            )
            stops = stops.join(stations, join_keys, "left")
    return stops


def compute_leg_times(stops: DataFrame) -> DataFrame:
    """Return legs between adjacent stops, with ``from_order``, ``to_order`` and ``leg_us``.

    ``leg_us`` is the planned running time. ``stops`` needs ``route_id`` and ``direction`` columns.
    """
    leg_us = micros_between(
        at_previous_stop("planned_departure_time"), "planned_arrival_time"
    )
    legs = stops.withColumn("position", travel_position()).withColumn("leg_us", leg_us)
    return _with_leg_orders(legs).dropna(subset=["leg_us", *LEG_KEYS["route"]])


def _get_stored_legs(rides: DataFrame, db: Railway, by: LegKind) -> DataFrame:
    """Return the stored legs of the given rides, dropping those with a null key column."""
    return _with_leg_key(compute_leg_times(db.stops_of(rides)), db, by).dropna(
        subset=LEG_KEYS[by]
    )


def with_mean_running_time(totals: DataFrame) -> DataFrame:
    """Add ``avg_us``, computed as ``total_us / n`` and truncated toward zero."""
    return totals.withColumn("avg_us", integer_divide(col("total_us"), col("n")))


def leg_travel_times(db: Railway, by: LegKind = "route") -> DataFrame:
    """Return the count, total and mean of the planned running times for each directed leg."""
    legs = _get_stored_legs(db.ride_info, db, by).groupBy(*LEG_KEYS[by])
    return with_mean_running_time(
        legs.agg(count("*").alias("n"), F.sum("leg_us").alias("total_us"))
    )


def _with_cached_running_time(
    stops: DataFrame, kept: LegTotalsCache, default_minutes: int
) -> DataFrame:
    """Add ``running_us`` like :func:`_with_running_time`, but using cached totals."""
    leg_key = LEG_KEYS["route"]
    other_count = col("n") - isnotnull("leg_us").cast("long")
    mean = when(
        other_count > 0,
        integer_divide(col("total_us") - coalesce_zero("leg_us"), other_count),
    )
    return (
        stops.join(kept.totals(stops), leg_key, "left")
        .join(
            kept.own.select("ride_id", *leg_key, "leg_us"),
            ["ride_id", *leg_key],
            "left",
        )
        .select(
            *stops.columns,
            mean.otherwise(default_minutes * MINUTE_US).alias("running_us"),
        )
    )


def _with_running_time(
    stops: DataFrame,
    db: Railway,
    by: LegKind,
    default_minutes: int,
    backward_legs_count: bool,
) -> DataFrame:
    """Add ``running_us``, the mean running time of other rides on each stop's inbound leg.

    Only routes that can contain one of these legs are considered. The leave-one-out mean subtracts
    the ride's own contribution from the leg's totals, which avoids a self-join between rides.
    """
    leg_key, routes = LEG_KEYS[by], stops
    if by == "stations":
        arrival_stations = stops.select(col("to_station_id").alias("station_id"))
        routes = skew_safe_semi_join(
            route_stations(db.routes), arrival_stations, "station_id"
        )
    legs = _get_stored_legs(
        skew_safe_semi_join(db.ride_info, routes, "route_id"), db, by
    )
    if not backward_legs_count:
        legs = legs.where(col("leg_us") >= 0)

    # Explode each leg and stop into two scopes: all rides (sign 1) and its own ride (sign -1).
    scopes = explode_rows([1, lit(0).cast("long")], [-1, "ride_id"]).alias(
        "sign", "of_ride"
    )
    scoped_stops = stops.select("*", scopes)
    join_keys = [*leg_key, "sign", "of_ride"]
    totals = (
        skew_safe_semi_join(legs.select("*", scopes), scoped_stops, *join_keys)
        .groupBy(*join_keys)
        .agg(
            F.sum("sign").alias("n"),
            F.sum(col("sign") * col("leg_us")).alias("total_us"),
        )
    )
    mean = when(F.sum("n") > 0, integer_divide(F.sum("total_us"), F.sum("n")))
    return (
        splittable_join(scoped_stops, totals, join_keys, "left")
        .repartition("ride_id")
        .groupBy(*stops.columns)
        .agg(mean.otherwise(default_minutes * MINUTE_US).alias("running_us"))
    )


def _settled(
    stop: Column, prev_departure: Column, dwell_minutes: int
) -> dict[str, Column]:
    """Return a stop's repaired times and ``repaired`` flag, given the previous stop's departure."""
    arrival = stop["planned_arrival_time"]
    departure = stop["planned_departure_time"]
    needs_repair = holds(arrival < prev_departure)
    new_arrival = prev_departure + micros_interval(stop["running_us"])
    new_departure = when(
        needs_repair & (departure <= new_arrival),
        new_arrival + minutes_interval(dwell_minutes),
    )
    return {
        "planned_arrival_time": when(needs_repair, new_arrival).otherwise(arrival),
        "planned_departure_time": new_departure.otherwise(departure),
        "repaired": needs_repair,
    }


def _fold(blocks: DataFrame, dwell_minutes: int) -> DataFrame:
    """Add ``steps``: the previous and own departure of each of a block's ``stops``, after repair."""

    def build_step(stop: Column, prev_departure: Column) -> Column:
        departure = _settled(stop, prev_departure, dwell_minutes)[
            "planned_departure_time"
        ]
        return array(
            struct(prev_departure.alias("left_at"), departure.alias("leaves_at"))
        )

    def append_step(acc: Column, stop: Column) -> Column:
        is_adjacent = element_at("stops", size(acc))["position"] == stop["position"] - 1
        prev_departure = when(is_adjacent, element_at(acc, -1)["leaves_at"])
        return concat(
            acc, build_step(stop, prev_departure.otherwise(stop["given_left_at"]))
        )

    initial = build_step(col("stops")[0], col("entered_at"))
    return blocks.withColumn(
        "steps", aggregate(F.slice("stops", 2, _BLOCK_SIZE), initial, append_step)
    )


def _carry_over_departures(blocks: DataFrame, folded: DataFrame) -> DataFrame:
    """Propagate each folded block's last departure to the block that begins at the next stop."""
    last_departures = folded.where(size("stops") == _BLOCK_SIZE).select(
        "ride_id",
        (element_at("stops", -1)["position"] + 1).alias("first_position"),
        element_at("steps", -1)["leaves_at"].alias("handed_on"),
    )
    joined = blocks.join(last_departures, ["ride_id", "first_position"], "left")
    return joined.withColumn("entered_at", coalesce("handed_on", "entered_at")).drop(
        "handed_on"
    )


def _assign_repair_blocks(incoming: DataFrame, db: Railway, by: LegKind) -> DataFrame:
    """Join stops to their rides and assign a ``block`` from the first backward arrival onward."""
    rides = skew_safe_semi_join(db.ride_info, incoming, "ride_id")
    stops = incoming.join(
        rides.select("ride_id", "route_id", "direction"), "ride_id", "left"
    )
    stored_departures = db.stops_of(incoming.select("ride_id").distinct()).select(
        "ride_id",
        col("station_order").alias("from_order"),
        col("planned_departure_time").alias("stored_left_at"),
    )
    prev_stop = at_previous_stop(struct("planned_departure_time"))
    prev_departure = when(prev_stop.isNull(), col("stored_left_at"))
    is_backward = col("planned_arrival_time") < col("given_left_at")
    repair_offset = col("turn") - F.min(when(is_backward, col("turn"))).over(
        ride_window()
    )
    return (
        _with_leg_key(stops, db, by)
        .join(stored_departures, ["ride_id", "from_order"], "left")
        .withColumn("position", travel_position())
        .withColumn(
            "given_left_at",
            prev_departure.otherwise(prev_stop["planned_departure_time"]),
        )
        .withColumn("turn", row_number().over(ride_window()))
        .withColumn("block", integer_divide(repair_offset, lit(_BLOCK_SIZE)))
    )


def repair_times(
    incoming: DataFrame,
    db: Railway,
    by: LegKind = "route",
    default_minutes: int = 10,
    dwell_minutes: int = 3,
    backward_legs_count: bool = True,
    kept: LegTotalsCache | None = None,
) -> DataFrame:
    """Repair the times of incoming stops (one row per non-null key) and add a ``repaired`` flag.

    An arrival before the previous stop's departure is set to that departure plus the mean running
    time of other rides, or plus ``default_minutes`` if there are none. A departure at or before the
    new arrival is set to ``dwell_minutes`` after it. All other columns pass through. ``incoming`` is
    read more than once, so it should be materialized. If ``kept`` provides cached running times,
    they are not recomputed from other rides, and ``db`` only needs to contain the incoming rides.

    Repairs can cascade, so a ride's stops are folded in travel order from its first backward
    arrival onward. Other stops skip both the running time lookup and the fold. The fold processes
    one fixed-size block per ride at a time; only extremely long rides have more than one block.
    """
    stops, last_block = materialize_measuring(
        _assign_repair_blocks(incoming, db, by), F.max("block")
    )
    valid_stops = stops.where(isnull("block")).select(
        *incoming.columns, lit(False).alias("repaired")
    )
    if last_block is None:
        return valid_stops

    candidates = stops.dropna(subset="block")
    stop_struct = struct("position", "given_left_at", "running_us", *incoming.columns)
    if kept is None:
        timed_stops = _with_running_time(
            candidates, db, by, default_minutes, backward_legs_count
        )
    else:
        timed_stops = _with_cached_running_time(candidates, kept, default_minutes)
    blocks = timed_stops.groupBy("ride_id", "block").agg(
        sort_array(collect_list(stop_struct)).alias("stops"),
        F.min("position").alias("first_position"),
        min_by("given_left_at", "position").alias("entered_at"),
    )
    blocks = materialize(blocks) if last_block else blocks
    folded = [_fold(blocks.where(col("block") == 0), dwell_minutes)]
    for block in range(1, last_block + 1):
        folded[-1] = materialize(folded[-1])
        next_blocks = _carry_over_departures(
            blocks.where(col("block") == block), folded[-1]
        )
        folded.append(_fold(next_blocks, dwell_minutes))

    stop_steps = inline(arrays_zip("stops", "steps")).alias("stop", "step")
    columns = {name: col("stop")[name] for name in incoming.columns}
    columns |= _settled(col("stop"), col("step.left_at"), dwell_minutes)
    exploded = reduce(DataFrame.unionByName, folded).select(stop_steps)
    return valid_stops.union(
        exploded.select(*[value.alias(name) for name, value in columns.items()])
    )


def repair_stored_stops(db: Railway) -> DataFrame:
    """Return the stored stops that need a repair, with their corrected times.

    Bulk-loaded rows bypass :func:`repair_times`, so it is applied here, only to rides with a
    backward arrival. Legs with a negative running time are excluded from the means, so a repair
    cannot create another one. Unknown rides are skipped: without a direction, a valid reverse ride
    would appear backward at every stop.
    """
    backward_stops = (
        ride_stops(db)
        .withColumn("backward", arrives_before_previous_departure())
        .where("backward")
    )
    stops = materialize(skew_safe_semi_join(db.timetable, backward_stops, "ride_id"))
    return (
        repair_times(stops, db, backward_legs_count=False)
        .where("repaired")
        .drop("repaired")
    )
