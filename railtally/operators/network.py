"""Graph analysis of the railway: connected components, shortest paths and station centrality.

The path searches traverse a whole route or ride per iteration, so the iteration count is roughly
the number of transfers on an optimal path, regardless of how many stops it passes.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)

from railtally.functions.columns import holds, coalesce_zero
from railtally.functions.times import timestamp_ntz_literal, minutes_interval
from railtally.operators.graphs import (
    connected_components,
    compute_min_costs,
    page_rank,
)
from railtally.operators.rides import ride_window, station_stops
from railtally.operators.routes import (
    route_window,
    route_legs,
    route_stations,
    with_previous_station,
)
from railtally.operators.tickets import STATION_PAIR_KEY, station_flows
from railtally.sources.railway import Railway
from railtally.sources.scratch import materialize


def find_main_hub(routes: DataFrame) -> DataFrame:
    """Return the ``station_id`` on the most routes (lowest on ties); empty if no stop has one."""
    return (
        route_stations(routes)
        .groupBy("station_id")
        .agg(count_distinct("route_id").alias("routes"))
        .orderBy(desc("routes"), "station_id")
        .limit(1)
        .select("station_id")
    )


def _initial_costs(origins: DataFrame, cost: Column) -> DataFrame:
    return origins.select(col("station_id").alias("node"), cost.alias("cost"))


def network_components(db: Railway) -> DataFrame:
    """Return each station with the ID (lowest station ID) and size of its connected component."""
    nodes = db.stations.select("id").union(
        route_stations(db.routes).select("station_id")
    )
    edges = route_legs(db.routes).select(*STATION_PAIR_KEY).toDF("a", "b")
    components = connected_components(nodes.distinct().toDF("node"), edges)
    return components.toDF("station_id", "component_id", "component_size")


def _split_measured_segments(routes: DataFrame) -> DataFrame:
    """Return stops with cumulative ``km`` and ``line``, a route segment with no unmeasured legs."""
    is_measured_leg = holds(
        col("previous_station_id").isNotNull()
        & col("station_id").isNotNull()
        & (col("distance") >= 0)
    )
    return (
        with_previous_station(routes)
        .select(
            col("station_id").alias("node"),
            "route_id",
            count_if(~is_measured_leg).over(route_window()).alias("line"),
            col("station_order").cast("long"),
            coalesce_zero(F.sum("distance").over(route_window())).alias("km"),
        )
        .where(col("node").isNotNull())
    )


def shortest_distances(routes: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from the origins to each reachable station.

    Ties are broken by the fewest ``legs``.
    """
    stops = materialize(_split_measured_segments(routes))

    def offset_cost(cost: Column, sign: int) -> Column:
        adjusted_cost = struct(
            (cost["distance"] + sign * col("km")).alias("distance"),
            (cost["legs"] + sign * col("station_order")).alias("legs"),
        )
        return when(cost.isNotNull(), adjusted_cost)

    def min_cost_in_direction(sign: int) -> Column:
        """Return the minimum cost along the segment in ascending (1) or descending (-1) order."""
        window = Window.partitionBy("route_id", "line").orderBy(
            sign * col("station_order")
        )
        return offset_cost(F.min(offset_cost(col("cost"), -sign)).over(window), sign)

    min_segment_cost = least(min_cost_in_direction(1), min_cost_in_direction(-1)).alias(
        "cost"
    )

    def relax_edges(frontier: DataFrame) -> DataFrame:
        return (
            stops.join(
                stops.join(frontier, "node", "left_semi"), "route_id", "left_semi"
            )
            .join(frontier, "node", "left")
            .select("node", min_segment_cost)
            .dropna()
        )

    zero = lit(0).cast("long")
    start = _initial_costs(origins, struct(zero.alias("distance"), zero.alias("legs")))
    return compute_min_costs(start, relax_edges).select(
        col("node").alias("station_id"),
        "cost.distance",
        col("cost.legs").cast("int").alias("legs"),
    )


def fewest_transfers(routes: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum number of transfers from the origins to every other reachable station.

    ``last_route_id`` is the lowest route ID on which such a trip can end.
    """
    route_nodes = materialize(
        route_stations(routes)
        .select("route_id", col("station_id").alias("node"))
        .distinct()
    )

    def build_cost(transfers: Column, route_id: Column) -> Column:
        return struct(
            transfers.alias("transfers"), route_id.cast("long").alias("last_route_id")
        )

    def relax_edges(frontier: DataFrame) -> DataFrame:
        return (
            route_nodes.join(frontier, "node")
            .groupBy("route_id")
            .agg(build_cost(F.min("cost.transfers") + 1, col("route_id")).alias("cost"))
            .join(route_nodes, "route_id")
            .select("node", "cost")
        )

    return (
        compute_min_costs(
            _initial_costs(origins, build_cost(lit(-1), lit(None))), relax_edges
        )
        .select(col("node").alias("station_id"), "cost.*")
        .where(col("transfers") >= 0)
    )


def earliest_arrivals(
    db: Railway, origins: DataFrame, ready_at: datetime | str, change_minutes: int = 5
) -> DataFrame:
    """Return the earliest planned arrival at other stations, from the origins at ``ready_at``."""
    ready_time = timestamp_ntz_literal(ready_at)
    transfer_time = minutes_interval(change_minutes)
    arrival = col("planned_arrival_time")
    departure = col("planned_departure_time")
    # Sort by time so that each iteration can skip stops before the frontier's earliest arrival.
    upcoming_stops = materialize(
        station_stops(db)
        .where((departure >= ready_time) | (arrival > ready_time))
        .select(
            col("station_id").alias("node"), "ride_id", "position", arrival, departure
        )
        .withColumn("over_at", greatest(arrival, departure))
        .orderBy("over_at", "ride_id")
    )
    # Each departure is evaluated once, in the first iteration that reaches its station in time.
    is_newly_reachable = (departure >= col("cost") + transfer_time) & ~holds(
        departure >= col("previous") + transfer_time
    )
    earlier_stops = ride_window().rangeBetween(Window.unboundedPreceding, -1)

    def relax_edges(frontier: DataFrame) -> DataFrame:
        min_arrival = frontier.agg(F.min("cost").cast("string")).first()[0]
        stops = upcoming_stops.where(
            col("over_at") >= lit(min_arrival).cast("timestamp_ntz") + transfer_time
        )
        boardings = stops.join(frontier, "node").where(is_newly_reachable)
        return (
            stops.join(boardings, "ride_id", "left_semi")
            .join(frontier, "node", "left")
            .withColumn(
                "aboard_since",
                F.min(when(is_newly_reachable, departure)).over(earlier_stops),
            )
            .where(arrival > col("aboard_since"))
            .select("node", arrival.alias("cost"))
        )

    return (
        compute_min_costs(
            _initial_costs(origins, ready_time - transfer_time), relax_edges
        )
        .where(col("cost") > ready_time)
        .toDF("station_id", "arrival_time")
    )


def station_importance(
    db: Railway, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each station's PageRank ``score``, treating every ticket as an edge between stations."""
    edges = station_flows(db).toDF("source", "target", "weight")
    return page_rank(edges, iterations, damping).toDF("station_id", "score")
