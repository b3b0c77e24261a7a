"""Route operators: distances, legs, ordered stop lists, drafts and route id assignment."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    get,
    lag,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from railtally.functions.columns import coalesce_zero
from railtally.operators.free_numbers import free_ranges, get_lowest_free_numbers
from railtally.operators.ordering import number_rows
from railtally.sources.railway import Railway

KEPT = "kept"
ASSIGNED = "assigned"
REJECTED = "rejected"


def route_window() -> WindowSpec:
    """Return a window partitioned by route and ordered by ``station_order``."""
    return Window.partitionBy("route_id").orderBy("station_order")


def route_distances(routes: DataFrame) -> DataFrame:
    """Return the cumulative distance from the route's origin to each stop, treating nulls as 0."""
    running_total = coalesce_zero(F.sum("distance").over(route_window()))
    return routes.select(
        "route_id", "station_order", running_total.alias("sum_distance")
    )


def route_lengths(routes: DataFrame) -> DataFrame:
    """Return each route's ``length``, excluding the first stop's distance, which is not a leg."""
    first_distance = coalesce_zero(min_by("distance", "station_order"))
    return routes.groupBy("route_id").agg(
        (coalesce_zero(F.sum("distance")) - first_distance).alias("length")
    )


def route_stations(routes: DataFrame) -> DataFrame:
    """Return the route stops with a non-null ``station_id``."""
    stops = routes.where(col("station_id").isNotNull())
    return stops.select("route_id", "station_order", "station_id")


def with_previous_station(routes: DataFrame) -> DataFrame:
    """Add ``previous_station_id``, which is null if there is no stop at ``station_order - 1``."""
    is_adjacent = lag("station_order").over(route_window()) + 1 == col("station_order")
    prev_station = when(is_adjacent, lag("station_id").over(route_window()))
    return routes.withColumn("previous_station_id", prev_station)


def route_legs(routes: DataFrame) -> DataFrame:
    """Return the legs with a station at both ends. Leg k connects station orders k and k + 1."""
    return (
        with_previous_station(routes)
        .dropna(subset=["previous_station_id", "station_id"])
        .select(
            "route_id",
            (col("station_order") - 1).alias("leg_no"),
            col("previous_station_id").alias("from_station_id"),
            col("station_id").alias("to_station_id"),
        )
    )


def route_stop_lists(db: Railway) -> DataFrame:
    """Return each route's ordered arrays of station ids and names, its endpoints and its length."""
    stations = db.stations.withColumnRenamed("id", "station_id")
    stop_struct = struct("station_order", "station_id", "station_name", "distance")
    first_stop = element_at("stops", 1)
    last_stop = element_at("stops", -1)
    return (
        db.routes.join(stations, "station_id", "left")
        .groupBy("route_id")
        .agg(
            sort_array(collect_list(stop_struct)).alias("stops"),
            F.sum("distance").alias("summed"),
        )
        .select(
            "route_id",
            col("stops.station_id").alias("station_ids"),
            col("stops.station_name").alias("station_names"),
            first_stop["station_name"].alias("origin_name"),
            last_stop["station_name"].alias("terminus_name"),
            (coalesce_zero("summed") - coalesce_zero(first_stop["distance"])).alias(
                "total_distance"
            ),
        )
    )


def expand_routes(drafts: DataFrame, key: str = "draft_id") -> DataFrame:
    """Explode each draft's station and distance arrays into stops numbered from 1."""
    distance = when(col("index") == 0, 0).otherwise(get("distances", "index"))
    stops = drafts.select("*", posexplode("station_ids").alias("index", "station_id"))
    station_order = (col("index") + 1).alias("station_order")
    return stops.select(key, station_order, "station_id", distance.alias("distance"))


def used_route_ids(db: Railway, drafts: DataFrame) -> DataFrame:
    """Return the route ids used by routes, rides or drafts, including nulls and duplicates."""
    routes, rides, requested = (
        df.select("route_id") for df in (db.routes_info, db.ride_info, drafts)
    )
    return routes.union(rides).union(requested)


def assign_route_ids(
    drafts: DataFrame, db: Railway, free: DataFrame | None = None
) -> DataFrame:
    """Resolve the ``route_id`` of each draft in a batch and add its ``status``.

    A requested id is rejected if a registered route or a lower ``draft_id`` has it, otherwise kept.
    Drafts without an id get, in ``draft_id`` order, the smallest positive ids not used by any route,
    ride or draft in the batch. ``free`` optionally provides those ids as precomputed ranges.
    """
    requested = drafts.where(col("route_id").isNotNull())
    accepted = (
        requested.groupBy("route_id")
        .agg(F.min("draft_id").alias("draft_id"))
        .join(db.routes_info, "route_id", "left_anti")
        .select("draft_id", lit(KEPT).alias("status"))
    )
    validated = requested.join(accepted, "draft_id", "left").fillna(
        {"status": REJECTED}
    )

    unassigned = drafts.where(col("route_id").isNull()).drop("route_id")
    numbered = number_rows(unassigned, ["draft_id"], "turn")
    free = free_ranges(used_route_ids(db, drafts)) if free is None else free
    new_ids = get_lowest_free_numbers(free, numbered.size).withColumnRenamed(
        "number", "route_id"
    )
    assigned = numbered.rows.join(new_ids, "turn").drop("turn")
    resolved = validated.unionByName(assigned.withColumn("status", lit(ASSIGNED)))
    return resolved.select(*drafts.columns, "status")


def get_accepted_routes(resolved_drafts: DataFrame) -> DataFrame:
    """Return the new ``routes_info`` rows for the drafts that were not rejected."""
    return resolved_drafts.where(col("status") != REJECTED).select(
        "route_id", "count_stations"
    )
