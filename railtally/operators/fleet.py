"""Train and wagon operations: audited deletes, mileage and schedule conflicts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    current_user,
    explode,
    lit,
    localtimestamp,
    when,
)

from railtally.functions.columns import coalesce_zero, explode_rows
from railtally.functions.times import timestamp_ntz_literal
from railtally.operators.joins import splittable_join, skew_safe_anti_join
from railtally.operators.ordering import assign_ids
from railtally.operators.ranges import find_overlapping_pairs
from railtally.operators.rides import ride_periods
from railtally.operators.routes import route_lengths
from railtally.operators.tickets import count_tickets_per_ride
from railtally.sources.railway import Railway
from railtally.sources.schemas import SCHEMAS

# Deleting a train with more tickets than this requires an audit log entry.
AUDIT_THRESHOLD = 300

DELETED = "deleted"
REFUSED = "refused"

# Selects trains by a SQL predicate, a sequence of IDs, or a DataFrame with an ``id`` column.
TrainSelector = str | Sequence[int] | DataFrame


def select_trains(trains: DataFrame, selector: TrainSelector) -> DataFrame:
    """Return the ``train_id`` and ``train_number`` of the trains that match ``selector``."""
    if isinstance(selector, DataFrame):
        selected_trains = trains.join(selector.select("id"), "id", "left_semi")
    else:
        selected_trains = trains.where(
            selector if isinstance(selector, str) else col("id").isin(*selector)
        )
    return selected_trains.select(col("id").alias("train_id"), "train_number")


def exclude_trains(trains: DataFrame, excluded_trains: DataFrame) -> DataFrame:
    """Return the trains whose ``id`` matches no ``train_id`` in ``excluded_trains``."""
    return trains.join(
        excluded_trains.select(col("train_id").alias("id")), "id", "left_anti"
    )


def check_restricted_deletion(db: Railway, selected_trains: DataFrame) -> DataFrame:
    """Add a ``rides`` count and a ``status``. Only trains without rides can be deleted."""
    ride_counts = db.ride_info.groupBy("train_id").agg(count("*").alias("rides"))
    status = when(col("rides").isNull(), DELETED).otherwise(REFUSED)
    return selected_trains.join(ride_counts, "train_id", "left").withColumns(
        {"rides": coalesce_zero("rides"), "status": status}
    )


def get_train_rides(db: Railway, selected_trains: DataFrame) -> DataFrame:
    """Return the ``ride_id`` and ``train_id`` of the selected trains' rides."""
    return db.ride_info.join(selected_trains, "train_id", "left_semi").select(
        "ride_id", "train_id"
    )


def compute_cascade_impact(
    db: Railway, selected_trains: DataFrame, rides: DataFrame
) -> DataFrame:
    """Count the rides, stops and tickets that a cascade delete would remove for each train.

    ``rides`` is the output of :func:`get_train_rides`.
    """
    timetable, tickets = (
        df.join(rides, "ride_id", "left_semi") for df in (db.timetable, db.tickets)
    )
    return count_cascaded_rows(selected_trains, rides, timetable, tickets)


def count_cascaded_rows(
    selected_trains: DataFrame,
    rides: DataFrame,
    timetable: DataFrame,
    tickets: DataFrame,
) -> DataFrame:
    """Like :func:`compute_cascade_impact`, with stops and tickets already filtered to the rides."""
    stop_counts = timetable.groupBy("ride_id").agg(count("*").alias("stops"))
    aggregations = {
        "deleted_rides": count("*"),
        "deleted_stops": F.sum("stops"),
        "count_deleted_tickets": F.sum("tickets"),
    }
    per_train = (
        rides.join(stop_counts, "ride_id", "left")
        .join(count_tickets_per_ride(tickets), "ride_id", "left")
        .groupBy("train_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return selected_trains.join(per_train, "train_id", "left").fillna(
        0, list(aggregations)
    )


def build_audit_entries(
    cascade_impact: DataFrame,
    audit_log: DataFrame,
    author: str | None = None,
    at: datetime | str | None = None,
    threshold: int = AUDIT_THRESHOLD,
) -> DataFrame:
    """Build new ``log_trains`` rows for trains with more than ``threshold`` deleted tickets.

    The author and time default to the current user and the session's local time.
    """
    trains_to_audit = cascade_impact.where(col("count_deleted_tickets") > threshold)
    return (
        assign_ids(trains_to_audit, audit_log, "id", ["train_id"])
        .withColumn("author", current_user() if author is None else lit(author))
        .withColumn(
            "data_of_change",
            localtimestamp() if at is None else timestamp_ntz_literal(at),
        )
        .select(*SCHEMAS["log_trains"].names)
    )


def apply_cascade_delete(
    db: Railway, selected_trains: DataFrame, rides: DataFrame
) -> dict[str, DataFrame]:
    """Return the four affected tables without the selected trains, their rides, stops and tickets.

    ``rides`` is the output of :func:`get_train_rides`.
    """
    return {
        "tickets": skew_safe_anti_join(db.tickets, rides, "ride_id"),
        "timetable": db.timetable.join(rides, "ride_id", "left_anti"),
        "ride_info": db.ride_info.join(rides, "ride_id", "left_anti"),
        "trains": exclude_trains(db.trains, selected_trains),
    }


def wagon_mileage(db: Railway) -> DataFrame:
    """Compute the train count, ride count and distance in km per wagon, including unused wagons."""
    per_train = (
        splittable_join(db.ride_info, route_lengths(db.routes), "route_id", "left")
        .groupBy("train_id")
        .agg(count("*").alias("rides"), F.sum("length").alias("distance"))
    )
    per_wagon = (
        db.trains.select(
            col("id").alias("train_id"),
            explode(array_distinct("wagons_ids")).alias("wagon_id"),
        )
        .join(per_train, "train_id", "left")
        .groupBy("wagon_id")
        .agg(
            count("*").alias("train_count"),
            F.sum("rides").alias("rides"),
            F.sum("distance").alias("distance"),
        )
    )
    wagons = db.wagons.select(col("id").alias("wagon_id"))
    return wagons.join(per_wagon, "wagon_id", "left").fillna(0)


def schedule_conflicts(db: Railway) -> DataFrame:
    """Find pairs of rides that overlap in time and share a train or a crew."""
    exploded_resources = explode_rows(
        [lit("train"), "train_id"], [lit("crew"), "crew_id"]
    )
    resource_key = ["resource", "resource_id"]
    assignments = (
        ride_periods(db)
        .select(
            exploded_resources.alias(*resource_key),
            col("ride_id").alias("id"),
            "start",
            "end",
        )
        .where(col("resource_id").isNotNull())
    )
    return find_overlapping_pairs(assignments, resource_key).withColumnsRenamed(
        {"first_id": "first_ride_id", "second_id": "second_ride_id"}
    )
