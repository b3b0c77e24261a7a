"""Capacity, occupancy and seat sales jobs."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import seating, seats
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway


def train_consist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's numbered wagons with their type and capacity."""
    consist_df = seats.train_consist(Railway(spark, data_dir))
    return consist_df.select(
        "train_id", "wagon_number", "wagon_id", "type_name", "max_seat_number"
    )


def consist_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, unknown or duplicate IDs in wagon arrays, which a foreign key cannot catch."""
    return seats.find_consist_errors(Railway(spark, data_dir))


def seat_inventory(spark: SparkSession, data_dir: str, stride: int = 1) -> DataFrame:
    """List every sellable seat on each ride, or only every ``stride``-th seat."""
    return seats.seat_inventory(Railway(spark, data_dir), stride)


def leg_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passenger count, seat capacity and load factor for each leg of each ride."""
    return seats.leg_occupancy(Railway(spark, data_dir))


def route_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's load factor as passenger-km sold divided by available seat-km."""
    return seats.route_load_factor(Railway(spark, data_dir))


def free_seat_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsold stop intervals for each seat on each ride."""
    return seats.free_seat_stretches(Railway(spark, data_dir))


def ticket_seat_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that reference a wagon or seat that does not exist on the train."""
    return seats.ticket_seat_check(Railway(spark, data_dir))


def double_booked_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tickets for the same ride and seat whose stop intervals overlap."""
    return seats.double_booked_seats(Railway(spark, data_dir).tickets)


def assign_seats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each unseated ticket a seat that is free for its entire trip, if one is available.

    Writes and returns ``seat_assignments``. Also writes the full ``tickets`` table with the
    assignments applied.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "assign_seats", data_dir=data_dir)
    assignments_df = out.table("seat_assignments", lambda: seating.assign_seats(db))
    out.table("tickets", seating.with_assigned_seats(db.tickets, assignments_df))
    return assignments_df
