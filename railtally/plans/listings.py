"""Jobs for published listings and for tables optimized for lookups by date or ride."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtally.functions.times import DateLike
from railtally.operators import listings
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway


def station_departure_boards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each station's daily departures, with train, destination and subsequent stops."""
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "station_departure_boards", data_dir=data_dir)
    return out.table("departure_boards", lambda: listings.departure_boards(db))


def passenger_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ride's passenger manifest, with seat, name, passport, origin and destination."""
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "passenger_manifests", data_dir=data_dir)
    return out.table("passenger_manifests", lambda: listings.passenger_manifests(db))


def store_by_date_and_ride(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the timetable partitioned by month and the deduplicated tickets clustered by ride.

    Returns a per-ride summary of the stored data. Nothing is validated. Both tables are written in
    full, so a stop that has moved to another month since an earlier run appears only once in the
    new output directory.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "store_by_date_and_ride", data_dir=data_dir)
    timetable = out.railway_table("timetable", db.timetable)
    return listings.ride_directory(
        timetable, out.railway_table("tickets", db.tickets.distinct())
    )


def stops_of_day(spark: SparkSession, data_dir: str, date: DateLike) -> DataFrame:
    """Return the stops with a planned arrival on ``date``, pruning month partitions if present."""
    return Railway(spark, data_dir).stops_between(date, date)


def tickets_of_ride(spark: SparkSession, data_dir: str, ride_id: int) -> DataFrame:
    """Return a ride's tickets, skipping unrelated row groups if the table is clustered by ride."""
    return Railway(spark, data_dir).tickets.where(col("ride_id") == ride_id).distinct()
