"""Jobs that analyze revenue, passenger flows and individual travellers."""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import ridership, travellers
from railtally.sources.railway import Railway


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket revenue by year, quarter and train category, with subtotals."""
    return ridership.revenue_rollup(Railway(spark, data_dir))


def station_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boardings and alightings per station and month."""
    return ridership.station_boardings(Railway(spark, data_dir))


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets, travellers and revenue per origin-destination pair."""
    return ridership.origin_destination_matrix(Railway(spark, data_dir))


def track_section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes, rides and passengers on each track section."""
    return ridership.track_section_traffic(Railway(spark, data_dir))


def approx_distinct_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct travellers per day, quarter and year."""
    return ridership.approx_distinct_travellers(Railway(spark, data_dir))


def approx_frequent_station_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find frequent station pairs, using ``min_share`` of all tickets as the support threshold."""
    return ridership.frequent_station_pairs(Railway(spark, data_dir), min_share)


def passenger_travel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each passenger's travel and spending."""
    return travellers.passenger_travel_summary(Railway(spark, data_dir))


def passenger_journeys(
    spark: SparkSession, data_dir: str, max_wait_minutes: int = 120
) -> DataFrame:
    """Sessionize each passenger's tickets into journeys that may include transfers."""
    return travellers.passenger_journeys(Railway(spark, data_dir), max_wait_minutes)


def duplicate_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the passenger records that share a passport or an email."""
    return travellers.duplicate_passengers(Railway(spark, data_dir).passengers)
