"""Jobs that analyze delays, connections and platform usage."""

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.times import DateLike, parse_date
from railtally.operators import punctuality, stations
from railtally.routines import create_routines
from railtally.sources.railway import Railway


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay statistics and the on-time rate per route and month."""
    return punctuality.route_punctuality(Railway(spark, data_dir))


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ride's runs of consecutive late stops and whether it recovered after each."""
    return punctuality.delay_episodes(Railway(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail arrival delay at every station."""
    return punctuality.approx_delay_percentiles(Railway(spark, data_dir))


def passenger_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays per day, measured at each passenger's destination stop."""
    return punctuality.passenger_delay_totals(Railway(spark, data_dir))


def transfer_connections(
    spark: SparkSession, data_dir: str, min_minutes: int = 5, max_minutes: int = 60
) -> DataFrame:
    """Count the scheduled connections at each station and those missed because of delays."""
    return stations.transfer_connections(
        Railway(spark, data_dir), min_minutes, max_minutes
    )


def station_peak_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trains per station, for platform capacity planning."""
    return stations.station_peak_trains(Railway(spark, data_dir))


def delayed_trains(
    spark: SparkSession, data_dir: str, date: DateLike | None = None
) -> DataFrame:
    """Return the off-schedule rides for one date or all dates, to review before absorbing delays.

    Also registers ``delayed_trains(date)``, ``delayed_trains_between(first, last)`` and
    ``absorbed_timetable(date)`` as SQL functions in the session.
    """
    routine_names = ("delayed_trains", "delayed_trains_between", "absorbed_timetable")
    create_routines(Railway(spark, data_dir), *routine_names)
    if date is None:
        return spark.sql("SELECT * FROM delayed_trains_between(NULL, NULL)")
    return spark.sql("SELECT * FROM delayed_trains(:day)", {"day": parse_date(date)})
