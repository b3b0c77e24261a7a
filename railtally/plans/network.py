"""Reachability and shortest-path jobs.

Searches start at the ``origin`` station, which defaults to the main hub: the station served by the
most routes.
"""

from pyspark.sql import DataFrame, SparkSession

from railtally.operators import network
from railtally.plans.defaults import SERVICE_DAY
from railtally.sources.railway import Railway


def _resolve_origins(db: Railway, origin: int | None) -> DataFrame:
    if origin is None:
        return network.find_main_hub(db.routes)
    return db.spark.range(origin, origin + 1, numPartitions=1).toDF("station_id")


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rail network."""
    return network.network_components(Railway(spark, data_dir))


def shortest_distances(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Compute the shortest rail distance from the origin to every station."""
    db = Railway(spark, data_dir)
    return network.shortest_distances(db.routes, _resolve_origins(db, origin))


def fewest_transfers(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Compute the minimum number of route transfers from the origin to each station."""
    db = Railway(spark, data_dir)
    return network.fewest_transfers(db.routes, _resolve_origins(db, origin))


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    origin: int | None = None,
    ready_at: str = SERVICE_DAY,
) -> DataFrame:
    """Compute the earliest scheduled arrival at every station when starting from the origin."""
    db = Railway(spark, data_dir)
    return network.earliest_arrivals(db, _resolve_origins(db, origin), ready_at)


def station_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank stations by their centrality in the passenger flow graph."""
    return network.station_importance(Railway(spark, data_dir), iterations)
