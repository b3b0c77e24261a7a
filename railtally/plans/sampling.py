"""Random sampling jobs over the railway tables, deterministic for a given seed and input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railtally.functions.draws import random_index
from railtally.operators import sampling
from railtally.plans.defaults import SEED
from railtally.sources.railway import Railway


def _select_ids(df: DataFrame, alias: str) -> DataFrame:
    return df.select(col("id").alias(alias))


def sample_crew_bases(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample stations without replacement as crew bases, with crew IDs starting at 1."""
    sampled_df = sampling.sample_rows(
        Railway(spark, data_dir).stations, size, "id", seed
    )
    return sampled_df.select(
        col("draw_no").alias("crew_id"), col("id").alias("head_station_id")
    )


def sample_route_stations(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample ``count_stations`` distinct stations for each route."""
    db = Railway(spark, data_dir)
    stations_df = _select_ids(db.stations, "station_id")
    sampled_df = sampling.sample_per_parent(
        db.routes_info, "route_id", col("count_stations"), stations_df, seed
    )
    return sampled_df.withColumnRenamed("position", "station_order")


def sample_train_wagons(
    spark: SparkSession, data_dir: str, max_wagons: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample a consist of 1 to ``max_wagons`` distinct wagons for each train."""
    db = Railway(spark, data_dir)
    wagon_count = random_index(max_wagons, seed, lit("length"), "train_id") + 1
    sampled_df = sampling.sample_per_parent(
        _select_ids(db.trains, "train_id"),
        "train_id",
        wagon_count,
        _select_ids(db.wagons, "wagon_id"),
        seed,
    )
    return sampled_df.withColumnRenamed("position", "wagon_number")


def assign_ride_references(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign each ride random foreign keys to an existing route, crew and train."""
    db = Railway(spark, data_dir)
    reference_dfs = (
        db.routes_info.select("route_id"),
        db.employees.select("crew_id").dropna().distinct(),
        _select_ids(db.trains, "train_id"),
    )
    rides_df = db.ride_info.select("ride_id")
    for reference_df in reference_dfs:
        rides_df = sampling.assign_references(rides_df, "ride_id", reference_df, seed)
    return rides_df


def assign_managers(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each employee a random manager with a lower ID, forming a single tree."""
    employees_df = _select_ids(Railway(spark, data_dir).employees, "employee_id")
    return sampling.assign_random_parents(employees_df, "manager_id", seed)
