"""Route reporting and registration jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from railtally.operators import routes
from railtally.operators.free_numbers import NumberPool, allocate_from_ranges
from railtally.operators.ordering import number_rows
from railtally.sources import files
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway

_POOL_TABLE = "free_ranges"


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distance from each route's origin to each of its stops."""
    return routes.route_distances(Railway(spark, data_dir).routes)


def route_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's stops as ordered arrays, with its origin, terminus and total distance."""
    return routes.route_stop_lists(Railway(spark, data_dir))


def expand_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each route draft's station array into numbered stops and write ``draft_stops``."""
    out = OutputFolder(spark, output_dir, "expand_routes", data_dir=data_dir)
    return out.table(
        "draft_stops", routes.expand_routes(Railway(spark, data_dir).route_drafts)
    )


def publish_registration(db: Railway, out: OutputFolder) -> tuple[DataFrame, DataFrame]:
    """Write and return ``settled_drafts`` and ``routes_info``; also write ``rejected_drafts``."""
    resolved_df = out.table(
        "settled_drafts", lambda: routes.assign_route_ids(db.route_drafts, db)
    )
    out.table("rejected_drafts", resolved_df.where(col("status") == routes.REJECTED))
    routes_info_df = db.routes_info.unionByName(routes.get_accepted_routes(resolved_df))
    return resolved_df, out.table("routes_info", routes_info_df)


def register_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register all route drafts, assigning the smallest unused route IDs to those without one."""
    out = OutputFolder(spark, output_dir, "register_routes", data_dir=data_dir)
    resolved_df, _ = publish_registration(Railway(spark, data_dir), out)
    return resolved_df.select("draft_id", "route_id", "count_stations", "status")


def free_route_ranges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the unused route ID ranges and how much of each is allocated to drafts without an ID.

    Writes the allocated IDs to ``draft_numbers``. ``free_ranges`` stores the ranges before
    allocation as batch 0 and the remaining ranges as batch 1.
    """
    db = Railway(spark, data_dir)
    out = OutputFolder(spark, output_dir, "free_route_ranges", data_dir=data_dir)
    pool = NumberPool(spark, out.below(_POOL_TABLE))
    pool.start_from(routes.used_route_ids(db, db.route_drafts))
    unassigned_df = db.route_drafts.where(isnull("route_id")).select("draft_id")
    numbered_drafts = number_rows(unassigned_df, ["draft_id"], "turn")
    route_ids_df = pool.take(1, numbered_drafts.size).withColumnRenamed(
        "number", "route_id"
    )
    out.table(
        "draft_numbers", numbered_drafts.rows.join(route_ids_df, "turn").drop("turn")
    )
    return allocate_from_ranges(pool.ranges(before=1), numbered_drafts.size)


def take_route_numbers(
    spark: SparkSession, data_dir: str, request: int, count: int
) -> DataFrame:
    """Allocate additional route IDs in ascending order, reading only the stored free ranges.

    ``data_dir`` is the output folder of ``free_route_ranges``; the remaining ranges are written
    back to it. Request numbers increase from 2. Requests are idempotent: repeating one returns the
    same IDs.
    """
    pool = NumberPool(spark, files.join(data_dir, _POOL_TABLE))
    return pool.take(request, count).withColumnRenamed("number", "route_id")
