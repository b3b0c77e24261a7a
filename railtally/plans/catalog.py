"""Jobs that publish rides, stops and tickets as catalog tables and query them.

All of these jobs share the same published tables. Given the ``schema`` or ``output_dir`` of an
earlier run, they reuse its data; a new session only registers the tables in the catalog.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtally.functions.times import DateLike, is_in_date_range
from railtally.operators import accounts, fleet, traffic
from railtally.plans.fleet import SLOW_TRAINS_FILTER
from railtally.sources import files
from railtally.sources.catalog import RIDE_RANGE, RideCatalog
from railtally.sources.outputs import OutputFolder
from railtally.sources.railway import Railway
from railtally.sources.scratch import materialize


def _open_catalog(
    spark: SparkSession,
    data_dir: str,
    schema: str | None,
    output_dir: str | None,
    **layout: int | None,
) -> RideCatalog:
    """Open the ride catalog, publishing its tables if needed.

    Given only ``schema``, the output directory is placed in the Spark warehouse. Without
    ``schema``, the schema name is derived from a hash of the output path.
    """
    catalog = RideCatalog(spark, schema) if schema is not None else None
    if catalog and output_dir is None:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        output_dir = files.join(warehouse_dir, f"{catalog.schema.lower()}_rides")
    out = OutputFolder(spark, output_dir, "ride_catalog", data_dir=data_dir)
    digest = hashlib.sha256(out.path.encode()).hexdigest()
    catalog = catalog or RideCatalog(spark, f"railway_{digest[:12]}")
    catalog.publish(Railway(spark, data_dir), out, **layout)
    return catalog


def publish_ride_accounts(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    output_dir: str | None = None,
    buckets: int | None = None,
    ranges: int = 8,
    min_crowd: int = 1_000_000,
) -> DataFrame:
    """Publish rides, stops and tickets bucketed by ride; return per-ride sales and passenger hours.

    The first run fixes the number of ``buckets`` and ``ranges``. A ride with more tickets than both
    an average bucket and ``min_crowd`` is treated as skewed and aggregated across many tasks;
    nothing else is shuffled.
    """
    layout = {"buckets": buckets, "ranges": ranges, "min_crowd": min_crowd}
    catalog = _open_catalog(spark, data_dir, schema, output_dir, **layout)
    tables = (catalog[name] for name in ("ride_info", "timetable", "tickets"))
    return accounts.compute_ride_metrics(*tables, crowded=catalog.crowded_rides())


def published_traffic_report(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    output_dir: str | None = None,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Build the main ridership report from the published tables without shuffling tickets or stops.

    If ``first`` or ``last`` is given, only tickets in that date range are counted, and ticket files
    that cannot contain a ride in the range are pruned.
    """
    catalog = _open_catalog(spark, data_dir, schema, output_dir)
    rides, stops, tickets = (
        catalog[name] for name in ("ride_info", "timetable", "tickets")
    )
    if first is not None or last is not None:
        stops = stops.where(is_in_date_range("planned_arrival_time", first, last))
        rides = materialize(rides.join(stops, "ride_id", "left_semi"))
        tickets = catalog.near_rides("tickets", rides)
    routes = Railway(spark, data_dir).routes
    per_ride = accounts.compute_daily_ride_metrics(
        rides, stops, tickets, routes, catalog.crowded_rides()
    )
    return traffic.traffic_report(traffic.aggregate_daily_traffic(per_ride))


def tickets_of_train(
    spark: SparkSession,
    data_dir: str,
    train_id: int,
    schema: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return a train's published tickets, reading only the files that may contain its rides."""
    catalog = _open_catalog(spark, data_dir, schema, output_dir)
    return catalog.on_rides("tickets", catalog.rides_of_trains([train_id])).drop(
        RIDE_RANGE
    )


def preview_train_deletion(
    spark: SparkSession,
    data_dir: str,
    trains: str | list[int] = SLOW_TRAINS_FILTER,
    threshold: int = fleet.AUDIT_THRESHOLD,
    schema: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the rows a cascade delete would remove per train, and flag if it would be ``logged``.

    Only the published files that may contain those trains' rides are read. Nothing is deleted.
    """
    catalog = _open_catalog(spark, data_dir, schema, output_dir)
    selected_trains = fleet.select_trains(Railway(spark, data_dir).trains, trains)
    rides = catalog.rides_of_trains(selected_trains)
    affected_rows = {
        name: catalog.on_rides(name, rides) for name in ("timetable", "tickets")
    }
    delete_counts = fleet.count_cascaded_rows(selected_trains, rides, **affected_rows)
    return delete_counts.withColumn("logged", col("count_deleted_tickets") > threshold)
