"""Storage layout of the two large tables, designed for efficient reads of a single day or ride."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from railtally.functions.times import truncate_to_month
from railtally.sources import files
from railtally.sources.partitions import crowded, ranged, estimate_task_count
from railtally.sources.schemas import DATE, extend_schema
from railtally.sources.scratch import COMPRESSION

MONTH_COLUMN = "month"
MONTHLY_STOPS_SCHEMA = extend_schema("timetable", month=DATE)
UPDATE_METADATA_FILE = "_update.json"

_UPDATE_DIR_PREFIX = "update="


def deduplicate_and_sort_tickets(tickets: DataFrame, source: DataFrame) -> DataFrame:
    """Deduplicate tickets and sort them by ``ride_id`` and ``id``, using one shuffle for both.

    The task count is estimated from the stored ``source`` that the tickets were selected from,
    which avoids recomputing them just for counting and sampling.
    """
    num_tasks = estimate_task_count(source)
    if (is_hot_key := crowded(source, num_tasks, "id")) is not None:
        tickets = tickets.where(~is_hot_key).union(tickets.where(is_hot_key).distinct())
    return (
        ranged(tickets, num_tasks, "ride_id", "id")
        .distinct()
        .sortWithinPartitions("ride_id", "id")
    )


def write_table(name: str, df: DataFrame, path: str, ordered: bool = False) -> None:
    """Write a railway table as Parquet.

    The timetable is partitioned by month of planned arrival, with a null partition for undated
    stops, and sorted by time. Tickets are clustered by ride, so Parquet statistics can skip other
    rides. Both sort orders end in the table's key, which spreads a peak hour or a busy ride across
    many tasks. Set ``ordered`` for tickets already sorted by :func:`deduplicate_and_sort_tickets`.
    """
    if name == "timetable":
        with_month = df.withColumn(
            MONTH_COLUMN, truncate_to_month("planned_arrival_time")
        )
        sorted_df = with_month.orderBy(
            MONTH_COLUMN, "planned_arrival_time", "ride_id", "station_order"
        )
        sorted_df.write.parquet(path, partitionBy=MONTH_COLUMN, compression=COMPRESSION)
    elif name == "tickets":
        sorted_df = df if ordered else df.orderBy("ride_id", "id")
        sorted_df.write.parquet(path, compression=COMPRESSION)
    else:
        df.write.parquet(path)


def update_path(path: str, update_no: int) -> str:
    """Return the directory of a timetable update written by :mod:`railtally.sources.monthly`."""
    return files.join(path, f"{_UPDATE_DIR_PREFIX}{update_no}")


def newest_update(spark: SparkSession, path: str) -> int | None:
    """Return the latest update number of a versioned timetable, or ``None`` for any other table."""
    if not files.exists(spark, update_path(path, 0)):
        return None
    names = files.list_names(spark, path)
    return max(
        int(name.removeprefix(_UPDATE_DIR_PREFIX))
        for name in names
        if name.startswith(_UPDATE_DIR_PREFIX)
    )


def read_update_metadata(spark: SparkSession, path: str, update_no: int) -> dict:
    """Read an update's ``purpose`` and ``months``, a map of each month to the update storing it."""
    return json.loads(
        files.read_text(
            spark, files.join(update_path(path, update_no), UPDATE_METADATA_FILE)
        )
    )


def read_months(
    spark: SparkSession, path: str, as_of: int, months: Collection[str] | None = None
) -> DataFrame:
    """Read all or selected month partitions of a versioned timetable as of the given update."""
    partition_paths = [
        files.join(update_path(path, update_no), f"{MONTH_COLUMN}={month}")
        for month, update_no in read_update_metadata(spark, path, as_of)[
            "months"
        ].items()
        if months is None or month in months
    ]
    reader = spark.read.schema(MONTHLY_STOPS_SCHEMA).option("basePath", path)
    return reader.parquet(*partition_paths).select(*MONTHLY_STOPS_SCHEMA.names)
