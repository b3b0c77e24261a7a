"""A versioned timetable, partitioned by month, whose updates rewrite only the affected partitions.

    update=0/month=2023-03-01/    initial load of the full timetable
    update=0/month=2023-04-01/
    update=1/month=2023-04-01/    April as of update 1; March is still read from update 0

Each update directory also holds monthly statistics, rejected rows, an index of the rides in its
partitions, and metadata mapping each month to the update that stores it. An update is published
with a single rename, so a stop that moves to another month never appears duplicated or missing.
Files are immutable, and the table can be read as of any update.
"""

import json
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, concat_ws, ifnull, lit

from railtally.functions.columns import coalesce_zero, explode_rows
from railtally.functions.times import truncate_to_month
from railtally.functions.travel import is_off_schedule
from railtally.session import run_concurrently
from railtally.sources import files, layout
from railtally.sources.layout import MONTH_COLUMN
from railtally.sources.lookup import BatchKeyFilter, write_for_lookup
from railtally.sources.outputs import publish
from railtally.sources.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    SCHEMAS,
    STOP_KEY,
    STRING,
    extend_schema,
    build_schema,
)
from railtally.sources.scratch import materialize_measuring, temporary_steps

_ACCOUNT = "account.parquet"
_DIRECTORY = "rides.parquet"
_REJECTED = "rejected.parquet"
_CHANGE_METRICS = ["changed", "moved_out", "moved_in", "added"]
_TOTAL_METRICS = ["stops", "off_schedule"]
_MONTH_STATS_SCHEMA = build_schema(
    month=DATE, **dict.fromkeys(_CHANGE_METRICS + _TOTAL_METRICS, LONG)
)
_RIDE_INDEX_SCHEMA = build_schema(
    ride_id=LONG, month=DATE, changed=BOOLEAN, update_no=LONG
)
_REJECTED_SCHEMA = extend_schema("timetable_changes", reason=STRING, update_no=LONG)
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ChangeSet(NamedTuple):
    """The changes to apply in one update.

    ``replaced`` holds the new values of existing stops, with their current ``month`` partition.
    ``added`` holds new stops, and ``rejected`` the rejected timetable changes, with a ``reason``.
    ``afterwards`` is a post-publish callback; it is missed if the job stops right after publishing.
    """

    replaced: DataFrame
    added: DataFrame | None = None
    rejected: DataFrame | None = None
    afterwards: Callable[[], None] | None = None


def _partition_value(month: Column) -> Column:
    return ifnull(month.cast("string"), lit(_NULL_PARTITION))


class MonthlyTimetable:
    """A stored timetable and its numbered updates. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start_from(self, timetable: DataFrame) -> None:
        """Write the full timetable as update 0, unless it already exists."""
        if self.newest_update() is None:
            self._publish(0, "store", timetable, {}, [])

    def newest_update(self) -> int | None:
        """Return the number of the latest published update."""
        return layout.newest_update(self.spark, self.path)

    def months(self, as_of: int) -> list[date]:
        """Return the first day of each month that has stops as of the given update."""
        month_to_update = self._record(as_of)["months"]
        return sorted(
            date.fromisoformat(month)
            for month in month_to_update
            if month != _NULL_PARTITION
        )

    def read(
        self, as_of: int | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the stops with their ``month`` as of the given update, by default the latest.

        If ``days`` is given, only their months are read; other partitions are not even listed.
        """
        months = None if days is None else {str(day.replace(day=1)) for day in days}
        update_no = self.newest_update() if as_of is None else as_of
        return layout.read_months(self.spark, self.path, update_no, months)

    def stops_of(self, rides: DataFrame, as_of: int) -> DataFrame:
        """Return all stops, with their ``month``, for the rides in a materialized DataFrame.

        The ride indexes are used to read only the month partitions that contain those rides.
        """
        month_to_update = self._record(as_of)["months"]
        ride_ids = rides.select("ride_id").distinct()
        key_filter = BatchKeyFilter(rides, "ride_id")

        def filter_to_rides(df: DataFrame) -> DataFrame:
            return key_filter.narrow(df).join(ride_ids, "ride_id", "left_semi")

        ride_index = filter_to_rides(self._directories(month_to_update.values()))
        partitions = (
            ride_index.select(_partition_value(col(MONTH_COLUMN)), "update_no")
            .distinct()
            .collect()
        )
        months = {
            month
            for month, update_no in partitions
            if month_to_update.get(month) == update_no
        }
        return filter_to_rides(layout.read_months(self.spark, self.path, as_of, months))

    def changed_rides(self, update_no: int) -> DataFrame:
        """Return the ``ride_id`` of each ride in which the update replaced or added a stop."""
        return (
            self._directories([update_no]).where("changed").select("ride_id").distinct()
        )

    def rejected(self) -> DataFrame:
        """Return the changes rejected by any update, with ``reason`` and ``update_no``."""
        update_numbers = range(1, (self.newest_update() or 0) + 1)
        paths = (
            files.join(layout.update_path(self.path, n), _REJECTED)
            for n in update_numbers
        )
        existing_paths = filter(partial(files.exists, self.spark), paths)
        return self.spark.read.schema(_REJECTED_SCHEMA).parquet(*existing_paths)

    def account(self, update_no: int) -> DataFrame:
        """Return an update's statistics for each ``month`` that had stops before or after it.

        ``changed`` counts replaced stops, including those that ``moved_out`` to another month.
        ``moved_in`` counts stops from other months and ``added`` counts new ones. ``stops`` is the
        total after the update, including those that are ``off_schedule``.
        """
        path = files.join(layout.update_path(self.path, update_no), _ACCOUNT)
        return (
            self.spark.read.schema(_MONTH_STATS_SCHEMA)
            .parquet(path)
            .select(
                lit(update_no).alias("update_no"),
                *_MONTH_STATS_SCHEMA.names,
                (col("changed") + col("moved_in") + col("added") > 0).alias(
                    "rewritten"
                ),
            )
        )

    def update(
        self,
        purpose: str,
        build_changes: Callable[[int], ChangeSet],
        update_no: int | None = None,
    ) -> DataFrame:
        """Upsert stops and return the update's statistics (see :meth:`account`).

        ``build_changes`` receives the number of the base update. The call is idempotent: nothing
        is written if ``update_no`` already exists with the same ``purpose``. By default,
        ``update_no`` is the latest update if its purpose matches, and the next one otherwise.
        """
        latest = self.newest_update()
        if latest is None:
            raise FileNotFoundError(
                f"{self.path} is not a timetable that is maintained by month"
            )
        if update_no is None:
            update_no = latest + (self._record(latest)["purpose"] != purpose)
        if not 0 < update_no <= latest + 1:
            raise ValueError(
                f"the next update of {self.path} is {latest + 1}, not {update_no}"
            )
        if update_no > latest:
            with temporary_steps(self.spark):
                self._replace(update_no, purpose, build_changes(latest))
        elif (existing_purpose := self._record(update_no)["purpose"]) != purpose:
            raise FileExistsError(
                f"update {update_no} of {self.path} was another one: {existing_purpose}"
            )
        return self.account(update_no)

    def _replace(self, update_no: int, purpose: str, changes: ChangeSet) -> None:
        old_month = col(MONTH_COLUMN)
        new_month = truncate_to_month("planned_arrival_time")
        columns = SCHEMAS["timetable"].names
        upserts = changes.replaced.select(*columns, MONTH_COLUMN, lit(0).alias("added"))
        if changes.added is not None:
            upserts = upserts.union(changes.added.select(*columns, new_month, lit(1)))
        month_sets = [
            collect_set(_partition_value(month)) for month in (old_month, new_month)
        ]
        changed, months_text = materialize_measuring(
            upserts, concat_ws(" ", *month_sets)
        )
        affected_months = set(months_text.split())
        month_to_update = self._record(update_no - 1)["months"]

        existing_stops = layout.read_months(
            self.spark, self.path, update_no - 1, affected_months
        )
        unchanged = existing_stops.join(changed, STOP_KEY, "left_anti").select(*columns)
        moved = (~old_month.eqNullSafe(new_month)).cast("int")
        change_stats = explode_rows(
            [old_month, 1 - col("added"), moved, 0, 0],
            [new_month, 0, 0, moved, "added"],
        )
        is_unaffected = ~_partition_value(old_month).isin(*affected_months)
        unaffected_stats = self.account(update_no - 1).where(
            is_unaffected & (col("stops") > 0)
        )
        self._publish(
            update_no,
            purpose,
            unchanged.union(changed.select(*columns)),
            {
                month: n
                for month, n in month_to_update.items()
                if month not in affected_months
            },
            [
                changed.select(change_stats.alias(MONTH_COLUMN, *_CHANGE_METRICS)),
                unaffected_stats.select(MONTH_COLUMN, *_TOTAL_METRICS),
            ],
            changed.select("ride_id", new_month),
            changes.rejected,
        )
        if changes.afterwards:
            changes.afterwards()

    def _publish(
        self,
        update_no: int,
        purpose: str,
        stops: DataFrame,
        unaffected_months: dict[str, int],
        extra_stats: list[DataFrame],
        changed_ride_months: DataFrame | None = None,
        rejected: DataFrame | None = None,
    ) -> None:
        update_columns = {"update_no": lit(update_no).cast(LONG)}

        def write(staging_path: str) -> None:
            layout.write_table("timetable", stops, staging_path)
            name_parts = [
                name.partition("=")
                for name in files.list_names(self.spark, staging_path)
            ]
            months = unaffected_months | {
                month: update_no
                for column, _, month in name_parts
                if column == MONTH_COLUMN
            }
            written_stops = self.spark.read.schema(layout.MONTHLY_STOPS_SCHEMA).parquet(
                staging_path
            )
            ride_index = _build_ride_index(
                written_stops, changed_ride_months
            ).withColumns(update_columns)
            writers = {
                _ACCOUNT: _compute_month_stats(
                    written_stops, extra_stats
                ).write.parquet,
                _DIRECTORY: partial(write_for_lookup, ride_index, key="ride_id"),
            }
            if rejected is not None:
                writers[_REJECTED] = rejected.withColumns(update_columns).write.parquet
            steps = {
                name: partial(writers[name], files.join(staging_path, name))
                for name in writers
            }
            run_concurrently(self.spark, steps)
            metadata = json.dumps(
                {"purpose": purpose, "months": months}, sort_keys=True
            )
            files.write_text(
                self.spark,
                files.join(staging_path, layout.UPDATE_METADATA_FILE),
                metadata,
            )

        publish(self.spark, layout.update_path(self.path, update_no), write)

    def _directories(self, update_numbers: Iterable[int]) -> DataFrame:
        paths = [
            files.join(layout.update_path(self.path, n), _DIRECTORY)
            for n in set(update_numbers)
        ]
        return self.spark.read.schema(_RIDE_INDEX_SCHEMA).parquet(*paths)

    def _record(self, update_no: int) -> dict:
        return layout.read_update_metadata(self.spark, self.path, update_no)


def _compute_month_stats(stops: DataFrame, extra_stats: list[DataFrame]) -> DataFrame:
    count_columns = {"stops": lit(1), "off_schedule": is_off_schedule().cast("int")}
    stats = stops.withColumns(count_columns).to(_MONTH_STATS_SCHEMA)
    for df in extra_stats:
        stats = stats.unionByName(df, allowMissingColumns=True)
    sums = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in _CHANGE_METRICS + _TOTAL_METRICS
    ]
    return stats.groupBy(MONTH_COLUMN).agg(*sums)


def _build_ride_index(
    stops: DataFrame, changed_ride_months: DataFrame | None
) -> DataFrame:
    """Return one row per ride and month, flagged ``changed`` if any of its stops changed."""
    ride_months = stops.select("ride_id", MONTH_COLUMN, lit(False).alias("changed"))
    if changed_ride_months is not None:
        ride_months = ride_months.union(
            changed_ride_months.withColumn("changed", lit(True))
        )
    ride_index = ride_months.groupBy("ride_id", MONTH_COLUMN).agg(
        bool_or("changed").alias("changed")
    )
    return ride_index.repartitionByRange("ride_id")
