"""Access a railway's tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType, TimestampType

from railtally.functions.times import (
    DateLike,
    truncate_to_month,
    parse_date,
    is_in_date_range,
)
from railtally.sources import files
from railtally.sources.layout import MONTH_COLUMN, newest_update, read_months
from railtally.sources.schemas import SCHEMAS, TIMESTAMP_NTZ, build_schema


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a railway table with its declared schema."""
    return _read_with_partition_columns(spark, data_dir, name).select(
        *SCHEMAS[name].names
    )


def _read_with_partition_columns(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table's declared columns, followed by any partition columns."""
    path = table_path(data_dir, name)
    if name == "timetable" and (update_no := newest_update(spark, path)) is not None:
        return read_months(spark, path, update_no)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a railway table with its stored column types, which must match across files.

    Missing columns are null. Timestamps are read as wall-clock time in any session time zone.
    """
    stored_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    dtypes = {
        field.name: stored_types.get(field.name, field.dataType)
        for field in SCHEMAS[name]
    }
    dtypes = {
        column: TIMESTAMP_NTZ if dtype == TimestampType() else dtype
        for column, dtype in dtypes.items()
    }
    return spark.read.schema(build_schema(**dtypes)).parquet(path).select(*dtypes)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


class Railway:
    """Exposes each table in :data:`SCHEMAS` as an attribute, such as ``db.tickets``.

    Tables passed as keyword arguments are used as is. The others are loaded lazily from
    ``data_dir``, so a job needs only the tables that it uses.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **tables: DataFrame
    ):
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"not railway tables: {sorted(unknown)}")
        self.spark = spark
        self._data_dir = data_dir
        self._given = tables
        self._tables = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._data_dir is None:
                raise KeyError(f"this railway has no table {name}")
            self._tables[name] = read_table(self.spark, self._data_dir, name)
        return self._tables[name]

    def __contains__(self, name: str) -> bool:
        if name in self._tables or self._data_dir is None:
            return name in self._tables
        return files.exists(self.spark, table_path(self._data_dir, name))

    def stops_of(self, rides: DataFrame) -> DataFrame:
        """Join the timetable to ``rides``, which must have one row per ``ride_id``."""
        return self.timetable.join(rides, "ride_id")

    def as_delivered(self, name: str) -> DataFrame:
        """Return a table with its stored column types, which may differ from the declared ones."""
        if name in self._given or self._data_dir is None:
            return self[name]
        path = table_path(self._data_dir, name)
        if newest_update(self.spark, path) is not None:
            return self[name]
        return read_raw_table(self.spark, path, name)

    def _month_folders(self) -> DataFrame | None:
        """Return the timetable with its ``month`` partition column, or ``None`` if it has none."""
        if "timetable" in self._given or self._data_dir is None:
            return None
        stops = _read_with_partition_columns(self.spark, self._data_dir, "timetable")
        return (
            stops.select(*SCHEMAS["timetable"].names, MONTH_COLUMN)
            if MONTH_COLUMN in stops.columns
            else None
        )

    def stops_by_month(self) -> DataFrame:
        """Return the timetable with the ``month`` of planned arrival, for partition pruning."""
        partitioned_stops = self._month_folders()
        if partitioned_stops is None:
            return self.timetable.withColumn(
                MONTH_COLUMN, truncate_to_month("planned_arrival_time")
            )
        return partitioned_stops

    def stops_between(
        self, start_date: DateLike | None, end_date: DateLike | None
    ) -> DataFrame:
        """Return the stops with a planned arrival in a date range. A ``None`` bound is open-ended.

        If the timetable is partitioned by month, only the partitions in the range are read.
        """
        if (stops := self._month_folders()) is None:
            stops = self.timetable
        else:
            start_month = start_date and parse_date(start_date).replace(day=1)
            stops = stops.where(
                is_in_date_range(MONTH_COLUMN, start_month, end_date)
            ).drop(MONTH_COLUMN)
        return stops.where(
            is_in_date_range("planned_arrival_time", start_date, end_date)
        )

    def replace(self, **tables: DataFrame) -> Railway:
        """Return a copy of this railway with the given tables replaced."""
        updated = Railway(self.spark, self._data_dir, **{**self._given, **tables})
        updated._tables = {**self._tables, **tables}
        return updated

    def or_empty(self, name: str) -> DataFrame:
        """Return a table, or an empty DataFrame if it does not exist yet."""
        return self[name] if name in self else empty_table(self.spark, SCHEMAS[name])

    def create_views(self) -> None:
        """Register every existing table as a temporary view of the same name."""
        for name in SCHEMAS:
            if name in self:
                self[name].createOrReplaceTempView(name)
