"""Catalog tables for rides, stops and tickets, with identical bucketing and partitioning.

Each table is bucketed by ``ride_id``, so joins and aggregations by ride need no shuffle. It is also
partitioned by ``ride_range``, which enables dynamic partition pruning when selecting rides.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    lit,
    percentile_approx,
    pmod,
    when,
)

from railtally.session import run_concurrently
from railtally.sources import files
from railtally.sources.lookup import covering
from railtally.sources.outputs import OutputFolder, publish
from railtally.sources.partitions import (
    ranged,
    ranged_distinct,
    get_rows_per_task,
    estimate_task_count,
)
from railtally.sources.railway import Railway, table_path
from railtally.sources.schemas import INT, extend_schema

RIDE_RANGE = "ride_range"

# Sort columns within a ride, per table.
_ORDERS = {"ride_info": [], "timetable": ["station_order"], "tickets": ["id"]}
# One task aggregates and sorts a whole bucket. Smaller buckets would only produce more files.
_TASK_LOADS_PER_BUCKET = 3
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 1 << 16
_MOST_BROADCAST_RIDES = 1_000_000
# Bucket pruning takes milliseconds for each id in an IN filter.
_MOST_LISTED_RIDES = 256
_PUBLICATION = "railtally.publication"
_CROWDED_RIDES = "railtally.crowded_rides"


class RideLayout(NamedTuple):
    """Bucketing and range partitioning spec for one published set of tables.

    ``bounds`` holds the lower ride id bound of every range but the first. ``crowded`` lists skewed
    rides. Each has more tickets than an average bucket, so there are fewer of them than buckets.
    """

    publication: str
    buckets: int
    bounds: list[int]
    crowded: list[int]

    @classmethod
    def fitting(
        cls,
        db: Railway,
        buckets: int | None = None,
        ranges: int = 8,
        min_crowd: int = 1_000_000,
    ) -> RideLayout:
        """Split rides into quantile ranges; derive ``buckets`` from row counts if not given."""
        ticket_count = db.tickets.count()
        skewed_ride_ids = []
        rows_per_bucket = _TASK_LOADS_PER_BUCKET * get_rows_per_task(db.spark)
        required_buckets = (
            1 << ((ticket_count + db.timetable.count()) // rows_per_bucket).bit_length()
        )
        buckets = buckets or min(max(required_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)
        quantiles = [i / ranges for i in range(ranges)]
        (lower_bounds,) = db.ride_info.agg(
            percentile_approx("ride_id", quantiles)
        ).first()
        if ticket_count > (skew_threshold := max(min_crowd, ticket_count // buckets)):
            counts_df = db.tickets.dropna(subset="ride_id").groupBy("ride_id").count()
            skewed_ride_ids = sorted(
                ride_id
                for ride_id, _ in counts_df.where(
                    col("count") > skew_threshold
                ).collect()
            )
        return cls(
            uuid.uuid4().hex,
            buckets,
            sorted(set(lower_bounds or []))[1:],
            skewed_ride_ids,
        )

    def ride_range(self) -> Column:
        """Map ``ride_id`` to its range index by binary search. Null ids map to the first range."""

        def build_search_expr(low: int, high: int) -> Column:
            if low == high:
                return lit(low)
            mid = (low + high) // 2
            in_upper_half = col("ride_id") >= self.bounds[mid]
            return when(in_upper_half, build_search_expr(mid + 1, high)).otherwise(
                build_search_expr(low, mid)
            )

        return build_search_expr(0, len(self.bounds))

    def arranged(
        self, rows: DataFrame, sort_cols: Sequence[str], once: bool
    ) -> DataFrame:
        """Add the range column and repartition for writing. Deduplicate rows if ``once`` is set.

        Each (range, bucket) pair produces one file. Large tables are range-partitioned by file and
        ``sort_cols``, which also splits skewed rides and adds at most one extra file per task.
        """
        bucket_id = pmod(F.hash("ride_id"), lit(self.buckets))
        df = rows.withColumn(
            "file", self.ride_range().cast("long") * self.buckets + bucket_id
        )
        if num_partitions := estimate_task_count(rows):
            df = (ranged_distinct if once else ranged)(
                df, num_partitions, "file", *sort_cols
            )
        else:
            df = (df.distinct() if once else df).hint("rebalance", "file")
        return df.drop("file").withColumn(RIDE_RANGE, self.ride_range())


class RideCatalog:
    """The ``ride_info``, ``timetable`` and ``tickets`` tables in one schema, such as ``rail``."""

    def __init__(self, spark: SparkSession, schema: str):
        if not re.fullmatch(r"\w+", schema, re.ASCII):
            raise ValueError(
                f"a schema is named with letters, digits and _, unlike {schema!r}"
            )
        self.spark = spark
        self.schema = schema

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def publish(
        self, db: Railway, out: OutputFolder, **layout_options: int | None
    ) -> None:
        """Write the three tables to ``out``, deduplicating tickets, and register them.

        A table appears in the catalog only once it is complete. Tables already in the directory are
        registered without being rewritten, so this also restores them in a new session. An existing
        catalog table from another source is never overwritten.
        """
        layout_path = out.below("_layout.json")

        def write_layout(staging_path: str) -> None:
            new_layout = RideLayout.fitting(db, **layout_options)
            files.write_text(self.spark, staging_path, json.dumps(new_layout._asdict()))

        publish(self.spark, layout_path, write_layout)
        layout = RideLayout(**json.loads(files.read_text(self.spark, layout_path)))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {self._at(out.path)}"
        )
        tables = {name: db[name] for name in _ORDERS}
        steps = {}
        for name, df in tables.items():
            if not self.spark.catalog.tableExists(self._qualified(name)):
                steps[name] = partial(
                    self._publish, name, df, table_path(out.path, name), layout
                )
            elif self._properties(name).get(_PUBLICATION) != layout.publication:
                raise FileExistsError(
                    f"{self.schema}.{name} exists and is not from {out.path}"
                )
        run_concurrently(self.spark, steps)

    def crowded_rides(self) -> list[int]:
        """Return the ids of skewed rides, which have too many tickets for a single bucket task."""
        return json.loads(self._properties("tickets")[_CROWDED_RIDES])

    def rides_of_trains(self, trains: Sequence[int] | DataFrame) -> DataFrame:
        """Return the rides for a list of train ids or a DataFrame with a ``train_id`` column."""
        if isinstance(trains, DataFrame):
            return self["ride_info"].join(trains, "train_id", "left_semi")
        return self["ride_info"].where(col("train_id").isin(*trains))

    def on_rides(self, table: str, rides: DataFrame) -> DataFrame:
        """Return the stops or tickets for ``rides``, a subset of this catalog's ``ride_info``.

        Up to a million rides are broadcast, which enables dynamic partition pruning on the range
        column. A filter on their ids also prunes buckets and row groups. Larger inputs use a
        bucketed join.
        """
        ride_filter = covering(rides, "ride_id", _MOST_LISTED_RIDES).condition()
        keys_df = rides.where(ride_filter).select(RIDE_RANGE, "ride_id")
        table_df = self[table].where(ride_filter)
        if keys_df.count() > _MOST_BROADCAST_RIDES:
            return table_df.join(keys_df, "ride_id", "left_semi").select(
                *table_df.columns
            )
        return table_df.join(broadcast(keys_df), keys_df.columns, "left_semi").select(
            *table_df.columns
        )

    def near_rides(self, table: str, rides: DataFrame) -> DataFrame:
        """Return a superset of :meth:`on_rides`, for callers that join to the rides themselves.

        The ranges and ride ids are collected eagerly, so the result is a plain scan of a few files.
        """
        (ranges,) = rides.agg(collect_set(RIDE_RANGE)).first()
        ride_filter = covering(rides, "ride_id", _MOST_LISTED_RIDES).condition()
        return self[table].where(col(RIDE_RANGE).isin(ranges) & ride_filter)

    def _publish(
        self, name: str, rows: DataFrame, path: str, layout: RideLayout
    ) -> None:
        sort_cols = ["ride_id", *_ORDERS[name]]
        staging_table = self._qualified(f"{name}_{uuid.uuid4().hex}")

        def write_bucketed(staging_path: str) -> None:
            writer = layout.arranged(rows, sort_cols, once=name == "tickets").write
            writer = writer.bucketBy(layout.buckets, "ride_id").sortBy(*sort_cols)
            location = files.qualify_path(self.spark, staging_path)
            writer.saveAsTable(
                staging_table, "parquet", partitionBy=RIDE_RANGE, path=location
            )
            # Bucketed writes require saveAsTable. The table is external, so DROP keeps its files.
            self.spark.sql(f"DROP TABLE {staging_table}")

        publish(self.spark, path, write_bucketed)
        self.spark.sql(f"""
            CREATE TABLE {staging_table} ({extend_schema(name, **{RIDE_RANGE: INT}).toDDL()}) USING parquet
            PARTITIONED BY ({RIDE_RANGE})
            CLUSTERED BY (ride_id) SORTED BY ({", ".join(sort_cols)}) INTO {layout.buckets} BUCKETS
            LOCATION {self._at(path)}
            TBLPROPERTIES (
                '{_PUBLICATION}' = '{layout.publication}', '{_CROWDED_RIDES}' = '{layout.crowded}'
            )
        """)
        self.spark.catalog.recoverPartitions(staging_table)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self._qualified(name)}")

    def _qualified(self, table: str) -> str:
        return f"`{self.schema}`.`{table}`"

    def _at(self, path: str) -> str:
        """Return a qualified path as a SQL literal; relative ones resolve against the warehouse."""
        return (
            "'"
            + re.sub(r"['\\]", r"\\\g<0>", files.qualify_path(self.spark, path))
            + "'"
        )

    def _properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(table)}").collect()
        )
