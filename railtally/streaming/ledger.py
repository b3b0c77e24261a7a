"""Streaming state that never expires, stored so that each micro-batch scans little of it.

Rows are bucketed by ranges of one key, and a micro-batch reads only the buckets that its own rows
map to. Within those it reads only the row groups that may contain its keys. Every eight batches are
also compacted into one segment, every eight segments into a larger one, and so on. The history
before batch n therefore spans O(log n) directories, whose paths can be derived from n alone.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import DataType

from railtally.functions.columns import ColumnOrName, coalesce_zero, integer_divide
from railtally.sources import files
from railtally.sources.lookup import BatchKeyFilter, write_for_lookup
from railtally.sources.outputs import OutputFolder, DataFrameSource, publish
from railtally.sources.partitions import repartition_by_key
from railtally.sources.railway import empty_table
from railtally.sources.schemas import build_schema
from railtally.sources.scratch import materialize

_BUCKET_COLUMN = "shelf"
# Key ranges map to buckets round-robin, which caps the directory count even for sparse keys.
_NUM_BUCKETS = 1024
_COMPACTION_FAN_IN = 8


def bucket_by_range(key: ColumnOrName, width: int) -> Column:
    """Return a bucket expression that groups an integer key into ranges of ``width`` values."""
    return pmod(integer_divide(coalesce_zero(key), lit(width)), _NUM_BUCKETS)


def bucket_by_id(key: str) -> Column:
    """Return the bucket expression for ticket and change ids."""
    return bucket_by_range(key, 1 << 20)


def by_ride() -> Column:
    """Return the bucket expression for rows looked up by ``ride_id``."""
    return bucket_by_range("ride_id", 1 << 13)


class BatchLog:
    """An append-only log of rows, stored by micro-batch. Every batch from 0 on must be added.

    The first column is the lookup key and must be an integer. ``shelf`` is the bucket expression.
    """

    def __init__(
        self, out: OutputFolder, name: str, shelf: Column, **columns: DataType
    ):
        self._spark = out.spark
        self._path = out.below(name)
        self._shelf = shelf
        self._schema = build_schema(**columns)
        self._key = self._schema.names[0]

    def add(self, batch_id: int, source: DataFrameSource) -> DataFrame:
        """Write the batch unless it already exists, and return its stored rows."""
        return self._read([self._store(batch_id, 1, source)])

    def admit(
        self, df: DataFrame, batch_id: int, num_tasks: int | None = None
    ) -> DataFrame:
        """Deduplicate a batch, then store and return the rows not seen in earlier batches.

        For a large batch with few duplicates, ``num_tasks`` sets the deduplication parallelism.
        """
        distinct_df = repartition_by_key(
            df.select(*self._schema.names), num_tasks, *self._schema.names
        ).distinct()

        def find_unseen_rows() -> DataFrame:
            batch_df = materialize(distinct_df)
            new_df = batch_df.alias("new")
            old_df = self.near(batch_df, before=batch_id).alias("old")
            condition = [
                col(f"new.{name}").eqNullSafe(col(f"old.{name}"))
                for name in new_df.columns
            ]
            # A direct anti-join would shuffle the history; a semi-join can broadcast the batch.
            return new_df.join(
                old_df.join(new_df, condition, "left_semi"), condition, "left_anti"
            )

        return self.add(batch_id, find_unseen_rows if batch_id else distinct_df)

    def near(self, df: DataFrame, before: int) -> DataFrame:
        """Return a superset of the rows in earlier batches that match ``df`` on bucket and key."""
        if not before:
            return empty_table(self._spark, self._schema)
        buckets = {
            f"{_BUCKET_COLUMN}={n}"
            for (n,) in df.select(self._shelf).distinct().collect()
        }
        return BatchKeyFilter(df, self._key).narrow(
            self._read(list(self._history(before)), buckets)
        )

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        end_ids = [
            name.partition("-to-")[2]
            for name in files.list_names(self._spark, self._path)
        ]
        return self._read(
            list(self._history(max(map(int, filter(None, end_ids)), default=-1) + 1))
        )

    def _history(self, before: int) -> Iterator[str]:
        size = 1
        while before:
            while before % (size * _COMPACTION_FAN_IN):
                before -= size
                yield self._merged(before, size)
            size *= _COMPACTION_FAN_IN

    def _merged(self, start_id: int, size: int) -> str:
        def read_child_segments() -> DataFrame:
            if size == 1:
                raise FileNotFoundError(
                    f"batch {start_id} is missing from {self._path}"
                )
            step = size // _COMPACTION_FAN_IN
            return self._read(
                [self._merged(n, step) for n in range(start_id, start_id + size, step)]
            )

        return self._store(start_id, size, read_child_segments)

    def _store(self, start_id: int, size: int, source: DataFrameSource) -> str:
        def write(staging_path: str) -> None:
            df = (source if isinstance(source, DataFrame) else source()).to(
                self._schema
            )
            bucketed_df = df.withColumn(_BUCKET_COLUMN, self._shelf).hint(
                "rebalance", _BUCKET_COLUMN
            )
            write_for_lookup(
                bucketed_df, staging_path, self._key, folders=[_BUCKET_COLUMN]
            )

        path = files.join(self._path, f"{start_id}-to-{start_id + size - 1}")
        publish(self._spark, path, write)
        return path

    def _read(self, folders: list[str], buckets: set[str] | None = None) -> DataFrame:
        paths = [
            files.join(folder, name)
            for folder in folders
            for name in files.list_names(self._spark, folder)
            if name.startswith(_BUCKET_COLUMN) and (buckets is None or name in buckets)
        ]
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
