"""Incremental Parquet tables with idempotent batch writes.

Each batch is a numbered partition directory that is committed once, so replaying it is a no-op.
A replayed batch can pass ``before`` to read the table as of its original run.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from railtally.sources import files
from railtally.sources.lookup import ROW_GROUP_ROWS, BatchKeyFilter, write_for_lookup
from railtally.sources.outputs import DataFrameSource, publish
from railtally.sources.partitions import ranged
from railtally.sources.railway import empty_table

BATCH_COLUMN = "batch"


class AppendTable:
    """An append-only table that can be read in full with ``spark.read.parquet(path)``.

    Assumes a single writer, so the directory is listed only once and batch ids are then tracked in
    memory. If an integer ``key`` column is given, the file layout is optimized for lookups on it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        name_parts = [name.partition("=") for name in files.list_names(spark, path)]
        self._batches = sorted(
            int(value) for column, _, value in name_parts if column == BATCH_COLUMN
        )

    def _batch_path(self, batch_id: int) -> str:
        return files.join(self.path, f"{BATCH_COLUMN}={batch_id}")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return [
            batch_id
            for batch_id in self._batches
            if before is None or batch_id < before
        ]

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch id as the last column."""
        if not batch_ids:
            return empty_table(self.spark, self.schema).withColumn(BATCH_COLUMN, lit(0))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._batch_path, batch_ids))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``."""
        return self.read_batches(self.batches(before)).drop(BATCH_COLUMN)

    def add(self, batch_id: int, source: DataFrameSource) -> DataFrame:
        """Write ``source`` as the given batch unless it exists, and return the committed rows."""

        def write_batch(staging_path: str) -> None:
            df = (source if isinstance(source, DataFrame) else source()).to(self.schema)
            if self.key is None:
                df.write.parquet(staging_path)
            else:
                write_for_lookup(df, staging_path, self.key)

        publish(self.spark, self._batch_path(batch_id), write_batch)
        self._batches = sorted({*self._batches, batch_id})
        return self.spark.read.schema(self.schema).parquet(self._batch_path(batch_id))

    def start_from(self, df: DataFrame) -> None:
        """Write the initial load, which precedes batch 0."""
        self.add(-1, df)

    def retire(self, since: int) -> None:
        """Roll back batch ``since`` and all later ones by moving them to hidden directories."""
        while self._batches and (batch_id := self._batches[-1]) >= since:
            hidden_path = files.join(
                self.path, f"_retired-{batch_id}-{uuid.uuid4().hex}"
            )
            files.rename(self.spark, self._batch_path(batch_id), hidden_path)
            self._batches.pop()

    def append(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and return the committed rows.

        Empty input is skipped, unless a first batch is needed to create the table.
        """
        if self.batches() and df.isEmpty():
            return empty_table(self.spark, self.schema)
        return self.add(max(self.batches(), default=-1) + 1, df)

    def matching(
        self, df: DataFrame, *key: str, before: int | None = None
    ) -> DataFrame:
        """Return the stored rows whose key appears in ``df``.

        Reads only row groups that may contain an incoming key, whether new or a late duplicate.
        """
        if self.batches(before):
            candidates_df = BatchKeyFilter(df, key[0]).narrow(self.read(before))
            if not candidates_df.isEmpty():
                return candidates_df.join(
                    df.select(*key).distinct(), list(key), "left_semi"
                )
        return empty_table(self.spark, self.schema)

    def unseen(self, df: DataFrame, *key: str, before: int | None = None) -> DataFrame:
        """Return the rows of an already deduplicated ``df`` whose key is not in the table.

        Going through :meth:`matching` lets Spark broadcast a small batch, whereas a direct
        anti-join would shuffle the full history.
        """
        return df.join(self.matching(df, *key, before=before), list(key), "left_anti")


class KeyedTable:
    """A merge-on-read table with one row per key, where each batch upserts whole rows.

    A batch writes only its changed rows, under ``changes``. Every ``snapshot_every`` batches, the
    table is compacted into ``snapshots`` if the accumulated read cost justifies the rewrite.
    Both are optimized for lookups on the first key column, which must be an integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self._changes = AppendTable(spark, files.join(path, "changes"), schema, key[0])
        self._snapshots = AppendTable(
            spark, files.join(path, "snapshots"), schema, key[0]
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches(before)[-1:]
        batch_ids = self._changes.batches(before)
        return snapshot_ids, [
            batch_id
            for batch_id in batch_ids
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]

    def batches(self) -> list[int]:
        """Return the merged batch ids in ascending order."""
        return self._changes.batches()

    def newest(self) -> int | None:
        """Return the latest batch id, or ``None`` if the table has not been initialized."""
        snapshot_ids, batch_ids = self._parts(None)
        return max(snapshot_ids + batch_ids, default=None)

    def start_from(
        self, df: DataFrame, batch_id: int = -1, num_partitions: int | None = None
    ) -> DataFrame:
        """Write and return a full snapshot as of ``batch_id``, the base for all later batches."""
        return self._snapshots.add(batch_id, ranged(df, num_partitions, *self.key))

    def retire(self, since: int) -> None:
        """Roll back to the state before batch ``since``."""
        self._snapshots.retire(since)
        self._changes.retire(since)

    def read(
        self,
        before: int | None = None,
        having: DataFrame | None = None,
        near: BatchKeyFilter | None = None,
    ) -> DataFrame:
        """Read the current state, or the state just before batch ``before``.

        ``having`` holds a prefix of the key columns. It filters rows before changes are merged into
        the snapshot, so only matching row groups are read. Pass ``near`` to reuse a key filter the
        caller has already built for ``having``.
        """
        snapshot_ids, batch_ids = self._parts(before)
        snapshot_df = self._snapshots.read_batches(snapshot_ids)
        changes_df = self._changes.read_batches(batch_ids)
        if having is not None and (snapshot_ids or batch_ids):
            near = BatchKeyFilter(having, self.key[0]) if near is None else near
            pruned_dfs = map(near.narrow, (snapshot_df, changes_df))
            snapshot_df, changes_df = (
                df.join(having, having.columns, "left_semi") for df in pruned_dfs
            )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        if len(batch_ids) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(desc(BATCH_COLUMN))
            changes_df = changes_df.withColumn(
                "age", row_number().over(dedup_window)
            ).where("age = 1")
        columns = self._changes.schema.names
        return unchanged_df.select(*columns).unionByName(changes_df.select(*columns))

    def merge(self, batch_id: int, source: DataFrameSource) -> DataFrame:
        """Upsert rows by key and return them. Keys must be non-null and unique within the batch."""
        committed_df = self._changes.add(batch_id, source)
        if self._snapshot_pays(*self._parts(batch_id + 1)):
            self.start_from(self.read(batch_id + 1), batch_id)
        return committed_df

    def _snapshot_pays(self, snapshot_ids: list[int], batch_ids: list[int]) -> bool:
        """Return whether the cost accumulated since the last snapshot justifies a compaction.

        Each batch opens the files of all earlier ones, costed at one row group per file. A large
        table with small changes is thus rarely rewritten, so per-batch cost does not scale with it.
        """
        if not batch_ids or len(batch_ids) % self.snapshot_every:
            return False
        files_opened = len(batch_ids) ** 2 // 2
        accumulated_cost = (
            self._changes.read_batches(batch_ids).count()
            + files_opened * ROW_GROUP_ROWS
        )
        return accumulated_cost >= self._snapshots.read_batches(snapshot_ids).count()
