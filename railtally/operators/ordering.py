"""Row numbering and running aggregates over groups that are too large for one task.

A standard window sends each whole group to one task. Here the rows are instead split into range
partitions of similar size, so a skewed group spans many partitions. Each partition is scanned
independently, and one row per partition carries the partial aggregates across the boundaries.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from railtally.functions.columns import ColumnOrName, coalesce_zero
from railtally.sources.scratch import materialize

_PARTITION_COLUMN = "_slice"
_SEQUENCE_COLUMN = "_serial"


class NumberedRows(NamedTuple):
    """Consecutively numbered rows and their count."""

    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> NumberedRows:
    """Number rows without gaps by ascending ``order_by``, which must uniquely identify each row."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _PARTITION_COLUMN: spark_partition_id(),
                _SEQUENCE_COLUMN: monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition, regardless of the input size.
    partition_stats = sorted(
        partitioned_df.groupBy(_PARTITION_COLUMN)
        .agg(F.min(_SEQUENCE_COLUMN), count("*"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    row_count = 0
    for partition_id, min_sequence, partition_size in partition_stats:
        offsets[partition_id] = start + row_count - min_sequence
        row_count += partition_size
    row_number = col(_SEQUENCE_COLUMN) + get(lit(offsets), _PARTITION_COLUMN)
    return NumberedRows(
        partitioned_df.withColumn(output_column, row_number).drop(
            _PARTITION_COLUMN, _SEQUENCE_COLUMN
        ),
        row_count,
    )


def assign_ids(
    incoming: DataFrame, existing: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive IDs to new rows, starting after the highest existing ID, or from 1."""
    max_id = existing.agg(coalesce_zero(F.max(id_column))).first()[0]
    return number_rows(incoming, order_by, id_column, start=max_id + 1).rows


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results over two ranges of rows can be merged."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> MergeableAggregate:
    """Return a sum aggregate that yields 0 when there are no rows."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce_zero(left) + coalesce_zero(right)
    )


def running_max(value: ColumnOrName) -> MergeableAggregate:
    """Return a max aggregate. For a struct that starts with the sort key, it yields the last row."""
    return MergeableAggregate(value, F.max, greatest)


def running_min(value: ColumnOrName) -> MergeableAggregate:
    """Return a min aggregate."""
    return MergeableAggregate(value, F.min, least)


class SplitWindow:
    """A window over non-null ``group_by`` columns, sorted by ``order_by``, that splits skewed groups.

    Call :meth:`split` first. Its result may be filtered and scanned any number of times.
    """

    def __init__(self, group_by: Sequence[str], order_by: Sequence[str]):
        self.group = list(group_by)
        self.order = list(order_by)

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and materialize them so that their partition IDs are stable."""
        partitioned_df = df.repartitionByRange(*self.group, *self.order)
        return materialize(
            partitioned_df.withColumn(_PARTITION_COLUMN, spark_partition_id())
        )

    def before(
        self, partitioned_df: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add a column for each aggregate, computed over the preceding rows in the group."""
        return self._scan(partitioned_df, aggregates, asc)

    def after(
        self, partitioned_df: DataFrame, **aggregates: MergeableAggregate
    ) -> DataFrame:
        """Add a column for each aggregate, computed over the following rows in the group."""
        return self._scan(partitioned_df, aggregates, desc)

    def _scan(
        self,
        partitioned_df: DataFrame,
        aggregates: dict[str, MergeableAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        partition_key = [_PARTITION_COLUMN, *self.group]
        preceding_rows = (
            Window.partitionBy(*partition_key)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_partitions = (
            Window.partitionBy(*self.group)
            .orderBy(direction(_PARTITION_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        carry_aggs = [
            agg.aggregate(name).over(preceding_partitions).alias(name)
            for name, agg in aggregates.items()
        ]
        # Each partition boundary splits at most one group, so carry rows are fewer than partitions.
        carry_df = (
            partitioned_df.groupBy(*partition_key)
            .agg(*partial_aggs)
            .select(
                *partition_key,
                when(
                    count("*").over(preceding_partitions) > 0, struct(*carry_aggs)
                ).alias("_carry"),
            )
            .where(col("_carry").isNotNull())
        )
        results = {
            name: agg.merge(
                agg.aggregate(agg.value).over(preceding_rows), col("_carry")[name]
            )
            for name, agg in aggregates.items()
        }
        return (
            partitioned_df.join(broadcast(carry_df), partition_key, "left")
            .withColumns(results)
            .drop("_carry")
        )
