"""Track and allocate unused positive integers, stored as ranges.

A free range table has one row per run of consecutive free numbers, from ``first_id`` to ``last_id``
inclusive. ``free_before`` counts the free numbers below the range. The last range is unbounded and
has a null ``last_id``. Table size scales with the number of gaps, not with the count or magnitude
of the used numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    try_add,
    when,
)

from railtally.functions.columns import explode_rows
from railtally.operators.ordering import SplitWindow, running_max, total
from railtally.operators.ranges import expand_range
from railtally.sources.growing import AppendTable
from railtally.sources.schemas import LONG, build_schema

RANGES = build_schema(first_id=LONG, last_id=LONG, free_before=LONG)

_HIGHEST = 2**63 - 1
# Large ranges are split into chunks of this size so they can be expanded in parallel.
_NUMBERS_PER_TASK = 1 << 22


def free_ranges(used_df: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Subtract a single column of used numbers from ``among`` (default: all positive integers).

    Nulls, duplicates and numbers that were not free are ignored. Uses a sweep line: each range adds
    1 to a running sum over its extent and each used number subtracts 1. Adjacent deltas cancel out,
    so only run boundaries are sorted.
    """
    if among is None:
        among = used_df.sparkSession.sql(
            "SELECT 1L AS first_id, bigint(null) AS last_id"
        )
    number = col("number")
    last_id = coalesce("last_id", lit(_HIGHEST))
    used_numbers = (
        used_df.toDF("number").select(number.cast("long")).where(number > 0).distinct()
    )
    deltas = (
        among.select(
            explode_rows([col("first_id") - 1, 1], [last_id, -1]).alias("after", "step")
        )
        .union(used_numbers.select(explode_rows([number - 1, -1], [number, 1])))
        .groupBy("after")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )
    window = SplitWindow([], ["after"])
    partitioned_deltas = window.split(deltas)
    intervals = window.before(
        partitioned_deltas, level=total("step"), since=running_max("after")
    )
    size = col("after") - col("since")
    return window.before(
        intervals.where(col("level") == 1), free_before=total(size)
    ).select(
        (col("since") + 1).alias("first_id"),
        nullif("after", lit(_HIGHEST)).alias("last_id"),
        "free_before",
    )


def allocate_from_ranges(ranges: DataFrame, count: int) -> DataFrame:
    """Allocate the lowest ``count`` free numbers, adding the count ``taken`` from each range.

    Also adds ``next_id``, the lowest number left in the range, or null if it is exhausted.
    """
    size = coalesce("last_id", lit(_HIGHEST)) - col("first_id") + 1
    taken = least(greatest(count - col("free_before"), lit(0)), size)
    return ranges.withColumns(
        {"taken": taken, "next_id": when(taken < size, col("first_id") + taken)}
    )


def get_lowest_free_numbers(ranges: DataFrame, count: int) -> DataFrame:
    """Return the lowest ``count`` free numbers as ``number``, with a 1-based rank as ``turn``."""
    last_allocated_id = col("first_id") + (col("taken") - 1)
    chunks = allocate_from_ranges(ranges, count).withColumn(
        "last_id", last_allocated_id
    )
    chunks = expand_range(
        chunks, "start", col("first_id"), col("last_id"), _NUMBERS_PER_TASK
    )
    if count > _NUMBERS_PER_TASK:
        chunks = chunks.repartition(count // _NUMBERS_PER_TASK + 1, "start")
    chunk_end = least("last_id", try_add("start", lit(_NUMBERS_PER_TASK - 1)))
    rank = col("number") - col("first_id") + col("free_before") + 1
    return expand_range(chunks, "number", col("start"), chunk_end).select(
        rank.alias("turn"), "number"
    )


class NumberPool:
    """A persistent table of free ranges that allocates numbers by request ID.

    Each request persists the remaining ranges before returning any numbers. Requests are
    idempotent: a retry returns the same numbers, so a crash never leaks or reuses a number.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(**dict.fromkeys([*RANGES.names, "handed_out"], LONG))
        self._versions = AppendTable(spark, path, schema)

    def start_from(self, used_df: DataFrame) -> None:
        """Initialize the pool from a column of used numbers, storing its ranges as request 0."""
        self._versions.add(0, lambda: free_ranges(used_df))

    def ranges(self, before: int | None = None) -> DataFrame:
        """Return the current free ranges, or the ranges as they were before the given request."""
        if not (request_ids := self._versions.batches(before)):
            raise FileNotFoundError(
                f"{self._versions.path} has no ranges before request {before}"
            )
        return self._versions.read_batches(request_ids[-1:]).select(*RANGES.names)

    def take(self, request_id: int, count: int) -> DataFrame:
        """Allocate ``count`` numbers to a request using :func:`get_lowest_free_numbers`.

        A new request ID must be greater than all previous ones.
        """
        ranges = self.ranges(before=request_id)
        request_ids = self._versions.batches()
        if count < 0 or (
            request_id < request_ids[-1] and request_id not in request_ids
        ):
            raise ValueError(
                f"a new request needs a count from 0, and must follow {request_ids[-1]}"
            )
        remaining_ranges = allocate_from_ranges(ranges, count).dropna(subset="next_id")
        updated_cols = {
            "first_id": col("next_id"),
            "free_before": col("free_before") + col("taken") - count,
            "handed_out": lit(count),
        }
        stored_ranges = self._versions.add(
            request_id, remaining_ranges.withColumns(updated_cols)
        )
        if (
            request_id in request_ids
            and (previous_count := stored_ranges.first()["handed_out"]) != count
        ):
            raise ValueError(
                f"request {request_id} was for {previous_count} numbers, not {count}"
            )
        return get_lowest_free_numbers(ranges, count)
