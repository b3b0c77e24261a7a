"""Numeric and time range operators: expand ranges into rows and find overlapping pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from railtally.operators.ordering import SplitWindow, total
from railtally.sources.scratch import materialize

# Expand ranges in chunks of this size so that array sizes do not grow with the range length.
_CHUNK_SIZE = 4096


def expand_range(
    df: DataFrame, output_col: str, first: Column | int, last: Column, stride: int = 1
) -> DataFrame:
    """Repeat each row for every value from ``first`` to ``last`` inclusive, in steps of ``stride``.

    The value is added as the bigint ``output_col``. An empty range or a null bound yields no rows.
    """
    if stride < 1:
        raise ValueError("the stride must be at least 1")
    first = lit(first).cast("long")
    last = last.cast("long")
    chunk_last = least(col("_chunk") + (_CHUNK_SIZE - 1) * stride, last)
    return (
        df.where(first <= last)
        .withColumn("_chunk", explode(sequence(first, last, lit(_CHUNK_SIZE * stride))))
        .withColumn(output_col, explode(sequence("_chunk", chunk_last, lit(stride))))
        .drop("_chunk")
    )


def find_overlapping_pairs(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find overlapping pairs of spans in each group, excluding those that only share an endpoint.

    ``spans`` must have non-null ``group_cols``, an ``id`` that is unique within its group, and
    ``start < end``. The result has the group columns, ``first_id < second_id``, ``overlap_start``
    and ``overlap_end``.

    Uses a sweep line: with a group's spans ranked by start, a span overlaps exactly those later
    spans that start before it ends. Their ranks are contiguous, so only matching pairs are built.
    """
    sweep_window = SplitWindow(group_cols, ["at", "opens", "id"])
    endpoints = array(
        struct(col("start").alias("at"), lit(1).alias("opens")),
        struct(col("end").alias("at"), lit(0).alias("opens")),
    )
    events = sweep_window.split(spans.select(*group_cols, "id", inline(endpoints)))
    ranked = materialize(
        sweep_window.before(events, started=total("opens"))
        .groupBy(*group_cols, "id")
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            F.min("started").alias("rank"),
            (F.max("started") - 1).alias("last_partner"),
        )
    )
    earlier = expand_range(
        ranked, "partner", col("rank") + 1, col("last_partner")
    ).select(
        *group_cols,
        col("partner").alias("rank"),
        col("id").alias("earlier_id"),
        col("end").alias("earlier_end"),
    )
    return earlier.join(ranked, [*group_cols, "rank"]).select(
        *group_cols,
        least("earlier_id", "id").alias("first_id"),
        greatest("earlier_id", "id").alias("second_id"),
        col("start").alias("overlap_start"),
        least("earlier_end", "end").alias("overlap_end"),
    )
