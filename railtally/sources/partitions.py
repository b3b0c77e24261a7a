"""Repartitioning helpers that size shuffles by row count.

Adaptive query execution (AQE) sizes tasks by compressed bytes. Narrow integer rows compress so well
that a task can receive millions of them, with as many entries in each of its hash tables.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from railtally.functions.columns import holds

ROWS_PER_TASK_SETTING = "spark.railtally.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 400_000
_SAMPLES_PER_TASK = 50


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per aggregation or sort task. It never affects results."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, None) or _DEFAULT_ROWS_PER_TASK)


def get_min_shuffle_tasks(spark: SparkSession) -> int:
    """Return the minimum task count after AQE coalescing, for all but tiny shuffles."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Return the task count for the largest DataFrame, or ``None`` if a default shuffle suffices.

    Each DataFrame is counted, unless it is too small to matter even at one byte per row.
    """
    spark = dfs[0].sparkSession
    threshold = get_min_shuffle_tasks(spark) * get_rows_per_task(spark)
    max_rows = max(
        (df.count() for df in dfs if estimate_size_bytes(df) > threshold), default=0
    )
    return ceil(max_rows / get_rows_per_task(spark)) if max_rows > threshold else None


def repartition_by_key(rows: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Hash-partition into ``tasks`` partitions, if set, replacing the next shuffle on ``key``."""
    return rows.repartition(tasks, *key) if tasks else rows


def ranged(rows: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    """Range-partition by ``key`` into ``tasks`` partitions, or let Spark choose the number."""
    return (
        rows.repartitionByRange(tasks, *key) if tasks else rows.repartitionByRange(*key)
    )


def crowded(df: DataFrame, tasks: int | None, column: str) -> Column | None:
    """Sample for hot keys that would each fill a task; return a predicate for them, or ``None``."""
    if not tasks:
        return None
    fraction = min(_SAMPLES_PER_TASK / get_rows_per_task(df.sparkSession), 1.0)
    sample_counts = (
        df.select(column).dropna().sample(fraction, seed=0).groupBy(column).count()
    )
    hot_key_counts = sample_counts.where(
        col("count") > fraction * get_rows_per_task(df.sparkSession)
    )
    hot_keys = [value for value, _ in hot_key_counts.collect()]
    return holds(col(column).isin(hot_keys)) if hot_keys else None


def ranged_distinct(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Range-partition by ``key`` and deduplicate. The last key column must be the row id.

    Duplicates are dropped after the shuffle, so no task has to hold all it scans in memory. Hot
    keys that would each fill a task are deduplicated before the shuffle.
    """
    if (is_hot_key := crowded(rows, tasks, key[-1])) is not None:
        rows = rows.where(~is_hot_key).union(rows.where(is_hot_key).distinct())
    return ranged(rows, tasks, *key).distinct()


def aggregate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    aggregates: Sequence[Column],
    tasks: int | None,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Group by ``key`` and compute ``aggregates`` with the given number of tasks.

    Repartitioned rows are aggregated only after the shuffle. The few large groups matching
    ``is_hot_key`` are partially aggregated before it, so no task receives such a group in full.
    """
    if is_hot_key is None:
        return repartition_by_key(rows, tasks, *key).groupBy(*key).agg(*aggregates)
    hot_key_results = aggregate_by_key(rows.where(is_hot_key), key, aggregates, None)
    return aggregate_by_key(rows.where(~is_hot_key), key, aggregates, tasks).union(
        hot_key_results
    )
