"""Seeded random sampling whose results do not depend on row order or partitioning.

A pool is a DataFrame with one column of distinct, non-null keys. It is indexed once; each row then
computes a random index and looks up the corresponding member with an equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, least, lit, row_number

from railtally.functions.draws import random_index, seeded_hash, shuffled_index
from railtally.operators.ordering import NumberedRows, number_rows
from railtally.operators.ranges import expand_range

_MAX_SAMPLE_SIZE = 1_000_000
_INDEX_COLUMN = "_index"


def _index_pool(pool: DataFrame) -> NumberedRows:
    return number_rows(pool, pool.columns, _INDEX_COLUMN, start=0)


def sample_rows(df: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all if fewer, and add ``draw_no``.

    The sample is a top-k that ends in a single task, so sizes too large for one task are rejected.
    """
    if size > _MAX_SAMPLE_SIZE:
        raise ValueError(
            f"at most {_MAX_SAMPLE_SIZE} rows can be drawn; see DataFrame.sample"
        )
    sort_keys = [seeded_hash(seed, key), key]
    sampled = df.orderBy(*sort_keys).limit(size)
    return sampled.withColumn(
        "draw_no", row_number().over(Window.orderBy(*sort_keys)).cast("long")
    )


def sample_per_parent(
    parents: DataFrame, key: str, count: Column, pool: DataFrame, seed: int
) -> DataFrame:
    """Sample ``count`` distinct pool members for each parent, each with a 1-based ``position``.

    If ``count`` exceeds the pool size, the parent gets every member.
    """
    indexed_pool = _index_pool(pool)
    # The parents are tiny compared with the exploded output, so don't size tasks from the input.
    num_tasks = parents.sparkSession.sparkContext.defaultParallelism
    seeded_parents = parents.where(count > 0).withColumn("_lot", seeded_hash(seed, key))
    sample_size = least(count, lit(indexed_pool.size))
    # Every index has a match. An inner join would evaluate the index twice, due to its null check.
    return (
        expand_range(
            seeded_parents.repartition(num_tasks, key), "position", 1, sample_size
        )
        .withColumn(
            _INDEX_COLUMN, shuffled_index("position", indexed_pool.size, "_lot")
        )
        .join(indexed_pool.rows, _INDEX_COLUMN, "left")
        .select(key, col("position").cast("int"), *pool.columns)
    )


def assign_references(df: DataFrame, key: str, pool: DataFrame, seed: int) -> DataFrame:
    """Add one pool member to each row, sampled with replacement, or null if the pool is empty.

    The pool's column name is included in the hash, so different pools are sampled independently.
    """
    indexed_pool = _index_pool(pool)
    index = random_index(indexed_pool.size, seed, lit(pool.columns[0]), key)
    return (
        df.withColumn(_INDEX_COLUMN, index)
        .join(indexed_pool.rows, _INDEX_COLUMN, "left")
        .drop(_INDEX_COLUMN)
    )


def assign_random_parents(pool: DataFrame, parent_col: str, seed: int) -> DataFrame:
    """Assign each member a random lower-keyed member as ``parent_col``, forming a single tree."""
    (key,) = pool.columns
    members = _index_pool(pool).rows
    return (
        members.withColumn(_INDEX_COLUMN, random_index(col(_INDEX_COLUMN), seed, key))
        .join(members.withColumnRenamed(key, parent_col), _INDEX_COLUMN, "left")
        .drop(_INDEX_COLUMN)
    )
