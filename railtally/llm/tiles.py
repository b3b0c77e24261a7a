"""Tiling for pairwise comparison within hash buckets of any size, and union-find over matches."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
)

from railtally.functions.columns import holds, coalesce_zero
from railtally.sources.scratch import materialize

# Together with the bucket columns, these identify a tile.
TILE_COLUMNS = ["low_slice", "high_slice"]


def replicate_to_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    key: str,
    slice_rows: int,
    clique: str | None = None,
) -> DataFrame:
    """Replicate rows, which must be unique by ``key``, so every pair in a bucket shares a tile.

    Each bucket is hash-partitioned into slices of up to roughly ``slice_rows`` rows. Each pair of
    slices, and each single slice, forms a tile, so no task holds more than two slices and a
    normal-sized bucket is one tile. Adds the row's ``slice`` and the two :data:`TILE_COLUMNS`.

    Rows with the same non-null ``clique`` need not be compared. The largest clique of an oversized
    bucket gets dedicated slices, paired only with the other slices, so its cost grows linearly.
    """
    if clique is None:
        bucket_sizes = df.groupBy(*bucket_cols).agg(
            count("*").alias("size"), lit(0).alias("apart")
        )
        in_largest_clique = lit(False)
    else:
        clique_size = when(col(clique).isNotNull(), col("count"))
        bucket_sizes = (
            df.groupBy(*bucket_cols, clique)
            .count()
            .groupBy(*bucket_cols)
            .agg(
                F.sum("count"),
                coalesce_zero(F.max(clique_size)),
                max_by(clique, clique_size),
            )
            .toDF(*bucket_cols, "size", "apart", "largest")
        )
        in_largest_clique = holds(col(clique) == col("largest"))
    oversized_buckets = materialize(bucket_sizes.where(col("size") > slice_rows))

    def count_slices(size: Column) -> Column:
        return ceil(coalesce_zero(size) / slice_rows).cast("int")

    num_regular_slices = greatest(count_slices(col("size") - col("apart")), lit(1))
    num_clique_slices = count_slices(col("apart"))
    clique_slice = when(
        in_largest_clique, num_regular_slices + pmod(F.hash(key), num_clique_slices)
    )
    num_partners = when(in_largest_clique, num_regular_slices).otherwise(
        num_regular_slices + num_clique_slices
    )
    tile_exprs = [least("slice", "partner"), greatest("slice", "partner")]
    return (
        df.join(oversized_buckets, list(bucket_cols), "left")
        .withColumn(
            "slice", clique_slice.otherwise(pmod(F.hash(key), num_regular_slices))
        )
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            *df.columns,
            "slice",
            *(expr.alias(name) for expr, name in zip(tile_exprs, TILE_COLUMNS)),
        )
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each ``left``/``right`` index pair, updating ``roots`` in place.

    On both entry and exit, ``roots`` maps each index to the smallest index in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def union_masked_pairs(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> None:
    """Apply :func:`union_pairs` to the pairs set in ``mask``, enumerating few even when dense."""
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    union_pairs(roots, left[rows], right[mask.argmax(axis=1)[rows]])
    union_pairs(roots, left[mask.argmax(axis=0)[columns]], right[columns])
    rows, columns = np.nonzero(mask & (roots[left, None] != roots[right]))
    union_pairs(roots, left[rows], right[columns])
