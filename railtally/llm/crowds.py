"""Dense clusters of similar vectors, which would cause bucket skew in every LSH table.

Clusters (the ``crowd`` column) are detected within oversized buckets, so their number is not fixed.
Each is partitioned into concentric rings around its centroid. If the outer angles of two rings sum
to less than the threshold angle, all their pairs are linked and are counted without comparison.
The remaining ring pairs are compared in tiles, once, regardless of the number of tables. Cluster
assignment affects only performance.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from railtally.llm.batches import matrix_to_lists, lists_to_matrix
from railtally.llm.tiles import TILE_COLUMNS
from railtally.llm.vectors import normalize_rows
from railtally.sources.scratch import materialize, materialize_measuring

SIGNATURE_BITS = 64
_PIVOTS_PER_BUCKET = 8
_MEMBERS_PER_CENTRE = 256
# Each ring's width is the threshold angle divided by this. The outermost ring is unbounded.
_NUM_RINGS = 8
# Angular tolerance, well above the floating-point error of arccos.
_ROUNDING_TOLERANCE = 1e-6


def find_dense_clusters(
    entries: DataFrame, bucket_cols: list[str], max_bucket_rows: int, threshold: float
) -> DataFrame | None:
    """Return the ``crowd`` id of each clustered ``node``, or ``None`` if no bucket is oversized.

    ``entries`` maps nodes to buckets and includes each vector's random-projection ``signature``.
    In a bucket with more than ``max_bucket_rows`` rows, the nodes with the lowest hashes are
    pivots. Each node is assigned to the lowest-hash similar pivot in any of its buckets. A
    cluster's lowest-hash node is a pivot in nearly all of its buckets, so members agree on it even
    though each table partitions them differently.
    """
    bucket_sizes = entries.groupBy(*bucket_cols).count()
    oversized, num_oversized = materialize_measuring(
        bucket_sizes.where(col("count") > max_bucket_rows), count("*")
    )
    if not num_oversized:
        return None
    oversized_entries = entries.join(oversized, bucket_cols, "left_semi").select(
        *bucket_cols, "node", "signature"
    )
    pivot = struct(xxhash64("node").alias("hash"), "node", "signature")
    pivots = materialize(
        _sample_per_group(oversized_entries, bucket_cols, _PIVOTS_PER_BUCKET)
        .groupBy(*bucket_cols)
        .agg(collect_list(pivot).alias("pivots"))
    )

    def is_similar(candidate: Column) -> Column:
        hamming_distance = bit_count(
            candidate["signature"].bitwiseXOR(col("signature"))
        )
        return hamming_distance <= _max_hamming_distance(threshold)

    min_pivot = F.min(array_min(F.filter("pivots", is_similar)))["node"]
    assignments = (
        entries.join(pivots, bucket_cols).groupBy("node").agg(min_pivot.alias("crowd"))
    )
    return materialize(assignments.dropna(subset="crowd"))


def _max_hamming_distance(threshold: float) -> float:
    """Return the mean Hamming distance at the threshold plus three standard deviations."""
    flip_prob = math.acos(threshold) / math.pi
    return SIGNATURE_BITS * flip_prob + 3 * math.sqrt(
        SIGNATURE_BITS * flip_prob * (1 - flip_prob)
    )


def _sample_per_group(
    df: DataFrame, group_cols: list[str], sample_size: int
) -> DataFrame:
    """Return up to ``sample_size`` rows per group, taking those with the lowest node hashes.

    Spark applies the limit before the shuffle, so a large group never ends up in one partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(xxhash64("node"), "node")
    )
    return (
        df.withColumn("place", row_number)
        .where(col("place") <= sample_size)
        .drop("place")
    )


def assign_rings(members: DataFrame, threshold: float) -> DataFrame:
    """Add a ``ring`` index to rows with ``node``, ``copies``, ``vector`` and ``crowd`` columns.

    Also adds ``rings``, the per-ring statistics of the row's cluster, ordered innermost first.
    """
    boundaries = math.acos(threshold) * np.arange(1, _NUM_RINGS) / _NUM_RINGS

    def compute_centroid(sample: pa.Table) -> pa.Table:
        vector_sum = normalize_rows(sample["vector"].combine_chunks()).sum(
            axis=0, keepdims=True
        )
        centroid = matrix_to_lists(vector_sum / (np.linalg.norm(vector_sum) or 1))
        return pa.table([sample["crowd"][:1], centroid], ["crowd", "centre"])

    @arrow_udf("long")
    def compute_ring(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        cosines = np.einsum(
            "ij,ij->i", normalize_rows(vectors), lists_to_matrix(centroids)
        )
        return pa.array(
            boundaries.searchsorted(
                np.arccos(cosines.clip(-1, 1)) + _ROUNDING_TOLERANCE
            )
        )

    samples = _sample_per_group(members, ["crowd"], _MEMBERS_PER_CENTRE).select(
        "crowd", "vector"
    )
    centroids = samples.groupBy("crowd").applyInArrow(
        compute_centroid, "crowd long, centre array<double>"
    )
    with_centroid = members.join(materialize(centroids), "crowd")
    with_ring = materialize(
        with_centroid.withColumn("ring", compute_ring("vector", "centre")).drop(
            "centre"
        )
    )
    ring_stats = (
        with_ring.groupBy("crowd", "ring")
        .agg(
            count("*").alias("size"),
            F.sum("copies").alias("all"),
            F.min("node").alias("first"),
        )
        .groupBy("crowd")
        .agg(
            sort_array(collect_list(struct("ring", "size", "all", "first"))).alias(
                "rings"
            )
        )
    )
    return with_ring.join(materialize(ring_stats), "crowd")


def infer_guaranteed_links(members: DataFrame) -> DataFrame:
    """Return each ``node``'s count of ``links`` implied by the rings, and a linked ``leader``."""
    linked_copies = _sum_inner_rings(_first_unresolved_ring(), lambda ring: ring["all"])
    own_copies = when(col("ring") < _first_unresolved_ring(), col("copies")).otherwise(
        0
    )
    leader = col("rings")[0]["first"].alias("leader")
    return members.select(
        "node", (linked_copies - own_copies).alias("links"), leader
    ).where("links > 0")


def tile_unresolved_pairs(members: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate members to tiles covering only the pairs :func:`infer_guaranteed_links` skips.

    Each ring is hash-partitioned into slices of up to roughly ``slice_rows`` rows, and a tile is a
    pair of slices. Adds the member's own ``slice`` and the two :data:`TILE_COLUMNS`.
    """

    def slice_offset(ring: Column) -> Column:
        return _sum_inner_rings(ring, lambda inner: ceil(inner["size"] / slice_rows))

    start_slice = slice_offset(col("ring"))
    end_slice = slice_offset(col("ring") + 1)
    first_unresolved = slice_offset(_first_unresolved_ring())
    num_slices = slice_offset(lit(_NUM_RINGS))
    tile_coords = [least("slice", "partner"), greatest("slice", "partner")]
    return (
        members.where(first_unresolved < num_slices)
        .withColumn(
            "slice", start_slice + pmod(F.hash("node"), end_slice - start_slice)
        )
        .withColumn("partner", explode(sequence(first_unresolved, num_slices - 1)))
        .withColumns(dict(zip(TILE_COLUMNS, tile_coords)))
        .drop("ring", "rings", "partner")
    )


def _first_unresolved_ring() -> Column:
    """Return the innermost ring that is not guaranteed to link fully with the row's own ring."""
    return _NUM_RINGS - 1 - col("ring")


def _sum_inner_rings(ring: Column, value_fn: Callable[[Column], Column]) -> Column:
    inner_rings = F.filter("rings", lambda stats: stats["ring"] < ring)
    return aggregate(
        inner_rings, lit(0).cast("long"), lambda acc, stats: acc + value_fn(stats)
    )
