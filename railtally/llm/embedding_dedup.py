"""Near-duplicate embedding detection by cosine similarity, using random-rotation binary codes.

1. Identical vectors are deduplicated into one node that records the number of copies.
2. Only the codes are shuffled, into the buckets of several LSH tables, each keyed by a subset of
   the code's bits. Keys get longer as the data grows, and oversized buckets are split into tiles.
3. In each tile, the codes' confidence bounds select candidate pairs that may reach the threshold.
   A pair is assigned to the first table in which it collides, so it is counted once.
4. Vectors are joined only to rows in a candidate pair, and those pairs are verified exactly. A tile
   emits link counts and a spanning forest, never the pairs themselves.

Pairs within a large, dense cluster are excluded from the LSH tables. They are either counted in
bulk or filtered and verified in the cluster's own tiles: see :mod:`railtally.llm.crowds`.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from railtally.functions.columns import coalesce_zero
from railtally.llm import crowds
from railtally.llm.batches import (
    matrix_to_lists,
    to_binary_array,
    flatten_binary_array,
    cpu_bound_partition_count,
)
from railtally.llm.binary_codes import may_reach_threshold, quantise, dequantise
from railtally.llm.tiles import TILE_COLUMNS, replicate_to_tiles, union_masked_pairs
from railtally.llm.vectors import (
    count_by_dimension,
    is_valid_vector,
    random_rotation,
    rescale_rows,
    normalize_rows,
)
from railtally.operators.graphs import connected_components
from railtally.sources.scratch import drop_materialized, materialize

_BUCKET_COLUMNS = ["table", "bucket"]
_MIN_CODE_BITS = 192
_CHUNK_ROWS = 256
_CODES_SCHEMA = "node long, signature long, code binary, buckets array<long>"
_LINKS_SCHEMA = "node long, links long, leader long"


class _LshScheme(NamedTuple):
    """Random LSH parameters and matching criteria for vectors of a given dimension."""

    rotations: list[np.ndarray]
    # For each table, the bit positions in the two codes that make up its bucket key.
    key_bits: np.ndarray
    threshold: float
    miss_chance: float

    def layout(self) -> np.dtype:
        """Return the dtype of a vector's shuffled record. Its size is independent of table count."""
        codes_field = ("codes", "u1", (2, self.rotations[0].shape[1] // 8))
        return np.dtype([codes_field, ("factors", "f4", (2,))])

    def buckets(self, codes: np.ndarray, num_tables: int | None = None) -> np.ndarray:
        """Return bucket keys by table and row for the first ``num_tables`` tables (default all)."""
        bits = np.unpackbits(codes.reshape(len(codes), -1).T.copy(), axis=0)
        positions = self.key_bits[:num_tables]
        keys = np.zeros(
            (len(positions), len(codes)), np.min_scalar_type(2 ** positions.shape[1])
        )
        for position in positions.T:
            keys = 2 * keys + bits[position]
        return keys


def find_near_duplicates(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
    miss_chance: float = 1e-5,
    slice_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return each row's integer ``key``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives. Hashing and candidate filtering each miss a pair exactly at the
    threshold with probability ``miss_chance``, and more similar pairs far less often. The component
    id is the smallest key in the connected component, and that row is kept.

    Vectors that are null, zero or non-finite, or have a null key, are never linked, nor are vectors
    of different dimensions. Rows that share a key are deduplicated to their minimum valid vector.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_valid = is_valid_vector(col(vector)) & col(key).isNotNull()
    keyed_vectors = materialize(
        vectors.groupBy(col(key).cast("long").alias("key"))
        .agg(F.min(when(is_valid, col(vector))).alias("vector"))
        .withColumn(
            "content", struct(*(xxhash64(lit(salt), "vector") for salt in (0, 1)))
        )
    )
    nodes = materialize(
        keyed_vectors.where(col("vector").isNotNull())
        .groupBy("content")
        .agg(F.min("key"), count("*"), first("vector"))
        .toDF("content", "node", "copies", "vector")
    )
    links = vectors.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(0)
    for dimension, num_vectors in count_by_dimension(nodes, "vector").items():
        dimension_nodes = nodes.where(size("vector") == dimension)
        scheme = _build_lsh_scheme(
            dimension, num_vectors, threshold, miss_chance, slice_rows, seed
        )
        links = links.union(_find_links(dimension_nodes, scheme, slice_rows))
    links = materialize(links)
    edges = links.select(col("node").alias("a"), col("leader").alias("b"))
    node_results = materialize(
        nodes.drop("vector")
        .join(connected_components(nodes.select("node"), edges), "node")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    )
    drop_materialized(nodes, links)
    component = coalesce("component", "key")
    return keyed_vectors.join(node_results, "content", "left").select(
        col("key").alias(key),
        (coalesce_zero("links") + coalesce_zero(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("key")).alias("kept"),
    )


def _build_lsh_scheme(
    dimension: int,
    num_vectors: int,
    threshold: float,
    miss_chance: float,
    slice_rows: int,
    seed: int,
) -> _LshScheme:
    """Build a scheme with buckets of about half a slice and enough tables for ``miss_chance``."""
    num_key_bits = max(0, math.ceil(math.log2(2 * num_vectors / slice_rows)))
    rng = np.random.default_rng(seed)
    code_bits = max(_MIN_CODE_BITS, 8 * math.ceil(dimension / 8))
    rotations = [random_rotation(dimension, code_bits, rng) for _ in range(2)]
    num_tables = min_hash_tables(2 * code_bits, num_key_bits, threshold, miss_chance)
    key_bits = np.stack(
        [rng.permutation(2 * code_bits)[:num_key_bits] for _ in range(num_tables)]
    )
    return _LshScheme(rotations, key_bits, threshold, miss_chance)


def min_hash_tables(
    code_bits: int, key_bits: int, threshold: float, miss_chance: float
) -> int:
    """Return the fewest tables that keep the miss rate at the threshold within ``miss_chance``.

    All keys are sampled from the same code, so the tables are only conditionally independent given
    the pair's Hamming distance. The miss probability is averaged over its binomial distribution.
    """
    flip_prob, distance_pmf = math.acos(threshold) / math.pi, np.ones(1)
    for _ in range(code_bits):
        distance_pmf = np.convolve(distance_pmf, [1 - flip_prob, flip_prob])
    remaining_bits = code_bits - np.arange(key_bits)
    distances = np.arange(code_bits + 1)[:, None]
    table_miss_prob = 1 - np.maximum(1 - distances / remaining_bits, 0).prod(axis=1)
    return bisect_left(
        range(2**31),
        True,
        lo=1,
        key=lambda n: distance_pmf @ table_miss_prob**n <= miss_chance,
    )


def _find_links(nodes: DataFrame, scheme: _LshScheme, slice_rows: int) -> DataFrame:
    """Return each ``node``'s count of ``links`` and a connected ``leader``, per tile or cluster."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_encode_batch(batch, scheme) for batch in batches)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for left_idx, right_idx, mask in _iter_candidate_pairs(tile, scheme):
            is_candidate[left_idx[mask.any(axis=1)]] = is_candidate[
                right_idx[mask.any(axis=0)]
            ] = True
        return tile.filter(is_candidate)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, scheme)

    def find_lsh_links(df: DataFrame) -> DataFrame:
        entries = _explode_buckets(df, "crowd", "code")
        tiles = replicate_to_tiles(
            entries, _BUCKET_COLUMNS, "node", slice_rows, clique="crowd"
        )
        candidates = _group_by_tile(tiles).applyInArrow(filter_candidates, tiles.schema)
        return _group_by_tile(candidates.join(nodes, "node")).applyInArrow(
            verify, _LINKS_SCHEMA
        )

    nodes, null_cluster = nodes.select("node", "copies", "vector"), lit(None).cast(
        "long"
    )
    encoded = materialize(
        nodes.select("node", "vector").mapInArrow(encode, _CODES_SCHEMA)
    )
    clusters = crowds.find_dense_clusters(
        _explode_buckets(encoded, "signature"),
        _BUCKET_COLUMNS,
        slice_rows,
        scheme.threshold,
    )
    if clusters is None:
        return find_lsh_links(encoded.withColumn("crowd", null_cluster))

    members = clusters.join(encoded.select("node", "code"), "node").join(nodes, "node")
    members = crowds.assign_rings(members, scheme.threshold)
    # Treat each cluster as a bucket of the first table, so no pair is deferred to another tile.
    bucket_overrides = {"table": lit(0), "bucket": col("crowd"), "crowd": null_cluster}
    tiles = crowds.tile_unresolved_pairs(members, slice_rows).withColumns(
        bucket_overrides
    )
    cluster_links = (
        _group_by_tile(tiles)
        .applyInArrow(verify, _LINKS_SCHEMA)
        .union(crowds.infer_guaranteed_links(members))
    )
    return find_lsh_links(encoded.join(clusters, "node", "left")).union(cluster_links)


def _explode_buckets(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    return encoded.select(
        "node", *extra_cols, posexplode("buckets").alias(*_BUCKET_COLUMNS)
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    return df.repartition(
        cpu_bound_partition_count(df), *_BUCKET_COLUMNS, *TILE_COLUMNS
    ).groupBy(*_BUCKET_COLUMNS, *TILE_COLUMNS)


def _encode_batch(batch: pa.RecordBatch, scheme: _LshScheme) -> pa.RecordBatch:
    unit_vectors = normalize_rows(batch["vector"])
    records = np.zeros(len(batch), scheme.layout())
    for side, rotation in enumerate(scheme.rotations):
        records["codes"][:, side], records["factors"][:, side] = quantise(
            unit_vectors, rotation
        )
    signatures = records["codes"][:, 0, : crowds.SIGNATURE_BITS // 8].copy()
    offsets = np.arange(len(batch) + 1) * records.itemsize
    return pa.record_batch(
        {
            "node": batch["node"],
            "signature": signatures.view(np.int64).ravel(),
            "code": to_binary_array(records.view(np.uint8), offsets),
            "buckets": matrix_to_lists(
                scheme.buckets(records["codes"]).T.astype(np.int64)
            ),
        }
    )


class _PairMask(NamedTuple):
    """Two arrays of row indices into a tile, and a boolean mask over their cross product."""

    ones: np.ndarray
    others: np.ndarray
    marked: np.ndarray


def _iter_candidate_pairs(tile: pa.Table, scheme: _LshScheme) -> Iterator[_PairMask]:
    """Yield, in chunks, the pairs assigned to this tile that need exact verification.

    The row with the lower (slice, node) always supplies the first code, so every pass over the tile
    makes the same decision for a pair.
    """
    slices, (table, _, low_slice, high_slice) = tile["slice"].to_numpy(), _get_tile_key(
        tile
    )
    order = np.lexsort([tile["node"].to_numpy(), slices])
    num_low_rows = np.count_nonzero(slices == low_slice)
    if low_slice != high_slice and num_low_rows == len(tile):
        return
    records = flatten_binary_array(tile["code"].combine_chunks())[0].view(
        scheme.layout()
    )[order]
    left_decoded, right_decoded = (
        dequantise(records["codes"][:, side], records["factors"][:, side], rotation)
        for side, rotation in enumerate(scheme.rotations)
    )
    # A cluster id is always the id of a clustered node, so it cannot collide with an unclustered one.
    cluster_ids = pc.coalesce(tile["crowd"], tile["node"]).to_numpy()[order]
    excluded_groupings = [cluster_ids, *scheme.buckets(records["codes"], table)]
    positions = np.arange(len(tile))
    for start in range(0, num_low_rows, _CHUNK_ROWS):
        left_rows = slice(start, min(start + _CHUNK_ROWS, num_low_rows))
        right_rows = slice(start if low_slice == high_slice else num_low_rows, None)
        mask = may_reach_threshold(
            left_decoded.take(left_rows),
            right_decoded.take(right_rows),
            scheme.threshold,
            scheme.miss_chance,
        )
        mask[:, :_CHUNK_ROWS] &= (
            positions[left_rows, None] < positions[right_rows][:_CHUNK_ROWS]
        )
        if pairs := _exclude_same_group_pairs(
            _PairMask(positions[left_rows], positions[right_rows], mask),
            excluded_groupings,
        ):
            yield _PairMask(order[pairs.ones], order[pairs.others], pairs.marked)


def _exclude_same_group_pairs(
    pairs: _PairMask, groupings: list[np.ndarray]
) -> _PairMask | None:
    """Return the pairs that share no group, if any. Compacts the mask whenever that halves it."""
    left_idx, right_idx, mask = pairs
    for group_ids in [*groupings, None]:
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        if not len(rows):
            return None
        if 2 * len(rows) * len(columns) <= mask.size:
            left_idx = left_idx[rows]
            right_idx = right_idx[columns]
            mask = mask[rows].take(columns, axis=1)
        if group_ids is not None:
            mask &= group_ids[left_idx, None] != group_ids[right_idx]
    return _PairMask(left_idx, right_idx, mask)


def _get_tile_key(tile: pa.Table) -> list[int]:
    return [tile[name][0].as_py() for name in (*_BUCKET_COLUMNS, *TILE_COLUMNS)]


def _verify_candidates(tile: pa.Table, scheme: _LshScheme) -> pa.Table:
    vectors = rescale_rows(tile["vector"].combine_chunks())
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    leaders = np.arange(len(nodes))
    for left_idx, right_idx, mask in _iter_candidate_pairs(tile, scheme):
        cosines = vectors[left_idx] @ vectors[right_idx].T
        cosines /= np.sqrt(np.outer(squared_norms[left_idx], squared_norms[right_idx]))
        is_linked = mask & (cosines >= scheme.threshold)
        link_counts[left_idx] += np.einsum("ij,j->i", is_linked, copies[right_idx])
        link_counts[right_idx] += np.einsum("ij,i->j", is_linked, copies[left_idx])
        union_masked_pairs(leaders, left_idx, right_idx, is_linked)
    return pa.table(
        [nodes, link_counts, nodes[leaders]], ["node", "links", "leader"]
    ).filter(link_counts > 0)
