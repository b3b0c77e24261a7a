"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, struct

from railtally.llm import crowds
from railtally.llm.binary_codes import may_reach_threshold, quantise, dequantise
from railtally.llm.embedding_dedup import find_near_duplicates, min_hash_tables
from railtally.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from railtally.llm.vectors import random_rotation
from tests.compare import assert_rows
from tests.llm import corpora

VECTOR_SCHEMA = "vec_id long, embedding array<float>, node int, kept int"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def quantise_round_trip(unit_vectors: np.ndarray, rng: np.random.Generator):
    rotation = random_rotation(unit_vectors.shape[1], 192, rng)
    return dequantise(*quantise(unit_vectors, rotation), rotation)


@pytest.mark.parametrize("dimension", [8, 64, 192])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(dimension):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(3000, dimension)))
    left = quantise_round_trip(vectors, rng)
    right = quantise_round_trip(make_vectors_at_cosine(vectors, 0.9, rng), rng)
    assert (left.vectors * right.vectors).sum(axis=1).mean() == pytest.approx(
        0.9, abs=0.005
    )
    candidate_mask = may_reach_threshold(left, right, 0.9, miss_chance=0.01)
    assert candidate_mask.diagonal().mean() >= 0.99 and candidate_mask.mean() < 0.01


@pytest.mark.parametrize("dimension", [2, 64, 192])
@pytest.mark.parametrize("key_bits", [5, 19])
def test_lsh_false_negative_rate_is_within_bound(dimension, key_bits):
    rng, miss_rates = np.random.default_rng(3), []
    num_tables = min_hash_tables(384, key_bits, 0.9, miss_chance=0.02)
    for _ in range(40):
        vectors = normalize_rows(rng.normal(size=(500, dimension)))
        planes = np.hstack([random_rotation(dimension, 192, rng) for _ in range(2)])
        differing_bits = (vectors @ planes > 0) != (
            make_vectors_at_cosine(vectors, 0.9, rng) @ planes > 0
        )
        bit_indices = [rng.permutation(384)[:key_bits] for _ in range(num_tables)]
        miss_rates.append(differing_bits[:, bit_indices].any(axis=2).all(axis=1).mean())
    assert 0.004 < np.mean(miss_rates) < 0.025


def test_near_threshold_pairs_in_skewed_buckets_match_brute_force(spark, cluster_like):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(300, 24)))
    borderline = make_vectors_at_cosine(base, rng.uniform(0.89, 0.91, (300, 1)), rng)
    clustered = make_vectors_at_cosine(
        base[[0, 0, 0, 2] * 150], rng.uniform(0.95, 1, (600, 1)), rng
    )
    parts = [
        base,
        3 * borderline,
        make_vectors_at_cosine(borderline, 0.92, rng),
        clustered,
        base[[0, 1] * 250],
    ]
    points = rng.permutation(np.concatenate(parts)).astype("f4")
    unit_vectors = normalize_rows(points.astype("f8"))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = corpora.components(range(len(points)), zip(*np.nonzero(adjacency)))

    vectors_df = corpora.create_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    assert_rows(
        find_near_duplicates(vectors_df, slice_rows=256),
        [
            (
                key,
                int(adjacency[key].sum()) - 1,
                component_ids[key],
                component_ids[key] == key,
            )
            for key in component_ids
        ],
    )


def test_rings_and_tiles_cover_each_cluster_pair_exactly_once(spark):
    rng = np.random.default_rng(4)
    centres = normalize_rows(rng.normal(size=(2, 16))).repeat(150, axis=0)
    cosines = np.append(rng.uniform(0.99, 1, 150), rng.uniform(0.85, 1, 150))
    points = make_vectors_at_cosine(centres, cosines[:, None], rng)
    rows = [(node, node // 150, 1, point) for node, point in enumerate(points.tolist())]
    vectors_df = spark.createDataFrame(
        rows, "node long, crowd long, copies long, vector array<double>"
    )
    members_df = crowds.assign_rings(vectors_df, 0.9)

    tiles = crowds.tile_unresolved_pairs(members_df, slice_rows=16).groupBy(
        "crowd", *TILE_COLUMNS
    )
    pair_counts = np.zeros((300, 300), int)
    for _, low, high, tile_rows in tiles.agg(
        collect_list(struct("slice", "node"))
    ).collect():
        for left, right in combinations(sorted(tile_rows), 2):
            if (left.slice, right.slice) == (low, high):
                pair_counts[[left.node, right.node], [right.node, left.node]] += 1
    assert pair_counts.max() == 1 and not pair_counts[:150].any()

    inferred_edges = (
        np.kron(np.eye(2), np.ones((150, 150))) - np.eye(300) - pair_counts
    ).astype(bool)
    assert (
        inferred_edges[150:].any() and (points @ points.T)[inferred_edges].min() >= 0.9
    )
    expected = [
        (node, degree)
        for node, degree in enumerate(inferred_edges.sum(axis=1).tolist())
        if degree
    ]
    assert_rows(
        crowds.infer_guaranteed_links(members_df).select("node", "links"), expected
    )


def test_finds_complete_dense_clusters_regardless_of_relative_size(spark):
    # 600 clusters of 40 nodes, each split across two buckets in every hash table, plus singletons.
    entries_df = spark.range(25_000).selectExpr(
        "id AS node",
        "xxhash64(id DIV 40) ^ shiftleft(1L, int(id % 40)) AS signature",
        "explode(sequence(0, 23)) AS table",
    )
    bucket = expr(
        "if(node < 24000, 2 * (node DIV 40) + pmod(hash(node, table), 2), node)"
    )
    clusters_df = crowds.find_dense_clusters(
        entries_df.withColumn("bucket", bucket), ["table", "bucket"], 8, 0.9
    )
    ranges_df = (
        clusters_df.groupBy("crowd")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("crowd")
    )
    assert_rows(ranges_df, [(start, start + 39, 40) for start in range(0, 24_000, 40)])


def test_tiling_avoids_self_join_of_large_clique(spark):
    nodes_df = spark.range(2000).selectExpr(
        "id", "0 AS bucket", "if(id < 30, NULL, 7) AS clique"
    )
    tiled_df = replicate_to_tiles(
        nodes_df, ["bucket"], "id", slice_rows=20, clique="clique"
    )
    tiles = [
        sorted(ids)
        for *_, ids in tiled_df.groupBy(*TILE_COLUMNS).agg(collect_list("id")).collect()
    ]
    covered_pairs = {pair for tile in tiles for pair in combinations(tile, 2)}
    assert covered_pairs >= {
        (left, right) for left in range(30) for right in range(left + 1, 2000)
    }
    assert max(map(len, tiles)) < 70 and sum(map(len, tiles)) < 4 * 2000


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(-1, [1.0, 0.0]), (-1, [1.0, 0.0]), (2, [1e38, 1e37]), (3, [1e-44, -0.0])]
    rows += [(4, [-1.0, 0.0]), (5, [7.0]), (6, [9.0]), (None, [1.0, 0.0])]
    rows += enumerate(invalid_vectors * 2, 10)
    assert_rows(
        find_near_duplicates(corpora.create_df(spark, VECTOR_SCHEMA, rows)),
        [
            (-1, 2, -1, True),
            (2, 2, -1, False),
            (3, 2, -1, False),
            (5, 1, 5, True),
            (6, 1, 5, False),
        ]
        + [(key, 0, key, True) for key in (4, None, *range(10, 24))],
    )
