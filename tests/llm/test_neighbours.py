"""Test approximate nearest neighbour search against brute force."""

import math
import re

import numpy as np
import pytest

from railtally.llm import jobs
from railtally.llm.dimension_scan import VectorBlock, to_column_blocks, survivors
from railtally.llm.neighbours import build_index, find_nearest_neighbours, search_index
from tests.compare import assert_rows
from tests.llm import corpora
from tests.plans import collect_job_plans

VECTOR_SCHEMA = "vec_id long, embedding array<float>, id int, score int"


def compute_recall(
    results: list, vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    assert sorted(row[:2] for row in results) == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in query_ids
        for _, neighbour_id in sorted(
            (math.dist(vectors[query_id], v), key)
            for key, v in vectors.items()
            if key != query_id
        )[:10]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def make_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(50, 4, (20, 40))
    return (
        centres[rng.integers(20, size=num_rows)] + rng.normal(size=(num_rows, 40))
    ).astype("f4")


def test_recall_on_sample_embeddings(spark, test_data):
    vectors = corpora.read(test_data / "sf0.1", "embeddings", "embedding")
    results = jobs.nearest_embeddings(spark, str(test_data / "sf0.1")).collect()
    assert (
        compute_recall(
            results, vectors, sorted(key for key in vectors if key % 100 == 0)
        )
        >= 0.9
    )


def test_shards_hot_vector_and_breaks_ties_by_lowest_id(spark, cluster_like):
    points = make_clustered_vectors(1500)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = corpora.create_df(spark, VECTOR_SCHEMA, vectors.items())
    results = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id < 240"), shard_rows=64
    ).collect()
    assert compute_recall(results, vectors, list(range(240))) >= 0.9
    assert [r.vec_id for r in sorted(results) if r.query_id == 99] == list(
        range(0, 30, 3)
    )


def test_clustered_data_needs_few_probes(spark):
    vectors_df = corpora.create_df(
        spark,
        "id long, vector array<float>",
        enumerate(make_clustered_vectors(4000).tolist()),
    )
    index = build_index(vectors_df, 4000, k=10, recall=0.97, sample_rows=2000, seed=0)
    assert index.list_sizes.sum() == 4000
    assert index.sample_recall >= 0.97 and index.probes <= len(index.list_sizes) / 4

    # Indexed vectors are scanned directly from Parquet without a shuffle, regardless of query count.
    plans = "\n".join(
        collect_job_plans(lambda: search_index(index, vectors_df, k=10, margin=2.1))
    )
    scan_parents = re.findall(
        r"(\w+) [^\n]*\n[^\n]*FileScan parquet \[[^\]]*blocks", plans
    )
    assert scan_parents == ["MapInArrow"] * 2


def test_first_column_block_prunes_most_candidates():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 64)).astype("f4")
    points[1:6] = points[0] + rng.normal(0, 0.3, (5, 64))
    # Make the remaining dimensions equal so that only the first block can prune candidates.
    points[6:, 16:] = points[0, 16:]
    query, candidates = (
        VectorBlock(None, vectors, to_column_blocks(vectors))
        for vectors in (points[:1], points)
    )
    _, retained_indices = survivors(
        query, np.array([5.0]), candidates, np.ones((1, 2000), bool), margin=2.1
    )
    within_radius = np.linalg.norm(points - points[0], axis=1) <= 5
    assert (
        set(range(6)) <= set(retained_indices)
        and len(retained_indices) < within_radius.sum() / 3
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (4, [2.0**126, 0.0]),
        (5, [7.0]),
        (6, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = corpora.create_df(spark, VECTOR_SCHEMA, rows)
    assert_rows(
        find_nearest_neighbours(
            vectors_df, vectors_df.where("vec_id NOT IN (2, 3, 6)")
        ),
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 2.0**126), (5, 1, 6, 2.0)]
        + [(4, neighbour_id, neighbour_id, 2.0**126) for neighbour_id in (1, 2, 3)],
    )
