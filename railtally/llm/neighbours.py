"""Approximate nearest neighbour search using an adaptive dimension scan over an IVF index.

Each vector is assigned to the inverted list of its nearest centroid. Lists are split into shards,
and each shard is stored once, rotated and in column blocks. Searching never shuffles the indexed
vectors: queries are written to shared storage partitioned by list, and each shard streams the
queries for its list.

A query first scans its few nearest lists to obtain a search radius. It then scans its remaining
probe lists, where hypothesis tests against that radius prune most candidates early.

The number of probes is calibrated to reach the target recall against brute-force search on the
training sample. Clustered data needs few probes; unstructured data needs most of the lists.
"""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from railtally.llm.batches import (
    sizes_to_offsets,
    cpu_bound_partition_count,
    lists_to_matrix,
)
from railtally.llm.dimension_scan import (
    COLUMNS_PER_BLOCK,
    VectorBlock,
    to_column_blocks,
    padded_dimension,
    scan_nearest_neighbours,
)
from railtally.llm.locations import resolve_filesystem
from railtally.llm.vectors import count_by_dimension, is_valid_vector, random_rotation
from railtally.sources.scratch import drop_materialized, materialize, temporary_folder

_MATCHES_SCHEMA = "query_id long, id long, score double"
_SHARDS_SCHEMA = "list int, ids binary, originals binary, blocks binary"
_SAMPLE_ROWS_PER_LIST = 32
_MIN_SAMPLE_ROWS = 32_768
_KMEANS_ITERATIONS = 8
_RECALL_SAMPLE_QUERIES = 400
_QUERY_BATCH_SIZE = 256


class Quantiser(NamedTuple):
    """Coarse quantiser that maps vectors of a given dimension to the rotated space and to lists."""

    centre: np.ndarray
    rotation: np.ndarray
    # Scales typical components to about 1 so that they can be squared safely in float32.
    scale: float
    centroids: np.ndarray

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Centre, scale and rotate the vectors, returning float32."""
        with np.errstate(over="ignore"):
            return ((vectors - self.centre) * self.scale @ self.rotation).astype(
                np.float32
            )


class IvfIndex(NamedTuple):
    """Materialized inverted file (IVF) index over all vectors of a given dimension."""

    quantiser: Quantiser
    # One row per shard of a ``list``, with serialized ``ids``, ``originals`` and ``blocks``.
    shards: DataFrame
    list_sizes: np.ndarray
    probes: int
    sample_recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    sample_rows: int = 262_144,
    shard_rows: int = 4096,
    margin: float = 2.1,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, the ``key`` column and ``score``, which is the Euclidean
    distance between the original vectors in double precision. Ties go to the smaller integer key,
    and a query never matches the row with its own key. All vectors are indexed. The number of lists
    and the training sample grow with the square root of the row count, up to a sample of
    ``sample_rows`` vectors.

    Rows with a null key or a null, zero or non-finite vector are ignored. Rows are deduplicated by
    key, keeping the smallest valid vector. Vectors of different dimensions are never compared.
    Other columns are ignored, and empty input gives empty output.
    """
    vectors_df, queries_df = (
        materialize(_prepare_vectors(df, key, vector)) for df in (vectors, queries)
    )
    index_args = (k, recall, sample_rows, seed, shard_rows)
    indexes = {
        dimension: build_index(
            _filter_by_dimension(vectors_df, dimension), num_vectors, *index_args
        )
        for dimension, num_vectors in count_by_dimension(vectors_df, "vector").items()
    }
    drop_materialized(vectors_df)
    matches_df = vectors.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)
    for dimension, index in indexes.items():
        matches_df = matches_df.union(
            search_index(index, _filter_by_dimension(queries_df, dimension), k, margin)
        )
    return _select_top_k(matches_df, k).select(
        "query_id", "rank", col("id").alias(key), "score"
    )


def build_index(
    vectors_df: DataFrame,
    num_vectors: int,
    k: int,
    recall: float,
    sample_rows: int,
    seed: int,
    shard_rows: int = 4096,
) -> IvfIndex:
    """Build an IVF index from rows with a unique ``id`` and a valid ``vector`` of equal dimension."""
    sample_size = min(
        sample_rows,
        max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_LIST * _num_inverted_lists(num_vectors)),
    )
    sample_df = (
        vectors_df.orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(sample_size)
        .select("vector")
    )
    sample = lists_to_matrix(sample_df.toArrow()["vector"].combine_chunks())
    quantiser = _fit_quantiser(sample, num_vectors, np.random.default_rng(seed))

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rotated = quantiser.rotate(lists_to_matrix(batch["vector"]))
            list_ids = _nearest_centroid(rotated, quantiser.centroids).astype(np.int32)
            yield batch.append_column("list", list_ids)

    def serialize_shard(shard: pa.Table) -> pa.Table:
        originals = lists_to_matrix(shard["vector"].combine_chunks())
        originals = originals.astype(np.promote_types(originals.dtype, np.float32))
        arrays = (
            shard["id"].to_numpy(),
            originals,
            to_column_blocks(quantiser.rotate(originals)),
        )
        serialized = [[array.tobytes()] for array in arrays]
        return pa.table(
            [shard["list"][:1], *serialized], ["list", "ids", "originals", "blocks"]
        )

    assigned_df = materialize(
        vectors_df.mapInArrow(assign_lists, f"{vectors_df.schema.toDDL()}, list int")
    )
    counts_df = assigned_df.groupBy("list").count()
    list_sizes = np.zeros(len(quantiser.centroids), np.int64)
    for list_id, count in counts_df.collect():
        list_sizes[list_id] = count
    shards_df = materialize(
        assigned_df.join(broadcast(counts_df), "list")
        .withColumn("shard", pmod(xxhash64("id"), ceil(col("count") / shard_rows)))
        .repartition(cpu_bound_partition_count(vectors_df), "list", "shard")
        .groupBy("list", "shard")
        .applyInArrow(serialize_shard, _SHARDS_SCHEMA)
    )
    drop_materialized(assigned_df)
    recall_by_probes = _estimate_recall_by_probes(
        quantiser.rotate(sample), quantiser.centroids, k
    )
    num_probes = min(
        int(np.searchsorted(recall_by_probes, recall)) + 1, len(list_sizes)
    )
    return IvfIndex(
        quantiser,
        shards_df,
        list_sizes,
        num_probes,
        float(recall_by_probes[num_probes - 1]),
    )


def search_index(
    index: IvfIndex, queries: DataFrame, k: int, margin: float
) -> DataFrame:
    """Return candidates (``query_id``, ``id``, ``score``) including each query's approximate top ``k``."""
    quantiser = index.quantiser
    list_sizes = index.list_sizes
    num_probes = index.probes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _QUERY_BATCH_SIZE):
                batch = input_batch.slice(start, _QUERY_BATCH_SIZE)
                rotated = quantiser.rotate(lists_to_matrix(batch["vector"]))
                probe_lists = _select_probe_lists(
                    rotated, quantiser.centroids, list_sizes, num_probes, k
                )
                yield batch.append_column("lists", probe_lists)

    routed_df = materialize(
        queries.mapInArrow(route_queries, f"{queries.schema.toDDL()}, lists array<int>")
    )
    first_pass_probes = math.isqrt(num_probes)
    first_pass_cols = {
        "lists": F.slice("lists", 1, first_pass_probes),
        "radius": lit(math.inf),
    }
    first_pass_df = _scan(index, routed_df.withColumns(first_pass_cols), k, margin)
    radii_df = first_pass_df.where(col("rank") == k).select(
        col("query_id").alias("id"), "score"
    )
    second_pass_cols = {
        "lists": F.slice("lists", first_pass_probes + 1, len(list_sizes)),
        "radius": coalesce("score", lit(math.inf)),
    }
    bounded_queries_df = (
        routed_df.join(radii_df, "id", "left")
        .withColumns(second_pass_cols)
        .drop("score")
    )
    return first_pass_df.union(_scan(index, bounded_queries_df, k, margin)).drop("rank")


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        df.where(is_valid_vector(col(vector)) & col(key).isNotNull())
        .groupBy(col(key).cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
    )


def _filter_by_dimension(df: DataFrame, dimension: int) -> DataFrame:
    return df.where(size("vector") == dimension)


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return matches_df.withColumn("rank", rank).where(col("rank") <= k)


def _scan(index: IvfIndex, queries: DataFrame, k: int, margin: float) -> DataFrame:
    """Scan each query's ``lists`` and materialize its top ``k`` matches within its ``radius``."""
    quantiser = index.quantiser

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard_block = _deserialize_shard(shard, quantiser)
            for query_batch in _iter_query_batches(f"{folder}/list={shard['list']}"):
                vectors = lists_to_matrix(query_batch["vector"])
                blocks = to_column_blocks(quantiser.rotate(vectors))
                query_block = VectorBlock(query_batch["id"].to_numpy(), vectors, blocks)
                matches = scan_nearest_neighbours(
                    query_block,
                    query_batch["radius"].to_numpy(),
                    shard_block,
                    quantiser.scale,
                    k,
                    margin,
                )
                ids = [
                    query_block.ids[matches.queries],
                    shard_block.ids[matches.candidates],
                ]
                yield pa.record_batch(
                    [*ids, matches.distances], ["query_id", "id", "score"]
                )

    with temporary_folder(queries.sparkSession) as folder:
        probes_df = queries.withColumn("list", explode("lists")).drop("lists")
        probes_df.hint("rebalance", "list").write.parquet(folder, partitionBy="list")
        return materialize(
            _select_top_k(index.shards.mapInArrow(scan_shards, _MATCHES_SCHEMA), k)
        )


def _deserialize_shard(shard: dict, quantiser: Quantiser) -> VectorBlock:
    ids = np.frombuffer(shard["ids"], np.int64)
    itemsize = len(shard["originals"]) // (len(ids) * len(quantiser.centre))
    originals = np.frombuffer(shard["originals"], f"f{itemsize}").reshape(len(ids), -1)
    blocks = np.frombuffer(shard["blocks"], np.float32).reshape(
        -1, len(ids), COLUMNS_PER_BLOCK
    )
    return VectorBlock(ids, originals, blocks)


def _iter_query_batches(folder: str) -> Iterator[pa.RecordBatch]:
    """Yield the queries in ``folder`` in small batches. A list that no query probes has no folder."""
    file_system, path = resolve_filesystem(folder)
    for file_info in file_system.get_file_info(
        fs.FileSelector(path, allow_not_found=True)
    ):
        if file_info.extension == "parquet":
            with file_system.open_input_file(file_info.path) as source:
                reader = pq.ParquetFile(source, buffer_size=1 << 20)
                yield from reader.iter_batches(_QUERY_BATCH_SIZE, use_threads=False)


def _num_inverted_lists(num_vectors: int) -> int:
    return math.isqrt(num_vectors) // 2


def _fit_quantiser(
    sample: np.ndarray, num_vectors: int, rng: np.random.Generator
) -> Quantiser:
    """Fit a quantiser using Lloyd's k-means with about ``sqrt(num_vectors) / 2`` centroids."""
    dimension = sample.shape[1]
    centre = np.median(sample.astype(np.float64), axis=0)
    spread = float(np.median(np.abs(sample - centre).max(axis=1)))
    rotation = random_rotation(dimension, padded_dimension(dimension), rng)
    unfitted = Quantiser(centre, rotation, 1 / (spread or 1.0), np.empty(0))
    points = _clip_outliers(unfitted.rotate(sample))
    num_lists = max(
        1, min(_num_inverted_lists(num_vectors), len(points) // _SAMPLE_ROWS_PER_LIST)
    )
    centroids = points[-num_lists:].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroid(points, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[order], starts) / counts[:, None]
        )
    return unfitted._replace(centroids=centroids)


def _clip_outliers(rotated: np.ndarray) -> np.ndarray:
    """Clip extreme values so that list assignment cannot overflow."""
    return np.clip(rotated, -1e12, 1e12)


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's own squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * _clip_outliers(points) @ centroids.T


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate(
        [
            _relative_squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _estimate_recall_by_probes(
    sample: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Estimate recall within the sample when probing the nearest 1, 2, ... lists."""
    list_ids = _nearest_centroid(sample, centroids)
    points = _clip_outliers(sample)
    hits_by_rank = np.zeros(len(centroids))
    squared_norms = np.square(points).sum(axis=1)
    for query_idx, query in enumerate(points[:_RECALL_SAMPLE_QUERIES]):
        distances = squared_norms - 2 * (points @ query)
        distances[query_idx] = np.inf
        neighbours = np.argpartition(distances, min(k, len(distances) - 1))[:k]
        probe_ranks = np.argsort(
            np.argsort(_relative_squared_distances(query, centroids), kind="stable")
        )
        np.add.at(hits_by_rank, probe_ranks[list_ids[neighbours]], 1)
    return np.cumsum(hits_by_rank) / hits_by_rank.sum()


def _select_probe_lists(
    rotated: np.ndarray,
    centroids: np.ndarray,
    list_sizes: np.ndarray,
    num_probes: int,
    k: int,
) -> pa.Array:
    """Return each query's ``num_probes`` nearest lists in order, or more to cover ``k`` other vectors."""
    order = np.argsort(
        _relative_squared_distances(rotated, centroids), axis=1, kind="stable"
    ).astype(np.int32)
    preceding_counts = np.cumsum(list_sizes[order], axis=1) - list_sizes[order]
    probe_mask = (np.arange(len(list_sizes)) < num_probes) | (preceding_counts <= k)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(probe_mask.sum(axis=1)).astype(np.int32), order[probe_mask]
    )
