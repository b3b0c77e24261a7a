"""Near-duplicate detection with SimHash (Charikar 2002) and covering LSH (Pagh 2016).

Each hash table buckets fingerprints by the bits selected by one mask. The masks guarantee that any
two fingerprints within the Hamming radius share a bucket, so there are no false negatives.

Identical fingerprints are deduplicated first, oversized buckets are split into tiles, and each task
emits only a spanning forest of its matches, so large duplicate groups never expand into all pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from railtally.llm.batches import get_list_offsets
from railtally.llm.expressions import unique_column_name, to_utf8_bytes
from railtally.llm.tiles import TILE_COLUMNS, replicate_to_tiles, union_pairs
from railtally.operators.graphs import connected_components
from railtally.operators.joins import splittable_join
from railtally.sources.scratch import materialize, materialize_measuring

_SEED = 42
# The largest batch of shingles that cannot overflow the 16-bit counters.
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of each full text in a column, as a signed 64-bit integer.

    ASCII letters are lowercased, words are split on ASCII whitespace, and shingles are weighted by
    frequency. A bit is set if it is set in the XXH64 of more than half of the shingles. A text with
    fewer than ``shingle_words`` words is one shingle; null or wordless text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value, shingle_words) for value in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return fingerprint_udf(to_utf8_bytes(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def build_covering_masks(radius: int) -> list[int]:
    """Build 2^(radius + 1) - 1 signed 64-bit masks, at least one excluding any ``radius`` bits.

    Each bit is assigned a non-zero binary vector of length radius + 1, and mask v selects the bits
    whose vector has an odd dot product with v. The vectors of ``radius`` bits cannot span the whole
    space, so some v is orthogonal to all of them.
    """
    if not 0 <= radius <= 10:
        raise ValueError("the radius must be 0 to 10 bits; the tables double with each")
    num_tables = 2 ** (radius + 1) - 1
    masks = [
        sum(
            ((bit % num_tables + 1) & table).bit_count() % 2 << bit for bit in range(64)
        )
        for table in range(1, num_tables + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, including those of wordless
    texts, and ``component_id`` is the smallest key in the connected component. Duplicate rows are
    preserved. Rows with null keys are still matched, and a component with only null keys has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            col(key).alias("key"), fingerprint(text, shingle_words).alias("fingerprint")
        )
    )
    min_keys = find_component_min_keys(fingerprints, radius, slice_rows)
    return splittable_join(fingerprints, min_keys, "fingerprint").select(
        col("key").alias(key), "fingerprint", col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    slice_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row, unchanged, per :func:`near_duplicates` component: the smallest by key.

    Null keys sort last, and the text hash breaks ties between equal keys. All null and wordless
    texts belong to one component. The documents are anti-joined to the dropped keys, so no text is
    shuffled as long as those keys are small enough to broadcast and no kept row has duplicates.
    """
    row_key = struct(
        col(key).isNull().alias("keyless"),
        col(key).alias("key"),
        xxhash64(text).alias("text"),
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias("key"), fingerprint(text, shingle_words).alias("fingerprint")
        )
    )
    row_key_col = unique_column_name(docs, "identity")
    canonical = find_component_min_keys(fingerprints, radius, slice_rows).where(
        col("own") == col("smallest")
    )
    keep_flags = canonical.select(col("own").alias("key"), lit(True).alias("kept"))
    duplicates, repeated_key_count = materialize_measuring(
        fingerprints.groupBy("key")
        .count()
        .join(keep_flags, "key", "left")
        .where("kept IS NULL OR count > 1"),
        count("kept"),
    )
    # Match the stored type exactly so the join needs no cast and can reuse an upstream shuffle.
    keyed_docs = docs.withColumn(
        row_key_col, row_key.cast(duplicates.schema["key"].dataType)
    )
    keyed_docs = (
        keyed_docs.dropDuplicates([row_key_col]) if repeated_key_count else keyed_docs
    )
    dropped_keys = duplicates.where(isnull("kept")).select(
        col("key").alias(row_key_col)
    )
    return keyed_docs.join(dropped_keys, row_key_col, "left_anti").drop(row_key_col)


def find_component_min_keys(
    fingerprints: DataFrame, radius: int, slice_rows: int
) -> DataFrame:
    """Return each ``fingerprint``'s minimum key (``own``) and its component's (``smallest``)."""
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("key").alias("own")
        )
    )
    edges = _find_spanning_links(nodes.select("node"), radius, slice_rows)
    members = materialize(
        nodes.join(connected_components(nodes.select("node"), edges), "node")
    )
    min_keys = members.groupBy("component").agg(F.min("own").alias("smallest"))
    return splittable_join(members, min_keys, "component").select(
        col("node").alias("fingerprint"), "own", "smallest"
    )


def _find_spanning_links(nodes: DataFrame, radius: int, slice_rows: int) -> DataFrame:
    masks = lit(build_covering_masks(radius)).cast("array<long>")
    buckets = transform(
        masks, lambda mask: xxhash64(mask, col("node").bitwiseAND(mask))
    )
    bucketed_nodes = nodes.select("node", explode(buckets).alias("bucket"))
    tiles = (
        replicate_to_tiles(bucketed_nodes, ["bucket"], "node", slice_rows)
        .repartition("bucket", *TILE_COLUMNS)
        .groupBy("bucket", *TILE_COLUMNS)
        .agg(collect_list("node").alias("nodes"))
        .where(size("nodes") > 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_spanning_forest(batch["nodes"], radius)

    return tiles.select("nodes").mapInArrow(find_edges, "a long, b long")


def _build_spanning_forest(tiles: pa.Array, radius: int) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs within each tile, vectorised across tiles."""
    fingerprints = tiles.flatten().to_numpy()
    tile_offsets = get_list_offsets(tiles)
    tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    active, shift = np.arange(len(fingerprints)), 1
    while len(active := active[active + shift < tile_ends[active]]):
        distances = np.bitwise_count(
            (fingerprints[active] ^ fingerprints[active + shift]).view(np.uint64)
        )
        matches = active[distances <= radius]
        union_pairs(roots, node_ids[matches], node_ids[matches + shift])
        shift += 1
    non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
    return pa.record_batch(
        [distinct[non_roots], distinct[roots[non_roots]]], ["a", "b"]
    )
