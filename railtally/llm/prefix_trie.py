"""Conversation prefix trie, for finding shared prefixes and the savings from deduplicating them.

Each turn is reduced to a 128-bit hash and a size on the map side, so no text is shuffled.
Conversations are range-partitioned into shards by their turn hashes and then by key. This avoids
skew: a prefix or entire conversation shared by a third of the table is spread over many shards.

Each shard builds a local trie (:mod:`railtally.llm.trie_shard`). Only nodes on the path of its first
or last conversation can extend into an adjacent shard. These boundary nodes are merged from at most
one row per shard each; all other nodes are final once their shard is built.
"""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from railtally.functions.columns import coalesce_zero
from railtally.llm import trie_shard
from railtally.llm.batches import (
    sizes_to_offsets,
    flatten_binary_array,
    cpu_bound_partition_count,
)
from railtally.llm.expressions import or_empty, unique_column_name
from railtally.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_measuring,
)

_HASH_BYTES = 16
_COUNT_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved"]
_NUMERIC_COLUMNS = ["depth", "size", "smallest", *_COUNT_COLUMNS]
_PARTIAL_TRIE_SCHEMA = (
    f"{', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, parent long, shard long, "
    "boundary binary, parent_boundary binary, ends array<long>"
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and ``smallest``, their minimum conversation key.

    A node's turn is therefore turn number ``depth`` of conversation ``smallest``.

    ``nodes`` also contains ``parent`` (the parent's minimum key, null for the root), ``size`` (the
    size of the node's turn), ``n_convs`` (conversations with this prefix), ``n_ends`` (conversations
    ending here) and ``n_children``. Two columns aggregate over the subtree, including the node
    itself: ``n_leaves`` counts the leaves, and ``saved`` sums ``size * (n_convs - 1)``.

    ``endings`` lists in ``ends`` the keys of the conversations that end at a node, in ascending
    order. A node has one row per shard containing any, and those rows' key ranges do not overlap.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    size: Column | None = None,
    conversations: DataFrame | None = None,
    turns_per_shard: int = 1 << 19,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix, comparing turns by role and text.

    ``key`` must be an integer column. ``size`` is the size of a turn, by default its length in code
    points. ``conversations`` may supply additional keys; a conversation without turns belongs only
    to the root and ends there.

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate rows count
    as separate turns. A null role or text is treated as empty, a null size as 0, and rows with a null
    key are dropped. Texts are compared in full regardless of length. Each conversation is collected
    into one row, at 24 bytes per turn. With no conversations, the trie has no nodes, not even a root.
    Other columns are ignored.
    """
    turn_size = length(or_empty(text)) if size is None else size
    hashed_df = _hash_turns(turns, key, turn, role, text, turn_size)
    if conversations is not None:
        keys_df = conversations.select(col(key).cast("long").alias("key"))
        hashed_df = hashed_df.unionByName(keys_df, allowMissingColumns=True)
    paths_df, num_prefixes = materialize_measuring(
        _build_paths(hashed_df), F.sum(F.size("sizes") + 1)
    )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            yield _parts(
                pa.concat_batches(non_empty_batches), TaskContext.get().partitionId()
            )

    num_shards = max(
        cpu_bound_partition_count(turns), (num_prefixes or 0) // turns_per_shard + 1
    )
    sharded_df = paths_df.repartitionByRange(num_shards, "path", "key")
    partial_nodes_df = materialize(
        sharded_df.mapInArrow(build_shard, _PARTIAL_TRIE_SCHEMA)
    )
    drop_materialized(paths_df)
    return _merge_shards(partial_nodes_df)


def join_turns(
    nodes: DataFrame,
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Add ``role`` and ``text`` to any subset of the nodes of the trie built from ``turns``.

    The full set of nodes then stores each shared prefix once: walking from a conversation's last node
    to the root yields its turns in reverse. Only hashes are sorted. Each text is shuffled once, by
    conversation and content hash, so a turn shared by many conversations does not become a hot key.

    Turns are interpreted as in :func:`build_trie`, and texts are returned in full. The root's role
    and text are null. Existing ``role`` and ``text`` columns in ``nodes`` are replaced, and empty
    ``nodes`` gives empty output.
    """
    hashed_df = _hash_turns(turns, key, turn, role, text, lit(0)).dropna(subset="key")
    hash_col = unique_column_name(nodes, "hash")
    positions_df = hashed_df.select(
        col("key").alias("smallest"),
        row_number().over(Window.partitionBy("key").orderBy("step")).alias("depth"),
        col("step.hash").alias(hash_col),
    )
    contents_df = turns.select(
        col(key).cast("long").alias("smallest"),
        _turn_hash(role, text).alias(hash_col),
        or_empty(role).alias("role"),
        or_empty(text).alias("text"),
    )
    base_df = nodes.drop("role", "text")
    join_keys = ["smallest", hash_col]
    return (
        base_df.join(positions_df, ["smallest", "depth"], "left")
        .join(contents_df.dropDuplicates(join_keys), join_keys, "left")
        .select(*base_df.columns, "role", "text")
    )


def _turn_hash(role: str, text: str) -> Column:
    # Prefix the role's length so that ("ab", "c") and ("a", "bc") cannot collide.
    content = concat_ws(":", length(or_empty(role)), or_empty(role), or_empty(text))
    return unhex(sha2(content, 256).substr(1, 2 * _HASH_BYTES))


def _hash_turns(
    turns: DataFrame, key: str, turn: str, role: str, text: str, size: Column
) -> DataFrame:
    step = struct(
        col(turn).alias("turn"),
        _turn_hash(role, text).alias("hash"),
        coalesce_zero(size).cast("long").alias("size"),
    )
    return turns.select(col(key).cast("long").alias("key"), step.alias("step"))


def _build_paths(hashed_df: DataFrame) -> DataFrame:
    """Return one row per ``key`` with its concatenated turn hashes (``path``) and turn ``sizes``."""
    sorted_steps = sort_array(collect_list("step")).alias("steps")
    path = unhex(
        array_join(transform("steps.hash", lambda turn_hash: F.hex(turn_hash)), "")
    )
    steps_df = hashed_df.dropna(subset="key").groupBy("key").agg(sorted_steps)
    return steps_df.select("key", path.alias("path"), col("steps.size").alias("sizes"))


def _parts(shard: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    """Build a shard's nodes, tagging boundary nodes with a path hash that is the same in all shards."""
    path_bytes, byte_offsets = flatten_binary_array(shard["path"])
    # Dense ranks preserve byte order, so the sort within a shard matches the range partitioning.
    turn_ids = np.unique(path_bytes.view(f"S{_HASH_BYTES}"), return_inverse=True)[1] + 1
    keys = shard["key"].to_numpy()
    sizes = shard["sizes"].flatten().to_numpy()
    order, nodes = trie_shard.build(keys, byte_offsets // _HASH_BYTES, turn_ids, sizes)

    path_hashes = np.full(len(nodes.depth), None, object)
    for row in (0, len(keys) - 1):
        on_path = (nodes.first_row <= row) & (row < nodes.first_row + nodes.n_convs)
        path_hashes[on_path] = np.fromiter(
            _iter_prefix_hashes(shard["path"][order[row]].as_py()), object
        )
    boundary = pa.array(path_hashes, pa.binary())
    parents = nodes.parents()
    # Nodes are in preorder, so their endings are consecutive slices of the sorted rows.
    ends = pa.ListArray.from_arrays(
        sizes_to_offsets(nodes.n_ends).astype(np.int32), keys[order]
    )
    return pa.record_batch(
        {
            **{name: getattr(nodes, name) for name in _NUMERIC_COLUMNS},
            "parent": pa.array(nodes.smallest[parents], mask=nodes.depth == 0),
            "shard": np.full(len(path_hashes), shard_id),
            "boundary": boundary,
            "parent_boundary": boundary.take(pa.array(parents, mask=nodes.depth == 0)),
            "ends": ends,
        }
    )


def _iter_prefix_hashes(path: bytes) -> Iterator[bytes]:
    hasher = hashlib.blake2b(digest_size=_HASH_BYTES)
    for start in range(0, len(path) + 1, _HASH_BYTES):
        yield hasher.digest()
        hasher.update(path[start : start + _HASH_BYTES])


def _merge_shards(partial_nodes_df: DataFrame) -> PrefixTrie:
    """Merge the boundary nodes and propagate their merged keys to their children and endings."""
    boundary_df = partial_nodes_df.where(isnotnull("boundary"))
    merged_df = materialize(_merge_boundary_nodes(boundary_df.drop("ends")))
    # Include the shard in the join key so that the root's children are not skewed into one task.
    key_map_df = boundary_df.select("shard", "boundary").join(
        merged_df.select("boundary", "smallest"), "boundary"
    )
    parent_keys_df = key_map_df.withColumnsRenamed(
        {"boundary": "parent_boundary", "smallest": "renamed"}
    )
    nodes_df = (
        partial_nodes_df.where(isnull("boundary"))
        .select(*merged_df.columns)
        .union(merged_df)
        .join(parent_keys_df, ["shard", "parent_boundary"], "left")
        .withColumn("parent", coalesce("renamed", "parent"))
    )
    endings_df = (
        partial_nodes_df.where(col("n_ends") > 0)
        .join(
            key_map_df.withColumnRenamed("smallest", "renamed"),
            ["shard", "boundary"],
            "left",
        )
        .withColumn("smallest", coalesce("renamed", "smallest"))
    )
    return PrefixTrie(
        nodes_df.select("smallest", "depth", "parent", "size", *_COUNT_COLUMNS),
        endings_df.select("smallest", "depth", "ends"),
    )


def _merge_boundary_nodes(boundary_df: DataFrame) -> DataFrame:
    """Sum the partial counts of each boundary node, correcting for double counting across shards.

    The nodes that continue past a shard form a single chain from the root. The next shard treats each
    of them as new: it counts the node as a child again and omits its first conversation's turn from
    ``saved``. If the chain appears to end in a leaf, counting that leaf is left to a later shard.
    """
    last_shards_df = boundary_df.groupBy("boundary").agg(
        F.max("shard").alias("last_shard")
    )
    spans_next_shard = col("shard") < col("last_shard")
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))

    def sum_over_chain(value: Column) -> Column:
        return when(
            spans_next_shard,
            F.sum(when(spans_next_shard, value)).over(bottom_up_window),
        ).otherwise(0)

    corrected_cols = {
        "n_children": col("n_children") - (sum_over_chain(lit(1)) > 1).cast("long"),
        "n_leaves": col("n_leaves")
        - sum_over_chain((col("n_children") == 0).cast("long")),
        "saved": col("saved") + sum_over_chain(col("size")),
    }
    min_cols = ["smallest", "depth", "size", "shard", "parent", "parent_boundary"]
    return (
        boundary_df.join(last_shards_df, "boundary")
        .withColumns(corrected_cols)
        .groupBy("boundary")
        .agg(
            *[F.min(name).alias(name) for name in min_cols],
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        )
    )


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per node with endings: the SHA-256 of their sorted, comma-joined keys.

    Hashing is sequential, so all of a node's key lists go through one task, streamed one at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        digests = (
            (*node, _digest_key_lists(node_rows))
            for node, node_rows in groupby(rows, itemgetter(0, 1))
        )
        while chunk := list(islice(digests, 1 << 14)):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), ["smallest", "depth", "ends_sha256"]
            )

    joined_keys = array_join(col("ends").cast("array<string>"), ",").cast("binary")
    return (
        endings.repartition("smallest", "depth")
        .sortWithinPartitions("smallest", "depth", col("ends")[0])
        .select("smallest", "depth", joined_keys.alias("joined"))
        .mapInArrow(digest_partition, "smallest long, depth long, ends_sha256 string")
    )


def _digest_key_lists(rows: Iterator[tuple]) -> str:
    hasher = hashlib.sha256(next(rows)[-1])
    for *_, keys in rows:
        hasher.update(b"," + keys)
    return hasher.hexdigest()
