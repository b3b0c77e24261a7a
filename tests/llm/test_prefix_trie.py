"""Test the conversation trie against a tuple-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from railtally.llm import jobs, trie_shard
from railtally.llm.prefix_trie import build_trie, join_turns
from tests.compare import assert_rows
from tests.llm import corpora

CONVERSATION_SCHEMA = corpora.SCHEMAS["conversations"]
# Lengths on either side of the first few band boundaries.
PREFIX_LENGTHS = st.sampled_from([0, 6, 7, 8, 14, 15, 30])


def reference_trie_description(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    keys_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            keys_by_prefix[tuple(turns[:depth])].append(key)
    leaf_counts, saved_chars, rows = {}, {}, []
    for node in sorted(keys_by_prefix, key=len, reverse=True):
        keys, child_nodes = keys_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_chars[node] = sum(saved_chars[child] for child in child_nodes)
        parent = None
        if node:
            saved_chars[node] += (len(keys) - 1) * len(node[-1][1])
            children[node[:-1]].append(node)
            parent = keys_by_prefix[node[:-1]][0]
        terminal_keys = ",".join(
            str(key) for key in keys if len(conversations[key]) == len(node)
        )
        metrics = (len(keys), len(child_nodes), leaf_counts[node], saved_chars[node])
        digest = hashlib.sha256(terminal_keys.encode()).hexdigest()
        rows.append((keys[0], len(node), parent, *metrics, digest))
    return rows


def build_and_describe_trie(spark, conversations: dict, **options):
    rows = [
        (key, n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    keys_df = corpora.create_df(spark, "conv_id long", zip(conversations))
    trie = build_trie(
        corpora.create_df(spark, CONVERSATION_SCHEMA, rows),
        conversations=keys_df,
        **options,
    )
    return jobs.summarize_trie(trie)


@examples(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(PREFIX_LENGTHS, st.lists(st.integers(1, 3), max_size=3)),
        min_size=1,
        max_size=12,
    )
)
def test_shard_matches_brute_force_across_bands(path_specs):
    paths = [
        suffix[:1] * (prefix_len % 2) + [2] * prefix_len + suffix
        for prefix_len, suffix in path_specs
    ]
    keys = -np.arange(len(paths))
    ids = np.array(sum(paths, []), np.int64)
    _, nodes = trie_shard.build(keys, np.cumsum([0, *map(len, paths)]), ids, ids)
    parents = [None, *nodes.smallest[nodes.parents()[1:]].tolist()]
    metrics = (
        c.tolist()
        for c in (nodes.n_convs, nodes.n_children, nodes.n_leaves, nodes.saved)
    )
    conversations = {
        -n: [("", "x" * turn) for turn in path] for n, path in enumerate(paths)
    }
    assert_rows(
        zip(nodes.smallest.tolist(), nodes.depth.tolist(), parents, *metrics),
        [row[:-1] for row in reference_trie_description(conversations)],
    )


@pytest.mark.parametrize("turns_per_shard", [60, 1 << 19])
def test_merges_nodes_split_across_shards(spark, cluster_like, turns_per_shard):
    rng = random.Random(turns_per_shard)
    choices = [("user", "hi"), ("user", "héllo 😀"), ("bot", "hi"), ("", "")]
    common_prefix = rng.choices(choices, k=4)
    conversations = {
        key: common_prefix[: rng.choice([0, 2, 4, 4])]
        + rng.choices(choices, k=rng.choice([0, 0, 1, 6]))
        for key in rng.sample(range(-500, 500), 300)
    }
    result_df = build_and_describe_trie(
        spark, conversations, turns_per_shard=turns_per_shard
    )
    assert_rows(result_df, reference_trie_description(conversations))


def test_compares_long_conversations_and_texts_without_truncation(spark):
    long_conversation = [("user", str(n % 7)) for n in range(1100)]
    text = "word " * 100_000
    conversations = {
        1: long_conversation,
        2: long_conversation[:1023],
        3: [*long_conversation[:1099], ("user", "other")],
        4: [("user", text + "a")],
        5: [("user", text + "b")],
        6: [("user", text + "a")],
    }
    assert_rows(
        build_and_describe_trie(spark, conversations),
        reference_trie_description(conversations),
    )


def test_distributes_duplicate_conversations_across_shards(spark):
    columns = [
        "id AS conv_id",
        "0 AS turn",
        "'user' AS role",
        "if(id % 3 = 0, 0, id) AS n",
    ]
    turns_df = (
        spark.range(9000)
        .selectExpr(*columns)
        .withColumn("text", col("n").cast("string"))
    )
    trie = build_trie(turns_df, turns_per_shard=1000)
    id_chunks = sorted(row.ends for row in trie.endings.where("smallest = 0").collect())
    assert (
        sum(id_chunks, []) == list(range(0, 9000, 3))
        and max(map(len, id_chunks)) < 1000
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, 5, "bot", "two"),
        (1, None, None, "one"),
        (2, 0, "", "one"),
        (2, 1, "bot", "two"),
        (2, 1, "bot", "two"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "user", None),
        (None, 0, "user", "nobody's"),
    ]
    conflicting_columns = dict.fromkeys(
        ["key", "step", "size", "path", "depth"], lit("own")
    )
    first, second = ("", "one"), ("bot", "two")
    expected = {
        1: [first, second],
        2: [first, second, second],
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    trie = build_trie(
        corpora.create_df(spark, CONVERSATION_SCHEMA, rows).withColumns(
            conflicting_columns
        )
    )
    assert_rows(
        jobs.summarize_trie(trie),
        reference_trie_description(expected | {5: [("user", "")]}),
    )


def test_tied_turns_sort_deterministically_and_custom_size_is_used(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 0, "b", "y"), (2, 0, "a", "x")]
    trie = build_trie(
        corpora.create_df(spark, CONVERSATION_SCHEMA, rows),
        size=when(col("role") == "a", 7),
    )
    assert_rows(trie.nodes.where("depth = 0").select("n_leaves", "saved"), [(1, 7)])
    assert_rows(trie.endings, [(1, 2, [1]), (1, 2, [2])])


def test_nodes_joined_with_turns_reconstruct_all_conversations(spark):
    hello = ("user", "héllo")
    long_turn = ("bot", "word " * 100_000)
    conversations = {
        1: [hello, long_turn, long_turn],
        2: [hello, long_turn],
        3: [hello, ("", "")],
        4: [long_turn],
    }
    rows = [
        (key, n or None, role or None, text or None)
        for key, turns in conversations.items()
        for n, (role, text) in enumerate(turns)
    ]
    tied_rows = [(5, 0, "a", "x"), (5, 0, "b", "y"), (6, 0, "a", "x"), (7, 0, "b", "y")]
    turns = corpora.create_df(
        spark, CONVERSATION_SCHEMA, [*rows, *tied_rows, (None, 0, "user", "nobody's")]
    )
    trie = build_trie(turns)
    conflicting_columns = dict.fromkeys(["hash", "text"], lit("own"))
    joined_rows = join_turns(
        trie.nodes.withColumns(conflicting_columns), turns
    ).collect()
    nodes = {(node.smallest, node.depth): node for node in joined_rows}
    assert len(joined_rows) == len(nodes) == 9 and {
        node.hash for node in joined_rows
    } == {"own"}
    assert (nodes[1, 0].role, nodes[1, 0].text) == (None, None)

    def reconstruct_turns(min_key: int, depth: int) -> list[tuple[str, str]]:
        node = nodes[min_key, depth]
        return (
            [*reconstruct_turns(node.parent, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    actual = {
        key: reconstruct_turns(*node)
        for *node, keys in trie.endings.collect()
        for key in keys
    }
    assert sorted(actual.pop(5)) == [("a", "x"), ("b", "y")]
    assert actual == conversations | {6: [("a", "x")], 7: [("b", "y")]}
    assert join_turns(trie.nodes.limit(0), turns).isEmpty()
