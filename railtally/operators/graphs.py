"""Iterative graph algorithms implemented with joins and aggregations.

Each runs until convergence, with no iteration limit. Every iteration is checkpointed to shared
storage until the next replaces it, so losing an executor costs at most one iteration.
High-degree nodes are safe: their edges are only joined and aggregated, never collected.
"""

import json
from collections.abc import Callable
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from railtally.functions.columns import coalesce_zero, explode_rows
from railtally.functions.draws import seeded_hash
from railtally.operators.joins import salted_left_join
from railtally.sources.partitions import get_min_shuffle_tasks, estimate_task_count
from railtally.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_measuring,
)

_LEAST_HUB_ROWS = 50


def _replace_checkpoint(
    old: DataFrame, new: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    checkpoint = materialize_measuring(new, metric)
    drop_materialized(old)
    return checkpoint


class _MaterializedGraphRows(NamedTuple):
    """Materialized rows, their count, and the hub nodes that each appear in over 1% of them."""

    rows: DataFrame
    size: int
    hubs: list


def _store(rows: DataFrame, *columns: str) -> _MaterializedGraphRows:
    top_nodes = concat(*[expr(f"approx_top_k({name}, 100, 1000)") for name in columns])
    metrics = to_json(struct(count("*").alias("size"), top_nodes.alias("frequent")))
    materialized_df, metrics_json = materialize_measuring(rows, metrics)
    size, top_nodes = itemgetter("size", "frequent")(json.loads(metrics_json))
    hubs = {
        node["item"]
        for node in top_nodes
        if node["count"] > max(size / 100, _LEAST_HUB_ROWS)
    }
    return _MaterializedGraphRows(materialized_df, size, sorted(hubs))


def _relabel_edges(edges: _MaterializedGraphRows, leaders: DataFrame) -> DataFrame:
    df = edges.rows
    for end, other_end in (("a", "b"), ("b", "a")):
        df = salted_left_join(
            df, leaders.toDF(end, f"new_{end}"), end, edges.hubs, other_end
        )
    return df.select("new_a", "new_b").toDF("a", "b")


def _materialize_edges(edges: DataFrame) -> _MaterializedGraphRows:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return _store(normalized.where(col("a") != col("b")).distinct(), "a", "b")


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Pick each node's leader: whichever of itself and its neighbours has the lowest seeded hash.

    On odd iterations a degree-1 node always picks its neighbour, which collapses a star of any size
    in one step. Doing this on every iteration would make an isolated pair swap labels forever.
    """
    neighbourhoods = (
        edges.select(explode_rows(["a", "b"], ["b", "a"]).alias("node", "neighbour"))
        .groupBy("node")
        .agg(
            min_by("neighbour", seeded_hash(iteration, "neighbour")).alias("neighbour"),
            count("*").alias("degree"),
        )
    )
    use_neighbour = seeded_hash(iteration, "neighbour") < seeded_hash(iteration, "node")
    if iteration % 2:
        use_neighbour |= col("degree") == 1
    leader = when(use_neighbour, col("neighbour")).otherwise(col("node"))
    return neighbourhoods.select("node", leader.alias("leader"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the lowest node in it) and the component ``size``.

    ``edges`` has endpoints ``a`` and ``b``, both of which must be in ``nodes``. Applies randomized
    contraction until no edges remain (Bögeholz, Brand and Todor, 2020). The graph shrinks by a
    constant factor per iteration, so even a long chain takes only O(log n) iterations.
    Hubs and large components are detected during materialization and salted in subsequent joins.
    """
    edge_sets = [_materialize_edges(edges)]
    leader_maps = [_elect_leaders(edge_sets[0].rows, 0)]
    while edge_sets[-1].size:
        edge_sets.append(
            _materialize_edges(_relabel_edges(edge_sets[-1], leader_maps[-1]))
        )
        if edge_sets[-1].size:
            leader_maps.append(_elect_leaders(edge_sets[-1].rows, len(leader_maps)))

    members = leader_maps.pop()
    for leader_map, edge_set in reversed(list(zip(leader_maps, edge_sets))):
        final_leaders = members.toDF("leader", "final_leader")
        members = salted_left_join(
            leader_map, final_leaders, "leader", edge_set.hubs, "node"
        ).select("node", coalesce("final_leader", "leader").alias("leader"))
    members, _, hot_leaders = _store(members, "leader")
    drop_materialized(*(edge_set.rows for edge_set in edge_sets))
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    labelled = salted_left_join(members, components, "leader", hot_leaders, "node")
    return nodes.join(labelled, "node", "left").select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def compute_min_costs(
    start: DataFrame, relax_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate costs from the ``start`` rows (``node``, ``cost``) until no cost can be lowered.

    ``relax_edges`` receives the nodes whose cost just decreased, with their ``previous`` cost (null
    if newly reached), and returns candidate ``node`` and ``cost`` rows. Costs may be of any
    orderable type.
    """
    is_improved = ~col("cost").eqNullSafe(col("previous"))
    null_cost = lit(None).cast(start.schema["cost"].dataType)
    state = next_state = start.withColumn("previous", null_cost)
    while True:
        state, improved_count = _replace_checkpoint(
            state, next_state, count_if(is_improved)
        )
        if not improved_count:
            return state.drop("previous")
        next_state = (
            state.withColumn("previous", col("cost"))
            .unionByName(
                relax_edges(state.where(is_improved)).withColumn("previous", null_cost)
            )
            .groupBy("node")
            .agg(F.min("cost").alias("cost"), F.min("previous").alias("previous"))
        )


def trace_to_root(edges: DataFrame) -> DataFrame:
    """Follow the ``parent`` of each ``node`` to the end of its chain.

    ``status`` is ``rooted`` if the chain ends at a node without a parent, ``broken`` if it ends at
    a node whose parent does not exist, and ``cycle`` if it never ends. Except for cycles, ``top``
    is that last node, ``depth`` the distance to it and ``descendants`` the number of nodes below
    the current one.

    Uses pointer jumping: each iteration doubles the stride from a node to its known ``ancestor``,
    so a chain of depth d takes log d iterations and no ancestor lists are built.
    """
    parents = edges.select(col("node").alias("parent"), col("node").alias("ancestor"))
    chain_end = struct(
        when(col("parent").isNull(), "rooted").otherwise("broken").alias("status"),
        col("node").alias("top"),
        lit(0).cast("long").alias("depth"),
    )
    state, active_count = materialize_measuring(
        edges.join(parents, "parent", "left").select(
            "node",
            "ancestor",
            when(col("ancestor").isNull(), chain_end).alias("end"),
            lit(1).cast("long").alias("subtree"),
        ),
        count("ancestor"),
    )
    stride, previous_count = 1, None
    # Each iteration resolves at least one acyclic chain, so no progress means only cycles remain.
    while active_count and active_count != previous_count:
        previous_count = active_count
        state, active_count = _replace_checkpoint(
            state, _pointer_jump(state, stride), count("ancestor")
        )
        stride *= 2
    return state.select(
        "node",
        coalesce("end.status", lit("cycle")).alias("status"),
        "end.top",
        "end.depth",
        when(col("ancestor").isNull(), col("subtree") - 1).alias("descendants"),
    )


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    """Double the stride once. ``subtree`` counts nodes fewer than ``stride`` levels below a node."""
    active_nodes = state.where(col("ancestor").isNotNull()).select(
        "node", col("ancestor").alias("via"), "subtree"
    )
    next_ancestors = state.select(
        col("node").alias("via"),
        "ancestor",
        col("end").withField("depth", col("end.depth") + stride).alias("end"),
    )
    increments = active_nodes.groupBy(col("via").alias("node")).agg(
        F.sum("subtree").alias("gained")
    )
    return (
        state.where(col("ancestor").isNull())
        .unionByName(active_nodes.join(next_ancestors, "via").drop("via"))
        .join(increments, "node", "left")
        .select(
            "node",
            "ancestor",
            "end",
            (col("subtree") + coalesce_zero("gained")).alias("subtree"),
        )
    )


def mark_ancestors(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Flag each ``node`` of ``edges`` as ``marked`` if it is a start node or an ancestor of one.

    Chains follow ``parent`` and may contain cycles. Each iteration propagates marks to a node's
    known ancestor, then doubles the stride. If an iteration marks no new nodes, all ancestors have
    been reached.
    """
    marks = start_nodes.select("node", lit(True).alias("reached")).distinct()
    state = next_state = edges.select(
        "node", col("parent").alias("ancestor"), lit(False).alias("marked")
    )
    marked_count = 0
    while True:
        next_state = next_state.join(marks, "node", "left").select(
            "node", "ancestor", coalesce("reached", "marked").alias("marked")
        )
        previous_count, (state, marked_count) = marked_count, _replace_checkpoint(
            state, next_state, count_if("marked")
        )
        if marked_count == previous_count:
            return state.drop("ancestor")
        marks = state.where("marked").drop("node").toDF("node", "reached").distinct()
        next_ancestors = state.select(col("node").alias("via"), "ancestor")
        active_nodes = state.withColumnRenamed("ancestor", "via").dropna(subset="via")
        advanced_nodes = active_nodes.join(next_ancestors, "via", "left").drop("via")
        next_state = state.where(isnull("ancestor")).unionByName(advanced_nodes)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``. A dangling node (one with no
    outgoing edges) distributes its score evenly over all nodes, so scores sum to 1.

    The edges are partitioned by source once and cached. Each iteration shuffles the scores to
    match, since a broadcast would collect all scores on the driver every time.
    """
    edges = materialize(edges)
    out_weights = edges.select(
        col("source").alias("node"), col("weight").alias("outflow")
    )
    targets = edges.select(col("target").alias("node"))
    nodes, node_count = materialize_measuring(
        out_weights.unionByName(targets, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("outflow").alias("outflow")),
        count("*"),
    )
    uniform_score = 1 / max(node_count, 1)
    dangling_sum = coalesce_zero(F.sum(when(col("outflow").isNull(), col("score"))))
    scores = next_scores = nodes.withColumn("score", lit(uniform_score))
    num_partitions = estimate_task_count(edges) or get_min_shuffle_tasks(
        edges.sparkSession
    )
    edges_by_source = edges.repartition(num_partitions, "source").persist()
    try:
        # Populate the cache first; the planner only uses its partitioning once it is materialized.
        edges_by_source.count()
        for _ in range(iterations):
            scores, dangling_mass = _replace_checkpoint(
                scores, next_scores, dangling_sum
            )
            sources = scores.withColumnRenamed("node", "source").repartition(
                num_partitions, "source"
            )
            contributions = edges_by_source.join(
                sources.hint("shuffle_hash"), "source"
            ).select(
                col("target").alias("node"),
                (col("score") * col("weight") / col("outflow")).alias("inflow"),
            )
            base_score = (1 - damping + damping * dangling_mass) * uniform_score
            next_scores = (
                nodes.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("outflow").alias("outflow"),
                    (base_score + damping * coalesce_zero(F.sum("inflow"))).alias(
                        "score"
                    ),
                )
            )
        ranks = materialize(next_scores.select("node", "score"))
        drop_materialized(scores)
        return ranks
    finally:
        edges_by_source.unpersist()
