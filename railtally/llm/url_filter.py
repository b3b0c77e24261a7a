"""URL classification using explicit rules and a tree of path templates learned per host.

The tree is built from distinct paths and their counts, with no depth limit. Under each node:

1. numbers and identifiers in a segment are already normalized to wildcards, e.g. ``item-{n}.html``;
2. segments too rare to be part of the site's structure are grouped under ``*``;
3. branches with statistically indistinguishable bad-label rates are merged, subtrees included, and
   named after the branch with the most labels, e.g. ``~news`` for "news and similar branches".

Large nodes, such as a host with a third of all URLs, are expanded one level at a time using
aggregations and joins. Once a node is small enough, one task builds its subtree with the same logic.
A template is blocked if its smoothed bad-label rate reaches a threshold.
"""

import itertools
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    udf,
    when,
)

from railtally.llm.expressions import let, or_empty, prose_ratio
from railtally.llm.path_templates import (
    BranchGroup,
    build_subtree_templates,
    merge_similar_siblings,
)
from railtally.operators.joins import splittable_join
from railtally.sources.scratch import materialize, materialize_measuring

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches hashes and UUIDs: 16 or more hexadecimal digits and dashes.
_IDENTIFIER_PATTERN = r"[0-9a-fA-F][0-9a-fA-F-]{14,}[0-9a-fA-F]"
_RULE_MATCH_SCHEMA = "struct<rule: string, verdict: string>"
_COUNT_COLUMNS = ["urls", "labelled", "bad"]
_NODE_COLUMNS = ["host", "template"]


class UrlRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


class TreeSettings(NamedTuple):
    """Parameters for building and scoring the template tree."""

    # Minimum URL count for a segment to stay literal, and minimum label count for it to be merged.
    min_support: int = 5
    # Branches stay separate if their bad-label rates differ by more than this many standard errors.
    max_deviation: float = 2.58
    # Additive smoothing: pseudo-labels added to each template, half of them bad.
    smoothing: float = 4.0
    min_purity: float = 0.8
    # Maximum distinct paths in a subtree built by a single task. Does not affect results.
    paths_per_task: int = 20_000


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    bad: Column,
    key: str = "page_id",
    url: str = "url",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each URL as allowed or blocked.

    Returns ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` per row.

    The longest matching rule applies, and block takes precedence in a tie. Unmatched URLs are
    classified by their template. The tree is trained on rule verdicts, falling back to the boolean
    ``bad``, which is null for unlabelled URLs. Rules are inlined into the query plan, so use at
    most a few hundred.

    A URL that is null or has no ``://`` gets an empty host and path and is treated as unlabelled.
    Duplicate rows are each classified and counted. Long paths are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    host, path = (
        regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    label = when(col("host") != "", coalesce(col("ruling.verdict") == BLOCK, "bad"))
    urls = materialize(
        pages.select(
            col(key).alias("key"),
            lower_host.alias("host"),
            path.alias("path"),
            bad.alias("bad"),
        )
        .withColumns(
            {
                "ruling": _match_longest_rule(rules),
                "shape": _normalize_path(col("path")),
            }
        )
        .withColumn("bad", label)
    )
    template_verdict = when(col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    return urls.join(_score_path_patterns(urls, settings), ["host", "shape"]).select(
        col("key").alias(key),
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def is_junk_page(
    html: str, min_characters: int = 200, min_prose_ratio: float = 0.85
) -> Column:
    """Flag fetched pages whose text is too short or symbol-heavy once HTML tags are stripped."""
    text = regexp_replace(html, "<[^<>]*+>", "")
    return when(
        col(html).isNotNull(),
        let(
            text,
            lambda t: (length(t) < min_characters) | (prose_ratio(t) < min_prose_ratio),
        ),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    match_exprs = [
        when(
            dotted_host.endswith("." + rule.host.lower())
            & col("path").startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(
                _RULE_MATCH_SCHEMA
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(*match_exprs, lit(None).cast(_RULE_MATCH_SCHEMA))


def _normalize_path(path: Column) -> Column:
    clean_path = regexp_replace(btrim(path, lit("/")), "//+", "/")
    return regexp_replace(
        regexp_replace(clean_path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _score_path_patterns(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and its ``purity`` for each distinct ``host`` and ``shape``."""
    count_exprs = [F.count("*"), F.count("bad"), count_if("bad")]
    frontier = (
        urls.groupBy("host", "shape")
        .agg(*(count.alias(name) for name, count in zip(_COUNT_COLUMNS, count_exprs)))
        .withColumn("template", lit(""))
    )
    is_large_node = col("count") > settings.paths_per_task
    completed_dfs = []
    for level in itertools.count():
        with_node_size = splittable_join(
            frontier, frontier.groupBy(*_NODE_COLUMNS).count(), _NODE_COLUMNS, "left"
        )
        patterns, pending_count = materialize_measuring(
            with_node_size, count_if(is_large_node)
        )
        completed_dfs.append(
            _complete_small_subtrees(patterns.where(~is_large_node), level, settings)
        )
        if not pending_count:
            break
        pending = patterns.where(is_large_node).withColumn(
            "segment", get(split("shape", "/"), level)
        )
        completed_dfs.append(
            pending.where(isnull("segment")).select(
                *_NODE_COLUMNS, "shape", *_COUNT_COLUMNS
            )
        )
        frontier = _extend_templates(pending.dropna(subset="segment"), settings)
    patterns = materialize(reduce(DataFrame.unionByName, completed_dfs))
    purity = (F.sum("bad") + settings.smoothing / 2) / (
        F.sum("labelled") + settings.smoothing
    )
    templates = patterns.groupBy(*_NODE_COLUMNS).agg(purity.alias("purity"))
    return materialize(
        splittable_join(
            patterns.select("shape", *_NODE_COLUMNS), templates, _NODE_COLUMNS, "left"
        )
    )


def _complete_small_subtrees(
    patterns: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Complete the templates under the nodes at this level that fit in a single task."""

    @udf("array<string>", useArrow=True)
    def build_suffixes(paths: list) -> list[str]:
        subpaths = [(pattern.split("/")[level:], *counts) for pattern, *counts in paths]
        return build_subtree_templates(
            subpaths, settings.min_support, settings.max_deviation
        )

    subtrees = patterns.groupBy(*_NODE_COLUMNS).agg(
        collect_list(struct("shape", *_COUNT_COLUMNS)).alias("path")
    )
    return (
        subtrees.withColumn("ending", build_suffixes.asNondeterministic()("path"))
        .select(*_NODE_COLUMNS, inline(arrays_zip("path", "ending")))
        .select("host", concat("template", "ending").alias("template"), "path.*")
    )


def _extend_templates(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append to each path's template the name of the branch its ``segment`` belongs to."""

    @udf("array<string>", useArrow=True)
    def merge_branches(groups: list) -> list[str]:
        return merge_similar_siblings(
            [BranchGroup(*group[1:]) for group in groups], settings.max_deviation
        )

    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    segment_or_wildcard = when(
        col("urls") >= settings.min_support, col("segment")
    ).otherwise("*")
    segment_counts = patterns.groupBy(*_NODE_COLUMNS, "segment").agg(*sum_exprs)
    segments = materialize(segment_counts.withColumn("branch", segment_or_wildcard))
    has_enough_labels = col("labelled") >= max(settings.min_support, 1)
    bad_rate = when(has_enough_labels, col("bad") / col("labelled"))
    branches = (
        segments.groupBy(*_NODE_COLUMNS, "branch")
        .agg(*sum_exprs)
        .withColumn("share", bad_rate)
    )
    # Equal rates always merge, and a node with n labels has only about n^(2/3) distinct rates.
    group_struct = struct("share", "labelled", "bad", "main")
    merged_names = (
        branches.dropna(subset="share")
        .groupBy(*_NODE_COLUMNS, "share")
        .agg(*sum_exprs, F.max(struct("labelled", "branch")).alias("main"))
        .groupBy(*_NODE_COLUMNS)
        .agg(sort_array(collect_list(group_struct)).alias("pool"))
        .withColumn("name", merge_branches.asNondeterministic()("pool"))
        .select(*_NODE_COLUMNS, inline(arrays_zip("pool", "name")))
        .select(*_NODE_COLUMNS, "pool.share", "name")
    )
    branch_names = splittable_join(
        branches, merged_names, [*_NODE_COLUMNS, "share"], "left"
    ).select(*_NODE_COLUMNS, "branch", coalesce("name", "branch").alias("name"))
    segment_names = splittable_join(
        segments.drop(*_COUNT_COLUMNS), branch_names, [*_NODE_COLUMNS, "branch"], "left"
    )
    named_patterns = splittable_join(
        patterns, segment_names, [*_NODE_COLUMNS, "segment"], "left"
    )
    template = concat("template", lit("/"), "name").alias("template")
    return materialize(
        named_patterns.select("host", template, "shape", *_COUNT_COLUMNS)
    )
