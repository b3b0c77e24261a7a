"""Task-local steps for building the path-template tree, on a single node or a small subtree."""

import heapq
import math
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

# (remaining path segments, URL count, label count, bad label count)
Path = tuple[list[str], int, int, int]


class BranchGroup(NamedTuple):
    """Merged sibling branches. ``main`` is the (label count, name) of the one with the most labels."""

    labelled: int
    bad: int
    main: tuple[int, str]


def _merge_branch_groups(groups: list[BranchGroup]) -> BranchGroup:
    label_counts, bad_counts, main_branches = zip(*groups)
    return BranchGroup(sum(label_counts), sum(bad_counts), max(main_branches))


def _z_score(left: BranchGroup, right: BranchGroup) -> float:
    """Return the absolute two-proportion z-score between the groups' bad label rates."""
    pooled_rate = (left.bad + right.bad) / (left.labelled + right.labelled)
    std_error = math.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / left.labelled + 1 / right.labelled)
    )
    return abs(left.bad / left.labelled - right.bad / right.labelled) / std_error


def merge_similar_siblings(
    siblings: list[BranchGroup], max_deviation: float
) -> list[str]:
    """Return each sibling's merged name. Siblings must be in strictly ascending order of bad label rate.

    Repeatedly merges the adjacent pair with the lowest z-score until every pair exceeds
    ``max_deviation`` (ChiMerge, Kerber 1992).
    """
    groups = dict(enumerate(siblings))
    ends = list(range(1, len(siblings) + 1))
    previous = list(range(-1, len(siblings)))
    heap = []

    def push_pair(left: int) -> None:
        if left >= 0 and (right := ends[left]) in groups:
            deviation = _z_score(groups[left], groups[right])
            heapq.heappush(heap, (deviation, left, right, ends[right]))

    for left in groups:
        push_pair(left)
    while heap and heap[0][0] <= max_deviation:
        _, left, right, end = heapq.heappop(heap)
        if left in groups and ends[left] == right and ends[right] == end:
            groups[left] = _merge_branch_groups([groups[left], groups.pop(right)])
            ends[left], previous[end] = end, left
            push_pair(previous[left])
            push_pair(left)
    return [
        f"~{group.main[1]}"
        for start, group in groups.items()
        for _ in range(start, ends[start])
    ]


def build_subtree_templates(
    paths: list[Path], min_support: int, max_deviation: float
) -> list[str]:
    """Return the template suffix of each path under a node, relative to that node."""
    suffixes = [[] for _ in paths]
    stack = [(0, range(len(paths)))]
    while stack:
        depth, node_indices = stack.pop()
        segments, branches, children = (
            defaultdict(list),
            defaultdict(list),
            defaultdict(list),
        )
        for idx in node_indices:
            if depth < len(paths[idx][0]):
                segments[paths[idx][0][depth]].append(idx)
        for segment, indices in segments.items():
            is_frequent = sum(paths[idx][1] for idx in indices) >= min_support
            branches[segment if is_frequent else "*"] += indices
        label_counts = {
            name: [paths[idx][2:] for idx in indices]
            for name, indices in branches.items()
        }
        merged_names = _build_merged_name_map(
            label_counts, max(min_support, 1), max_deviation
        )
        for branch, indices in branches.items():
            children[name := merged_names.get(branch, branch)] += indices
            for idx in indices:
                suffixes[idx].append(f"/{name}")
        stack += [(depth + 1, indices) for indices in children.values()]
    return list(map("".join, suffixes))


def _build_merged_name_map(
    label_counts: dict[str, list], min_labels: int, max_deviation: float
) -> dict[str, str]:
    totals = {
        name: tuple(map(sum, zip(*counts))) for name, counts in label_counts.items()
    }
    bad_rates = {
        name: bad / labelled
        for name, (labelled, bad) in totals.items()
        if labelled >= min_labels
    }
    tied_names = [
        list(names)
        for _, names in groupby(sorted(bad_rates, key=bad_rates.get), bad_rates.get)
    ]
    groups = [
        _merge_branch_groups(
            [BranchGroup(*totals[n], (totals[n][0], n)) for n in names]
        )
        for names in tied_names
    ]
    merged = zip(tied_names, merge_similar_siblings(groups, max_deviation))
    return {name: merged_name for names, merged_name in merged for name in names}
