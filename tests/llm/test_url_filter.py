"""Tests for URL rules and the template tree. The URLs and pages are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from railtally.llm import jobs, jobs_sql
from railtally.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    TreeSettings,
    is_junk_page,
    classify_urls,
)
from tests.compare import assert_rows
from tests.llm import corpora

EXPECTED_RULE_MATCHES = {
    "https://A.Example.ORG/en/17?x=/es/#top": "example.org/en/1",
    "http://example.org/es/": "example.org/es/",
    "http://example.org/ES/": "org/",
    "http://notexample.org/es/": "org/",
    "x://org/": "org/",
    "http://example.org": None,
    "http://example.org:80/es/": None,
    "http://shop.com/de/x\ny": "com/de/",
    "http://É.com/fr/": "com/fr/",
    "http://a.net?next=http://b.com/de/": None,
    "example.org/es/": None,
    "http://deep.net" + "/a1" * 3000: None,
    "": None,
    None: None,
}


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    input_dir = corpora.write(tmp_path, pages=enumerate(EXPECTED_RULE_MATCHES))
    rows = sorted(jobs.url_verdicts(spark, input_dir).collect())
    assert [row.rule for row in rows] == list(EXPECTED_RULE_MATCHES.values())
    assert {row.verdict for row in rows if not row.rule} == {ALLOW}
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_rows(rule_verdicts, corpora.run_query(input_dir, jobs_sql.URL_RULINGS))


def test_generalizes_merges_and_blocks_templates(spark, cluster_like):
    # Each case is (URL, label, expected template, expected verdict).
    cases = [(f"a.test/news/{n}", n == 0, "/~news/~{n}", ALLOW) for n in range(30)]
    cases += [(f"a.test/blog/{n}/", False, "/~news/~{n}", ALLOW) for n in range(8)]
    cases += [
        (f"a.test/tag/{letter}", True, "/~tag/~*", BLOCK) for letter in "abcdefghij"
    ]
    cases += [("a.test/tag/unseen", None, "/~tag/~*", BLOCK)] * 2
    cases += [("a.test/tag/vetted", True, "/~tag/~*", ALLOW)]
    cases += [("b.test/tag/a", True, "/*/*", ALLOW)]
    cases += [(f"c.test/{'f' * 20}{n}", True, "/~{id}", BLOCK) for n in range(6)]
    # Five bad labels are too few to block a template, but merging two such branches gives enough.
    cases += [
        (f"d.test/{b}/p{n}", True, "/~y/~p{n}", BLOCK) for b in "xy" for n in range(5)
    ]
    cases += [(f"e.test/x/p{n}", True, "/~x/~p{n}", ALLOW) for n in range(5)]
    # Bad branches also merge when they have a larger clean sibling, and are detected at any depth.
    cases += [
        (f"f.test/{b}/{n}", True, "/~z/~{n}", BLOCK) for b in "wxyz" for n in range(5)
    ]
    cases += [(f"f.test/news/{n}", False, "/~news/~{n}", ALLOW) for n in range(30)]
    for name, verdict in [("spam", BLOCK), ("news", ALLOW)]:
        deep_url, template = f"g.test{'/a' * 50}/{name}", f"{'/~a' * 50}/~{name}/~*"
        cases += [
            (f"{deep_url}/{c}", verdict == BLOCK, template, verdict)
            for c in "ghijklmnop"
        ]
    rows = [(hash(url), f"http://{url}", label) for url, label, *_ in cases]
    pages_df = corpora.create_df(
        spark, "page_id long, url string, host boolean, template int", rows
    )
    classified_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "a.test", "/tag/v")], bad=col("host")
    )
    assert_rows(
        classified_df.select("page_id", "template", "verdict"),
        [(hash(url), template, verdict) for url, _, template, verdict in cases],
    )


def reference_templates(
    urls: list[tuple[int, list[str], bool | None]], prefix: str = ""
) -> dict:
    def get_labels(group: list[str]) -> list[bool]:
        return [
            is_bad
            for name, *_, is_bad in split_urls
            if name in group and is_bad is not None
        ]

    def z_score(index: int) -> float:
        a = get_labels(groups[index])
        b = get_labels(groups[index + 1])
        pooled_rate = sum(a + b) / len(a + b)
        rate_diff = abs(sum(a) / len(a) - sum(b) / len(b))
        return rate_diff and rate_diff / math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / len(a) + 1 / len(b))
        )

    segment_counts = Counter(path[0] for _, path, _ in urls if path)
    split_urls = [
        (p[0] if segment_counts[p[0]] >= 5 else "*", key, p[1:], is_bad)
        for key, p, is_bad in urls
        if p
    ]
    groups = [[name] for name in {url[0] for url in split_urls}]
    children = {group[0]: group for group in groups if len(get_labels(group)) < 5}
    groups = [group for group in groups if group[0] not in children]
    groups.sort(key=lambda group: sum(get_labels(group)) / len(get_labels(group)))
    while (
        groups[1:]
        and z_score(merge_index := min(range(len(groups) - 1), key=z_score)) <= 2.58
    ):
        groups[merge_index : merge_index + 2] = [
            groups[merge_index] + groups[merge_index + 1]
        ]
    children |= {
        "~" + max(g, key=lambda name: (len(get_labels([name])), name)): g
        for g in groups
    }
    templates = {key: prefix for key, path, _ in urls if not path}
    for name, group in children.items():
        templates |= reference_templates(
            [url[1:] for url in split_urls if url[0] in group], f"{prefix}/{name}"
        )
    return templates


@pytest.mark.parametrize("paths_per_task", [300, 20_000])
def test_template_tree_matches_reference_regardless_of_partitioning(
    spark, paths_per_task
):
    rng, urls = random.Random(3), []
    for key in range(3000):
        path = [
            chr(ord("g") + int(rng.expovariate(0.3)) % 20)
            for _ in range(rng.randint(1, 4))
        ]
        is_bad = rng.random() < [0.05, 0.5, 0.95][sum(map(ord, path[:2])) // 2 % 3]
        urls.append((key, path, None if key % 4 == 0 else is_bad))
    rows = [
        (key, "http://hot.test/" + "/".join(path), is_bad) for key, path, is_bad in urls
    ]
    pages_df = corpora.create_df(spark, "page_id long, url string, bad boolean", rows)
    settings = TreeSettings(paths_per_task=paths_per_task)
    classified_df = classify_urls(pages_df, [], col("bad"), settings=settings)
    assert_rows(
        classified_df.select("page_id", "template"), reference_templates(urls).items()
    )


def test_block_rule_takes_precedence_over_equal_length_allow_rule(spark):
    pages_df = corpora.create_df(
        spark, "page_id long, url string", [(1, "http://a.test/xyz")]
    )
    rules = [UrlRule(BLOCK, "test", "/xy"), UrlRule(ALLOW, "a.test", "/")]
    assert classify_urls(pages_df, rules, lit(False)).first().verdict == BLOCK


def test_labels_junk_pages_by_visible_text(spark):
    labels = {
        "<p>" + "Plain running prose. " * 20: False,
        "<p>" + "win$$$ now!!! " * 30: True,
        "<div></div>" * 100 + "<" * 10: True,
        None: None,
    }
    pages_df = corpora.create_df(spark, "html string", zip(labels))
    assert_rows(pages_df.select("html", is_junk_page("html")), labels.items())
