"""Test weighted source mixing. The documents are synthetic."""

import math
import random
import struct
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from railtally.llm import jobs, jobs_sql, mixing
from tests.compare import assert_rows
from tests.llm import corpora
from tests.plans import plan_of
from tests.settings import CLUSTER_LIKE_SETTINGS, settings

WEIGHT_SCHEMA = "source string, weight double"


def test_source_targets_are_capped_redistributed_and_met(spark, tmp_path):
    rng = random.Random(1)
    sources = ["hot"] * 300 + ["B", "é", "😀", "\uff21", None] * 30 + ["tiny"]
    docs = [
        (n, "word " * rng.randint(1, 60), None, source)
        for n, source in enumerate(sources)
    ]
    docs += [
        (-n, text, None, "B") for n, text in enumerate(corpora.EDGE_CASE_TEXTS[:7], 1)
    ]
    data_dir = corpora.write(tmp_path, documents=[*docs, (999, None, None, "wordless")])
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        mixed_df = jobs.source_mix(spark, data_dir)
        assert "Python" not in plan_of(mixed_df)
        rows = mixed_df.collect()
    assert_rows(
        [row[:4] for row in rows], corpora.run_query(data_dir, jobs_sql.SOURCE_TARGETS)
    )

    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert (
            abs(sum(r.taken for r in source_rows) - source_rows[0].target)
            <= max(r.size for r in source_rows) / 2
        )
        copies = {r.copies for r in source_rows if r.size} or {0}
        assert max(copies) <= min(3, min(copies) + 1)
    assert rows_by_source["tiny"][0].copies == 3
    assert_rows(jobs.source_mix(spark, data_dir), map(tuple, rows))


def test_sampling_matches_running_total_over_sorted_keys(spark, cluster_like):
    rng = random.Random(2)
    rows = [
        (n, rng.choice("aab"), rng.randint(1, 50), rng.random() + 0.1)
        for n in range(600)
    ]
    rows.append((600, "a", 4000, 1.0))
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 0), 42)
    expected = []

    def compute_sampling_key(row: tuple) -> float:
        bits = xxhash.xxh64_intdigest(struct.pack("<q", row[0]), seed) >> 12
        return -math.log((bits + 0.5) / 2**52) / row[3]

    for source in "ab":
        source_rows = sorted(
            (row for row in rows if row[1] == source), key=compute_sampling_key
        )
        epochs, remaining_budget = divmod(
            sum(row[2] for row in rows) / 2, sum(row[2] for row in source_rows)
        )
        for doc_id, _, size, _ in source_rows:
            expected.append((doc_id, int(epochs) + (size / 2 <= remaining_budget)))
            remaining_budget -= size
    docs_df = corpora.create_df(
        spark, "doc_id long, source string, size long, quality double", rows
    )
    weights_df = corpora.create_df(spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", 1.0)])
    mixed_df = mixing.mix_sources(docs_df, weights_df, col("size"), col("quality"))
    assert_rows(mixed_df.select("doc_id", "copies"), expected)


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(40_000).select(
        col("id").alias("doc_id"), lit("web").alias("source")
    )
    weights_df = corpora.create_df(spark, WEIGHT_SCHEMA, [("web", 1.0)])
    quality = 1 + col("doc_id") % 2 * 2
    mixed_df = mixing.mix_sources(
        docs_df, weights_df, lit(1), quality, budget_share=0.05
    )
    counts_by_quality = dict(
        mixing.repeat_rows(mixed_df).groupBy(quality).count().collect()
    )
    assert counts_by_quality[1] + counts_by_quality[3] == 2000
    assert counts_by_quality[3] / counts_by_quality[1] == pytest.approx(3, rel=0.15)


def test_handles_null_sizes_duplicates_and_column_collisions(spark):
    schema = (
        "doc_id long, source string, size long, lot double, plan int, copies string"
    )
    rows = [(1, "a", 5, 1.0, 7)] * 2 + [
        (None, "a", 10, None, 7),
        (3, "a", None, 1.0, 7),
    ]
    docs_df = corpora.create_df(spark, schema, [*rows, (4, "unweighted", 10, 1.0, 7)])
    weights_df = corpora.create_df(
        spark, WEIGHT_SCHEMA, [("a", 1.0), ("absent", 5.0), (None, None)]
    )
    mixed_df = mixing.mix_sources(docs_df, weights_df, col("size"), col("lot"))
    assert_rows(
        mixed_df.select("doc_id", "plan", "copies"),
        [(1, 7, 2), (1, 7, 2), (None, 7, 1), (3, 7, 0), (4, 7, 0)],
    )
