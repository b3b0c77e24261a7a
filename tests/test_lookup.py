"""Test that key lookups against a large history prune row groups without missing matches."""

import random

import pytest
from pyspark.sql.functions import col

from railtally.sources import lookup
from railtally.sources.growing import AppendTable, KeyedTable
from railtally.sources.outputs import OutputFolder
from railtally.sources.schemas import LONG, build_schema
from railtally.streaming.ledger import BatchLog, bucket_by_range
from tests.compare import assert_rows
from tests.plans import scanned

ID_SCHEMA = build_schema(id=LONG)


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], ID_SCHEMA)


def test_key_filter_is_exact_for_small_key_sets(spark):
    keys = [
        None,
        -(2**63),
        -1,
        3,
        3,
        4,
        *range(100, 200),
        *range(300, 700, 7),
        2**63 - 1,
    ]
    candidates_df = ids(spark, {*keys, *range(-5, 800)})
    key_filter = lookup.covering(ids(spark, keys), "id")
    assert_rows(key_filter.pick(candidates_df), zip(set(keys)))
    assert_rows(candidates_df.where(key_filter.condition()), zip(set(keys)))
    assert lookup.covering(ids(spark, []), "id").pick(candidates_df).isEmpty()


@pytest.mark.parametrize("key", ["id * 3", "id * id", "xxhash64(id)"])
def test_key_filter_has_no_false_negatives_for_large_key_sets(spark, key):
    keys_df = spark.range(20_000).selectExpr(f"{key} AS id")
    assert lookup.covering(keys_df, "id").pick(keys_df).count() == 20_000


def test_bloom_filters_prune_files_with_overlapping_key_ranges(spark, out):
    table = AppendTable(spark, out, ID_SCHEMA, "id")
    # Every file spans the full key range, so min/max statistics cannot prune any of them.
    history_df = spark.range(600_000).select((col("id") * 2).alias("id"))
    table.add(0, history_df.repartition(30, "id"))
    duplicate_ids = [14, 500_000, 1_199_000]
    incoming_df = ids(spark, duplicate_ids + list(range(1, 1_000_000, 9998))).union(
        spark.range(2_000_000, 2_050_000)
    )
    matched_df = table.matching(incoming_df, "id")
    assert scanned(matched_df, out) <= 4 * 21_000
    assert_rows(matched_df, zip(duplicate_ids))
    assert table.unseen(incoming_df, "id").count() == incoming_df.count() - 3


def test_sparse_duplicate_lookup_scans_few_rows_after_bucket_wraparound(spark, out):
    bucket = bucket_by_range("id", 1 << 16) % 4
    batch_log = BatchLog(OutputFolder(spark, out, "ledger"), "seen", bucket, id=LONG)
    for batch_id in range(2):
        batch_log.add(batch_id, spark.range(batch_id * 10**6, (batch_id + 1) * 10**6))
    new_df = spark.range(2 * 10**6, 2 * 10**6 + 9000)
    incoming_df = ids(spark, random.Random(0).sample(range(2 * 10**6), 20)).union(
        new_df
    )
    # Each key reads its own page, and possibly a page in another bucket whose range includes it.
    assert scanned(batch_log.near(incoming_df, before=2)) <= 20 * 2 * 4096
    assert_rows(batch_log.admit(incoming_df, 2), new_df)


def test_small_batches_defer_snapshot_of_large_table(spark, out):
    table = KeyedTable(spark, out, ID_SCHEMA, ["id"], snapshot_every=2)
    table.start_from(spark.range(10**6))
    for batch_id in range(4):
        table.merge(batch_id, spark.range(batch_id, batch_id + 1))
    assert AppendTable(spark, f"{out}/snapshots", ID_SCHEMA).batches() == [-1, 3]
