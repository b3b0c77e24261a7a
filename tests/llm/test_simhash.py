"""Test SimHash near-duplicate detection against brute force. The texts are synthetic."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from railtally.llm import jobs, simhash
from tests.compare import assert_rows
from tests.llm import corpora
from tests.plans import plan_of

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= 3
    ]
    return corpora.components(fingerprints, edges)


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = [mask & ALL_BITS for mask in simhash.build_covering_masks(radius)]
    assert min(mask.bit_count() for mask in masks) >= 32
    for bits in combinations([1 << bit for bit in range(64)], radius):
        assert not all(mask & sum(bits) for mask in masks)


def test_job_matches_reference_on_sample_and_edge_case_texts(
    spark, sample_dir, tmp_path
):
    texts = corpora.read(sample_dir, "documents", "text")
    variants = [text.upper() + " more" for text in texts.values()]
    texts |= dict(
        enumerate([*variants, *corpora.EDGE_CASE_TEXTS, "a b", "A\tB", "a b c d"], 1000)
    )
    fingerprints = {key: reference_fingerprint(text) for key, text in texts.items()}
    groups = reference_groups(fingerprints)
    assert any(
        fingerprints[key] != fingerprints[min_key] for key, min_key in groups.items()
    )
    assert_rows(
        jobs.simhash_duplicates(
            spark, corpora.write(tmp_path, documents=texts.items())
        ),
        [(key, f"{fingerprints[key]:016x}", groups[key]) for key in texts],
    )


def test_finds_connected_components_in_skewed_buckets_and_chains(spark, cluster_like):
    rng = random.Random(1)

    def flip_random_bits(value: int, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(63), count))

    values = [flip_random_bits(-5, rng.randint(0, 5)) for _ in range(500)] + [
        rng.getrandbits(63)
    ]
    for _ in range(40):
        values.append(flip_random_bits(values[-1], rng.choice([3, 3, 3, 3, 4])))
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    fingerprints_df = corpora.create_df(
        spark, "key long, fingerprint long", fingerprints.items()
    )
    result_df = simhash.find_component_min_keys(
        fingerprints_df, radius=3, slice_rows=32
    ).drop("own")
    assert_rows(
        result_df,
        {
            (fingerprints[key], min_key)
            for key, min_key in reference_groups(fingerprints).items()
        },
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark, cluster_like):
    expected = [
        (1, "one two three", 7),
        (1, "same key", 7),
        (None, "no key", 7),
        (3, None, 7),
    ]
    duplicates = [
        expected[0],
        (2, "ONE two  three", 7),
        (None, "one two three", 7),
        (4, " ", 7),
    ]
    docs_df = corpora.create_df(
        spark, "doc_id long, text string, identity int", duplicates + expected
    )
    result_df = simhash.drop_near_duplicates(docs_df)
    assert len(re.findall("Exchange.*identity_", plan_of(result_df))) == 2
    assert_rows(result_df, expected)


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    rows = [(1, "one two three"), (2, "One two three"), (3, "four")]
    result_df = simhash.drop_near_duplicates(
        corpora.create_df(spark, "doc_id long, text string", rows)
    )
    assert "Exchange hashpartitioning" not in plan_of(result_df)
    assert_rows(result_df, rows[::2])


def test_handles_duplicate_rows_null_keys_and_conflicting_columns(spark):
    rows = [(5, "a b", 7), (5, "a b", 7), (None, "A B", 7), (None, "no key", 7)]
    docs_df = corpora.create_df(
        spark, "doc_id long, text string, fingerprint int, key string", rows
    )
    groups_df = simhash.near_duplicates(docs_df).drop("fingerprint")
    assert_rows(groups_df, [(5, 5), (5, 5), (None, 5), (None, None)])
