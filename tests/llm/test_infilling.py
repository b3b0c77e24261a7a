"""Test fill-in-the-middle (FIM) against string slicing. The edge-case texts are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from railtally.llm import infilling, jobs
from railtally.llm.infilling import Sentinels
from tests.compare import assert_rows
from tests.llm import corpora
from tests.plans import plan_of

ENCODED_SENTINELS = Sentinels().encoded()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def joined(text: str, fim_format: str, start: int, end: int) -> str:
    prefix = "<P>" + text[:start]
    middle = "<M>" + text[start:end]
    suffix = "<S>" + text[end:]
    return prefix + suffix + middle if fim_format == "psm" else suffix + prefix + middle


def reference_infilling(key: int | None, text: str) -> tuple:
    hashes = [
        int(sha256(f"1:{key}")[offset : offset + 8], 16) for offset in range(0, 32, 8)
    ]
    if (
        key is None
        or not text
        or any(s in text for s in Sentinels())
        or hashes[2] % 100 >= 90
    ):
        return len(text), "plain", None, None, text
    start, end = sorted(value % (len(text) + 1) for value in hashes[:2])
    fim_format = "spm" if hashes[3] % 100 < 20 else "psm"
    return (
        len(text),
        fim_format,
        start,
        end - start,
        joined(text, fim_format, start, end),
    )


@given(st.text("<>PSMaé日😀", max_size=12), st.sampled_from(["psm", "spm"]), st.data())
def test_in_place_fim_matches_slicing_and_is_reversible(text, fim_format, data):
    text = (
        text.replace("P>", "P").replace("S>", "S").replace("M>", "M").replace(">", "a>")
    )
    start, end = sorted(data.draw(st.integers(0, len(text))) for _ in range(2))
    buffer = bytearray(text.encode())
    infilling.apply_fim_in_place(
        buffer, fim_format, start, end - start, ENCODED_SENTINELS
    )
    assert buffer.decode() == joined(text, fim_format, start, end)
    assert (
        infilling.invert_fim_in_place(buffer, fim_format, ENCODED_SENTINELS)
        and buffer.decode() == text
    )


def test_round_trip_job_matches_reference_without_shuffle(spark, sample_dir):
    expected = []
    for doc_id, text in corpora.read(sample_dir, "documents", "text").items():
        *metadata, output = reference_infilling(doc_id, text or "")
        expected.append((doc_id, *metadata, sha256(output), sha256(text or "")))
    result_df = jobs.infilling_round_trip(spark, sample_dir)
    assert "Exchange" not in plan_of(result_df)
    assert_rows(result_df, expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


def test_handles_edge_case_texts_null_keys_duplicates_and_column_collisions(spark):
    texts = [*corpora.EDGE_CASE_TEXTS, "a <M> b", "<S", "<", "日本😀" * 60_000] * 4
    rows = [
        *enumerate(texts, -20),
        (7, "twice over"),
        (7, "twice over"),
        (None, "no key"),
    ]
    colliding_columns = dict.fromkeys(["form", "n", "output", "infilling"], lit("own"))
    docs_df = corpora.create_df(spark, "doc_id long, text string", rows).withColumns(
        colliding_columns
    )
    result_columns = [
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        infilling.invert_fill_in_middle(),
    ]
    assert_rows(
        infilling.fill_in_middle(docs_df).select(
            "doc_id", "text", "infilling", *result_columns
        ),
        [
            (doc_id, text, "own", *reference_infilling(doc_id, text or ""), text or "")
            for doc_id, text in rows
        ],
    )


def test_supports_custom_sentinels_and_rates(spark):
    sentinels = Sentinels("<|before|>", "«after»", "<|gap|>")
    docs_df = spark.range(50).selectExpr(
        "string(id) AS name", "'<P> is text here' AS output"
    )
    fim_df = infilling.fill_in_middle(docs_df, "name", "output", 3, 100, 100, sentinels)
    result_df = fim_df.select(
        "form",
        col("output").substr(1, 7),
        infilling.invert_fill_in_middle(sentinels=sentinels),
    )
    assert_rows(result_df.distinct(), [("spm", "«after»", "<P> is text here")])


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("", "a", "b"), ("##", "a", "b")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*sentinels).encoded()


def test_inverting_malformed_output_returns_null(spark):
    rows = [
        ("<P>a<S>c<M>b", "spm"),
        ("<P>a<S>c", "psm"),
        ("x<P>a<S>c<M>b", "psm"),
        ("<P>a<S>c<M>b<M>", "psm"),
        ("<P>a<S>c<M>b", None),
        (None, "psm"),
    ]
    malformed_df = corpora.create_df(spark, "output string, form string", rows)
    assert_rows(
        malformed_df.select(infilling.invert_fill_in_middle()), [(None,)] * len(rows)
    )
