"""Test tokenization, entropy coding and token files. Edge cases and corruption are synthetic."""

import os
import random
import struct
import zlib
from bisect import bisect_right
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from railtally.llm import jobs, rans
from railtally.llm.token_files import (
    find_corruption,
    read_token_range,
    read_tokens,
    write_tokens,
)
from railtally.llm.token_format import BlockShape
from railtally.llm.tokenizing import tokenize
from tests.compare import assert_rows
from tests.llm import corpora
from tests.stopping import run_with_restarts

SMALL_BLOCKS = BlockShape(tokens=200, lanes=4, checkpoint_interval=8)
TOKEN_SCHEMA = "doc_id long, ids array<int>"


def tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def encode_with_tokenizers(path: str, texts: list[str | None]) -> list[list[int]]:
    inputs = [text or "" for text in texts]
    return [
        e.ids
        for e in Tokenizer.from_file(path).encode_batch(
            inputs, add_special_tokens=False
        )
    ]


def reference_decode(stream: bytes, frequencies: list[int]) -> list[int]:
    """Decode an rANS stream one symbol at a time, from the first checkpoint to the end."""
    num_symbols, lanes, interval = struct.unpack_from("<QII", stream)
    states = list(struct.unpack_from(f"<{lanes}Q", stream, 16))
    num_checkpoints = -(-num_symbols // (lanes * interval))
    words = struct.iter_unpack("<I", stream[16 + num_checkpoints * 8 * (lanes + 1) :])
    cumulative_freqs = [0, *accumulate(frequencies)]
    symbols = []
    for index in range(num_symbols):
        quotient, slot = divmod(states[index % lanes], cumulative_freqs[-1])
        symbols.append(symbol := bisect_right(cumulative_freqs, slot) - 1)
        state = frequencies[symbol] * quotient + slot - cumulative_freqs[symbol]
        states[index % lanes] = (
            state if state >= 2**31 else state << 32 | next(words)[0]
        )
    assert states == [2**31] * lanes and not list(words)
    return symbols


def add_start_offsets(documents: list[tuple]) -> list[tuple]:
    offsets = accumulate((len(ids or []) for _, ids in documents), initial=0)
    return [(key, start, ids or []) for (key, ids), start in zip(documents, offsets)]


@examples(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 9]), min_size=1, max_size=400),
    st.sampled_from([1, 10**12]),
    st.tuples(st.integers(1, 5), st.integers(1, 40)),
    st.tuples(st.integers(0, 400), st.integers(0, 400)),
)
def test_rans_round_trips_with_full_range_and_reference_decoding(
    symbols, skew, shape, span
):
    counts = np.bincount(symbols)
    counts[symbols[0]] *= skew
    table = rans.FrequencyTable.from_counts(counts)
    stream = rans.encode(np.array(symbols), table, *shape)
    assert reference_decode(stream, table.frequencies.tolist()) == symbols
    assert rans.decode(stream, table).tolist() == symbols
    assert rans.decode(stream, table, *span).tolist() == symbols[slice(*span)]


def test_encoded_size_is_close_to_entropy_bound():
    symbols = np.random.default_rng(0).zipf(1.2, 1 << 20) % 40_000
    counts, shape = np.bincount(symbols), BlockShape()
    table = rans.FrequencyTable.from_counts(counts)
    stream = rans.encode(symbols, table, shape.lanes, shape.checkpoint_interval)
    assert 8 * len(stream) < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum()
    assert (rans.decode(stream, table) == symbols).all()


def test_corruption_is_isolated_to_one_segment():
    symbols = np.random.default_rng(0).integers(0, 500, 4000)
    table = rans.FrequencyTable.from_counts(np.bincount(symbols, minlength=501))
    stream = bytearray(rans.encode(symbols, table, 4, 250))
    stream[-100] ^= 1
    assert (rans.decode(stream, table, 0, 3000) == symbols[:3000]).all()
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(stream, table)
    with pytest.raises(ValueError, match="does not occur"):
        rans.encode(np.array([500]), table, 4, 250)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library_on_full_texts(spark, name):
    rng = random.Random(0)
    parts = [*"aJIKZ19.<=_'' \t\n\x0b\x1c\x85\xa0\u0301\u0307\u030c\u0338éÉΣİß日😀"]
    parts += ["'S", "'ll", "re", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = corpora.EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=n % 25)) for n in range(5000)
    ]
    docs_df = corpora.create_df(spark, "doc_id long, text string", enumerate(texts))
    result_df = tokenize(docs_df.withColumn("ids", lit("own")), tokenizer_path(name))
    assert_rows(
        result_df.select("doc_id", "ids"),
        enumerate(encode_with_tokenizers(tokenizer_path(name), texts)),
    )


def test_job_round_trip_matches_tokenizers_library_after_restarts(
    spark, sample_dir, out
):
    texts = dict(sorted(corpora.read(sample_dir, "documents", "text").items()))
    ids_with_eos = [
        [*ids, 2]
        for ids in encode_with_tokenizers(tokenizer_path(), list(texts.values()))
    ]
    assert_rows(
        run_with_restarts(
            lambda: jobs.token_file_round_trip(spark, sample_dir, output_dir=out)
        ),
        [
            (key, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
            for key, start, ids in add_start_offsets(list(zip(texts, ids_with_eos)))
        ],
    )
    with pytest.raises(FileExistsError):
        jobs.token_file_round_trip(spark, sample_dir, end_id=3, output_dir=out)


def test_edge_case_rows_round_trip_in_order_and_by_key_range(spark, out):
    rng = random.Random(1)
    documents = [
        (key, rng.choices(range(70_000), k=rng.randrange(60))) for key in range(-50, 50)
    ]
    documents += [
        (50, None),
        (51, [69_999] * 5000),
        *[(60, [1, 2, 3])] * 300,
        (None, [4, 5]),
    ]
    conflicting_columns = dict.fromkeys(["key", "hash", "row", "start"], lit("own"))
    docs_df = corpora.create_df(
        spark, TOKEN_SCHEMA, rng.sample(documents, len(documents))
    )
    manifest = write_tokens(
        docs_df.withColumns(conflicting_columns), out, 70_000, shape=SMALL_BLOCKS
    ).collect()
    assert max(entry.documents for entry in manifest) < 150
    assert all(
        (Path(out) / entry.file).stat().st_size == entry.bytes for entry in manifest
    )

    # Simulate an orphaned file left by a lost executor.
    (Path(out) / "000000-abandoned.rans").write_bytes(b"cut short")
    expected = add_start_offsets(documents)
    assert_rows(read_tokens(spark, out), expected)
    assert_rows(read_tokens(spark, out, -3, 11), expected[47:62])
    assert_rows(read_tokens(spark, out, first_key=51), expected[101:-1])
    assert_rows(read_tokens(spark, out, 52, 59), [])


@pytest.mark.parametrize(
    "place, complaint", [(20, "block"), (-30, "index"), (-1, "complete")]
)
def test_corrupt_files_fail_the_job(spark, out, place, complaint):
    docs_df = spark.range(40).selectExpr("id AS doc_id", "sequence(0, int(id)) AS ids")
    write_tokens(docs_df, out, 100, shape=SMALL_BLOCKS)
    first_file = min(Path(out).glob("*.rans"))
    content = bytearray(first_file.read_bytes())
    content[place] ^= 1
    first_file.write_bytes(content)
    with pytest.raises(PythonException, match=complaint):
        read_tokens(spark, out).collect()
    if complaint == "block":
        assert read_tokens(spark, out, 39, 39).first().ids == list(range(40))


def test_find_corruption_reports_all_affected_files_and_documents(spark, out):
    docs_df = spark.range(200).selectExpr("id AS doc_id", "sequence(0, 49) AS ids")
    manifest = (
        write_tokens(docs_df, out, 100, shape=SMALL_BLOCKS).orderBy("start").collect()
    )
    assert find_corruption(spark, out).isEmpty()

    corrupt_file, truncated_file, missing_file = (
        Path(out, entry.file) for entry in manifest[:3]
    )
    content = bytearray(corrupt_file.read_bytes())
    content[20] ^= 1
    corrupt_file.write_bytes(content)
    truncated_file.write_bytes(truncated_file.read_bytes()[:-9])
    missing_file.unlink()
    assert_rows(
        find_corruption(spark, out).drop("problem"),
        [(corrupt_file.name, 4, 0, 0, 3)]
        + [(entry.file, entry.documents, None, None, None) for entry in manifest[1:3]],
    )


@pytest.mark.parametrize("stray", [None, -1, 100])
def test_rejects_out_of_vocabulary_ids(spark, out, stray):
    with pytest.raises(PythonException, match="must be 0 to 99"):
        write_tokens(
            corpora.create_df(spark, TOKEN_SCHEMA, [(1, [5, stray])]), out, 100
        )


def test_token_range_reads_only_overlapping_files(spark, out):
    rng = random.Random(3)
    documents = [
        (key, rng.choices(range(50), k=rng.choice([0, 7, 90]))) for key in range(400)
    ]
    all_tokens = [token for _, ids in documents for token in ids]
    docs_df = corpora.create_df(spark, TOKEN_SCHEMA, documents)
    manifest = write_tokens(
        docs_df, out, 50, tokens_per_file=2000, shape=SMALL_BLOCKS
    ).collect()

    def read_range(start: int, end: int) -> list[tuple[int, int]]:
        chunks = sorted(read_token_range(spark, out, start, end).collect())
        return [pair for chunk in chunks for pair in enumerate(chunk.ids, chunk.start)]

    assert read_range(-5, 2**40) == list(enumerate(all_tokens))
    out_of_range = [
        entry for entry in manifest if not 3333 - entry.tokens < entry.start < 5555
    ]
    assert out_of_range
    for entry in out_of_range:
        Path(out, entry.file).write_bytes(b"damaged")
    assert read_range(3333, 5555) == list(enumerate(all_tokens))[3333:5555]
    assert read_range(77, 77) == []
