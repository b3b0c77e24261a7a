"""Test byte-level BPE against tiktoken. The texts are synthetic."""

import hashlib
import random
import struct
from itertools import compress

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from railtally.llm import bpe, jobs
from railtally.llm.batches import to_binary_array, flatten_binary_array
from railtally.llm.word_splitting import (
    LETTER,
    NUMBER,
    SPACE,
    SPLIT_PATTERN,
    classify_characters,
    extract_lowercase_words,
    find_word_offsets,
)
from tests.compare import assert_rows
from tests.llm import corpora
from tests.plans import plan_of

TRICKY_TEXTS = st.lists(
    st.text("''stremvld  \n\t\x1c\x85\u00a0\u3000Aé日😀1²٣.-\u0301"), max_size=5
)
SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def build_tiktoken_encoding(
    ranks: bpe.Ranks, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@given(TRICKY_TEXTS)
@settings(max_examples=500, deadline=None, database=None)
def test_word_splitting_matches_regex(texts):
    batch = pa.array(["sliced off", *texts], pa.binary())[1:]
    content, offsets = flatten_binary_array(batch)
    matches = [
        word.encode() for text in texts for word in regex.findall(SPLIT_PATTERN, text)
    ]
    assert (
        to_binary_array(content, find_word_offsets(content, offsets)).to_pylist()
        == matches
    )

    words, counts = extract_lowercase_words(batch)
    expected_words = [regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts]
    assert words.to_pylist() == [
        word.encode() for text_words in expected_words for word in text_words
    ]
    assert counts.tolist() == list(map(len, expected_words))


def test_character_classes_match_tiktoken():
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    char_classes = classify_characters(list(characters))
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        SPACE: r"\s",
    }.items():
        matched = bytes(
            build_tiktoken_encoding(SINGLE_BYTE_RANKS, pattern).encode_ordinary(
                characters
            )
        ).decode()
        assert set(compress(characters, char_classes == char_class)) == set(matched)


def test_edge_case_texts_match_tiktoken_for_lexicon_hits_and_misses(spark, sample_dir):
    ranks = jobs.load_ranks()
    samples = list(corpora.read(sample_dir, "documents", "text").values())
    texts = corpora.EDGE_CASE_TEXTS * 2 + samples[:30]
    schema = "text string, parts int, rank_map int, ids int, decoded int"
    docs_df = corpora.create_df(spark, schema, [(text, 1, 2, 3, 4) for text in texts])
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    assert_rows(
        bpe.decode(bpe.encode(docs_df, ranks, lexicon_words=300), ranks),
        [(text, 1, 2, encode(text or ""), (text or "").encode()) for text in texts],
    )


def test_ties_unreachable_tokens_and_long_words_match_tiktoken(spark):
    rng = random.Random(1)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 7))) for _ in range(60)}
    )
    rng.shuffle(tokens)
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 300 + 2 * n for n, token in enumerate(tokens)
    }
    texts = tokens + ["".join(rng.choices("ab", k=length)) for length in range(1, 200)]
    encoded_df = bpe.encode(corpora.create_df(spark, "text string", zip(texts)), ranks)
    assert_rows(
        encoded_df,
        zip(texts, build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)),
    )


def test_handles_empty_input_unknown_ids_and_incomplete_vocabulary(spark):
    assert (
        bpe.encode(corpora.create_df(spark, "text string"), SINGLE_BYTE_RANKS).collect()
        == []
    )
    ids_df = corpora.create_df(
        spark, "ids array<int>", [(None,), ([],), ([97, None, -1, 999],)]
    )
    decoded_df = bpe.decode(ids_df, SINGLE_BYTE_RANKS).select("decoded")
    assert_rows(decoded_df, [(b"",), (b"",), ("a\ufffd\ufffd\ufffd".encode(),)])
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(ids_df, {b"a": 0})


def test_round_trip_job_hashes_every_document_without_shuffle(spark, sample_dir):
    encode = build_tiktoken_encoding(jobs.load_ranks()).encode_ordinary
    expected = []
    for doc_id, text in corpora.read(sample_dir, "documents", "text").items():
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    result_df = jobs.bpe_round_trip(spark, sample_dir)
    plan = plan_of(result_df)
    assert "Exchange" not in plan and "AS rank_map" not in plan
    assert_rows(result_df, expected)
