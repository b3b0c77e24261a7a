"""Tests for column expressions against Python's JSON parser and wall-clock arithmetic."""

import json
import random

from railtally.functions.passports import is_valid_json, get_json_string_field
from railtally.functions.times import HOUR_US, timestamp_ntz_literal, micros_between
from tests.compare import assert_rows
from tests.railways import DOCUMENTS


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _reference_validate_json(text: str) -> tuple[str, bool, str | None]:
    try:
        value = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return text, False, None
    passport = value.get("passport") if isinstance(value, dict) else None
    return text, True, passport if isinstance(passport, str) else None


def test_json_parsing_matches_standard_parser_on_fuzzed_input(spark):
    # Fuzz the synthetic documents with random mutations.
    rng, texts = random.Random(1), set(DOCUMENTS)
    seed_corpus = [
        *DOCUMENTS,
        '{"a":[1.5e3,-0,true,null,{}],"passport":"P\\/1"}',
        "-12.5E+7",
    ]
    for text in rng.choices(seed_corpus, k=20_000):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            noise = rng.choice(["", *"{}[]\",:\\'/ \n\t\f01-+.eEx "])
            text = text[:position] + noise + text[position + rng.randint(0, 1) :]
        texts.add(text)
    # Prepend a very long numeric field so the same documents exceed Spark's JSON parser limits.
    texts |= {
        f'{{"n":{"1" * 1100},{text[1:]}'
        for text in sorted(texts)[::4]
        if text[:1] == "{"
    }
    passport = get_json_string_field("text", "passport")
    result_df = spark.createDataFrame(zip(texts), "text string").select(
        "*", is_valid_json("text"), passport
    )
    assert_rows(result_df, map(_reference_validate_json, texts))


def test_extracts_only_top_level_fields_from_deeply_nested_json(spark):
    # Synthetic documents whose nested fields cover every offset within a token block.
    expected = []
    for depth in [*range(1001, 1260), 100_000]:
        nested_arrays = "[" * depth + '{"passport":"inner"}' + "]" * depth
        nested_objects = (
            '{"a":' * depth + '{"passport":"inner"}' + ',"passport":"inner"}' * depth
        )
        expected += [
            (f'{{"passport":"P","a":{nested_objects}}}', True, "P"),
            (f'{{"a":{nested_arrays},"passport":"P"}}', True, "P"),
            (f'{{"a":{nested_arrays[:-1]}}},"passport":"P"}}', False, None),
        ]
    input_df = spark.createDataFrame(
        enumerate(row[0] for row in expected), "n int, text string"
    )
    assert_rows(
        input_df.select(
            "n", is_valid_json("text"), get_json_string_field("text", "passport")
        ),
        [(n, *row[1:]) for n, row in enumerate(expected)],
    )


def test_durations_ignore_dst_transition(spark):
    elapsed = micros_between(
        timestamp_ntz_literal("2023-03-26 01:30"),
        timestamp_ntz_literal("2023-03-26 03:30"),
    )
    assert_rows(spark.range(1).select(elapsed), [(2 * HOUR_US,)])
