"""Build, validate and parse passengers' JSON passport documents.

Spark's JSON parser is fast, but rejects valid documents with very long numbers, keys or strings, or
very deep nesting. Documents that it accepts are treated as valid. The few that it rejects go to a
fallback parser, implemented as a fold over their tokens, which has no such limits.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    from_json,
    get,
    get_json_object,
    greatest,
    length,
    lit,
    regexp_extract_all,
    schema_of_variant,
    sequence,
    size,
    sqrt,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from railtally.functions.columns import ColumnOrName, as_column, holds

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Invalid input consumes the rest of the text and yields an empty token, which the grammar rejects.
_TOKEN_PATTERN = rf"(?s)({_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,])|[^ \t\r\n].*+"
_STRING_SEGMENT_PATTERN = r"[^\\]++|\\u[dD][89abAB]..\\u....|\\u....|\\."

# JSON parse table: top stack symbol -> allowed first characters of the next token -> symbols that
# replace it. V is a value, N an object key, A and O the start of an array and an object, and a and
# o their continuations.
_SCALAR_START_CHARS = '"-0123456789tfn'
_GRAMMAR = {
    "V": {_SCALAR_START_CHARS: "", "[": "A", "{": "O"},
    "A": {_SCALAR_START_CHARS: "a", "[": "Aa", "{": "Oa", "]": ""},
    "a": {",": "Va", "]": ""},
    "O": {'"': ":Vo", "}": ""},
    "o": {",": "N:Vo", "}": ""},
    "N": {'"': ""},
    ":": {":": ""},
}
_MIN_BLOCK_TOKENS = 256
# Must exceed the stack depth between fields of the top-level object.
_EXTRA_STACK_SYMBOLS = 5


def is_valid_json(text: ColumnOrName) -> Column:
    """Check that the text is exactly one standard JSON value of any size; null for null input."""
    text = as_column(text)
    return when(
        text.isNotNull(),
        _spark_parser_accepts(text) | holds(_is_parse_complete(_parse_json(text))),
    )


def get_json_string_field(document: ColumnOrName, name: str) -> Column:
    """Extract a top-level string field from a standard JSON object, or null if there is none.

    If the key is duplicated, the last occurrence is used.
    """
    document = as_column(document)
    field = from_json(document, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name]
    is_string = _spark_parser_accepts(document) & (schema_of_variant(field) == "STRING")
    # If the key does not appear literally, it can only be present through escape sequences.
    may_have_key = document.contains(f'"{name}"') | document.contains("\\")
    return when(is_string, field.cast("string")).when(
        may_have_key, _parse_json_field(document, name)
    )


def build_passport_json(full_name: ColumnOrName, passport: ColumnOrName) -> Column:
    """Build the JSON string stored in ``passengers.passport_info``."""
    return to_json(
        struct(
            as_column(full_name).alias("fullName"),
            as_column(passport).alias("passport"),
        )
    )


def _spark_parser_accepts(text: Column) -> Column:
    """Check whether Spark's parser accepts the text as a single JSON value.

    ``try_parse_json`` is unsuitable because it rejects duplicate keys and ignores anything after
    the first value. Instead, the text is wrapped in an array, followed by its own hash as a
    sentinel. The sentinel is parsed as the second element only if the text is one complete value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    return holds(
        get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == sentinel
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 1)


def _advance_stack(stack: Column, token: Column) -> Column:
    """Consume one token and return the new parser stack as bytes; null after any syntax error."""
    transitions = {
        symbol + char: production
        for symbol, rules in _GRAMMAR.items()
        for start_chars, production in rules.items()
        for char in start_chars
    }
    lookup_key = concat(substring(stack, 1, 1).cast("string"), substring(token, 1, 1))
    production = from_json(lit(json.dumps(transitions)), "map<string,string>")[
        lookup_key
    ]
    return concat(production.cast("binary"), substr(stack, lit(2)))


def _fold(
    text: Column, initial_state: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold the text's tokens into a state struct whose ``expected`` field is the parser stack.

    Each step copies the whole stack but pops only one symbol. To limit copying, tokens are
    processed in blocks, and each block receives only the top of the stack that it can reach.
    """

    def fold_block(state: Column, block: Column) -> Column:
        stack = state["expected"]
        max_depth = size(block) + _EXTRA_STACK_SYMBOLS

        def restore_stack(block_state: Column) -> Column:
            full_stack = concat(block_state["expected"], substr(stack, max_depth + 1))
            return block_state.withField("expected", full_stack)

        truncated_state = state.withField("expected", substr(stack, lit(1), max_depth))
        return aggregate(block, truncated_state, step, restore_stack)

    def fold_tokens(tokens: Column) -> Column:
        block_size = greatest(lit(_MIN_BLOCK_TOKENS), sqrt(size(tokens)).cast("int"))
        block_starts = sequence(lit(1), greatest(size(tokens), lit(1)), block_size)
        blocks = transform(
            block_starts, lambda start: F.slice(tokens, start, block_size)
        )
        return aggregate(blocks, initial_state, fold_block)

    return transform(array(_tokenize(text)), fold_tokens)[0]


def _parse_json(text: Column) -> Column:
    def make_state(stack: Column) -> Column:
        return struct(stack.alias("expected"))

    def consume_token(state: Column, token: Column) -> Column:
        return make_state(_advance_stack(state["expected"], token))

    return _fold(text, make_state(lit(b"V")), consume_token)


def _is_parse_complete(state: Column) -> Column:
    return length(state["expected"]) == 0


def _parse_json_field(document: Column, name: str) -> Column:
    def make_state(stack: Column, key: Column, value: Column) -> Column:
        return struct(stack.alias("expected"), key.alias("key"), value.alias("value"))

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["expected"]
        is_top_level_key = (stack == lit(b"O")) | (stack == lit(b"N:Vo"))
        is_target_value = (stack == lit(b"Vo")) & (
            _unescape_string(state["key"]) == name
        )
        return make_state(
            _advance_stack(stack, token),
            when(is_top_level_key, token).otherwise(state["key"]),
            when(is_target_value, token).otherwise(state["value"]),
        )

    def extract_value(state: Column) -> Column:
        has_string_value = _is_parse_complete(state) & state["value"].startswith('"')
        return when(has_string_value, _unescape_string(state["value"]))

    final_state = _fold(
        document, make_state(lit(b"V"), lit(""), lit("")), consume_token
    )
    return transform(array(final_state), extract_value)[0]


def _unescape_string(token: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        unescaped = get_json_object(concat(lit('["'), segment, lit('"]')), "$[0]")
        return when(segment.startswith("\\"), unescaped).otherwise(segment)

    unquoted = substring(token, 2, length(token) - 2)
    segments = regexp_extract_all(unquoted, lit(_STRING_SEGMENT_PATTERN), 0)
    return array_join(transform(segments, unescape_segment), "")
