"""The fill-in-the-middle (FIM) transformation (Bavarian et al. 2022), by in-place block rotation.

Each text's bytes are scanned for its two split points, and a sentinel is inserted before each of
the three parts. Either training format then takes a single swap of adjacent blocks:

    marked   <P>prefix  <M>middle  <S>suffix
    psm      <P>prefix  <S>suffix  <M>middle    swap the suffix with the middle
    spm      <S>suffix  <P>prefix  <M>middle    swap the suffix with everything before it

Blocks are swapped with three reversals, which need no second buffer. The inverse swaps the same
blocks back and deletes the sentinels. Rows are independent, so no shuffle is needed.
"""

from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)

from railtally.llm.batches import flatten_binary_array
from railtally.llm.expressions import or_empty, unique_column_name, to_utf8_bytes

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Scans and reversals copy at most this many bytes at a time.
_CHUNK_BYTES = 1 << 16
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def encoded(self) -> tuple[bytes, ...]:
        """Return the sentinels as bytes, rejecting overlaps that could cause false matches."""
        for (i, left), (j, right) in product(enumerate(self), repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (i != j and left in right):
                raise ValueError(f"the sentinels {left!r} and {right!r} overlap")
        return tuple(sentinel.encode() for sentinel in self)


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add each text's FIM-transformed ``output``, its ``form`` and its length ``n`` in code points.

    About ``percent`` percent of the texts are split at two uniformly sampled positions, after
    ``prefix_chars`` and a further ``middle_chars`` code points. Of those, ``spm_percent`` percent
    use ``spm`` and the rest ``psm``. Sampling uses the SHA-256 of the seed and key, so it is
    deterministic across reruns and duplicate rows. Equal split points give an empty middle.

    The remaining rows are ``plain``, with the text as output and null split lengths. So are all
    rows whose key is null, whose text is empty or null (treated as empty), or whose text contains a
    sentinel. Long texts are transformed whole, without chunking. Existing columns named like the
    five output columns are overwritten, others pass through, and empty input returns no rows.
    """
    sentinel_bytes = sentinels.encoded()

    @arrow_udf("string")
    def apply_fim(
        texts: pa.Array, forms: pa.Array, split_lengths: pa.Array
    ) -> pa.Array:
        buffers = list(_iter_buffers(texts))
        for buffer, form, lengths in zip(
            buffers, forms.to_pylist(), split_lengths.to_pylist()
        ):
            if form != PLAIN:
                apply_fim_in_place(buffer, form, *lengths, sentinel_bytes)
        return pa.array(buffers, pa.binary()).view(pa.string())

    temp_col = unique_column_name(docs, "infilling")
    valid_text = make_valid_utf8(or_empty(text))
    digest = sha2(concat(lit(f"{seed}:"), col(key).cast("string")), 256)
    contains_sentinel = greatest(
        *[valid_text.contains(sentinel) for sentinel in sentinels]
    )
    fields = {
        "text": valid_text,
        "n": length(valid_text),
        "digest": when(~contains_sentinel, digest),
    }
    prepared = docs.withColumn(
        temp_col, struct(*[field.alias(name) for name, field in fields.items()])
    )

    n = col(temp_col)["n"].cast("long")
    hex_digest = col(temp_col)["digest"]
    random_ints = [
        conv(hex_digest.substr(pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    ]
    split_a = random_ints[0] % (n + 1)
    split_b = random_ints[1] % (n + 1)
    is_selected = (n > 0) & (random_ints[2] % 100 < percent)
    form = when(random_ints[3] % 100 < spm_percent, SPM).otherwise(PSM)
    fim_columns = {
        "n": n,
        "form": when(is_selected, form).otherwise(PLAIN),
        "prefix_chars": when(is_selected, least(split_a, split_b)),
        "middle_chars": when(is_selected, F.abs(split_a - split_b)),
    }
    output = apply_fim(
        col(temp_col)["text"], "form", array("prefix_chars", "middle_chars")
    )
    return prepared.withColumns(fim_columns).withColumn("output", output).drop(temp_col)


def invert_fill_in_middle(
    output: str = "output", form: str = "form", sentinels: Sentinels = Sentinels()
) -> Column:
    """Recover the exact original text from a :func:`fill_in_middle` output and its form.

    A null output is treated as empty. The result is null if the form is null or unknown, or if a
    ``psm`` or ``spm`` output does not contain each sentinel exactly once and in that form's order.
    """
    sentinel_bytes = sentinels.encoded()

    @arrow_udf("string")
    def invert_fim(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = [
            (
                buffer
                if form == PLAIN or invert_fim_in_place(buffer, form, sentinel_bytes)
                else None
            )
            for buffer, form in zip(_iter_buffers(outputs), forms.to_pylist())
        ]
        return pa.array(texts, pa.binary()).view(pa.string())

    return invert_fim(to_utf8_bytes(output), form)


def apply_fim_in_place(
    buffer: bytearray,
    form: str,
    prefix_chars: int,
    middle_chars: int,
    sentinel_bytes: tuple[bytes, ...],
) -> None:
    """Convert the UTF-8 text in a buffer to its ``psm`` or ``spm`` form."""
    prefix_token, suffix_token, middle_token = sentinel_bytes
    middle_pos = _skip_code_points(buffer, 0, prefix_chars)
    suffix_pos = _skip_code_points(buffer, middle_pos, middle_chars)
    for offset, token in (
        (suffix_pos, suffix_token),
        (middle_pos, middle_token),
        (0, prefix_token),
    ):
        buffer[offset:offset] = token
    middle_pos += len(prefix_token)
    suffix_pos += len(prefix_token) + len(middle_token)
    rotate(buffer, middle_pos if form == PSM else 0, suffix_pos)


def invert_fim_in_place(
    buffer: bytearray, form: str | None, sentinel_bytes: tuple[bytes, ...]
) -> bool:
    """Undo :func:`apply_fim_in_place`. On a form mismatch, change nothing and return ``False``."""
    prefix_pos, suffix_pos, middle_pos = map(buffer.find, sentinel_bytes)
    is_ordered = {
        PSM: 0 == prefix_pos < suffix_pos < middle_pos,
        SPM: 0 == suffix_pos < prefix_pos < middle_pos,
    }
    if not is_ordered.get(form) or any(
        buffer.count(token) != 1 for token in sentinel_bytes
    ):
        return False
    suffix_end = middle_pos if form == PSM else prefix_pos
    rotate(buffer, suffix_pos, suffix_end)
    suffix_len = suffix_end - suffix_pos
    prefix_token, suffix_token, middle_token = sentinel_bytes
    token_offsets = (
        (len(buffer) - suffix_len, suffix_token),
        (middle_pos - suffix_len, middle_token),
        (0, prefix_token),
    )
    for offset, token in token_offsets:
        del buffer[offset : offset + len(token)]
    return True


def rotate(buffer: bytearray, start: int, split: int) -> None:
    """Swap ``buffer[start:split]`` and ``buffer[split:]`` in place."""
    _reverse_in_place(buffer, start, split)
    _reverse_in_place(buffer, split, len(buffer))
    _reverse_in_place(buffer, start, len(buffer))


def _reverse_in_place(buffer: bytearray, start: int, end: int) -> None:
    while step := min(_CHUNK_BYTES, (end - start) // 2):
        head = slice(start, start + step)
        tail = slice(end - step, end)
        buffer[head], buffer[tail] = buffer[tail][::-1], buffer[head][::-1]
        start, end = start + step, end - step


def _skip_code_points(buffer: bytearray, offset: int, num_chars: int) -> int:
    """Return the byte offset ``num_chars`` code points after the one starting at ``offset``."""
    while num_chars and offset < len(buffer):
        chunk = buffer[offset : offset + min(num_chars, _CHUNK_BYTES)]
        num_chars -= len(chunk.translate(None, _CONTINUATION_BYTES))
        offset += len(chunk)
    while offset < len(buffer) and buffer[offset] in _CONTINUATION_BYTES:
        offset += 1
    return offset


def _iter_buffers(texts: pa.Array) -> Iterator[bytearray]:
    content, offsets = flatten_binary_array(texts)
    return (
        bytearray(content.data[start:end]) for start, end in pairwise(offsets.tolist())
    )
