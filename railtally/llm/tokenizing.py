"""Tokenize text with the ``tokenizers`` library, using any tokenizer file.

The library spends most of its time tracking character offsets. Tokenizers that lowercase their
input and always split on whitespace encode a word the same way regardless of context. For those,
texts are split into words with vectorized operations, and each worker caches the ids per word and
calls the library only on a cache miss. Both code paths produce identical ids.
"""

import json
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from railtally.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    apply_in_slices,
    get_list_offsets,
)
from railtally.llm.expressions import to_utf8_bytes

# Normalizers and pre-tokenizers under which each word can be encoded independently.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Per-worker cache limits: maximum number of entries and maximum word length in bytes.
_MOST_WORDS, _LONGEST_WORD = 340_000, 48
# In UTF-8, no combining mark has a leading byte below this value.
_MIN_COMBINING_MARK_BYTE = 0xCC


def vocabulary_size(tokenizer_file: str | Path) -> int:
    """Return the tokenizer's highest token id plus one."""
    return max(Tokenizer.from_file(str(tokenizer_file)).get_vocab().values()) + 1


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text: str = "text",
    end_id: int | None = None,
) -> DataFrame:
    """Add an ``ids`` column of token ids. No special tokens are added except ``end_id``, if given.

    The tokenizer file is read on the driver. Null text is treated as empty, and texts are never
    truncated or padded. An existing ``ids`` column is overwritten. Duplicate rows and other columns
    are preserved, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    word_level = _supports_word_level_encoding(json.loads(tokenizer_json))
    # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))
    encoder_cache = []

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not encoder_cache:
            encoder_cache.append(_Encoder(*broadcast_state.value, word_level, end_id))
        return apply_in_slices(encoder_cache[0].encode, texts)

    return docs.withColumn("ids", encode(to_utf8_bytes(text)))


def _supports_word_level_encoding(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        # Added tokens must be detectable in the raw text and never match a lowercased segment.
        and all(
            not token["normalized"] and re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


class _Encoder:
    def __init__(
        self,
        tokenizer_json: str,
        word_cache: dict[bytes, bytes],
        word_level: bool,
        end_id: int | None,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = word_cache
        self._wordwise = word_level
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> pa.Array:
        skip_split = np.full(len(texts), not self._wordwise)
        for token in self._added:
            skip_split |= np.asarray(pc.match_substring_regex(texts, re.escape(token)))
        segments, segment_offsets = _split_into_words(texts, skip_split)
        dict_encoded = segments.dictionary_encode()
        segment_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = segment_ids.flatten().to_numpy()
        offsets = get_list_offsets(segment_ids)[segment_offsets]
        if self._end_id is not None:
            ids = np.insert(ids, offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        segments = unique_segments.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, segments))
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            segment = segments[index]
            # Normalization and pre-tokenization are no-ops for a-z words, so call the model directly.
            if segment.isalpha() and segment.islower():
                ids = [token.id for token in tokenize_word(segment.decode())]
            else:
                ids = encode(segment.decode(), add_special_tokens=False).ids
            packed_ids[index] = array("i", ids).tobytes()
            if len(segment) <= _LONGEST_WORD and len(self._known) < _MOST_WORDS:
                self._known[segment] = packed_ids[index]
        offsets = (
            sizes_to_offsets(
                np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            )
            // 4
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _split_into_words(
    texts: pa.Array, skip_split: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments, and return the segments and each text's offsets into them.

    Texts flagged in ``skip_split`` remain a single segment. Others are split only at ASCII
    boundaries that normalization cannot cross: at whitespace (which is dropped), after a digit,
    and at the end of a run of letters.
    """
    data, text_offsets = flatten_binary_array(texts)
    splittable = np.repeat(~skip_split, np.diff(text_offsets))
    next_byte = np.append(data[1:], np.uint8(0))[: len(data)]
    is_letter = ((data | 0x20) - ord("a") < 26) & splittable
    is_digit = (data - ord("0") < 10) & splittable
    in_segment = ~(((data == ord(" ")) | (data - ord("\t") < 5)) & splittable)
    ends_word = (is_digit | (is_letter & ((next_byte | 0x20) - ord("a") >= 26))) & (
        next_byte < 0x80
    )

    continues_segment = np.zeros(len(data) + 1, bool)
    continues_segment[1:-1] = in_segment[:-1] & in_segment[1:] & ~ends_word[:-1]
    continues_segment[text_offsets] = False
    starts = np.flatnonzero(in_segment & ~continues_segment[:-1])
    ends = np.flatnonzero(in_segment & ~continues_segment[1:])
    lowercased = data | (is_letter & (next_byte < _MIN_COMBINING_MARK_BYTE)).view(
        np.uint8
    ) * np.uint8(0x20)
    segments = to_binary_array(
        lowercased[in_segment], sizes_to_offsets(ends - starts + 1)
    )
    return segments, np.searchsorted(starts, text_offsets)
