"""Vectorized word splitting for batches of text.

Word boundaries depend only on neighbouring characters, so a whole batch can be split with array
operations, which is many times faster than using a regex engine.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railtally.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
)

# Pre-tokenization regex for the public 50k byte-level vocabularies, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]

LETTER, NUMBER, SPACE, OTHER = range(4)


def classify_characters(characters: Iterable[str]) -> np.ndarray:
    """Classify each character as ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    char_array = pa.array(characters, pa.string())
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    is_separator = pc.is_in(char_array, pa.array(list("\x1c\x1d\x1e\x1f")))
    is_space = pc.and_not(pc.utf8_is_space(char_array), is_separator)
    masks = map(
        np.asarray,
        [pc.utf8_is_alpha(char_array), pc.utf8_is_numeric(char_array), is_space],
    )
    return np.select(list(masks), [LETTER, NUMBER, SPACE], OTHER).astype(np.uint8)


_ASCII_CHAR_CLASSES = classify_characters(map(chr, range(128))).tobytes() + bytes(128)


def _classify_bytes(content: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(content).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(content >= 0x80)
    code_points = np.frombuffer(
        content[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = classify_characters(map(chr, unique_code_points.tolist()))
    byte_classes[non_ascii] = np.repeat(
        char_classes[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def extract_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased alphanumeric words in UTF-8 texts, and the word count per text."""
    content, text_offsets = flatten_binary_array(pc.utf8_lower(texts.cast(pa.string())))
    is_alnum = _classify_bytes(content) <= NUMBER
    continues_word = np.concatenate([[False], is_alnum[1:] & is_alnum[:-1], [False]])[
        : len(content) + 1
    ]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(is_alnum & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_alnum & ~continues_word[1:])
    words = to_binary_array(
        content[is_alnum], sizes_to_offsets(word_ends - word_starts + 1)
    )
    return words, np.diff(np.searchsorted(word_starts, text_offsets))


def find_word_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets delimiting :data:`SPLIT_PATTERN` matches in concatenated UTF-8 texts."""
    byte_classes = _classify_bytes(content)
    is_text_start = np.zeros(len(content) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # The last whitespace character before a word is a separate match, except that an ASCII space joins the word.
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == SPACE) & is_word_start[1:-1] & ~is_text_start[1:-1]
    )
    is_word_start[last_spaces[content[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation_byte := (content[last_spaces] & 0xC0) == 0x80).any():
        last_spaces -= is_continuation_byte
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero((content == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[content[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_word_start)
