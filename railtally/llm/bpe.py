"""Byte-level BPE encoding and decoding.

Each word starts as an array of bytes. A fold built from Spark's higher-order functions then
repeatedly merges the adjacent pair with the lowest rank in a literal map.

Joining every word occurrence to its encoding would shuffle the corpus several times. Instead, the
distinct frequent words are encoded once into a size-limited lexicon that is broadcast to all tasks,
and the few remaining words are encoded inline. Document text is never shuffled, and the token ids
do not depend on the lexicon's contents.
"""

import base64
import heapq
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    from_json,
    get,
    lit,
    map_from_entries,
    split,
    struct,
    transform,
    when,
)

from railtally.llm.batches import (
    matrix_to_lists,
    to_binary_array,
    flatten_binary_array,
    apply_in_slices,
    get_list_offsets,
)
from railtally.llm.expressions import let, unique_column_name, to_utf8_bytes
from railtally.llm.word_splitting import find_word_offsets
from railtally.sources.scratch import materialize

# Maps each vocabulary token to its merge rank, which is also its token id.
Ranks = dict[bytes, int]

_MAX_LEXICON_WORD_LENGTH = 24
# The fold copies the word on every merge, so longer words use an equivalent heap-based algorithm.
_MAX_FOLD_WORD_LENGTH = 128
# Offset added to token ids stored in the same array as ranks, so that the minimum is a rank.
_ID_RADIX = 1 << 30
_HASH_MULTIPLIER = 1021


def read_ranks(path: str | Path) -> Ranks:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs_df: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    lexicon_words: int = 1_000_000,
    lexicon_documents: int = 40_000,
) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each row's full text.

    Words are encoded independently, with no special tokens. Null or empty text yields no ids.
    Every row is encoded, including duplicates, and other columns are preserved.

    The lexicon caches the ``lexicon_words`` most frequent words in a sample of about
    ``lexicon_documents`` rows, using roughly 40 bytes per word (128 at most). Both parameters
    affect only performance.
    """
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    merges = _MergeExpressions(docs_df.sparkSession, ranks)
    sample_df = docs_df.sample(
        min(1.0, lexicon_documents / max(docs_df.count(), 1)), seed=0
    )
    lexicon = _build_lexicon(
        sample_df.select(to_utf8_bytes(text_col)), ranks, merges, lexicon_words
    )
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast((lexicon, ranks))

    @arrow_udf("array<struct<word: binary, ids: array<int>>>")
    def split_into_parts(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: _parts(chunk, *broadcast_vocab.value), texts
        )

    return merges.with_ids(docs_df, split_into_parts(to_utf8_bytes(text_col)))


def decode(df: DataFrame, ranks: Ranks, ids_col: str = "ids") -> DataFrame:
    """Add or replace the ``decoded`` column with the concatenated bytes of each row's tokens.

    A null array decodes to empty bytes. A null or unknown id decodes to the replacement character
    U+FFFD.
    """
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    vocab = pa.array(
        [id_to_token.get(rank, "\ufffd".encode()) for rank in range(unknown_id + 1)]
    )

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        in_range = (flat_ids >= 0) & (flat_ids < unknown_id)
        data, offsets = flatten_binary_array(
            vocab.take(np.where(in_range, flat_ids, unknown_id))
        )
        return to_binary_array(data, offsets[get_list_offsets(id_lists)])

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return apply_in_slices(decode_slice, id_lists)

    return df.withColumn("decoded", decode_ids(ids_col))


class _MergeExpressions:
    """Spark expressions that apply a vocabulary's BPE merges."""

    def __init__(self, spark: SparkSession, ranks: Ranks):
        # Spark map lookups are linear scans, so the rank map is split into hash buckets. Using as
        # many buckets as token ids makes a pair's left id a unique key within its bucket.
        self.size = max(ranks.values()) + 1
        buckets = [[] for _ in range(self.size)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                left = ranks.get(token[:split_pos])
                right = ranks.get(token[split_pos:])
                if left is not None and right is not None:
                    buckets[(left * _HASH_MULTIPLIER + right) % self.size].append(
                        (left, rank)
                    )
        bucket_maps = transform(
            _json_literal(buckets, "array<array<array<int>>>"),
            lambda bucket: map_from_entries(
                transform(bucket, lambda e: struct(e[0], e[1]))
            ),
        )
        self.rank_map = materialize(
            spark.range(0, 1, 1, 1).select(bucket_maps.alias("rank_map"))
        )
        self.byte_ids = _json_literal(
            [ranks[bytes([value])] for value in range(256)], "array<int>"
        )

    def with_ids(self, df: DataFrame, parts: Column) -> DataFrame:
        """Add ``ids`` from an array of parts, each with either ``ids`` or a ``word`` to encode."""
        parts_col = unique_column_name(df, "parts")
        map_col = unique_column_name(df, "rank_map")

        def encode_parts(rank_map: Column) -> Column:
            def encode_part(part: Column) -> Column:
                return coalesce(part["ids"], self._fold(part["word"], rank_map))

            return flatten(transform(parts_col, encode_part))

        # A scalar subquery ships the map to tasks as one binary block instead of many objects. Its
        # column is referenced once, so Catalyst inlines it and the map is never stored per row.
        # Exploding a single-element array stops the fold from being inlined into every use of ids.
        return (
            df.withColumn(parts_col, parts)
            .withColumn(map_col, self.rank_map.scalar())
            .withColumn("ids", let(col(map_col), encode_parts))
            .drop(parts_col, map_col)
            .withColumn("ids", explode(array("ids")))
        )

    def _fold(self, word: Column, rank_map: Column) -> Column:
        """Encode a single word as token ids.

        The state array interleaves token ids with the merge rank of each adjacent pair (null if the
        pair cannot be merged), and is padded with two nulls at each end.
        """

        def lookup_rank(left: Column, right: Column) -> Column:
            return rank_map[(left * _HASH_MULTIPLIER + right) % self.size][left]

        def merge_pair(state: Column, min_rank: Column, pos: Column) -> Column:
            prev_id = state[pos - 4] - _ID_RADIX
            next_id = state[pos + 2] - _ID_RADIX
            replacement = array(
                lookup_rank(prev_id, min_rank),
                min_rank + _ID_RADIX,
                lookup_rank(min_rank, next_id),
            )
            return concat(
                F.slice(state, 1, pos - 3),
                replacement,
                F.slice(state, pos + 3, _ID_RADIX),
            )

        def merge_step(state: Column, _: Column) -> Column:
            def merge_leftmost(min_rank: Column) -> Column:
                position = array_position(state, min_rank).cast("int")
                merged = let(position, lambda pos: merge_pair(state, min_rank, pos))
                return when(min_rank < _ID_RADIX, merged).otherwise(state)

            return let(array_min(state), merge_leftmost)

        def apply_merges(initial_ids: Column) -> Column:
            def with_rank(byte_id: Column, index: Column) -> Column:
                return array(
                    byte_id + _ID_RADIX,
                    lookup_rank(byte_id, get(initial_ids, index + 1)),
                )

            pad = array(lit(None).cast("int"))
            initial_state = concat(
                pad, pad, flatten(transform(initial_ids, with_rank)), pad
            )
            ids = F.filter(
                aggregate(initial_ids, initial_state, merge_step),
                lambda entry: entry >= _ID_RADIX,
            )
            return transform(ids, lambda entry: entry - _ID_RADIX)

        word_bytes = split(F.decode(word, "ISO-8859-1"), "")
        return let(
            transform(word_bytes, lambda byte: self.byte_ids[F.ascii(byte)]),
            apply_merges,
        )


def _json_literal(value: list, schema: str) -> Column:
    """Pass a large constant as one JSON string that Catalyst constant-folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _build_lexicon(
    texts_df: DataFrame, ranks: Ranks, merges: _MergeExpressions, max_words: int
) -> pa.Table:
    """Build a word-to-ids lookup table. Words in the vocabulary map directly to their own id."""
    vocab = pa.array(list(ranks), pa.binary())
    unencoded_parts = array(struct("word", lit(None).alias("ids")))
    encoded_table = merges.with_ids(
        _get_frequent_words(texts_df, vocab, max_words), unencoded_parts
    ).toArrow()
    vocab_table = pa.table(
        [vocab, matrix_to_lists(np.array([*ranks.values()])[:, None])], ["word", "ids"]
    )
    return pa.concat_tables([vocab_table.cast(encoded_table.schema), encoded_table])


def _get_frequent_words(
    texts_df: DataFrame, vocab: pa.Array, max_words: int
) -> DataFrame:
    """Return the most frequent short out-of-vocabulary words, repartitioned across the cluster."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary_array(batch.column(0))
            counts = to_binary_array(
                data, find_word_offsets(data, offsets)
            ).value_counts()
            counts = counts.filter(pc.invert(pc.is_in(counts.field(0), vocab)))
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    return (
        texts_df.mapInArrow(count_words, "word binary, count long")
        .where(F.length("word") <= _MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "word")
        .limit(max_words)
        .select("word")
        .repartition(texts_df.sparkSession.sparkContext.defaultParallelism)
    )


def _parts(texts: pa.Array, lexicon: pa.Table, ranks: Ranks) -> pa.Array:
    """Split each text into runs of resolved token ids and single words that still need encoding."""
    data, text_offsets = flatten_binary_array(texts)
    word_offsets = find_word_offsets(data, text_offsets)
    words = to_binary_array(data, word_offsets)
    lexicon_indices = _lookup_lexicon_indices(words, lexicon["word"])
    encodings = lexicon["ids"].combine_chunks()
    if len(
        long_indices := np.flatnonzero(
            (np.diff(word_offsets) > _MAX_FOLD_WORD_LENGTH) & (lexicon_indices < 0)
        )
    ):
        long_words = words.take(long_indices).dictionary_encode()
        lexicon_indices[long_indices] = len(encodings) + long_words.indices.to_numpy()
        long_encodings = [
            _merge_by_heap(word, ranks) for word in long_words.dictionary.to_pylist()
        ]
        encodings = pa.concat_arrays(
            [encodings, pa.array(long_encodings, encodings.type)]
        )

    is_unknown = lexicon_indices < 0
    ids = encodings.take(pa.array(lexicon_indices, mask=is_unknown))
    first_word_indices = np.searchsorted(word_offsets, text_offsets)
    is_boundary = np.append(is_unknown, False) | np.append(False, is_unknown)
    is_boundary[first_word_indices] = True
    boundaries = np.flatnonzero(is_boundary)
    needs_encoding = is_unknown[boundaries[:-1]]
    id_runs = pa.ListArray.from_arrays(
        ids.offsets.take(boundaries), ids.values, mask=pa.array(needs_encoding)
    )
    unencoded_words = words.take(pa.array(boundaries[:-1], mask=~needs_encoding))
    parts = pa.StructArray.from_arrays([unencoded_words, id_runs], ["word", "ids"])
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, first_word_indices).astype(np.int32), parts
    )


def _lookup_lexicon_indices(words: pa.Array, lexicon: pa.ChunkedArray) -> np.ndarray:
    """Return each word's lexicon index, or -1. The hash table is built on the smaller side."""
    dict_encoded = words.dictionary_encode()
    batch_indices = pc.index_in(lexicon, dict_encoded.dictionary).combine_chunks()
    lexicon_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
    lexicon_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        batch_indices.is_valid()
    ).to_numpy()
    return lexicon_indices[dict_encoded.indices.to_numpy()]


def _merge_by_heap(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one word in O(n log n), merging the lowest rank first and the leftmost pair on ties."""
    length = len(word)
    token_ends = list(range(1, length + 2))
    prev_starts = list(range(-1, length))
    heap = []

    def push_candidate(start: int, middle: int) -> None:
        if start >= 0 and middle < length:
            rank = ranks.get(word[start : token_ends[middle]])
            if rank is not None:
                heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

    for start in range(length):
        push_candidate(start, start + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_ends[start] == middle and token_ends[middle] == end:
            token_ends[start], token_ends[middle], prev_starts[end] = end, None, start
            push_candidate(prev_starts[start], start)
            push_candidate(start, end)
    return [
        ranks[word[start:end]] for start, end in zip(range(length), token_ends) if end
    ]
