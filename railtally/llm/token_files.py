"""Store a corpus as an ordered token id sequence in entropy-coded files that support parallel reads.

The writer builds one frequency table over all token ids, range-partitions the documents by key,
and streams each partition to its own file. The reader works in two stages: it loads each file's
block index, then distributes the blocks across the cluster and fetches them with range reads.

A corpus is a folder containing ``frequencies.parquet``, the ``*.rans`` files described in
:mod:`railtally.llm.token_format`, and the manifest ``files.parquet``. The manifest is published
last and lists only the files written by successful task attempts.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from railtally.llm import token_format
from railtally.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_binary_array,
    cpu_bound_partition_count,
    get_list_offsets,
)
from railtally.llm.locations import resolve_filesystem
from railtally.llm.rans import MAX_SYMBOLS, FrequencyTable
from railtally.llm.token_format import (
    FULL_KEY_RANGE,
    BLOCK_DTYPE,
    DOCUMENT_DTYPE,
    BlockShape,
    DocumentBatch,
)
from railtally.sources import files
from railtally.sources.outputs import publish_table
from railtally.sources.scratch import drop_materialized, materialize_measuring

_FREQUENCIES = "frequencies.parquet"
_FILES = "files.parquet"
_CORRUPTION_SCHEMA = pa.schema(
    dict.fromkeys(["file", "problem"], pa.string())
    | dict.fromkeys(["documents", "offset", "first_key", "last_key"], pa.int64())
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary_size: int,
    key: str = "doc_id",
    ids: str = "ids",
    tokens_per_file: int = 1 << 24,
    shape: BlockShape = BlockShape(),
) -> DataFrame:
    """Write each row's ``ids`` array to a shared folder, sorted ascending by an integer key.

    Returns the manifest: one row per ``file`` with its ``documents``, ``tokens`` and ``bytes``
    counts and its global token offset, ``start``. Skips the write if the folder already contains
    a complete corpus.

    Null keys sort last. Rows with duplicate keys are all written, ordered by a hash of their ids,
    and may span files. A null array is written as an empty document, and a very long document
    produces an oversized block. A null or out-of-vocabulary id fails the job. Empty input produces
    a corpus with no token files. Other columns are ignored.
    """
    if not 0 < vocabulary_size <= MAX_SYMBOLS:
        raise ValueError(f"the vocabulary must have 1 to {MAX_SYMBOLS} ids")
    spark = docs.sparkSession
    manifest_path = files.join(folder, _FILES)
    if files.exists(spark, manifest_path):
        return spark.read.parquet(manifest_path)

    id_dtype = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
    packed_df = _pack_ids(docs, key, ids, vocabulary_size, id_dtype)
    staged_df, total_bytes = materialize_measuring(packed_df, F.sum(length("ids")))
    counts_df = publish_table(
        spark, files.join(folder, _FREQUENCIES), _count_token_ids(staged_df, id_dtype)
    )
    freq_table = _build_frequency_table(counts_df)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(batches, id_dtype, shape.tokens)
        partition_id = TaskContext.get().partitionId()
        for first_block in blocks:
            name = f"{partition_id:06d}-{uuid.uuid4().hex}.rans"
            file_system, path = resolve_filesystem(posixpath.join(folder, name))
            with file_system.open_output_stream(path) as sink:
                index = token_format.write_file(
                    sink, chain([first_block], blocks), freq_table, shape
                )
                row = [
                    name,
                    partition_id,
                    index["documents"].sum(),
                    index["tokens"].sum(),
                    sink.tell(),
                ]
            column_names = ["file", "part", "documents", "tokens", "bytes"]
            yield pa.record_batch([[value] for value in row], column_names)

    num_partitions = max(
        cpu_bound_partition_count(docs),
        (total_bytes or 0) // id_dtype.itemsize // tokens_per_file + 1,
    )
    sort_cols = [asc_nulls_last("key"), "hash", "row"]
    file_stats_df = (
        staged_df.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("key", "ids")
        .mapInArrow(
            write_partition,
            "file string, part long, documents long, tokens long, bytes long",
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    manifest_df = publish_table(
        spark, manifest_path, file_stats_df.withColumn("start", start).drop("part")
    )
    drop_materialized(staged_df)
    return manifest_df


def read_tokens(
    spark: SparkSession,
    folder: str,
    first_key: int | None = None,
    last_key: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return each document's ``key``, ``ids`` and global token offset, ``start``.

    ``ids`` is an array or, if ``packed`` is set, a binary of little-endian uint32 values. If either
    bound is given, only documents in that inclusive key range are returned: blocks outside it are
    pruned, and decoding starts at the nearest checkpoint. A file that is corrupt, truncated or
    from another corpus fails the job instead of returning incorrect ids.
    """
    freq_table = _build_frequency_table(
        spark.read.parquet(files.join(folder, _FREQUENCIES))
    )
    manifest_df = spark.read.parquet(files.join(folder, _FILES)).select("file", "start")
    key_bounds = (first_key, last_key)
    key_range = tuple(
        default if bound is None else bound
        for bound, default in zip(key_bounds, FULL_KEY_RANGE)
    )
    key_range = None if key_bounds == (None, None) else key_range

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_token_file(folder, block["file"]) as source:
                documents, skipped_tokens = token_format.read_block(
                    source, block, freq_table, key_range
                )
            yield _to_record_batch(documents, block["start"] + skipped_tokens, packed)

    blocks_df = _read_block_index(manifest_df, folder, freq_table)
    if key_range is not None:
        blocks_df = blocks_df.where(
            (col("last_key") >= key_range[0]) & (col("first_key") <= key_range[1])
        )
    repartitioned_df = blocks_df.repartition(
        cpu_bound_partition_count(manifest_df), "file", "offset"
    )
    ids_ddl = "ids binary" if packed else "ids array<int>"
    return repartitioned_df.mapInArrow(read_blocks, f"key long, start long, {ids_ddl}")


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Return the token ids at global offsets ``[start, end)``, ignoring document boundaries.

    This lets a consumer resume from a token offset. Each overlapping block yields one row with
    its slice of the ``ids`` and that slice's ``start``. Other files and blocks are pruned, and
    decoding starts at the nearest checkpoint. Offsets outside the corpus are ignored, and an empty
    range or corpus returns no rows.
    """
    freq_table = _build_frequency_table(
        spark.read.parquet(files.join(folder, _FREQUENCIES))
    )
    overlap_end = least(col("start") + col("tokens"), lit(end))
    overlaps = greatest("start", lit(start)) < overlap_end
    manifest_df = spark.read.parquet(files.join(folder, _FILES)).where(overlaps)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            block_start = block["start"]
            slice_start = max(start, block["start"])
            with _open_token_file(folder, block["file"]) as source:
                ids = token_format.read_ids(
                    source,
                    block,
                    freq_table,
                    slice_start - block_start,
                    end - block_start,
                )
            ids_array = pa.ListArray.from_arrays([0, len(ids)], ids.view("<i4"))
            yield pa.record_batch([[slice_start], ids_array], ["start", "ids"])

    blocks_df = _read_block_index(manifest_df, folder, freq_table).where(overlaps)
    repartitioned_df = blocks_df.repartition(
        cpu_bound_partition_count(manifest_df), "file", "offset"
    )
    return repartitioned_df.mapInArrow(read_blocks, "start long, ids array<int>")


def find_corruption(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the entire corpus and report every error that would fail :func:`read_tokens`.

    Each row has the ``file``, the ``problem`` and the number of ``documents`` affected. Block-level
    errors also include the block's ``offset`` and its ``first_key`` to ``last_key`` range, outside
    which the file is still readable. That range is empty if all keys in the block are null. These
    three columns are null if the whole file is missing or unreadable. A valid corpus returns no rows.
    """
    freq_table = _build_frequency_table(
        spark.read.parquet(files.join(folder, _FREQUENCIES))
    )
    manifest_df = spark.read.parquet(files.join(folder, _FILES)).select(
        "file", "documents"
    )

    def validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            errors = [
                file | error
                for error in _iter_file_errors(folder, file["file"], freq_table)
            ]
            yield pa.RecordBatch.from_pylist(errors, _CORRUPTION_SCHEMA)

    repartitioned_df = manifest_df.repartition(
        cpu_bound_partition_count(manifest_df), "file"
    )
    return repartitioned_df.mapInArrow(
        validate_files, from_arrow_schema(_CORRUPTION_SCHEMA)
    )


def _read_block_index(
    manifest_df: DataFrame, folder: str, freq_table: FrequencyTable
) -> DataFrame:
    """Return one index entry per block of the given files, with its ``file`` and ``start``."""

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_token_file(folder, file["file"]) as source:
                index = token_format.read_index(source, freq_table)
            starts = file["start"] + sizes_to_offsets(index["tokens"])[:-1]
            columns = {name: index[name].copy() for name in BLOCK_DTYPE.names}
            yield pa.record_batch(
                {"file": [file["file"]] * len(index), "start": starts, **columns}
            )

    index_ddl = ", ".join(f"{name} long" for name in BLOCK_DTYPE.names)
    repartitioned_df = manifest_df.repartition(
        cpu_bound_partition_count(manifest_df), "file"
    )
    return repartitioned_df.mapInArrow(
        read_indexes, f"file string, start long, {index_ddl}"
    )


def _iter_file_errors(
    folder: str, name: str, freq_table: FrequencyTable
) -> Iterator[dict]:
    try:
        with _open_token_file(folder, name) as source:
            for entry in token_format.read_index(source, freq_table).tolist():
                block = dict(zip(BLOCK_DTYPE.names, entry))
                try:
                    token_format.read_block(source, block, freq_table, None)
                except ValueError as error:
                    yield block | {"problem": str(error)}
    except (FileNotFoundError, ValueError) as error:
        yield {"problem": str(error)}


def _pack_ids(
    docs: DataFrame, key: str, ids: str, vocabulary_size: int, id_dtype: np.dtype
) -> DataFrame:
    """Pack token ids as fixed-width bytes, which Spark stores and shuffles much faster than arrays."""

    @arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().fill_null(-1).to_numpy()
        if values.min(initial=0) < 0 or values.max(initial=0) >= vocabulary_size:
            raise ValueError(f"token ids must be 0 to {vocabulary_size - 1}")
        return to_binary_array(
            values.astype(id_dtype), get_list_offsets(id_lists) * id_dtype.itemsize
        )

    packed_df = docs.select(col(key).cast("long").alias("key"), pack(ids).alias("ids"))
    return packed_df.withColumns(
        {"hash": xxhash64("ids"), "row": monotonically_increasing_id()}
    )


def _count_token_ids(staged_df: DataFrame, id_dtype: np.dtype) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(MAX_SYMBOLS, np.int64)
        for batch in batches:
            counts = np.bincount(flatten_binary_array(batch["ids"])[0].view(id_dtype))
            totals[: len(counts)] += counts
        observed_ids = np.flatnonzero(totals)
        yield pa.record_batch([observed_ids, totals[observed_ids]], ["id", "count"])

    partial_counts_df = staged_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    return partial_counts_df.groupBy("id").agg(F.sum("count").alias("count"))


def _build_frequency_table(counts_df: DataFrame) -> FrequencyTable:
    """Build the frequency table from a DataFrame with one row per observed token id."""
    rows = counts_df.toArrow()
    counts = np.bincount(rows["id"].to_numpy(), rows["count"].to_numpy(), minlength=1)
    return FrequencyTable.from_counts(counts.astype(np.int64))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], id_dtype: np.dtype, block_size: int
) -> Iterator[DocumentBatch]:
    """Yield a block whenever its documents reach ``block_size`` tokens; empty ones count as one token."""
    entries = np.zeros(0, DOCUMENT_DTYPE)
    ids = np.zeros(0, id_dtype)
    for batch in batches:
        data, offsets = flatten_binary_array(batch["ids"])
        new_entries = np.zeros(len(batch), DOCUMENT_DTYPE)
        new_entries["key"] = batch["key"].fill_null(0).to_numpy()
        new_entries["keyless"] = batch["key"].is_null().to_numpy(zero_copy_only=False)
        new_entries["length"] = np.diff(offsets) // id_dtype.itemsize
        entries = np.append(entries, new_entries)
        ids = np.append(ids, data.view(id_dtype))
        while (
            last_index := np.maximum(entries["length"], 1)
            .cumsum()
            .searchsorted(block_size)
        ) < len(entries):
            num_tokens = int(entries["length"][: last_index + 1].sum())
            yield DocumentBatch(entries[: last_index + 1], ids[:num_tokens])
            entries = entries[last_index + 1 :]
            ids = ids[num_tokens:]
    if len(entries):
        yield DocumentBatch(entries, ids)


def _to_record_batch(
    documents: DocumentBatch, start: int, packed: bool
) -> pa.RecordBatch:
    entries = documents.entries
    offsets = sizes_to_offsets(documents.entries["length"])
    keys = pa.array(entries["key"].copy(), mask=entries["keyless"].copy())
    if packed:
        ids = to_binary_array(documents.ids, offsets * documents.ids.itemsize)
    else:
        ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), documents.ids.view("<i4")
        )
    return pa.record_batch([keys, start + offsets[:-1], ids], ["key", "start", "ids"])


@contextmanager
def _open_token_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(posixpath.join(folder, name))
    with file_system.open_input_file(path) as source:
        try:
            yield source
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
