"""Binary layout of a token file. All numbers are little-endian.

    file     blocks, index, trailer
    block    each document's key and length, followed by one rANS stream of all their token ids
    index    per block: byte offset, size, CRC-32, document and token counts, and key range
    trailer  block count, CRC-32 of the index, CRC-32 of the frequency table, file signature

Documents never span blocks, and decoding a block requires only the frequency table shared by all files.
"""

import struct
import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from railtally.llm import rans
from railtally.llm.batches import sizes_to_offsets

DOCUMENT_DTYPE = np.dtype([("key", "<i8"), ("keyless", "?"), ("length", "<u4")])
BLOCK_DTYPE = np.dtype(
    [
        (name, "<i8")
        for name in (
            "offset",
            "size",
            "checksum",
            "documents",
            "tokens",
            "first_key",
            "last_key",
        )
    ]
)
FULL_KEY_RANGE = (-(2**63), 2**63 - 1)

_SIGNATURE = b"RANSTOK1"
_TRAILER_FORMAT = "<QII8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class BlockShape(NamedTuple):
    """Block size and rANS stream settings. Each checkpoint takes eight bytes per lane."""

    tokens: int = 1 << 20
    lanes: int = 512
    checkpoint_interval: int = 512


class DocumentBatch(NamedTuple):
    """Document metadata as :data:`DOCUMENT_DTYPE` entries, plus the concatenated token ids."""

    entries: np.ndarray
    ids: np.ndarray


def _table_checksum(freq_table: rans.FrequencyTable) -> int:
    return zlib.crc32(freq_table.frequencies.astype("<u4"))


def write_file(
    sink: pa.NativeFile,
    blocks: Iterable[DocumentBatch],
    freq_table: rans.FrequencyTable,
    shape: BlockShape,
) -> np.ndarray:
    """Encode and write one block at a time, and return the file's index."""
    index_rows, offset = [], 0
    for entries, ids in blocks:
        block = entries.tobytes() + rans.encode(
            ids, freq_table, shape.lanes, shape.checkpoint_interval
        )
        keys = entries["key"][~entries["keyless"]]
        key_range = keys.min(initial=FULL_KEY_RANGE[1]), keys.max(
            initial=FULL_KEY_RANGE[0]
        )
        index_rows.append(
            (offset, len(block), zlib.crc32(block), len(entries), len(ids), *key_range)
        )
        offset += sink.write(block)
    index = np.array(index_rows, BLOCK_DTYPE)
    sink.write(index_bytes := index.tobytes())
    checksums = zlib.crc32(index_bytes), _table_checksum(freq_table)
    sink.write(struct.pack(_TRAILER_FORMAT, len(index), *checksums, _SIGNATURE))
    return index


def read_index(source: pa.NativeFile, freq_table: rans.FrequencyTable) -> np.ndarray:
    """Return the index as :data:`BLOCK_DTYPE` entries, using two reads at the end of the file."""
    trailer_offset = source.size() - _TRAILER_BYTES
    trailer = (
        source.read_at(_TRAILER_BYTES, trailer_offset) if trailer_offset >= 0 else b""
    )
    if not trailer.endswith(_SIGNATURE):
        raise ValueError("not a complete token file")
    num_blocks, index_checksum, table_checksum, _ = struct.unpack(
        _TRAILER_FORMAT, trailer
    )
    if table_checksum != _table_checksum(freq_table):
        raise ValueError("written with another frequency table")
    index_size = min(num_blocks * BLOCK_DTYPE.itemsize, trailer_offset)
    if (
        zlib.crc32(
            index_bytes := source.read_at(index_size, trailer_offset - index_size)
        )
        != index_checksum
    ):
        raise ValueError("the index does not match its checksum")
    return np.frombuffer(index_bytes, BLOCK_DTYPE)


def read_block(
    source: pa.NativeFile,
    block: dict,
    freq_table: rans.FrequencyTable,
    key_range: tuple[int, int] | None,
) -> tuple[DocumentBatch, int]:
    """Return a block's documents, optionally filtered by key range, and their token offset in it."""
    entries, stream = _fetch_block(source, block)
    doc_start, doc_end = 0, len(entries)
    if key_range is not None:
        sorted_keys = entries["key"][~entries["keyless"]]
        doc_start = sorted_keys.searchsorted(key_range[0])
        doc_end = max(doc_start, sorted_keys.searchsorted(key_range[1], "right"))
    start, stop = sizes_to_offsets(entries["length"])[[doc_start, doc_end]].tolist()
    return (
        DocumentBatch(
            entries[doc_start:doc_end], rans.decode(stream, freq_table, start, stop)
        ),
        start,
    )


def read_ids(
    source: pa.NativeFile,
    block: dict,
    freq_table: rans.FrequencyTable,
    start: int,
    end: int,
) -> np.ndarray:
    """Decode a block's token ids at offsets ``[start, end)``. ``end`` may exceed the block length."""
    return rans.decode(_fetch_block(source, block)[1], freq_table, start, end)


def _fetch_block(source: pa.NativeFile, block: dict) -> tuple[np.ndarray, memoryview]:
    data = memoryview(source.read_at(block["size"], block["offset"]))
    if zlib.crc32(data) != block["checksum"]:
        raise ValueError(
            f"the block at byte {block['offset']} does not match its checksum"
        )
    entries = np.frombuffer(data, DOCUMENT_DTYPE, block["documents"])
    return entries, data[entries.nbytes :]
