"""List the members of a ZIP or ZIP64 file using range reads, without extracting them.

Record layouts follow the ZIP specification (APPNOTE), sections 4.3 and 4.5.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """The signature of a ZIP record type and the ``struct`` format of the fields to read from it."""

    signature: bytes
    format: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.format)

    def fields(self, data: bytes, position: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, position)
            or len(data) < position + self.size
        ):
            raise ValueError(
                f"damaged ZIP file: no record {self.signature!r} where one should be"
            )
        return struct.unpack_from(self.format, data, position)


_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA, _IN_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF


class ZipMember(NamedTuple):
    """A ZIP member's name, compression method, data offset and compressed size."""

    name: str
    method: int
    start: int
    size: int


def list_members(package: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory. Raises ``ValueError`` if the ZIP is invalid."""
    directory = package.read_at(*_read_central_directory_range(package))
    position = 0
    while position < len(directory):
        (
            flags,
            method,
            size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _CENTRAL_HEADER.fields(directory, position)
        name_end = position + _CENTRAL_HEADER.size + name_size
        name = directory[name_end - name_size : name_end]
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name!r} is encrypted")
        extra = directory[name_end : name_end + extra_size]
        _, size, header_offset = _resolve_zip64_values(
            [uncompressed_size, size, header_offset], extra
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        local_header = package.read_at(_LOCAL_HEADER.size, header_offset)
        data_offset = (
            header_offset + len(local_header) + sum(_LOCAL_HEADER.fields(local_header))
        )
        yield ZipMember(
            name.decode("utf-8" if flags & _UTF8_NAME else "cp437"),
            method,
            data_offset,
            size,
        )
        position = name_end + extra_size + comment_size


def _read_central_directory_range(package: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    eocd_size = _END_OF_CENTRAL_DIR.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(package.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = package.read_at(tail_size, package.size() - tail_size)
    eocd_pos = max(0, len(tail) - eocd_size + len(_END_OF_CENTRAL_DIR.signature))
    # The ZIP comment may contain the signature, so only accept a record whose comment ends at EOF.
    while (eocd_pos := tail.rfind(_END_OF_CENTRAL_DIR.signature, 0, eocd_pos)) >= 0:
        size, offset, comment_size = _END_OF_CENTRAL_DIR.fields(tail, eocd_pos)
        if eocd_pos + eocd_size + comment_size != len(tail):
            continue
        if eocd_pos < locator_size or not tail.startswith(
            _ZIP64_LOCATOR.signature, eocd_pos - locator_size
        ):
            return size, offset
        (zip64_eocd_offset,) = _ZIP64_LOCATOR.fields(tail, eocd_pos - locator_size)
        return _ZIP64_END_OF_CENTRAL_DIR.fields(
            package.read_at(_ZIP64_END_OF_CENTRAL_DIR.size, zip64_eocd_offset)
        )
    raise ValueError("not a ZIP file: it has no end of central directory record")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next one in the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values
