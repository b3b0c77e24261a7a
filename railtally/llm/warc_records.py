"""Serialization and parsing of individual WARC 1.1 records."""

import base64
import hashlib
import zlib
from typing import NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed record: WARC headers keyed by lowercase name, and the payload without HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, the encoding used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so it can be read independently."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "WARC/1.1" + "".join(
        f"\r\n{name}: {value}" for name, value in fields.items()
    )
    return zlib.compress(
        header_text.encode() + _BLANK_LINE + block + _BLANK_LINE, 3, _GZIP_WBITS
    )


def parse_record(data: bytes) -> WarcRecord:
    """Parse one record, optionally gzipped. Raises ``ValueError`` if it is corrupt or truncated."""
    if data.startswith(b"\x1f\x8b"):
        try:
            data = zlib.decompress(data, _GZIP_WBITS)
        except zlib.error as error:
            raise ValueError(f"damaged WARC record: {error}") from error
    if not data.startswith(b"WARC/"):
        raise ValueError("no WARC record starts here")
    headers, remainder = _split_headers(data)
    length = int(headers.get("content-length", -1))
    if not 0 <= length <= len(remainder):
        raise ValueError("the WARC record is cut short or states no length")
    block = remainder[:length]
    if not headers.get("content-type", "").startswith("application/http"):
        return WarcRecord(headers, block)
    http_headers, body = _split_headers(block)
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    return WarcRecord(headers, _decode_chunked_body(body) if is_chunked else body)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not valid chunked data.

    Some crawlers store the decoded body but keep the ``Transfer-Encoding`` header.
    """
    chunks, position = [], 0
    while (line_end := body.find(b"\r\n", position)) >= 0:
        size_hex = body[position:line_end].partition(b";")[0].strip()
        if not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            break
        if not (size := int(size_hex, 16)):
            return b"".join(chunks)
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        position = line_end + size + 4
    return body
