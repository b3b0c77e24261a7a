"""Reader and writer for WACZ web archives: ZIP packages of stored WARC members and CDXJ indexes.

Reading has two stages. First, one task per package parses the ZIP directory and streams the indexes
to group records into spans of a few MB. The spans are then repartitioned and fetched with range
reads, so even a single large package is read in parallel and nothing is extracted to disk.

Tasks open packages through ``pyarrow.fs``, which handles local, HDFS, S3 and GCS locations.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct

from railtally.llm.batches import cpu_bound_partition_count
from railtally.llm.expressions import to_utf8_bytes
from railtally.llm.locations import resolve_filesystem
from railtally.llm.warc_records import build_record, parse_record, payload_digest
from railtally.llm.zip_directory import DEFLATED, STORED, ZipMember, list_members
from railtally.operators.joins import splittable_join
from railtally.sources import files
from railtally.sources.outputs import publish_table
from railtally.sources.scratch import materialize

_RECORD_FIELDS = [
    "record_id",
    "record_type",
    "key",
    "url",
    "date",
    "refers_to",
    "payload_digest",
]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters left unescaped when percent-encoding a URL for a header.
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_READ_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    key: str = "page_id",
    url: str = "url",
    content: str = "html",
    min_revisit_bytes: int = 0,
    package_bytes: int = 1 << 28,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to packages in a shared directory and return the ``package`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest key is
    written as the response and the others as revisits of it. Null content becomes an empty payload,
    and a null URL becomes ``about:blank``. A row with a null key is always a response, duplicate
    rows produce duplicate records, and other columns are ignored. Large pages are never split across
    records, and empty input produces no packages.

    ``packages.parquet`` in ``output_dir`` lists the packages from successful task attempts; unlisted
    packages are not part of the archive. If this manifest already exists, the write is skipped.
    """
    captures = pages.select(
        col(key).alias("key"),
        col(url).alias("url"),
        to_utf8_bytes(content).alias("payload"),
    ).withColumn("hash", sha2("payload", 256))
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for first_row in rows:
            path = f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            _write_package(path, chain([first_row], rows), package_bytes, capture_time)
            yield pa.record_batch([[path]], ["package"])

    def build_packages() -> DataFrame:
        with_originals = captures.join(
            _find_revisits(captures, min_revisit_bytes), ["key", "hash"], "left"
        )
        return with_originals.mapInArrow(write_partition, "package string")

    return publish_table(
        pages.sparkSession, files.join(output_dir, "packages.parquet"), build_packages
    )


def read_archives(packages: DataFrame, span_bytes: int = 1 << 22) -> DataFrame:
    """Read all indexed records from the distinct, non-null paths in the ``package`` column.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to`` (a record id),
    ``payload``, ``payload_digest`` and, for records from :func:`write_archives`, ``key`` as a string.
    The digest is computed from the payload, except for revisits, which have none and use the digest
    in their header. A corrupt or unindexed package fails the job instead of silently losing records.
    """

    def plan_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(
            batch["package"].to_pylist() for batch in batches
        ):
            with _open_package(path) as package:
                for span in _iter_read_spans(package, span_bytes):
                    yield pa.record_batch([[path], [span]], ["package", "span"])

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [*((f, pa.string()) for f in _RECORD_FIELDS), ("payload", pa.binary())]
        )
        for batch in batches:
            for path, span in zip(batch["package"], batch["span"]):
                with _open_package(path.as_py()) as package:
                    records = list(
                        map(_record_to_row, _read_span(package, span.as_py()))
                    )
                yield pa.RecordBatch.from_pylist(records, schema)

    num_partitions = cpu_bound_partition_count(packages)
    paths = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    spans = paths.mapInArrow(
        plan_spans, "package string, span array<array<long>>"
    ).repartition(num_partitions)
    return spans.mapInArrow(
        read_spans, " string, ".join([*_RECORD_FIELDS, "payload binary"])
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its size, ``payload_bytes``, and add ``refers_to_key``.

    Revisits take both values from the referenced record, or null if that record is missing.
    """
    metadata = materialize(
        records.select(
            *_RECORD_FIELDS, F.length("payload").cast("long").alias("payload_bytes")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        metadata.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"))
        .agg(
            F.max("payload_bytes").alias("payload_bytes"),
            F.max("key").alias("refers_to_key"),
        )
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes")
    resolved = splittable_join(revisits, originals, "refers_to", "left")
    return metadata.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` and ``hash`` of each revisit, with the ``original`` key and URL."""
    eligible = df.where((F.length("payload") >= min_bytes) & col("key").isNotNull())
    captures = materialize(eligible.select("hash", "key", "url"))
    duplicate_hashes = (
        captures.groupBy("hash")
        .agg(F.max(struct("key", "url")).alias("original"), F.min("key").alias("least"))
        .where(col("least") < col("original.key"))
    )
    candidates = splittable_join(
        captures.select("hash", "key").distinct(), duplicate_hashes, "hash"
    )
    return materialize(candidates.where(col("key") < col("original.key")).drop("least"))


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as package:
        try:
            yield package
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error


def _write_package(
    path: str, rows: Iterator[dict], target_bytes: int, capture_time: datetime
) -> None:
    """Write one package, consuming rows until they run out or the WARC reaches ``target_bytes``."""
    file_system, fs_path = resolve_filesystem(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(fs_path, buffer_size=_READ_BYTES) as sink:
        with zipfile.ZipFile(sink, "w") as package:
            with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                for row in rows:
                    record = _build_page_record(row, date)
                    archive.write(record)
                    checksum.update(record)
                    index_lines.append(
                        _format_index_line(
                            _encode_header_url(row["url"]), timestamp, size, len(record)
                        )
                    )
                    if (size := size + len(record)) >= target_bytes:
                        break
            index_data = "".join(sorted(index_lines)).encode()
            package.writestr("indexes/index.cdx", index_data)
            resources = [
                _build_resource_entry(
                    "archive/data.warc.gz", size, checksum.hexdigest()
                ),
                _build_resource_entry(
                    "indexes/index.cdx",
                    len(index_data),
                    hashlib.sha256(index_data).hexdigest(),
                ),
            ]
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(manifest))


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{sha256}"}


def _encode_header_url(url: str | None) -> str:
    return quote(url or "about:blank", safe=_URL_SAFE_CHARS)


def _record_id(key: object, payload_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{key} {payload_hash}').urn}>"


def _build_page_record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row["key"], row["hash"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_url(row["url"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["key"] is not None:
        headers["Source-Key"] = quote(str(row["key"]))
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["key"], row["hash"])
        headers["WARC-Refers-To-Target-URI"] = _encode_header_url(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    return build_record(headers, http_headers if original else http_headers + payload)


def _format_index_line(url: str, timestamp: str, offset: int, length: int) -> str:
    """Format a CDXJ line with a SURT-style (reversed host) sort key, e.g. ``org,example)/page``."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    sort_key = ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path
    entry = {"url": url, "filename": "data.warc.gz", "offset": offset, "length": length}
    return f"{sort_key} {timestamp} {json.dumps(entry)}\n"


def _iter_read_spans(
    package: pa.NativeFile, span_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield the offsets and lengths of all indexed records, grouped into one span per range read."""
    members = list(list_members(package))
    archives = {posixpath.basename(m.name): m for m in members if ".warc" in m.name}
    indexes = [
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if archives and not indexes:
        raise ValueError("the package has no CDXJ index")
    lines = chain.from_iterable(_iter_index_lines(package, index) for index in indexes)
    locations = np.fromiter(
        (_parse_record_location(line, archives) for line in lines),
        np.dtype((np.int64, 2)),
    )
    locations = np.unique(locations, axis=0)
    for span in np.split(
        locations, np.flatnonzero(np.diff(locations[:, 0] // span_bytes)) + 1
    ):
        if len(span):
            yield span.tolist()


def _parse_record_location(
    line: bytes, archives: dict[str, ZipMember]
) -> tuple[int, int]:
    entry = json.loads(line.split(b" ", 2)[-1])
    name = entry["filename"]
    offset = int(entry["offset"])
    length = int(entry["length"])
    member = archives.get(posixpath.basename(name))
    if (
        member is None
        or member.method != STORED
        or not 0 <= offset <= member.size - length
    ):
        raise ValueError(
            f"the index points into {name}, which is not stored whole in the package"
        )
    return member.start + offset, length


def _iter_index_lines(package: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    """Stream the entries of an index, which may be ZIP-deflated, gzipped, or both."""
    if index.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{index.name} uses the unknown compression method {index.method}"
        )
    end = index.start + index.size
    chunks = (
        package.read_at(min(_READ_BYTES, end - start), start)
        for start in range(index.start, end, _READ_BYTES)
    )
    if index.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if index.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!meta ")
        )


def _decompress_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise ValueError("the index is cut short")


def _read_span(package: pa.NativeFile, span: list[list[int]]) -> Iterator[bytes]:
    span_start = span[0][0]
    data = package.read_at(max(map(sum, span)) - span_start, span_start)
    return (
        data[start - span_start : start - span_start + length] for start, length in span
    )


def _record_to_row(data: bytes) -> dict:
    headers, payload = parse_record(data)
    record_type = headers.get("warc-type")
    key = headers.get("source-key")
    header_digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": record_type,
        "key": key and unquote(key),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": (
            (header_digest or None)
            if record_type == "revisit"
            else payload_digest(payload)
        ),
        "payload": payload,
    }
