"""Tests for ZIP-packaged WARC files, using synthetic pages and deliberately corrupted packages."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from railtally.llm import jobs, jobs_sql, web_archives
from railtally.llm.warc_records import build_record, parse_record
from railtally.llm.zip_directory import list_members
from tests.compare import assert_rows
from tests.llm import corpora


def sha1(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("zip64_from", [10, zipfile.ZIP64_LIMIT])
def test_locates_members_in_zip_and_zip64_archives(zip64_from):
    contents = {"tiny": b"1", "é/ü.warc": b"x" * 500, "empty": b""}
    buffer = io.BytesIO()
    with patch.object(zipfile, "ZIP64_LIMIT", zip64_from), zipfile.ZipFile(
        buffer, "w"
    ) as package:
        package.comment = (
            b"PK\x05\x06 only looks like the end of the directory PK\x05\x06"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == (zip64_from == 10)
    members = list_members(pa.BufferReader(data))
    assert {m.name: data[m.start : m.start + m.size] for m in members} == contents
    for corrupt_data in (data[:-60], data[1:], b""):
        with pytest.raises(ValueError, match="ZIP"):
            list(list_members(pa.BufferReader(corrupt_data)))


def test_rejects_corrupt_records():
    record = build_record({"WARC-Type": "resource"}, b"some content")
    assert parse_record(record).payload == b"some content"
    for corrupt_record in (record[:-5], gzip.decompress(record)[:-9], b"<html>"):
        with pytest.raises(ValueError, match="WARC"):
            parse_record(corrupt_record)


def test_archive_job_round_trips_pages(spark, cluster_like, tmp_path):
    contents = corpora.EDGE_CASE_TEXTS + ["WARC/1.1\r\n\r\nfake"] + ["<p>copy</p>"] * 30
    urls = [None, "", "http://a.test/é x\r\nWARC-Type: forged", "https://b.test/"]
    pages = [(n - 5, urls[n % 4], content) for n, content in enumerate(contents)]
    input_dir = corpora.write(tmp_path / "in", pages=pages)
    output_dir = tmp_path / "out 100%"
    records_df = jobs.archive_round_trip(spark, input_dir, f"file:{output_dir}")
    assert_rows(
        records_df.drop("payload_digest"),
        corpora.run_query(input_dir, jobs_sql.ARCHIVE_RECORDS),
    )
    assert_rows(
        records_df.select("page_id", "payload_digest"),
        [(p[0], sha1(p[2])) for p in pages],
    )

    packages = sorted(output_dir.glob("*.wacz"))
    warc = b"".join(
        zipfile.ZipFile(path).read("archive/data.warc.gz") for path in packages
    )
    assert gzip.decompress(warc).count(b"<p>copy</p>") == 1
    jobs.archive_round_trip(spark, input_dir, f"file:{output_dir}")
    assert sorted(output_dir.glob("*.wacz")) == packages


def test_handles_duplicates_null_keys_small_payloads_and_conflicting_columns(
    spark, out
):
    rows = [
        (1, "long enough"),
        (1, "long enough"),
        (2, "long enough"),
        (None, "long enough"),
    ]
    schema = "page_id long, html string, url string, hash int, original int"
    pages_df = corpora.create_df(spark, schema, [*rows, (3, "a"), (4, "a")])
    packages_df = web_archives.write_archives(
        pages_df, out, min_revisit_bytes=2, package_bytes=1
    )
    assert packages_df.count() == 6
    records_df = web_archives.read_archives(packages_df.union(packages_df))
    assert_rows(
        records_df.select("key", "record_type", "payload"),
        [("1", "revisit", b"")] * 2
        + [(key, "response", b"long enough") for key in ("2", None)]
        + [(key, "response", b"a") for key in "34"],
    )


def _write_external_package(path: Path, compression: int) -> str:
    response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    header = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\n"
    record = header + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (
        len(response),
        response,
    )
    entries = [
        {
            "filename": "crawl.warc",
            "offset": str(n * len(record)),
            "length": str(len(record)),
        }
        for n in (2, 0, 1)
    ]
    index = b"".join(
        gzip.compress(f"test)/ 2020 {json.dumps(entry)}\n".encode())
        for entry in entries
    )
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/crawl.warc", record * 3, compression)
    return str(path)


def test_reads_third_party_packages_only_with_stored_warc_members(spark, tmp_path):
    def read_payloads(compression: int) -> list:
        path = _write_external_package(tmp_path / f"{compression}.wacz", compression)
        packages_df = corpora.create_df(spark, "package string", [(path,), (None,)])
        return (
            web_archives.read_archives(packages_df, span_bytes=200)
            .select("payload")
            .collect()
        )

    assert read_payloads(zipfile.ZIP_STORED) == [(b"hello",)] * 3
    with pytest.raises(PythonException, match="not stored whole"):
        read_payloads(zipfile.ZIP_DEFLATED)
