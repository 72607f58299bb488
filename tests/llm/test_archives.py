"""Tests for web archives: round trips, ZIP64, third-party packages and simulated corruption."""

import gzip
import io
import zipfile
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from reelmart.llm import jobs, warc, zip_directory
from reelmart.llm.archive_reader import read_index, read_records
from reelmart.llm.archive_writer import write_archives
from tests.comparing import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_records(pages: list[tuple]) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        min_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        reference = ("response", None) if page_id == min_id else ("revisit", min_id)
        rows.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *reference,
            )
        )
    return rows


def make_zip(comment: bytes = b"", **members: tuple[bytes, int]) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = comment
        for name, (content, method) in members.items():
            package.writestr(name, content, method)
    return buffer.getvalue()


def test_fixture_pages_round_trip(spark, medium_dir):
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    ]
    assert_same_rows(jobs.archived_pages(spark, medium_dir), expected_records(pages))


def test_duplicate_payloads_become_revisits_of_min_page_id(any_spark, make_corpus):
    pages = [
        (page_id, f"https://example.org/{page_id}", "<p>same</p>")
        for page_id in range(80, 20, -1)
    ]
    pages += [
        (1, None, None),
        (2, "", ""),
        (3, "https://é.example/a b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\0"),
    ]
    pages += [
        (4, "u", "x" * 6_000_000),
        (5, "u", "twice"),
        (5, "u", "twice"),
        (6, "u", "twice"),
        (None, "u", "twice"),
    ]
    assert_same_rows(
        jobs.archived_pages(any_spark, make_corpus(pages=pages)),
        expected_records(pages),
    )


def test_writes_standard_zip_and_gzip_and_reads_only_requested_ranges(spark, tmp_path):
    pages = [
        (page_id, f"https://example.org/{page_id}", f"<p>page {page_id} é</p>")
        for page_id in range(30)
    ]
    write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        str(tmp_path),
        package_records=4,
    )
    packages = list(tmp_path.glob("*.wacz"))
    content = b"".join(
        gzip.decompress(zipfile.ZipFile(path).read("archive/data.warc.gz"))
        for path in packages
    )
    assert len(packages) >= 8 and content.count(b"WARC/1.1\r\n") == 30

    (tmp_path / "left-by-a-lost-task.wacz").write_bytes(b"PK")
    index_df = read_index(spark, str(tmp_path))
    for entry in index_df.where("url NOT LIKE '%7'").collect():
        with open(tmp_path / entry.package, "r+b") as package:
            package.seek(entry.offset)
            package.write(b"\0" * entry.length)
    records_df = read_records(index_df.where("url LIKE '%7'"), str(tmp_path))
    assert_same_rows(
        records_df.select("url", "payload"),
        [(url, html.encode()) for _, url, html in pages[7::10]],
    )


def test_payloads_below_min_revisit_size_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path), least_revisit_bytes=4)
    records_df = read_records(read_index(spark, str(tmp_path)), str(tmp_path))
    assert_same_rows(
        records_df.where("record_type = 'revisit'").select("page_id", "payload"),
        [("4", None)],
    )


def test_reads_third_party_package_with_uncompressed_warc_and_gzipped_index(
    spark, tmp_path
):
    record = warc.Record(
        {"WARC-Type": "resource", "WARC-Target-URI": "urn:a\r\n b"}, b"content"
    ).to_bytes()
    lines = [
        warc.format_cdxj_line(
            "urn:a", "2026", filename="x.warc", offset=str(offset), length=len(record)
        )
        for offset in (0, len(record))
    ]
    index = gzip.compress(
        b'!meta 0 {"format": "cdxj"}\n' + lines[0].encode()
    ) + gzip.compress(lines[1].encode())
    members = {
        "indexes/i.cdx.gz": (index, zipfile.ZIP_STORED),
        "archive/x.warc": (record * 2, zipfile.ZIP_STORED),
    }
    (tmp_path / "a crawl.wacz").write_bytes(make_zip(**members))
    records_df = read_records(read_index(spark, str(tmp_path)), str(tmp_path))
    assert_same_rows(
        records_df.select("record_type", "url", "payload"),
        [("resource", "urn:a b", b"content")] * 2,
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_when_comment_contains_eocd_signature(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    contents = {
        "é.txt": (b"stored\nlines", zipfile.ZIP_STORED),
        "b": (b"deflated\n" * 99_999, zipfile.ZIP_DEFLATED),
    }
    data = make_zip(b"PK\x05\x06" + b"x" * 40, **contents)
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    actual = {
        member.name: (
            b"\n".join(zip_directory.read_member_lines(file, member)),
            member.method,
        )
        for member in zip_directory.members(file)
    }
    assert actual == contents


def test_locates_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", b"content")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.members(file)
        assert (
            member.offset > 5 << 30
            and file.read_at(member.length, member.offset) == b"content"
        )


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-9], lambda data: b"", lambda data: b"XX" + data[2:]]
)
def test_corrupt_package_raises(damage):
    with pytest.raises(ValueError):
        list(
            zip_directory.members(
                pa.BufferReader(damage(make_zip(a=(b"content", zipfile.ZIP_STORED))))
            )
        )


def test_truncated_record_raises():
    with pytest.raises(ValueError):
        warc.Record.parse(
            warc.Record({"WARC-Type": "resource"}, b"content").to_bytes()[:-6]
        )


def make_resource_record(content: bytes) -> bytes:
    return warc.Record({"WARC-Type": "resource"}, content).to_bytes()


def make_index_entry(record: bytes, filename: str = "x.warc", offset: int = 0) -> bytes:
    return warc.format_cdxj_line(
        "urn:a", "2026", filename=filename, offset=offset, length=len(record)
    ).encode()


def make_uncompressed_zip(members: dict[str, bytes]) -> bytes:
    return make_zip(
        **{name: (content, zipfile.ZIP_STORED) for name, content in members.items()}
    )


def read_zip_lines(package: bytes) -> list[bytes]:
    file = pa.BufferReader(package)
    (member,) = zip_directory.members(file)
    return list(zip_directory.read_member_lines(file, member))


@pytest.mark.parametrize(
    "damage", [lambda data: data[:10], lambda data: data[:-1], lambda data: b"not gzip"]
)
def test_truncated_or_invalid_gzip_member_raises(damage):
    with pytest.raises(ValueError):
        read_zip_lines(
            make_uncompressed_zip(
                {
                    "i.cdxj.gz": gzip.compress(b"first\n")
                    + damage(gzip.compress(b"second\n"))
                }
            )
        )


def test_member_checksum_mismatch_raises():
    with pytest.raises(ValueError, match="checksum"):
        read_zip_lines(
            make_uncompressed_zip({"i.cdxj": b"offset 100"}).replace(
                b"offset 100", b"offset 200"
            )
        )


def test_highly_compressed_member_is_decompressed_in_bounded_chunks():
    chunk_sizes = list(
        map(
            len,
            zip_directory.decompress_chunks(
                [gzip.compress(bytes(5_000_000)) * 2], zip_directory.GZIP
            ),
        )
    )
    assert (
        sum(chunk_sizes) == 10_000_000 and max(chunk_sizes) <= zip_directory.CHUNK_BYTES
    )


@pytest.mark.parametrize(
    ("message", "payload"),
    [
        (
            b"\r\ntransfer-encoding: Chunked\r\n\r\n4;x=y\r\na\r\nb\r\nA\r\n0123456789\r\n0\r\n\r\n",
            b"a\r\nb0123456789",
        ),
        (
            b"\r\nTransfer-Encoding: chunked\r\n\r\n<p>joined by the crawler</p>",
            b"<p>joined by the crawler</p>",
        ),
        (b"\r\nTransfer-Encoding: chunked\r\n\r\n9\r\ncut", b"9\r\ncut"),
        (b"\r\n\r\n1\r\na\r\n0\r\n\r\n", b"1\r\na\r\n0\r\n\r\n"),
        (b"\nServer: bare line feeds\n\nbody\r\n\r\nmore", b"body\r\n\r\nmore"),
        (b"", b""),
    ],
)
def test_payload_strips_http_headers_and_chunk_framing(message, payload):
    assert (
        warc.Record(
            {"content-type": "application/http"}, b"HTTP/1.1 200 OK" + message
        ).payload
        == payload
    )


def test_members_with_same_basename_are_resolved_by_path(spark, tmp_path):
    members = {
        "a/x.warc": make_resource_record(b"one"),
        "b/x.warc": make_resource_record(b"two"),
    }
    index = b"".join(make_index_entry(record, name) for name, record in members.items())
    (tmp_path / "crawl.zip").write_bytes(
        make_uncompressed_zip({**members, "i.cdxj": index})
    )
    records_df = read_records(read_index(spark, str(tmp_path)), str(tmp_path))
    assert_same_rows(records_df.select("payload"), [(b"one",), (b"two",)])

    (tmp_path / "vague.zip").write_bytes(
        make_uncompressed_zip(
            {**members, "i.cdxj": make_index_entry(make_resource_record(b"one"))}
        )
    )
    with pytest.raises(
        PythonException, match="vague.zip: x.warc names 2 stored members"
    ):
        read_index(spark, str(tmp_path)).collect()


def test_classic_cdx_index_is_parsed_using_its_header(spark, tmp_path):
    record = make_resource_record(b"content")
    index = f" CDX N b a m s k r M S V g\norg,example)/ 2026 http://example.org/ - 200 ABC - - {len(record)} 3 x.warc\n"
    (tmp_path / "crawl.zip").write_bytes(
        make_uncompressed_zip(
            {"archive/x.warc": b"gap" + record, "i.cdx": index.encode()}
        )
    )
    index_df = read_index(spark, str(tmp_path))
    assert_same_rows(
        index_df.select("url", "mime", "digest"), [("http://example.org/", None, "ABC")]
    )
    assert_same_rows(
        read_records(index_df, str(tmp_path)).select("payload"), [(b"content",)]
    )


def test_corrupt_record_error_includes_package_name(spark, tmp_path):
    record = gzip.compress(make_resource_record(b"content"))[:-8]
    (tmp_path / "crawl.zip").write_bytes(
        make_uncompressed_zip({"x.warc": record, "i.cdxj": make_index_entry(record)})
    )
    with pytest.raises(
        PythonException, match="crawl.zip: a compressed stream is cut off"
    ):
        read_records(read_index(spark, str(tmp_path)), str(tmp_path)).collect()
