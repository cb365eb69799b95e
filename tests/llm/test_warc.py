"""Tests for reading and writing WACZ packages, using synthetic pages and corrupt archives."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.queries import archived_pages, load_sql
from tallyhouse.llm.warc import (
    find_packages,
    locate_records,
    read_records,
    write_packages,
)
from tallyhouse.llm.warc.reading import _merge_adjacent_ranges
from tallyhouse.llm.warc.records import format_record, parse_records
from tallyhouse.llm.warc.zip_directory import (
    CorruptArchiveError,
    read_data_offset,
    read_directory,
)
from tests.compare import assert_matches_sql
from tests.llm.corpora import with_conflicting_columns

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
PAGE_SCHEMA = "page_id bigint, url string, html string"
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "https://a.example/ü \r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\x00😀"),
    (4, "https://a.example/long", "long " * 1_000_000),
    *((page_id, "https://a.example/small", "x" * 999) for page_id in (5, 6)),
    *((page_id, f"https://b.example/{page_id}", "é" * 500) for page_id in range(7, 60)),
]


def make_zip_archive(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (data, compression) in members.items():
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def make_warc_record(number):
    headers = {
        "WARC-Type": "resource",
        "WARC-Target-URI": f"https://c.example/{number}",
    }
    return format_record(headers, f"body {number}".encode())


def make_third_party_archive(compression=zipfile.ZIP_STORED):
    first = gzip.compress(make_warc_record(1))
    second = gzip.compress(make_warc_record(2))
    byte_ranges = [
        {"offset": "0", "length": len(first)},
        {"offset": len(first), "length": len(second)},
    ]
    entry_fields = (
        {"url": f"u{i}", "filename": "a.warc.gz"} | byte_range
        for i, byte_range in enumerate(byte_ranges)
    )
    entries = map(json.dumps, entry_fields)
    index = "\n".join(
        ['!meta 0 {"format": "cdxj"}', *(f"key 2024 {entry}" for entry in entries)]
    )
    members = {
        "indexes/index.cdx.gz": (gzip.compress(index.encode()), zipfile.ZIP_DEFLATED),
        "archive/a.warc.gz": (first + second, compression),
        "archive/ohne-übersicht.warc": (
            make_warc_record(3) + make_warc_record(4),
            zipfile.ZIP_STORED,
        ),
    }
    return make_zip_archive(members, comment=b"PK\5\6" + bytes(30))


@pytest.fixture(params=[False, True], ids=["zip", "zip64"])
def either_directory(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    return request.param


def test_members_are_located_without_extraction(either_directory):
    members = {"a": (b"short", 0), "ö/b": (b"long" * 50, 0), "empty": (b"", 0)}
    content = make_zip_archive(members, comment=b"PK\5\6" * 9)
    assert (b"PK\6\6" in content) == either_directory
    file = pa.BufferReader(content)
    actual = {
        m.name: file.read_at(m.size, read_data_offset(file, m))
        for m in read_directory(file)
    }
    assert actual == {name: data for name, (data, _) in members.items()}


def test_offsets_beyond_four_gigabytes(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as output:
        output.seek(5 << 30)
        with zipfile.ZipFile(output, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = read_directory(file)
        assert file.read_at(member.size, read_data_offset(file, member)) == b"away"


@pytest.mark.parametrize(
    "content",
    [
        b"",
        b"no package",
        make_third_party_archive()[:-1],
        make_third_party_archive()[9:],
    ],
    ids=["empty", "text", "end cut", "start cut"],
)
def test_corrupt_zip_directory_raises(content):
    with pytest.raises(CorruptArchiveError):
        read_directory(pa.BufferReader(content))


def test_truncated_record_raises():
    with pytest.raises(CorruptArchiveError):
        list(parse_records(io.BytesIO(make_warc_record(1)[:-6])))


def test_reads_third_party_archives_with_or_without_index(
    spark, tmp_path, either_directory
):
    (tmp_path / "with space.wacz").write_bytes(make_third_party_archive())
    locations = locate_records(find_packages(spark, f"{tmp_path}/*.wacz"))
    payloads = sorted(row.payload for row in read_records(locations).collect())
    assert payloads == [b"body 1", b"body 2", b"body 3", b"body 4"]
    (record,) = read_records(locations.filter("url = 'u1'")).collect()
    assert (record.url, record.payload) == ("https://c.example/2", b"body 2")


def test_deflated_warc_member_raises_with_file_name(spark, tmp_path):
    (tmp_path / "deflated.wacz").write_bytes(
        make_third_party_archive(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(
        PythonException, match="deflated.wacz: archive/a.warc.gz is compressed"
    ):
        locate_records(find_packages(spark, str(tmp_path))).collect()


def test_written_packages_have_valid_checksums_and_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(
        [*PAGES, PAGES[-1], PAGES[-2], (None, "u", "h")], PAGE_SCHEMA
    )
    pages = with_conflicting_columns(pages)
    manifest = write_packages(pages, str(tmp_path), NOON, package_bytes=2_000)
    assert manifest.count() > 8
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(archive.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
    records = read_records(locate_records(manifest), split_bytes=500).collect()
    assert Counter(
        (row.page_id, row.record_type, row.payload) for row in records
    ) == Counter(
        (
            (page_id, "revisit", b"")
            if 7 <= page_id < 59
            else (page_id, "response", (html or "").encode())
        )
        for page_id, _, html in [*PAGES, *PAGES[-2:]]
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    result = archived_pages(spark, str(tmp_path))
    assert_matches_sql(result, str(tmp_path), load_sql("archived_pages"))


def test_merges_adjacent_ranges_within_member():
    ranges = [
        ("a", 0, 5),
        ("a", 5, 2),
        ("a", 9, 1),
        ("a", 9, 1),
        ("b", 10, 3),
        ("b", 13, 1),
    ]
    assert list(_merge_adjacent_ranges(iter(ranges))) == [
        ("a", 0, 7),
        ("a", 9, 1),
        ("a", 9, 1),
        ("b", 10, 4),
    ]
