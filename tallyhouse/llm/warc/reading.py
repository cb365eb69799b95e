"""Read WACZ packages in two phases so that a large package can be split across tasks.

The first phase reads only each package's central directory and indexes, and returns the byte range
of every record as a DataFrame that can be filtered. The second fetches the remaining ranges.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import spread
from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.llm.shared_files import open_random_access
from tallyhouse.llm.warc.records import PAGE_ID_FIELD, parse_records
from tallyhouse.llm.warc.zip_directory import (
    DEFLATED,
    STORED,
    CorruptArchiveError,
    Member,
    read_data_offset,
    read_directory,
    read_range,
)

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_READ_CHUNK_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 10_000

_LOCATIONS_SCHEMA = (
    "package string, member string, url string, offset bigint, length bigint"
)
# Maps each output column to its source WARC header.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": PAGE_ID_FIELD.lower(),
}
_RECORDS_SCHEMA = (
    ", ".join(f"{name} string" for name in ("package", *_WARC_HEADER_BY_COLUMN))
    + ", payload binary"
)


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``package`` URIs matching the glob ``pattern`` without opening the files."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.col("_metadata.file_path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return ``package``, ``member``, ``url``, ``offset`` and ``length`` for each indexed record.

    Offsets are relative to the start of the ZIP file. Indexes are CDXJ, optionally deflated or
    gzipped. An unindexed archive produces a single range covering all of it, with a null ``url``.
    Null and duplicate ``package`` values are skipped.

    A corrupt package fails the job with an error naming it. So does a package with ZIP-compressed
    archives, since their records cannot be addressed by byte range.
    """

    def locate_partition_records(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for package in batch["package"].to_pylist():
                with _open_package(package) as file:
                    yield from (
                        (package, *location)
                        for location in _read_record_locations(file)
                    )

    unique_packages = spread(packages.select("package").dropna().distinct(), "package")
    return map_batches(
        unique_packages,
        lambda batches: _to_columnar_batches(locate_partition_records(batches)),
        _LOCATIONS_SCHEMA,
    )


def read_records(locations: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records at ``locations``, partitioned into splits of about ``split_bytes``.

    Adjacent byte ranges are merged to reduce round trips to storage.

    Returns:
        A DataFrame with ``package``, ``record_id``, ``record_type``, ``url``, ``captured_at``,
        ``declared_digest``, ``refers_to``, ``page_id`` and ``payload`` (without HTTP headers).
        Missing fields are null, and revisit records have an empty payload.
    """

    def read_partition(batches: Batches) -> Iterator[tuple]:
        ranges = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for package, package_ranges in groupby(ranges, itemgetter(0)):
            with _open_package(package) as file:
                for member, offset, length in _merge_adjacent_ranges(
                    row[1:] for row in package_ranges
                ):
                    for record in parse_records(
                        _open_stream(member, _chunks(file, offset, length))
                    ):
                        yield package, *map(
                            record.fields.get, _WARC_HEADER_BY_COLUMN.values()
                        ), record.payload

    ranges = locations.select("package", "member", "offset", "length")
    partitioned = spread(ranges, "package", F.floor(F.col("offset") / split_bytes))
    sorted_ranges = partitioned.sortWithinPartitions("package", "offset")
    records = map_batches(
        sorted_ranges,
        lambda batches: _to_columnar_batches(read_partition(batches)),
        _RECORDS_SCHEMA,
    )
    column_types = {"captured_at": "timestamp", "page_id": "bigint"}
    return records.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def _merge_adjacent_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
    """Merge contiguous ``(member, offset, length)`` ranges. Input must be sorted and non-empty."""
    member, start, size = next(ranges)
    for next_member, offset, length in ranges:
        if (next_member, offset) != (member, start + size):
            yield member, start, size
            member, start, size = next_member, offset, 0
        size += length
    yield member, start, size


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    try:
        with open_random_access(package) as file:
            yield file
    except (ValueError, KeyError, EOFError, zlib.error, gzip.BadGzipFile) as error:
        raise CorruptArchiveError(f"{package}: {error}") from error


def _read_record_locations(file: pa.NativeFile) -> Iterator[tuple]:
    members = read_directory(file)
    archive_offsets = {
        m: read_data_offset(file, m)
        for m in members
        if m.name.endswith(_ARCHIVE_SUFFIXES)
    }
    if compressed := [
        archive.name for archive in archive_offsets if archive.method != STORED
    ]:
        raise CorruptArchiveError(f"{compressed[0]} is compressed by the package")
    archives_by_name = {basename(archive.name): archive for archive in archive_offsets}
    unindexed = dict(archive_offsets)
    for index in (
        member for member in members if member.name.endswith(_INDEX_SUFFIXES)
    ):
        for line in _open_stream(index.name, _read_member(file, index)):
            if line.startswith(b"!") or b" {" not in line:
                continue
            entry = json.loads(line[line.index(b" {") :])
            archive = archives_by_name[basename(entry["filename"])]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= offset + length <= archive.size:
                raise CorruptArchiveError(f"{index.name} points outside {archive.name}")
            unindexed.pop(archive, None)
            yield archive.name, entry.get("url"), archive_offsets[
                archive
            ] + offset, length
    yield from (
        (archive.name, None, start, archive.size)
        for archive, start in unindexed.items()
    )


def _chunks(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    for start in range(offset, offset + length, _READ_CHUNK_BYTES):
        yield read_range(file, start, min(_READ_CHUNK_BYTES, offset + length - start))


def _read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the contents of ``member`` in chunks, inflating if needed, and verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} has the unknown compression {member.method}"
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for chunk in _chunks(file, read_data_offset(file, member), member.size):
        uncompressed = (
            decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        )
        crc32 = zlib.crc32(uncompressed, crc32)
        yield uncompressed
    if crc32 != member.crc32:
        raise CorruptArchiveError(f"{member.name} fails its checksum")


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)


def _open_stream(name: str, chunks: Iterable[bytes]) -> io.BufferedIOBase:
    stream = io.BufferedReader(_ChunkReader(chunks))
    return gzip.GzipFile(fileobj=stream) if name.endswith(".gz") else stream


def _to_columnar_batches(rows: Iterable[tuple]) -> Iterator[list]:
    """Convert ``rows`` to columnar batches, bounded by row count and the last column's byte size."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if buffered_bytes >= _BATCH_BYTES or len(buffered_rows) >= _BATCH_ROWS:
            yield list(zip(*buffered_rows))
            buffered_rows, buffered_bytes = [], 0
    yield list(zip(*buffered_rows))
