"""Locate ZIP members using range reads, following the ZIP specification (PKWARE APPNOTE)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (signature, layout) for each ZIP structure. Layouts skip unused fields.
_EOCD = b"PK\5\6", struct.Struct("<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\6\7", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\6\6", struct.Struct("<16xI12xQQQ")
_CENTRAL_HEADER = b"PK\1\2", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\3\4", struct.Struct("<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when a package or record does not match its declared lengths or signatures."""


class Member(NamedTuple):
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    crc32: int
    size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Read the central directory entries, resolving ZIP64 sizes and offsets."""
    entry_count, size, offset = _locate_central_directory(file)
    return list(_parse_entries(read_range(file, offset, size), entry_count))


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of the member's data, which follows its variable-length local header."""
    header_size = _LOCAL_HEADER[1].size
    lengths = _fields(
        _LOCAL_HEADER, read_range(file, member.header_offset, header_size)
    )
    return member.header_offset + header_size + sum(lengths)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise CorruptArchiveError(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def _fields(structure: tuple[bytes, struct.Struct], data: bytes, pos: int = 0) -> tuple:
    signature, layout = structure
    if not data.startswith(signature, pos) or pos + layout.size > len(data):
        raise CorruptArchiveError(f"the ZIP structure {signature} is missing")
    return layout.unpack_from(data, pos)


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    (signature, eocd), locator = _EOCD, _ZIP64_EOCD_LOCATOR[1]
    tail_size = min(file.size(), locator.size + eocd.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)

    # The signature may also appear in the ZIP comment. The real EOCD record's comment ends at EOF.
    pos = tail.rfind(signature, 0, max(tail_size - eocd.size + len(signature), 0))
    while pos >= 0 and pos + eocd.size + eocd.unpack_from(tail, pos)[-1] != tail_size:
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise CorruptArchiveError("there is no central directory")
    disk_number, *directory_info, _ = eocd.unpack_from(tail, pos)
    if pos >= locator.size and tail.startswith(
        _ZIP64_EOCD_LOCATOR[0], pos - locator.size
    ):
        (offset,) = locator.unpack_from(tail, pos - locator.size)
        disk_number, *directory_info = _fields(
            _ZIP64_EOCD, read_range(file, offset, _ZIP64_EOCD[1].size)
        )
    if disk_number:
        raise CorruptArchiveError("the package spans several files")
    return directory_info


def _parse_entries(directory: bytes, entry_count: int) -> Iterator[Member]:
    pos = 0
    for _ in range(entry_count):
        flags, method, crc32, size, uncompressed_size, *lengths, offset = _fields(
            _CENTRAL_HEADER, directory, pos
        )
        pos += _CENTRAL_HEADER[1].size
        name = directory[pos : pos + lengths[0]].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        zip64_values = _parse_zip64_extra(
            directory[pos + lengths[0] : pos + lengths[0] + lengths[1]]
        )
        pos += sum(lengths)
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        # The ZIP64 extra field contains only the values that overflowed, in this order.
        _, size, offset = (
            next(zip64_values, value) if value == _ZIP64_SENTINEL else value
            for value in (uncompressed_size, size, offset)
        )
        yield Member(name, method, crc32, size, offset)


def _parse_zip64_extra(extra: bytes) -> Iterator[int]:
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        content = extra[4 : 4 + length]
        extra = extra[4 + length :]
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            yield from struct.unpack_from(f"<{len(content) // 8}Q", content)
