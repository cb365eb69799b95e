"""Parse and serialize WARC records (ISO 28500)."""

import io
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from tallyhouse.llm.warc.zip_directory import CorruptArchiveError

# WARC extension field that stores the ID of the record's source row.
PAGE_ID_FIELD = "Page-ID"
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: io.BufferedIOBase) -> Iterator[WarcRecord]:
    """Yield the records in ``stream``, using only ``Content-Length`` to find where each ends."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:20]}")
        fields, name = {}, None
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if name and header_line[0] in " \t":
                fields[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise CorruptArchiveError(
                f"the record {fields.get('warc-record-id')} is cut off"
            )
        yield WarcRecord(fields, block)
