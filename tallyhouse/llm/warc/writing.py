"""Write pages to WACZ packages, deduplicating payloads with revisit records."""

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.llm.batches import Batches, map_batches, slice_by_size, text_or_empty
from tallyhouse.llm.shared_files import new_file
from tallyhouse.llm.warc.records import PAGE_ID_FIELD, format_record
from tallyhouse.runtime.files import get_qualified_uri
from tallyhouse.runtime.scratch import Materializer, short_lived_tables

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URL_PATTERN = re.compile(r"(?:[^/]*://)?([^/?#]*)([^#]*)")
# Cap the record count because each package's index is sorted in memory.
_RECORDS_PER_PACKAGE = 100_000
_MANIFEST_SCHEMA = "package string, records bigint"


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 1_000,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row from its ``page_id``, ``url`` and UTF-8 encoded ``html``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest ID
    becomes a response record and the others become revisit records referring to it. Null ``html``
    is treated as empty. A missing ``url`` becomes ``urn:page:<id>``, and characters not allowed in
    a header are percent-encoded. Rows with a null ID are dropped and other columns are ignored.
    Duplicate rows each produce a record. Empty input produces no packages.

    Returns:
        The manifest, also written to ``<output_dir>/manifest``, listing each ``package`` and its
        number of ``records``. Unlisted packages are orphans of failed tasks and should be ignored.
    """
    spark = pages.sparkSession
    output_uri = get_qualified_uri(spark, output_dir)
    payloads = pages.filter(F.isnotnull("page_id")).select(
        F.col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )

    def write_partition(batches: Batches) -> Iterator[tuple]:
        parts = (
            batch[part] for batch in batches for part in slice_by_size(batch["payload"])
        )
        rows = (row for part in parts for row in part.to_pylist())
        for first_row in rows:
            uri = f"{output_uri}/{uuid.uuid4().hex}.wacz"
            yield [uri], [
                _write_package(
                    uri, chain([first_row], rows), captured_at, package_bytes
                )
            ]

    with short_lived_tables(spark) as materialize_temp:
        marked_pages = _mark_revisits(payloads, revisit_bytes, materialize_temp)
        map_batches(marked_pages, write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{output_dir}/manifest"
        )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def _mark_revisits(
    pages: DataFrame, revisit_bytes: int, materialize_temp: Materializer
) -> DataFrame:
    """Add each revisit's ``original`` page ID. Only digests, not payloads, are shuffled by content."""
    digest = F.unhex(F.sha2("payload", 256))
    large_pages = pages.filter(F.length("payload") >= revisit_bytes)
    digests = materialize_temp(large_pages.select("page_id", digest.alias("digest")))
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    joined = skew_lookup_join(
        digests, originals, ["digest"], salted=hot_keys(digests, "digest")
    )
    revisits = materialize_temp(
        joined.filter(F.col("page_id") != F.col("original")).distinct()
    )
    marked_pages = pages.withColumn("digest", digest).join(
        revisits, ["page_id", "digest"], "left"
    )
    return marked_pages.drop("digest")


def _write_package(
    uri: str, pages: Iterator[dict], captured_at: datetime, package_bytes: int
) -> int:
    """Write ``pages`` until the size or record limit is reached, and return the record count."""
    index_lines = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            fields, block = _build_record(captured_at, **page)
            record = gzip.compress(
                format_record(fields, block), compresslevel=1, mtime=0
            )
            index_lines.append(_format_cdxj_line(fields, offset, len(record)))
            offset += len(record)
            yield record
            if offset >= package_bytes or len(index_lines) >= _RECORDS_PER_PACKAGE:
                return

    with new_file(uri) as file, zipfile.ZipFile(file, "w") as package:
        resources = [
            _write_member(package, f"archive/{_ARCHIVE_NAME}", generate_records())
        ]
        resources.append(
            _write_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return len(index_lines)


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            member.write(chunk)
    name = path.rpartition("/")[2]
    size = package.getinfo(path).file_size
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(
    captured_at: datetime, page_id: int, url: str, payload: bytes, original: int | None
) -> tuple[dict, bytes]:
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if original is None:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, date),
    }
    return fields | {"WARC-Type": "revisit"} | revisit_fields, http_header


def _make_record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{date}').urn}>"


def _format_cdxj_line(fields: dict, offset: int, length: int) -> bytes:
    """Format a CDXJ line: SURT-style URL key (reversed host), timestamp and record location."""
    url = fields["WARC-Target-URI"]
    host, path_and_query = _URL_PATTERN.match(url.lower()).groups()
    url_key = f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
    timestamp = fields["WARC-Date"]
    location = {"filename": _ARCHIVE_NAME, "offset": offset, "length": length}
    entry = json.dumps({"url": url, "digest": fields["WARC-Payload-Digest"]} | location)
    return f"{url_key} {''.join(filter(str.isdigit, timestamp))} {entry}\n".encode()
