"""Gateways that send documents to the accounting service. This code runs inside Spark tasks."""

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from http import HTTPStatus
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTACT, INVOICE, ITEM_PAGE = KINDS = ("contact", "invoice", "item_page")

DELIVERED = "delivered"
REFUSED = "refused"
PENDING = "pending"

# Errors caused by the document itself. Any other failure, such as a bad token, aborts the delivery.
REFUSAL_STATUS_CODES = (
    HTTPStatus.BAD_REQUEST,
    HTTPStatus.CONFLICT,
    HTTPStatus.UNPROCESSABLE_ENTITY,
)


class Document(NamedTuple):
    """A document sent in one request. ``parent_id`` is the remote ID of its parent document."""

    kind: str
    key: str
    parent_id: str | None
    body: str

    def message(self) -> bytes:
        """Build the JSON payload. The body is embedded verbatim to preserve decimal precision."""
        return f'{{"parent_id":{json.dumps(self.parent_id)},"{self.kind}":{self.body}}}'.encode()


class DeliveryResult(NamedTuple):
    """The outcome of sending a document: its remote ID, or the reason it was refused."""

    kind: str
    key: str
    status: str
    remote_id: str | None
    reason: str | None


class DocumentRefusedError(Exception):
    """The service refused this document. Other documents can still be sent."""


class RateLimitError(Exception):
    """The service throttled the request. Retry after ``seconds``."""

    def __init__(self, seconds: float):
        super().__init__(seconds)
        self.seconds = seconds


class Gateway(Protocol):
    """Interface for sending documents to the accounting service."""

    def send(self, document: Document) -> str:
        """Create ``document`` and return its remote ID.

        Must be idempotent, because task retries and restarts repeat requests: a kind and key that
        the service has already accepted must return the same ID without creating a duplicate.
        """


@dataclass
class DropFolderGateway:
    """Gateway that writes one JSON file per document to the service's shared import folder."""

    uri: str

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        file_system, folder = fs.FileSystem.from_uri(self.uri)
        file_system.create_dir(folder)
        return file_system, folder

    def send(self, document: Document) -> str:
        """Write the document's file unless it already exists."""
        file_system, folder = self._location
        name = f"{document.kind}-{urllib.parse.quote(document.key, safe='')}"
        path = f"{folder}/{name}.json"
        payload = document.message()
        if file_system.get_file_info(path).is_file:
            with file_system.open_input_stream(path) as existing:
                if existing.read() != payload:
                    raise DocumentRefusedError(
                        f"another {document.kind} already has the key {document.key}"
                    )
        else:
            temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(temp_path) as output:
                output.write(payload)
            file_system.move(temp_path, path)
        return name


@dataclass
class HttpGateway:
    """Gateway that POSTs each document to the URL for its kind and returns the response ``id``."""

    urls: dict[str, str]
    token: str = field(repr=False)
    timeout_seconds: float = 30
    default_pause_seconds: float = 10

    def send(self, document: Document) -> str:
        """POST the document with an ``Idempotency-Key`` header."""
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": f"{document.kind}:{document.key}",
        }
        request = urllib.request.Request(
            self.urls[document.kind], document.message(), headers
        )
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return str(json.load(response)["id"])
        except urllib.error.HTTPError as error:
            if error.code in (
                HTTPStatus.TOO_MANY_REQUESTS,
                HTTPStatus.SERVICE_UNAVAILABLE,
            ):
                retry_after = error.headers.get("Retry-After", "")
                delay_seconds = (
                    int(retry_after)
                    if retry_after.isdigit()
                    else self.default_pause_seconds
                )
                raise RateLimitError(delay_seconds) from error
            if error.code in REFUSAL_STATUS_CODES:
                raise DocumentRefusedError(
                    f"{error.code}: {error.read().decode(errors='replace')}"
                ) from error
            raise


@dataclass
class RateLimitedSender:
    """Sends a task's documents sequentially, with requests at least ``interval`` seconds apart."""

    gateway: Gateway
    interval: float
    max_tries: int
    _last_request: float = field(default=0.0, init=False)

    def send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each batch of documents and yield a batch of delivery results."""
        schema = pa.schema((name, pa.string()) for name in DeliveryResult._fields)
        # Delay the first request too: the previous task in this slot may have only just sent one.
        self._last_request = time.monotonic()
        for batch in batches:
            results = [
                self._send(Document(**row))._asdict() for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    def _send(self, document: Document) -> DeliveryResult:
        for _ in range(self.max_tries):
            time.sleep(max(0.0, self._last_request + self.interval - time.monotonic()))
            self._last_request = time.monotonic()
            try:
                remote_id = self.gateway.send(document)
            except DocumentRefusedError as refusal:
                return DeliveryResult(
                    document.kind, document.key, REFUSED, None, str(refusal)
                )
            except RateLimitError as rate_limit_error:
                time.sleep(rate_limit_error.seconds)
            else:
                return DeliveryResult(
                    document.kind, document.key, DELIVERED, remote_id, None
                )
        raise TimeoutError(
            f"the service still throttles {document.kind} {document.key}"
        )
