"""Tests for delivery to fake accounting services. The token and URLs are placeholders."""

import io
import json
import sys
import time
import urllib.request
from dataclasses import dataclass, replace
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from tallyhouse import RunStore
from tallyhouse.plans.billing import bill
from tallyhouse.plans.delivery import DeliveryPolicy, deliver_outbox
from tallyhouse.queries.catalog import build_sql
from tallyhouse.queries.common import CONFIG, ClubDataset
from tallyhouse.sources.gateways import (
    Document,
    DropFolderGateway,
    HttpGateway,
    DocumentRefusedError,
    RateLimitError,
)
from tests.builders import make_contact, person, purchase, write_club_tables
from tests.compare import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ONBOARDING_CONFIG = replace(CONFIG, onboard_guests=True)
POLICY = DeliveryPolicy(requests_per_second=1_000, lanes=2, items_per_request=2)


@dataclass
class FakeAccountingService:
    """Logs every request and injects errors when the body contains a configured substring."""

    log: Path
    refuses: str = "nothing"
    fails_on: str = "nothing"
    throttles_once: str = "nothing"

    def requests(self) -> list[dict]:
        lines = self.log.read_text().splitlines() if self.log.exists() else []
        return [json.loads(line) for line in lines]

    def send(self, document: Document) -> str:
        is_retry = any(request["key"] == document.key for request in self.requests())
        with self.log.open("a") as log_file:
            log_file.write(json.dumps(document._asdict() | {"at": time.time()}) + "\n")
        if self.refuses in document.body:
            raise DocumentRefusedError("not this one")
        if self.fails_on in document.body:
            raise ConnectionError("the line is down")
        if self.throttles_once in document.body and not is_retry:
            raise RateLimitError(0.01)
        return f"id of {document.key}"


@pytest.fixture(scope="module")
def outbox(spark, tmp_path_factory) -> RunStore:
    """Return a store with four invoices: the first has three items, the last is for a new guest."""
    members = ["Anna Adler", "Ben Berg", "Cem Cordes"]
    data_dir = tmp_path_factory.mktemp("club")
    write_club_tables(
        data_dir,
        purchases=[
            *map(purchase, [*members, "Kim Neu"]),
            purchase(at="3.11.2024 18:00"),
            purchase(at="4.11.2024 18:00"),
        ],
        roster=map(person, [*members, "Kim Neu"]),
        contacts=[make_contact(*member) for member in enumerate(members)],
    )
    club = ClubDataset(spark, str(data_dir))
    store = RunStore(spark, str(data_dir / "runs"))
    bill(store, "first", club.billing_inputs(club.drinks), ONBOARDING_CONFIG)
    return store


@pytest.fixture
def service(tmp_path) -> FakeAccountingService:
    return FakeAccountingService(tmp_path / "requests.log")


def test_sends_each_document_once_in_dependency_order(outbox, store, service):
    for _ in range(2):
        statuses = deliver_outbox(outbox, store, service, POLICY)
    assert [row.status for row in statuses.collect()] == ["delivered"] * 6

    guest, *invoices, page = service.requests()
    invoices_by_number = {request["key"]: request for request in invoices}
    assert (guest["kind"], len(invoices), len(invoices_by_number)) == ("contact", 4, 4)
    assert invoices_by_number["2024-4"]["parent_id"] == f"id of {guest['key']}"
    assert page["parent_id"] == "id of 2024-1"
    pages = [
        json.loads(request["body"])["items"]
        for request in (invoices_by_number["2024-1"], page)
    ]
    assert [[item["position"] for item in items] for items in pages] == [[1, 2], [3]]


def test_refused_document_is_recorded_and_blocks_only_dependents(
    outbox, store, service
):
    refusing_service = replace(service, refuses="is_company", throttles_once="Berg")
    deliver_outbox(outbox, store, refusing_service, POLICY)
    statuses = deliver_outbox(outbox, store, service, POLICY)
    assert_same_rows(
        statuses.filter("status != 'delivered'").select("kind", "status", "reason"),
        [("contact", "refused", "not this one"), ("invoice", "waiting", None)],
    )
    retry_statuses = deliver_outbox(
        outbox, store, service, replace(POLICY, retry_refused=True)
    )
    assert retry_statuses.filter("status != 'delivered'").isEmpty()


def test_interrupted_delivery_resumes_from_incomplete_batch(
    spark, outbox, store, service
):
    policy = replace(POLICY, lanes=1, wave_size=2)
    with pytest.raises(PythonException, match="the line is down"):
        deliver_outbox(outbox, store, replace(service, fails_on="Cordes"), policy)
    prior_request_count = len(service.requests())

    deliver_outbox(outbox, RunStore(spark, store.root), service, policy)
    resumed_keys = [
        request["key"] for request in service.requests()[prior_request_count:]
    ]
    assert sorted(resumed_keys) == ["2024-1/2", "2024-3", "2024-4"]


def test_later_run_reuses_remote_id_of_delivered_guest(spark, store, service, tmp_path):
    outbox = RunStore(spark, str(tmp_path / "outbox"))
    for product in ("Bier", "Tee"):
        tables = {"purchases": [purchase(product=product)], "roster": [person()]}
        club = ClubDataset(spark, write_club_tables(tmp_path / product, **tables))
        bill(outbox, product, club.billing_inputs(club.drinks), ONBOARDING_CONFIG)
        deliver_outbox(outbox, store, service, POLICY)
    guest, *invoices = service.requests()
    assert [request["key"] for request in invoices] == ["2024-1", "2024-2"]
    assert {request["parent_id"] for request in invoices} == {f"id of {guest['key']}"}


def test_rate_limit_applies_across_parallel_senders(outbox, store, service):
    deliver_outbox(outbox, store, service, replace(POLICY, requests_per_second=4))
    timestamps = sorted(request["at"] for request in service.requests())
    assert (
        min(
            later - earlier
            for earlier, later in zip(timestamps, timestamps[2:], strict=False)
        )
        > 0.45
    )


def test_drop_folder_is_idempotent_and_rejects_key_conflicts(tmp_path):
    gateway = DropFolderGateway(str(tmp_path))
    document = Document("invoice", "1/2", None, '{"total":1.10}')
    assert gateway.send(document) == gateway.send(document)
    with pytest.raises(DocumentRefusedError):
        gateway.send(document._replace(body="{}"))
    (output_file,) = tmp_path.iterdir()
    assert output_file.read_text() == '{"parent_id":null,"invoice":{"total":1.10}}'


def test_http_gateway_sends_idempotency_key(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Idempotency-key") == "invoice:2024-1"
        assert json.loads(request.data) == {"parent_id": "7", "invoice": {}}
        return io.BytesIO(b'{"id": 42}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    gateway = HttpGateway({"invoice": "https://books.example/invoice"}, "token")
    assert gateway.send(Document("invoice", "2024-1", "7", "{}")) == "42"


@pytest.mark.parametrize(
    ("code", "error"),
    [(429, RateLimitError), (409, DocumentRefusedError), (401, HTTPError)],
)
def test_http_gateway_maps_status_codes_to_exceptions(monkeypatch, code, error):
    def fake_urlopen(request, timeout):
        raise HTTPError(
            request.full_url, code, "no", {"Retry-After": "3"}, io.BytesIO(b"why")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    gateway = HttpGateway({"invoice": "https://books.example/invoice"}, "token")
    with pytest.raises(error):
        gateway.send(Document("invoice", "2024-1", None, "{}"))
