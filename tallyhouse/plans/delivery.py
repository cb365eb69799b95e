"""Deliver the committed outbox to the accounting service.

New contacts are sent first, because their invoices need the id that the service assigns. An invoice
includes its first page of items, and further pages follow it. Documents are sent in batches, and
each batch's receipts are committed before the next one starts. After an interruption, only the
unfinished batch is resent, and the gateway recognises the duplicates by their keys. Receipts are
append-only, so the cost of a batch depends on its size and not on the number of earlier batches.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import create_empty_df, union_by_name
from tallyhouse.algorithms.ordering import add_global_row_number
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.operators.items import ITEM_COLUMNS
from tallyhouse.plans.drafting import INVOICES, ITEMS
from tallyhouse.plans.onboarding import GUEST_CONTACTS
from tallyhouse.plans.outbox import read_voided_numbers
from tallyhouse.runtime.scratch import Materializer, short_lived_tables
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.sources.gateways import (
    CONTACT,
    DELIVERED,
    INVOICE,
    ITEM_PAGE,
    KINDS,
    PENDING,
    REFUSED,
    Document,
    Gateway,
    RateLimitedSender,
    DeliveryResult,
)
from tallyhouse.sources.replies import RecordedReplies
from tallyhouse.storage.runs import Attempt, RunStore

WAITING = "waiting"

RECEIPTS = "receipts"
_RECEIPT_SCHEMA = ", ".join(f"{name} string" for name in DeliveryResult._fields)
_VERSION_COLUMN = "_version"
_OFFERED_RUNS = "offered_runs"
_DOCUMENTS_SCHEMA = """
    kind string, key string, parent_key string, first_name string, last_name string, body string
"""

# Expected request latency, and target batch duration (the work repeated after an interruption).
_REQUEST_SECONDS = 0.25
_BATCH_SECONDS = 900


@dataclass(frozen=True)
class DeliveryPolicy:
    """Rate limit, batching and retry settings for a delivery.

    Attributes:
        requests_per_second: The service's rate limit, shared by all sender tasks.
        lanes: Number of concurrent sender tasks. Defaults to enough to saturate the rate limit.
        wave_size: Number of documents per batch, with receipts committed after each. Defaults to
            as many as the rate limit allows in 15 minutes.
        items_per_request: Maximum number of invoice items in one request.
        max_tries: Maximum number of attempts for a throttled request before the delivery gives up.
        retry_refused: Whether to resend previously refused documents.
    """

    requests_per_second: float = 0.1
    lanes: int | None = None
    wave_size: int | None = None
    items_per_request: int = 1_000
    max_tries: int = 5
    retry_refused: bool = False


def deliver_outbox(
    outbox: RunStore,
    journal: RunStore,
    service: Gateway | RecordedReplies,
    policy: DeliveryPolicy,
) -> DataFrame:
    """Send the documents committed to ``outbox`` that have no terminal status in ``journal``.

    Returns:
        The result of :func:`current_receipts`.
    """

    def finalize_delivery(attempt: Attempt) -> None:
        unsent = documents.join(_read_receipts(journal), ["kind", "key"], "left_anti")
        _append_receipts(
            attempt, unsent.select("kind", "key", F.lit(WAITING).alias("status"))
        )
        if current_receipts(journal).filter(F.col("status") == PENDING).isEmpty():
            run_count = F.lit(len(outbox.commits)).alias("runs")
            attempt.replace(
                _OFFERED_RUNS, journal.spark.range(1, numPartitions=1).select(run_count)
            )

    with short_lived_tables(outbox.spark) as materializer:
        runs_to_skip = 0 if policy.retry_refused else _count_offered_runs(journal)
        documents = materializer(
            build_outbox_documents(outbox, runs_to_skip, policy.items_per_request)
        )
        present_kinds = {
            row.kind for row in documents.select("kind").distinct().take(len(KINDS))
        }
        for parent_kind, kind in pairwise((None, *KINDS)):
            if kind in present_kinds:
                ready_documents = _filter_ready_documents(
                    documents, _read_receipts(journal), kind, parent_kind, policy
                )
                _send_in_batches(
                    ready_documents, journal, service, policy, materializer
                )
        if present_kinds:
            journal.run_once(f"close-{len(journal.commits) + 1}", finalize_delivery)
    return current_receipts(journal)


def current_receipts(journal: RunStore) -> DataFrame:
    """Return the latest receipt for each document.

    Its ``status`` is delivered, refused, pending a response, or waiting for a parent document.
    """
    latest = F.max_by(F.struct("status", "remote_id", "reason"), _VERSION_COLUMN).alias(
        "latest"
    )
    by_document = _read_receipts(journal).groupBy("kind", "key")
    return by_document.agg(latest).select("kind", "key", "latest.*")


def get_refused_invoices(journal: RunStore) -> DataFrame:
    """Return the ``invoice_number`` and the service's ``reason`` for currently refused invoices."""
    is_refused = (F.col("kind") == INVOICE) & (F.col("status") == REFUSED)
    refused = current_receipts(journal).filter(is_refused)
    return refused.select(F.col("key").alias("invoice_number"), "reason")


def _read_receipts(journal: RunStore) -> DataFrame:
    empty_df = create_empty_df(
        journal.spark, f"{_RECEIPT_SCHEMA}, reply_id bigint, {_VERSION_COLUMN} int"
    )
    return journal.read(RECEIPTS, base=empty_df)


def _append_receipts(attempt: Attempt, receipts: DataFrame) -> None:
    attempt.append(
        {RECEIPTS: receipts.withColumn(_VERSION_COLUMN, F.lit(attempt.number))}
    )


def _count_offered_runs(journal: RunStore) -> int:
    """Return the number of outbox runs that earlier deliveries have fully processed."""
    return (
        journal.read(_OFFERED_RUNS).first().runs
        if journal.segments(_OFFERED_RUNS)
        else 0
    )


def build_outbox_documents(
    outbox: RunStore, skip: int, items_per_request: int
) -> DataFrame:
    """Build the request documents for the runs after the first ``skip``, each with its parent key.

    Voided invoices are excluded.
    """

    def read_non_voided(table: str) -> DataFrame:
        df = outbox.read(table, skip=skip)
        return df.join(read_voided_numbers(outbox), "invoice_number", "left_anti")

    def to_documents(
        df: DataFrame, kind: str, key: Column, parent_key: Column
    ) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            key.alias("key"),
            parent_key.alias("parent_key"),
            *(name for name in PAYER_KEY if name in df.columns),
            F.to_json(F.struct(*df.columns)).alias("body"),
        )

    document_dfs = [create_empty_df(outbox.spark, _DOCUMENTS_SCHEMA)]
    if outbox.segments(GUEST_CONTACTS, skip):
        guests = outbox.read(GUEST_CONTACTS, skip=skip)
        document_dfs.append(
            to_documents(guests, CONTACT, F.col("contact_key"), F.lit(None))
        )
    if outbox.segments(INVOICES, skip):
        invoice_number = F.col("invoice_number")
        page = F.col("page")
        pages = (
            read_non_voided(ITEMS)
            .groupBy(
                invoice_number,
                F.ceil(F.col("position") / items_per_request).alias("page"),
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("position", *ITEM_COLUMNS))).alias(
                    "items"
                )
            )
        )
        first_pages = pages.filter(page == 1).drop("page")
        invoices = read_non_voided(INVOICES).join(first_pages, "invoice_number")
        page_key = F.concat_ws("/", invoice_number, page)
        document_dfs.append(
            to_documents(invoices, INVOICE, invoice_number, F.col("contact_key"))
        )
        document_dfs.append(
            to_documents(pages.filter(page > 1), ITEM_PAGE, page_key, invoice_number)
        )
    return union_by_name(document_dfs)


def _filter_ready_documents(
    documents: DataFrame,
    receipts: DataFrame,
    kind: str,
    parent_kind: str | None,
    policy: DeliveryPolicy,
) -> DataFrame:
    """Return the documents of ``kind`` still to be sent whose parent, if any, was delivered."""
    is_delivered = F.col("status") == DELIVERED
    is_terminal = is_delivered | (
        (F.col("status") == REFUSED) & (not policy.retry_refused)
    )
    terminal_receipts = receipts.filter(is_terminal)
    unsent = documents.filter(F.col("kind") == kind).join(
        terminal_receipts, ["kind", "key"], "left_anti"
    )
    parents = receipts.filter(is_delivered & (F.col("kind") == parent_kind))
    parents = parents.select("key", "remote_id").toDF("parent_key", "parent_id")
    # Most documents have no parent. Exclude them from the join to avoid skew on the null key.
    children = skew_lookup_join(
        unsent.dropna(subset="parent_key"), parents, ["parent_key"], "inner"
    )
    return union_by_name([unsent.filter(F.isnull("parent_key")), children]).drop(
        "parent_key"
    )


def _send_in_batches(
    documents: DataFrame,
    journal: RunStore,
    service: Gateway | RecordedReplies,
    policy: DeliveryPolicy,
    materializer: Materializer,
) -> None:
    def commit_receipts(receipts: DataFrame) -> None:
        journal.run_once(
            f"wave-{len(journal.commits) + 1}",
            partial(_append_receipts, receipts=receipts),
        )

    if isinstance(service, RecordedReplies):
        commit_receipts(
            service.receipts(
                materializer(documents.drop("body")), _read_receipts(journal)
            )
        )
        return
    rate_limit = policy.requests_per_second
    num_cores = journal.spark.sparkContext.defaultParallelism
    num_senders = policy.lanes or min(
        math.ceil(rate_limit * _REQUEST_SECONDS), num_cores
    )
    batch_size = policy.wave_size or math.ceil(rate_limit * _BATCH_SECONDS)
    queue = materializer(
        add_global_row_number(documents.select(*Document._fields), ["key"], "place")
    )
    sender = RateLimitedSender(service, num_senders / rate_limit, policy.max_tries)
    for offset in range(0, queue.count(), batch_size):
        batch = queue.filter(
            F.col("place").between(offset + 1, offset + batch_size)
        ).drop("place")
        commit_receipts(
            batch.repartition(num_senders, "key").mapInArrow(
                sender.send_all, _RECEIPT_SCHEMA
            )
        )
