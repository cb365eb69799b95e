"""Cache billing results that depend only on the inputs, for reuse across runs.

This module never reads an output directory. Each run rereads what earlier runs committed.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import ContactGroups
from tallyhouse.operators.charges import ChargeKind, Export
from tallyhouse.operators.invoices import last_invoice_sequence
from tallyhouse.operators.routing import build_billing_directory
from tallyhouse.runtime.scratch import Materializer, materialize, short_lived_tables
from tallyhouse.streaming.ledger_check import UnbilledRowFilter


class SharedResultCache:
    """Computes each result on first access and caches it for later runs.

    A cache hit requires the same DataFrame objects and settings. A table must be reloaded when
    its files change, and the reloaded DataFrame counts as a different input.
    """

    def __init__(self, materializer: Materializer = materialize):
        self._keep = materializer
        self._results: dict[tuple, Any] = {}

    def directory(
        self, roster: DataFrame, contacts: DataFrame, groups: ContactGroups
    ) -> DataFrame:
        """Return the materialized billing directory."""
        return self._once(
            ("directory", roster, contacts, groups),
            lambda: self._keep(build_billing_directory(roster, contacts, groups)),
        )

    def open_rows(self, export: Export, keys: Sequence[str]) -> DataFrame:
        """Return the unpaid rows of ``export`` absent from its ledger, parsed and materialized."""
        return self._once(
            ("open rows", export, *keys),
            lambda: self._keep(export.kind.open_rows(export.rows, export.ledger, keys)),
        )

    def ledger_check(
        self, kind: ChargeKind, ledger: DataFrame, keys: Sequence[str]
    ) -> UnbilledRowFilter:
        """Return the filter that checks streaming micro-batches against ``ledger``."""
        return self._once(
            ("ledger check", kind, ledger, *keys),
            lambda: UnbilledRowFilter(kind, ledger, keys),
        )

    def last_sequence(self, issued_invoices: DataFrame, year: int) -> int:
        """Return the highest invoice sequence number for ``year`` in the accounting snapshot."""
        return self._once(
            ("last sequence", issued_invoices, year),
            lambda: last_invoice_sequence(issued_invoices, year),
        )

    def holds(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` is one of the DataFrames in this cache."""
        return rows in list(self._results.values())

    def _once(self, key: tuple, compute: Callable[[], Any]) -> Any:
        if key not in self._results:
            self._results[key] = compute()
        return self._results[key]


@contextmanager
def shared_work(spark: SparkSession) -> Iterator[SharedResultCache]:
    """Yield a :class:`SharedResultCache` whose scratch tables are scoped to the ``with`` block."""
    with short_lived_tables(spark) as materializer:
        yield SharedResultCache(materializer)
