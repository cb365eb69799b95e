"""Filter micro-batches against a static ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.charges import ChargeKind
from tallyhouse.operators.filters import filter_unpaid
from tallyhouse.operators.ledger import (
    filter_matchable_ledger_rows,
    distinct_keys,
    drop_known_rows,
    row_key,
)
from tallyhouse.runtime.scratch import materialize


class UnbilledRowFilter:
    """Selects the unbilled rows of each batch. The ledger's row keys are materialized only once."""

    def __init__(self, kind: ChargeKind, ledger: DataFrame, keys: Sequence[str]):
        self._kind = kind
        self._keys = keys
        self._billed = materialize(
            distinct_keys(filter_matchable_ledger_rows(ledger, keys), row_key(*keys))
        )

    def open_rows(self, batch_df: DataFrame) -> DataFrame:
        """Parse and return the unpaid rows of ``batch_df`` that are not in the ledger."""
        unbilled_df = drop_known_rows(filter_unpaid(batch_df), self._billed, self._keys)
        return self._kind.parse(unbilled_df)
