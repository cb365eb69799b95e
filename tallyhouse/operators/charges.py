"""Common interface for the club's two charge types: drinks and guest fees."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.config import BillingConfig
from tallyhouse.operators import bookings, purchases
from tallyhouse.operators.filters import filter_invalid, filter_valid
from tallyhouse.operators.items import guest_items, purchase_items
from tallyhouse.operators.ledger import open_rows, filter_by_billed_payers
from tallyhouse.operators.routing import is_billable
from tallyhouse.operators.statements import payer_amounts
from tallyhouse.schemas import (
    BOOKING_COLUMNS,
    PAYER_KEY,
    PURCHASE_COLUMNS,
    InputError,
    get_required_columns,
    require_columns,
)


@dataclass(frozen=True)
class ChargeKind:
    """Defines how an export is transformed into charges, invoice items, ledger rows and rejects.

    Attributes:
        name: Name of the charge type.
        export_table: Name of the export table.
        ledger_table: Name of the ledger table, used for both a run's input and its output.
        export_columns: Raw columns of the export.
        parsed_columns: Columns added by ``parse``.
        day: Name of the charge date column.
        parse: Parses and validates raw rows.
        items: Converts charges into numbered invoice items for each payer.
        items_per: Column used to group charges into items, or ``None`` for one item per charge.
        reject_details: Raw columns included in rejects to help locate the source row.
    """

    name: str
    export_table: str
    ledger_table: str
    export_columns: tuple[str, ...]
    parsed_columns: tuple[str, ...]
    day: str
    parse: Callable[[DataFrame], DataFrame]
    items: Callable[[DataFrame, BillingConfig], DataFrame]
    items_per: str | None = None
    reject_details: tuple[str, ...] = ()

    def open_rows(
        self,
        export: DataFrame,
        ledger: DataFrame,
        join_keys: Sequence[str] | None = None,
    ) -> DataFrame:
        """Parse and return the unpaid, unbilled rows of ``export``, including invalid ones."""
        require_columns(
            export.columns,
            get_required_columns(self.export_columns),
            f"the {self.name} export",
        )
        if reserved := [
            name for name in export.columns if name.lower() in self.parsed_columns
        ]:
            raise InputError(
                f"the {self.name} export uses reserved names: {', '.join(reserved)}"
            )
        return self.parse(open_rows(export, ledger, join_keys))

    def charges(self, export: DataFrame, ledger: DataFrame) -> DataFrame:
        """Return the outstanding charges, i.e. the valid open rows of ``export``."""
        return filter_valid(self.open_rows(export, ledger))

    def due(self, parsed: DataFrame, config: BillingConfig) -> DataFrame:
        """Drop rows after the billing cutoff, if set. Keep null dates so they can be rejected."""
        if config.bill_through is None:
            return parsed
        return parsed.filter(
            F.isnull(self.day) | (F.col(self.day) <= F.lit(config.bill_through))
        )

    def totals(self, charges: DataFrame) -> DataFrame:
        """Aggregate the total ``amount``, charge count and item count per payer."""
        item_count = (
            F.count_distinct(self.items_per) if self.items_per else F.count("*")
        )
        return payer_amounts(charges, item_count.alias("item_count"))

    def ledger_rows(self, charges: DataFrame, routed_payers: DataFrame) -> DataFrame:
        """Return billable payers' charges in the raw schema used by the ledger."""
        billed = filter_by_billed_payers(charges, routed_payers.filter(is_billable()))
        return billed.drop(*self.parsed_columns)

    def rejects(self, parsed: DataFrame, routed_payers: DataFrame) -> DataFrame:
        """Return invalid open rows and unbillable payers, each with its rejection reason."""
        rejected_rows = filter_invalid(parsed).select(
            F.lit("row").alias("level"),
            *PAYER_KEY,
            *self.reject_details,
            "reason",
            F.col("price").alias("amount"),
            F.lit(1).cast("bigint").alias("row_count"),
        )
        rejected_payers = routed_payers.filter(~is_billable()).select(
            F.lit("payer").alias("level"),
            *PAYER_KEY,
            F.col("route").alias("reason"),
            "amount",
            "row_count",
        )
        return union_by_name([rejected_rows, rejected_payers]).withColumn(
            "source", F.lit(self.name)
        )


@dataclass(frozen=True)
class Export:
    """Raw export rows for one charge type, with the ledger of previously billed rows."""

    kind: ChargeKind
    rows: DataFrame
    ledger: DataFrame

    def ledger_keys(self, config: BillingConfig) -> Sequence[str]:
        """Return the join keys for the export and ledger, validating that both contain them."""
        join_keys = config.ledger_keys.get(self.kind.export_table) or self.rows.columns
        require_columns(self.rows.columns, join_keys, self.kind.export_table)
        require_columns(self.ledger.columns, join_keys, self.kind.ledger_table)
        return join_keys


DRINKS = ChargeKind(
    name="drinks",
    export_table="purchases",
    ledger_table="purchase_ledger",
    export_columns=PURCHASE_COLUMNS,
    parsed_columns=purchases.PARSED_COLUMNS,
    day="purchase_date",
    parse=purchases.parse_purchases,
    items=purchase_items,
    items_per="purchase_date",
)
FEES = ChargeKind(
    name="fees",
    export_table="court_bookings",
    ledger_table="booking_ledger",
    export_columns=BOOKING_COLUMNS,
    parsed_columns=bookings.PARSED_COLUMNS,
    day="booking_date",
    parse=bookings.parse_bookings,
    items=guest_items,
    reject_details=("players",),
)
