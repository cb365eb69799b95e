"""Configuration and dataset helpers shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import BillingConfig
from tallyhouse.operators.charges import DRINKS, FEES, Export
from tallyhouse.operators.routing import build_billing_directory, route_payers
from tallyhouse.operators.statements import payer_amounts
from tallyhouse.plans.billing import BillingInputs
from tallyhouse.runtime.scratch import scratch_folder
from tallyhouse.sources.tables import Tables
from tallyhouse.storage.runs import RunStore

BILLING_DATE = date(2024, 12, 6)
CONFIG = BillingConfig(invoice_date=BILLING_DATE, completion_date=BILLING_DATE)


def new_store(spark: SparkSession) -> RunStore:
    """Create an empty run store in a new scratch directory."""
    return RunStore(spark, scratch_folder(spark, "runs"))


class ClubDataset(Tables):
    """The tables in a data directory, plus the derived views used by most queries."""

    @property
    def drinks(self) -> Export:
        """The drinks export with its ledger."""
        return Export(DRINKS, self.purchases, self.purchase_ledger)

    @property
    def fees(self) -> Export:
        """The court bookings export with its ledger."""
        return Export(FEES, self.court_bookings, self.booking_ledger)

    @property
    def drink_charges(self) -> DataFrame:
        """The valid purchases that are unpaid and not yet billed."""
        return DRINKS.charges(self.purchases, self.purchase_ledger)

    @property
    def fee_charges(self) -> DataFrame:
        """The valid bookings that are unpaid and not yet billed."""
        return FEES.charges(self.court_bookings, self.booking_ledger)

    @property
    def directory(self) -> DataFrame:
        """The lookup table that maps payer names to billing routes and contacts."""
        return build_billing_directory(self.roster, self.contacts)

    @property
    def routed_payers(self) -> DataFrame:
        """The payers with open drink charges, with their amount due and billing route."""
        return route_payers(payer_amounts(self.drink_charges), self.directory)

    def billing_inputs(self, *exports: Export) -> BillingInputs:
        """Build the inputs for a billing run over ``exports``."""
        return BillingInputs(exports, self.roster, self.contacts, self.issued_invoices)
