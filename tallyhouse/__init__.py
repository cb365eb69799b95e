"""Billing and reconciliation of club charges on Apache Spark."""

from tallyhouse.config import Accounts, BillingConfig, ContactGroups, Wording
from tallyhouse.plans.billing import InputLocations, run_billing
from tallyhouse.runtime.session import build_session
from tallyhouse.storage.runs import RunStore

__all__ = [
    "Accounts",
    "BillingConfig",
    "ContactGroups",
    "InputLocations",
    "RunStore",
    "Wording",
    "build_session",
    "run_billing",
]
