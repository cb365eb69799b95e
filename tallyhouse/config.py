"""Billing run configuration. Nothing depends on the system clock, so runs are reproducible."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Accounts:
    """Accounts that payments and revenue are posted to.

    ``main`` is the bank account that invoices are paid into; ``None`` leaves the choice to the
    accounting service. The others are the revenue accounts for the two invoice item types.
    """

    main: int | None = 1
    drinks: str = "drinks"
    guests: str = "guests"


@dataclass(frozen=True)
class ContactGroups:
    """The accounting service's IDs for the contact groups used in billing."""

    member: str = "member"
    guest: str = "guest"
    company: str = "company"


@dataclass(frozen=True)
class Wording:
    """Text templates for invoice items. Placeholders in braces are filled in for each item."""

    drinks_title: str = (
        "Getränkebuchung am {day}, Anzahl Getränke: {units} aus Listenposten: {products}"
    )
    paper_tally_note: str = (
        "Abrechnung laut ausliegender Getränkeliste - Buchungstag als Abrechnungstag gesetzt"
    )
    price_list_note: str = "Preise siehe Preisliste"
    fee_title: str = "Gastspielerposten am {label}, Dauer: {duration}"
    fee_note: str = "Informationen Gästenutzung"
    double_billed_title: str = "Doppelt berechnet: {title}"
    withdrawn_title: str = "Nicht mehr offen: {product} am {day}"
    credit_note: str = "Gutschrift zu einer früheren Rechnung"


DEFAULT_ACCOUNTS = Accounts()
DEFAULT_GROUPS = ContactGroups()


@dataclass(frozen=True)
class BillingConfig:
    """Settings that control which charges a run bills and the content of its invoices.

    Attributes:
        invoice_date: Date printed on the invoices. Its year selects the invoice number series.
        completion_date: Date on which paper tallies were entered. Items with this date get the
            paper tally note; it is not used as a filter.
        bill_through: Optional inclusive cutoff date. Later charges are deferred to a future run.
        onboard_guests: Whether to create a guest contact and an invoice for payers missing from
            the accounting service.
        ledger_keys: Join keys for matching ``purchases`` or ``court_bookings`` to their ledger.
            An export with no entry is matched on all of its columns.
        contact_link_prefix: Prefix added to a contact ID to link an invoice to its contact.
    """

    invoice_date: date
    completion_date: date
    bill_through: date | None = None
    onboard_guests: bool = False
    ledger_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    contact_link_prefix: str = "contacts/"
    accounts: Accounts = DEFAULT_ACCOUNTS
    groups: ContactGroups = DEFAULT_GROUPS
    wording: Wording = Wording()
