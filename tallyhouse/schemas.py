"""Schemas, column names and constants for the input tables."""

from collections.abc import Iterable

PAYER_KEY = ("first_name", "last_name")

# Payment status values exported by the booking system.
UNPAID = "Nicht gezahlt"
PAID = "Gezahlt"

# Invoice types: revenue invoices and credit notes.
REVENUE = "revenue"
CREDIT = "credit"

# Mappings from the booking system's CSV headers to column names, in export order.
PURCHASE_HEADERS = {
    "Vorname": "first_name",
    "Nachname": "last_name",
    "Kaufdatum": "purchased_at",
    "Getränk": "product",
    "Anzahl": "quantity_text",
    "Preis": "price_text",
    "Gezahlt": "paid_status",
    "Notiz": "note",
}
ROSTER_HEADERS = {
    "Vorname": "first_name",
    "Nachname": "last_name",
    "Geschlecht": "gender",
    "PLZ": "postcode_text",
    "Telefonnummer": "phone",
    "Handynummer": "mobile",
    "E-Mail": "email",
    "Straße": "street",
    "Ort": "city",
    "Zahlungsart": "payment_type",
    "IBAN": "iban",
    "BIC": "bic",
    "Mandatsreferenz": "mandate",
}
BOOKING_HEADERS = {
    "Datum": "booking_date",
    "Von": "start_text",
    "Bis": "end_text",
    "Spieler": "players",
    "Dauer": "duration",
    "Preis": "price_text",
    "Gezahlt": "paid_status",
    "Platz": "court",
}
OPTIONAL_COLUMNS = frozenset({"note"})

PURCHASE_COLUMNS = tuple(PURCHASE_HEADERS.values())
ROSTER_COLUMNS = tuple(ROSTER_HEADERS.values())
BOOKING_COLUMNS = tuple(BOOKING_HEADERS.values())
CONTACT_FIELDS = (
    "first_name",
    "last_name",
    "salutation",
    "street",
    "postcode",
    "city",
    "email",
    "iban",
    "payment_method",
    "group_ids",
)

# Columns that identify a purchase regardless of its payment status.
PURCHASE_IDENTITY = tuple(name for name in PURCHASE_COLUMNS if name != "paid_status")

PURCHASES_SCHEMA = ", ".join(f"{name} string" for name in PURCHASE_COLUMNS)
ROSTER_SCHEMA = ", ".join(f"{name} string" for name in ROSTER_COLUMNS)
BOOKINGS_SCHEMA = """
    booking_date date, start_text string, end_text string, players string, duration string,
    price_text string, paid_status string, court string
"""
CONTACTS_SCHEMA = """
    contact_id bigint, first_name string, last_name string, salutation string, street string,
    postcode string, city string, email string, iban string, payment_method int,
    group_ids array<string>
"""
CONTACT_FEED_SCHEMA = (
    "record_id bigint, contact_id bigint, fetched_at timestamp_ntz, payload string"
)
ISSUED_INVOICES_SCHEMA = """
    invoice_id bigint, invoice_number string, invoice_date date, contact_id bigint,
    total decimal(18,2), kind string, payment_label string,
    invoice_items array<struct<
        title: string, quantity: int, unit_price: decimal(18,2), billing_account: string
    >>
"""
EXPORT_FILES_SCHEMA = """
    file_id bigint, site string, file_name string, exported_at timestamp_ntz, file_bytes binary
"""
MATCH_REVIEWS_SCHEMA = """
    review_id bigint, reviewed_at timestamp_ntz, first_name string, last_name string,
    contact_id bigint, same_person boolean
"""
PRICE_LIST_SCHEMA = "product string, valid_from date, unit_price decimal(18,2)"
SERVICE_REPLIES_SCHEMA = """
    reply_id bigint, kind string, first_name string, last_name string, status_code int,
    detail string
"""

TABLE_SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "purchase_ledger": PURCHASES_SCHEMA,
    "court_bookings": BOOKINGS_SCHEMA,
    "booking_ledger": BOOKINGS_SCHEMA,
    "roster": ROSTER_SCHEMA,
    "contacts": CONTACTS_SCHEMA,
    "contact_feed": CONTACT_FEED_SCHEMA,
    "issued_invoices": ISSUED_INVOICES_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
    "match_reviews": MATCH_REVIEWS_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
    "service_replies": SERVICE_REPLIES_SCHEMA,
}


class InputError(ValueError):
    """Raised when a required input is missing or has the wrong columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise :class:`InputError` listing any ``required`` columns missing from ``columns``."""
    columns = set(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(f"{source_name} lacks required columns: {', '.join(missing)}")


def get_required_columns(columns: Iterable[str]) -> list[str]:
    """Return the subset of ``columns`` that an export must include."""
    return [name for name in columns if name not in OPTIONAL_COLUMNS]


def get_required_headers(headers: dict[str, str]) -> list[str]:
    """Return the subset of ``headers`` that a CSV file must include."""
    return [header for header, name in headers.items() if name not in OPTIONAL_COLUMNS]
