"""Individual billing steps with inputs and outputs side by side, for tracing a result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.invoice_numbers import sequence_of
from tallyhouse.functions.payments import METHODS_BY_PAYMENT_TYPE, OTHER
from tallyhouse.operators import (
    bookings,
    contacts,
    filters,
    guests,
    invoices,
    items,
    ledger,
    purchases,
    roster,
    routing,
    statements,
)
from tallyhouse.operators.charges import DRINKS, FEES
from tallyhouse.operators.statements import PAYER_DAY_KEY
from tallyhouse.plans.billing import draft_next_run
from tallyhouse.plans.drafting import INVOICES
from tallyhouse.queries.common import BILLING_DATE, CONFIG, ClubDataset, new_store
from tallyhouse.schemas import PAYER_KEY, PURCHASE_COLUMNS


def filter_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases whose status exactly matches the unpaid status."""
    return filters.filter_unpaid(ClubDataset(spark, data_dir).purchases)


def align_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with normalized join keys: plain numbers take their shortest form."""
    return ledger.normalize_join_keys(
        ClubDataset(spark, data_dir).purchase_ledger, PURCHASE_COLUMNS
    )


def drop_already_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpaid court bookings that are not in the booking ledger."""
    dataset = ClubDataset(spark, data_dir)
    unpaid_df = filters.filter_unpaid(dataset.court_bookings)
    return ledger.drop_already_billed(unpaid_df, dataset.booking_ledger)


def rows_of_billed_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bookings that the next guest fee run would append to the booking ledger."""
    dataset = ClubDataset(spark, data_dir)
    return FEES.ledger_rows(dataset.fee_charges, dataset.directory)


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw time string with its parsed timestamp and date."""
    parsed_df = purchases.parse_purchase_dates(ClubDataset(spark, data_dir).purchases)
    return parsed_df.select(
        *PAYER_KEY, "purchased_at", "purchase_time", "purchase_date"
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw and parsed price."""
    parsed_df = purchases.parse_prices(ClubDataset(spark, data_dir).purchases)
    return parsed_df.select(*PAYER_KEY, "price_text", "price")


def parse_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's raw and parsed quantity."""
    parsed_df = purchases.parse_quantities(ClubDataset(spark, data_dir).purchases)
    return parsed_df.select(*PAYER_KEY, "quantity_text", "quantity")


def order_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all open purchases in ascending date order."""
    return statements.order_purchases(ClubDataset(spark, data_dir).drink_charges)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open purchases by payer and day."""
    return statements.daily_totals(ClubDataset(spark, data_dir).drink_charges).drop(
        "products"
    )


def list_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct products in open purchases by payer and day."""
    daily_df = statements.daily_totals(ClubDataset(spark, data_dir).drink_charges)
    return statements.list_distinct_products(daily_df).select(
        *PAYER_DAY_KEY, "products"
    )


def describe_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line item description for each payer and day with open purchases."""
    daily_df = statements.daily_totals(ClubDataset(spark, data_dir).drink_charges)
    return items.describe_items(daily_df, CONFIG).select(*PAYER_DAY_KEY, "description")


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount and line item count that each payer's drinks invoice would have."""
    return DRINKS.totals(ClubDataset(spark, data_dir).drink_charges)


def guest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum unbilled guest fees by host."""
    return statements.guest_totals(ClubDataset(spark, data_dir).fee_charges)


def parse_booking_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's raw and parsed start and end times."""
    parsed_df = bookings.parse_booking_times(
        ClubDataset(spark, data_dir).court_bookings
    )
    return parsed_df.select("court", "start_text", "end_text", "start_time", "end_time")


def label_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice label for each booking."""
    parsed_df = bookings.parse_booking_times(
        ClubDataset(spark, data_dir).court_bookings
    )
    return bookings.label_bookings(parsed_df).select(
        "court", "booking_date", "start_text", "label"
    )


def split_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each player list into the payer and the second player."""
    participants_df = bookings.split_participants(
        ClubDataset(spark, data_dir).court_bookings
    )
    return participants_df.select("players", "payer", "non_payer")


def split_payer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct payer name into first and last name."""
    participants_df = bookings.split_participants(
        ClubDataset(spark, data_dir).court_bookings
    )
    return bookings.split_payer_names(participants_df.select("payer").distinct())


def derive_salutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salutation derived from each roster row's gender."""
    roster_df = roster.derive_salutations(ClubDataset(spark, data_dir).roster)
    return roster_df.select(*PAYER_KEY, "gender", "salutation")


def normalize_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized postcode used to match each roster row."""
    roster_df = roster.normalize_postcodes(ClubDataset(spark, data_dir).roster)
    return roster_df.select(*PAYER_KEY, "postcode_text", "postcode")


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's phone numbers with spaces and slashes removed."""
    return roster.normalize_phones(ClubDataset(spark, data_dir).roster).select(
        *PAYER_KEY, "phone", "mobile"
    )


def fill_optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with nulls in optional accounting fields replaced by empty strings."""
    return roster.fill_optional_fields(
        roster.normalize_postcodes(ClubDataset(spark, data_dir).roster)
    )


def code_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each roster row's payment type to its accounting payment method code."""
    roster_df = ClubDataset(spark, data_dir).roster
    encoded_df = roster.encode_payment_methods(
        roster_df, METHODS_BY_PAYMENT_TYPE, default=OTHER
    )
    return encoded_df.select(*PAYER_KEY, "payment_type", "payment_method")


def join_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hosts who owe guest fees to the roster by name."""
    dataset = ClubDataset(spark, data_dir)
    return routing.join_roster(
        statements.payer_amounts(dataset.fee_charges), dataset.roster
    )


def match_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hosts who owe guest fees to all matching contacts via the roster."""
    return routing.match_contacts(
        join_roster(spark, data_dir), ClubDataset(spark, data_dir).contacts
    )


def guest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest contacts that must be created to bill the open guest fees."""
    dataset = ClubDataset(spark, data_dir)
    hosts_df = routing.route_payers(
        statements.payer_amounts(dataset.fee_charges), dataset.directory
    )
    return guests.guest_contacts(hosts_df, dataset.roster)


def exclude_contact_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts that are not in the company group."""
    return contacts.exclude_contact_group(
        ClubDataset(spark, data_dir).contacts, CONFIG.groups.company
    )


def flatten_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full contact record with its match postcode, payment label and postal address."""
    return contacts.flatten_contacts(ClubDataset(spark, data_dir).contacts)


def label_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice label for each contact's payment method."""
    labelled_df = contacts.label_payment_methods(ClubDataset(spark, data_dir).contacts)
    return labelled_df.select("contact_id", "payment_method", "payment_label")


def format_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's postal address as formatted on invoices."""
    receivers_df = contacts.format_receivers(ClubDataset(spark, data_dir).contacts)
    return receivers_df.select("contact_id", "receiver")


def filter_invoice_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing year's invoices with the sequences that determine the next number."""
    issued_df = invoices.filter_invoice_year(
        ClubDataset(spark, data_dir).issued_invoices, BILLING_DATE.year
    )
    sequence = sequence_of(F.col("invoice_number")).alias("sequence")
    return issued_df.select("invoice_id", "invoice_number", "invoice_date", sequence)


def number_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number that each billable payer's next drinks invoice would be assigned."""
    dataset = ClubDataset(spark, data_dir)
    year = BILLING_DATE.year
    billable_df = dataset.routed_payers.filter(routing.is_billable()).select(*PAYER_KEY)
    last_sequence = invoices.last_invoice_sequence(dataset.issued_invoices, year)
    return invoices.number_invoices(billable_df, year, last_sequence)


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next drinks invoices with all their fields, as accounting would receive them."""
    dataset = ClubDataset(spark, data_dir)
    return draft_next_run(
        new_store(spark), dataset.billing_inputs(dataset.drinks), CONFIG
    )[INVOICES]
