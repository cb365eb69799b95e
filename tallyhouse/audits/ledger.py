"""Audits that reconcile the purchase ledger with the export and the issued invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.skew import get_hot_keys_from_counts, skew_lookup_join
from tallyhouse.config import DEFAULT_ACCOUNTS, Accounts
from tallyhouse.functions.numbers import to_money, sum_money
from tallyhouse.functions.text import exact_column
from tallyhouse.functions.times import month_start, format_month
from tallyhouse.operators.charges import DRINKS
from tallyhouse.operators.filters import filter_unpaid, is_paid, is_unpaid
from tallyhouse.operators.invoices import get_revenue_items
from tallyhouse.operators.ledger import (
    ROW_KEY,
    filter_matchable_ledger_rows,
    deduplicate_ledger,
    distinct_keys,
    join_on_key,
    mark_billed,
    open_rows,
    row_key,
    semi_join_on_key,
    text_key,
)
from tallyhouse.operators.purchases import (
    parse_prices,
    parse_purchase_dates,
    parse_purchases,
    parse_quantities,
    get_valid_purchases,
)
from tallyhouse.operators.routing import is_billable
from tallyhouse.operators.statements import PAYER_DAY_KEY, date_range, payer_amounts
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import PAYER_KEY

_SALE_KEY = (*PAYER_KEY, "purchased_at", "product")

# Strings that DataFrame libraries parse as null.
_NULL_PLACEHOLDERS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)


def _get_non_status_columns(purchases: DataFrame) -> list[str]:
    return [name for name in purchases.columns if name != "paid_status"]


def _get_billable_contacts(directory: DataFrame) -> DataFrame:
    return directory.filter(is_billable()).select(*PAYER_KEY, "contact_id")


def _get_invoiced_drinks(invoices: DataFrame, accounts: Accounts) -> DataFrame:
    """Return the invoiced drinks items that have a contact ID and a service date."""
    items = get_revenue_items(invoices).filter(
        F.col("billing_account") == accounts.drinks
    )
    return items.dropna(subset=["contact_id", "service_date"])


def reconcile_purchases(
    purchases: DataFrame, ledger: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compute monthly control totals, assigning each exported row exactly one ``outcome``."""
    non_charge_outcome = (
        F.when(~F.coalesce(is_unpaid(), F.lit(False)), "not_due")
        .when(F.col("in_ledger"), "already_billed")
        .when(F.isnotnull("reason"), "invalid")
    )
    classified = parse_purchases(mark_billed(purchases, ledger)).withColumn(
        "outcome", non_charge_outcome
    )
    # Only charges need the payer key. Nulling it collapses other rows into a few groups per month.
    payer_cols = [
        F.when(F.isnull("outcome"), F.col(name)).alias(name) for name in PAYER_KEY
    ]
    subtotals = classified.groupBy(
        *payer_cols, month_start("purchase_date").alias("month"), "outcome"
    ).agg(
        F.count("*").alias("rows"),
        F.sum("price").alias("amount"),
        F.count("price").alias("priced"),
    )
    routed = skew_lookup_join(subtotals, _get_billable_contacts(directory), PAYER_KEY)
    outcome = F.coalesce(
        "outcome", F.when(F.isnull("contact_id"), "held").otherwise("billable")
    )
    month = F.coalesce(format_month("month"), F.lit("unknown"))
    return routed.groupBy(month.alias("month"), outcome.alias("outcome")).agg(
        F.sum("rows").alias("row_count"),
        sum_money("amount").alias("amount"),
        F.sum(F.col("rows") - F.col("priced")).alias("unpriced_rows"),
    )


def reconcile_ledger_to_invoices(
    ledger: DataFrame,
    directory: DataFrame,
    invoices: DataFrame,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Return mismatches between the ledger and the invoiced drinks items, by contact and day.

    A duplicate ledger row may be a repeat purchase or a duplicate write, so any invoiced amount
    between ``ledger_once`` (the deduplicated sum) and ``ledger_all`` (the full sum) is a match.
    """
    daily_totals = (
        get_valid_purchases(deduplicate_ledger(ledger))
        .groupBy(*PAYER_KEY, F.col("purchase_date").alias("service_date"))
        .agg(
            sum_money("price").alias("ledger_once"),
            sum_money(F.col("price") * F.col("copies")).alias("ledger_all"),
        )
    )
    ledger_totals = daily_totals.join(
        _get_billable_contacts(directory), list(PAYER_KEY)
    )
    invoice_totals = (
        _get_invoiced_drinks(invoices, accounts)
        .dropna(subset="amount")
        .groupBy("contact_id", "service_date")
        .agg(sum_money("amount").alias("invoiced"))
    )
    bounds = ("ledger_once", "ledger_all")
    finding = (
        F.when(F.isnull("invoiced"), "not_invoiced")
        .when(F.isnull("ledger_once"), "not_in_ledger")
        .when(
            ~F.col("invoiced").between(F.least(*bounds), F.greatest(*bounds)),
            "amount_differs",
        )
    )
    return (
        ledger_totals.join(invoice_totals, ["contact_id", "service_date"], "full")
        .select(
            "contact_id", "service_date", finding.alias("finding"), *bounds, "invoiced"
        )
        .dropna(subset="finding")
    )


def invoiced_but_still_open(
    purchases: DataFrame,
    ledger: DataFrame,
    directory: DataFrame,
    invoices: DataFrame,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Return each payer's open purchase days that are invoiced but missing from the ledger.

    This happens when a run stops before saving the ledger. A late-arriving purchase on a day that
    is already in the ledger is still owed and isn't reported.
    """
    open_days = (
        DRINKS.charges(purchases, ledger)
        .groupBy(*PAYER_DAY_KEY)
        .agg(sum_money("price").alias("open_amount"))
    )
    invoiced_days = (
        _get_invoiced_drinks(invoices, accounts)
        .groupBy("contact_id", F.col("service_date").alias("purchase_date"))
        .agg(
            sum_money("amount").alias("invoiced"),
            F.min("invoice_id").alias("invoice_id"),
        )
    )
    ledger_days = parse_purchase_dates(ledger).select(*PAYER_DAY_KEY).distinct()
    return (
        skew_lookup_join(open_days, ledger_days, PAYER_DAY_KEY, "left_anti")
        .join(_get_billable_contacts(directory), list(PAYER_KEY))
        .join(invoiced_days, ["contact_id", "purchase_date"])
        .select(*PAYER_DAY_KEY, "contact_id", "open_amount", "invoiced", "invoice_id")
    )


def paid_after_billing(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return possible double payments: purchases invoiced while unpaid and now marked as paid."""
    join_key = row_key(*_get_non_status_columns(purchases))
    billed_and_paid = semi_join_on_key(
        purchases.filter(is_paid()), filter_unpaid(ledger), join_key
    )
    return parse_quantities(parse_prices(billed_and_paid)).select(
        *_SALE_KEY, "quantity", "price"
    )


def changed_after_billing(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return billed purchases that no longer appear in the export under any payment status.

    A purchase is ``edited`` if it was replaced by open purchases with the same payer, time and
    product, which would be billed again. Otherwise it is ``deleted`` and needs a credit.
    """
    differences = materialize(_get_open_and_missing_purchases(purchases, ledger))
    replacements = (
        differences.filter(F.isnull("gone"))
        .groupBy("sale")
        .agg(F.sum("unpaid").alias("successors"), F.max("new_price").alias("new_price"))
    )
    missing = differences.filter(F.isnotnull("gone"))
    billed = missing.select(
        "sale", *(f"gone.{name}" for name in (*_SALE_KEY, "note", "price_text"))
    )
    return skew_lookup_join(parse_prices(billed), replacements, ["sale"]).select(
        *_SALE_KEY,
        "note",
        F.when(F.isnull("successors"), "deleted").otherwise("edited").alias("change"),
        F.coalesce("successors", F.lit(0)).alias("successors"),
        F.col("price").alias("billed_price"),
        "new_price",
    )


def _get_open_and_missing_purchases(
    purchases: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return open purchases and ledger rows missing from the export, keyed by ``sale``.

    ``gone`` holds a missing ledger row and ``unpaid`` counts an open purchase's unpaid copies.
    Each table is scanned once, and duplicates are aggregated before the shuffle.
    """
    compare_cols = _get_non_status_columns(purchases)
    keys = row_key(*compare_cols), row_key(*_SALE_KEY).alias("sale")
    exported = parse_prices(purchases.select(*keys, "paid_status", "price_text"))
    exported = exported.groupBy(ROW_KEY, "sale").agg(
        F.count_if(is_unpaid()).alias("unpaid"),
        F.max(F.when(is_unpaid(), F.col("price"))).alias("new_price"),
    )
    min_row = F.min(F.struct(*map(exact_column, compare_cols)))
    billed = (
        filter_matchable_ledger_rows(ledger, purchases.columns)
        .groupBy(*keys)
        .agg(min_row.alias("gone"))
    )
    is_open = F.isnull("gone") & (F.col("unpaid") > 0)
    joined = exported.join(billed, [ROW_KEY, "sale"], "full")
    return joined.filter(is_open | F.isnull("unpaid")).drop(ROW_KEY)


def masked_repeat_purchases(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return groups of identical unpaid purchases that outnumber their matching ledger rows.

    A single matching ledger row marks the whole group as billed, hiding the extra purchases.
    """
    join_key = row_key(*purchases.columns)
    unpaid = filter_unpaid(purchases).select("*", join_key)
    tagged_keys = unpaid.select(ROW_KEY, F.lit(True).alias("is_export")).union(
        filter_unpaid(ledger).select(join_key, F.lit(False))
    )
    counts = tagged_keys.groupBy(ROW_KEY).agg(
        F.count_if("is_export").alias("export_copies"),
        F.count_if(~F.col("is_export")).alias("ledger_copies"),
    )
    excess_count = F.col("export_copies") - F.col("ledger_copies")
    # Count keys only, then materialize the few affected ones so they can be broadcast to fetch
    # the remaining columns.
    masked = materialize(
        counts.filter((F.col("ledger_copies") > 0) & (excess_count > 0))
    )
    skewed_keys = get_hot_keys_from_counts(masked, "export_copies", ROW_KEY)
    duplicate_groups = (
        get_valid_purchases(
            skew_lookup_join(unpaid, masked, [ROW_KEY], "inner", salted=skewed_keys)
        )
        .groupBy(*masked.columns, "purchase_time", "price")
        .agg(*(F.min(name).alias(name) for name in (*PAYER_KEY, "product")))
    )
    return duplicate_groups.select(
        *PAYER_KEY,
        "purchase_time",
        "product",
        "price",
        "export_copies",
        "ledger_copies",
        to_money(F.col("price") * excess_count).alias("masked_amount"),
    )


def ledger_number_drift(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sum, per payer, what a raw string comparison would rebill due to number format changes."""
    join_key = row_key(*purchases.columns)
    raw_key = text_key(*purchases.columns)
    ledger_keys = (
        filter_unpaid(ledger)
        .groupBy(join_key)
        .agg(F.collect_set(raw_key).alias("spellings"))
    )
    matched = join_on_key(filter_unpaid(purchases), ledger_keys, join_key, "inner")
    reformatted = matched.filter(~F.array_contains("spellings", raw_key))
    return payer_amounts(get_valid_purchases(reformatted), *date_range("purchase_date"))


def blanked_placeholders(purchases: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return open purchases containing a null placeholder like ``NA``, with a ``was_billed`` flag.

    DataFrame libraries write these placeholders back as empty fields, so a ledger saved by one no
    longer matches those purchases. Run this check before the first run on an imported ledger.
    """
    is_placeholder = {
        name: exact_column(name).isin(*_NULL_PLACEHOLDERS) for name in purchases.columns
    }
    candidates = purchases.filter(
        F.array_contains(F.array(*is_placeholder.values()), True)
    )
    nulled_cols = {
        name: F.when(~condition, exact_column(name))
        for name, condition in is_placeholder.items()
    }
    normalised = (
        open_rows(candidates, ledger)
        .withColumn("_raw", F.struct("*"))
        .withColumns(nulled_cols)
    )
    join_key = row_key(*purchases.columns)
    billed_keys = distinct_keys(filter_unpaid(ledger), join_key).withColumn(
        "was_billed", F.lit(True)
    )
    flagged = join_on_key(materialize(normalised), billed_keys, join_key, "left")
    return flagged.select("_raw.*", "was_billed").fillna({"was_billed": False})
