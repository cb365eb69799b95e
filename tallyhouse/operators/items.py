"""Build invoice items: one per payer and day for drinks, and one per booking for guest fees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import BillingConfig
from tallyhouse.functions.numbers import to_money
from tallyhouse.functions.text import fill_template
from tallyhouse.functions.times import format_date
from tallyhouse.operators.line_numbers import number_charges
from tallyhouse.operators.statements import daily_totals, list_distinct_products
from tallyhouse.schemas import PAYER_KEY

ITEM_COLUMNS = (
    "title",
    "quantity",
    "unit_price",
    "description",
    "tax_rate",
    "tax_name",
    "billing_account",
)

# The club charges no tax, and the accounting service expects a single space as that rate's name.
_TAX_RATE = 0
_TAX_NAME = " "


def single_unit_item(
    title: Column, amount: Column, description: Column, account: Column | str
) -> list[Column]:
    """Return the columns of an invoice item with quantity 1 and unit price ``amount``."""
    return [
        title.alias("title"),
        F.lit(1).alias("quantity"),
        amount.alias("unit_price"),
        description.alias("description"),
        to_money(F.lit(_TAX_RATE)).alias("tax_rate"),
        F.lit(_TAX_NAME).alias("tax_name"),
        F.lit(account).alias("billing_account"),
    ]


def describe_items(daily_df: DataFrame, config: BillingConfig) -> DataFrame:
    """Add ``description`` to distinguish manually entered paper tallies from regular purchases."""
    is_tally_day = F.col("purchase_date") == F.lit(config.completion_date)
    note = F.when(is_tally_day, config.wording.paper_tally_note)
    return daily_df.withColumn(
        "description", note.otherwise(config.wording.price_list_note)
    )


def purchase_items(charges: DataFrame, config: BillingConfig) -> DataFrame:
    """Build one item per payer and purchase date, with ``position`` in ascending date order.

    Charges are aggregated before numbering, so a payer's window has at most one row per day.
    """
    daily_df = describe_items(list_distinct_products(daily_totals(charges)), config)
    position = F.row_number().over(
        Window.partitionBy(*PAYER_KEY).orderBy("purchase_date")
    )
    title = fill_template(
        config.wording.drinks_title,
        day=format_date("purchase_date"),
        units=F.col("units"),
        products=F.col("products"),
    )
    return daily_df.withColumn("position", position).select(
        *PAYER_KEY,
        "purchase_date",
        "position",
        *single_unit_item(
            title, F.col("amount"), F.col("description"), config.accounts.drinks
        ),
    )


def guest_items(fees: DataFrame, config: BillingConfig) -> DataFrame:
    """Build one item per booking, with ``position`` ordered by date, title and fee per payer."""
    title = fill_template(
        config.wording.fee_title, label=F.col("label"), duration=F.col("duration")
    )
    numbered_df = number_charges(
        fees.withColumn("title", title), "booking_date", ["title"]
    )
    note = F.lit(config.wording.fee_note)
    return numbered_df.select(
        *PAYER_KEY,
        F.col("line_no").cast("int").alias("position"),
        "booking_date",
        *single_unit_item(F.col("title"), F.col("price"), note, config.accounts.guests),
    )
