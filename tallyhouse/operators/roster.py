"""Clean and normalize the booking system's roster for the accounting service."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.payments import (
    METHODS_BY_PAYMENT_TYPE,
    OTHER,
    TRANSFER,
    to_payment_code,
)
from tallyhouse.functions.people import MS, clean_phone, clean_postcode, salutation
from tallyhouse.schemas import PAYER_KEY

# The accounting service accepts empty strings for these, since invoices can still be emailed.
_OPTIONAL_FIELDS = [
    "postcode",
    "phone",
    "mobile",
    "street",
    "city",
    "iban",
    "bic",
    "mandate",
]


def derive_salutations(roster: DataFrame, fallback: str = MS) -> DataFrame:
    """Add ``salutation``, using ``fallback`` for anyone not recorded as male."""
    return roster.withColumn("salutation", salutation(F.col("gender"), fallback))


def normalize_postcodes(roster: DataFrame) -> DataFrame:
    """Add ``postcode``, the normalized ``postcode_text`` used to match contacts."""
    return roster.withColumn("postcode", clean_postcode(F.col("postcode_text")))


def normalize_phones(roster: DataFrame) -> DataFrame:
    """Remove spaces and slashes from ``phone`` and ``mobile``."""
    return roster.withColumns(
        {name: clean_phone(F.col(name)) for name in ("phone", "mobile")}
    )


def fill_optional_fields(roster: DataFrame) -> DataFrame:
    """Replace nulls in the address, phone and bank detail columns with empty strings."""
    return roster.fillna("", subset=_OPTIONAL_FIELDS)


def encode_payment_methods(
    roster: DataFrame,
    mapping: Mapping[str, int] | None = None,
    default: int = TRANSFER,
    output_column: str = "payment_method",
) -> DataFrame:
    """Add the accounting code for ``payment_type``. Without a mapping, all rows get ``default``."""
    return roster.withColumn(
        output_column, to_payment_code(F.col("payment_type"), mapping or {}, default)
    )


def clean_roster(roster: DataFrame) -> DataFrame:
    """Convert every roster row to the accounting service's format.

    ``payment_method`` is always bank transfer, so nobody is debited before their mandate has been
    manually reviewed. ``mapped_method`` is the method the person chose in the booking system.
    """
    cleaned_df = fill_optional_fields(
        normalize_phones(normalize_postcodes(derive_salutations(roster)))
    )
    cleaned_df = encode_payment_methods(cleaned_df)
    cleaned_df = encode_payment_methods(
        cleaned_df, METHODS_BY_PAYMENT_TYPE, OTHER, "mapped_method"
    )
    return cleaned_df.select(
        *PAYER_KEY,
        "salutation",
        "postcode",
        "phone",
        "mobile",
        "email",
        "street",
        "city",
        "iban",
        "bic",
        "mandate",
        "payment_method",
        "mapped_method",
    )
