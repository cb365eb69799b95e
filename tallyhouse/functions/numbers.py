"""Column expressions for numeric strings and exact monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

_PLAIN_NUMBER_PATTERN = r"\A *+[+-]?+[0-9]++(?:\.[0-9]++)?+ *+\z"
_PRICE_PATTERN = r"\A *+[+-]?+[0-9]++(?:[.,][0-9]++)?+ *+\z"

# Captures a plain number's minus sign (unless it is zero), integer part and significant decimals.
_SIGNIFICANT_PARTS_PATTERN = (
    r"\A *(?:\+|-(?=[0. ]*+\z)|(-))?0*([0-9]+)(?:(\.[0-9]*[1-9])|\.)?0* *\z"
)


def parse_price(text: Column) -> Column:
    """Parse a price with a decimal comma or point, rounding to cents (half away from zero)."""
    return F.when(
        text.rlike(_PRICE_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast(MONEY_TYPE),
    )


def parse_quantity(text: Column) -> Column:
    """Parse a plain number as an integer, truncating toward zero."""
    # The cast is enough to validate a single character, so most rows skip the regex.
    may_be_number = (F.octet_length(text) == 1) | text.rlike(_PLAIN_NUMBER_PATTERN)
    return F.when(may_be_number, F.substring_index(text, ".", 1).try_cast("int"))


def comparable_text(value: Column) -> Column:
    """Cast ``value`` to a string and normalise plain numbers, so ``+02.0`` becomes ``2``.

    Spreadsheet tools reformat numbers on save, and a purchase that no longer matched its ledger
    row would be billed again. All other strings are left unchanged.
    """
    text = value.cast("string")
    # These byte comparisons let words, times, prices and single digits skip the regexes.
    may_need_normalising = (
        (text < ":")
        & (F.octet_length(text) > 1)
        & ~text.contains(",")
        & ~text.contains(":")
    )
    normalised = F.regexp_replace(text, _SIGNIFICANT_PARTS_PATTERN, "$1$2$3")
    return F.when(
        may_need_normalising & text.rlike(_PLAIN_NUMBER_PATTERN), normalised
    ).otherwise(text)


def to_money(amount: Column) -> Column:
    """Cast ``amount`` to the decimal type used for all stored monetary values."""
    return amount.cast(MONEY_TYPE)


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    if where is not None:
        amount = F.when(where, amount)
    return to_money(F.coalesce(F.sum(amount), F.lit(0)))
