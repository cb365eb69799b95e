"""Column expressions for payment methods and IBANs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_upper, empty_to_null

# The accounting service's payment method codes, with mappings from roster payment types and to
# invoice labels.
DIRECT_DEBIT = 1
TRANSFER = 2
OTHER = 4
METHODS_BY_PAYMENT_TYPE = {"Lastschrift": DIRECT_DEBIT, "Rechnung": TRANSFER}
_LABELS = {DIRECT_DEBIT: "debit", TRANSFER: "account"}
_OTHER_LABEL = "other"

_IBAN_PATTERN = r"\A[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}\z"


def _apply_mapping(value: Column, mapping: Mapping, default: int | str) -> Column:
    matches = [F.when(value == key, F.lit(result)) for key, result in mapping.items()]
    return F.coalesce(*matches, F.lit(default))


def to_payment_code(
    payment_type: Column, mapping: Mapping[str, int], default: int
) -> Column:
    """Map a roster payment type to its accounting code, falling back to ``default``."""
    return _apply_mapping(payment_type, mapping, default)


def payment_label(payment_method: Column) -> Column:
    """Map a payment method code to its invoice label."""
    return _apply_mapping(payment_method, _LABELS, _OTHER_LABEL)


def compact_iban(iban: Column) -> Column:
    """Convert an IBAN to electronic format (uppercase, no spaces), returning null if empty."""
    return empty_to_null(ascii_upper(F.translate(iban, " ", "")))


def is_sound_iban(iban: Column) -> Column:
    """Check whether a compact IBAN has a valid format and ISO 13616 mod-97 checksum."""

    def update_remainder(acc: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (acc * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), iban.substr(1, 4))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.when(iban.rlike(_IBAN_PATTERN), remainder == 1).otherwise(False)
