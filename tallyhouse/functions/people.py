"""Column expressions for names, addresses and contact groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import ContactGroups
from tallyhouse.functions.text import fill_template, empty_to_null, replace_each

MEMBER = "member"
GUEST = "guest"

# The roster's gender value for male, and the two salutations the accounting service supports.
_MALE = "Männlich"
_MR = "Herr"
MS = "Frau"

# Template for the three-line postal address on an invoice.
_RECIPIENT_TEMPLATE = (
    "{salutation} {first_name} {last_name}\r\n{street}\r\n{postcode} {city}"
)
_RECIPIENT_FIELDS = (
    "salutation",
    "first_name",
    "last_name",
    "street",
    "postcode",
    "city",
)

# ASCII transliterations of German letters, and optional separators to strip from names.
_NAME_REPLACEMENTS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss", " ": "", "-": ""}


def salutation(gender: Column, fallback: str = MS) -> Column:
    """Return the male salutation if ``gender`` is male, or ``fallback`` otherwise or if null."""
    return F.when(gender == _MALE, _MR).otherwise(fallback)


def clean_postcode(postcode: Column) -> Column:
    """Trim a postcode and strip the ``.0`` suffix of a float, preserving leading zeros."""
    return F.regexp_replace(F.trim(postcode.cast("string")), r"\.0\z", "")


def clean_phone(phone: Column) -> Column:
    """Remove spaces and slashes from a phone number."""
    return F.translate(phone, " /", "")


def receiver() -> Column:
    """Format the contact's postal address, rendering null fields as empty strings."""
    return fill_template(
        _RECIPIENT_TEMPLATE, **{name: F.col(name) for name in _RECIPIENT_FIELDS}
    )


def contact_group(group_ids: Column, groups: ContactGroups) -> Column:
    """Return ``member`` or ``guest`` if that is the contact's only group, otherwise null."""
    only_group = F.when(F.size(group_ids) == 1, F.get(group_ids, 0))
    return F.when(only_group == groups.member, MEMBER).when(
        only_group == groups.guest, GUEST
    )


def fold_name(*parts: Column | str) -> Column:
    """Concatenate and lowercase name parts, transliterate umlauts and strip spaces and hyphens."""
    return replace_each(F.lower(F.concat(*parts)), _NAME_REPLACEMENTS)


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase a name, street or email, returning null if empty."""
    return empty_to_null(F.lower(F.trim(text)))


def normalise_iban(iban: Column | str) -> Column:
    """Lowercase an IBAN and remove its spaces, returning null if empty."""
    return empty_to_null(F.lower(F.translate(iban, " ", "")))
