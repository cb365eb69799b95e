"""General-purpose string column expressions."""

import operator
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# These bytes never occur in valid UTF-8, so they cannot collide with field contents.
_FIELD_SEPARATOR = b"\xff"
_NULL_MARKER = b"\xfe"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a CSV header."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase only the ASCII letters in ``text``."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def replace_each(text: Column, replacements: dict[str, str]) -> Column:
    """Apply literal ``replacements`` in order, each in one pass from left to right."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def fill_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, rendering nulls as empty strings."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(null_to_empty(values[name].cast("string")))
    return F.concat(*parts)


def pack(*columns: Column) -> Column:
    """Serialize string ``columns`` into one binary value that preserves null-safe equality."""
    separator = F.lit(_FIELD_SEPARATOR)
    null_marker = F.lit(_NULL_MARKER)
    parts = [
        part
        for column in columns
        for part in (F.coalesce(column.cast("binary"), null_marker), separator)
    ]
    return F.concat(*parts)


def unpack_first(packed: Column) -> tuple[Column, Column]:
    """Split a :func:`pack` of valid UTF-8 into its first field and the packed remainder."""
    separator = F.lit(_FIELD_SEPARATOR).cast("string")
    null_marker = F.lit(_NULL_MARKER).cast("string")
    first = F.call_function(
        "substring_index", packed.cast("string"), separator, F.lit(1)
    )
    return F.nullif(first, null_marker), F.substr(
        packed, F.octet_length(first) + len(_FIELD_SEPARATOR) + 1
    )


def digest(packed: Column) -> Column:
    """Return the :func:`fingerprint` of an already packed value."""
    return F.unhex(F.md5(packed))


def fingerprint(*columns: Column) -> Column:
    """Return a 128-bit hash of string ``columns`` for use as a join or grouping key.

    The key adds only 16 bytes per row to a shuffle, however long the notes are. The probability
    of any collision among a trillion distinct rows is about one in 10^15.
    """
    return digest(pack(*columns))


def build_match_key(label: str, *parts: Column) -> Column:
    """Hash ``label`` and ``parts`` into a match key, or return null if any part is null."""
    all_not_null = reduce(operator.and_, (part.isNotNull() for part in parts))
    return F.when(all_not_null, fingerprint(F.lit(label), *parts))
