"""Column expressions for parsing the free-text player list of a court booking."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import empty_to_null, replace_each

# Whitespace cleanup for player lists and hyphenated names, applied in order.
_LIST_REPLACEMENTS = {"  ": " ", "; ": ";", " ;": ";"}
_NAME_REPLACEMENTS = {"- ": "-"}

# Captures the first word and the rest of the name, separated by any Unicode whitespace.
_NAME_SPLIT_PATTERN = r"(?Us)\A(\S++)\s++(.++)\z"


def split_player_entries(players: Column) -> Column:
    """Split a player list into at most three parts: two entries and the unsplit remainder."""
    return F.split(replace_each(players, _LIST_REPLACEMENTS), ";", 3)


def given_name(full_name: Column) -> Column:
    """Return the first word of a name, or null if it has fewer than two words."""
    return empty_to_null(F.regexp_extract(full_name, _NAME_SPLIT_PATTERN, 1))


def family_name(full_name: Column) -> Column:
    """Return everything after the first word of a name, or null if it has fewer than two words."""
    remainder = F.regexp_extract(full_name, _NAME_SPLIT_PATTERN, 2)
    return empty_to_null(replace_each(remainder, _NAME_REPLACEMENTS))
