"""Parse the accounting service's contact feed, which contains one JSON object per fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import prevent_recomputation
from tallyhouse.sources.snapshots import group_ids

# The service's JSON fields. Scalars are read as strings, since a postcode may arrive as a number.
_PAYLOAD_SCHEMA = """struct<
    firstName: string, familyName: string, salutation: string, street: string, zip: string,
    city: string, primaryEmail: string, iban: string, methodOfPayment: string,
    contactDetailsGroups: array<string>
>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_FETCH_COLUMNS = ("record_id", "contact_id", "fetched_at")


def parse_contact_feed(feed_df: DataFrame) -> DataFrame:
    """Return one row per fetch with its ``payload``, a ``usable`` flag and the parsed contact.

    A payload is usable if it is a single, complete JSON object with a first or family name.
    Otherwise the contact columns are null.
    """
    # from_json ignores trailing content and may partially parse malformed JSON. Wrap the payload in
    # an array with a sentinel it can't contain: it is one complete value only if the sentinel is next.
    sentinel = F.sha2("payload", 256)
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(', {"zip": "'), sentinel, F.lit('"}]')
    )
    entries = F.from_json(
        wrapped_json, f"array<{_PAYLOAD_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    parsed_df = prevent_recomputation(
        feed_df.distinct().withColumn("entries", entries), "entries"
    )

    parsed_payload = F.when(F.get("entries", 1)["zip"] == sentinel, F.get("entries", 0))
    is_usable = F.isnotnull(
        F.coalesce(parsed_payload["firstName"], parsed_payload["familyName"])
    )
    contact = F.when(is_usable, parsed_payload)
    return parsed_df.select(
        *_FETCH_COLUMNS,
        "payload",
        is_usable.alias("usable"),
        contact["firstName"].alias("first_name"),
        contact["familyName"].alias("last_name"),
        contact["salutation"].alias("salutation"),
        contact["street"].alias("street"),
        contact["zip"].alias("postcode"),
        contact["city"].alias("city"),
        contact["primaryEmail"].alias("email"),
        contact["iban"].alias("iban"),
        contact["methodOfPayment"].try_cast("int").alias("payment_method"),
        group_ids(contact["contactDetailsGroups"]).alias("group_ids"),
    )


def get_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that have no usable contact, with their raw payloads."""
    return parsed_df.filter(~F.col("usable")).select(*_FETCH_COLUMNS, "payload")
