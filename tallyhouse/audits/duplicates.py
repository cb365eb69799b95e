"""Detect likely duplicate contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.components import connected_components
from tallyhouse.algorithms.similar_texts import find_similar_pairs
from tallyhouse.algorithms.skew import skew_lookup_join
from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.functions.people import GUEST, MEMBER, normalise_iban, normalise_text
from tallyhouse.functions.text import null_to_empty, empty_to_null, build_match_key
from tallyhouse.operators.contacts import classify_contacts
from tallyhouse.schemas import PAYER_KEY


def duplicate_contact_clusters(
    contacts: DataFrame, groups: ContactGroups = DEFAULT_GROUPS
) -> DataFrame:
    """Cluster contacts that refer to the same person and select a surviving record per cluster.

    Contacts match if they share the first name and also the email, the IBAN, or the last name and
    postcode. Matching is transitive, so a cluster can span address and name changes. The survivor
    is the oldest member record, falling back to the oldest guest record, then the oldest overall.
    """
    first_name = normalise_text("first_name")
    match_keys = F.array(
        build_match_key("email", first_name, normalise_text("email")),
        build_match_key("iban", first_name, normalise_iban("iban")),
        build_match_key(
            "home",
            first_name,
            normalise_text("last_name"),
            empty_to_null(F.col("match_postcode")),
        ),
    )
    keyed_contacts = classify_contacts(contacts, groups).select(
        "contact_id", "contact_group", match_keys.alias("links")
    )
    clustered = connected_components(
        keyed_contacts, "contact_id", "links", "cluster_id"
    )
    oldest_ids = [
        F.min(F.when(F.col("contact_group") == group, F.col("contact_id")))
        for group in (MEMBER, GUEST)
    ]
    clusters = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.coalesce(*oldest_ids, "cluster_id").alias("keep_contact_id"),
    )
    return skew_lookup_join(clustered.drop("contact_group"), clusters, ["cluster_id"])


def similar_contacts(contacts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of contacts with a similar name and street, for manual review."""
    match_text = F.lower(
        F.concat_ws(" ", *map(F.trim, (*PAYER_KEY, null_to_empty("street"))))
    )
    contact_texts = contacts.dropna(subset=PAYER_KEY).select(
        F.col("contact_id").alias("id"), match_text.alias("text")
    )
    return find_similar_pairs(contact_texts, threshold).toDF(
        "contact_a", "contact_b", "similarity"
    )
