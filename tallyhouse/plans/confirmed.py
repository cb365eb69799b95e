"""Bill held payers using contact matches confirmed in manual review."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.algorithms.skew import hot_keys, skew_lookup_join
from tallyhouse.config import BillingConfig, ContactGroups
from tallyhouse.operators.contacts import get_members_and_guests
from tallyhouse.operators.filters import filter_valid
from tallyhouse.operators.routing import BILLABLE, is_billable, route_payers
from tallyhouse.operators.statements import payer_amounts
from tallyhouse.plans.billing import BillingInputs, get_unbilled_charges, prepare_run
from tallyhouse.plans.drafting import draft_run
from tallyhouse.runtime.scratch import short_lived_tables
from tallyhouse.schemas import PAYER_KEY
from tallyhouse.storage.runs import Attempt, RunStore

HELD_PAYERS = "held_payers"
BILLED = "billed"
CONFLICT = "conflict"
UNCONFIRMED = "unconfirmed"

_CONTACT_COLUMNS = ("contact_id", "receiver", "payment_label")


def get_confirmed_contacts(
    reviews: DataFrame, contacts: DataFrame, groups: ContactGroups
) -> DataFrame:
    """Return each payer's count of ``confirmed`` members and guests, and the contact if unique.

    For each payer and contact pair, the latest review with a non-null verdict is used.
    """
    latest_verdict = F.max_by("same_person", F.struct("reviewed_at", "review_id"))
    by_pair = reviews.dropna(subset=[*PAYER_KEY, "same_person"]).groupBy(
        *PAYER_KEY, "contact_id"
    )
    matches = by_pair.agg(latest_verdict.alias("same_person")).filter("same_person")
    eligible = get_members_and_guests(contacts, groups).select(*_CONTACT_COLUMNS)
    match_count = F.count("*")
    unique_contact_columns = (
        F.when(match_count == 1, F.min(name)).alias(name) for name in _CONTACT_COLUMNS
    )
    by_payer = skew_lookup_join(matches, eligible, ["contact_id"], "inner").groupBy(
        *PAYER_KEY
    )
    return by_payer.agg(match_count.alias("confirmed"), *unique_contact_columns)


def bill_confirmed_payers(
    store: RunStore,
    run_id: str,
    inputs: BillingInputs,
    reviews: DataFrame,
    config: BillingConfig,
) -> dict[str, DataFrame]:
    """Commit a run for payers held back by regular runs that have exactly one confirmed contact.

    In addition to the usual tables, the run writes ``held_payers``: each held payer with its
    regular ``route``, ``amount`` and ``outcome``. Billable payers are left to the regular run.
    """

    def write_tables(attempt: Attempt) -> None:
        due_loaders = get_unbilled_charges(store, inputs, config)
        due_by_kind, directory, last_sequence = prepare_run(
            store, due_loaders, inputs, config, materializer
        )
        billable = directory.filter(is_billable()).select(*PAYER_KEY)
        due_by_kind = {
            kind: materializer(
                skew_lookup_join(
                    df, billable, PAYER_KEY, "left_anti", hot_keys(df, *PAYER_KEY)
                )
            )
            for kind, df in due_by_kind.items()
        }
        confirmed = get_confirmed_contacts(reviews, inputs.contacts, config.groups)
        held_payers = materializer(
            _get_held_payers(due_by_kind.values(), directory, confirmed)
        )
        route = F.when(F.col("outcome") == BILLED, BILLABLE).otherwise(F.col("outcome"))
        routes = held_payers.select(
            *PAYER_KEY, route.alias("route"), "eligible_contacts", *_CONTACT_COLUMNS
        )
        tables = draft_run(
            store,
            due_by_kind,
            routes,
            inputs.roster,
            last_sequence,
            config,
            materializer,
        )
        attempt.append(
            tables
            | {
                HELD_PAYERS: held_payers.select(
                    *PAYER_KEY, "route", "amount", "outcome"
                )
            }
        )

    with short_lived_tables(store.spark) as materializer:
        return store.run_once(run_id, write_tables)


def _get_held_payers(
    due_dfs: Iterable[DataFrame], directory: DataFrame, confirmed: DataFrame
) -> DataFrame:
    charges = union_by_name(
        filter_valid(df).select(*PAYER_KEY, "price") for df in due_dfs
    )
    routed = route_payers(payer_amounts(charges), directory.drop(*_CONTACT_COLUMNS))
    match_count = F.col("confirmed")
    outcome = (
        F.when(match_count == 1, BILLED)
        .when(match_count > 1, CONFLICT)
        .otherwise(UNCONFIRMED)
    )
    return routed.join(confirmed, list(PAYER_KEY), "left").withColumn(
        "outcome", outcome
    )
