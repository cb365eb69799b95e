"""Record linkage between names in the booking system and accounting contacts.

A logistic regression is trained on manual review verdicts. Its features are name similarity and
field-level agreement between the contact and the roster rows for that name.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.algorithms.edit_distance import fuzzy_match_names
from tallyhouse.algorithms.frames import union_by_name
from tallyhouse.algorithms.skew import skew_many_to_many_join, skew_lookup_join
from tallyhouse.config import DEFAULT_GROUPS, ContactGroups
from tallyhouse.functions.people import (
    clean_postcode,
    fold_name,
    normalise_iban,
    normalise_text,
)
from tallyhouse.functions.text import empty_to_null, build_match_key
from tallyhouse.operators.contacts import get_members_and_guests
from tallyhouse.operators.routing import filter_unmatched_payers
from tallyhouse.runtime.scratch import checkpoint
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.schemas import PAYER_KEY

PAIR_KEY = (*PAYER_KEY, "contact_id")
_DETAIL_FIELDS = ("postcode", "street", "email", "iban")
FEATURES = (
    "first_name_likeness",
    "last_name_likeness",
    "both_names_likeness",
    *(f"same_{field}" for field in _DETAIL_FIELDS),
)

# Minimum similarity when one name contains the other, as with titles, initials or compound names.
_CONTAINMENT_SIMILARITY = 0.85
# Assumes that manual reviews are about 97% accurate.
_VERDICT_LOG_ODDS = 3.5
_WORD_PATTERN = "[^ -]+"


@dataclass(frozen=True)
class Matcher:
    """A trained logistic regression with one weight for each of ``FEATURES``."""

    intercept: float
    weights: tuple[float, ...]

    def score(self, pair_features: DataFrame, reviews: DataFrame) -> DataFrame:
        """Return the match probability (``score``) of each pair from :func:`compute_pair_features`.

        If ``reviews`` contains a verdict for the pair, it shifts the model's log-odds.
        """
        terms = (
            weight * F.col(name)
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        review_log_odds = F.coalesce("verdict", F.lit(0)) * _VERDICT_LOG_ODDS
        probability = 1 / (1 + F.exp(-sum(terms, review_log_odds + self.intercept)))
        with_verdicts = pair_features.join(
            _get_majority_verdicts(reviews), list(PAIR_KEY), "left"
        )
        return with_verdicts.select(*PAIR_KEY, F.round(probability, 8).alias("score"))


def _get_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews to one majority ``verdict`` (1 or -1) per pair, dropping ties."""
    votes = F.sum(F.when(F.col("same_person"), 1).when(~F.col("same_person"), -1))
    verdicts = reviews.groupBy(*PAIR_KEY).agg(F.signum(votes).alias("verdict"))
    return verdicts.filter(F.col("verdict") != 0)


def _name_similarity(left: Column, right: Column) -> Column:
    """Return name similarity from 0 (completely different or missing) to 1 (identical)."""
    max_length = F.greatest(F.length(left), F.length(right))
    containment_score = F.when(
        left.contains(right) | right.contains(left), _CONTAINMENT_SIMILARITY
    )
    return F.greatest(
        1 - F.levenshtein(left, right) / max_length, containment_score, F.lit(0.0)
    )


def _explode_details(postcode_col: str) -> Column:
    """Explode ``_DETAIL_FIELDS`` into rows of field index and normalised value."""
    values = F.array(
        empty_to_null(clean_postcode(F.col(postcode_col))),
        normalise_text("street"),
        normalise_text("email"),
        normalise_iban("iban"),
    )
    return F.posexplode(values).alias("detail", "value")


def compute_pair_features(
    pairs: DataFrame, roster: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` for each distinct (name, contact ID) pair, using 0 for missing data.

    Each contact field is looked up among the name's distinct roster values, which avoids join
    fan-out for names with many roster rows.
    """
    renamed_contacts = contacts.withColumnsRenamed(
        {name: f"contact_{name}" for name in PAYER_KEY}
    )
    name_cols = [*PAYER_KEY, *(f"contact_{name}" for name in PAYER_KEY)]
    contact_details = skew_lookup_join(
        pairs.select(*PAIR_KEY).distinct(), renamed_contacts, ["contact_id"]
    ).select("contact_id", *name_cols, _explode_details("postcode"))
    roster_details = (
        roster.select(*PAYER_KEY, _explode_details("postcode_text")).dropna().distinct()
    )
    joined = skew_lookup_join(
        contact_details,
        roster_details.withColumn("agrees", F.lit(True)),
        roster_details.columns,
    )
    field_matches = joined.groupBy("contact_id", *name_cols).agg(
        *(
            F.count_if(F.col("agrees") & (F.col("detail") == index)).alias(
                f"same_{field}"
            )
            for index, field in enumerate(_DETAIL_FIELDS)
        )
    )

    normalised_names = {
        f"folded_{name}": empty_to_null(F.translate(fold_name(name), ".", ""))
        for name in name_cols
    }
    first, last, contact_first, contact_last = map(F.col, normalised_names)
    direct_scores = _name_similarity(first, contact_first), _name_similarity(
        last, contact_last
    )
    swapped_score = F.least(
        _name_similarity(first, contact_last), _name_similarity(last, contact_first)
    )
    similarities = {
        "first_name_likeness": F.greatest(direct_scores[0], swapped_score),
        "last_name_likeness": F.greatest(direct_scores[1], swapped_score),
        "both_names_likeness": F.greatest(F.least(*direct_scores), swapped_score),
    }
    pair_features = field_matches.withColumns(normalised_names).withColumns(
        similarities
    )
    return pair_features.select(
        *PAIR_KEY, *(F.col(name).cast("double") for name in FEATURES)
    )


def train_matcher(reviews: DataFrame, pair_features: DataFrame) -> Matcher:
    """Train a matcher on ``pair_features``, labelled with the majority verdicts of ``reviews``.

    Two synthetic examples (full agreement is a match, no agreement is a non-match) keep the fit
    well-defined even if there are no verdicts or they all belong to one class.
    """
    labelled = skew_lookup_join(
        _get_majority_verdicts(reviews), pair_features, PAIR_KEY
    ).select(
        (F.col("verdict") > 0).cast("double").alias("label"),
        F.array(*FEATURES).alias("features"),
    )
    agreement = F.col("id").cast("double")
    priors = reviews.sparkSession.range(2, numPartitions=1).select(
        agreement, F.array_repeat(agreement, len(FEATURES))
    )
    examples = labelled.union(priors).groupBy("label", "features").count()
    regression = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4)
    model = regression.fit(
        checkpoint(examples.withColumn("features", array_to_vector("features")))
    )
    return Matcher(model.intercept, tuple(map(float, model.coefficients)))


def score_later_reviews(
    reviews: DataFrame, roster: DataFrame, contacts: DataFrame, since: date
) -> DataFrame:
    """Score reviews on or after ``since`` with a matcher trained only on earlier reviews."""
    is_training = F.col("reviewed_at").cast("date") < F.lit(since)
    pair_features = checkpoint(compute_pair_features(reviews, roster, contacts))
    training_reviews = reviews.filter(is_training)
    scores = train_matcher(training_reviews, pair_features).score(
        pair_features, training_reviews
    )
    return skew_lookup_join(reviews.filter(~is_training), scores, PAIR_KEY).select(
        "review_id", "contact_id", "same_person", "score"
    )


def _find_candidates_by_name(payers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find pairs whose names are within edit distance 2, allowing swapped first and last names."""
    name_variants = F.array(fold_name(*PAYER_KEY), fold_name(*reversed(PAYER_KEY)))
    queries = payers.select(*PAYER_KEY, F.explode(name_variants).alias("query"))
    targets = contacts.select(
        "contact_id", fold_name(*PAYER_KEY).alias("target")
    ).dropna()
    matches = fuzzy_match_names(
        queries.select("query").distinct(), targets.select("target").distinct()
    )
    return skew_many_to_many_join(
        skew_many_to_many_join(matches, queries, ["query"]), targets, ["target"]
    ).select(*PAIR_KEY)


def _find_candidates_by_details(
    payers: DataFrame, roster: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Find pairs that share an initial, a last-name token, and an email, IBAN or address.

    This catches titles, abbreviations and compound names. Few payers share both name parts of the
    blocking key, so even a placeholder value used by a third of all people cannot blow up the join.
    """

    def build_blocking_keys(
        people: DataFrame, postcode_col: str, *id_cols: str
    ) -> DataFrame:
        initial = F.col("given").substr(1, 1)
        token = fold_name("family")
        address = normalise_text("street"), empty_to_null(
            clean_postcode(F.col(postcode_col))
        )
        keys = F.array(
            build_match_key("email", initial, token, normalise_text("email")),
            build_match_key("iban", initial, token, normalise_iban("iban")),
            build_match_key("address", initial, token, *address),
        )
        for token_col, name_col in zip(("given", "family"), PAYER_KEY, strict=True):
            tokens = F.regexp_extract_all(F.lower(name_col), F.lit(_WORD_PATTERN), 0)
            people = people.withColumn(token_col, F.explode(tokens))
        return people.select(*id_cols, F.explode(keys).alias("link")).dropna()

    payer_roster = skew_lookup_join(
        roster, payers.select(*PAYER_KEY), PAYER_KEY, "left_semi"
    )
    payer_keys = build_blocking_keys(
        payer_roster, "postcode_text", *PAYER_KEY
    ).distinct()
    return skew_many_to_many_join(
        payer_keys, build_blocking_keys(contacts, "postcode", "contact_id"), ["link"]
    ).select(*PAIR_KEY)


def link_held_payers(
    routed: DataFrame,
    reviews: DataFrame,
    roster: DataFrame,
    contacts: DataFrame,
    top_k: int = 3,
    groups: ContactGroups = DEFAULT_GROUPS,
) -> DataFrame:
    """Return the ``top_k`` member or guest candidates for each unmatched payer, ranked by score.

    Contacts with a similar name, or a partial name match and a shared detail field, are scored by
    a matcher trained on all ``reviews``. A payer without candidates gets one row with a null
    contact. ``is_likely`` marks candidates with a match probability above 0.5.
    """
    spark = routed.sparkSession
    payers, matcher = run_concurrently(
        spark,
        lambda: checkpoint(
            filter_unmatched_payers(routed).select(*PAYER_KEY, "amount")
        ),
        lambda: train_matcher(
            reviews, compute_pair_features(reviews, roster, contacts)
        ),
    )
    eligible = get_members_and_guests(contacts, groups)
    candidates = run_concurrently(
        spark,
        lambda: _find_candidates_by_name(payers, eligible),
        lambda: _find_candidates_by_details(payers, roster, eligible),
    )
    rank_window = Window.partitionBy(*PAYER_KEY).orderBy(F.desc("score"), "contact_id")
    # Spark also applies the row_number limit before the shuffle, limiting skew from common names.
    top_matches = (
        matcher.score(
            compute_pair_features(union_by_name(candidates), roster, contacts), reviews
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
    )
    is_likely = F.coalesce(F.col("score") > 0.5, F.lit(False))
    return payers.join(top_matches, list(PAYER_KEY), "left").select(
        *PAYER_KEY,
        "amount",
        "place",
        "contact_id",
        "score",
        is_likely.alias("is_likely"),
    )
