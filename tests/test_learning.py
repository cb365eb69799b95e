"""Tests for the ML models. Predictions are evaluated on held-out data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.learning import anomalies, demand, matching, payment, segments
from tallyhouse.operators.purchases import get_valid_purchases
from tallyhouse.queries import learning
from tallyhouse.queries.catalog import build_sql
from tallyhouse.queries.common import ClubDataset
from tests import brute_force
from tests.builders import make_contact, make_df, person, purchase
from tests.compare import assert_same_rows, run_sql

NOVEMBER = date(2024, 11, 1), date(2024, 11, 30)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_reference_purchases(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir, build_sql("parse_purchases") + " WHERE reason IS NULL"
    ).to_pandas()


def test_matcher_ranks_holdout_reviews_without_label_leakage(spark, medium_tables):
    scored_pdf = learning.learn_contact_matching(spark, medium_tables).toPandas()
    reviews = brute_force.read_rows(medium_tables, "match_reviews")
    holdout_ids = [
        row["review_id"]
        for row in reviews
        if row["reviewed_at"] >= datetime(2024, 7, 1)
    ]
    assert sorted(scored_pdf.review_id) == sorted(holdout_ids)
    assert scored_pdf.score.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna()
    assert compute_roc_auc(labeled_pdf.same_person, labeled_pdf.score) >= 0.9

    club = ClubDataset(spark, medium_tables)
    flipped_df = club.match_reviews.withColumn(
        "same_person", F.col("same_person") != F.col("review_id").isin(holdout_ids)
    )
    rescored_df = matching.score_later_reviews(
        flipped_df, club.roster, club.contacts, date(2024, 7, 1)
    )
    assert_same_rows(
        rescored_df.select("review_id", "score"),
        zip(scored_pdf.review_id, scored_pdf.score, strict=True),
    )


def test_matcher_stays_accurate_when_a_third_of_each_table_duplicates_one_row(
    spark, medium_tables
):
    def add_duplicates(df, source_df):
        copy_index = F.explode(F.sequence(F.lit(1), F.lit(df.count() // 2))).alias(
            "copy"
        )
        return df.withColumn("copy", F.lit(0)).union(
            source_df.limit(1).select("*", copy_index)
        )

    def assign_unique_ids(df, id_col):
        return df.withColumn(id_col, F.col(id_col) + F.col("copy") * 10**10).drop(
            "copy"
        )

    club = ClubDataset(spark, medium_tables)
    cutoff = date(2024, 7, 1)
    train_df = club.match_reviews.where(F.col("reviewed_at") < cutoff).dropna()
    mislabeled_df = train_df.withColumn("same_person", ~F.col("same_person"))
    scored_df = matching.score_later_reviews(
        assign_unique_ids(
            add_duplicates(club.match_reviews, mislabeled_df), "review_id"
        ),
        add_duplicates(club.roster, club.roster).drop("copy"),
        assign_unique_ids(add_duplicates(club.contacts, club.contacts), "contact_id"),
        cutoff,
    )
    labeled_pdf = scored_df.toPandas().dropna()
    assert compute_roc_auc(labeled_pdf.same_person, labeled_pdf.score) >= 0.9


def test_matcher_scores_without_training_labels(spark):
    reviewed_at = datetime(2024, 8, 1)
    reviews = [
        (1, reviewed_at, "Anna", "Adler", 1, None),
        (2, reviewed_at, None, None, 99, True),
    ]
    known, unknown = (
        matching.score_later_reviews(
            make_df(spark, reviews, schemas.MATCH_REVIEWS_SCHEMA),
            make_df(spark, [person()], schemas.ROSTER_SCHEMA),
            make_df(spark, [make_contact(1)], schemas.CONTACTS_SCHEMA),
            date(2024, 7, 1),
        )
        .orderBy("review_id")
        .collect()
    )
    assert 1 > known.score > unknown.score > 0


def test_prior_review_of_same_pair_affects_score_only_once(spark):
    def compute_scores(num_copies):
        train_rows = [(0, datetime(2024, 1, 1), "Anna", "Adler", 1, False)] * num_copies
        holdout_rows = [
            (key, datetime(2024, 8, 1), "Anna", "Adler", key, None) for key in (1, 2)
        ]
        scored_df = matching.score_later_reviews(
            make_df(spark, train_rows + holdout_rows, schemas.MATCH_REVIEWS_SCHEMA),
            make_df(spark, [person()], schemas.ROSTER_SCHEMA),
            make_df(spark, [make_contact(1), make_contact(2)], schemas.CONTACTS_SCHEMA),
            date(2024, 7, 1),
        )
        return dict(scored_df.select("contact_id", "score").collect())

    baseline_scores = compute_scores(1)
    assert baseline_scores[1] < baseline_scores[2]
    assert compute_scores(1_000) == baseline_scores


def test_held_payers_link_to_own_contact_instead_of_relative(spark, medium_tables):
    address = {"street": "Testweg 1", "postcode": "99999"}
    name_variants = {
        "Tilda Vertipper": "Tilda Vertipepr",
        "Sven Umgedreht": "Umgedreht Sven",
        "Dora Gelehrt": "Prof. Dr. Dora Gelehrt",
        "Ingo Kurzform": "I. Kurzform",
        "Ella Doppel": "Ella Name-Doppel",
    }
    roster = [
        person(name, email=f"{key}@example.org", **address)
        for key, name in enumerate(name_variants)
    ]
    contacts = [
        make_contact(key, email=f"{key}@example.org", **address)
        | dict(zip(schemas.PAYER_KEY, name.rsplit(" ", 1), strict=True))
        for key, name in enumerate(name_variants.values())
    ]
    contacts.append(make_contact(9, "Torsten Vertipper", **address))
    payers = [
        (*name.split(), "unmatched", 1)
        for name in [*name_variants, "Niemand Bekanntes"]
    ]

    club = ClubDataset(spark, medium_tables)
    candidates_df = matching.link_held_payers(
        make_df(
            spark,
            payers,
            "first_name string, last_name string, route string, amount int",
        ),
        club.match_reviews,
        club.roster.union(make_df(spark, roster, schemas.ROSTER_SCHEMA)),
        club.contacts.union(make_df(spark, contacts, schemas.CONTACTS_SCHEMA)),
    )
    assert_same_rows(
        candidates_df.select("first_name", "place", "contact_id", "is_likely"),
        [
            ("Tilda", 1, 0, True),
            ("Tilda", 2, 9, False),
            ("Sven", 1, 1, True),
            ("Dora", 1, 2, True),
            ("Ingo", 1, 3, True),
            ("Ella", 1, 4, True),
            ("Niemand", None, None, False),
        ],
    )


def test_unpaid_purchases_are_ranked_above_paid_ones(spark, medium_tables):
    predictions_pdf = learning.predict_unpaid_purchases(spark, medium_tables).toPandas()
    purchases_pdf = load_reference_purchases(medium_tables)
    is_sold = purchases_pdf.paid_status.isin([schemas.PAID, schemas.UNPAID])
    assert (
        len(predictions_pdf)
        == (is_sold & (purchases_pdf.purchase_date >= date(2024, 9, 1))).sum()
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert compute_roc_auc(predictions_pdf.unpaid, predictions_pdf.probability) >= 0.75


def test_holdout_payment_status_does_not_leak_into_predictions(spark):
    def predict(status):
        train_rows = [purchase("A Late", "1.1.2024 18:00")] * 5
        train_rows += [
            purchase("A Prompt", "1.1.2024 18:00", paid_status=schemas.PAID)
        ] * 5
        holdout_rows = [
            purchase(name, paid_status=status)
            for name in ("A Late", "A Prompt", "A New")
        ]
        purchases_df = make_df(
            spark, train_rows + holdout_rows, schemas.PURCHASES_SCHEMA
        )
        predictions_df = payment.predict_unpaid_purchases(
            purchases_df, date(2024, 9, 1)
        )
        return dict(predictions_df.select("last_name", "probability").collect())

    probabilities = predict(schemas.PAID)
    assert probabilities == predict(schemas.UNPAID)
    assert probabilities["Late"] > probabilities["New"] > probabilities["Prompt"]


def test_forecast_beats_year_to_date_mean_baseline(spark, large_tables):
    forecast_pdf = learning.forecast_product_demand(spark, large_tables).toPandas()
    purchases_pdf = load_reference_purchases(large_tables)
    assert purchases_pdf.purchase_date.between(*NOVEMBER).sum() >= 5_000
    daily_units = purchases_pdf.groupby(["product", "purchase_date"]).quantity.sum()
    forecast_index = pd.MultiIndex.from_frame(forecast_pdf[["product", "sale_date"]])
    listed_products = {
        row["product"] for row in brute_force.read_rows(large_tables, "price_list")
    }
    assert forecast_index.is_unique and len(forecast_index) == 30 * len(listed_products)
    assert list(forecast_pdf.actual_units) == list(
        daily_units.reindex(forecast_index, fill_value=0)
    )

    ytd_pdf = purchases_pdf[
        purchases_pdf.purchase_date.between(date(2024, 1, 1), date(2024, 10, 31))
    ]
    baseline = forecast_pdf["product"].map(
        ytd_pdf.groupby("product").quantity.sum() / 305
    )
    absolute_error = (forecast_pdf.forecast - forecast_pdf.actual_units).abs().sum()
    assert absolute_error < 0.8 * (baseline - forecast_pdf.actual_units).abs().sum()
    assert forecast_pdf.forecast.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.25
    )

    club = ClubDataset(spark, large_tables)
    train_df = get_valid_purchases(club.purchases).where(
        F.col("purchase_date") < NOVEMBER[0]
    )
    train_only_forecast_df = demand.forecast_demand(
        train_df, club.price_list, *NOVEMBER
    ).drop("actual_units")
    assert_same_rows(
        train_only_forecast_df,
        forecast_pdf.drop(columns="actual_units").itertuples(index=False),
    )


def make_daily_sales(product, units, days):
    return [
        (product, NOVEMBER[0] - timedelta(days_ago), units)
        for days_ago in range(1, days + 1)
    ]


def run_forecasts(spark, sales, *products):
    forecast_pdf = demand.forecast_demand(
        make_df(spark, sales, "product string, purchase_date date, quantity int"),
        make_df(spark, zip(products), "product string"),
        *NOVEMBER,
    ).toPandas()
    return [
        list(
            forecast_pdf[forecast_pdf["product"] == p].sort_values("sale_date").forecast
        )
        for p in products
    ]


@pytest.mark.parametrize("days", [0, 1, 3, 60, 500])
def test_constant_sales_produce_constant_forecast(spark, days):
    beer, tea = run_forecasts(spark, make_daily_sales("Bier", 100, days), "Bier", "Tee")
    assert (beer, tea) == (pytest.approx([100 if days else 0] * 30, abs=0.01), [0] * 30)


def test_forecast_counts_all_repeated_purchases_of_best_seller(spark):
    low_volume_sales = [
        sale
        for product_id in range(150)
        for sale in make_daily_sales(str(product_id), 1, 60)
    ]
    beer, other = run_forecasts(
        spark, make_daily_sales("Bier", 1, 60) * 500 + low_volume_sales, "Bier", "7"
    )
    assert beer + other == pytest.approx([500] * 30 + [1] * 30, rel=0.01)


def test_forecast_is_stable_with_two_more_days_of_history(spark):
    sales = [
        (*sale[:2], 60 - 8 * abs(sale[1].month - 7))
        for sale in make_daily_sales("Bier", 0, 401)
    ]
    (base_forecast,), (updated_forecast,) = (
        run_forecasts(spark, sales[:days], "Bier") for days in (399, 401)
    )
    assert base_forecast == pytest.approx(updated_forecast, rel=0.01)
    assert np.mean(updated_forecast) == pytest.approx(28, rel=0.1)


def test_forecast_is_robust_to_barcode_quantity_and_mistyped_year(spark):
    outliers = [("Bier", date(2024, 10, 20), 40_123_456), ("Bier", date(2021, 1, 1), 1)]
    outliers.append(("Tee", date(1900, 1, 1), 1))
    (beer,) = run_forecasts(spark, make_daily_sales("Bier", 4, 499) + outliers, "Bier")
    assert beer == pytest.approx([4] * 30, rel=0.01)


def test_segments_have_low_variance_and_assign_payers_to_nearest_centroid(
    spark, medium_tables
):
    payers_pdf = learning.segment_payers(spark, medium_tables).toPandas()
    purchases_pdf = load_reference_purchases(medium_tables)
    assert payers_pdf.row_count.sum() == len(purchases_pdf)
    evening_count = purchases_pdf.purchase_time.dt.hour.between(17, 19).sum()
    assert (payers_pdf.evening * payers_pdf.row_count).sum() == pytest.approx(
        evening_count
    )

    shares = payers_pdf[list(segments.TIMES_OF_DAY)]
    centroids = shares.groupby(payers_pdf.segment).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(shares.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == payers_pdf.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(payers_pdf)), payers_pdf.segment].sum()
    assert inertia <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_identical_purchase_patterns_produce_single_segment(spark):
    purchases_df = make_df(
        spark, [purchase("A One"), purchase("A Two")], schemas.PURCHASES_SCHEMA
    )
    payers = segments.segment_payers(get_valid_purchases(purchases_df)).collect()
    assert [payer.segment for payer in payers] == [0, 0]


def test_anomalies_are_detected_against_per_payer_baseline(spark):
    def make_row(payer, hour, quantity, price=None, day=date(2024, 6, 1), is_open=True):
        purchase_time = datetime(day.year, day.month, day.day, hour)
        return (
            "A",
            payer,
            purchase_time,
            "Bier",
            quantity,
            Decimal(price or 3 * quantity),
            is_open,
        )

    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(300)]
    history = [make_row("Single", 18, 1, day=day, is_open=False) for day in days]
    history += [make_row("Crates", 9, 20, day=day, is_open=False) for day in days]
    normal_rows = [
        make_row("Single", 18, 2),
        make_row("Single", 18, -1),
        make_row("Crates", 9, 24),
    ]
    tally_day = date(2024, 12, 6)
    normal_rows += [
        make_row(payer, 9, 24, day=tally_day) for payer in ("Single", "Crates")
    ]
    anomalies_by_reason = {
        "odd_quantity": make_row("Single", 18, 24),
        "odd_price": make_row("Single", 18, 1, price=300),
        "odd_date": make_row("Single", 18, 1, day=date(2042, 6, 1)),
        "odd_time_for_payer": make_row("Single", 9, 1),
    }
    settled_row = make_row("Single", 18, 1, price=500, is_open=False)
    schema = """first_name string, last_name string, purchase_time timestamp_ntz, product string,
        quantity int, price decimal(18,2), is_open boolean"""
    purchases_df = make_df(
        spark,
        [*history, *normal_rows, *anomalies_by_reason.values(), settled_row],
        schema,
    )

    flagged_df = anomalies.flag_unusual_purchases(purchases_df, tally_day).drop("score")
    assert_same_rows(
        flagged_df, [(*row[:-1], reason) for reason, row in anomalies_by_reason.items()]
    )
