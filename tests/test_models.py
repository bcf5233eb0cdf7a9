"""Evaluate the models on holdout sales and edge-case rows."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from martwright.entities import CUSTOMERS, SALES
from martwright.models.buyers import score_repeat_purchases, segment_buyers
from martwright.models.gaps import AmountModel, RegionModel
from martwright.models.identity import resolve_identities, match_signups
from martwright.models.products import recommend
from martwright.plans import learning
from martwright.plans.cleaning_sql import CLEANED_SALES
from martwright.plans.learning import TRAINING_CUTOFF
from tests.odd_export import write_edge_case_export
from tests.support import customer, raw, run_sql, sale, values

HOLDOUT_FILTER = f"sale_date >= '{TRAINING_CUTOFF}'"


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def sales(folder):
    return run_sql(folder, CLEANED_SALES).to_pandas()


@pytest.fixture
def result(spark, folder):
    return lambda plan: plan(spark, str(folder)).toArrow().to_pandas()


@pytest.mark.parametrize(
    ("plan", "key", "scored", "is_sound"),
    [
        (
            learning.predict_sale_amount,
            "sale_id",
            f"{HOLDOUT_FILTER} OR amount IS NULL",
            "ln(predicted_amount) < 100",
        ),
        (
            learning.suggest_sale_region,
            "sale_id",
            f"{HOLDOUT_FILTER} OR region IS NULL",
            "suggested_region IS NOT NULL",
        ),
        (learning.customer_segments, "customer_id", "TRUE", "segment BETWEEN 0 AND 4"),
        (
            learning.repeat_purchase_scores,
            "customer_id",
            "sale_date < '2025-01-01'",
            "score BETWEEN 0 AND 1",
        ),
    ],
    ids=["amounts", "regions", "segments", "repeats"],
)
def test_edge_cases_get_exactly_one_valid_prediction_per_key(
    spark, tmp_path, plan, key, scored, is_sound
):
    export_dir = write_edge_case_export(tmp_path)
    expected = run_sql(
        export_dir,
        f"SELECT DISTINCT {key} FROM ({CLEANED_SALES}) WHERE {scored} ORDER BY 1",
    )
    assert (
        values(plan(spark, str(export_dir)).where(is_sound), key)
        == expected[key].to_pylist()
    )


def test_amount_predictions_beat_median_baseline_on_holdout(result, sales):
    predictions = result(learning.predict_sale_amount).astype({"amount": float})
    is_train = sales.sale_date < TRAINING_CUTOFF
    amounts = sales.amount.astype(float)
    assert sorted(predictions.sale_id) == sorted(
        sales.sale_id[~is_train | amounts.isna()]
    )
    assert (
        np.isfinite(predictions.predicted_amount) & (predictions.predicted_amount > 0)
    ).all()
    labeled = predictions[predictions.amount > 0]
    median = amounts[is_train & (amounts > 0)].median()
    assert (
        abs(np.log(labeled.predicted_amount / labeled.amount)).mean()
        < 0.3 * abs(np.log(median / labeled.amount)).mean()
    )


def test_amount_model_ignores_outliers_and_handles_null_features(spark):
    train_rows = [
        sale(1, product_id=1, amount=amount)
        for amount in (10, 10, 10, 99_999_999, 0, None)
    ]
    test_df = raw(
        spark,
        SALES,
        [sale(1, product_id=1), sale(2, product_id=None, discount_applied=None)],
    )
    predictions_df = AmountModel.fit(raw(spark, SALES, train_rows)).predict(test_df)
    assert values(predictions_df, "predicted_amount") == pytest.approx([10, 10])


def test_region_predictions_beat_mode_baseline_on_holdout(result, sales):
    predictions = result(learning.suggest_sale_region)
    labels = sales.region[sales.sale_date < TRAINING_CUTOFF].dropna()
    assert sorted(predictions.sale_id) == sorted(sales.sale_id.drop(labels.index))
    assert set(predictions.suggested_region) <= set(labels)
    labeled = predictions.dropna(subset="region")
    assert (labeled.region != labeled.suggested_region).sum() < 0.1 * (
        labeled.region != labels.mode()[0]
    ).sum()


def test_region_model_falls_back_from_store_to_customer_to_global_mode(spark):
    train_rows = [
        sale(1, store_id=1, customer_id=key, region="Europe") for key in (1, 2, 3)
    ]
    train_rows += [sale(1, store_id=None, customer_id=4, region="Asia")]
    test_rows = [
        sale(key, store_id=store, customer_id=buyer)
        for key, store, buyer in [(1, 1, 4), (2, None, 4), (3, 9, 9)]
    ]
    predictions_df = RegionModel.fit(raw(spark, SALES, train_rows)).predict(
        raw(spark, SALES, test_rows)
    )
    assert values(predictions_df, "sale_id", "suggested_region") == [
        (1, "Europe"),
        (2, "Asia"),
        (3, "Europe"),
    ]


def test_segments_have_low_inertia_and_assign_buyers_to_nearest_centroid(result, sales):
    buyers = result(learning.customer_segments).set_index("customer_id").sort_index()
    grouped = sales.groupby("customer_id")
    assert buyers.sale_count.to_dict() == grouped.size().to_dict()
    assert buyers.revenue.to_dict() == grouped.amount.sum().to_dict()
    assert list(buyers.recency_days) == [
        (sales.sale_date.max() - day).days for day in grouped.sale_date.max()
    ]
    features = np.log1p(
        buyers[["recency_days", "sale_count", "revenue"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), buyers.segment].sum()
        < 0.35 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95


def test_identical_buyers_form_one_segment(spark):
    sales_df = raw(
        spark, SALES, [sale(key, customer_id=key, amount=None) for key in range(3)]
    )
    assert values(segment_buyers(sales_df), "revenue", "segment") == [(0, 0)] * 3


def test_repeat_scores_rank_returning_buyers_higher(result, sales):
    scored = result(learning.repeat_purchase_scores).set_index("customer_id")
    past_sales = sales[sales.sale_date < date(2025, 1, 1)]
    assert (
        scored.past_sales.to_dict()
        == past_sales.groupby("customer_id").size().to_dict()
    )
    returning_ids = sales.customer_id[
        sales.sale_date.between(date(2025, 1, 1), date(2025, 3, 1))
    ]
    assert (scored.bought_again == scored.index.isin(returning_ids)).all()
    assert scored.score.between(0, 1).all()
    n_pos = scored.bought_again.sum()
    n_neg = (~scored.bought_again).sum()
    assert (
        scored.score.rank()[scored.bought_again].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg) > 0.7


def test_future_sales_do_not_leak_into_repeat_scores(spark):
    months = [date(2024, month, 1) for month in range(1, 13)]
    past_sales = [
        sale(1, customer_id=key, sale_date=month)
        for key in range(1, 13)
        for month in months[:key]
    ]
    future_sales = [
        sale(1, customer_id=key, sale_date=date(2025, 1, 1)) for key in (1, 2, 99)
    ]
    baseline_scores, scores_with_future = (
        dict(
            values(
                score_repeat_purchases(raw(spark, SALES, rows), date(2025, 1, 1)),
                "customer_id",
                "score",
            )
        )
        for rows in (past_sales, past_sales + future_sales)
    )
    assert scores_with_future == pytest.approx(baseline_scores)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    result, sales
):
    purchases = sales.dropna(subset="product_id").astype({"product_id": int})
    is_train = purchases.sale_date < TRAINING_CUTOFF
    train, holdout = (
        set(zip(df.customer_id, df.product_id))
        for df in (purchases[is_train], purchases[~is_train])
    )
    recs = result(learning.product_recommendations)
    recommended = set(zip(recs.customer_id, recs.product_id))
    buyers = {buyer for buyer, _ in train}
    assert set(zip(recs.customer_id, recs.position)) == {
        (buyer, n) for buyer in buyers for n in range(1, 6)
    }
    assert len(recommended - train) == len(recs)
    popularity = Counter(product for _, product in train)
    ranking = sorted(popularity, key=lambda product: (-popularity[product], product))
    baseline = (
        [(buyer, product) for product in ranking if (buyer, product) not in train]
        for buyer in buyers
    )
    assert len(recommended & holdout) > 1.2 * sum(
        len(holdout.intersection(pairs[:5])) for pairs in baseline
    )


def test_buyer_gets_fewer_recommendations_only_when_candidates_run_out(spark):
    purchases = {1: range(8), 2: range(6), 3: [7]}
    sales = [
        sale(1, customer_id=buyer, product_id=product)
        for buyer in purchases
        for product in purchases[buyer]
    ]
    assert Counter(values(recommend(raw(spark, SALES, sales)), "customer_id")) == {
        2: 2,
        3: 5,
    }


def test_accounts_match_across_spelling_variants_but_not_on_email_or_name_alone(spark):
    # All names and email addresses are synthetic.
    accounts = [
        ("Zoë", "Sørby", "zoe.sorby@example.invalid"),
        ("ZOE MARIE", "d'Sorby-Hale", " Zoe.Sorby+shop at EXAMPLE.invalid"),
        ("Sorby", "Zoe", "zoe.srobY@example.invalid"),
        ("Zoey", "Sorby", "zoesorby@example.invalid"),
        (None, "Sorby", "zoe.sorby@example.invalid"),
        ("Tom", "Sorby", "zoe.sorby@example.invalid"),
        ("Zoe", "Sorby", "other.person@example.invalid"),
        ("Zoe", "Sorby", None),
        ("x" * 5000, "y", "z" * 5000),
        *[
            ("Kim", f"Family{letter}", "none@example.invalid")
            for letter in "abcdefghijkl"
        ],
    ]
    rows = [
        customer(key, first_name=first, last_name=last, email=email)
        for key, (first, last, email) in enumerate(accounts)
    ]
    identities_df = resolve_identities(raw(spark, CUSTOMERS, [*rows, customer(None)]))
    assert values(identities_df, "customer_id", "person_id", "account_count") == [
        (key, 0, 5) for key in range(5)
    ]


def test_matching_considers_all_tokens_digits_and_name_and_email_frequency(spark):
    # All names and email addresses are synthetic.
    unrelated_names = [
        ("Ola", f"{consonant}{vowel}" * 4)
        for consonant in "bcdfghjklm"
        for vowel in "aeiou"
    ]
    long_local_part = "jo.park" + "x" * 300
    accounts = [
        ("Kim", "Lee", "desk@example.invalid"),
        ("KIM", "Lée", "desk@example.invalid"),
        ("Jo", "Park", f"{long_local_part}@example.invalid"),
        ("Jo", "Park", f"{long_local_part}@exmple.invalid"),
        ("Anna", "van Dijk", "anna1@example.invalid"),
        ("Anna", "van Berg", "anna2@example.invalid"),
        ("Anna", "van Loon", "anna2@example.invalid"),
        *[
            (*name, "desk@example.invalid")
            for name in [*unrelated_names, ("John", "Smith"), ("John", "Smith")]
        ],
        *[("John", "Smith", f"john.smith{i}@example.invalid") for i in range(1, 301)],
    ]
    rows = [
        customer(key, first_name=first, last_name=last, email=email)
        for key, (first, last, email) in enumerate(accounts)
    ]
    identities_df = resolve_identities(raw(spark, CUSTOMERS, rows))
    assert values(identities_df, "customer_id", "person_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
    ]


@pytest.mark.parametrize("owned", [10_000, 10_001])
def test_recommendations_handle_very_large_purchase_history(spark, owned):
    purchases = {1: range(owned), 2: range(owned + 5)} | {
        buyer: range(-5, 0) for buyer in range(3, 9)
    }
    sales = [
        sale(1, customer_id=buyer, product_id=product)
        for buyer in purchases
        for product in purchases[buyer]
    ]
    recs_df = recommend(raw(spark, SALES, sales)).where("customer_id = 1")
    assert values(recs_df, "product_id") == list(range(owned, owned + 5))


def test_signups_match_existing_customer_transitively(spark):
    # All names and email addresses are synthetic.
    existing_customers = [customer(1, email="ada.stone@example.invalid")]
    signups = [
        customer(7, email="ada.stne@example.invalid"),
        customer(8, email="ada.stn@example.invalid"),
    ]
    signups += [customer(9, first_name="Bo", email=None)] * 2
    signups_df = raw(spark, CUSTOMERS, signups).drop(
        "last_updated", "file_name", "load_time"
    )
    matches_df = match_signups(signups_df, raw(spark, CUSTOMERS, existing_customers))
    assert values(matches_df, *matches_df.columns) == [
        (7, 1, 3, True),
        (8, 1, 3, True),
        (9, 9, 1, False),
    ]
