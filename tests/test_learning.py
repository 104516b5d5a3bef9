"""Tests for ML jobs: brute-force comparisons on edge-case data and evaluation on the sample's held-out months."""

from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from statistics import fmean

import numpy as np
import pytest

from tests.building import at, make_df, make_transaction, make_staged_df
from tests.comparing import (
    assert_same_rows,
    get_reference_rows,
    get_reference_transactions,
)
from txmart import schemas
from txmart.learning import queries
from txmart.learning.categories import predict_categories
from txmart.learning.forecast import forecast_volume
from txmart.learning.fraud import score_fraud
from txmart.learning.queries import FORECAST_HISTORY, TRAINING_CUTOFF
from txmart.learning.segments import behaviour_segments
from txmart.learning.suggestions import suggest_merchants
from txmart.models.staging import get_latest_profiles, read_transactions, read_users
from txmart.rules import KNOWN_CATEGORIES

FRAUD_LABEL_SCHEMA = "tx_id string, is_fraud boolean"


def group_merchants_by_user(transactions) -> dict[str, set]:
    merchants_by_user = defaultdict(set)
    for row in transactions:
        merchants_by_user[row.user_id].add(row.merchant)
    return merchants_by_user


@pytest.mark.parametrize(
    "job",
    [
        "fraud_exposure",
        "fraud_score",
        "behaviour_segments",
        "merchant_suggestions",
        "volume_forecast",
    ],
)
def test_job_returns_no_rows_for_empty_input(spark, empty_dir, job):
    assert getattr(queries, job)(spark, empty_dir).collect() == []


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_fraud_exposure_matches_ten_iterations_of_score_propagation(
    request, session, awkward_dir
):
    transactions = get_reference_transactions(awkward_dir, "user_id", "merchant")
    fraud_labels = dict(get_reference_rows(awkward_dir, "verdicts", "tx_id, is_fraud"))
    merchants_by_user = group_merchants_by_user(transactions)
    users_by_merchant = defaultdict(set)
    for row in transactions:
        users_by_merchant[row.merchant].add(row.user_id)
    defrauded_users = {
        row.user_id for row in transactions if fraud_labels.get(row.tx_id)
    }

    user_scores = {user: float(user in defrauded_users) for user in merchants_by_user}
    for _ in range(10):
        merchant_scores = {
            merchant: fmean(map(user_scores.get, users_by_merchant[merchant]))
            for merchant in users_by_merchant
        }
        neighbour_means = {
            user: fmean(map(merchant_scores.get, merchants_by_user[user]))
            for user in user_scores
        }
        user_scores = {
            user: 0.15 * (user in defrauded_users) + 0.85 * neighbour_means[user]
            for user in user_scores
        }

    expected = [
        ("user", user, len(merchants_by_user[user]), score)
        for user, score in user_scores.items()
    ]
    expected += [
        ("merchant", merchant, len(users_by_merchant[merchant]), score)
        for merchant, score in merchant_scores.items()
    ]
    assert_same_rows(
        queries.fraud_exposure(request.getfixturevalue(session), awkward_dir), expected
    )


def test_fraud_score_exceeds_auc_threshold_on_holdout(spark, sample_dir):
    fraud_labels = dict(get_reference_rows(sample_dir, "verdicts", "tx_id, is_fraud"))
    scored_rows = queries.fraud_score(spark, sample_dir).collect()
    positive_scores, negative_scores = (
        [row.fraud_score for row in scored_rows if fraud_labels.get(row.tx_id) is label]
        for label in (True, False)
    )
    auc = np.greater.outer(positive_scores, negative_scores).mean()
    assert len(positive_scores) >= 15 and auc > 0.85


def test_fraud_score_covers_all_holdout_rows_without_label_leakage(
    as_if_large, awkward_dir
):
    transactions = get_reference_transactions(awkward_dir, "tx_timestamp")
    scored_rows = queries.fraud_score(as_if_large, awkward_dir).collect()
    holdout_rows = [row for row in transactions if row.tx_timestamp >= TRAINING_CUTOFF]
    assert_same_rows(
        [row[:4] for row in scored_rows],
        [(row.source_system, *row[:3]) for row in holdout_rows],
    )
    assert all(0 <= row.fraud_score <= 1 for row in scored_rows)

    train_ids = {
        row.tx_id for row in transactions if row.tx_timestamp < TRAINING_CUTOFF
    }
    train_labels = [
        row
        for row in get_reference_rows(awkward_dir, "verdicts", "tx_id, is_fraud")
        if row[0] in train_ids
    ]
    transactions_df = read_transactions(as_if_large, awkward_dir)
    users_df = read_users(as_if_large, awkward_dir)
    rescored_rows = score_fraud(
        transactions_df,
        users_df,
        make_df(as_if_large, FRAUD_LABEL_SCHEMA, train_labels),
        TRAINING_CUTOFF,
    ).collect()
    assert {row[:2]: row.fraud_score for row in rescored_rows} == pytest.approx(
        {row[:2]: row.fraud_score for row in scored_rows}
    )


def test_fraud_score_falls_back_to_smoothed_rate_for_single_class_labels(spark):
    transactions_df = make_staged_df(
        spark,
        [
            make_transaction("early", tx_timestamp=at("2025-01-01")),
            make_transaction("late", None, user_id=None),
        ],
    )
    users_df = get_latest_profiles(make_df(spark, schemas.RAW_USERS, []))
    scored_df = score_fraud(
        transactions_df,
        users_df,
        make_df(spark, FRAUD_LABEL_SCHEMA, [("early", False)]),
        TRAINING_CUTOFF,
    )
    assert_same_rows(scored_df.select("tx_id", "fraud_score"), [("late", 1 / 3)])


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_segments_have_correct_features_and_compact_clusters(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    transactions_by_user = defaultdict(list)
    for row in get_reference_transactions(data_dir, "user_id", "amount"):
        is_essential = row.category in ("groceries", "utilities", "rent")
        transactions_by_user[row.user_id].append(
            (abs(row.amount), row.source_system == "streaming_kafka", is_essential)
        )
    users = queries.behaviour_segments(spark, data_dir).collect()
    expected_features = [
        (user, len(rows), *map(fmean, zip(*rows)))
        for user, rows in transactions_by_user.items()
    ]
    assert_same_rows([user[:5] for user in users], expected_features)

    features = np.array(
        [
            (np.log(user.transaction_count), np.log1p(user.avg_abs_amount), *user[3:5])
            for user in users
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([user.segment for user in users])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert (
        np.square(features - centroids[segments]).sum()
        <= 0.55 * np.square(features).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_assigns_one_segment_per_distinct_feature_vector(spark, kinds):
    amounts = ["1.10"] * 300 + [f"{i}.15" for i in range(1, kinds)]
    rows = [
        make_transaction(str(i), amount, user_id=str(i))
        for i, amount in enumerate(amounts)
    ]
    groups = (
        behaviour_segments(make_staged_df(spark, rows))
        .select("avg_abs_amount", "segment")
        .distinct()
        .collect()
    )
    assert (
        len(groups) == len({group.segment for group in groups} & set(range(5))) == kinds
    )


@pytest.mark.parametrize(
    "session, dataset", [("spark", "sample_dir"), ("as_if_large", "awkward_dir")]
)
def test_suggests_five_unseen_merchants_per_user(request, session, dataset):
    data_dir = request.getfixturevalue(dataset)
    transactions = get_reference_transactions(
        data_dir, "user_id", "merchant", "tx_timestamp"
    )
    seen_by_user = group_merchants_by_user(
        row for row in transactions if row.tx_timestamp < TRAINING_CUTOFF
    )
    popularity = Counter(
        merchant for merchants in seen_by_user.values() for merchant in merchants
    )

    suggestions = queries.merchant_suggestions(
        request.getfixturevalue(session), data_dir
    ).collect()
    assert_same_rows(
        [row[:2] for row in suggestions],
        [(user, rank) for user in seen_by_user for rank in range(1, 6)],
    )
    suggested_by_user = group_merchants_by_user(suggestions)
    assert all(
        len(suggested_by_user[user] & popularity.keys() - seen_by_user[user]) == 5
        for user in seen_by_user
    )

    if dataset == "sample_dir":
        holdout_by_user = group_merchants_by_user(
            row for row in transactions if row.tx_timestamp >= TRAINING_CUTOFF
        )
        ranking = sorted(
            popularity, key=lambda merchant: (-popularity[merchant], merchant)
        )
        baseline_by_user = {
            user: set(
                [
                    merchant
                    for merchant in ranking
                    if merchant not in seen_by_user[user]
                ][:5]
            )
            for user in seen_by_user
        }
        hits, baseline_hits = (
            sum(len(predicted[user] & holdout_by_user[user]) for user in seen_by_user)
            for predicted in (suggested_by_user, baseline_by_user)
        )
        assert hits > 1.3 * baseline_hits


def test_suggests_all_unseen_merchants_when_fewer_than_five_remain(spark):
    visits = [("everywhere", merchant) for merchant in "abcdefgh"] + [
        ("nearly", merchant) for merchant in "bcdefg"
    ]
    rows = [
        make_transaction(str(i), user_id=user, merchant=merchant)
        for i, (user, merchant) in enumerate(visits)
    ]
    suggestions_df = suggest_merchants(make_staged_df(spark, rows), at("2026-01-01"))
    assert_same_rows(suggestions_df, [("nearly", 1, "a"), ("nearly", 2, "h")])


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(spark):
    days = [date(2025, 1, 1) + timedelta(i) for i in range(16 * 7)]
    daily_volume = {
        day: round((20 + i / 4) * (2 if day.weekday() > 4 else 1))
        for i, day in enumerate(days)
    }

    def run_forecast(input_days):
        rows = [
            make_transaction(
                f"{day} {i}", tx_timestamp=datetime.combine(day, time(23, 59, 59))
            )
            for day in input_days
            for i in range(daily_volume[day])
        ]
        return (
            forecast_volume(make_staged_df(spark, rows), days[0], days[-29])
            .orderBy("forecast_date")
            .collect()
        )

    with_holdout = run_forecast(days)
    without_holdout = run_forecast(days[:-28])
    assert [row.forecast_count for row in with_holdout] == pytest.approx(
        [daily_volume[day] for day in days[-28:]], rel=0.05
    )
    assert [row.forecast_count for row in with_holdout] == pytest.approx(
        [row.forecast_count for row in without_holdout]
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_forecast_includes_correct_baseline_and_actual_counts(spark, request, dataset):
    data_dir, (history_start, history_end) = (
        request.getfixturevalue(dataset),
        FORECAST_HISTORY,
    )
    transactions = get_reference_transactions(data_dir, "category", "tx_timestamp")
    counts = Counter((row.category, row.tx_timestamp.date()) for row in transactions)
    expected = [
        (
            category,
            day,
            fmean(counts[category, history_end - timedelta(lag)] for lag in range(28)),
            counts[category, day],
        )
        for category in {
            category for category, day in counts if history_start <= day <= history_end
        }
        for day in [history_end + timedelta(horizon) for horizon in range(1, 29)]
    ]
    forecast_df = queries.volume_forecast(spark, data_dir)
    assert_same_rows(forecast_df.drop("forecast_count"), expected)
    predicted, baseline, actual = np.array(
        [row[2:] for row in forecast_df.collect()], dtype=float
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if dataset == "sample_dir":
        assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()


def test_category_predictions_are_accurate_on_holdout_and_unseen_merchants(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    valid_rows = [
        row
        for row in get_reference_transactions(data_dir, "tx_timestamp")
        if row.category in KNOWN_CATEGORIES
    ]
    train_merchants = {
        row.merchant for row in valid_rows if row.tx_timestamp < TRAINING_CUTOFF
    }
    predictions = queries.categorise_transactions(spark, data_dir).collect()
    labelled_rows = [row for row in predictions if row.category in KNOWN_CATEGORIES]
    unseen_merchant_rows = [
        row for row in labelled_rows if row.merchant not in train_merchants
    ]
    assert fmean(row.predicted_category == row.category for row in labelled_rows) > 0.95
    assert (
        fmean(row.predicted_category == row.category for row in unseen_merchant_rows)
        > 0.85
    )


def test_predicted_category_is_a_training_label_or_null_without_training_data(spark):
    rows_to_predict = [
        make_transaction("later"),
        make_transaction("undated", None, tx_timestamp=None, merchant=None),
    ]
    pre_cutoff_fields = {"tx_timestamp": at("2025-01-01"), "merchant": "Elsewhere"}
    rows_to_predict.append(
        make_transaction("invalid", category="Rent", **pre_cutoff_fields)
    )
    for train_rows, expected_category in [
        ([], None),
        ([make_transaction("learned", category="rent", **pre_cutoff_fields)], "rent"),
    ]:
        predictions_df = predict_categories(
            make_staged_df(spark, rows_to_predict + train_rows), TRAINING_CUTOFF
        ).select("tx_id", "predicted_category")
        assert_same_rows(
            predictions_df,
            [(row["tx_id"], expected_category) for row in rows_to_predict],
        )
