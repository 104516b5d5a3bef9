"""Test reports and quality checks on small synthetic datasets against hand-calculated results.

The data targets edge cases that SQL and Spark could both get wrong: ties, nulls, missing months, and boundary values.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.building import at, make_df, make_transaction, make_user, make_staged_df
from tests.comparing import assert_same_rows
from txmart import rules, schemas
from txmart.functions import labels
from txmart.models.merchants import build_merchant_master
from txmart.models.staging import get_latest_profiles
from txmart.quality import model_checks, raw_checks
from txmart.reports import channels, customers, risk, trends
from txmart.scratch import materialize

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))


def make_user_transaction(
    tx_id: str,
    user_id: str | None,
    day: str | None,
    category: str | None,
    amount: str | None,
    **overrides,
) -> dict:
    return make_transaction(
        tx_id,
        amount,
        user_id=user_id,
        tx_timestamp=day and at(f"2025-{day}"),
        category=category,
        **overrides,
    )


@pytest.fixture(scope="module")
def transactions(spark):
    batch_rows = [
        make_user_transaction("1", "ann", "01-10", "rent", "100.00", merchant="Homes"),
        make_user_transaction(
            "2", "ann", "02-10", "salary", "300.00", merchant="A Bank"
        ),
        make_user_transaction("3", "bo", "01-12", "rent", "150.00", merchant="Flats"),
        make_user_transaction(
            "4", "stranger", "01-31 23:59:59", "travel", None, merchant="Homes"
        ),
    ]
    stream_rows = [
        make_user_transaction("5", "ann", "04-10", "rent", "50.00", merchant="Homes"),
        make_user_transaction("6", None, None, None, "-10.00", merchant=None),
    ]
    return materialize(make_staged_df(spark, batch_rows, stream_rows))


@pytest.fixture(scope="module")
def users(spark):
    defaults = {
        "registration_date": at("2025-01-31"),
        "risk_profile": "moderate",
        "state": "OR",
    }
    rows = [
        make_user(
            "ann",
            customer_tier="gold",
            age=24,
            preferred_categories="Rent, rent,travel",
            **defaults,
        ),
        make_user(
            "bo",
            customer_tier="silver",
            age=25,
            **defaults | {"registration_date": at("2025-02-01")},
        ),
        make_user("cy", customer_tier="gold", preferred_categories="rent", **defaults),
    ]
    return materialize(get_latest_profiles(make_df(spark, schemas.RAW_USERS, rows)))


def test_tied_tiers_share_rank_and_null_revenue_is_unranked(transactions, users):
    assert_same_rows(
        customers.revenue_by_segment(transactions, users),
        [
            ("gold", "essential", 2, 1, 150, 1),
            ("silver", "essential", 1, 1, 150, 1),
            ("gold", "income", 1, 1, 300, 1),
            (None, "discretionary", 1, 1, None, None),
            (None, "other", 1, 0, -10, 1),
        ],
    )


def test_null_income_bracket_is_distinct_from_subtotal(transactions, users):
    subtotals_df = customers.spend_by_demographics(transactions, users).where(
        "age_group IS NULL AND region IS NULL"
    )
    assert_same_rows(
        subtotals_df,
        [
            (level, None, None, None, 4, 2, 600, 150.0)
            for level in ("all", "income_bracket")
        ],
    )


def test_user_without_transactions_has_zero_lifetime_value_and_counts_in_median(
    transactions, users
):
    lifetime_value_df = customers.lifetime_value_by_risk(transactions, users)
    assert_same_rows(lifetime_value_df, [("moderate", 3, 2, 600, 200.0, 150.0, 450)])


def test_growth_is_null_after_month_without_transactions(transactions, users):
    assert_same_rows(
        customers.segment_growth(transactions, users)
        .where("customer_tier = 'gold'")
        .drop("customer_tier"),
        [
            (JANUARY, 1, 100, None, None, None),
            (FEBRUARY, 1, 300, 1, 100, 2.0),
            (APRIL, 1, 50, None, None, None),
        ],
    )


def test_cumulative_cash_flow_carries_over_month_without_transactions(transactions):
    assert_same_rows(
        customers.monthly_cash_flow(transactions),
        [
            ("ann", JANUARY, 0, 100, -100, -100),
            ("ann", FEBRUARY, 300, 0, 300, 200),
            ("ann", APRIL, 0, 50, -50, 150),
            ("bo", JANUARY, 0, 150, -150, -150),
        ],
    )


def test_cohort_includes_inactive_users_and_excludes_transactions_before_cohort_month(
    transactions, users
):
    assert_same_rows(
        customers.cohort_retention(transactions, users),
        [
            (JANUARY, 0, 2, 1, 0.5, 100, 50.0),
            (JANUARY, 1, 2, 1, 0.5, 300, 200.0),
            (JANUARY, 3, 2, 1, 0.5, 50, 225.0),
            (FEBRUARY, 0, 1, 0, 0.0, 0, 0.0),
        ],
    )


def test_preferred_categories_are_normalised_and_deduplicated(transactions, users):
    expected = [("rent", 2, 1, 2, 150, 450, 1 / 3), ("travel", 1, 0, 0, 0, 450, 0.0)]
    assert_same_rows(customers.preference_vs_spend(transactions, users), expected)


def test_channel_reports_compare_batch_and_stream(transactions, users):
    assert_same_rows(
        channels.channel_by_tier(transactions, users),
        [
            ("gold", 2, 1, 1, 1, 400, 50, 1 / 3),
            ("silver", 1, 0, 1, 0, 150, None, 0.0),
            (None, 1, 1, 1, 0, None, -10, 0.5),
        ],
    )
    expected_users = [("ann", 2, 1, 400, 50, at("2025-01-10"), at("2025-04-10"))]
    assert_same_rows(channels.users_in_both_channels(transactions), expected_users)
    expected_transitions = [
        ("rent", "salary", 1, 1, 0, 1.0),
        ("salary", "rent", 1, 1, 1, 1.0),
    ]
    assert_same_rows(channels.user_journey(transactions), expected_transitions)


def test_channel_tie_prefers_batch_and_zero_total_has_null_shares(spark):
    tied_df = channels.value_by_source(
        make_staged_df(
            spark, [make_transaction("a", "0.00")], [make_transaction("b", None)]
        )
    )
    assert_same_rows(
        tied_df,
        [
            ("ann", rules.BATCH_SOURCE, 1, 0, None, True),
            ("ann", rules.STREAM_SOURCE, 1, 0, None, False),
        ],
    )


def test_percentiles_are_interpolated_and_skip_null_amounts(transactions):
    percentiles_df = channels.spend_by_source(transactions).select(
        "refund_share", *channels.PERCENTILES, "source_system"
    )
    assert_same_rows(
        percentiles_df,
        [
            (0.0, 125.0, 150.0, 225.0, 285.0, rules.BATCH_SOURCE),
            (0.5, 5.0, 20.0, 35.0, 47.0, rules.STREAM_SOURCE),
        ],
    )


def test_category_trends_again_after_gap_and_missing_days_are_zero_filled(
    transactions, users
):
    expected_trending = [
        (JANUARY, 1, "rent", 2, 0, 2),
        (FEBRUARY, 1, "salary", 1, 0, 1),
        (APRIL, 1, "rent", 1, 0, 1),
    ]
    assert_same_rows(
        trends.trending_categories(transactions, users).drop("region"),
        expected_trending,
    )
    daily_df = trends.daily_trend(transactions).where(
        "category = 'rent' AND full_date IN ('2025-01-16', '2025-01-17')"
    )
    metrics_df = daily_df.select("weekly_change", "transaction_count", "avg_amount_7d")
    assert_same_rows(metrics_df, [(0, 0, 250 / 7), (-1, 0, 150 / 7)])


def test_january_is_in_third_fiscal_quarter(transactions):
    subtotals_df = trends.fiscal_category_report(transactions).where(
        "row_level IN ('year', 'quarter')"
    )
    expected = [
        ("year", 2025, None, 5, 600),
        ("quarter", 2025, 3, 4, 550),
        ("quarter", 2025, 4, 1, 50),
    ]
    assert_same_rows(subtotals_df.drop("category_group", "category"), expected)


def test_merchant_ranking_breaks_ties_by_name_and_excludes_banks(transactions):
    ranked_df = risk.risky_merchants(transactions)
    assert_same_rows(
        ranked_df, [(1, "Flats", "other", 1, 1, 150), (2, "Homes", "other", 3, 2, 150)]
    )


def test_fraud_rate_uses_only_reviewed_transactions(spark, transactions):
    fraud_labels_df = make_df(
        spark,
        "tx_id string, is_fraud boolean",
        [("1", True), ("4", True), ("6", False)],
    )
    rates_df = risk.fraud_rate_by_merchant_type(transactions, fraud_labels_df)
    assert_same_rows(
        rates_df, [("other", 5, 3, 2, 100, 2 / 3), ("financial", 1, 0, 0, 0, None)]
    )


def test_amount_at_exactly_three_standard_deviations_is_not_an_outlier(
    spark, warehouse, users
):
    """With 17 amounts at the mean and two at mean +/- d, the sample standard deviation is d / 3."""
    amounts = {
        "ann": ["10.10"] * 17 + ["9.80", "10.40"],
        "bo": ["10.10"] * 18 + ["9.80", "10.40"],
    }
    rows = [
        make_transaction(f"{user_id}{n}", amount, user_id=user_id)
        for user_id in amounts
        for n, amount in enumerate(amounts[user_id])
    ]
    counts_df = risk.unusual_spend(
        warehouse, make_staged_df(spark, rows), users
    ).select("customer_tier", "unusual_count")
    assert_same_rows(counts_df, [("gold", 0), ("silver", 2)])


def test_monthly_label_thresholds_are_exclusive(spark):
    expected = [
        (50, 1000.01, "high_spender", "low_risk"),
        (51, 200.0, "medium_spender", "low_risk"),
        (51, 200.01, "medium_spender", "medium_risk"),
        (100, 1000.0, "medium_spender", "medium_risk"),
        (101, 500.0, "medium_spender", "medium_risk"),
        (101, 500.01, "medium_spender", "high_risk"),
        (102, 100.0, "low_spender", "low_risk"),
        (103, None, "low_spender", "low_risk"),
    ]
    monthly_df = make_df(
        spark, "payments long, mean double", [row[:2] for row in expected]
    )
    labelled_df = monthly_df.select(
        "*", labels.spending_pattern("mean"), labels.risk_indicator("payments", "mean")
    )
    assert_same_rows(labelled_df, expected)


def test_merchant_name_variants_are_merged_with_lexicographic_tiebreak(spark):
    names = [
        " POS|Café #12 * ref * 2",
        "café",
        "café",
        "CAFÉ ",
        "CAFÉ ",
        "Cafe",
        "Café #1 #2",
        None,
    ]
    master_df = build_merchant_master(
        make_staged_df(
            spark,
            [make_transaction(str(n), merchant=name) for n, name in enumerate(names)],
        )
    )
    merchants_df = master_df.select(
        "match_name", "master_name", "spelling_count", "master_transactions"
    ).distinct()
    assert_same_rows(
        merchants_df,
        [
            ("café", "CAFÉ ", 3, 5),
            ("cafe", "Cafe", 1, 1),
            ("café #1", "Café #1 #2", 1, 1),
        ],
    )


def test_accuracy_checks_allow_boundary_values_and_nulls(spark):
    rows = [
        make_transaction("on the bounds", "2000.00", tx_timestamp=at("2025-07-01")),
        make_transaction(
            "nulls", None, currency=None, category=None, tx_timestamp=None
        ),
        make_transaction(
            "beyond",
            "-200.01",
            currency="usd",
            category="Rent",
            tx_timestamp=at("2026-09-27"),
        ),
    ]
    failures_df = model_checks.accuracy_failures(make_staged_df(spark, rows)).select(
        "tx_id", "rule_name"
    )
    violated_rules = "amount_range", "currency", "category", "date_range", "future"
    assert_same_rows(failures_df, [("beyond", rule) for rule in violated_rules])
    assert_same_rows(
        model_checks.calendar_coverage(make_staged_df(spark, rows)),
        [(3, 1, 0, 1, 1, False)],
    )


def test_duplicate_key_is_ambiguous_only_if_latest_rows_conflict(spark):
    later = at("2025-08-01")
    rows = [
        make_transaction("copy"),
        make_transaction("copy"),
        make_transaction("tie"),
        make_transaction("tie", None),
        make_transaction(None),
        make_transaction(None),
    ]
    rows += [
        make_transaction("fixed"),
        make_transaction("fixed", "1.00", ingested_at=later),
    ]
    duplicates_df = raw_checks.repeated_keys(
        {"raw_transactions_batch": make_df(spark, schemas.RAW_BATCH, rows)}
    )
    expected = [("copy", 1, False), ("tie", 2, True), ("fixed", 2, False)]
    assert_same_rows(
        duplicates_df.select("key_value", "version_count", "ambiguous"), expected
    )


def test_file_is_late_if_first_loaded_over_one_day_after_month_end(spark):
    loads = [
        ("in time", "2025-07-02"),
        ("in time", "2025-09-01"),
        ("late", "2025-07-02 00:00:01"),
    ]
    raw_df = make_df(
        spark,
        schemas.RAW_BATCH,
        [
            make_transaction(tx_id, ingested_at=at(load_time))
            for tx_id, load_time in loads
        ],
    )
    freshness_df = raw_checks.freshness(raw_df, make_df(spark, schemas.RAW_STREAM, []))
    assert_same_rows(
        freshness_df.select("transaction_count", "late_count", "max_delay_seconds"),
        [(2, 1, 86401.0)],
    )


def test_error_rate_equal_to_threshold_fails(spark):
    files_df = make_df(
        spark,
        "target_table string, rows_processed long, rows_rejected long",
        [("any", 200, 1)],
    )
    rates_df = raw_checks.compute_error_rates(
        files_df, make_df(spark, "message_count long, attempted long", [(201, 200)])
    )
    expected = [
        ("transaction_files", 0.005, False),
        ("user_files", None, True),
        ("messages", 1 / 201, True),
    ]
    assert_same_rows(rates_df.select("source_name", "error_rate", "passed"), expected)


def test_cross_channel_timestamps_are_compared_at_second_precision(spark):
    stream_row = make_transaction(
        "a", "9.50", tx_timestamp=at("2025-06-01 12:00:00.9"), category=None
    )
    duplicates_df = model_checks.cross_channel_duplicates(
        make_staged_df(spark, [make_transaction("a")], [stream_row])
    )
    assert_same_rows(
        duplicates_df.select("amount_gap", "differing_fields"),
        [(Decimal("0.50"), "amount,category")],
    )


def test_unregistered_user_affects_merchant_category_but_is_excluded_from_counts(spark):
    profiles_df = make_df(
        spark,
        "user_id string, risk_profile string",
        [("ann", "moderate"), ("bo", None)],
    )
    rows = [
        make_transaction("1", category="rent"),
        make_transaction("2", user_id="stranger", category="dining"),
    ]
    rows += [
        make_transaction("3", merchant="Rail", category="travel"),
        make_transaction("4", user_id="bo"),
        make_transaction("5", merchant=None),
    ]
    expected = [
        ("moderate", "dining", 1, 0.5, 0.75),
        ("moderate", "travel", 1, 0.5, 1.5),
    ]
    expected += [(None, "dining", 1, 1.0, 1.5)]
    assert_same_rows(
        risk.risk_by_category(make_staged_df(spark, rows), profiles_df), expected
    )


def test_high_risk_month_requires_over_100_large_transactions(spark, users):
    counts_by_day = {"01-31 23:59:59": 101, "02-01": 100, None: 3}
    rows = [
        make_user_transaction(f"{day} {n}", "ann", day, "rent", "501.00")
        for day, count in counts_by_day.items()
        for n in range(count)
    ]
    states_df = risk.high_risk_geography(make_staged_df(spark, rows), users).drop(
        "region"
    )
    assert_same_rows(states_df, [("OR", 201, 101, 1, 50601, 101 / 201)])


def test_completeness_treats_blanks_as_missing_and_passes_empty_table_with_null_ratio(
    spark,
):
    df = make_df(
        spark, "name string, age int", [("a", 0), ("", 1), ("  ", 2), (None, 3)]
    )
    expected = [
        ("some", "name", 4, 1, 2, 0.25, False),
        ("some", "age", 4, 0, 0, 1.0, True),
    ]
    expected += [("none", "age", 0, 0, 0, None, True)]
    assert_same_rows(
        raw_checks.completeness({"some": df, "none": df.select("age").limit(0)}),
        expected,
    )


def test_uppercase_user_id_is_reported_as_unregistered_with_case_insensitive_match(
    spark, users
):
    transactions_df = make_staged_df(
        spark,
        [make_transaction("1"), make_transaction("2", user_id=None)],
        [make_transaction("3", user_id="BO")],
    )
    expected = [
        ("BO", "unregistered", 0, 1, "bo"),
        *((user_id, "no_transactions", 0, 0, None) for user_id in ("bo", "cy")),
    ]
    assert_same_rows(
        model_checks.find_unmatched_users(transactions_df, users), expected
    )


def test_reports_reverted_correction_and_ignores_unchanged_reload(spark):
    loads = [
        ("10.00", "2025-07-01"),
        (None, "2025-07-02"),
        (None, "2025-07-03"),
        ("10.00", "2025-07-04"),
    ]
    raw_df = make_df(
        spark,
        schemas.RAW_BATCH,
        [
            make_transaction("a", amount, ingested_at=at(load_time))
            for amount, load_time in loads
        ],
    )
    corrections_df = model_checks.find_corrections(
        raw_df, make_df(spark, schemas.RAW_STREAM, [])
    )
    assert_same_rows(
        corrections_df,
        [
            (
                rules.BATCH_SOURCE,
                "a",
                at("2025-07-02"),
                at("2025-07-04"),
                "amount",
                None,
                10,
            )
        ],
    )


def test_reconciliation_assigns_corrected_row_to_new_file_and_excludes_undated_row_from_daily_fact(
    spark,
):
    rows = [
        make_transaction("a", source_file="first.csv"),
        make_transaction("b", "5.00", source_file="first.csv", tx_timestamp=None),
    ]
    rows += [
        make_transaction(
            "a", "7.00", source_file="fix.csv", ingested_at=at("2025-08-01")
        )
    ]
    stream_df = make_df(
        spark, schemas.RAW_STREAM, [make_transaction("c"), make_transaction("c")]
    )
    assert_same_rows(
        raw_checks.reconcile_sources(
            make_df(spark, schemas.RAW_BATCH, rows), stream_df
        ),
        [
            (rules.BATCH_SOURCE, "first.csv", 2, 1, 1, 0, 15, 5, 0),
            (rules.BATCH_SOURCE, "fix.csv", 1, 1, 0, 1, 7, 7, 7),
            (rules.STREAM_SOURCE, None, 2, 1, 1, 1, 20, 10, 10),
        ],
    )


def test_hourly_volume_truncates_to_hour_and_has_null_region_for_unregistered_user(
    transactions, users
):
    hourly_df = trends.volume_by_hour(transactions, users)
    assert hourly_df.count() == 5
    assert_same_rows(
        hourly_df.where("region IS NULL"), [(at("2025-01-31 23:00"), None, 1, 1, None)]
    )
