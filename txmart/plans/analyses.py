"""Registries of reports, data quality checks and ML jobs, each wired to its warehouse input tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from txmart.functions.times import in_calendar
from txmart.learning.categories import predict_categories
from txmart.learning.exposure import fraud_exposure
from txmart.learning.forecast import forecast_volume
from txmart.learning.fraud import score_fraud
from txmart.learning.segments import behaviour_segments
from txmart.learning.suggestions import suggest_merchants
from txmart.models import dimensions, facts, snapshots, staging
from txmart.models.identities import resolve_identities
from txmart.models.spending import spending_is_current
from txmart.quality import model_checks, monitor, raw_checks
from txmart.reports import channels, customers, risk, rollups, sketches, trends
from txmart.schemas import RAW_TABLES, RAW_TRANSACTION_TABLES
from txmart.warehouse import Warehouse


@dataclass(frozen=True)
class AnalysisInputs:
    """Input tables for analyses. ML jobs train on data before `as_of`, and the forecast history starts at `since`.

    By default, transactions and users are staged from the raw tables, so they are always current. With `built` they
    are read from `current_transactions` and `dim_users` instead, which avoids the deduplication shuffle; the monthly
    and segment reports then read `user_spend`, if it is equally fresh.
    """

    warehouse: Warehouse
    as_of: datetime
    built: bool = False
    since: date | None = None

    @property
    def raw(self) -> dict[str, DataFrame]:
        return {name: self.warehouse.read(name) for name in RAW_TABLES}

    @property
    def raw_transactions(self) -> list[DataFrame]:
        return [self.warehouse.read(name) for name in RAW_TRANSACTION_TABLES]

    @property
    def transactions(self) -> DataFrame:
        if self.built:
            return self.warehouse.read("current_transactions")
        return staging.stage_transactions(*self.raw_transactions)

    @property
    def spending(self) -> DataFrame:
        if self.built and spending_is_current(self.warehouse):
            return rollups.rollup_as_transactions(self.warehouse.read("user_spend"))
        return self.transactions

    @property
    def payers(self) -> DataFrame:
        return staging.payers(*self.raw_transactions)

    @property
    def users(self) -> DataFrame:
        if self.built:
            return self.warehouse.read("dim_users").select(*dimensions.PROFILE_COLUMNS)
        return staging.get_latest_profiles(
            self.warehouse.read("raw_user_registrations")
        )

    @property
    def verdicts(self) -> DataFrame:
        return staging.get_latest_verdicts(self.warehouse.read("fraud_reviews"))

    @property
    def daily_sketches(self) -> DataFrame:
        return (
            self.warehouse.read("daily_sketches")
            if self.built
            else sketches.daily_sketches(self.transactions)
        )


Analysis = Callable[[AnalysisInputs], DataFrame]


def _calendar_activity(data: AnalysisInputs) -> DataFrame:
    return trends.calendar_activity(
        data.transactions, dimensions.build_date_dimension(data.warehouse.spark)
    )


def _transactions_as_of_user(data: AnalysisInputs) -> DataFrame:
    return snapshots.join_user_as_of(
        data.transactions, data.warehouse.read("dim_users_scd2"), data.payers
    )


def _error_rates(data: AnalysisInputs) -> DataFrame:
    file_loads, consumer_counts = (
        data.warehouse[name].create().read()
        for name in ("file_loads", "consumer_counts")
    )
    return raw_checks.compute_error_rates(file_loads, consumer_counts)


def _orphaned_keys(data: AnalysisInputs) -> DataFrame:
    return model_checks.find_orphaned_keys(
        {name: data.warehouse.read(name) for name in model_checks.STAR_TABLES}
    )


def _metric_drift(data: AnalysisInputs) -> DataFrame:
    return model_checks.detect_metric_drift(
        data.warehouse.read("int_transactions_metrics"), data.transactions
    )


def _volume_forecast(data: AnalysisInputs) -> DataFrame:
    """Forecast volume. By default, the history starts at the first transaction within the business calendar."""
    yesterday = data.as_of.date() - timedelta(days=1)
    calendar_transactions = data.transactions.where(in_calendar("tx_timestamp"))
    start_date = (
        data.since
        or calendar_transactions.selectExpr(
            f"least(date(min(tx_timestamp)), DATE '{yesterday}')"
        ).first()[0]
    )
    return forecast_volume(data.transactions, start_date, yesterday)


def _test_trends(data: AnalysisInputs) -> DataFrame:
    """Compare the latest build's test results with those of the previous build."""
    history = data.warehouse.read("test_history")
    latest = monitor.compare_builds(history).join(
        history.selectExpr("max(built_at) AS built_at"), "built_at"
    )
    return latest.selectExpr("*", "NOT alert AS passed")


REPORTS: dict[str, Analysis] = {
    "revenue_by_segment": lambda data: customers.revenue_by_segment(
        data.spending, data.users
    ),
    "spend_by_demographics": lambda data: customers.spend_by_demographics(
        data.spending, data.users
    ),
    "lifetime_value_by_risk": lambda data: customers.lifetime_value_by_risk(
        data.spending, data.users
    ),
    "segment_growth": lambda data: customers.segment_growth(data.spending, data.users),
    "cohort_retention": lambda data: customers.cohort_retention(
        data.spending, data.users
    ),
    "monthly_cash_flow": lambda data: customers.monthly_cash_flow(data.spending),
    "preference_vs_spend": lambda data: customers.preference_vs_spend(
        data.transactions, data.users
    ),
    "channel_by_tier": lambda data: channels.channel_by_tier(data.spending, data.users),
    "users_in_both_channels": lambda data: channels.users_in_both_channels(
        data.transactions
    ),
    "value_by_source": lambda data: channels.value_by_source(data.transactions),
    "spend_by_source": lambda data: channels.spend_by_source(data.transactions),
    "user_journey": lambda data: channels.user_journey(data.transactions),
    "volume_by_hour": lambda data: trends.volume_by_hour(data.transactions, data.users),
    "trending_categories": lambda data: trends.trending_categories(
        data.spending, data.users
    ),
    "fiscal_category_report": lambda data: trends.fiscal_category_report(
        data.transactions
    ),
    "daily_trend": lambda data: trends.daily_trend(data.transactions),
    "calendar_activity": _calendar_activity,
    "risky_merchants": lambda data: risk.risky_merchants(data.transactions),
    "unusual_spend": lambda data: risk.unusual_spend(
        data.warehouse, data.transactions, data.users
    ),
    "risk_by_category": lambda data: risk.risk_by_category(
        data.transactions, data.users, data.payers
    ),
    "high_risk_geography": lambda data: risk.high_risk_geography(
        data.transactions, data.users
    ),
    "fraud_rate_by_merchant_type": lambda data: risk.fraud_rate_by_merchant_type(
        data.transactions, data.verdicts
    ),
    "approx_active_users": lambda data: sketches.active_users(data.daily_sketches),
    "approx_amount_percentiles": lambda data: sketches.estimate_amount_percentiles(
        data.transactions
    ),
    "approx_heavy_merchants": lambda data: sketches.find_frequent_merchants(
        data.transactions
    ),
    "transactions_in_base_currency": lambda data: facts.convert_to_base_currency(
        data.transactions
    ),
    "transactions_as_of_user": _transactions_as_of_user,
    "user_change_audit": lambda data: snapshots.build_user_change_log(
        data.warehouse.read("int_users_snapshot")
    ),
    "resolve_user_identities": lambda data: resolve_identities(data.users),
}

CHECKS: dict[str, Analysis] = {
    "completeness": lambda data: raw_checks.completeness(data.raw),
    "repeated_keys": lambda data: raw_checks.repeated_keys(data.raw),
    "freshness": lambda data: raw_checks.freshness(*data.raw_transactions),
    "error_rate": _error_rates,
    "reconcile_layers": lambda data: raw_checks.reconcile_sources(
        *data.raw_transactions
    ),
    "accuracy": lambda data: model_checks.accuracy(
        data.warehouse, data.transactions
    ).failures,
    "accuracy_summary": lambda data: model_checks.accuracy(
        data.warehouse, data.transactions
    ).summary,
    "references": _orphaned_keys,
    "users_across_sources": lambda data: model_checks.find_unmatched_users(
        data.transactions, data.users
    ),
    "cross_channel_duplicates": lambda data: model_checks.cross_channel_duplicates(
        data.transactions
    ),
    "transaction_corrections": lambda data: model_checks.find_corrections(
        *data.raw_transactions
    ),
    "daily_metrics_drift": _metric_drift,
    "calendar_coverage": lambda data: model_checks.calendar_coverage(data.transactions),
    "test_trends": _test_trends,
}

ML_ANALYSES: dict[str, Analysis] = {
    "fraud_exposure": lambda data: fraud_exposure(data.transactions, data.verdicts),
    "fraud_score": lambda data: score_fraud(
        data.transactions, data.users, data.verdicts, data.as_of
    ),
    "behaviour_segments": lambda data: behaviour_segments(data.transactions),
    "merchant_suggestions": lambda data: suggest_merchants(
        data.transactions, data.as_of
    ),
    "categorise_transactions": lambda data: predict_categories(
        data.transactions, data.as_of
    ),
    "volume_forecast": _volume_forecast,
}
