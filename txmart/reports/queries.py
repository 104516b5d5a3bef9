"""Entry points that run each report on a dataset."""

from pyspark.sql import DataFrame, SparkSession

from txmart.models.dimensions import build_date_dimension
from txmart.models.staging import (
    read_payer_ids,
    read_transactions,
    read_users,
    read_verdicts,
)
from txmart.reports import channels, customers, risk, sketches, trends
from txmart.warehouse import Warehouse


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer tiers by revenue within each category group."""
    return customers.revenue_by_segment(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def spend_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by age group, income bracket and region, including all subtotals."""
    return customers.spend_by_demographics(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def lifetime_value_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer lifetime value by risk profile."""
    return customers.lifetime_value_by_risk(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth for each customer tier."""
    return customers.segment_growth(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per user for each monthly registration cohort."""
    return customers.cohort_retention(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's monthly income, expenses and running net total."""
    return customers.monthly_cash_flow(read_transactions(spark, data_dir))


def preference_vs_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' stated category preferences with their actual spend."""
    return customers.preference_vs_spend(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def channel_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and streaming channels for each customer tier."""
    return channels.channel_by_tier(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def users_in_both_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with transactions in both channels."""
    return channels.users_in_both_channels(read_transactions(spark, data_dir))


def value_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each user's value by channel."""
    return channels.value_by_source(read_transactions(spark, data_dir))


def spend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of amounts per channel, with exact percentiles."""
    return channels.spend_by_source(read_transactions(spark, data_dir))


def user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user transitions between categories and channels."""
    return channels.user_journey(read_transactions(spark, data_dir))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction volume by hour and region."""
    return trends.volume_by_hour(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fastest-growing categories per region and month."""
    return trends.trending_categories(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def fiscal_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up amounts by fiscal year, fiscal quarter and category hierarchy."""
    return trends.fiscal_category_report(read_transactions(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series with moving averages for each category."""
    return trends.daily_trend(read_transactions(spark, data_dir))


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily transaction count, user count and total amount."""
    return trends.calendar_activity(
        read_transactions(spark, data_dir), build_date_dimension(spark)
    )


def risky_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants by total amount among those with the highest risk rating."""
    return risk.risky_merchants(read_transactions(spark, data_dir))


def unusual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of outlier amounts per customer segment, relative to each user's baseline."""
    warehouse = Warehouse.sandbox(spark)
    return risk.unusual_spend(
        warehouse, read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate transactions by user risk profile and merchant category."""
    transactions = read_transactions(spark, data_dir)
    users = read_users(spark, data_dir)
    return risk.risk_by_category(transactions, users, read_payer_ids(spark, data_dir))


def high_risk_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate high-risk transactions by state and region."""
    return risk.high_risk_geography(
        read_transactions(spark, data_dir), read_users(spark, data_dir)
    )


def fraud_rate_by_merchant_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confirmed fraud rate for each merchant type."""
    return risk.fraud_rate_by_merchant_type(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time distinct users and merchants from stored daily sketches."""
    daily = sketches.daily_sketches(read_transactions(spark, data_dir))
    return sketches.active_users(
        Warehouse.sandbox(spark)["daily_sketches"].replace(daily)
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per channel, category and month."""
    return sketches.estimate_amount_percentiles(read_transactions(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for approximately 1% or more of a channel's transactions."""
    return sketches.find_frequent_merchants(read_transactions(spark, data_dir))
