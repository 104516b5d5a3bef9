"""Dimension and bridge tables of the star schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from txmart import rules
from txmart.functions import labels, alias_columns, to_sql_literals, times
from txmart.functions.keys import json_hash_key, surrogate_key
from txmart.functions.measures import total
from txmart.schemas import USER_COLUMNS

PROFILE_COLUMNS = (*USER_COLUMNS, "age_group", "region")
BEHAVIOUR_LABELS = ("spending_pattern", "frequency_pattern", "risk_indicator")
_ACTIVE_FLAGS = {"is_active": "true", "is_current": "true"}


def build_user_history_dimension(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the SCD Type 2 user dimension: one row per version, with its key, validity range and `extra_columns`."""
    return versions.withColumn(
        "user_key", surrogate_key("user_id", "valid_from")
    ).selectExpr(
        "user_key",
        *PROFILE_COLUMNS,
        "valid_from AS effective_date",
        "valid_to AS end_date",
        "valid_to IS NULL AS is_current",
        *extra_columns,
    )


def build_user_dimension(profiles: DataFrame) -> DataFrame:
    """Return one row per user. The surrogate key depends only on user_id and is the one that fact tables reference."""
    return profiles.select(
        surrogate_key("user_id").alias("user_key"), "*", lit(True).alias("is_current")
    )


def build_current_user_dimension(user_history: DataFrame) -> DataFrame:
    """Build the user dimension from the current versions in `user_history`, keeping their effective dates."""
    return build_user_dimension(
        user_history.where("is_current").selectExpr(
            *PROFILE_COLUMNS, "effective_date", "end_date"
        )
    )


def build_merchant_dimension(transactions: DataFrame) -> DataFrame:
    """Return one row per merchant. If it has several categories, use the minimum so that builds are deterministic."""
    merchants = transactions.groupBy("merchant").agg(
        F.min("category").alias("category")
    )
    return merchants.select(
        *alias_columns(
            merchant_key=surrogate_key("merchant"),
            merchant_id="merchant",
            merchant_name="merchant",
            merchant_category="category",
            business_type=labels.business_type("merchant"),
            risk_rating=labels.risk_rating("business_type", "category"),
            **{
                name: to_sql_literals(value)
                for name, value in rules.MERCHANT_LOCATION.items()
            },
            **_ACTIVE_FLAGS,
        )
    )


def build_category_dimension(transactions: DataFrame) -> DataFrame:
    """Return one row per category, with its group, type and business unit."""
    categories = transactions.select("category").distinct()
    return categories.select(
        *alias_columns(
            category_key=surrogate_key("category"),
            category_name="category",
            category_group=labels.category_group("category"),
            category_type=labels.category_type("category"),
            business_unit=labels.business_unit("category_group"),
            **_ACTIVE_FLAGS,
        )
    )


def build_currency_dimension(transactions: DataFrame) -> DataFrame:
    """Return one row per currency, with its type, region and fixed exchange rate."""
    currencies = transactions.select("currency").distinct()
    return currencies.select(
        *alias_columns(
            currency_key=surrogate_key("currency"),
            currency_code="currency",
            currency_type=labels.currency_type("currency"),
            currency_region=labels.currency_region("currency"),
            base_exchange_rate=labels.exchange_rate("currency"),
            **_ACTIVE_FLAGS,
        )
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = rules.CALENDAR_START,
    num_days: int = rules.CALENDAR_DAYS,
    holidays: Sequence[date] = rules.HOLIDAYS,
) -> DataFrame:
    """Build the business calendar: one row per day, with date parts, weekend and holiday flags, and fiscal periods."""
    date_spine = spark.range(num_days, numPartitions=1).selectExpr(
        f"date_add(DATE '{start_date}', int(id)) AS spine_day"
    )
    return date_spine.select(
        *alias_columns(
            date_key=surrogate_key("spine_day"),
            full_date="spine_day",
            year="year(spine_day)",
            quarter="quarter(spine_day)",
            month="month(spine_day)",
            month_name="monthname(spine_day)",
            week_of_year="weekofyear(spine_day)",
            day_of_year="dayofyear(spine_day)",
            day_of_week=times.day_of_week("spine_day"),
            day_name="dayname(spine_day)",
            is_weekend=times.is_weekend("spine_day"),
            is_holiday=col("spine_day").isin(list(holidays)),
            **times.fiscal_periods("spine_day"),
        )
    )


def build_location_dimension(users: DataFrame) -> DataFrame:
    """Return one row per user location, with its region and user count."""
    location_columns = ("city", "state", "country")
    locations = users.groupBy(*location_columns, "region").agg(
        count("*").alias("user_count")
    )
    return locations.select(json_hash_key(*location_columns).alias("location_key"), "*")


def build_user_category_bridge(users: DataFrame) -> DataFrame:
    """Return one row per user and preferred category, with weights that sum to 1 for each user."""
    categories_expr = "array_distinct(array_remove(transform(split(preferred_categories, ','), name -> lower(trim(name))), ''))"
    pairs = users.selectExpr("user_id", f"{categories_expr} AS names").selectExpr(
        "*", "explode(names) AS category_name"
    )
    return pairs.select(
        "user_id",
        "category_name",
        *alias_columns(user_key=surrogate_key("user_id"), weight="1 / size(names)"),
    )


def build_user_segment_dimension(users: DataFrame, user_months: DataFrame) -> DataFrame:
    """Return one row per user, with tier, risk profile, activity to date and the latest month's behaviour labels."""
    valid_months = user_months.where("month_start IS NOT NULL")
    activity = valid_months.groupBy("user_id").agg(
        *alias_columns(
            active_months="count(*)",
            transaction_count="sum(transaction_count)",
            total_amount=total("total_amount"),
            latest_month=times.to_date("max(month_start)"),
            **{label: f"max_by({label}, month_start)" for label in BEHAVIOUR_LABELS},
        )
    )
    segments = users.select("user_id", "customer_tier", "risk_profile").join(
        activity, "user_id", "left"
    )
    return segments.fillna(0, ["active_months", "transaction_count"])


def spending_profiles(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per registered or transacting user, with their profile, if any, and maximum transaction amount."""
    max_amounts = (
        transactions.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*alias_columns(past_max_amount="max(amount)"))
    )
    profiles = users.selectExpr(
        "user_id", "true AS known_user", "customer_tier", "risk_profile", "region"
    )
    return profiles.join(max_amounts, "user_id", "full")
