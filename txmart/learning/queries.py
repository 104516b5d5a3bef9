"""Entry points that run each machine learning job on a dataset, with the last months held out for evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from txmart.learning import exposure, segments
from txmart.learning.categories import predict_categories
from txmart.learning.forecast import forecast_volume
from txmart.learning.fraud import score_fraud
from txmart.learning.suggestions import suggest_merchants
from txmart.models.staging import read_transactions, read_users, read_verdicts

TRAINING_CUTOFF = datetime(2025, 5, 1)
FORECAST_HISTORY = (date(2024, 6, 1), date(2025, 8, 3))


def fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's and merchant's proximity to confirmed fraud."""
    return exposure.fraud_exposure(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir)
    )


def fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout transaction with a model trained on earlier fraud labels."""
    transactions_df = read_transactions(spark, data_dir)
    users_df = read_users(spark, data_dir)
    return score_fraud(
        transactions_df, users_df, read_verdicts(spark, data_dir), TRAINING_CUTOFF
    )


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by transaction frequency, amount, channel and category."""
    return segments.behaviour_segments(read_transactions(spark, data_dir))


def merchant_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new merchants per user, based on transactions before the training cutoff."""
    return suggest_merchants(read_transactions(spark, data_dir), TRAINING_CUTOFF)


def categorise_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for holdout transactions and for those with a missing or unknown category."""
    return predict_categories(read_transactions(spark, data_dir), TRAINING_CUTOFF)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily transaction counts per category over a four-week horizon."""
    return forecast_volume(read_transactions(spark, data_dir), *FORECAST_HISTORY)
