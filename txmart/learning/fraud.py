"""Transaction fraud scoring with a logistic regression trained on historical fraud labels.

Features measure how a transaction deviates from the user's typical amounts, currencies and velocity, and from
the amounts in its category. They are computed over all transactions but never use the labels.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txmart.functions import alias_columns, times
from txmart.operators.joins import lookup_join
from txmart.operators.projection import with_columns
from txmart.scratch import ScratchDirectory, materialize, workspace
from txmart.session import run_in_parallel

BURST_WINDOW = timedelta(minutes=10)
ID_COLUMNS = ("source_system", "tx_id", "user_id", "amount")

# Model inputs. Null numeric features are imputed with 0.
NUMERIC_FEATURES = {
    "size": "log_amount",
    "size_for_user": "log_amount - user_log_amount",
    "size_for_category": "log_amount - category_log_amount",
    "is_refund": "amount < 0",
    "at_night": "hour(tx_timestamp) < 6",
    "currency_habit": "currency_share",
    "burst": "ln(nearby_payments)",
    "burst_for_user": "ln(nearby_payments / (1 + 3 * payments_per_slot))",
}
CATEGORICAL_FEATURES = (
    "source_system",
    "category",
    "currency",
    "customer_tier",
    "risk_profile",
)
NUM_HASH_FEATURES = 1024


def _build_user_features(transactions_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return one row per user and currency with the currency's share and the user's mean log amount, velocity and profile."""
    currency_stats_df = transactions_df.groupBy("user_id", "currency").agg(
        *alias_columns(
            payments="count(*)",
            sizes="sum(log_amount)",
            first_slot="min(slot)",
            last_slot="max(slot)",
        )
    )
    user_window = "OVER (PARTITION BY user_id)"
    num_buckets = f"(max(last_slot) {user_window} - min(first_slot) {user_window} + INTERVAL 1 DAY) div {times.interval_literal(BURST_WINDOW)}"
    user_stats_df = currency_stats_df.selectExpr(
        "user_id",
        "currency",
        f"payments / sum(payments) {user_window} AS currency_share",
        f"sum(sizes) {user_window} / sum(payments) {user_window} AS user_log_amount",
        f"sum(payments) {user_window} / ({num_buckets}) AS payments_per_slot",
    )
    return user_stats_df.join(
        users_df.select("user_id", "customer_tier", "risk_profile"), "user_id", "left"
    )


def _find_bursts(transactions_df: DataFrame) -> DataFrame:
    """Count a user's transactions in each non-empty time bucket and its two neighbours, keeping counts above 1."""
    exploded_df = transactions_df.selectExpr(
        "user_id", "slot", "explode(array(-1, 0, 1)) AS step"
    )
    by_bucket = exploded_df.groupBy(
        "user_id",
        *alias_columns(slot=f"slot + step * {times.interval_literal(BURST_WINDOW)}"),
    )
    counts_df = by_bucket.agg(
        *alias_columns(nearby_payments="count(*)", is_used="bool_or(step = 0)")
    )
    return counts_df.where("is_used AND nearby_payments > 1").drop("is_used")


def _build_features(
    samples_df: DataFrame,
    transactions_df: DataFrame,
    users_df: DataFrame,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Compute the `NUMERIC_FEATURES` and `CATEGORICAL_FEATURES` for `samples_df`.

    Each lookup table is materialised before the join so that its size is known.
    """
    lookups = {
        ("category",): transactions_df.groupBy("category").agg(
            *alias_columns(category_log_amount="avg(log_amount)")
        ),
        ("user_id", "currency"): _build_user_features(transactions_df, users_df),
        ("user_id", "slot"): _find_bursts(transactions_df),
    }
    stored_lookups = run_in_parallel(
        transactions_df.sparkSession,
        [partial(scratch.store, lookup_df) for lookup_df in lookups.values()],
    )
    for join_keys, lookup_df in zip(lookups, stored_lookups):
        samples_df = lookup_join(
            samples_df, lookup_df, join_keys, ["tx_id"], count_in=transactions_df
        )
    feature_exprs = [
        f"coalesce(double({expr}), 0) AS {name}"
        for name, expr in NUMERIC_FEATURES.items()
    ]
    return samples_df.selectExpr(
        *dict.fromkeys(ID_COLUMNS + CATEGORICAL_FEATURES), "label", *feature_exprs
    )


def _build_classifier() -> Pipeline:
    """Build the unfitted pipeline. Categorical features are hashed, so it needs no vocabulary and handles unseen values."""
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(CATEGORICAL_FEATURES),
                outputCol="classes",
                numFeatures=NUM_HASH_FEATURES,
            ),
            VectorAssembler(
                inputCols=[*NUMERIC_FEATURES, "classes"], outputCol="features"
            ),
            LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4),
        ]
    )


def score_fraud(
    transactions_df: DataFrame,
    users_df: DataFrame,
    labels_df: DataFrame,
    training_cutoff: datetime,
) -> DataFrame:
    """Train on labelled transactions before `training_cutoff` and score every transaction from then on.

    If the training set does not contain both classes, every transaction gets the Laplace-smoothed fraud rate.
    """
    dated_df = transactions_df.where("tx_timestamp IS NOT NULL").select(
        *ID_COLUMNS, "currency", "category", "tx_timestamp"
    )
    time_bucket = times.time_bucket_start("tx_timestamp", BURST_WINDOW)
    is_inference = col("tx_timestamp") >= times.timestamp_literal(training_cutoff)
    with workspace(transactions_df.sparkSession) as scratch:
        enriched_df = scratch.store(
            with_columns(dated_df, log_amount="log1p(abs(amount))", slot=time_bucket)
        )
        labelled_df = enriched_df.where(~is_inference).join(
            labels_df.selectExpr("tx_id", "double(is_fraud) AS label"), "tx_id"
        )
        samples_df = labelled_df.unionByName(
            enriched_df.where(is_inference), allowMissingColumns=True
        )
        features_df = materialize(
            _build_features(samples_df, enriched_df, users_df, scratch)
        )
    training_df = features_df.where("label IS NOT NULL")
    inference_df = features_df.where("label IS NULL")

    training_count, fraud_count = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if fraud_count in (0, training_count):
        return inference_df.select(
            *ID_COLUMNS,
            lit((fraud_count + 1) / (training_count + 2)).alias("fraud_score"),
        )
    scored_df = _build_classifier().fit(training_df).transform(inference_df)
    return scored_df.select(
        *ID_COLUMNS, vector_to_array("probability")[1].alias("fraud_score")
    )
