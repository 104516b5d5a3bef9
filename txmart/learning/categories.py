"""Transaction category classifier, trained on transactions that have a valid category.

The strongest signal is a merchant's historical category counts. They are smoothed with the counts of all merchants
whose names end in the same word, such as "Cinema", which also serve as the fallback for unseen merchants. Naive Bayes
then factors in the likelihood of the transaction's amount bucket and channel for each category.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txmart import rules
from txmart.functions import alias_columns, to_sql_literals, times
from txmart.models.merchants import match_name
from txmart.operators.joins import lookup_join
from txmart.operators.projection import with_columns
from txmart.scratch import materialize
from txmart.session import run_in_parallel

ID_COLUMNS = ("source_system", "tx_id", "merchant", "category")
FEATURE_COLUMNS = ("business", "trade", "size")


def _count_by_feature(training: DataFrame, evidence: str) -> DataFrame:
    """Count transactions per known category and in total for each value of the feature column `evidence`."""
    category_counts = ", ".join(
        f"count_if(category = {to_sql_literals(name)})"
        for name in rules.KNOWN_CATEGORIES
    )
    aggregates = alias_columns(
        **{f"by_{evidence}": f"array({category_counts})", f"all_{evidence}": "count(*)"}
    )
    return materialize(
        training.where(f"{evidence} IS NOT NULL").groupBy(evidence).agg(*aggregates)
    )


def _weight(category: str, category_count: int, total_count: int) -> str:
    """Build the SQL expression for a category's unnormalised probability from the joined feature counts."""
    merchant_count, suffix_count, bucket_count = (
        f"coalesce(by_{feature}[{rules.KNOWN_CATEGORIES.index(category)}], 0)"
        for feature in FEATURE_COLUMNS
    )
    prior = category_count / total_count
    name_score = (
        f"{merchant_count} + ({suffix_count} + {prior}D) / (coalesce(all_trade, 0) + 1)"
    )
    return f"({name_score}) * ({bucket_count} + {prior}D * (1 + 0.05D * coalesce(all_size, 0))) / {category_count}"


def predict_categories(
    transactions_df: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Return a `predicted_category` for every transaction outside the training set.

    The training set is the transactions before `training_cutoff` with a valid category. Predictions are null only
    if it is empty.
    """
    has_valid_category = col("category").isin(rules.KNOWN_CATEGORIES)
    is_before_cutoff = col("tx_timestamp") < times.timestamp_literal(training_cutoff)
    enriched_df = with_columns(
        transactions_df,
        business=match_name("merchant"),
        trade="substring_index(business, ' ', -1)",
        size="concat(source_system, floor(2 * log1p(abs(amount))))",
        is_training=(has_valid_category & is_before_cutoff).eqNullSafe(True),
    )
    features_df = materialize(
        enriched_df.select(*ID_COLUMNS, *FEATURE_COLUMNS, "is_training")
    )
    training_df = features_df.where("is_training")
    inference_df = features_df.where("NOT is_training")
    category_counts = dict(training_df.groupBy("category").count().collect())
    if not category_counts:
        return inference_df.selectExpr(
            *ID_COLUMNS, "string(NULL) AS predicted_category"
        )
    joined_df = inference_df
    count_dfs = run_in_parallel(
        features_df.sparkSession,
        [
            partial(_count_by_feature, training_df, feature)
            for feature in FEATURE_COLUMNS
        ],
    )
    for feature_col, counts_df in zip(FEATURE_COLUMNS, count_dfs, strict=True):
        joined_df = lookup_join(
            joined_df, counts_df, [feature_col], ["tx_id"], count_in=inference_df
        )
    score_exprs = (
        f"struct({_weight(name, count, sum(category_counts.values()))} AS weight, {to_sql_literals(name)} AS name)"
        for name, count in category_counts.items()
    )
    return joined_df.selectExpr(
        *ID_COLUMNS,
        f"array_max(array({', '.join(score_exprs)})).name AS predicted_category",
    )
