"""Risk reports on merchants, spending outliers, geography and confirmed fraud."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from txmart.functions import labels, alias_columns
from txmart.functions.measures import safe_divide, tally, sum_or_zero
from txmart.models.facts import aggregate_user_months
from txmart.operators.joins import lookup_join
from txmart.operators.projection import with_columns
from txmart.scratch import materialize, workspace
from txmart.warehouse import Warehouse

Z_SCORE_THRESHOLD = 3


def risky_merchants(transactions: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top merchants by total amount among those rated 'medium', the highest risk rating in use."""
    by_merchant = transactions.where("merchant IS NOT NULL").groupBy("merchant")
    agg_exprs = alias_columns(
        category="min(category)",
        transaction_count="count(*)",
        user_count="count(DISTINCT user_id)",
        total_amount=sum_or_zero("amount"),
    )
    rated = with_columns(
        by_merchant.agg(*agg_exprs),
        business_type=labels.business_type("merchant"),
        risk_rating=labels.risk_rating("business_type", "category"),
    )
    top_merchants = (
        rated.where("risk_rating = 'medium'")
        .orderBy(desc("total_amount"), "merchant")
        .limit(top_n)
    )
    return top_merchants.selectExpr(
        "row_number() OVER (ORDER BY total_amount DESC, merchant) AS merchant_rank",
        "merchant",
        "business_type",
        "transaction_count",
        "user_count",
        "total_amount",
    )


def _is_outlier() -> Column:
    """Return a predicate that is true when the absolute z-score of `amount` exceeds the threshold.

    The comparison uses doubles, except near the threshold, where rounding could change the result. There it
    uses exact decimals, with the inequality rearranged to avoid roots and division. For n amounts with sum S and
    sum of squares Q, x is more than k standard deviations from the mean if (nx - S)^2 (n - 1) > k^2 n (nQ - S^2).
    """
    distance = "abs(amount - mean_amount)"
    threshold = f"{Z_SCORE_THRESHOLD} * deviation"
    scaled_diff = "cast(amounts * amount - spent AS decimal(36,2))"
    scaled_variance = (
        "try_subtract(try_multiply(amounts, squares), try_multiply(spent, spent))"
    )
    lhs = f"try_multiply(try_multiply({scaled_diff}, {scaled_diff}), amounts - 1)"
    rhs = f"try_multiply({scaled_variance}, {Z_SCORE_THRESHOLD**2} * amounts)"
    exact_check = (
        f"if(abs({distance} - {threshold}) < 1e-6 * deviation, {lhs} > {rhs}, NULL)"
    )
    return expr(f"deviation > 0 AND coalesce({exact_check}, {distance} > {threshold})")


def _compute_user_baselines(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return each registered user's segment and the count, sums, mean and standard deviation of their amounts."""
    user_stats = payments.groupBy("user_id").agg(
        *alias_columns(
            amounts="count(*)",
            spent="sum(amount)",
            squares="try_sum(amount * amount)",
            mean_amount=safe_divide("sum(amount)", "count(*)"),
            deviation="stddev_samp(amount)",
        )
    )
    return user_stats.join(
        users.select("user_id", "customer_tier", "risk_profile"), "user_id"
    )


def unusual_spend(
    warehouse: Warehouse, transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the rate of outlier amounts per customer segment, relative to each user's mean.

    Also writes the outlier transactions to the audit layer for manual review.
    """
    valid_df = transactions.dropna(subset=["user_id", "amount"])
    with workspace(warehouse.spark) as scratch:
        payments = scratch.store(
            valid_df.select("source_system", "tx_id", "user_id", "amount")
        )
        baselines = materialize(_compute_user_baselines(payments, users))
        outliers = lookup_join(
            payments, baselines, ["user_id"], ["tx_id"], "inner"
        ).where(_is_outlier())
        stored_outliers = warehouse["unusual_transactions"].replace(
            outliers.drop("amounts", "spent", "squares")
        )

    user_outliers = stored_outliers.groupBy("user_id").agg(
        *alias_columns(unusual="count(*)", unusual_amount="sum(amount)")
    )
    by_segment = baselines.join(user_outliers, "user_id", "left").groupBy(
        "customer_tier", "risk_profile"
    )
    agg_exprs = alias_columns(
        transaction_count="sum(amounts)",
        unusual_count=tally("unusual"),
        unusual_users="count(unusual)",
        unusual_amount=sum_or_zero("unusual_amount"),
    )
    return with_columns(
        by_segment.agg(*agg_exprs),
        unusual_share=safe_divide("unusual_count", "transaction_count"),
    )


def risk_by_category(
    transactions: DataFrame, users: DataFrame, payer_ids: DataFrame | None = None
) -> DataFrame:
    """Cross-tabulate transactions by user risk profile and merchant category. A lift of 1 means no association.

    A merchant's category is derived from all its transactions, so unknown users are filtered out only after that step.
    """
    profiles = users.selectExpr("user_id", "risk_profile", "true AS is_known")
    enriched = lookup_join(
        transactions.where("merchant IS NOT NULL"),
        profiles,
        ["user_id"],
        ["tx_id"],
        count_in=payer_ids,
    )
    merchants = enriched.groupBy("merchant", "is_known", "risk_profile").agg(
        *alias_columns(payments="count(*)", category="min(category)")
    )
    categorized = with_columns(
        merchants, merchant_category="min(category) OVER (PARTITION BY merchant)"
    ).where("is_known")
    counts = categorized.groupBy("risk_profile", "merchant_category").agg(
        *alias_columns(transaction_count="sum(payments)")
    )
    counts = materialize(counts)
    profile_share = expr(
        "transaction_count / sum(transaction_count) OVER (PARTITION BY risk_profile)"
    )
    category_total = expr(
        "sum(transaction_count) OVER (PARTITION BY merchant_category)"
    )
    category_share = category_total / counts.select(F.sum("transaction_count")).scalar()
    return with_columns(
        counts, profile_share=profile_share, lift=profile_share / category_share
    )


def high_risk_geography(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute, per state, the count and share of transactions whose user was rated high risk that month."""
    user_months = aggregate_user_months(transactions.where("tx_timestamp IS NOT NULL"))
    enriched = with_columns(user_months, risky="risk_indicator = 'high_risk'").join(
        users, "user_id"
    )
    state_totals = enriched.groupBy("state", "region").agg(
        *alias_columns(
            transaction_count="sum(transaction_count)",
            high_risk_count="sum(if(risky, transaction_count, 0))",
            high_risk_users="count(DISTINCT if(risky, user_id, NULL))",
            high_risk_amount=sum_or_zero("if(risky, total_amount, NULL)"),
        )
    )
    return with_columns(
        state_totals,
        high_risk_share=safe_divide("high_risk_count", "transaction_count"),
    )


def fraud_rate_by_merchant_type(
    transactions: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute the confirmed fraud rate among reviewed transactions for each business type."""
    with_verdicts = transactions.join(verdicts, "tx_id", "left")
    merchant_totals = with_verdicts.groupBy("merchant").agg(
        *alias_columns(
            payments="count(*)",
            reviewed="count(is_fraud)",
            frauds="count_if(is_fraud)",
            lost="sum(if(is_fraud, amount, NULL))",
        )
    )
    return merchant_totals.groupBy(
        *alias_columns(business_type=labels.business_type("merchant"))
    ).agg(
        *alias_columns(
            transaction_count="sum(payments)",
            reviewed_count="sum(reviewed)",
            fraud_count="sum(frauds)",
            fraud_amount=sum_or_zero("lost"),
            fraud_rate=safe_divide("sum(frauds)", "sum(reviewed)"),
        )
    )
