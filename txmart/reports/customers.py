"""Customer segmentation and lifetime value reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txmart.functions import labels, alias_columns
from txmart.functions.measures import safe_divide, tally, total, sum_or_zero
from txmart.functions.times import month_of
from txmart.models.dimensions import build_user_category_bridge
from txmart.operators.ordered import cumulative_histogram, exact_percentile
from txmart.operators.projection import with_columns
from txmart.reports.rollups import (
    previous_month_value,
    user_rollup_aggregates,
    aggregate_per_user,
)
from txmart.schemas import TOTAL

DEMOGRAPHIC_COLUMNS = ("age_group", "income_bracket", "region")


def revenue_by_segment(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate revenue by customer tier and category group, and rank the tiers within each group."""
    user_spend = aggregate_per_user(
        transactions, category_group=labels.category_group("category")
    )
    segments = (
        user_spend.join(users, "user_id", "left")
        .groupBy("customer_tier", "category_group")
        .agg(*user_rollup_aggregates())
    )
    rank_expr = "rank() OVER (PARTITION BY category_group ORDER BY total_amount DESC NULLS LAST)"
    return with_columns(
        segments, tier_rank=f"if(total_amount IS NULL, NULL, {rank_expr})"
    )


def spend_by_demographics(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate registered users' spend by age group, income bracket and region, including all subtotals."""
    grouping_labels = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in DEMOGRAPHIC_COLUMNS
    )
    cube = (
        aggregate_per_user(transactions)
        .join(users, "user_id")
        .cube(*DEMOGRAPHIC_COLUMNS)
    )
    metrics = cube.agg(
        *user_rollup_aggregates(),
        *alias_columns(
            avg_amount=safe_divide("sum(amount)", "sum(amounts)"),
            kept=f"concat_ws(',', {grouping_labels})",
        ),
    )
    return metrics.selectExpr(
        "if(kept = '', 'all', kept) AS grouped_by", "* EXCEPT (kept)"
    )


def lifetime_value_by_risk(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute total, mean, exact median and maximum lifetime value per risk profile. Non-paying users count as 0."""
    user_spend = users.join(aggregate_per_user(transactions), "user_id", "left")
    histogram = user_spend.groupBy(
        "risk_profile", *alias_columns(value="coalesce(amount, 0)")
    ).agg(*alias_columns(users="count(*)", paying="count(payments)"))
    # The histogram is read twice. Accumulating both counts makes the subplans identical, so Spark computes it once.
    cumulative = cumulative_histogram(
        histogram, ["risk_profile"], "value", ["users", "paying"]
    )
    return cumulative.groupBy("risk_profile").agg(
        *alias_columns(
            user_count="sum(users)",
            paying_users="sum(paying)",
            total_value=total("value * users"),
            avg_value=safe_divide("sum(value * users)", "sum(users)"),
            median_value=exact_percentile("value", "users", 0.5),
            max_value="max(value)",
        )
    )


def segment_growth(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each customer tier's monthly active users and spend with the previous calendar month."""
    user_spend = aggregate_per_user(
        transactions.where("tx_timestamp IS NOT NULL"),
        month_start=month_of("tx_timestamp"),
    )
    by_tier_month = user_spend.join(users, "user_id").groupBy(
        "customer_tier", "month_start"
    )
    with_previous = with_columns(
        by_tier_month.agg(
            *alias_columns(active_users="count(*)", total_amount=total("amount"))
        ),
        previous_users=previous_month_value("active_users", "customer_tier"),
        previous_amount=previous_month_value("total_amount", "customer_tier"),
    )
    return with_columns(
        with_previous,
        growth_rate=safe_divide(
            "total_amount - previous_amount", "abs(previous_amount)"
        ),
    )


def cohort_retention(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per user by registration month and months since registration."""
    user_cohorts = users.select(
        "user_id", *alias_columns(cohort_month=month_of("registration_date"))
    ).dropna()
    user_months = aggregate_per_user(
        transactions, month_start=month_of("tx_timestamp")
    ).join(user_cohorts, "user_id")
    activity = user_months.selectExpr(
        "cohort_month",
        "int(months_between(month_start, cohort_month)) AS month_no",
        "amount",
    )
    events = activity.where("month_no >= 0").unionByName(
        with_columns(user_cohorts, month_no="0"), allowMissingColumns=True
    )
    metrics = events.groupBy("cohort_month", "month_no").agg(
        *alias_columns(
            joined="count(user_id)",
            paying_users="count_if(user_id IS NULL)",
            total_amount=sum_or_zero("amount"),
        )
    )
    window = "OVER (PARTITION BY cohort_month ORDER BY month_no)"
    return with_columns(
        metrics,
        cohort_users=f"sum(joined) {window}",
        value=f"sum(total_amount) {window}",
    ).select(
        *("cohort_month", "month_no", "cohort_users", "paying_users"),
        *alias_columns(retention_rate="paying_users / cohort_users"),
        "total_amount",
        *alias_columns(value_per_user=safe_divide("value", "cohort_users")),
    )


def monthly_cash_flow(transactions: DataFrame) -> DataFrame:
    """Compute monthly income, expenses, net amount and running net total for each user."""
    valid_df = transactions.dropna(subset=["user_id", "tx_timestamp", "amount"])
    classified = with_columns(
        valid_df,
        kind=labels.category_type("category"),
        month_start=month_of("tx_timestamp"),
    )
    monthly_totals = classified.groupBy("user_id", "month_start").agg(
        *alias_columns(
            income_amount=total("if(kind = 'income', amount, 0)"),
            expense_amount=total("if(kind = 'income', 0, amount)"),
            net_amount=total("if(kind = 'income', amount, -amount)"),
        )
    )
    running_net = expr(
        "sum(net_amount) OVER (PARTITION BY user_id ORDER BY month_start)"
    )
    return with_columns(monthly_totals, running_net=running_net.cast(TOTAL))


def preference_vs_spend(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each category's share of wallet among the users who prefer it.

    Grouping sets aggregate each user's per-category and overall spend in one pass. Each preference joins to both rows.
    """
    grouping_sets = [["user_id", "category"], ["user_id"]]
    user_spend = transactions.groupingSets(grouping_sets, "user_id", "category").agg(
        *alias_columns(
            is_overall="grouping(category) = 1",
            payments="count(*)",
            spent="sum(amount)",
        )
    )
    preferences = build_user_category_bridge(users).selectExpr(
        "user_id",
        "category_name",
        "stack(2, category_name, false, '', true) AS (category, is_overall)",
    )
    joined = preferences.join(
        user_spend.fillna("", ["category"]),
        ["user_id", "category", "is_overall"],
        "left",
    )
    metrics = joined.groupBy("category_name").agg(
        *alias_columns(
            preferring_users="count_if(is_overall)",
            buying_users="count_if(NOT is_overall AND payments > 0)",
            transaction_count=tally("if(is_overall, 0, payments)"),
            matched_amount=sum_or_zero("if(is_overall, 0, spent)"),
            overall_amount=sum_or_zero("if(is_overall, spent, 0)"),
        )
    )
    return with_columns(
        metrics, wallet_share=safe_divide("matched_amount", "overall_amount")
    )
