"""Star schema fact tables at transaction, daily and user-month grain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, when

from txmart import rules
from txmart.functions import labels, alias_columns, to_sql_literals, times
from txmart.functions.keys import foreign_key
from txmart.functions.measures import amount_aggregates
from txmart.models.intermediate import COUNT_METRICS, METRIC_GROUP
from txmart.operators.joins import Salting, Sieve, lookup_join
from txmart.operators.projection import with_columns
from txmart.schemas import TOTAL
from txmart.scratch import materialize
from txmart.session import can_broadcast

USER_MONTH_KEY = ("user_id", "month_start")


def _with_date_key(df: DataFrame, dates: DataFrame, time_col: str) -> DataFrame:
    calendar = broadcast(dates.select("full_date", "date_key"))
    return df.join(calendar, times.to_date(time_col) == col("full_date"), "left")


def _nullify_unlisted_values(
    df: DataFrame, column: str, valid_values: DataFrame, observed_values: DataFrame
) -> DataFrame:
    """Set `column` to null where its value is not in `valid_values`.

    `observed_values` must contain every value of `column`, in a column of the same name. Invalid values are
    rare, so they are joined instead when the valid values are too large to broadcast. If neither set can be
    broadcast, only the rows that may contain an invalid value are shuffled.
    """

    def nullify(
        subset: DataFrame,
        values: DataFrame,
        keep_condition: str,
        count_in: DataFrame | None = None,
    ) -> DataFrame:
        flagged = lookup_join(
            subset,
            with_columns(values, _found="true"),
            [column],
            ["tx_id"],
            count_in=count_in,
        )
        return flagged.withColumn(
            column, expr(f"if({keep_condition}, {column}, NULL)")
        ).drop("_found")

    def is_broadcastable(values: DataFrame) -> bool:
        return can_broadcast(with_columns(values, _found="true"))

    if is_broadcastable(valid_values := valid_values.toDF(column)):
        return nullify(df, valid_values, "_found")
    invalid_values = materialize(
        observed_values.select(column)
        .dropna()
        .distinct()
        .join(valid_values, column, "left_anti")
    )
    if invalid_values.isEmpty():
        return df
    if is_broadcastable(invalid_values):
        return nullify(df, invalid_values, "_found IS NULL")
    key_filter = Sieve.of(invalid_values)
    validated = nullify(
        key_filter.suspects(df),
        invalid_values,
        "_found IS NULL",
        key_filter.suspects(observed_values),
    )
    return key_filter.others(df).unionByName(validated)


def build_transaction_fact(
    transactions: DataFrame,
    users: DataFrame,
    dates: DataFrame,
    payers: DataFrame | None = None,
) -> DataFrame:
    """Build the transaction fact: one row per transaction, with foreign keys to the five dimensions.

    The user, merchant, category and currency dimensions use hash keys, which can be computed without a join.
    The last three are derived from the transactions, but `user_key` is set only for users present in `users`.
    `payers` is an optional, cheaper source of every transaction's user_id. `dates` must have one row per day.
    """
    user_ids = (transactions if payers is None else payers).selectExpr(
        "user_id AS _registered"
    )
    validated = _nullify_unlisted_values(
        with_columns(transactions, _registered="user_id"),
        "_registered",
        users.select("user_id"),
        user_ids,
    )
    return _with_date_key(validated, dates, "tx_timestamp").select(
        "tx_id",
        "source_system",
        "user_id",
        foreign_key("_registered").alias("user_key"),
        *alias_columns(
            **{
                f"{column}_key": foreign_key(column)
                for column in ("merchant", "category", "currency")
            }
        ),
        "date_key",
        "amount",
        lit(1).alias("transaction_count"),
        "tx_timestamp",
        "ingested_at",
        "processed_at",
    )


def nullify_retired_values(
    transactions: DataFrame, **dimensions: DataFrame
) -> DataFrame:
    """Set values that are no longer in their dimension to null, to avoid orphaned foreign keys in the fact.

    `dimensions` maps each column to its valid values. A value is retired when all of its transactions have been
    corrected but their previous rows are still stored.
    """
    df = transactions
    for column, dimension in dimensions.items():
        df = _nullify_unlisted_values(df, column, dimension, transactions)
    return df


def build_daily_fact(metrics: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the daily fact from metrics with a non-null date, adding the date key, date parts and value category."""
    return _with_date_key(
        metrics.where("transaction_date IS NOT NULL"), dates, "transaction_date"
    ).select(
        *METRIC_GROUP,
        "date_key",
        *COUNT_METRICS,
        *amount_aggregates(),
        *alias_columns(
            value_category=labels.value_category("transaction_tier"),
            year="year(transaction_date)",
            month="month(transaction_date)",
            day="day(transaction_date)",
            day_of_week=times.day_of_week("transaction_date"),
        ),
    )


def _select_monthly_payments(transactions: DataFrame) -> DataFrame:
    month = times.month_start("tx_timestamp").alias("month_start")
    return transactions.select("user_id", month, "amount", "category", "merchant")


def _aggregate_monthly_metrics(
    payments: DataFrame, unique_categories_expr: str
) -> DataFrame:
    aggregates = alias_columns(
        transaction_count="count(*)",
        **amount_aggregates(),
        unique_categories=unique_categories_expr,
        unique_merchants="count(DISTINCT merchant)",
    )
    return with_behaviour_labels(payments.groupBy(*USER_MONTH_KEY).agg(*aggregates))


def aggregate_user_months(transactions: DataFrame) -> DataFrame:
    """Compute metrics and behaviour labels per user and calendar month."""
    return _aggregate_monthly_metrics(
        _select_monthly_payments(transactions), "count(DISTINCT category)"
    )


def with_behaviour_labels(monthly_metrics: DataFrame) -> DataFrame:
    """Add spending, frequency and risk labels to monthly user metrics."""
    return with_columns(
        monthly_metrics,
        spending_pattern=labels.spending_pattern("avg_amount"),
        frequency_pattern=labels.frequency_pattern("transaction_count"),
        risk_indicator=labels.risk_indicator("transaction_count", "avg_amount"),
    )


def with_user_key(monthly_metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Add `user_key` to monthly user metrics."""
    joined = monthly_metrics.join(
        users.select("user_id", "user_key"), "user_id", "left"
    )
    return joined.selectExpr(
        *USER_MONTH_KEY, "user_key", *monthly_metrics.columns[len(USER_MONTH_KEY) :]
    )


def build_user_metrics_fact(
    transactions: DataFrame, users: DataFrame, payers: DataFrame | None = None
) -> DataFrame:
    """Build the monthly user fact. `user_key` is joined after aggregation, when there is one row per user and month.

    Two distinct counts in one aggregation make Spark expand each row threefold and shuffle twice. That spreads
    a hot key across all tasks, so it is used only for skewed users; `payers` is an optional, cheaper source for
    detecting them. All other rows are shuffled once, by user, and each category is counted on its first row.
    """
    salting = Salting.of(transactions if payers is None else payers, ["user_id"])
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(USER_MONTH_KEY)}, category ORDER BY category)"
    payments = with_columns(
        salting.light(_select_monthly_payments(transactions)), position=row_number_expr
    )
    monthly_metrics = _aggregate_monthly_metrics(
        payments, "count(if(position = 1, category, NULL))"
    )
    if salting.slices:
        monthly_metrics = monthly_metrics.unionByName(
            aggregate_user_months(salting.heavy(transactions))
        )
    return with_user_key(monthly_metrics, users)


def convert_to_base_currency(transactions: DataFrame) -> DataFrame:
    """Convert transaction amounts to US dollars at the currency dimension's fixed rates."""
    return with_columns(
        transactions.select("source_system", "tx_id", "amount", "currency"),
        base_exchange_rate=when(
            isnotnull("currency"), labels.exchange_rate("currency")
        ),
        rate_listed=f"(currency IN ({to_sql_literals(*rules.EXCHANGE_RATES)})) IS TRUE",
        amount_usd=expr("round(amount / base_exchange_rate, 2)").cast(TOTAL),
    )
