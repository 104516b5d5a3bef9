"""Streaming jobs that enrich transactions with user profiles and incrementally update user metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from txmart import rules
from txmart.functions import labels, alias_columns, times
from txmart.functions.measures import safe_divide, tally, total
from txmart.models.facts import USER_MONTH_KEY, with_behaviour_labels, with_user_key
from txmart.models.incremental import with_built_at
from txmart.operators.joins import (
    Salting,
    lookup_join,
    semi_join,
    prefilter_history,
    anti_join,
    filter_new_keys,
)
from txmart.session import cached, utc_now
from txmart.streaming.running import CONTINUOUSLY, LoadRange, follow_tables, follow_sink
from txmart.warehouse import Warehouse
from txmart.warehouse.table import INITIAL_LOAD_NUMBER


def with_profiles(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the value tier, the user's profile and a flag for amounts above the user's historical maximum."""
    return lookup_join(
        transactions,
        prefilter_history(profiles, transactions.select("user_id")),
        ["user_id"],
        ["tx_id"],
    ).select(
        "tx_id",
        "user_id",
        "amount",
        "tx_timestamp",
        *alias_columns(
            transaction_tier=labels.transaction_tier("amount"),
            known_user="known_user IS TRUE",
        ),
        "customer_tier",
        "risk_profile",
        "region",
        "past_max_amount",
        *alias_columns(above_past_max="(amount > past_max_amount) IS TRUE"),
    )


def enrich_transactions(
    warehouse: Warehouse, every: timedelta | None = CONTINUOUSLY
) -> StreamingQuery:
    """Enrich new transactions with the latest `spending_profiles` and append them to `enriched_transactions`."""

    def enrich_batch(batch: DataFrame, label: str) -> None:
        warehouse["enriched_transactions"].append(
            with_profiles(batch, warehouse.read("spending_profiles")), label
        )

    return follow_sink(warehouse, "enrichment", enrich_batch, every)


def _select_payments(transactions: DataFrame, streamed: bool) -> DataFrame:
    derived_cols = alias_columns(
        month_start=times.month_start("tx_timestamp"), streamed=lit(streamed)
    )
    return transactions.select(
        "user_id", *derived_cols, "amount", "category", "merchant"
    )


def _select_distinct_values(payments: DataFrame) -> DataFrame:
    """Return the distinct categories and merchants per user and month."""
    unpivoted = payments.selectExpr(
        *USER_MONTH_KEY,
        "stack(2, true, category, false, merchant) AS (is_category, value)",
    )
    return unpivoted.where("value IS NOT NULL").distinct()


def _compute_metric_deltas(payments: DataFrame, new_values: DataFrame) -> DataFrame:
    """Compute metric deltas per user and month from payments and their first-seen categories and merchants."""
    return (
        payments.unionByName(new_values, allowMissingColumns=True)
        .groupBy(*USER_MONTH_KEY)
        .agg(
            *alias_columns(
                payments="count(streamed)",
                streamed="count_if(streamed)",
                amounts="count(amount)",
                amount=total("amount"),
                min_amount="min(amount)",
                max_amount="max(amount)",
                categories="count_if(is_category)",
                merchants="count_if(NOT is_category)",
            )
        )
    )


def _rebuild_state(warehouse: Warehouse, sink: DataFrame) -> DataFrame:
    """Rebuild state from the batch build plus sink-only rows. Return the user-month keys that differ from the build.

    These may include rows that were computed against an earlier build but written after the current one.
    """
    built_transactions = warehouse.read("int_transactions")
    fact = warehouse.read("fct_user_metrics")
    built_stream_ids = (
        built_transactions.where(col("source_system") == rules.STREAM_SOURCE)
        .select("tx_id")
        .distinct()
    )
    warehouse["built_ahead"].replace(
        filter_new_keys(built_stream_ids, sink.select("tx_id"))
    )
    payments = _select_payments(built_transactions, streamed=False).union(
        _select_payments(filter_new_keys(sink, built_stream_ids), streamed=True)
    )
    salting = Salting.of(
        built_transactions.select("user_id").union(sink.select("user_id")), ["user_id"]
    )
    distinct_values = _select_distinct_values(salting.light(payments)).union(
        _select_distinct_values(salting.heavy(payments))
    )
    stored_values = warehouse["user_month_values"].replace(distinct_values)
    affected_keys = (
        warehouse["user_month_sums"]
        .replace(_compute_metric_deltas(payments, stored_values))
        .where("streamed > 0")
        .select(*USER_MONTH_KEY)
    )
    if "streamed_count" in fact.columns:
        affected_keys = affected_keys.union(
            fact.where("streamed_count IS NOT NULL").select(*USER_MONTH_KEY)
        )
    return affected_keys


def _update_state(warehouse: Warehouse, batch: DataFrame, label: str) -> DataFrame:
    """Add new sink rows to the state, skipping those already in the build. Return the affected user-month keys."""
    sums_table = warehouse["user_month_sums"]
    values_table = warehouse["user_month_values"]
    with cached(
        _select_payments(
            filter_new_keys(batch, warehouse.read("built_ahead")), streamed=True
        )
    ) as payments:
        stored_values = values_table.read_periods(payments.select("month_start"))
        batch_values = _select_distinct_values(payments)
        values_load = values_table.append(
            anti_join(
                batch_values,
                prefilter_history(stored_values, payments.select(*USER_MONTH_KEY)),
            ),
            label,
        )
        return sums_table.written(
            sums_table.append(
                _compute_metric_deltas(payments, values_table.written(values_load)),
                label,
            )
        ).select(*USER_MONTH_KEY)


def _build_fact_rows(warehouse: Warehouse, affected_keys: DataFrame) -> DataFrame:
    monthly_sums = warehouse["user_month_sums"].read_periods(
        affected_keys.select("month_start")
    )
    agg_exprs = alias_columns(
        transaction_count="sum(payments)",
        total_amount=total("amount"),
        avg_amount=safe_divide("sum(amount)", "sum(amounts)"),
        min_amount="min(min_amount)",
        max_amount="max(max_amount)",
        unique_categories=tally("categories"),
        unique_merchants=tally("merchants"),
        streamed_count=tally("streamed"),
    )
    monthly_metrics = with_behaviour_labels(
        semi_join(prefilter_history(monthly_sums, affected_keys), affected_keys)
        .groupBy(*USER_MONTH_KEY)
        .agg(*agg_exprs)
    )
    return with_user_key(
        monthly_metrics,
        prefilter_history(warehouse.read("dim_users"), affected_keys.select("user_id")),
    )


def update_user_metrics(
    warehouse: Warehouse, every: timedelta | None = CONTINUOUSLY
) -> StreamingQuery:
    """Incrementally update `fct_user_metrics` between batch builds.

    Instead of rereading earlier transactions, a micro-batch adds to the stored user-month sums and to the stored
    categories and merchants, which keep distinct counts exact. Each upsert records the build it was computed
    against. If the fact table comes from a different build, as after each nightly run, the state is rebuilt first.
    """
    fact_table = warehouse["fct_user_metrics"]

    def upsert_batch(load_ranges: Sequence[LoadRange], label: str) -> None:
        (sink_range,), metadata = load_ranges, fact_table.notes()
        if fact_table.find(label):
            return
        if "against" in metadata and metadata["against"] == metadata["origin"]:
            affected_keys = _update_state(warehouse, sink_range.rows(), label)
        else:
            affected_keys = _rebuild_state(
                warehouse,
                sink_range.table.between(INITIAL_LOAD_NUMBER, sink_range.through),
            )
        with cached(affected_keys):
            fact_table.upsert(
                with_built_at(_build_fact_rows(warehouse, affected_keys), utc_now()),
                label,
                against=metadata["origin"],
            )

    return follow_tables(
        warehouse, "user_metrics", ["transactions_sink"], upsert_batch, every
    )
