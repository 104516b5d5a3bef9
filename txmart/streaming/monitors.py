"""Streaming metrics and filters that use their output table as state. There is no watermark to drop late rows."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from txmart import rules
from txmart.functions import alias_columns, times
from txmart.functions.measures import total
from txmart.operators.dedup import first_per_key
from txmart.operators.joins import semi_join, prefilter_history
from txmart.operators.projection import with_columns
from txmart.session import cached
from txmart.sources.topic import MESSAGE_ORDER
from txmart.streaming.messages import decode
from txmart.streaming.running import CONTINUOUSLY, follow_sink, start_job
from txmart.warehouse import Table, Warehouse

_TOLERANCE_INTERVAL = times.interval_literal(rules.TIMELINESS_TOLERANCE)
IS_TIMELY_EXPR = f"(tx_timestamp BETWEEN ingested_at - {_TOLERANCE_INTERVAL} AND ingested_at + {_TOLERANCE_INTERVAL}) IS TRUE"
WINDOW_DURATION = timedelta(minutes=5)


def _upsert_aggregates(
    table: Table,
    df: DataFrame,
    label: str,
    agg_exprs: Mapping[str, Column | str],
    **derived_cols: str,
) -> None:
    """Merge rows into the stored aggregates by key. Each entry in `agg_exprs` aggregates the column it is named for."""
    key_cols = table.spec.key
    with cached(df.groupBy(*key_cols).agg(*alias_columns(**agg_exprs))) as aggregates:
        if table.exists():
            keys = aggregates.select(*key_cols)
            existing = table.read_for(
                keys, times.within_range_of(key_cols[0], keys.select(key_cols[0]))
            )
            aggregates = (
                aggregates.union(semi_join(existing, keys).select(*aggregates.columns))
                .groupBy(*key_cols)
                .agg(*alias_columns(**agg_exprs))
            )
        table.upsert(with_columns(aggregates, **derived_cols), label)


def monitor_window_totals(
    warehouse: Warehouse, every: timedelta | None = CONTINUOUSLY
) -> StreamingQuery:
    """Aggregate timely transactions into `window_totals` by currency and five-minute event-time window."""
    agg_exprs = {
        "transaction_count": "sum(transaction_count)",
        "high_value_count": "sum(high_value_count)",
        "total_amount": total("total_amount"),
        "max_amount": "max(max_amount)",
    }
    payment_cols = alias_columns(
        window_start=times.time_bucket_start("tx_timestamp", WINDOW_DURATION),
        window_end=f"window_start + {times.interval_literal(WINDOW_DURATION)}",
        currency="currency",
        transaction_count="1",
        high_value_count=f"if(amount > {rules.VALUE_TIERS['high_value']}, 1, 0)",
        total_amount="amount",
        max_amount="amount",
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        _upsert_aggregates(
            warehouse["window_totals"],
            batch.where(IS_TIMELY_EXPR).select(*payment_cols),
            label,
            agg_exprs,
        )

    return follow_sink(warehouse, "window_totals", upsert_batch, every)


def set_aside_untimely(
    warehouse: Warehouse, every: timedelta | None = CONTINUOUSLY
) -> StreamingQuery:
    """Quarantine rows that the monitors skip for a missing or out-of-range timestamp in `untimely_transactions`."""

    def append_untimely(batch: DataFrame, label: str) -> None:
        warehouse["untimely_transactions"].append(
            batch.where(f"NOT ({IS_TIMELY_EXPR})"), label
        )

    return follow_sink(warehouse, "untimely", append_untimely, every)


def monitor_lag(
    messages: DataFrame, warehouse: Warehouse, every: timedelta | None = CONTINUOUSLY
) -> StreamingQuery:
    """Track valid messages' lag from event time to topic arrival in `stream_freshness`, per arrival hour."""
    count_conditions = {
        "message_count": "true",
        "measured_count": "lag IS NOT NULL",
        "late_count": f"lag > {rules.FRESHNESS_SLOS[rules.STREAM_SOURCE].total_seconds()}",
        "early_count": "lag < 0",
    }
    agg_exprs = {name: f"sum({name})" for name in count_conditions} | {
        "max_lag_seconds": "max(max_lag_seconds)"
    }
    lag = when(~col("repaired"), times.seconds_between("tx_timestamp", "received_at"))
    lag_metrics = with_columns(decode(messages).where("status = 'ok'"), lag=lag).select(
        *alias_columns(
            received_hour=times.hour_start("received_at"), max_lag_seconds="lag"
        ),
        *alias_columns(
            **{
                name: f"if({condition}, 1, 0)"
                for name, condition in count_conditions.items()
            }
        ),
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        _upsert_aggregates(
            warehouse["stream_freshness"],
            batch,
            label,
            agg_exprs,
            goal_met="late_count = 0",
        )

    return start_job(warehouse, "lag", lag_metrics, upsert_batch, every)


def drop_recent_repeats(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = CONTINUOUSLY,
    memory: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Append valid messages to `deduplicated_messages`, deduplicating by tx_id within the `memory` window.

    Unlike the consumer, this is time-bounded: a micro-batch is checked only against written messages with nearby
    arrival times, regardless of processing time. A much later duplicate is kept, and no transaction is lost.
    """
    target = warehouse["deduplicated_messages"]
    dedup_interval = times.interval_literal(memory)

    def append_deduplicated(batch: DataFrame, label: str) -> None:
        with cached(first_per_key(batch, ["tx_id"], MESSAGE_ORDER)) as deduped:
            if target.exists():
                days_expr = f"explode(sequence(date(received_at - {dedup_interval}), date(received_at + {dedup_interval}))) AS day"
                in_window = times.within_range_of(
                    "received_at", deduped.select("received_at"), memory
                )
                recent = prefilter_history(
                    target.read_periods(deduped.selectExpr(days_expr)).where(in_window),
                    deduped.select("tx_id"),
                )
                is_duplicate = expr(
                    f"tx_id = passed_id AND abs(received_at - passed_at) <= {dedup_interval}"
                )
                deduped = deduped.join(
                    recent.selectExpr("tx_id AS passed_id", "received_at AS passed_at"),
                    is_duplicate,
                    "anti",
                )
            target.append(deduped, label)

    valid_messages = decode(messages).where("status = 'ok'")
    valid_messages = valid_messages.select(
        "topic_partition", "topic_offset", "received_at", "tx_id", "user_id", "amount"
    )
    return start_job(
        warehouse, "recent_repeats", valid_messages, append_deduplicated, every
    )
