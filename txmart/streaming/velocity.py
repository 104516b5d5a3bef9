"""Velocity alerts for users who make many payments within a few minutes.

Per-user streaming state would send all of a high-volume user's payments to a single task. Instead, a payments
table partitioned by day holds the state: each micro-batch looks up nearby payments and recomputes their windows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from txmart.functions.times import interval_literal, time_bucket_start
from txmart.operators.joins import lookup_join, prefilter_history
from txmart.operators.ordered import compute_rolling_totals
from txmart.rules import VELOCITY_LIMIT, VELOCITY_WINDOW
from txmart.schemas import TOTAL
from txmart.scratch import workspace
from txmart.streaming.monitors import IS_TIMELY_EXPR
from txmart.streaming.running import CONTINUOUSLY, follow_sink
from txmart.warehouse import Table, Warehouse


def detect_bursts(payments: DataFrame) -> DataFrame:
    """Return payments whose trailing window reaches the velocity limit, with the window's count and total amount."""
    join_keys = ["user_id", "tx_timestamp"]
    windows = compute_rolling_totals(
        payments,
        ["user_id"],
        "tx_timestamp",
        VELOCITY_WINDOW,
        window_count="1",
        window_amount="coalesce(amount, 0)",
    )
    burst_windows = windows.where(col("window_count") >= VELOCITY_LIMIT)
    alerts = lookup_join(payments, burst_windows, join_keys, ["tx_id"], "inner")
    return alerts.withColumn("window_amount", col("window_amount").cast(TOTAL))


def _assign_time_slots(transactions: DataFrame) -> DataFrame:
    eligible_df = transactions.where(f"user_id IS NOT NULL AND {IS_TIMELY_EXPR}")
    slot = time_bucket_start("tx_timestamp", VELOCITY_WINDOW)
    return eligible_df.select(
        "tx_id", "user_id", "tx_timestamp", "amount", slot.alias("slot")
    )


def _find_neighbouring_payments(new_payments: DataFrame, payments: Table) -> DataFrame:
    """Return the same users' payments in each new payment's time slot and the two adjacent slots.

    Only rows in the same slot as a new payment, or in the next slot, are flagged as `affected`.
    """
    slots = new_payments.selectExpr(
        "user_id", "slot", "explode(array(-1, 0, 1)) AS step"
    )
    slots = slots.withColumn(
        "slot", expr(f"slot + step * {interval_literal(VELOCITY_WINDOW)}")
    )
    slot_flags = slots.groupBy("user_id", "slot").agg(
        expr("max(step) >= 0 AS affected")
    )
    candidates = prefilter_history(
        payments.read_periods(slots.select("slot")), slots.select("user_id", "slot")
    )
    return lookup_join(candidates, slot_flags, ["user_id", "slot"], ["tx_id"], "inner")


def monitor_velocity(
    warehouse: Warehouse, every: timedelta | None = CONTINUOUSLY
) -> StreamingQuery:
    """Keep `velocity_alerts` up to date. A late-arriving payment can trigger or update alerts for those just after it."""
    payments = warehouse["timely_payments"]
    alerts = warehouse["velocity_alerts"]

    def process_batch(transactions: DataFrame, label: str) -> None:
        new_payments = payments.written(
            payments.append(_assign_time_slots(transactions), label)
        )
        with workspace(warehouse.spark) as scratch:
            bursts = detect_bursts(
                scratch.store(_find_neighbouring_payments(new_payments, payments))
            ).where("affected")
            alerts.upsert(bursts.drop("amount", "slot", "affected"), label)

    return follow_sink(warehouse, "velocity", process_batch, every)
