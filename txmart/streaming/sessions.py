"""Sessionize user payments with a 30-minute inactivity gap.

Spark's session_window would shuffle all of a user's payments to one task and emit a session only after it closes.
Instead, each session is stored as mergeable partial aggregates, one per category. Each micro-batch is aggregated
into the same form and merged with the stored sessions it could extend. The work per user is therefore
independent of both their payment volume and their session length.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txmart.functions import alias_columns
from txmart.functions.measures import total, sum_or_zero
from txmart.functions.times import interval_literal, time_bucket_start, within_range_of
from txmart.operators.projection import with_columns
from txmart.rules import SESSION_GAP
from txmart.scratch import workspace
from txmart.streaming.monitors import IS_TIMELY_EXPR
from txmart.streaming.running import CONTINUOUSLY, follow_sink
from txmart.warehouse import Table, Warehouse
from txmart.warehouse.table import REMOVED

_GAP_INTERVAL = interval_literal(SESSION_GAP)


def _build_partial_sessions(payments: DataFrame) -> DataFrame:
    """Aggregate payments by user, category and time bucket. A bucket is one gap wide, so it can't span two sessions."""
    by_bucket = payments.groupBy(
        "user_id",
        "category",
        *alias_columns(slot=time_bucket_start("tx_timestamp", SESSION_GAP)),
    )
    agg_exprs = alias_columns(
        session_start="min(tx_timestamp)",
        session_end="max(tx_timestamp)",
        payments="count(*)",
        amount=total("amount"),
    )
    return with_columns(by_bucket.agg(*agg_exprs).drop("slot"), is_stored="false")


def _find_extendable_sessions(partials_table: Table, payments: DataFrame) -> DataFrame:
    """Return stored partial sessions that new payments could extend. Older sessions are pruned from the scan."""
    is_recent = within_range_of(
        "session_end", payments.select("tx_timestamp"), SESSION_GAP, open_ended=True
    )
    earliest_per_user = payments.groupBy("user_id").agg(
        *alias_columns(since="min(tx_timestamp)")
    )
    candidates = partials_table.read_for(
        earliest_per_user.select("user_id"), is_recent
    ).join(earliest_per_user, "user_id")
    return with_columns(
        candidates.where(f"session_end + {_GAP_INTERVAL} >= since").drop("since"),
        is_stored="true",
    )


def _compute_session_bounds(partials: DataFrame) -> DataFrame:
    """Compute the session bounds (`first_at`, `last_at`) for each user and bucket in which a partial session starts.

    A task sorts one narrow row per user and bucket (at most 48 a day), regardless of payment or category count.
    """
    spans = partials.groupBy("user_id", "slot").agg(
        *alias_columns(begins="min(session_start)", ends="max(session_end)")
    )
    user_window = "PARTITION BY user_id ORDER BY begins"
    previous_end = f"max(ends) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_boundaries = with_columns(
        spans, opening=f"if(begins <= {previous_end} + {_GAP_INTERVAL}, NULL, begins)"
    )
    with_session_start = with_columns(
        with_boundaries, first_at=f"max(opening) OVER ({user_window})"
    )
    last_at_expr = "max(ends) OVER (PARTITION BY user_id, first_at) AS last_at"
    return with_session_start.selectExpr("user_id", "slot", "first_at", last_at_expr)


def _merge_partial_sessions(partials: DataFrame) -> DataFrame:
    """Merge partials that belong to the same session, emitting a tombstone for each superseded stored row."""
    bucketed = partials.withColumn(
        "slot", time_bucket_start("session_start", SESSION_GAP)
    )
    with_bounds = bucketed.join(_compute_session_bounds(bucketed), ["user_id", "slot"])
    upserts_and_tombstones = with_bounds.selectExpr(
        "user_id",
        "category",
        """stack(2,
            true, first_at, last_at, payments, amount,
            is_stored, session_start, last_at, NULL, NULL
        ) AS (applies, session_start, session_end, payments, amount)""",
    )
    grouped = upserts_and_tombstones.where("applies").groupBy(
        "user_id", "session_start", "category"
    )
    agg_exprs = alias_columns(
        session_end="max(session_end)", payments="sum(payments)", amount=total("amount")
    )
    return with_columns(grouped.agg(*agg_exprs), **{REMOVED: "payments IS NULL"})


def _aggregate_sessions(partials: DataFrame) -> DataFrame:
    """Roll up `_merge_partial_sessions` output into sessions. A session is removed if all its partials are."""
    return partials.groupBy("user_id", "session_start").agg(
        *alias_columns(
            session_end="max(session_end)",
            transaction_count="sum(payments)",
            category_count=f"count(category) FILTER (WHERE NOT {REMOVED})",
            total_amount=sum_or_zero("amount"),
            **{REMOVED: f"bool_and({REMOVED})"},
        )
    )


def monitor_sessions(
    warehouse: Warehouse, every: timedelta | None = CONTINUOUSLY
) -> StreamingQuery:
    """Maintain `user_sessions`, including open sessions. A late payment can extend a session or merge two."""
    partials_table = warehouse["session_parts"]
    sessions_table = warehouse["user_sessions"]

    def upsert_batch(transactions: DataFrame, label: str) -> None:
        payments = transactions.where(f"user_id IS NOT NULL AND {IS_TIMELY_EXPR}")
        partials = _build_partial_sessions(payments)
        if partials_table.exists():
            partials = partials.unionByName(
                _find_extendable_sessions(partials_table, payments)
            )
        with workspace(warehouse.spark) as scratch:
            changes = scratch.store(_merge_partial_sessions(scratch.store(partials)))
            # Write the partials last: until they are committed, a retried batch computes the same changes.
            sessions_table.upsert(_aggregate_sessions(changes), label)
            partials_table.upsert(changes, label)

    return follow_sink(warehouse, "sessions", upsert_batch, every)
