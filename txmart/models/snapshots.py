"""SCD2 snapshots of users and merchants, and the change log and as-of join built on them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from txmart.functions.keys import row_hash
from txmart.models.incremental import with_built_at
from txmart.models.staging import get_latest_profiles
from txmart.operators.history import compute_scd2_changes, rebuild_scd2_history
from txmart.operators.joins import lookup_join
from txmart.operators.projection import with_columns
from txmart.schemas import USER_ATTRIBUTES
from txmart.session import run_in_parallel
from txmart.warehouse import Table, Warehouse
from txmart.warehouse.table import format_run_label


def merge_snapshot(target: Table, source: DataFrame, run_time: datetime) -> None:
    """Merge a source snapshot into an SCD2 table, writing only new and newly expired versions.

    Repeating a run is a no-op. An out-of-order run raises ValueError because it would create overlapping versions.
    """
    key = target.spec.key[0]
    label = format_run_label(run_time)
    applied_labels = [
        load.label for load in target.history() if load.label.startswith("run-")
    ]
    if label in applied_labels:
        return
    if any(applied_label > label for applied_label in applied_labels):
        raise ValueError(
            f"{target.location.path} already holds a run later than {run_time}"
        )
    changes = compute_scd2_changes(
        source, target.read() if target.exists() else None, key, run_time
    )
    target.upsert(with_columns(changes, scd_id=row_hash(key, "valid_from")), label)


def user_key_issues(raw: DataFrame) -> DataFrame:
    """Return null and duplicate user_id values with their row counts."""
    counts = raw.groupBy("user_id").agg(count("*").alias("row_count"))
    issues = counts.where("user_id IS NULL OR row_count > 1")
    return with_columns(issues, issue="if(user_id IS NULL, 'null', 'repeated')")


def report_user_key_issues(
    warehouse: Warehouse, raw: DataFrame, run_time: datetime
) -> None:
    """Append a run's null and duplicate user IDs to the audit layer."""
    warehouse["user_key_issues"].append(
        with_built_at(user_key_issues(raw), run_time), format_run_label(run_time)
    )


def snapshot_users(warehouse: Warehouse, raw: DataFrame, run_time: datetime) -> None:
    """Merge the latest raw profiles into the user history, and report null and duplicate IDs."""
    run_in_parallel(
        warehouse.spark,
        [
            lambda: report_user_key_issues(warehouse, raw, run_time),
            lambda: merge_snapshot(
                warehouse["int_users_snapshot"], get_latest_profiles(raw), run_time
            ),
        ],
    )


def snapshot_merchants(
    warehouse: Warehouse, merchants: DataFrame, run_time: datetime
) -> None:
    """Merge the merchant dimension's category, business type and risk rating into the merchant history."""
    tracked = merchants.select(
        "merchant_id", "merchant_category", "business_type", "risk_rating"
    )
    merge_snapshot(
        warehouse["int_merchants_snapshot"],
        tracked.where("merchant_id IS NOT NULL"),
        run_time,
    )


def list_extract_times(extracts: DataFrame) -> list[datetime]:
    """Return the sorted snapshot timestamps of the archived user extracts, one per past build."""
    return sorted(
        snapshot_at
        for (snapshot_at,) in extracts.select("snapshot_at").distinct().collect()
    )


def rebuild_user_history(extracts: DataFrame) -> DataFrame:
    """Rebuild the SCD2 user history from archived extracts in one pass, without a stored table."""
    profiles = get_latest_profiles(extracts, "snapshot_at")
    return rebuild_scd2_history(
        profiles, "user_id", "snapshot_at", list_extract_times(extracts)
    )


def build_user_change_log(versions: DataFrame) -> DataFrame:
    """Build a log of user additions, removals, returns and attribute changes from the SCD2 user history."""
    window = "OVER (PARTITION BY user_id ORDER BY valid_from)"
    string_casts = ", ".join(
        f"cast({name} AS string) AS {name}" for name in USER_ATTRIBUTES
    )
    transitions = with_columns(
        versions.selectExpr(
            "user_id", "valid_from", "valid_to", f"struct({string_casts}) AS now"
        ),
        before=f"lag(now) {window}",
        follows_on=f"lag(valid_to) {window} <=> valid_from",
        carries_on=f"lead(valid_from) {window} <=> valid_to",
    )
    events = [
        "before IS NULL, valid_from, 'added', NULL, NULL, NULL",
        "before IS NOT NULL AND NOT follows_on, valid_from, 'returned', NULL, NULL, NULL",
        "NOT carries_on, valid_to, 'removed', NULL, NULL, NULL",
    ] + [
        f"follows_on AND NOT before.{name} <=> now.{name}, valid_from, 'changed', '{name}', before.{name}, now.{name}"
        for name in USER_ATTRIBUTES
    ]
    columns = "happened, changed_at, change_type, attribute, old_value, new_value"
    candidate_events = transitions.selectExpr(
        "user_id", f"stack({len(events)}, {', '.join(events)}) AS ({columns})"
    )
    return candidate_events.where("happened").drop("happened")


def join_user_as_of(
    transactions: DataFrame, user_history: DataFrame, payers: DataFrame | None = None
) -> DataFrame:
    """Join each transaction to the user version effective at its timestamp. User columns are null if none matches."""
    payments = transactions.select(
        "source_system", "tx_id", "user_id", "amount", "tx_timestamp"
    )
    versions = user_history.select(
        "user_id",
        "user_key",
        "effective_date",
        "end_date",
        "customer_tier",
        "risk_profile",
        "region",
    )
    as_of_condition = "effective_date <= tx_timestamp AND (end_date IS NULL OR tx_timestamp < end_date)"
    return lookup_join(
        payments,
        versions,
        ["user_id"],
        ["tx_id"],
        where=as_of_condition,
        count_in=payers,
    ).drop("end_date")
