"""Incremental models: tables that persist across runs and process only new data.

Each load derives its remaining work from the stored rows and ends with a single atomic write, so it can
be interrupted at any point and safely rerun.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from txmart.functions.times import timestamp_literal
from txmart.models.intermediate import (
    METRIC_GROUP,
    compute_daily_metrics,
    enrich_transactions,
)
from txmart.models.staging import (
    filter_by_load_time,
    stage_transactions,
    select_transaction_keys,
)
from txmart.operators.joins import (
    Sieve,
    lookup_join,
    prefilter_history,
    find_shared_key_hashes,
    filter_new_keys,
)
from txmart.schemas import RAW_TRANSACTION_TABLES, TRANSACTION_COLUMNS
from txmart.scratch import workspace
from txmart.session import cached
from txmart.warehouse import Warehouse
from txmart.warehouse.table import INSERTED, INITIAL_LOAD_NUMBER

AUDIT_COLUMNS = ("built_at", "first_built_at")


def with_built_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a `built_at` audit column set to the run time."""
    return df.withColumn("built_at", timestamp_literal(run_time))


def append_new_transactions(
    warehouse: Warehouse,
    staged: DataFrame,
    run_time: datetime,
    timestamps: DataFrame | None = None,
    **metadata,
) -> None:
    """Append staged transactions whose hash is not yet stored. A corrected transaction gets an additional row.

    The hash includes the transaction timestamp, so only the months of the staged rows are scanned. `timestamps`
    is an optional, cheaper single-column source of all their timestamps. Only rows that may already exist are joined.
    """
    table = warehouse["int_transactions"]
    with workspace(warehouse.spark) as scratch:
        if table.exists():
            existing = table.read_periods(
                staged.select("tx_timestamp") if timestamps is None else timestamps
            ).select("hash_key")
            hashes = staged.select("hash_key")
            key_filter = Sieve.of_digests(
                scratch.store(
                    find_shared_key_hashes(hashes, prefilter_history(existing, hashes))
                ),
                ["hash_key"],
            )
            staged = key_filter.others(staged).unionByName(
                filter_new_keys(
                    key_filter.suspects(staged), key_filter.suspects(existing)
                )
            )
        table.append(with_built_at(enrich_transactions(staged), run_time), **metadata)


def append_changed_transactions(
    warehouse: Warehouse, run_time: datetime, full_refresh: bool = False
) -> None:
    """Load `int_transactions` from the rows written to `current_transactions` since the last checkpoint."""
    target = warehouse["int_transactions"]
    source = warehouse["current_transactions"]
    last_load = source.last_number()
    changed = source.between(
        (
            INITIAL_LOAD_NUMBER
            if full_refresh
            else target.notes().get("through", INITIAL_LOAD_NUMBER)
        ),
        last_load,
    ).drop(*AUDIT_COLUMNS)
    if full_refresh:
        target.replace(
            with_built_at(enrich_transactions(changed), run_time), through=last_load
        )
    else:
        append_new_transactions(warehouse, changed, run_time, through=last_load)


def compute_dated_metrics(transactions: DataFrame) -> DataFrame:
    """Compute daily metrics over stored transactions, with each group's earliest `built_at` as `first_built_at`."""
    return compute_daily_metrics(transactions, first_built_at="min(built_at)")


def _read_unprocessed_transactions(
    warehouse: Warehouse, checkpoint_key: str
) -> tuple[DataFrame, int]:
    """Return the transactions loaded after the given metrics checkpoint, and the latest load number."""
    table = warehouse["int_transactions"]
    last_load = table.last_number()
    return (
        table.between(
            warehouse["int_transactions_metrics"]
            .notes()
            .get(checkpoint_key, INITIAL_LOAD_NUMBER),
            last_load,
        ),
        last_load,
    )


def _join_metric_groups(
    transactions: DataFrame, groups: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        transactions,
        groups.select(*METRIC_GROUP),
        METRIC_GROUP,
        ["tx_id"],
        how,
        equals="<=>",
    )


def add_new_metrics(warehouse: Warehouse, run_time: datetime) -> None:
    """Append metrics for new daily groups. Existing groups are not updated with late-arriving data."""
    table = warehouse["int_transactions_metrics"]
    transactions, last_load = _read_unprocessed_transactions(warehouse, "added")
    if table.exists():
        transactions = _join_metric_groups(transactions, table.read(), "left_anti")
        table.append(
            with_built_at(compute_dated_metrics(transactions), run_time),
            added=last_load,
        )
    else:
        table.append(
            with_built_at(compute_dated_metrics(transactions), run_time),
            added=last_load,
            refreshed=last_load,
        )


def refresh_metrics(warehouse: Warehouse, run_time: datetime) -> None:
    """Recompute every daily group that has new transactions, reading only the affected months.

    This picks up the late-arriving rows that `add_new_metrics` has skipped since the last refresh.
    """
    table = warehouse["int_transactions_metrics"]
    transactions, last_load = _read_unprocessed_transactions(warehouse, "refreshed")
    with cached(transactions.select(*METRIC_GROUP).distinct()) as affected_groups:
        if table.exists():
            candidates = warehouse["int_transactions"].read_periods(
                affected_groups.select("transaction_date")
            )
            transactions = _join_metric_groups(candidates, affected_groups, "left_semi")
        table.upsert(
            with_built_at(compute_dated_metrics(transactions), run_time),
            added=last_load,
            refreshed=last_load,
        )


def _with_audit_columns(staged: DataFrame, run_time: datetime) -> DataFrame:
    return with_built_at(staged, run_time).withColumn("first_built_at", col("built_at"))


def mark_as_inserts(df: DataFrame) -> DataFrame:
    """Flag rows as inserts, meaning their keys are not yet in the target table."""
    return df.withColumn(INSERTED, lit(True))


def upsert_transactions(
    warehouse: Warehouse,
    staged: DataFrame,
    run_time: datetime,
    keys: DataFrame | None = None,
    **metadata,
) -> None:
    """Upsert staged transactions into `current_transactions`, so that a correction replaces the previous version.

    `first_built_at` is the run that inserted a transaction and `built_at` is the last run that changed its content.
    Superseded versions are first appended to `replaced_transactions`, so that aggregates can retract them.
    Only transactions that may already exist are joined with the table; the rest are inserted directly.
    `keys` is an optional, cheaper source of all the staged keys.
    """
    table = warehouse["current_transactions"]
    incoming = _with_audit_columns(staged, run_time)
    if not table.exists():
        table.upsert(mark_as_inserts(incoming), **metadata)
        return
    keys = (staged if keys is None else keys).select(*table.spec.key)
    with workspace(warehouse.spark) as scratch:
        key_filter = Sieve.of_digests(
            scratch.store(find_shared_key_hashes(keys, table.read_for(keys))),
            keys.columns,
        )
        existing = key_filter.suspects(table.read()).selectExpr("struct(*) AS old")
        join_condition = expr(
            "tx_id <=> old.tx_id AND source_system = old.source_system"
        )
        joined = key_filter.suspects(incoming).join(existing, join_condition, "left")
        is_newer = "processed_at > old.processed_at OR (processed_at = old.processed_at AND hash_key < old.hash_key)"
        changes = scratch.store(joined.where(f"old IS NULL OR {is_newer}"))
        superseded = (
            changes.where("hash_key <> old.hash_key")
            .select("old.*")
            .select("source_system", *TRANSACTION_COLUMNS)
        )
        replaced_load = warehouse["replaced_transactions"].append(
            with_built_at(superseded, run_time)
        )
        audit_exprs = (
            "if(hash_key = old.hash_key, old.built_at, built_at) AS built_at",
            "coalesce(old.first_built_at, first_built_at) AS first_built_at",
        )
        merged = changes.selectExpr(
            *staged.columns, *audit_exprs, f"old IS NULL AS {INSERTED}"
        )
        table.upsert(
            merged.unionByName(mark_as_inserts(key_filter.others(incoming))),
            replaced=replaced_load.number,
            **metadata,
        )


def stage_new_loads(
    warehouse: Warehouse,
    run_time: datetime,
    loaded_before: datetime | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Merge unprocessed raw rows into `current_transactions` and return the unified transactions.

    Unprocessed rows are those loaded since the previous call, plus any that its `loaded_before` cutoff deferred.
    """
    table = warehouse["current_transactions"]
    previous_checkpoint = {} if full_refresh else table.notes()
    checkpoint = {
        table_name: warehouse[table_name].last_number()
        for table_name in RAW_TRANSACTION_TABLES
    }

    def read_unprocessed(table_name: str) -> DataFrame:
        raw_table = warehouse[table_name]
        last_staged_load = previous_checkpoint.get(table_name, INITIAL_LOAD_NUMBER)
        df = raw_table.between(last_staged_load, checkpoint[table_name])
        if cutoff := previous_checkpoint.get("loaded_before"):
            deferred = filter_by_load_time(
                raw_table.between(INITIAL_LOAD_NUMBER, last_staged_load),
                table_name,
                datetime.fromisoformat(cutoff),
                None,
            )
            df = df.union(deferred)
        return filter_by_load_time(df, table_name, None, loaded_before)

    batch, stream = map(read_unprocessed, RAW_TRANSACTION_TABLES)
    staged = stage_transactions(batch, stream, sifted=True)
    checkpoint["loaded_before"] = loaded_before and loaded_before.isoformat()
    if full_refresh:
        table.replace(_with_audit_columns(staged, run_time), **checkpoint)
    else:
        upsert_transactions(
            warehouse,
            staged,
            run_time,
            select_transaction_keys(batch, stream),
            **checkpoint,
        )
    return table.read().drop(*AUDIT_COLUMNS)
