"""Type 2 slowly changing dimensions (SCD2).

A version has a key, attributes, `valid_from` and `valid_to`; it is open while `valid_to` is null.
Attributes are compared with exact, null-safe equality.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from txmart.functions.times import timestamp_literal
from txmart.operators.projection import with_columns
from txmart.schemas import TIME, make_schema
from txmart.session import create_local_df


def compute_scd2_changes(
    source: DataFrame, history: DataFrame | None, key: str, run_time: datetime
) -> DataFrame:
    """Return the versions that a run closes or opens. `source` is a full snapshot with one row per key.

    An update closes the open version and opens another, a deleted key has its version closed, and a new or
    reappearing key gets a new version. Unchanged keys produce no rows, so the result contains only the delta.
    """
    state_expr = f"struct({', '.join(name for name in source.columns if name != key)})"
    if history is None:
        return with_columns(
            source,
            valid_from=timestamp_literal(run_time),
            valid_to="cast(NULL AS timestamp_ntz)",
        )
    open_versions = history.where("valid_to IS NULL").selectExpr(
        key, f"{state_expr} AS before", "valid_from"
    )
    changed = open_versions.join(
        source.selectExpr(key, f"{state_expr} AS now"), key, "full"
    ).where("NOT before <=> now")
    versions = with_columns(changed, run_time=timestamp_literal(run_time)).selectExpr(
        key,
        """inline(array(
            struct(before AS state, valid_from, run_time AS valid_to),
            struct(now AS state, run_time AS valid_from, cast(NULL AS timestamp_ntz) AS valid_to)
        ))""",
    )
    return versions.where("state IS NOT NULL").selectExpr(
        key, "state.*", "valid_from", "valid_to"
    )


def rebuild_scd2_history(
    snapshots: DataFrame, key: str, time_column: str, run_times: Sequence[datetime]
) -> DataFrame:
    """Rebuild in one pass the history that applying `compute_scd2_changes` to each run in order would produce.

    `snapshots` has one row per key and run, so the number of runs bounds the size of each window partition.
    """
    state_expr = f"struct({', '.join(name for name in snapshots.columns if name not in (key, time_column))})"
    runs = create_local_df(
        snapshots.sparkSession,
        zip_longest(run_times, run_times[1:]),
        make_schema(run=TIME, next_run=TIME),
    )
    states = snapshots.selectExpr(
        key, f"{state_expr} AS state", f"{time_column} AS run"
    ).join(broadcast(runs), "run")
    over_clause = f"OVER (PARTITION BY {key} ORDER BY run)"
    boundaries = with_columns(
        states,
        opens=f"NOT (lag(next_run) {over_clause} <=> run AND lag(state) {over_clause} <=> state)",
        closes=f"NOT (lead(run) {over_clause} <=> next_run AND lead(state) {over_clause} <=> state)",
    )
    versions = with_columns(
        boundaries, valid_from=f"max(if(opens, run, NULL)) {over_clause}"
    )
    return versions.where("closes").selectExpr(
        key, "state.*", "valid_from", "next_run AS valid_to"
    )
