"""Window functions for keys with too many rows for one task.

A plain window sorts all rows of a key in one task. Here every row has a slice ID, in `SLICE_COLUMN`,
that is non-decreasing in the key's sort order. Windows are partitioned by key and slice, and each slice
is prepended with a carry-over row holding the state it needs from the preceding slices.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmart.functions import alias_columns
from txmart.functions.times import to_date, interval_literal, time_bucket_start
from txmart.operators.dedup import first_per_key
from txmart.operators.projection import with_columns
from txmart.scratch import materialize

SLICE_COLUMN = "_slice"

# Each log-scale slice is 0.1% wider than the last, which keeps them narrow and their number under 100,000.
_SLICES_PER_LOG_UNIT = 1000


def assign_ordered_slices(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], slice_rows: int = 2**15
) -> DataFrame:
    """Sort rows globally and split them into slices of at most `slice_rows` rows.

    Range partition boundaries can change between evaluations, so the result is materialized to keep slices stable.
    """
    sorted_df = df.repartitionByRange(*key, *order_by).sortWithinPartitions(
        *key, *order_by
    )
    return materialize(
        sorted_df.withColumn(
            SLICE_COLUMN, F.expr(f"monotonically_increasing_id() div {slice_rows}")
        )
    )


def _apply_slice_windows(
    df: DataFrame,
    carry_over: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    window_exprs: dict[str, str],
) -> DataFrame:
    combined = df.unionByName(
        with_columns(carry_over, _carried="true"), allowMissingColumns=True
    )
    window = f"PARTITION BY {', '.join(key)}, {SLICE_COLUMN} ORDER BY _carried NULLS LAST, {', '.join(order_by)}"
    windowed = with_columns(
        combined,
        **{name: f"{expr} OVER ({window})" for name, expr in window_exprs.items()},
    )
    return windowed.where("_carried IS NULL").selectExpr(
        *(name for name in df.columns if name != SLICE_COLUMN), *window_exprs
    )


def with_lag(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>`, the value from the key's previous row in ascending `order_by` order."""
    last_per_slice = first_per_key(
        df, [*key, SLICE_COLUMN], [f"{name} DESC" for name in order_by]
    )
    carry_over = last_per_slice.withColumn(
        SLICE_COLUMN,
        F.expr(
            f"lead({SLICE_COLUMN}) OVER (PARTITION BY {', '.join(key)} ORDER BY {SLICE_COLUMN})"
        ),
    )
    lag_exprs = {f"previous_{name}": f"lag({name})" for name in columns}
    return _apply_slice_windows(
        df, carry_over.where(f"{SLICE_COLUMN} IS NOT NULL"), key, order_by, lag_exprs
    )


def with_running_totals(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    coarser: Column | None = None,
) -> DataFrame:
    """Add `running_<column>`, the key's cumulative sum through the current row, and `overall_<column>`, its total.

    If a key can have too many slices for one task, pass `coarser` to map `SLICE_COLUMN` to higher-level slices.
    """
    slice_totals = df.groupBy(*key, SLICE_COLUMN).agg(
        *alias_columns(**{name: f"sum({name})" for name in columns})
    )
    if coarser is None:
        partition_clause = f"PARTITION BY {', '.join(key)}"
        slice_running_exprs = {
            f"running_{name}": f"sum({name}) OVER ({partition_clause} ORDER BY {SLICE_COLUMN})"
            for name in columns
        }
        slice_overall_exprs = {
            f"overall_{name}": f"sum({name}) OVER ({partition_clause})"
            for name in columns
        }
        slice_totals = with_columns(
            slice_totals, **slice_running_exprs, **slice_overall_exprs
        )
    else:
        nested_slices = with_columns(slice_totals, _fine=SLICE_COLUMN).withColumn(
            SLICE_COLUMN, coarser
        )
        slice_totals = with_running_totals(
            nested_slices, key, ["_fine"], columns
        ).withColumnRenamed("_fine", SLICE_COLUMN)
    carry_over = slice_totals.selectExpr(
        *key,
        SLICE_COLUMN,
        *[f"running_{name} - coalesce({name}, 0) AS {name}" for name in columns],
        *[f"overall_{name} AS _whole_{name}" for name in columns],
    )
    running_exprs = {f"running_{name}": f"sum({name})" for name in columns}
    overall_exprs = {f"overall_{name}": f"first(_whole_{name})" for name in columns}
    return _apply_slice_windows(
        df, carry_over, key, order_by, running_exprs | overall_exprs
    )


def cumulative_histogram(
    histogram: DataFrame, key: Sequence[str], value_column: str, columns: Sequence[str]
) -> DataFrame:
    """Apply `with_running_totals`, ordered by value, to a histogram with one row per key and value.

    Distinct values can be sliced on a log scale, which avoids scanning the data for slice boundaries.
    """
    log_slice = F.expr(
        f"floor(signum({value_column}) * log1p(abs({value_column})) * {_SLICES_PER_LOG_UNIT})"
    )
    return with_running_totals(
        histogram.withColumn(SLICE_COLUMN, log_slice), key, [value_column], columns
    )


def exact_percentile(value_column: str, count_column: str, fraction: float) -> Column:
    """Return an aggregate for the interpolated percentile of a `cumulative_histogram` of `count_column`."""
    position = f"{fraction} * (overall_{count_column} - 1)"
    lower = f"double(min({value_column}) FILTER (WHERE running_{count_column} > floor({position})))"
    upper = f"double(min({value_column}) FILTER (WHERE running_{count_column} > ceil({position})))"
    return F.expr(f"{lower} + ({upper} - {lower}) * double(max({position} % 1))")


def compute_rolling_totals(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    window_duration: timedelta,
    **measures: str,
) -> DataFrame:
    """Sum `measures` over the trailing `window_duration`, both bounds inclusive, for each key and timestamp in `df`.

    Each row emits a delta at its timestamp and the negated delta when it leaves the window, so a running total gives
    every window without a self-join. Deltas are pre-aggregated by timestamp and each slice is one second, so timestamp
    resolution bounds what one task sorts. Totals carry over across seconds within a day, then across days within a key.
    """
    entry_fields = ", ".join(f"{expr} AS {name}" for name, expr in measures.items())
    exit_fields = ", ".join(f"-({expr}) AS {name}" for name, expr in measures.items())
    exit_offset = interval_literal(window_duration + timedelta(microseconds=1))
    deltas = df.selectExpr(
        *key,
        f"""inline(array(
            struct({time_column} AS {time_column}, true AS _occurs, {entry_fields}),
            struct({time_column} + {exit_offset} AS {time_column}, false AS _occurs, {exit_fields})
        ))""",
    )
    sum_exprs = {name: f"sum({name})" for name in measures}
    net_deltas = deltas.groupBy(*key, time_column).agg(
        *alias_columns(_occurs="max(_occurs)", **sum_exprs)
    )
    net_deltas = net_deltas.withColumn(
        SLICE_COLUMN, time_bucket_start(time_column, timedelta(seconds=1))
    )
    totals = with_running_totals(
        net_deltas, key, [time_column], list(measures), coarser=to_date(SLICE_COLUMN)
    ).where("_occurs")
    return totals.selectExpr(
        *key, time_column, *[f"running_{name} AS {name}" for name in measures]
    )
