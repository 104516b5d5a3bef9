"""Track data test results across builds. Alerts are written to a table and never fail the pipeline."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txmart import rules
from txmart.functions import labels, to_sql_literals
from txmart.functions.times import timestamp_literal
from txmart.operators.projection import union_all, with_columns
from txmart.quality.data_tests import EXPECTATIONS, TEST_KEY
from txmart.warehouse import Warehouse
from txmart.warehouse.table import format_run_label


def compare_builds(history: DataFrame) -> DataFrame:
    """Compare each `test_history` row with the same test in the previous build, adding a trend and an alert flag.

    A test alerts when it starts failing and for as long as its failure rate breaches the SLO. Rates are
    compared by cross-multiplication to avoid rounding errors.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(TEST_KEY)} ORDER BY built_at)"
    with_rates = with_columns(
        history, failure_rate="if(row_count = 0, 0D, failures / row_count)"
    )
    with_previous = with_columns(
        with_rates,
        previous_failures=f"lag(failures) {over_clause}",
        previous_rate=f"lag(failure_rate) {over_clause}",
        previous_rows=f"lag(row_count) {over_clause}",
    )
    scaled_rate_delta = "cast(failures AS decimal(18)) * previous_rows - cast(previous_failures AS decimal(18)) * row_count"
    trend_conditions = {
        "first": "previous_failures IS NULL",
        "broken": "previous_failures = 0 AND failures > 0",
        "mended": "previous_failures > 0 AND failures = 0",
        "worse": f"{scaled_rate_delta} > 0",
        "better": f"{scaled_rate_delta} < 0",
    }
    alert_condition = f"trend = 'broken' OR (failures > 0 AND failures >= {rules.ERROR_RATE_SLO} * row_count)"
    return with_columns(
        with_previous,
        trend=labels.first_match(trend_conditions, "steady"),
        alert=alert_condition,
    ).drop("previous_rows")


def record_build(
    warehouse: Warehouse,
    results: DataFrame,
    tables: Mapping[str, DataFrame],
    run_time: datetime,
) -> None:
    """Idempotently append a build's test results to `test_history` and its alerts to `test_alerts`."""
    row_counts = union_all(
        df.selectExpr(f"{to_sql_literals(name)} AS model", "count(*) AS row_count")
        for name, df in tables.items()
        if name in EXPECTATIONS
    )
    history = warehouse["test_history"]
    run_label = format_run_label(run_time)
    history.append(
        results.join(row_counts, "model").select(
            "built_at", *TEST_KEY, "row_count", "failures"
        ),
        run_label,
    )
    current_results = compare_builds(history.read()).where(
        col("built_at") == timestamp_literal(run_time)
    )
    warehouse["test_alerts"].append(current_results.where("alert"), run_label)
