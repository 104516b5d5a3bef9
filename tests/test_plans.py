"""Assertions on the physical plans that the jobs need in order to scale."""

import re

import pytest

from tests.comparing import get_physical_plan
from txmart.models import queries as models
from txmart.models.staging import filter_by_load_time, stage_batch
from txmart.quality import queries as quality
from txmart.reports import queries as reports
from txmart.sources.dataset import BUILD_TIMES, read_table

# Jobs whose entire computation appears in the plan of the returned DataFrame.
JOBS = [
    *(
        models.stg_transactions_unified,
        models.transactions_as_of_user,
        models.user_change_audit,
    ),
    *(
        quality.check_repeated_keys,
        quality.check_freshness,
        quality.check_users_across_sources,
    ),
    *(
        quality.cross_channel_duplicates,
        quality.reconcile_layers,
        quality.transaction_corrections,
    ),
    *(
        reports.revenue_by_segment,
        reports.spend_by_demographics,
        reports.lifetime_value_by_risk,
    ),
    *(
        reports.segment_growth,
        reports.monthly_cash_flow,
        reports.preference_vs_spend,
        reports.channel_by_tier,
    ),
    *(
        reports.value_by_source,
        reports.spend_by_source,
        reports.volume_by_hour,
        reports.trending_categories,
    ),
    *(reports.fiscal_category_report, reports.daily_trend, reports.high_risk_geography),
    *(
        reports.fraud_rate_by_merchant_type,
        reports.approx_amount_percentiles,
        reports.approx_heavy_merchants,
    ),
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_plan_avoids_unscalable_operators_and_python_udfs(as_if_large, sample_dir, job):
    plan = get_physical_plan(job(as_if_large, sample_dir))
    assert not re.findall(
        r"Cartesian|NestedLoop|SinglePartition|collect_(?:list|set)|\bpercentile\(|Python",
        plan,
    )


def test_report_prunes_columns_before_shuffle(spark, sample_dir):
    scan_projections = re.findall(
        r"Project \[([^\n]*md5[^\n]*)",
        get_physical_plan(reports.value_by_source(spark, sample_dir)),
    )
    assert len(scan_projections) == 2
    assert all(
        "merchant" not in projection.partition("md5")[0]
        for projection in scan_projections
    )


@pytest.mark.parametrize(
    "job", [reports.spend_by_source, reports.lifetime_value_by_risk]
)
def test_exact_percentiles_stage_each_channel_only_once(as_if_large, sample_dir, job):
    report_df = job(as_if_large, sample_dir)
    report_df.collect()
    assert (
        len(
            re.findall(
                r"WindowGroupLimit \[tx_id.*Final",
                get_physical_plan(report_df, as_run=True),
            )
        )
        == 2
    )


def test_incremental_load_time_filter_is_pushed_down(spark, sample_dir):
    table = "raw_transactions_batch"
    incremental_df = stage_batch(
        filter_by_load_time(
            read_table(spark, sample_dir, table), table, BUILD_TIMES[0], None
        )
    )
    assert (
        "GreaterThanOrEqual(ingested_at"
        in get_physical_plan(incremental_df).partition("PushedFilters")[2]
    )
