"""Compare sketch estimates with exact results, on data that exceeds sketch capacity and on edge cases."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.building import at, make_transaction, write_dataset
from tests.comparing import get_reference_transactions
from txmart.reports import queries


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = Random(6)

    def sample_merchant() -> str:
        weights = {
            "Chain": 0.3,
            "Just large enough": 0.0115,
            "Too small": 0.007,
            f"Shop {rng.random()}": 0.6815,
        }
        return rng.choices(list(weights), list(weights.values()))[0]

    rows = [
        make_transaction(
            str(i),
            f"{rng.lognormvariate(4, 2) - 20:.2f}",
            user_id=rng.choice(["hot", str(rng.randrange(50000)), str(i)]),
            merchant=sample_merchant(),
            tx_timestamp=at("2025-05-30") + timedelta(days=rng.randrange(3)),
        )
        for i in range(60000)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("crowded"), raw_transactions_batch=rows
    )


@pytest.fixture(params=["crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in get_reference_transactions(data_dir, "tx_timestamp"):
        day = row.tx_timestamp.date()
        for grain, start in {
            "day": day,
            "month": day.replace(day=1),
            "all": None,
        }.items():
            rows_by_period[row.source_system, grain, start].append(row)

    estimates = queries.approx_active_users(spark, data_dir).collect()
    assert Counter(period[:3] for period in estimates) == Counter(rows_by_period.keys())
    for period in estimates:
        rows = rows_by_period[period[:3]]
        users = {row.user_id for row in rows} - {None}
        merchants = {row.merchant for row in rows} - {None}
        assert period.transaction_count == len(rows)
        assert period.approx_users == pytest.approx(len(users), rel=0.05, abs=2)
        assert period.approx_merchants == pytest.approx(len(merchants), rel=0.05, abs=2)


def test_approx_percentiles_are_observed_amounts_within_half_percent_rank_error(
    spark, data_dir
):
    amounts_by_group = defaultdict(list)
    for row in get_reference_transactions(data_dir, "amount", "tx_timestamp"):
        amounts_by_group[
            row.source_system, row.category, row.tx_timestamp.date().replace(day=1)
        ].append(row.amount)

    estimates = queries.approx_amount_percentiles(spark, data_dir).collect()
    assert Counter(group[:3] for group in estimates) == Counter(amounts_by_group.keys())
    for group in estimates:
        amounts = sorted(amounts_by_group[group[:3]])
        assert group.transaction_count == len(amounts)
        for quantile, amount in {
            0.5: group.p50_amount,
            0.9: group.p90_amount,
            0.99: group.p99_amount,
        }.items():
            min_rank = bisect_left(amounts, amount) / len(amounts)
            max_rank = bisect_right(amounts, amount) / len(amounts)
            assert (
                min_rank < max_rank
                and min_rank <= quantile + 0.005
                and max_rank >= quantile - 0.005
            )


def test_heavy_hitters_include_all_frequent_merchants_and_exclude_rare_ones(
    spark, data_dir
):
    rows = get_reference_transactions(data_dir, "merchant")
    channel_counts = Counter(row.source_system for row in rows)
    merchant_counts = Counter((row.source_system, row.merchant) for row in rows)
    shares = {
        (channel, merchant): count / channel_counts[channel]
        for (channel, merchant), count in merchant_counts.items()
    }

    heavy_hitters = queries.approx_heavy_merchants(spark, data_dir).collect()
    assert {key for key, share in shares.items() if share >= 0.01} <= {
        merchant[:2] for merchant in heavy_hitters
    }
    for merchant in heavy_hitters:
        assert (
            merchant.channel_count == channel_counts[merchant.source_system]
            and shares[merchant[:2]] >= 0.008
        )
        assert merchant.approx_count / merchant.channel_count == pytest.approx(
            shares[merchant[:2]], abs=0.002
        )
