"""Tests for generic operators against brute-force results on skewed data (one key has a third or more of the rows)."""

from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.building import at, make_df
from tests.comparing import assert_same_rows, get_physical_plan
from txmart.operators import joins, ordered
from txmart.operators.dedup import first_per_key
from txmart.operators.graph import find_connected_components
from txmart.operators.history import compute_scd2_changes, rebuild_scd2_history
from txmart.scratch import materialize


def generate_skewed_keys(rng: Random, count: int) -> list:
    return [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(count)]


@pytest.fixture
def facts(as_if_large):
    return make_df(
        as_if_large,
        "id long, key string",
        list(enumerate(generate_skewed_keys(Random(1), 3000))),
    )


@pytest.fixture
def dimension(as_if_large):
    return make_df(
        as_if_large,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d")],
    )


def test_first_per_key_partially_deduplicates_before_shuffle(facts):
    deduplicated_df = first_per_key(facts, ["key"], ["id DESC"])
    assert_same_rows(
        deduplicated_df.select("key", "id"),
        {row.key: row.id for row in facts.collect()}.items(),
    )
    pre_shuffle_plan = get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert "row_number(), 1, Partial" in pre_shuffle_plan


@pytest.mark.parametrize(
    "how, equals",
    [("left", "="), ("inner", "<=>"), ("left_semi", "<=>"), ("left_anti", "=")],
)
def test_salted_lookup_join_matches_unsalted_join(facts, dimension, how, equals):
    expected_df = facts.join(
        dimension.toDF("other", "name"), expr(f"key {equals} other AND id % 5 > 0"), how
    ).drop("other")
    assert_same_rows(
        joins.lookup_join(facts, dimension, ["key"], ["id"], how, "id % 5 > 0", equals),
        expected_df,
    )


def test_lookup_join_distributes_hot_keys_and_nulls_across_partitions(facts, dimension):
    assert len(joins.Salting.of(facts, ["key"]).slices) == 2
    key_partitions_df = joins.lookup_join(facts, dimension, ["key"], ["id"]).select(
        "key", spark_partition_id()
    )
    partition_counts = Counter(key for key, _ in set(key_partitions_df.collect()))
    assert (
        partition_counts["hot"] > 1
        and partition_counts[None] > 1
        and partition_counts["k1"] == 1
    )


def test_lookup_join_broadcasts_small_dimension(spark):
    joined_df = joins.lookup_join(spark.range(10**9), spark.range(10), ["id"], ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "_salt" not in get_physical_plan(joined_df)


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    history_df = spark.range(20000).selectExpr("nullif(string(id), '50') AS key")
    keys_df = history_df.where("key IS NULL OR key % 50 = 0")
    candidate_rows = set(joins.apply_bloom_filter(history_df, keys_df).collect())
    assert set(keys_df.collect()) < candidate_rows and len(candidate_rows) < 1000


def test_large_history_is_prefiltered_before_shuffle(as_if_large):
    history_df = materialize(
        as_if_large.range(60000).selectExpr("md5(string(id div 2)) AS key")
    )
    incoming_df = make_df(
        as_if_large, "id long", [(7,), (29999,), (30000,)]
    ).selectExpr("id", "md5(string(id)) AS key")
    new_keys_df = joins.filter_new_keys(incoming_df, history_df.distinct())
    assert [row.id for row in new_keys_df.collect()] == [30000]
    history_pre_shuffle_plan = (
        get_physical_plan(new_keys_df)
        .partition("FileScan")[0]
        .rpartition("Exchange")[2]
    )
    assert "LeftSemi" in history_pre_shuffle_plan
    assert joins.prefilter_history(history_df, history_df) is history_df


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((699, leaf) for leaf in range(300, 700))]
    edges += [(rng.randrange(700, 1200), rng.randrange(700, 1200)) for _ in range(300)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    edges_df = make_df(
        spark, "child long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(find_connected_components(edges_df), expected)


def test_sliced_windows_match_native_window_functions(facts):
    sliced_df = ordered.assign_ordered_slices(facts, ["key"], ["id"], slice_rows=64)
    assert (
        sliced_df.groupBy(ordered.SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        <= 64
    )
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    assert_same_rows(
        ordered.with_lag(sliced_df, ["key"], ["id"], ["id"]),
        facts.selectExpr("*", f"lag(id) {over_clause}"),
    )
    assert_same_rows(
        ordered.with_running_totals(sliced_df, ["key"], ["id"], ["id"]),
        facts.selectExpr(
            "*", f"sum(id) {over_clause}", "sum(id) OVER (PARTITION BY key)"
        ),
    )


def test_exact_percentiles_match_numpy(spark):
    rng = Random(3)
    groups = {
        "one": [5],
        "two": [-1, 2],
        "many": [0] * 400 + [rng.randrange(-(10**4), 10**6) for _ in range(800)],
    }
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    histogram_df = make_df(spark, "key string, value long, n long", counts)
    quantiles = [0.0, 0.25, 0.5, 0.95, 1.0]
    grouped_histogram = ordered.cumulative_histogram(
        histogram_df, ["key"], "value", ["n"]
    ).groupBy("key")
    assert_same_rows(
        grouped_histogram.agg(
            *[
                ordered.exact_percentile("value", "n", quantile)
                for quantile in quantiles
            ]
        ),
        [
            (key, *np.quantile(values, quantiles).tolist())
            for key, values in groups.items()
        ],
    )


def test_rolling_totals_include_both_window_bounds(as_if_large):
    rng = Random(4)
    window_size = timedelta(minutes=10)
    events = [
        (
            key,
            at("2025-03-09 01:50")
            + timedelta(minutes=rng.randrange(60), microseconds=rng.randrange(2)),
            value,
        )
        for value, key in enumerate(generate_skewed_keys(rng, 400))
    ]
    expected = {
        (
            key,
            end,
            sum(
                value
                for event_key, time, value in events
                if event_key == key and end - window_size <= time <= end
            ),
        )
        for key, end, _ in events
    }
    events_df = make_df(
        as_if_large, "key string, time timestamp_ntz, value long", events
    )
    assert_same_rows(
        ordered.compute_rolling_totals(
            events_df, ["key"], "time", window_size, total="value"
        ),
        expected,
    )


def test_scd2_closes_and_opens_versions_only_for_changed_keys(spark):
    first_run = at("2024-01-01")
    previous_run = at("2024-02-01")
    current_run = at("2024-03-01")
    history_df = make_df(
        spark,
        "key string, tier string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        [
            ("same", None, first_run, None),
            ("changed", None, first_run, None),
            ("gone", None, first_run, None),
            ("back", "a", first_run, previous_run),
        ],
    )
    source_df = make_df(
        spark,
        "key string, tier string",
        [("same", None), ("changed", ""), ("back", "a"), ("new", None)],
    )
    closed_versions = [
        ("changed", None, first_run, current_run),
        ("gone", None, first_run, current_run),
    ]
    opened_versions = [
        ("changed", "", current_run, None),
        ("back", "a", current_run, None),
        ("new", None, current_run, None),
    ]
    assert_same_rows(
        compute_scd2_changes(source_df, history_df, "key", current_run),
        closed_versions + opened_versions,
    )


def test_rebuilds_scd2_history_from_snapshots(spark):
    run_times = [at(f"2024-0{month}-01") for month in range(1, 7)]
    tier_by_run = {0: "a", 1: "a", 2: None, 3: "a", 5: "a"}
    rows = [("u", tier, run_times[run]) for run, tier in tier_by_run.items()]
    snapshots_df = make_df(spark, "key string, tier string, taken timestamp_ntz", rows)
    assert_same_rows(
        rebuild_scd2_history(snapshots_df, "key", "taken", run_times).drop("key"),
        [
            ("a", run_times[0], run_times[2]),
            (None, run_times[2], run_times[3]),
            ("a", run_times[3], run_times[4]),
            ("a", run_times[5], None),
        ],
    )
