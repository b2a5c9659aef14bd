"""Tests for physical plan properties that cannot be verified from query results."""

import re

import pytest

from spanledger.plans.bridge.build import build_all_transfers
from spanledger.plans.bridge.feeds import feed_lookback
from spanledger.plans.bridge.load import build_incremental_batch
from spanledger.plans.bridge.publish import bridge_public_view
from spanledger.plans.bridge.search import bridge_point_lookup
from spanledger.plans.bridge.storage import get_or_seed_activity_table
from spanledger.plans.chain.blocks import blocks
from spanledger.plans.chain.traces import traces
from spanledger.plans.reports.volume import platform_weekly_share
from spanledger.settings import DEFAULT_RUN_SETTINGS, FEEDS, RunSettings
from spanledger.sources.catalog import Sources


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
        df.explain()
        return capsys.readouterr().out

    return explain


def test_build_with_small_lookups_shuffles_transfers_once(spark, sample_dir, plan):
    build_plan = plan(
        build_all_transfers(Sources(spark, sample_dir), DEFAULT_RUN_SETTINGS)
    )
    assert build_plan.count("BroadcastHashJoin") == 4
    assert not re.search(
        "SortMergeJoin|NestedLoop|Cartesian|EvalPython|payload", build_plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(_id.*\n.*WindowGroupLimit .* Partial", build_plan
    )


def test_large_lookups_are_not_broadcast(spark_at_scale, sample_dir, plan):
    sources = Sources(spark_at_scale, sample_dir)
    batch_plan = plan(
        build_incremental_batch(
            sources.read("bridge_activity"), sources, RunSettings(heal=True)
        )
    )
    assert set(re.findall(r"BroadcastExchange .*\n\W*(\w+)", batch_plan)) == {
        "LocalTableScan"
    }
    assert not re.search("NestedLoop|Cartesian|SinglePartition", batch_plan)


def test_lookback_filter_is_pushed_down_to_feed_scans(spark, sample_dir, plan):
    pushdown_pattern = r"(\w+_feed)\.parquet.*PushedFilters.*GreaterThanOrEqual\(inserted_timestamp,2024-01-"
    assert set(
        re.findall(pushdown_pattern, plan(feed_lookback(spark, sample_dir)))
    ) == set(FEEDS)


def test_point_lookup_filter_is_pushed_down(spark, sample_dir, plan):
    assert re.search(
        r"PushedFilters: \[Or.*EqualTo\(sender,",
        plan(bridge_point_lookup(spark, sample_dir)),
    )


def test_date_filter_prunes_partitions(spark, awkward_dir, output_dir, plan):
    single_day_df = (
        get_or_seed_activity_table(Sources(spark, awkward_dir), output_dir)
        .scan()
        .filter("block_date = '2024-01-17'")
    )
    assert re.search(
        r"PartitionFilters: \[.*block_date#\d+ = 2024-01-17", plan(single_day_df)
    )


def test_public_view_requires_no_shuffle(spark, sample_dir, plan):
    assert "hashpartitioning" not in plan(bridge_public_view(spark, sample_dir))


def test_reports_prune_unused_columns(spark, sample_dir, plan):
    assert not re.search(
        "tx_hash|sender|token_address", plan(platform_weekly_share(spark, sample_dir))
    )


def test_rpc_responses_are_parsed_once(spark, sample_dir, plan):
    read = Sources(spark, sample_dir).read
    assert plan(blocks(read("raw_blocks"))).count("lengthOfJsonArray") == 1
    assert plan(traces(read("raw_traces"))).count("ArrowEvalPython") == 1
