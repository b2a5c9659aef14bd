"""Verify that each job with an exactly specifiable result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spanledger.jobs import JOBS
from spanledger.plans.bridge import sql as bridge_sql
from spanledger.plans.chain import sql as chain_sql
from spanledger.plans.decoding import sql as decoding_sql
from spanledger.plans.prices import sql as prices_sql
from spanledger.plans.reports import sql as reports_sql
from spanledger.plans.wallets import sql as wallets_sql
from spanledger.streaming import sql as streaming_sql
from tests.comparison import assert_matches_sql, run_sql
from tests.sessions import create_large_scale_session

STATEMENTS = {
    "bridge_full_build": bridge_sql.FULL_BUILD,
    "bridge_incremental_load": bridge_sql.INCREMENTAL_LOAD,
    "bridge_feed_reload": bridge_sql.FEED_RELOAD,
    "bridge_heal_run": bridge_sql.HEAL_RUN,
    "bridge_public_view": bridge_sql.PUBLIC_VIEW,
    "bridge_scheduled_run": bridge_sql.SCHEDULED_RUN,
    "bridge_restart_after_stop": bridge_sql.INCREMENTAL_LOAD,
    "bridge_quality_report": bridge_sql.QUALITY_REPORT,
    "bridge_quality_failures": bridge_sql.QUALITY_FAILURES,
    "merge_dynamic_range": bridge_sql.MERGE_DYNAMIC_RANGE,
    "merge_by_key": bridge_sql.MERGE_BY_KEY,
    "bridge_schema_append": bridge_sql.SCHEMA_APPEND,
    "bridge_clustered_layout": bridge_sql.CLUSTER_CONTENTS,
    "bridge_date_backfill": bridge_sql.DATE_BACKFILL,
    "bridge_dedupe_repair": bridge_sql.DEDUPE_REPAIR,
    "feed_file_ingest": bridge_sql.INGESTED_FEEDS,
    "chain_alias_seed_load": bridge_sql.ALIAS_STATUS,
    "pooled_feeds": bridge_sql.ALL_FEEDS,
    "feed_lookback": bridge_sql.FEED_LOOKBACK,
    "feed_lookback_by_platform": bridge_sql.LOOKBACK_BY_PLATFORM,
    "bridge_point_lookup": bridge_sql.POINT_LOOKUP,
    "bridge_substring_lookup": bridge_sql.SUBSTRING_LOOKUP,
    "chain_directory_match": bridge_sql.DIRECTORY_MATCHES,
    "token_symbol_resolve": bridge_sql.RESOLVED_SYMBOLS,
    "heal_worklist": bridge_sql.HEAL_WORKLIST,
    "heal_late_metadata": bridge_sql.HEALED_LATE_METADATA,
    "newly_verified_tokens": bridge_sql.NEWLY_VERIFIED_TOKENS,
    "heal_newly_verified": bridge_sql.HEALED_NEWLY_VERIFIED,
    "heal_impact": bridge_sql.HEAL_IMPACT,
    "unmapped_chain_names": bridge_sql.UNMAPPED_CHAIN_NAMES,
    "bridge_load_preview": bridge_sql.LOAD_PREVIEW,
    "feed_reconciliation": bridge_sql.RECONCILIATION,
    "source_freshness": bridge_sql.SOURCE_FRESHNESS,
    "feed_arrival_lag": bridge_sql.ARRIVAL_LAG,
    "core_blocks": chain_sql.BLOCKS,
    "core_transactions": chain_sql.TRANSACTIONS,
    "core_event_logs": chain_sql.EVENT_LOGS,
    "core_traces": chain_sql.TRACES,
    "core_native_transfers": chain_sql.NATIVE_TRANSFERS,
    "core_token_transfers": chain_sql.TOKEN_TRANSFERS,
    "nft_transfers": chain_sql.NFT_TRANSFERS,
    "core_contracts": chain_sql.CONTRACTS,
    "core_metrics_hourly": chain_sql.HOURLY_METRICS,
    "core_blocks_incremental": chain_sql.BLOCKS_AFTER_TWO_RUNS,
    "core_tables_incremental": chain_sql.TRANSACTIONS,
    "block_gaps": chain_sql.BLOCK_GAPS,
    "block_completeness": chain_sql.INCOMPLETE_BLOCKS,
    "block_reorg_check": chain_sql.BLOCK_CONFIRMATIONS,
    "token_read_worklist": chain_sql.UNREAD_TOKENS,
    "price_ohlc_hourly": prices_sql.CANDLES,
    "price_hourly_filled": prices_sql.FILLED_PRICES,
    "prices_hourly_build": prices_sql.PUBLISHED_PRICES,
    "asset_directory": prices_sql.ASSETS,
    "wallet_scores": wallets_sql.WALLET_SCORES,
    "exchange_trade_tables": decoding_sql.EXCHANGE_TRADES,
    "exchange_products": decoding_sql.EXCHANGE_PRODUCTS,
    "contract_event_abis": decoding_sql.CONTRACT_EVENTS,
    "token_daily_balances": chain_sql.DAILY_BALANCES,
    "labeled_project_flows": chain_sql.PROJECT_FLOWS,
    "usd_gap_reasons": reports_sql.USD_GAP_REASONS,
    "usd_last_known_price": reports_sql.LAST_KNOWN_PRICES,
    "daily_route_volume": reports_sql.DAILY_ROUTE_VOLUME,
    "daily_volume_refresh": reports_sql.DAILY_SUMMARY,
    "volume_rollup": reports_sql.VOLUME_ROLLUP,
    "top_tokens_per_chain": reports_sql.TOP_TOKENS,
    "platform_weekly_share": reports_sql.WEEKLY_SHARE,
    "rolling_chain_volume": reports_sql.ROLLING_VOLUME,
    "usd_outliers": reports_sql.USD_OUTLIERS,
    "sender_profiles": wallets_sql.SENDER_PROFILES,
    "sender_retention": wallets_sql.SENDER_RETENTION,
    "shared_receivers": wallets_sql.SHARED_RECEIVERS,
    "stream_bridge_upsert": streaming_sql.LIVE_ACTIVITY,
    "stream_replay_dedupe": streaming_sql.DISTINCT_DELIVERIES,
    "stream_hourly_volume": streaming_sql.HOURLY_VOLUME,
    "stream_sender_sessions": streaming_sql.SENDER_SESSIONS,
    "stream_cross_feed_match": streaming_sql.CROSS_FEED_MATCHES,
    "stream_large_transfer_alerts": streaming_sql.LARGE_TRANSFER_ALERTS,
    "stream_price_heal": streaming_sql.BACKFILLED_PRICES,
    "stream_block_ingest": streaming_sql.BLOCK_STATUS,
    "stream_feed_monitor": streaming_sql.FEED_MONITOR,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run all selected comparisons concurrently, since jobs this small leave most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, tables):
        session = (
            create_large_scale_session(spark)
            if tables == "awkward"
            else spark.newSession()
        )
        assert_matches_sql(
            JOBS[name](session, data_dirs[tables]), data_dirs[tables], STATEMENTS[name]
        )

    selected = [
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_its_sql(name, tables, comparisons, request):
    """Check each job on sample data, edge-case data with large-scale query plans, and empty tables."""
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows(name, sample_dir, awkward_dir):
    assert run_sql(sample_dir, STATEMENTS[name]).num_rows > 0
    assert run_sql(awkward_dir, STATEMENTS[name]).num_rows > 0


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1 AS n, 0.51::DOUBLE AS x",
        "SELECT 1 AS n, NULL::DOUBLE AS x",
        "SELECT 1::BIGINT AS n, 0.5::DOUBLE AS x",
        "SELECT 1 AS m, 0.5::DOUBLE AS x",
        "SELECT 1 AS n, 0.5::DOUBLE AS x FROM range(2)",
    ],
)
def test_comparison_detects_mismatches(statement, spark, empty_dir):
    result_df = spark.sql("SELECT 1 AS n, 0.5D AS x")
    assert_matches_sql(result_df, empty_dir, "SELECT 1 AS n, 0.5::DOUBLE AS x")
    with pytest.raises(AssertionError):
        assert_matches_sql(result_df, empty_dir, statement)
