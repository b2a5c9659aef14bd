"""Registry of all jobs, keyed by name.

A job takes a session and the source table directory and returns a DataFrame. Jobs that write output also take an
``output_dir``. All other parameters are keyword-only, have defaults, and are exposed as command-line options.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spanledger.plans.bridge import (
    audit,
    build,
    chains,
    feeds,
    heal,
    ingest,
    load,
    maintenance,
    merges,
    publish,
    quality,
    scheduled,
    search,
)
from spanledger.plans.chain import (
    balances,
    blocks,
    contracts,
    flows,
    integrity,
    labels,
    logs,
    refresh,
    traces,
    transactions,
    transfers,
)
from spanledger.plans.decoding import (
    bridges,
    contract_events,
    exchange,
    registry,
    tokens,
)
from spanledger.plans.decoding import logs as decoded_logs
from spanledger.plans.models import forecast, segments, verification
from spanledger.plans.prices import assets, hourly
from spanledger.plans.reports import sketches, summary, valuation, volume
from spanledger.plans.wallets import history, network, scores
from spanledger.streaming import activity, deliveries, matches, monitor, sessions
from spanledger.streaming import blocks as live_blocks
from spanledger.streaming import volume as live_volume

Job = Callable[..., DataFrame]

_ALL_JOBS: tuple[Job, ...] = (
    scheduled.bridge_scheduled_run,
    build.bridge_full_build,
    load.bridge_incremental_load,
    load.bridge_feed_reload,
    load.bridge_heal_run,
    load.bridge_date_backfill,
    load.bridge_restart_after_stop,
    publish.bridge_public_view,
    ingest.feed_file_ingest,
    chains.chain_alias_seed_load,
    merges.merge_by_key,
    merges.merge_dynamic_range,
    maintenance.bridge_clustered_layout,
    maintenance.bridge_dedupe_repair,
    maintenance.bridge_schema_append,
    quality.bridge_quality_report,
    quality.bridge_quality_failures,
    audit.bridge_load_preview,
    audit.feed_reconciliation,
    audit.feed_arrival_lag,
    audit.source_freshness,
    feeds.pooled_feeds,
    feeds.feed_lookback,
    feeds.feed_lookback_by_platform,
    chains.chain_directory_match,
    chains.unmapped_chain_names,
    build.token_symbol_resolve,
    heal.heal_worklist,
    heal.heal_late_metadata,
    heal.newly_verified_tokens,
    heal.heal_newly_verified,
    heal.heal_impact,
    search.bridge_point_lookup,
    search.bridge_substring_lookup,
    blocks.core_blocks,
    blocks.core_blocks_incremental,
    transactions.core_transactions,
    logs.core_event_logs,
    traces.core_traces,
    refresh.core_tables_incremental,
    transfers.core_native_transfers,
    transfers.core_token_transfers,
    transfers.nft_transfers,
    contracts.core_contracts,
    transactions.core_metrics_hourly,
    labels.address_labels,
    balances.token_daily_balances,
    flows.labeled_project_flows,
    integrity.block_gaps,
    integrity.block_completeness,
    integrity.block_reorg_check,
    contracts.token_read_worklist,
    registry.contract_abi_registry,
    contract_events.contract_event_abis,
    decoded_logs.decoded_event_logs,
    tokens.token_read_decode,
    bridges.bridge_feed_decode,
    exchange.exchange_trade_tables,
    exchange.exchange_products,
    hourly.price_ohlc_hourly,
    hourly.price_hourly_filled,
    hourly.prices_hourly_build,
    assets.asset_directory,
    volume.daily_route_volume,
    summary.daily_volume_refresh,
    volume.volume_rollup,
    volume.top_tokens_per_chain,
    volume.platform_weekly_share,
    volume.rolling_chain_volume,
    valuation.usd_gap_reasons,
    valuation.usd_last_known_price,
    valuation.usd_outliers,
    history.sender_profiles,
    history.sender_retention,
    history.shared_receivers,
    scores.wallet_scores,
    network.wallet_clusters,
    network.wallet_rank,
    network.fund_trace_hops,
    sketches.approx_active_senders,
    sketches.approx_usd_quantiles,
    sketches.approx_heavy_senders,
    segments.sender_segments,
    verification.token_verification_model,
    forecast.chain_transfer_forecast,
    activity.stream_bridge_upsert,
    activity.stream_price_heal,
    deliveries.stream_replay_dedupe,
    deliveries.stream_large_transfer_alerts,
    matches.stream_cross_feed_match,
    sessions.stream_sender_sessions,
    live_volume.stream_hourly_volume,
    monitor.stream_feed_monitor,
    live_blocks.stream_block_ingest,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _ALL_JOBS}
