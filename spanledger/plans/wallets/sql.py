"""DuckDB SQL reference queries for the wallet jobs. See ``spanledger.functions.sql``."""

from spanledger.plans.chain.sql import FUNGIBLE_TRANSFERS, NFT_TRANSFERS, TRANSACTIONS
from spanledger.plans.decoding.sql import SWAPS
from spanledger.plans.reports.sql import DATED_TRANSFERS

_WALLET_TRANSFERS = f"SELECT * REPLACE (lower(sender) AS sender) FROM ({DATED_TRANSFERS}) WHERE sender IS NOT NULL"

SENDER_PROFILES = f"""
    SELECT sender, count(*) AS transfers, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
        count(DISTINCT day) AS active_days, count(DISTINCT destination_chain) AS chains,
        count(DISTINCT token_address) AS tokens, coalesce(sum(usd), 0) AS volume_usd, max(usd) AS largest_usd,
        first(destination_chain ORDER BY chain_rows DESC, destination_chain) AS top_chain
    FROM (SELECT *, count(*) OVER (PARTITION BY sender, destination_chain) AS chain_rows FROM ({_WALLET_TRANSFERS}))
    GROUP BY sender"""

SENDER_RETENTION = f"""
    WITH active AS (
        SELECT sender, date_trunc('week', day)::DATE AS week, min(week) OVER (PARTITION BY sender) AS cohort_week
        FROM ({_WALLET_TRANSFERS})),
    grid AS (
        SELECT cohort_week, count(DISTINCT sender) AS cohort_size,
            unnest(generate_series(0, ((SELECT max(week) FROM active) - cohort_week) // 7))::INTEGER AS weeks_since
        FROM active GROUP BY cohort_week)
    SELECT g.cohort_week, weeks_since, cohort_size, count(DISTINCT sender) AS active_wallets,
        active_wallets / cohort_size AS retention
    FROM grid g LEFT JOIN active a ON a.cohort_week = g.cohort_week AND week = g.cohort_week + 7 * weeks_since
    GROUP BY g.cohort_week, weeks_since, cohort_size"""

SHARED_RECEIVERS = f"""
    WITH inflows AS (
        SELECT lower(destination_chain_receiver) AS collector, sender, block_timestamp, usd
        FROM ({_WALLET_TRANSFERS}) WHERE collector <> sender)
    SELECT collector, count(DISTINCT sender) AS senders, count(*) AS transfers, coalesce(sum(usd), 0) AS volume_usd,
        max((SELECT count(DISTINCT o.sender) FROM inflows o WHERE o.collector = i.collector
            AND o.block_timestamp BETWEEN i.block_timestamp - INTERVAL 24 HOUR AND i.block_timestamp))
            AS peak_senders_24h
    FROM inflows i GROUP BY collector HAVING senders >= 3"""

_POINTS = ", ".join(
    f"coalesce(max(points) FILTER (area = '{area}'), 0) AS {area}_points"
    for area in ("transaction", "token", "nft", "trade", "bridge")
)

WALLET_SCORES = f"""
    WITH actions (wallet, area, subject, acted_at) AS (
        SELECT from_address, 'transaction', to_address, block_timestamp FROM ({TRANSACTIONS})
        UNION ALL SELECT from_address, 'token', contract_address, block_timestamp FROM ({FUNGIBLE_TRANSFERS})
        UNION ALL SELECT to_address, 'nft', contract_address, block_timestamp FROM ({NFT_TRANSFERS})
        UNION ALL SELECT trader, 'trade', pool_address, block_timestamp FROM ({SWAPS})
        UNION ALL SELECT sender, 'bridge', destination_chain, block_timestamp FROM ({_WALLET_TRANSFERS}))
    SELECT wallet, sum(area_actions)::BIGINT AS actions, max(last_at) AS last_active, {_POINTS},
        sum(points)::INTEGER AS score
    FROM (
        SELECT wallet, area, count(*) AS area_actions, max(acted_at) AS last_at,
            1 + if(count(*) >= 5, 1, 0) + if(count(DISTINCT subject) >= 3, 1, 0) AS points
        FROM actions WHERE acted_at >= '2023-10-03' AND acted_at < '2024-01-31' GROUP BY wallet, area)
    WHERE regexp_full_match(wallet, '0x[0-9a-f]{{40}}')
    GROUP BY wallet HAVING bool_or(area IN ('transaction', 'bridge'))"""
