"""DuckDB reference queries for the final output of each streaming job. See ``spanledger.functions.sql``."""

from spanledger.functions.sql import VALID_USD_OR_NULL, is_word
from spanledger.plans.bridge.sql import FULL_BUILD, ALL_FEEDS, TOKEN_LOOKUPS
from spanledger.plans.chain.sql import BLOCKS, valid_responses_sql

_USD = "t.amount_unadj::DOUBLE / pow(10, c.token_decimals) * p.price"

LIVE_ACTIVITY = f"SELECT * EXCLUDE (inserted_timestamp, modified_timestamp, _invocation_id) FROM ({FULL_BUILD})"

DISTINCT_DELIVERIES = f"""
    SELECT DISTINCT feed, _id, _inserted_timestamp, block_number, block_timestamp, platform, version,
        destination_chain_id, destination_chain, token_address, amount_unadj
    FROM ({ALL_FEEDS})"""

HOURLY_VOLUME = f"""
    SELECT hour, platform, count(*) AS transfers, count(*) - count({VALID_USD_OR_NULL}) AS unpriced,
        coalesce(sum({VALID_USD_OR_NULL}), 0) AS volume_usd
    FROM (
        SELECT date_trunc('hour', block_timestamp) AS hour, platform, {_USD} AS amount_usd
        FROM (
            FROM stargate_feed QUALIFY row_number() OVER (PARTITION BY _log_id ORDER BY inserted_timestamp DESC) = 1
        ) t {TOKEN_LOOKUPS})
    WHERE hour IS NOT NULL GROUP BY ALL"""

SENDER_SESSIONS = f"""
    WITH marked AS (
        SELECT lower(sender) AS sender, block_timestamp, _id, lower(destination_chain) AS chain,
            block_timestamp - INTERVAL 30 MINUTE
                > lag(block_timestamp) OVER (PARTITION BY lower(sender) ORDER BY block_timestamp) AS after_pause
        FROM ({ALL_FEEDS}) WHERE sender IS NOT NULL AND block_timestamp IS NOT NULL)
    SELECT sender, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
        count(DISTINCT _id) AS transfers, count(DISTINCT chain) AS chains
    FROM (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sender ORDER BY block_timestamp) AS pauses
        FROM marked)
    GROUP BY sender, pauses"""

CROSS_FEED_MATCHES = f"""
    SELECT l._log_id AS layerzero_id, s._log_id AS stargate_id,
        min(greatest(l.inserted_timestamp, s.inserted_timestamp)) AS matched_at,
        bool_or((l.token_address = s.token_address AND l.amount_unadj = s.amount_unadj) IS true) AS same_funds
    FROM layerzero_feed l JOIN stargate_feed s USING (tx_hash)
    WHERE {is_word("tx_hash")}
        AND l.inserted_timestamp - s.inserted_timestamp BETWEEN -INTERVAL 4 HOUR AND INTERVAL 4 HOUR
    GROUP BY ALL"""

LARGE_TRANSFER_ALERTS = f"""
    SELECT DISTINCT feed, _id, t._inserted_timestamp, sender, lower(destination_chain) AS destination_chain,
        c.token_symbol, {_USD} AS amount_usd
    FROM ({ALL_FEEDS}) t {TOKEN_LOOKUPS}
    WHERE p.is_verified AND amount_usd >= 10000 AND amount_usd < 1e15 AND lower(destination_chain) <> 'hearth'"""

BACKFILLED_PRICES = """
    SELECT _id, t._inserted_timestamp, t.token_address, quoted_at, price, amount * price AS amount_usd
    FROM bridge_activity t
    JOIN token_prices q ON q.token_address = t.token_address AND hour = date_trunc('hour', block_timestamp)
    WHERE t.amount_usd IS NULL AND token_decimals IS NOT NULL AND amount IS NOT NULL AND price > 0 AND isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY _id, t._inserted_timestamp
        ORDER BY quoted_at DESC, q._inserted_timestamp DESC, price DESC) = 1"""

BLOCK_STATUS = f"""
    SELECT block_number, attempts, failed_attempts, block_hash, block_timestamp, tx_count,
        _inserted_timestamp AS answered_at
    FROM (
        SELECT block_number, count(DISTINCT _inserted_timestamp) AS attempts,
            count(DISTINCT _inserted_timestamp) FILTER (result IS NULL) AS failed_attempts
        FROM raw_blocks LEFT JOIN ({valid_responses_sql("raw_blocks")}) USING (block_number, _inserted_timestamp)
        GROUP BY block_number
    ) LEFT JOIN ({BLOCKS}) USING (block_number)"""

FEED_MONITOR = f"""
    SELECT date_trunc('hour', _inserted_timestamp) AS load_hour, feed, platform, count(*) AS deliveries,
        count(*) FILTER (lag > 14400) AS late_deliveries, max(lag) AS max_lag, max(block_number) AS highest_block
    FROM (SELECT *, (epoch_us(_inserted_timestamp) - epoch_us(block_timestamp)) / 1e6 AS lag FROM ({ALL_FEEDS}))
    GROUP BY ALL"""
