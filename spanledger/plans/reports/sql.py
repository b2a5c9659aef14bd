"""DuckDB reference queries for the reports. See ``spanledger.functions.sql``."""

from spanledger.functions.sql import VALID_USD_OR_NULL, round_to_cents

_CURRENT_TRANSFERS = f"""
    SELECT *, {VALID_USD_OR_NULL} AS usd, block_timestamp::DATE AS day FROM bridge_activity
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _inserted_timestamp DESC) = 1"""

DATED_TRANSFERS = f"FROM ({_CURRENT_TRANSFERS}) WHERE block_timestamp IS NOT NULL"

DAILY_ROUTE_VOLUME = f"""
    SELECT day, platform, chain, count(*) AS transfers, count(DISTINCT sender) AS senders,
        count(*) - count(usd) AS unpriced, coalesce(sum(usd), 0) AS volume_usd,
        coalesce(sum(usd) FILTER (token_is_verified), 0) AS verified_usd
    FROM (
        SELECT *, coalesce((SELECT min(standardized_name) FROM chain_aliases WHERE variation = destination_chain),
            destination_chain) AS chain
        FROM ({DATED_TRANSFERS}))
    GROUP BY ALL"""

DAILY_SUMMARY = f"""
    SELECT block_timestamp::DATE AS day, platform, count(*) AS row_count, count(DISTINCT sender) AS senders,
        coalesce(sum({VALID_USD_OR_NULL}), 0) AS volume_usd,
        coalesce(max(max(modified_timestamp)) OVER (PARTITION BY day) >= '2024-01-20', false) AS refreshed
    FROM bridge_activity WHERE block_timestamp IS NOT NULL GROUP BY day, platform"""

VOLUME_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(month, platform, destination_chain)))::INTEGER AS level, month, platform,
        destination_chain, count(*) AS transfers, count(DISTINCT sender) AS senders,
        count(DISTINCT token_address) AS tokens, coalesce(sum(usd), 0) AS volume_usd
    FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM ({DATED_TRANSFERS}))
    GROUP BY ROLLUP (month, platform, destination_chain)"""

TOP_TOKENS = f"""
    SELECT destination_chain,
        (row_number() OVER (PARTITION BY destination_chain ORDER BY {round_to_cents("volume_usd")} DESC, token_address))::INTEGER
            AS token_rank,
        token_address, transfers, volume_usd,
        volume_usd / sum(volume_usd) OVER (PARTITION BY destination_chain) AS chain_share
    FROM (
        SELECT destination_chain, token_address, count(*) AS transfers, sum(usd) AS volume_usd
        FROM ({_CURRENT_TRANSFERS}) WHERE token_is_verified AND token_address IS NOT NULL AND usd > 0 GROUP BY ALL)
    QUALIFY token_rank <= 10"""

WEEKLY_SHARE = f"""
    WITH weekly AS (
        SELECT date_trunc('week', day)::DATE AS week, platform, version, count(*) AS transfers,
            coalesce(sum(usd), 0) AS volume_usd
        FROM ({DATED_TRANSFERS}) GROUP BY ALL)
    SELECT w.*, w.volume_usd / nullif(sum(w.volume_usd) OVER (PARTITION BY w.week), 0) AS volume_share,
        w.volume_usd / nullif(b.volume_usd, 0) AS growth
    FROM weekly w LEFT JOIN weekly b ON b.week = w.week - 7 AND b.platform = w.platform AND b.version = w.version"""

ROLLING_VOLUME = f"""
    WITH transfers AS ({DATED_TRANSFERS}),
    calendar AS (
        SELECT destination_chain,
            unnest(generate_series(min(day), (SELECT max(day) FROM transfers), INTERVAL 1 DAY))::DATE AS day
        FROM transfers GROUP BY destination_chain)
    SELECT c.destination_chain, c.day, count(*) FILTER (t.day = c.day) AS transfers,
        coalesce(sum(usd) FILTER (t.day = c.day), 0) AS volume_usd,
        coalesce(sum(usd) FILTER (t.day > c.day - 7), 0) AS volume_7d, coalesce(sum(usd), 0) AS volume_to_date,
        count(DISTINCT sender) FILTER (t.day > c.day - 7) AS senders_7d
    FROM calendar c JOIN transfers t ON t.destination_chain = c.destination_chain AND t.day <= c.day
    GROUP BY c.destination_chain, c.day"""

USD_GAP_REASONS = """
    SELECT day, reason, count(*) AS transfers, count(DISTINCT token_address) AS tokens
    FROM (
        SELECT block_timestamp::DATE AS day, token_address, CASE
            WHEN amount_usd IS NOT NULL THEN 'implausible'
            WHEN token_address IS NULL OR block_timestamp IS NULL OR amount_unadj IS NULL THEN 'incomplete_row'
            WHEN contract_address IS NULL THEN 'no_contract'
            WHEN c.token_decimals IS NULL THEN 'no_decimals'
            WHEN NOT EXISTS (FROM prices_hourly p WHERE p.token_address = t.token_address AND price IS NOT NULL)
                THEN 'never_priced'
            WHEN NOT EXISTS (FROM prices_hourly p WHERE p.token_address = t.token_address AND price IS NOT NULL
                AND hour = date_trunc('hour', block_timestamp)) THEN 'no_price_that_hour'
            ELSE 'fixable' END AS reason
        FROM bridge_activity t LEFT JOIN token_contracts c ON contract_address = token_address
        WHERE amount_usd IS NULL OR isnan(amount_usd) OR amount_usd >= 1e15)
    GROUP BY ALL"""

LAST_KNOWN_PRICES = """
    SELECT _id, _inserted_timestamp, t.token_address, block_timestamp, hour AS price_hour, price,
        amount * price AS estimated_usd
    FROM bridge_activity t LEFT JOIN prices_hourly p ON p.token_address = t.token_address
        AND price > 0 AND isfinite(price) AND hour BETWEEN block_timestamp - INTERVAL 24 HOUR AND block_timestamp
    WHERE amount_usd IS NULL AND token_decimals IS NOT NULL AND amount IS NOT NULL AND t.token_address IS NOT NULL
        AND block_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id, _inserted_timestamp ORDER BY hour DESC) = 1"""

USD_OUTLIERS = f"""
    SELECT _id, token_address, amount_usd, amount_usd / amount AS implied_price,
        median(amount_usd / amount) OVER (PARTITION BY token_address) AS median_price, amount_usd >= 1e15 AS over_cap
    FROM ({_CURRENT_TRANSFERS})
    WHERE token_address IS NOT NULL AND amount > 0 AND amount_usd >= 1 AND isfinite(amount) AND isfinite(amount_usd)
    QUALIFY count(*) OVER (PARTITION BY token_address) >= 5
        AND (implied_price > 20 * median_price OR implied_price < median_price / 20)"""
