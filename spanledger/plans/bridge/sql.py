"""DuckDB SQL equivalents of the bridge jobs. See ``spanledger.functions.sql``."""

from spanledger.functions.sql import VALID_USD_OR_NULL, round_to_cents

_EVENT_COLUMNS = """block_number, block_timestamp, origin_from_address, origin_to_address, origin_function_signature, tx_hash,
    event_index, bridge_address, event_name, platform, version, sender, receiver, destination_chain_receiver"""
_BLOCK_GROUP_KEY = "block_number, platform, version"
_CUTOFF = "(SELECT max(_inserted_timestamp) - INTERVAL 4 HOUR FROM bridge_activity)"
_RUN_TIME = "TIMESTAMPTZ '2024-01-31'"
_HEX_PATTERN = "'0[xX][0-9a-fA-F]+'"

# Joins contract metadata ``c`` and hourly prices ``p`` to the transfers ``t``.
TOKEN_LOOKUPS = """
    LEFT JOIN token_contracts c ON c.contract_address = t.token_address
    LEFT JOIN (SELECT DISTINCT * FROM prices_hourly) p
        ON p.token_address = t.token_address AND p.hour = date_trunc('hour', t.block_timestamp)"""

ALL_FEEDS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, {_EVENT_COLUMNS}, destination_chain_id::VARCHAR AS destination_chain_id, destination_chain,
        token_address, NULL::VARCHAR AS token_symbol, amount_unadj, _log_id AS _id,
        inserted_timestamp AS _inserted_timestamp
    FROM {feed}"""
    for feed in ("layerzero_feed", "stargate_feed")
)


def _match_directory_sql(feed_sql: str) -> str:
    uses_feed_chain = "platform || '-' || version IN ('layerzero-v2', 'stargate-v2')"
    same_id = "d.chain_id::VARCHAR = f.destination_chain_id"
    same_name = "lower(d.chain) = lower(f.destination_chain)"
    return f"""
    SELECT f.* REPLACE (
            coalesce(if({uses_feed_chain}, NULL, d.chain_id::VARCHAR), f.destination_chain_id) AS destination_chain_id,
            lower(coalesce(if({uses_feed_chain}, NULL, d.chain), f.destination_chain)) AS destination_chain),
        CASE WHEN {same_id} AND {same_name} THEN 'both' WHEN {same_id} THEN 'id' WHEN {same_name} THEN 'name'
            ELSE 'none' END AS matched_by,
        d.chain_id AS directory_id, d.chain AS directory_chain
    FROM ({feed_sql}) f LEFT JOIN chain_directory d ON {same_id} OR {same_name}"""


def _add_audit_columns_sql(source_sql: str) -> str:
    return f"""
    SELECT {_EVENT_COLUMNS}, destination_chain_id, destination_chain, token_address, token_symbol, token_decimals,
        amount_unadj, amount, amount_usd, token_is_verified, _id, _inserted_timestamp,
        md5(_id) AS complete_bridge_activity_id, {_RUN_TIME} AS inserted_timestamp,
        {_RUN_TIME} AS modified_timestamp, 'run-1' AS _invocation_id
    FROM ({source_sql})"""


def _build_transfers_sql(feed_sql: str) -> str:
    return _add_audit_columns_sql(f"""
    SELECT t.* REPLACE (c.token_symbol AS token_symbol), c.token_decimals,
        t.amount_unadj::DOUBLE / pow(10, coalesce(c.token_decimals, 0)) AS amount,
        CASE WHEN c.token_decimals IS NOT NULL THEN {round_to_cents("amount * p.price")} END AS amount_usd,
        coalesce(p.is_verified, false) AS token_is_verified
    FROM (
        FROM ({_match_directory_sql(feed_sql)}) WHERE destination_chain <> 'hearth'
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _inserted_timestamp DESC, feed DESC,
            matched_by IN ('both', 'id') DESC, directory_id NULLS LAST, destination_chain) = 1
    ) t {TOKEN_LOOKUPS}""")


def _incremental_deliveries_sql(feed_to_reload: str = "") -> str:
    return f"""
    FROM ({ALL_FEEDS}) SEMI JOIN (
        FROM ({ALL_FEEDS}) WHERE feed = '{feed_to_reload}' OR coalesce(_inserted_timestamp >= {_CUTOFF}, true)
    ) USING ({_BLOCK_GROUP_KEY})"""


def _replace_groups_sql(batch_sql: str) -> str:
    return f"""
    WITH batch AS MATERIALIZED ({batch_sql})
    FROM bridge_activity ANTI JOIN batch USING ({_BLOCK_GROUP_KEY}) UNION ALL FROM batch"""


def _public_view_sql(activity_sql: str) -> str:
    return f"""
    SELECT block_number, block_timestamp, origin_from_address, origin_to_address, origin_function_signature, tx_hash,
        event_index, bridge_address, event_name, platform, sender, receiver, destination_chain_receiver,
        coalesce(standardized_name, s.destination_chain) AS destination_chain, destination_chain_id, token_address,
        token_symbol, amount_unadj, amount,
        CASE WHEN s.amount_usd < 1e15 THEN {round_to_cents("s.amount_usd")} END AS amount_usd, token_is_verified,
        coalesce(complete_bridge_activity_id, md5(_id)) AS ez_bridge_activity_id,
        coalesce(inserted_timestamp, TIMESTAMPTZ '2000-01-01') AS inserted_timestamp,
        coalesce(modified_timestamp, TIMESTAMPTZ '2000-01-01') AS modified_timestamp
    FROM ({activity_sql}) s LEFT JOIN chain_aliases ON variation = s.destination_chain"""


FULL_BUILD = _build_transfers_sql(ALL_FEEDS)

INCREMENTAL_LOAD = _replace_groups_sql(
    _build_transfers_sql(_incremental_deliveries_sql())
)

FEED_RELOAD = _replace_groups_sql(
    _build_transfers_sql(_incremental_deliveries_sql("layerzero_feed"))
)

LOAD_PREVIEW = f"""
    WITH batch AS MATERIALIZED ({_build_transfers_sql(_incremental_deliveries_sql())})
    SELECT _id, {_BLOCK_GROUP_KEY},
        CASE WHEN s._id IS NULL THEN 'added' WHEN b._id IS NULL THEN 'removed'
            WHEN s._inserted_timestamp <> b._inserted_timestamp THEN 'corrected' ELSE 'revalued' END AS change,
        s.amount_usd AS usd_before, b.amount_usd AS usd_after
    FROM (
        FROM bridge_activity SEMI JOIN batch USING ({_BLOCK_GROUP_KEY})
        QUALIFY row_number() OVER (PARTITION BY _id, {_BLOCK_GROUP_KEY} ORDER BY _inserted_timestamp DESC) = 1
    ) s FULL JOIN batch b USING (_id, {_BLOCK_GROUP_KEY})
    WHERE s._inserted_timestamp IS DISTINCT FROM b._inserted_timestamp OR usd_before IS DISTINCT FROM usd_after"""

PUBLIC_VIEW = _public_view_sql("FROM bridge_activity")

SCHEDULED_RUN = _public_view_sql(INCREMENTAL_LOAD)

DATE_BACKFILL = f"""
    SELECT _id, _inserted_timestamp, rebuilt, block_number, block_timestamp, platform, destination_chain,
        token_decimals, amount, amount_usd, token_is_verified
    FROM (SELECT *, false AS rebuilt FROM bridge_activity UNION ALL SELECT *, true FROM ({FULL_BUILD}))
    WHERE rebuilt = coalesce(block_timestamp::DATE BETWEEN '2024-01-17' AND '2024-01-19', false)"""

FEED_LOOKBACK = f"""
    SELECT DISTINCT feed, _id, _inserted_timestamp, {_BLOCK_GROUP_KEY},
        coalesce(_inserted_timestamp < {_CUTOFF}, false) AS as_sibling
    FROM ({_incremental_deliveries_sql()})"""

LOOKBACK_BY_PLATFORM = f"""
    SELECT DISTINCT feed, _id, _inserted_timestamp, {_BLOCK_GROUP_KEY}, cutoff,
        coalesce(_inserted_timestamp < {_CUTOFF}, false) AS missed_by_shared
    FROM ({ALL_FEEDS}) LEFT JOIN (
        SELECT platform, max(_inserted_timestamp) - INTERVAL 4 HOUR AS cutoff FROM bridge_activity GROUP BY ALL
    ) USING (platform)
    WHERE cutoff IS NULL OR _inserted_timestamp >= cutoff"""

DIRECTORY_MATCHES = f"""
    SELECT feed, _id, _inserted_timestamp, matched_by, directory_id, directory_chain, destination_chain_id,
        destination_chain
    FROM ({_match_directory_sql(f"SELECT DISTINCT * FROM ({ALL_FEEDS})")})"""

RESOLVED_SYMBOLS = """
    SELECT _id, _inserted_timestamp, platform, token_address, symbol AS token_symbol,
        CASE WHEN listed IS NOT NULL THEN 'contract' WHEN symbol IS NOT NULL THEN 'row' ELSE 'none' END
            AS symbol_source,
        symbol IS DISTINCT FROM s.token_symbol AS changed
    FROM (
        SELECT t.*, c.token_symbol AS listed,
            coalesce(c.token_symbol, if(platform = 'axelar', t.token_symbol, NULL)) AS symbol
        FROM bridge_activity t LEFT JOIN token_contracts c ON contract_address = token_address
    ) s"""

HEAL_WORKLIST = f"""
    SELECT {_BLOCK_GROUP_KEY}, count(*) FILTER (is_old AND described) AS awaiting_decimals,
        count(*) FILTER (is_old AND quoted) AS awaiting_price, count(*) AS stored_rows
    FROM (
        SELECT {_BLOCK_GROUP_KEY}, _inserted_timestamp < {_CUTOFF} AS is_old,
            t.token_decimals IS NULL AND EXISTS (
                FROM token_contracts c WHERE c.contract_address = t.token_address
                    AND c.token_decimals IS NOT NULL AND c._inserted_timestamp > '2024-01-17') AS described,
            t.amount_usd IS NULL AND EXISTS (
                FROM token_prices q WHERE q.token_address = t.token_address
                    AND q.hour = date_trunc('hour', t.block_timestamp)
                    AND q.price IS NOT NULL AND q._inserted_timestamp > '2024-01-17') AS quoted
        FROM bridge_activity t)
    GROUP BY {_BLOCK_GROUP_KEY} HAVING awaiting_decimals + awaiting_price > 0"""

_RECOMPUTED_ROWS = f"""
    SELECT t.* REPLACE (c.token_symbol AS token_symbol, c.token_decimals AS token_decimals,
        t.amount_unadj::DOUBLE / pow(10, coalesce(c.token_decimals, 0)) AS amount,
        t.amount_unadj::DOUBLE / pow(10, c.token_decimals) * p.price AS amount_usd,
        coalesce(p.is_verified, false) AS token_is_verified)
    FROM (FROM bridge_activity SEMI JOIN ({HEAL_WORKLIST}) USING ({_BLOCK_GROUP_KEY})) t {TOKEN_LOOKUPS}"""

NEWLY_VERIFIED_TOKENS = """
    SELECT token_address, max(is_verified_modified_timestamp) AS changed_at,
        (SELECT count(*) FROM bridge_activity t WHERE t.token_address = a.token_address) AS stored_rows
    FROM asset_metadata a WHERE is_verified_modified_timestamp > '2024-01-21' AND token_address IS NOT NULL
    GROUP BY token_address"""

_REPRICED_ROWS = f"""
    SELECT t.* REPLACE (if(t.token_decimals IS NULL, NULL, t.amount * p.price) AS amount_usd,
        coalesce(p.is_verified, false) AS token_is_verified)
    FROM (FROM bridge_activity SEMI JOIN ({NEWLY_VERIFIED_TOKENS}) USING (token_address)) t {TOKEN_LOOKUPS}"""

HEALED_LATE_METADATA = f"""
    SELECT _id, _inserted_timestamp, {_BLOCK_GROUP_KEY}, destination_chain, token_address, token_symbol, token_decimals, amount,
        amount_usd, token_is_verified
    FROM ({_RECOMPUTED_ROWS})"""

HEALED_NEWLY_VERIFIED = f"""
    SELECT _id, _inserted_timestamp, {_BLOCK_GROUP_KEY}, token_address, token_decimals, amount, amount_usd, token_is_verified
    FROM ({_REPRICED_ROWS})"""

HEAL_RUN = _replace_groups_sql(
    _add_audit_columns_sql(
        f"""
    FROM (
        SELECT *, 1 AS origin FROM ({_build_transfers_sql(_incremental_deliveries_sql())})
        UNION ALL SELECT *, 2 FROM ({_RECOMPUTED_ROWS})
        UNION ALL SELECT *, 3 FROM ({_REPRICED_ROWS})
        UNION ALL SELECT *, 4 FROM bridge_activity SEMI JOIN ({_REPRICED_ROWS}) USING ({_BLOCK_GROUP_KEY}))
    WHERE destination_chain <> 'hearth'
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _inserted_timestamp DESC, origin) = 1"""
    )
)

HEAL_IMPACT = f"""
    SELECT was.token_address, count(*) AS rows_healed,
        count(*) FILTER (was.token_decimals IS NULL AND healed.token_decimals IS NOT NULL) AS gained_decimals,
        count(*) FILTER (was.usd IS NULL AND healed.usd IS NOT NULL) AS gained_usd,
        count(*) FILTER (was.usd IS NOT NULL AND healed.usd IS NULL) AS lost_usd,
        count(*) FILTER (was.token_is_verified <> healed.token_is_verified) AS flag_changes,
        coalesce(sum(was.usd), 0) AS usd_before, coalesce(sum(healed.usd), 0) AS usd_after
    FROM (SELECT *, {VALID_USD_OR_NULL} AS usd FROM bridge_activity) was
    JOIN (SELECT *, {VALID_USD_OR_NULL} AS usd FROM ({_RECOMPUTED_ROWS})) healed USING (_id, _inserted_timestamp)
    GROUP BY was.token_address"""

_REQUIRED_COLUMNS = f"{_EVENT_COLUMNS}, destination_chain, amount_unadj, token_address"
_HEX_COLUMNS = "origin_from_address, origin_to_address, tx_hash, bridge_address, sender, receiver, token_address"


def _unpivot_sql(columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS column_name, {name}::VARCHAR AS cell FROM bridge_activity"
        for name in map(str.strip, columns.split(","))
    )


QUALITY_FAILURES = f"""
    SELECT rule, column_name, _id, _inserted_timestamp, platform, cell AS bad_value
    FROM (
        SELECT *, 'not_null' AS rule FROM ({_unpivot_sql(_REQUIRED_COLUMNS)})
        WHERE cell IS NULL AND NOT (column_name = 'origin_to_address' AND platform = 'stargate')
            AND NOT (column_name LIKE 'event%' AND (version = 'v1-native' OR platform IN ('wormhole', 'meson')))
        UNION ALL SELECT *, 'hex' FROM ({_unpivot_sql(_HEX_COLUMNS)}) WHERE NOT regexp_matches(cell, {_HEX_PATTERN})
        UNION ALL SELECT *, 'unique' FROM ({_unpivot_sql("_id")}) QUALIFY count(*) OVER (PARTITION BY _id) > 1)"""

QUALITY_REPORT = f"""
    SELECT *, failures = 0 AS passed
    FROM (
        SELECT rule, column_name, if(rule = 'unique', count(DISTINCT _id), count(_id)) AS failures
        FROM (
            SELECT 'not_null' AS rule, unnest(regexp_extract_all('{_REQUIRED_COLUMNS}', '[a-z_]+')) AS column_name
            UNION ALL SELECT 'hex', unnest(string_split('{_HEX_COLUMNS}', ', '))
            UNION ALL SELECT 'unique', '_id'
        ) LEFT JOIN ({QUALITY_FAILURES}) USING (rule, column_name) GROUP BY rule, column_name
        UNION ALL SELECT 'type', 'amount_unadj', (typeof(max(amount_unadj)) NOT LIKE 'DECIMAL%')::INTEGER
            FROM bridge_activity
        UNION ALL SELECT 'recent', '_inserted_timestamp', if(max(_inserted_timestamp) >= '2024-01-28', 0, 1)
            FROM bridge_activity)"""


def _merge_sql(feed: str, extra_condition: str) -> str:
    value_columns = "block_number, block_timestamp, platform, version, sender, token_address, amount_unadj"
    merge_condition = f"target._id = batch._id AND {extra_condition}"
    return f"""
    WITH target AS (SELECT _id, {value_columns}, _inserted_timestamp FROM bridge_activity),
    batch AS (
        SELECT _log_id AS _id, {value_columns}, inserted_timestamp AS _inserted_timestamp FROM {feed}
        QUALIFY row_number() OVER (PARTITION BY _log_id ORDER BY inserted_timestamp DESC) = 1)
    SELECT batch.*, 'updated' AS action FROM target, batch WHERE {merge_condition}
    UNION ALL SELECT *, 'inserted' FROM batch WHERE NOT EXISTS (FROM target WHERE {merge_condition})
    UNION ALL SELECT *, 'kept' FROM target WHERE NOT EXISTS (FROM batch WHERE {merge_condition})"""


MERGE_BY_KEY = _merge_sql("layerzero_feed", "true")

MERGE_DYNAMIC_RANGE = _merge_sql(
    "(FROM stargate_feed WHERE inserted_timestamp >= '2024-01-21')",
    """target.block_timestamp BETWEEN (SELECT min(b.block_timestamp) FROM batch b)
        AND (SELECT max(b.block_timestamp) FROM batch b)""",
)

SCHEMA_APPEND = """
    SELECT _id, _inserted_timestamp, block_number, platform, token_symbol, amount_unadj, amount_usd,
        NULL::BIGINT AS relay_fee
    FROM bridge_activity
    UNION ALL
    SELECT DISTINCT _log_id, inserted_timestamp, block_number, platform, NULL, amount_unadj, NULL, relay_fee
    FROM stargate_feed WHERE inserted_timestamp > ALL (SELECT _inserted_timestamp FROM bridge_activity)"""

CLUSTER_CONTENTS = """
    SELECT block_timestamp::DATE AS block_date, platform, count(*) AS row_count, count(DISTINCT _id) AS transfers,
        min(block_number) AS first_block, max(block_number) AS last_block
    FROM bridge_activity GROUP BY ALL"""

DEDUPE_REPAIR = """
    SELECT _id, _inserted_timestamp, block_number, block_timestamp, platform, version, destination_chain,
        token_address, amount_unadj, amount_usd, count(*) OVER (PARTITION BY _id) AS copies,
        min(_inserted_timestamp) OVER (PARTITION BY _id) AS first_loaded
    FROM bridge_activity QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _inserted_timestamp DESC) = 1"""

INGESTED_FEEDS = f"""
    SELECT *, CASE
        WHEN block_timestamp IS NULL THEN 'block_timestamp'
        WHEN regexp_matches(tx_hash, {_HEX_PATTERN}) IS NOT true THEN 'tx_hash'
        WHEN regexp_matches(sender, {_HEX_PATTERN}) IS NOT true THEN 'sender'
        WHEN regexp_matches(token_address, {_HEX_PATTERN}) IS NOT true THEN 'token_address'
        WHEN amount_unadj IS NULL THEN 'amount_unadj' END AS problem
    FROM ({ALL_FEEDS})"""

ALIAS_STATUS = """
    SELECT variation, standardized_name,
        CASE WHEN variation IS NULL OR standardized_name IS NULL THEN 'blank'
            WHEN count(*) OVER (PARTITION BY variation) > 1 THEN 'repeated'
            WHEN variation <> lower(variation) THEN 'unreachable' ELSE 'ok' END AS status,
        (SELECT count(*) FROM bridge_activity WHERE destination_chain = variation) AS stored_rows
    FROM (
        SELECT nullif(variation, '') AS variation, nullif(standardized_name, '') AS standardized_name
        FROM chain_aliases)"""

UNMAPPED_CHAIN_NAMES = f"""
    WITH named AS (
        SELECT *, lower(destination_chain) AS chain_name FROM ({ALL_FEEDS}) WHERE destination_chain IS NOT NULL)
    SELECT chain_name, count(DISTINCT _id) AS transfers, min(_inserted_timestamp) AS first_loaded,
        max(_inserted_timestamp) AS last_loaded,
        (SELECT o.destination_chain_id FROM named o
            WHERE o.chain_name = n.chain_name AND o.destination_chain_id IS NOT NULL
            GROUP BY 1 ORDER BY count(DISTINCT o._id) DESC, 1 LIMIT 1) AS likely_id
    FROM named n
    WHERE NOT EXISTS (FROM chain_directory WHERE lower(chain) = chain_name)
        AND NOT EXISTS (FROM chain_aliases WHERE variation = chain_name AND standardized_name IS NOT NULL)
    GROUP BY chain_name"""

_WALLET_COLUMNS = "origin_from_address, sender, receiver, destination_chain_receiver"

POINT_LOOKUP = f"""
    SELECT _id, _inserted_timestamp, block_timestamp, tx_hash,
        string_agg(column_name, ',' ORDER BY instr('{_WALLET_COLUMNS}', column_name)) AS roles, destination_chain,
        token_address, amount_unadj, amount_usd
    FROM ({_unpivot_sql(_WALLET_COLUMNS)}) WHERE cell = '0x7e57c0ffee5a1d93b6402f8c11d7e9a4035bb0b1' GROUP BY ALL"""

_TEXT_COLUMNS = """origin_function_signature, bridge_address, sender, receiver, destination_chain_receiver,
    destination_chain, token_address, token_symbol"""

SUBSTRING_LOOKUP = f"""
    SELECT _id, _inserted_timestamp, column_name, fragment, cell AS matched_value, tx_hash
    FROM (SELECT *, unnest(['c0ffee', 'USD', 'wick']) AS fragment FROM ({_unpivot_sql(_TEXT_COLUMNS)}))
    WHERE contains(cell, fragment)"""

RECONCILIATION = f"""
    WITH expected AS (
        FROM ({ALL_FEEDS})
        WHERE _inserted_timestamp <= (SELECT max(_inserted_timestamp) FROM bridge_activity)
            AND lower(destination_chain) <> 'hearth'
        QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _inserted_timestamp DESC, feed DESC) = 1),
    held AS (FROM bridge_activity QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _inserted_timestamp DESC) = 1)
    FROM (
        SELECT _id, CASE
                WHEN h._id IS NULL THEN 'missing'
                WHEN e._id IS NULL THEN if(h.block_timestamp >= '2024-01-16'
                    AND h._id NOT IN (SELECT _id FROM ({ALL_FEEDS})), 'no_source', NULL)
                WHEN e.block_number <> h.block_number OR e.token_address IS DISTINCT FROM h.token_address
                    OR e.amount_unadj IS DISTINCT FROM h.amount_unadj THEN 'stale' END AS finding,
            e.block_number AS feed_block, h.block_number AS stored_block, e.amount_unadj AS feed_amount,
            h.amount_unadj AS stored_amount
        FROM expected e FULL JOIN held h USING (_id))
    WHERE finding IS NOT NULL"""

ARRIVAL_LAG = f"""
    SELECT feed, platform, day, count(*) AS transfers, count(*) FILTER (lag > 14400) AS late_transfers,
        list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
        list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
    FROM (
        SELECT feed, platform, block_timestamp::DATE AS day,
            (epoch_us(_inserted_timestamp) - epoch_us(block_timestamp)) / 1e6 AS lag
        FROM ({ALL_FEEDS}) QUALIFY row_number() OVER (PARTITION BY feed, _id ORDER BY _inserted_timestamp) = 1)
    WHERE day IS NOT NULL GROUP BY feed, platform, day"""

SOURCE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, max({timestamp_column}) AS newest_load,
        (epoch_us({_RUN_TIME}) - epoch_us(newest_load)) / 3600e6 AS age_hours, count(*) AS row_count,
        count(*) FILTER ({timestamp_column} >= '2024-01-28') AS recent_rows, recent_rows > 0 AS fresh
    FROM {table}"""
    for table, timestamp_column in (
        ("layerzero_feed", "inserted_timestamp"),
        ("stargate_feed", "inserted_timestamp"),
        ("bridge_activity", "_inserted_timestamp"),
        ("token_contracts", "_inserted_timestamp"),
        ("token_prices", "_inserted_timestamp"),
    )
)
