"""DuckDB reference queries for the chain jobs. See ``spanledger.functions.sql``."""

from spanledger.functions.sql import (
    VALID_USD_OR_NULL,
    round_to_cents,
    hex_to_decimal_string,
    hex_to_number,
    is_word,
)


def valid_responses_sql(table: str) -> str:
    """Return SQL selecting the rows of a raw table whose ``result`` is a JSON object."""
    return f"""
    FROM (SELECT *, if(json_valid(data), data, NULL) -> 'result' AS result FROM {table})
    WHERE json_type(result) = 'OBJECT'"""


def _latest_responses_sql(
    table: str, request_key: str = "block_number, tx_position"
) -> str:
    return f"""
    FROM ({valid_responses_sql(table)})
    QUALIFY row_number() OVER (PARTITION BY {request_key} ORDER BY _inserted_timestamp DESC) = 1"""


def _unnest_sql(responses_sql: str, array_field: str) -> str:
    elements = f"json_extract(result, '$.{array_field}[*]')"
    return f"""
    SELECT *, unnest({elements}) AS item, (generate_subscripts({elements}, 1) - 1)::INTEGER AS place
    FROM ({responses_sql})"""


_BLOCK_RESPONSES = _latest_responses_sql("raw_blocks", "block_number")

BLOCKS = f"""
    SELECT block_number, to_timestamp({hex_to_number("(result ->> 'timestamp')")}) AS block_timestamp,
        lower(result ->> 'hash') AS block_hash, lower(result ->> 'parentHash') AS parent_hash,
        lower(result ->> 'miner') AS miner, {hex_to_number("(result ->> 'gasUsed')")} AS gas_used,
        {hex_to_number("(result ->> 'gasLimit')")} AS gas_limit,
        coalesce(json_array_length(result, 'transactions'), 0)::INTEGER AS tx_count, _inserted_timestamp
    FROM ({_BLOCK_RESPONSES})"""

_BLOCK_TIMES = f"(SELECT block_number, block_timestamp FROM ({BLOCKS}))"

BLOCKS_AFTER_TWO_RUNS = f"""
    SELECT block_number, block_timestamp, block_hash, tx_count, _inserted_timestamp,
        if(_inserted_timestamp < '2023-10-30', 1, 2) AS written_by_run
    FROM ({BLOCKS})"""

TRANSACTIONS = f"""
    SELECT t.block_number, place AS tx_position, block_timestamp, lower(item ->> 'hash') AS tx_hash,
        lower(item ->> 'from') AS from_address, lower(item ->> 'to') AS to_address,
        left(item ->> 'input', 10) AS origin_function_signature,
        {hex_to_number("(item ->> 'value')", "DECIMAL(38, 0)")} AS value_raw,
        CASE {hex_to_number("(r.result ->> 'status')")} WHEN 1 THEN true WHEN 0 THEN false END AS tx_succeeded,
        {hex_to_number("(r.result ->> 'gasUsed')")} AS gas_used,
        gas_used * {hex_to_number("(r.result ->> 'effectiveGasPrice')", "DECIMAL(38, 0)")}::DOUBLE / 1e18 AS tx_fee
    FROM ({_unnest_sql(_BLOCK_RESPONSES, "transactions")}) t JOIN {_BLOCK_TIMES} USING (block_number)
    LEFT JOIN ({_latest_responses_sql("raw_receipts")}) r ON r.block_number = t.block_number AND r.tx_position = place
        AND lower(r.result ->> 'transactionHash') = lower(item ->> 'hash')"""

EVENT_LOGS = f"""
    SELECT block_number, tx_position, place AS log_position, block_timestamp,
        lower(result ->> 'transactionHash') AS tx_hash, {hex_to_number("(item ->> 'logIndex')", "INTEGER")} AS event_index,
        lower(item ->> 'address') AS contract_address, lower(item ->> '$.topics[0]') AS topic_0,
        lower(item ->> '$.topics[1]') AS topic_1, lower(item ->> '$.topics[2]') AS topic_2,
        lower(item ->> '$.topics[3]') AS topic_3, lower(item ->> 'data') AS data,
        coalesce((item ->> 'removed') = 'true', false) AS event_removed
    FROM ({_unnest_sql(_latest_responses_sql("raw_receipts"), "logs")}) LEFT JOIN {_BLOCK_TIMES} USING (block_number)"""

TRACES = f"""
    WITH RECURSIVE tree AS (
        SELECT block_number, tx_position, []::INTEGER[] AS path, result, (result ->> 'error') IS NULL AS succeeded
        FROM ({_latest_responses_sql("raw_traces")})
        UNION ALL
        SELECT block_number, tx_position, path || [place], item, succeeded AND (item ->> 'error') IS NULL
        FROM ({_unnest_sql("FROM tree", "calls")}))
    SELECT block_number, tx_position, if(len(path) = 0, 'ORIGIN', array_to_string(path, '_')) AS trace_address,
        (row_number() OVER (PARTITION BY block_number, tx_position ORDER BY path) - 1)::INTEGER AS trace_index,
        len(path)::INTEGER AS depth, coalesce(json_array_length(result, 'calls'), 0)::INTEGER AS sub_traces,
        result ->> 'type' AS call_type, lower(result ->> 'from') AS from_address, lower(result ->> 'to') AS to_address,
        {hex_to_number("coalesce(result ->> 'value', '0x0')", "DECIMAL(38, 0)")} AS value_raw,
        result ->> 'error' AS error_reason, succeeded AS trace_succeeded
    FROM tree"""

NATIVE_TRANSFERS = f"""
    SELECT block_number, tx_position, trace_address, block_timestamp, from_address, to_address, value_raw,
        value_raw::DOUBLE / 1e18 AS amount, {round_to_cents("amount * price")} AS amount_usd
    FROM ({TRACES}) LEFT JOIN {_BLOCK_TIMES} USING (block_number)
    LEFT JOIN (SELECT DISTINCT * FROM prices_hourly WHERE token_address IS NULL)
        ON hour = date_trunc('hour', block_timestamp)
    WHERE trace_succeeded AND value_raw > 0 AND call_type IN ('CALL', 'CREATE', 'CREATE2')"""


def _transfer_events_sql(layout_filter: str, value_expr: str) -> str:
    return f"""
    SELECT block_number, tx_position, log_position, block_timestamp, tx_hash, contract_address,
        '0x' || right(topic_1, 40) AS from_address, '0x' || right(topic_2, 40) AS to_address, {value_expr}
    FROM ({EVENT_LOGS})
    WHERE NOT event_removed AND topic_0 = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
        AND {is_word("topic_1")} AND {is_word("topic_2")} AND {layout_filter}"""


FUNGIBLE_TRANSFERS = _transfer_events_sql(
    f"topic_3 IS NULL AND {is_word('data')}",
    f"{hex_to_decimal_string('data')} AS raw_amount",
)

TOKEN_TRANSFERS = f"""
    SELECT t.*, token_symbol, token_decimals, raw_amount::DOUBLE / pow(10, token_decimals) AS amount,
        {round_to_cents("amount * price")} AS amount_usd
    FROM ({FUNGIBLE_TRANSFERS}) t LEFT JOIN token_contracts c ON c.contract_address = t.contract_address
    LEFT JOIN (SELECT DISTINCT * FROM prices_hourly)
        ON token_address = t.contract_address AND hour = date_trunc('hour', block_timestamp)"""

NFT_TRANSFERS = f"""
    SELECT *, from_address = '0x' || repeat('0', 40) AS is_mint
    FROM ({_transfer_events_sql(is_word("topic_3"), f"{hex_to_decimal_string('topic_3')} AS token_id")})"""

CONTRACTS = f"""
    SELECT coalesce(to_address, contract_address) AS address, block_number AS created_block,
        tx_position AS created_tx_position, from_address AS creator_address, token_name, token_symbol, token_decimals
    FROM (
        FROM ({TRACES}) WHERE trace_succeeded AND call_type IN ('CREATE', 'CREATE2') AND to_address IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_number, tx_position, trace_index) = 1
    ) FULL JOIN token_contracts ON to_address = contract_address"""

HOURLY_METRICS = f"""
    SELECT date_trunc('hour', b.block_timestamp) AS hour, count(DISTINCT block_number) AS block_count,
        min(block_number) AS first_block, max(block_number) AS last_block, count(tx_position) AS tx_count,
        count(*) FILTER (tx_succeeded) AS tx_success_count, count(*) FILTER (NOT tx_succeeded) AS tx_failed_count,
        count(DISTINCT from_address) AS unique_from, count(DISTINCT to_address) AS unique_to,
        coalesce(sum(tx_fee), 0) AS total_fees
    FROM {_BLOCK_TIMES} b LEFT JOIN ({TRANSACTIONS}) USING (block_number)
    WHERE b.block_timestamp IS NOT NULL GROUP BY 1"""

BLOCK_GAPS = f"""
    WITH posts AS (
        SELECT block_number FROM ({BLOCKS})
        UNION SELECT unnest([min(block_number) - 1, max(block_number) + 1]) FROM raw_blocks),
    gaps AS (
        SELECT block_number + 1 AS gap_start, lead(block_number) OVER (ORDER BY block_number) - 1 AS gap_end FROM posts)
    SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_blocks,
        (SELECT count(DISTINCT block_number) FROM raw_blocks WHERE block_number BETWEEN gap_start AND gap_end)
            AS failed_blocks
    FROM gaps WHERE gap_end >= gap_start"""

INCOMPLETE_BLOCKS = f"""
    WITH receipts AS ({_latest_responses_sql("raw_receipts")}),
    positions AS (
        SELECT block_number, r.result IS NULL AS lacks_receipt, c.result IS NULL AS lacks_trace,
            r.result IS NOT NULL AND (lower(r.result ->> 'transactionHash') = tx_hash) IS NOT true AS mismatched
        FROM ({TRANSACTIONS}) LEFT JOIN receipts r USING (block_number, tx_position)
        LEFT JOIN ({_latest_responses_sql("raw_traces")}) c USING (block_number, tx_position))
    FROM (
        SELECT b.block_number, tx_count, count(*) FILTER (lacks_receipt) AS missing_receipts,
            count(*) FILTER (lacks_trace) AS missing_traces, count(*) FILTER (mismatched) AS mismatched_receipts,
            (SELECT count(*) FROM receipts r
                WHERE r.block_number = b.block_number AND tx_position NOT BETWEEN 0 AND tx_count - 1) AS extra_receipts
        FROM ({BLOCKS}) b LEFT JOIN positions USING (block_number) GROUP BY b.block_number, tx_count)
    WHERE missing_receipts + missing_traces + mismatched_receipts + extra_receipts > 0"""

BLOCK_CONFIRMATIONS = f"""
    SELECT b.block_number, b.block_hash, n.parent_hash AS next_parent_hash,
        CASE b.block_hash = n.parent_hash WHEN true THEN 'confirmed' WHEN false THEN 'forked' ELSE 'unconfirmed' END
            AS status,
        (SELECT count(DISTINCT lower(result ->> 'hash')) FROM ({valid_responses_sql("raw_blocks")}) u
            WHERE u.block_number = b.block_number) AS versions
    FROM ({BLOCKS}) b LEFT JOIN ({BLOCKS}) n ON n.block_number = b.block_number + 1"""

UNREAD_TOKENS = f"""
    SELECT address, if(contract_address IS NULL, 'unknown', 'incomplete') AS reason,
        count(*) FILTER (is_log) AS log_count, count(*) FILTER (NOT is_log) AS bridge_rows,
        max(block_number) AS latest_block
    FROM (
        SELECT contract_address AS address, block_number, true AS is_log FROM ({EVENT_LOGS})
        UNION ALL SELECT lower(token_address), block_number, false FROM bridge_activity
    ) LEFT JOIN token_contracts ON contract_address = address
    WHERE regexp_full_match(address, '0x[0-9a-f]{{40}}') AND (token_symbol IS NULL OR token_decimals IS NULL)
    GROUP BY ALL"""

DAILY_BALANCES = f"""
    WITH daily AS (
        SELECT contract_address AS token_address, holder, block_timestamp::DATE AS day, token_decimals,
            count(*) AS transfers, sum(CASE WHEN from_address = to_address THEN '0'
                WHEN holder = to_address OR raw_amount = '0' THEN raw_amount ELSE '-' || raw_amount END::BIGNUM) AS net
        FROM ({TOKEN_TRANSFERS}), unnest(list_distinct([from_address, to_address])) AS parties(holder)
        WHERE contract_address IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY ALL)
    SELECT token_address, holder, day, transfers, replace(net::VARCHAR, '-0', '0') AS change_raw,
        replace((sum(net) OVER (PARTITION BY token_address, holder ORDER BY day))::VARCHAR, '-0', '0') AS balance_raw,
        balance_raw::DOUBLE / pow(10, token_decimals) AS balance
    FROM daily"""

PROJECT_FLOWS = f"""
    WITH newest AS (
        SELECT * REPLACE (lower(address) AS address) FROM label_store WHERE lower(blockchain) = 'hearth'
        QUALIFY rank() OVER (PARTITION BY lower(address), source ORDER BY modified_timestamp DESC) = 1),
    projects AS (
        SELECT address, first(project_name ORDER BY is_curated IS true DESC, modified_timestamp DESC, project_name) name
        FROM (FROM newest QUALIFY NOT bool_or(is_deleted IS true) OVER (PARTITION BY address, source))
        WHERE project_name IS NOT NULL GROUP BY ALL),
    flows AS (
        SELECT block_timestamp::DATE AS day, {VALID_USD_OR_NULL} AS usd, unnest([r.name, s.name]) AS project_name,
            unnest([true, false]) AS is_inflow
        FROM ({TOKEN_TRANSFERS}) LEFT JOIN projects s ON s.address = from_address
        LEFT JOIN projects r ON r.address = to_address
        WHERE block_timestamp IS NOT NULL AND r.name IS DISTINCT FROM s.name)
    SELECT day, project_name, count(*) FILTER (is_inflow) AS inflows, count(*) FILTER (NOT is_inflow) AS outflows,
        coalesce(sum(usd) FILTER (is_inflow), 0) AS inflow_usd,
        coalesce(sum(usd) FILTER (NOT is_inflow), 0) AS outflow_usd, count(*) - count(usd) AS unpriced
    FROM flows WHERE project_name IS NOT NULL GROUP BY ALL"""
