"""DuckDB SQL reference queries for the decoding jobs. See ``spanledger.functions.sql``."""

from spanledger.functions.sql import hex_to_decimal_string, is_word
from spanledger.plans.chain.sql import EVENT_LOGS, FUNGIBLE_TRANSFERS, TRACES

_POOLS = """
    SELECT lower(contract_address) AS pool_address, min(contract_name) AS pool_name FROM exchange_contracts
    WHERE exchange = 'tidewharf' AND role = 'pool' AND contract_address IS NOT NULL GROUP BY ALL"""

SWAPS = f"""
    SELECT block_number, tx_position, log_position, block_timestamp, tx_hash, contract_address AS pool_address,
        '0x' || right(topic_1, 40) AS trader, {hex_to_decimal_string("left(data, 66)")} AS amount_in,
        {hex_to_decimal_string("('0x' || substr(data, 67, 64))")} AS amount_out
    FROM ({EVENT_LOGS})
    WHERE NOT event_removed AND topic_0 = '0x5206b3bbb771ed3978303bf30727d8a0ea0db4acd49772db1fdc0b6b3888d46e'
        AND {is_word("topic_1")} AND topic_2 IS NULL AND regexp_full_match(data, '0x[0-9a-f]{{128}}')"""


def _transferred_token_sql(address_column: str, amount_column: str) -> str:
    return f"""(
        SELECT arg_max(t.contract_address, t.log_position) FROM transfers t
        WHERE t.block_number = s.block_number AND t.tx_position = s.tx_position AND t.log_position < s.log_position
            AND t.{address_column} = s.pool_address AND t.raw_amount = s.{amount_column})"""


_TRADES = f"""
    WITH transfers AS ({FUNGIBLE_TRANSFERS})
    SELECT * EXCLUDE (amount_in, amount_out), {_transferred_token_sql("to_address", "amount_in")} AS token_in, amount_in,
        {_transferred_token_sql("from_address", "amount_out")} AS token_out, amount_out
    FROM ({SWAPS}) s SEMI JOIN ({_POOLS}) USING (pool_address)"""

EXCHANGE_TRADES = f"SELECT *, token_in IS NOT NULL AND token_out IS NOT NULL AS is_settled FROM ({_TRADES})"

EXCHANGE_PRODUCTS = f"""
    SELECT pool_address, token_a, token_b, pool_name, a.token_symbol AS symbol_a, a.token_decimals AS decimals_a,
        b.token_symbol AS symbol_b, b.token_decimals AS decimals_b, count(token_a) AS trades,
        min(block_number) AS first_block, max(block_number) AS last_block
    FROM ({_POOLS}) LEFT JOIN (
        SELECT *, least(token_in, token_out) AS token_a, greatest(token_in, token_out) AS token_b
        FROM ({EXCHANGE_TRADES}) WHERE is_settled
    ) USING (pool_address)
    LEFT JOIN token_contracts a ON a.contract_address = token_a
    LEFT JOIN token_contracts b ON b.contract_address = token_b
    GROUP BY ALL"""


def _parameter_types_sql(parameters: str, depth: int = 5) -> str:
    """Build SQL for the comma-separated types of a JSON parameter array, expanding tuples up to ``depth`` levels."""
    param = f"p{depth}"
    components = (
        _parameter_types_sql(f"({param} -> 'components')", depth - 1)
        if depth
        else "error('tuples nest too deeply')"
    )
    abi_type = f"({param} ->> 'type')"
    expanded = f"CASE WHEN {abi_type} LIKE 'tuple%' THEN '(' || {components} || ')' || substr({abi_type}, 6) ELSE {abi_type} END"
    return f"coalesce(list_aggregate([{expanded} FOR {param} IN {parameters}::JSON[]], 'string_agg', ','), '')"


CONTRACT_EVENTS = f"""
    WITH described AS (
        SELECT lower(contract_address) AS described_by, abi::JSON[] AS entries FROM abi_submissions
        WHERE contract_address IS NOT NULL AND json_array_length(if(json_valid(abi), abi, NULL)) > 0
        QUALIFY row_number() OVER (PARTITION BY described_by
            ORDER BY source IS DISTINCT FROM 'verified', submitted_at DESC, abi) = 1),
    uses AS (
        SELECT described_by AS contract_address, described_by, NULL AS last_block FROM described
        UNION ALL
        SELECT from_address, to_address, max(block_number) FROM ({TRACES})
        WHERE call_type = 'DELEGATECALL' AND trace_succeeded AND from_address IS NOT NULL GROUP BY ALL),
    listed AS (SELECT described_by, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM described),
    events AS (
        SELECT *, coalesce(entry -> 'inputs', '[]') AS inputs FROM listed
        WHERE (entry ->> 'type') = 'event' AND (entry ->> 'name') != '')
    SELECT contract_address, (entry ->> 'name') || '(' || {_parameter_types_sql("inputs")} || ')' AS signature,
        array_to_string([if((p ->> 'indexed') = 'true', '1', '0') FOR p IN inputs::JSON[]], '') AS indexed_mask,
        lower(entry ->> 'topic') AS topic_0,
        array_to_string([coalesce(p ->> 'name', '') FOR p IN inputs::JSON[]], ',') AS input_names, described_by
    FROM uses JOIN events USING (described_by)
    QUALIFY row_number() OVER (PARTITION BY contract_address, signature, indexed_mask
        ORDER BY last_block DESC NULLS FIRST, described_by, place) = 1"""
