"""DDL schemas for all source tables."""


def _build_transfer_event_schema(chain_id_type: str) -> str:
    return f"""
        block_number bigint, block_timestamp timestamp, origin_from_address string, origin_to_address string,
        origin_function_signature string, tx_hash string, event_index int, bridge_address string,
        event_name string, platform string, version string, sender string, receiver string,
        destination_chain_receiver string, destination_chain_id {chain_id_type}, destination_chain string,
        token_address string"""


_DELIVERY_FIELDS = (
    "amount_unadj decimal(38,0), _log_id string, inserted_timestamp timestamp"
)
_RPC_RESPONSE_FIELDS = "data string, _inserted_timestamp timestamp"

SCHEMAS = {
    "layerzero_feed": f"{_build_transfer_event_schema('bigint')}, {_DELIVERY_FIELDS}, payload string",
    "stargate_feed": f"{_build_transfer_event_schema('string')}, {_DELIVERY_FIELDS}, relay_fee bigint",
    "bridge_activity": f"""{_build_transfer_event_schema("string")},
        token_symbol string, token_decimals int, amount_unadj decimal(38,0), amount double, amount_usd double,
        token_is_verified boolean, _id string, _inserted_timestamp timestamp,
        complete_bridge_activity_id string, inserted_timestamp timestamp, modified_timestamp timestamp,
        _invocation_id string""",
    "token_contracts": """
        contract_address string, token_name string, token_symbol string, token_decimals int,
        _inserted_timestamp timestamp""",
    "prices_hourly": "token_address string, hour timestamp, price double, is_verified boolean",
    "token_prices": """
        token_address string, hour timestamp, price double, _inserted_timestamp timestamp, provider string,
        quoted_at timestamp""",
    "asset_metadata": """
        token_address string, asset_id string, symbol string, is_verified boolean,
        is_verified_modified_timestamp timestamp""",
    "chain_directory": "chain_id bigint, chain string",
    "chain_aliases": "variation string, standardized_name string",
    "raw_blocks": f"block_number bigint, {_RPC_RESPONSE_FIELDS}",
    "raw_receipts": f"block_number bigint, tx_position int, {_RPC_RESPONSE_FIELDS}",
    "raw_traces": f"block_number bigint, tx_position int, {_RPC_RESPONSE_FIELDS}",
    "raw_token_reads": f"contract_address string, function_selector string, {_RPC_RESPONSE_FIELDS}",
    "abi_submissions": "contract_address string, source string, abi string, submitted_at timestamp",
    "exchange_contracts": "contract_address string, exchange string, role string, contract_name string",
    "liquidation_logs": """
        block_number bigint, event_index int, block_timestamp timestamp, tx_hash string, origin_from_address string,
        origin_to_address string, origin_function_signature string, tx_value decimal(38,0), contract_address string,
        topics array<string>, data string, event_removed boolean, _inserted_timestamp timestamp""",
    "bridge_contracts": """
        bridge_address string, platform string, version string, token_address string, endpoint_address string""",
    "bridge_endpoints": "endpoint_id bigint, chain string",
    "label_store": """
        blockchain string, address string, project_name string, label_type string, address_name string,
        source string, is_curated boolean, is_deleted boolean, modified_timestamp timestamp""",
}

# The load timestamp column of each continuously loaded table.
LOAD_TIME_COLUMNS = {
    "layerzero_feed": "inserted_timestamp",
    "stargate_feed": "inserted_timestamp",
    "bridge_activity": "_inserted_timestamp",
    "token_contracts": "_inserted_timestamp",
    "token_prices": "_inserted_timestamp",
    "raw_blocks": "_inserted_timestamp",
    "raw_receipts": "_inserted_timestamp",
    "raw_traces": "_inserted_timestamp",
}
