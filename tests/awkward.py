"""Small random source tables built from a few edge-case values to produce many ties, nulls and duplicates.

All data is synthetic, including the malformed RPC responses. The tables provide only the guarantees of the
real sources: keys are never null, and rows with the same key and load timestamp are exact duplicates.
"""

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from spanledger.plans.decoding.events import TOKEN_TRANSFER
from spanledger.plans.decoding.exchange import SWAP
from spanledger.settings import WATCHED_WALLET
from tests.rows import address, make_rpc_response, utc_time, word, encode_words

_TOKENS = [address(0xA0 + i) for i in range(6)]
_WALLETS = [WATCHED_WALLET, word(0xBEEF), *(address(0xB0 + i) for i in range(6))]
_MALFORMED_ADDRESSES = [
    None,
    "",
    "n/a",
    f" {_WALLETS[2]} ",
    _WALLETS[2].replace("b", "B"),
    _TOKENS[0].replace("a", "A"),
]
_CHAINS = [
    "corvane",
    "Corvane",
    "fennwick",
    "Étoilune",
    "星汐链",
    "Hearth",
    "hearth ",
    "nowhere",
    "crv",
    "",
]
_PLATFORMS = [
    "stargate v2",
    "layerzero v2",
    "stargate v1-native",
    "axelar v1",
    "wormhole v1",
]
_EDGE_CASE_NUMBERS = [None, 0.0, -3.0, 1e15, 3e21, 1e-9, math.nan, math.inf]
_EDGE_CASE_QUANTITIES = [
    None,
    "",
    "0x",
    "12",
    "0xzz",
    "-0x1",
    "0x00000000000000000001",
    hex(2**63),
    hex(10**38),
    word(-1),
]

# Timestamps at which the outcome of a business rule changes.
_BOUNDARY_TIMES = [
    utc_time(text) for text in ("16", "17", "20", "20 08:00", "21", "28")
]

_INVALID_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    '{"jsonrpc": "2.0", "error": {"code": -32005}}',
    '{"result": null}',
    '{"result": []}',
    '{"result": ""}',
    '{"result": "0x1"}',
    '[{"result": {}}]',
    '{"result": {"hash": "0x1", "transactions": [{"hash"',
    '{"result": {"hash": "0x1", "logs": []}',
    '{"result": {"hash": "0x1"}} and more',
    "{'result': {'hash': '0x1'}}",
]


class _RandomDataGenerator(Random):
    def mostly(self, common_values: list, edge_cases: list) -> object:
        return self.choice(edge_cases if self.random() < 0.15 else common_values)

    def time(self, boundaries: list[datetime]) -> datetime:
        minutes = self.choice([-30, 0, 0, 30, 60, 240, 1440])
        micros = self.mostly([0], [-1, 1])
        return self.choice(boundaries) + timedelta(minutes=minutes, microseconds=micros)

    def hour(self) -> datetime:
        return self.time(_BOUNDARY_TIMES).replace(minute=0, second=0, microsecond=0)

    def quantity(self, *common_values: int) -> str | None:
        return self.mostly(
            [hex(value) for value in common_values], _EDGE_CASE_QUANTITIES
        )

    def some_fields(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.06}

    def with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        base_rows = _deduplicate(rows, *key_columns) if key_columns else rows
        return self.sample(base_rows, len(base_rows)) + self.choices(
            base_rows, k=len(base_rows) // 5
        )


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _generate_event(
    rng: _RandomDataGenerator, blocks: range, boundaries: list[datetime]
) -> dict:
    platform, version = rng.choice(_PLATFORMS).split()
    address_columns = "origin_from_address origin_to_address bridge_address sender receiver destination_chain_receiver"
    return {
        name: rng.mostly(_WALLETS, _MALFORMED_ADDRESSES)
        for name in address_columns.split()
    } | {
        "block_number": rng.choice(blocks),
        "block_timestamp": rng.mostly(
            [rng.time(boundaries)], [None, rng.time(boundaries)]
        ),
        "origin_function_signature": rng.mostly(["0xc0ffee00"], _MALFORMED_ADDRESSES),
        "tx_hash": rng.mostly([word(0xF0 + i) for i in range(8)], _MALFORMED_ADDRESSES),
        "event_index": rng.mostly([0, 1], [None]),
        "event_name": rng.mostly(["Sent"], [None, 'a "line"\nbreak']),
        "platform": platform,
        "version": version,
        "token_address": rng.mostly([_TOKENS[0]] * 3 + _TOKENS, _MALFORMED_ADDRESSES),
        "amount_unadj": rng.mostly(
            [Decimal(1005), Decimal(7_000_000)], [None, Decimal(0), Decimal(10**38 - 1)]
        ),
    }


def _generate_feed(rng: _RandomDataGenerator, chain_ids: list) -> list[dict]:
    def make_feed_row() -> dict:
        return _generate_event(rng, range(20, 60), _BOUNDARY_TIMES) | {
            "destination_chain_id": rng.choice(chain_ids),
            "destination_chain": rng.mostly(_CHAINS, [None]),
            "_log_id": f"id-{rng.randrange(60, 150)}",
            "inserted_timestamp": rng.time(_BOUNDARY_TIMES),
            "relay_fee": rng.mostly([5], [None]),
        }

    return rng.with_copies(
        [make_feed_row() for _ in range(150)], "_log_id", "inserted_timestamp"
    )


def _generate_stored_row(rng: _RandomDataGenerator) -> dict:
    timestamp = rng.mostly([rng.time(_BOUNDARY_TIMES[:2])], [None, _BOUNDARY_TIMES[2]])
    return _generate_event(
        rng, range(40), [utc_time("2023-12-31"), *_BOUNDARY_TIMES[:3]]
    ) | {
        "destination_chain_id": rng.choice(["1", None]),
        "destination_chain": rng.choice(_CHAINS).lower(),
        "token_symbol": rng.choice(["USDX", "", None]),
        "token_decimals": rng.mostly([2], [None]),
        "amount": rng.mostly([1.5, 20.0], _EDGE_CASE_NUMBERS),
        "amount_usd": rng.mostly(
            [None, 1.005, 2.5, 30.125, 9000.0], _EDGE_CASE_NUMBERS
        ),
        "token_is_verified": rng.choice([True, False]),
        "_id": f"id-{rng.randrange(120)}",
        "_inserted_timestamp": min(rng.time(_BOUNDARY_TIMES[:4]), utc_time("20 12:00")),
        "complete_bridge_activity_id": rng.mostly(["key"], [None]),
        "inserted_timestamp": timestamp,
        "modified_timestamp": timestamp,
    }


def _generate_lookup_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_price_row() -> dict:
        hour = rng.hour()
        return {
            "token_address": rng.choice([None, *_TOKENS[:-1]]),
            "hour": hour,
            "price": rng.mostly([0.1, 2.0, 1234.5], _EDGE_CASE_NUMBERS),
            "is_verified": rng.mostly([True], [False, None]),
            "provider": rng.choice(["one", "other"]),
            "quoted_at": hour + timedelta(minutes=rng.choice([0, 59])),
            "_inserted_timestamp": rng.time(_BOUNDARY_TIMES[:2]),
        }

    def make_asset_metadata_row() -> dict:
        return {
            "token_address": rng.choice([None, address(0xFF), *_TOKENS]),
            "asset_id": rng.choice(["a", "B", "é"]),
            "is_verified": rng.choice([True, False, None]),
            "is_verified_modified_timestamp": rng.mostly(
                [None, _BOUNDARY_TIMES[0], _BOUNDARY_TIMES[4]], [_BOUNDARY_TIMES[5]]
            ),
        }

    contracts = [
        {
            "contract_address": token,
            "token_name": rng.choice(["Test Token", None]),
            "token_symbol": rng.choice(["USDX", " x ", "", None]),
            "token_decimals": decimals,
            "_inserted_timestamp": rng.time(_BOUNDARY_TIMES[:3]),
        }
        for token, decimals in zip(
            [*_TOKENS[:4], _TOKENS[5]], [2, 0, None, 255, 3], strict=True
        )
    ]
    native_price = {"token_address": None, "hour": utc_time("2023-10-29"), "price": 0.5}
    hourly_prices = [
        native_price,
        native_price | {"token_address": _TOKENS[0]},
        *(make_price_row() for _ in range(120)),
    ]
    directory = [
        (1, "Corvane"),
        (1, "Corvane"),
        (1, "Old Corvane"),
        (2, "CORVANE"),
        (3, "Hearth"),
        (4, None),
    ]
    directory += [(None, "étoilune"), (10, "Fennwick"), (9, "fennwick"), (None, None)]
    aliases = [
        ("crv", "corvane"),
        ("crv", "Corvane"),
        ("fennwick", 'fenn, "wick"'),
        ("Étoilune", " two\nlines\\"),
    ]
    aliases += [
        ("", "blank"),
        ("nowhere", None),
        (None, "x"),
        ("星汐链", ""),
        ("hearth ", "hearth"),
        ("#", "\r\n"),
    ]
    return {
        "token_contracts": contracts,
        "prices_hourly": rng.with_copies(hourly_prices, "token_address", "hour"),
        "token_prices": rng.with_copies([make_price_row() for _ in range(200)]),
        "asset_metadata": rng.with_copies(
            [make_asset_metadata_row() for _ in range(20)]
        ),
        "chain_directory": [
            {"chain_id": chain_id, "chain": name} for chain_id, name in directory
        ],
        "chain_aliases": [
            {"variation": variation, "standardized_name": name}
            for variation, name in aliases
        ],
    }


def _generate_call(rng: _RandomDataGenerator, depth: int = 0) -> dict:
    return rng.some_fields(
        {
            "type": rng.choice(
                ["CALL", "CALL", "STATICCALL", "DELEGATECALL", "CREATE", "CREATE2"]
            ),
            "from": rng.mostly(_WALLETS, _MALFORMED_ADDRESSES),
            "to": rng.mostly(_TOKENS + _WALLETS, _MALFORMED_ADDRESSES),
            "value": rng.quantity(0, 10**18, 10**38 - 1),
            "error": rng.mostly([None], ["out of gas", ""]),
            "calls": [
                _generate_call(rng, depth + 1)
                for _ in range(rng.choice([0, 1, 12 if depth == 0 else 4 - depth]))
            ],
        }
        if depth < 5
        else {}
    )


def _generate_log(rng: _RandomDataGenerator) -> dict:
    address_topics = [word(rng.choice([0, 0xB0, 0xA0, 0xA0])) for _ in range(2)]
    amounts = [rng.mostly([5], [0, 2**127, -1]) for _ in range(2)]
    fungible = [TOKEN_TRANSFER.topic, *address_topics], encode_words(amounts[0])
    non_fungible = [
        TOKEN_TRANSFER.topic.replace("d", "D"),
        *address_topics,
        word(amounts[0]),
    ], "0x"
    malformed = [
        ([], "0x"),
        (fungible[0], "0x"),
        (fungible[0], encode_words(*amounts)),
        ([*fungible[0][:2], "0x1"], word(1)),
    ]
    topics, data = rng.mostly(
        [
            fungible,
            fungible,
            non_fungible,
            ([SWAP.topic, address_topics[0]], encode_words(*amounts)),
        ],
        malformed,
    )
    emitter = rng.mostly([_TOKENS[0]] * 9 + _TOKENS, _MALFORMED_ADDRESSES)
    removed = rng.mostly([False], [True, None])
    return rng.some_fields(
        {
            "logIndex": rng.quantity(0, 2**31),
            "address": emitter,
            "topics": topics,
            "data": data,
            "removed": removed,
        }
    )


def _generate_raw_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_hash() -> str | None:
        return rng.mostly(
            [word(0xF0), word(0xF0).replace("f", "F")], [word(0xF1), None]
        )

    def make_transaction() -> dict:
        addresses = {
            field: rng.mostly(_WALLETS, _MALFORMED_ADDRESSES)
            for field in ("from", "to")
        }
        details = {
            "hash": make_hash(),
            "value": rng.quantity(0, 7),
            "input": rng.choice(["0x", "0xAB12cd34ffff"]),
        }
        return rng.some_fields(addresses | details)

    def make_block() -> dict:
        start = int(utc_time("2023-10-29").timestamp())
        return {
            "hash": make_hash(),
            "parentHash": make_hash(),
            "timestamp": rng.mostly(
                [hex(start - 1), hex(start), hex(start + 3599)],
                [None, "0x", "soon", word(-1)],
            ),
            "miner": rng.mostly(_WALLETS, _MALFORMED_ADDRESSES),
            "gasUsed": rng.quantity(21000, 2**63 - 1),
            "gasLimit": rng.quantity(30_000_000),
            "transactions": rng.mostly(
                [[make_transaction() for _ in range(rng.randrange(4))]],
                [None, [None, {}]],
            ),
        }

    def make_receipt() -> dict:
        fees = {
            "gasUsed": rng.quantity(21000),
            "effectiveGasPrice": rng.quantity(10**9),
        }
        logs = [_generate_log(rng) for _ in range(rng.randrange(8))]
        return {
            "transactionHash": make_hash(),
            "status": rng.quantity(0, 1, 1, 2),
            "logs": logs,
        } | fees

    def make_response_row(result: dict, num_positions: int) -> dict:
        row = make_rpc_response(
            rng.some_fields(result),
            block_number=rng.mostly(
                [*range(3, 25)], [0, 30, 5_000_000_000, 5_000_000_001]
            ),
            tx_position=rng.randrange(num_positions),
            _inserted_timestamp=rng.time(
                [utc_time("2023-10-29"), utc_time("2023-10-30")]
            ),
        )
        return (
            row | {"data": rng.choice(_INVALID_RESPONSES)}
            if rng.random() < 0.3
            else row
        )

    key_columns = ("block_number", "tx_position", "_inserted_timestamp")
    return {
        "raw_blocks": rng.with_copies(
            [make_response_row(make_block(), 1) for _ in range(60)], *key_columns
        ),
        "raw_receipts": rng.with_copies(
            [make_response_row(make_receipt(), 4) for _ in range(150)], *key_columns
        ),
        "raw_traces": rng.with_copies(
            [make_response_row(_generate_call(rng), 4) for _ in range(100)],
            *key_columns,
        ),
    }


def _generate_reference_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def make_abi_parameter(depth: int = 0) -> dict:
        abi_type = rng.choice(
            ["address", "uint256[][2]", "tuple", "tuple[]"][: 4 - depth]
        )
        components = (
            {
                "components": [
                    make_abi_parameter(depth + 1) for _ in range(rng.randrange(3))
                ]
            }
            if "tuple" in abi_type
            else {}
        )
        return (
            {"type": abi_type}
            | components
            | rng.some_fields({"name": rng.choice("aB"), "indexed": rng.random() < 0.5})
        )

    def make_abi_entry() -> dict:
        inputs = [make_abi_parameter() for _ in range(rng.randrange(3))]
        base_fields = {
            "type": rng.mostly(["event"], ["function"]),
            "name": rng.choice(["Sent", "sent"]),
        }
        return rng.some_fields(
            base_fields
            | {"inputs": inputs, "topic": word(rng.choice([0xA, 0xB])).upper()}
        )

    def make_abi_submission() -> dict:
        abi_json = json.dumps([make_abi_entry() for _ in range(3)])
        return {
            "contract_address": rng.mostly(
                _TOKENS + _WALLETS[2:5], _MALFORMED_ADDRESSES
            ),
            "source": rng.mostly(["verified", "user"], [None]),
            "abi": rng.mostly(
                [abi_json],
                [None, "[]", "{}", abi_json[:-1], f"{abi_json} x", "[{'a': 1}]"],
            ),
            "submitted_at": rng.choice(_BOUNDARY_TIMES[:2]),
        }

    def make_exchange_contract() -> dict:
        return {
            "contract_address": rng.mostly(_TOKENS[:2], _MALFORMED_ADDRESSES),
            "exchange": rng.mostly(["tidewharf"], ["rival", None]),
            "role": rng.mostly(["pool"], ["router", None]),
            "contract_name": rng.choice(["Pool", "pool", None]),
        }

    def make_label() -> dict:
        return {
            "blockchain": rng.mostly(
                ["hearth", "Hearth"], [" hearth", "corvane", None]
            ),
            "address": rng.mostly([_TOKENS[0], _WALLETS[2]], _MALFORMED_ADDRESSES),
            "source": rng.choice(["analyst", "heuristic", "community"]),
            "modified_timestamp": rng.choice(_BOUNDARY_TIMES[:3]),
            "project_name": rng.choice(["Dock", "dock", "Mill", None]),
            "is_curated": rng.choice([True, False, None]),
            "is_deleted": rng.mostly([False, None], [True]),
        }

    row_factories = {
        "abi_submissions": make_abi_submission,
        "exchange_contracts": make_exchange_contract,
        "label_store": make_label,
    }
    return {
        name: rng.with_copies([make_row() for _ in range(40)])
        for name, make_row in row_factories.items()
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "layerzero_feed": _generate_feed(rng, [1, 2, 3, 4, 77, None]),
        "stargate_feed": _generate_feed(rng, ["1", "01", "3", "9", "77", "", None]),
        "bridge_activity": _deduplicate(
            [_generate_stored_row(rng) for _ in range(220)],
            "_id",
            "_inserted_timestamp",
        ),
        **_generate_lookup_tables(rng),
        **_generate_raw_tables(rng),
        **_generate_reference_tables(rng),
    }
