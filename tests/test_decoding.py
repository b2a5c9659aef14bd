"""Round-trip tests for ABI decoding. All contracts, ABIs and malformed data are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from spanledger.functions.keccak import keccak256
from spanledger.plans.bridge.build import bridge_full_build
from spanledger.plans.chain.sql import EVENT_LOGS, FUNGIBLE_TRANSFERS
from spanledger.plans.decoding.bridges import bridge_feed_decode
from spanledger.plans.decoding.contract_events import contract_event_abis
from spanledger.plans.decoding.events import TOKEN_TRANSFER, Event
from spanledger.plans.decoding.exchange import (
    DEBT_TOKEN,
    LIQUIDATION,
    SWAP,
    exchange_products,
    exchange_trade_tables,
)
from spanledger.plans.decoding.logs import decoded_event_logs
from spanledger.plans.decoding.registry import contract_abi_registry
from spanledger.plans.decoding.tokens import SELECTORS, token_read_decode
from spanledger.sources.catalog import Sources
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import (
    TOKEN,
    address,
    make_rpc_response,
    utc_time,
    make_contract,
    make_log,
    make_price,
    make_receipt,
    encode_dynamic_bytes,
    make_transfer_log,
    values,
    word,
    encode_words,
)

# The OFTSent and PacketSent topics, hard-coded to stay independent of the decoder's event definitions.
SEND_TOPIC = "0x85496b760a4b7f8d66384b9df21b381f5d1b1e79f229a47aaf4c232edc2fe59a"
PACKET_TOPIC = "0x1ab700d4ced0c005b164c0f789fd09fcbb0156d4c2041b8a3bfbcd961cd1567f"

# Header fields before the packet GUID: version, nonce, source endpoint, sender, destination endpoint and receiver.
PACKET_HEADER = bytes.fromhex(
    "01" + "000000000000002a" + "0000cb25" + "aa" * 32 + "0000001e" + "bb" * 32
)


def make_abi_submission(
    contract_id, *entries, source="verified", day="01", **overrides
):
    submission = {"contract_address": address(contract_id), "abi": json.dumps(entries)}
    return submission | {"source": source, "submitted_at": utc_time(day)} | overrides


def make_delegate_call(proxy, target, **overrides):
    return {
        "type": "DELEGATECALL",
        "from": address(proxy),
        "to": address(target),
    } | overrides


def encode(value):
    """ABI-encode a value as (is_dynamic, hex digits). Lists are dynamic arrays; tuples are tuples or fixed arrays."""
    if isinstance(value, int):
        return False, word(value)[2:]
    if isinstance(value, bytes):
        return True, encode_dynamic_bytes(value)
    parts = [encode(item) for item in value]
    head_length = sum(64 if is_dynamic else len(digits) for is_dynamic, digits in parts)
    heads = ""
    tails = ""
    for is_dynamic, digits in parts:
        heads += word((head_length + len(tails)) // 2)[2:] if is_dynamic else digits
        tails += digits if is_dynamic else ""
    if isinstance(value, list):
        return True, word(len(value))[2:] + heads + tails
    return bool(tails), heads + tails


def encode_data(*arguments):
    return "0x" + encode(arguments)[1]


def decoded_fields(decoded_df):
    rows = values(decoded_df, "log_position", "status", "abi_source", "fields")
    return [
        (status, source, fields and {f["name"]: f["value"] for f in fields})
        for _, status, source, fields in rows
    ]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_all_abi_types_round_trip(session, request, sources_with):
    def make_abi_input(declaration, *components):
        abi_type, *modifiers, name = declaration.split(" ")
        return {
            "type": abi_type,
            "name": name,
            "indexed": bool(modifiers),
            "components": list(map(make_abi_input, components)),
        }

    inputs = [
        *map(
            make_abi_input,
            [
                "int24 indexed tick",
                "string indexed tag",
                "uint256 most",
                "int256[] signed",
                "bool ",
            ],
        ),
        *map(
            make_abi_input,
            [
                "address who",
                "bytes4 selector",
                "bytes blob",
                "string note",
                "uint8[2][] grid",
            ],
        ),
        make_abi_input("tuple pair", "uint8 left", "bool[2] right"),
        make_abi_input("tuple[] orders", "string name", "uint64 size"),
        make_abi_input("string[] none"),
    ]
    signature = (
        "All(int24,string,uint256,int256[],bool,address,bytes4,bytes,string,uint8[2][],"
        "(uint8,bool[2]),(string,uint64)[],string[])"
    )
    signed = [0, -1, -256, -(2**255), 2**255 - 1]
    simple_args = (
        2**256 - 1,
        signed,
        1,
        0xAB,
        0xC0FFEE00 << 224,
        b"\x00\xff" * 20,
        "né 星".encode(),
        [(1, 2), (3, 4)],
    )
    data = encode_data(*simple_args, (7, (0, 1)), [(b'"a"', 5), (b"", 6)], [])
    source_dir = sources_with(
        abi_submissions=[
            make_abi_submission(1, {"type": "event", "name": "All", "inputs": inputs})
        ],
        raw_receipts=[
            make_receipt(
                *[
                    make_log(
                        address(1),
                        keccak256(signature.encode()),
                        word(-5),
                        word(9),
                        data=data,
                    )
                ]
                * 3
            )
        ],
    )
    expected = {
        "tick": "-5",
        "tag": word(9),
        "most": str(2**256 - 1),
        "signed": json.dumps(list(map(str, signed)), separators=(",", ":")),
        "_4": "true",
        "who": address(0xAB),
        "selector": "0xc0ffee00",
        "blob": "0x" + "00ff" * 20,
        "note": "né 星",
        "grid": '[["1","2"],["3","4"]]',
        "pair.left": "7",
        "pair.right": '["false","true"]',
        "orders.name": '["\\"a\\"",""]',
        "orders.size": '["5","6"]',
        "none": "[]",
    }
    decoded_df = decoded_event_logs(request.getfixturevalue(session), source_dir)
    assert decoded_fields(decoded_df) == [("decoded", "verified", expected)] * 3


def test_undecodable_logs_are_retained_with_status(spark, sources_with):
    transfer_event = Event(
        "Transfer(address indexed src, address indexed dst, uint256 wad)"
    )
    list_event = Event("List(uint8[] items)")
    invalid_entries = [
        None,
        {"type": "event"},
        {"type": "event", "name": "Bad", "inputs": [{"type": "what"}]},
    ]
    topics = TOKEN_TRANSFER.topic, word(5), word(6)
    logs = [
        make_log(address(1), *topics, data=word(7)),
        make_log(address(2), *topics, data=word(7)),
        make_log(address(1), *topics, word(7)),
        make_log(address(2), *topics),
        make_log(address(2), *topics, data="0x" + "z" * 64),
        make_log(address(1), list_event.topic, data=encode_words(32, 2**27)),
        make_log(address(1), list_event.topic, data=encode_words(-1, 1)),
        make_log(address(2), list_event.topic, data=encode_data([1])),
        make_log(None),
    ]
    source_dir = sources_with(
        abi_submissions=[
            make_abi_submission(
                1,
                *invalid_entries,
                transfer_event.description(),
                list_event.description(),
                source="user",
            )
        ],
        raw_receipts=[make_receipt(*logs)],
    )
    address_fields = {"from": address(5), "to": address(6)}
    assert decoded_fields(decoded_event_logs(spark, source_dir)) == [
        ("decoded", "user", {"src": address(5), "dst": address(6), "wad": "7"}),
        ("decoded", "standard", address_fields | {"value": "7"}),
        ("decoded", "standard", address_fields | {"tokenId": "7"}),
        *[("malformed", "standard", address_fields | {"value": None})] * 2,
        *[("malformed", "user", {"items": None})] * 2,
        *[("unknown", None, None)] * 2,
    ]


def test_nested_arrays_preserve_shape_and_type(spark, sources_with):
    event = Event("Grid(uint256[][] cells)")
    grids = [[[1], [2, 3]], [[1, 2], [3]], [[], []], []]
    logs = [make_log(address(1), event.topic, data=encode_data(grid)) for grid in grids]
    source_dir = sources_with(
        abi_submissions=[make_abi_submission(1, event.description())],
        raw_receipts=[make_receipt(*logs)],
    )
    actual = [
        fields[0]
        for _, fields in values(
            decoded_event_logs(spark, source_dir), "log_position", "fields"
        )
    ]
    assert [field["value"] for field in actual] == [
        '[["1"],["2","3"]]',
        '[["1","2"],["3"]]',
        "[[],[]]",
        "[]",
    ]
    assert {field["type"] for field in actual} == {"uint256[][]"}


def test_anonymous_events_decode_only_with_unique_abi_match(spark, sources_with):
    declarations = [
        "Paid(address indexed to, uint8 amount)",
        "Ping(uint8 one)",
        "Pong(uint8 other)",
    ]
    entries = [
        Event(declaration).description() | {"anonymous": True, "topic": None}
        for declaration in declarations
    ]
    logs = [
        make_log(address(1), word(5), data=word(7)),
        make_log(address(1), data=word(7)),
        make_log(address(1), word(5), word(6)),
    ]
    source_dir = sources_with(
        abi_submissions=[make_abi_submission(1, *entries)],
        raw_receipts=[make_receipt(*logs)],
    )
    assert decoded_fields(decoded_event_logs(spark, source_dir)) == [
        ("anonymous", "verified", {"to": address(5), "amount": "7"}),
        ("anonymous", None, None),
        ("unknown", None, None),
    ]


def test_verified_proxy_inherits_implementation_events(spark, sources_with):
    def make_event_submission(contract_id, *declarations):
        return make_abi_submission(
            contract_id,
            *(Event(declaration).description() for declaration in declarations),
        )

    submissions = [
        make_event_submission(1, "Upgraded(address indexed own)"),
        make_event_submission(
            2,
            "Upgraded(address indexed theirs)",
            "Upgraded(address plain)",
            "Minted(uint8 old)",
        ),
        make_event_submission(3, "Minted(uint8 new)", "Minted(uint8 again)"),
        make_event_submission(4, "Hidden(uint8 deep)"),
    ]
    traces = [
        make_rpc_response(
            {"calls": [make_delegate_call(1, 2), make_delegate_call(3, 4)]}
        ),
        make_rpc_response(make_delegate_call(1, 3), block_number=2),
    ]
    mint_receipt = make_receipt(
        make_log(address(1), Event("Minted(uint8 any)").topic, data=word(7))
    )
    source_dir = sources_with(
        abi_submissions=submissions, raw_traces=traces, raw_receipts=[mint_receipt]
    )
    events_df = contract_event_abis(spark, source_dir).filter(
        f"contract_address = '{address(1)}'"
    )
    assert values(
        events_df, "signature", "indexed_mask", "input_names", "described_by"
    ) == [
        ("Minted(uint8)", "0", "new", address(3)),
        ("Upgraded(address)", "0", "plain", address(2)),
        ("Upgraded(address)", "1", "own", address(1)),
    ]
    assert decoded_fields(decoded_event_logs(spark, source_dir)) == [
        ("decoded", "inherited", {"new": "7"})
    ]


def test_decoding_retains_all_sample_logs_and_matches_transfers_table(
    spark, sample_dir
):
    decoded_df = decoded_event_logs(spark, sample_dir)
    key = "block_number, tx_position, log_position"
    assert_matches_sql(
        decoded_df.select(key.split(", ")),
        sample_dir,
        f"SELECT {key} FROM ({EVENT_LOGS})",
    )
    actual = values(
        decoded_df.filter("status = 'decoded'").select(*key.split(", "), "fields.value")
    )
    transfers = run_sql(
        sample_dir,
        f"SELECT {key}, [from_address, to_address, raw_amount] FROM ({FUNGIBLE_TRANSFERS})",
    )
    assert all(tuple(row.values()) in actual for row in transfers.to_pylist())


def test_abi_registry_prefers_verified_then_user_then_inherited(
    spark_at_scale, sources_with
):
    function = {"type": "function", "name": "f"}
    submissions = [
        make_abi_submission(1, function),
        make_abi_submission(1, function, function, source="user", day="09"),
        make_abi_submission(2, function, source="user"),
        make_abi_submission(2, function, function, function, source="user", day="02"),
        make_abi_submission(2, day="09", abi='[{"type": "function"}, {"ty'),
        make_abi_submission(3, day="09"),
        make_abi_submission(3, function, source="rumour"),
    ]
    traces = [
        make_rpc_response(
            {
                "calls": [
                    make_delegate_call(2, 1),
                    make_delegate_call(4, 1),
                    make_delegate_call(5, 1, error="reverted"),
                    make_delegate_call(6, 3),
                ]
            }
        ),
        make_rpc_response(
            {"calls": [make_delegate_call(4, 2), make_delegate_call(4, 1)]},
            block_number=2,
        ),
    ]
    registry_df = contract_abi_registry(
        spark_at_scale, sources_with(abi_submissions=submissions, raw_traces=traces)
    )
    assert values(
        registry_df,
        "contract_address",
        "abi_source",
        "function_count",
        "inherited_from",
    ) == [
        (address(1), "verified", 1, None),
        (address(2), "user", 3, None),
        (address(4), "inherited", 3, address(2)),
    ]


def test_token_metadata_uses_latest_decodable_responses(spark, sources_with):
    def make_token_read(contract_id, field, result, day="01"):
        return make_rpc_response(
            result,
            day,
            contract_address=address(contract_id),
            function_selector=SELECTORS[f"token_{field}"],
        )

    reads = [
        make_token_read(1, "name", encode_data(b"Old Name")),
        make_token_read(1, "name", encode_data("Nouveau Café ".encode() * 5), "02"),
        make_token_read(1, "name", None, "09"),
        make_token_read(1, "symbol", "0x" + b"MKR".hex().upper().ljust(64, "0")),
        make_token_read(1, "decimals", word(18)),
        make_token_read(2, "name", encode_data(b"")),
        make_token_read(2, "symbol", encode_data(b"a\xff")),
        make_token_read(2, "decimals", word(2**40)),
        make_token_read(3, "name", "0x", "03"),
        make_token_read(3, "symbol", encode_words(32, 99), "04"),
    ]
    assert values(
        token_read_decode(spark, sources_with(raw_token_reads=reads * 2))
    ) == [
        (address(1), "Nouveau Café " * 5, "MKR", 18, utc_time("02")),
        (address(2), "", "a�", None, utc_time("01")),
        (address(3), None, None, None, utc_time("03")),
    ]


def make_send_log(emitter, guid, far=30):
    return make_log(
        emitter, SEND_TOPIC, word(guid), word(5), data=encode_words(far, 1500, 1499)
    )


def test_transaction_value_is_relay_fee_only_when_unambiguous(
    spark, sources_with, output_dir
):
    pool, native_pool, router = map(address, range(0xC1, 0xC4))
    cases = [
        (pool, [pool]),
        (pool, [pool, pool]),
        (native_pool, [native_pool]),
        (router, [pool]),
    ]
    source_dir = sources_with(
        raw_blocks=[
            make_rpc_response(
                {
                    "transactions": [
                        {"hash": word(1), "to": to, "value": hex(1000)}
                        for to, _ in cases
                    ]
                }
            )
        ],
        raw_receipts=[
            make_receipt(
                *(make_send_log(emitter, 1) for emitter in emitters), tx_position=n
            )
            for n, (_, emitters) in enumerate(cases)
        ],
        bridge_contracts=[
            {"bridge_address": pool, "platform": "stargate", "token_address": TOKEN},
            {
                "bridge_address": native_pool,
                "platform": "stargate",
                "token_address": address(0),
            },
        ],
    )
    bridge_feed_decode(spark, source_dir, output_dir)
    assert values(Sources(spark, output_dir).read("stargate_feed"), "relay_fee") == [
        (None,)
    ] * 4 + [(1000,)]


def test_bridge_table_builds_from_decoded_feeds(spark, sources_with):
    pool, adapter, endpoint, unregistered = map(address, range(0xC1, 0xC5))

    def make_packet_log(emitter, guid, message):
        return make_log(
            emitter,
            PACKET_TOPIC,
            data=encode_data(PACKET_HEADER + guid.to_bytes(32) + message, b"", 0),
        )

    logs = [
        make_packet_log(endpoint, 1, b"\x01\x00\x02" + (6).to_bytes(32) + bytes(8)),
        make_send_log(pool, 1),
        make_packet_log(endpoint, 2, (2**255).to_bytes(32) + bytes(8)),
        make_send_log(adapter, 2),
        make_packet_log(unregistered, 3, (666).to_bytes(32)),
        make_send_log(adapter, 3, far=31),
        make_send_log(unregistered, 4),
        make_send_log(pool, 5) | {"removed": True},
    ]
    contract_defaults = {
        "version": "v2",
        "token_address": TOKEN,
        "endpoint_address": endpoint,
    }
    block = {
        "timestamp": hex(int(utc_time("20 10:30").timestamp())),
        "transactions": [{"hash": word(1), "from": address(9)}],
    }
    warehouse = sources_with(
        raw_receipts=[make_receipt(*logs)],
        raw_blocks=[make_rpc_response(block, "20 11:00")],
        bridge_contracts=[
            contract_defaults | {"bridge_address": pool, "platform": "stargate"},
            contract_defaults | {"bridge_address": adapter, "platform": "layerzero"},
        ],
        bridge_endpoints=[{"endpoint_id": 30, "chain": "Corvane"}],
        token_contracts=[make_contract()],
        prices_hourly=[make_price()],
    )
    expected_schemas = {
        feed: Sources(spark, warehouse).read(feed).dtypes
        for feed in ("layerzero_feed", "stargate_feed")
    }
    decoded_df = bridge_feed_decode(spark, warehouse, warehouse)
    assert values(
        decoded_df,
        "event_index",
        "feed",
        "sender",
        "destination_chain_receiver",
        "destination_chain",
    ) == [
        (1, "stargate_feed", address(5), address(6), "Corvane"),
        (3, "layerzero_feed", address(5), word(2**255), "Corvane"),
        (5, "layerzero_feed", address(5), None, None),
    ]
    assert values(decoded_df, "_inserted_timestamp") == [(utc_time("20 11:00"),)] * 3
    assert {
        feed: Sources(spark, warehouse).read(feed).dtypes for feed in expected_schemas
    } == expected_schemas
    activity_rows = values(
        bridge_full_build(spark, warehouse), "_id", "origin_from_address", "amount_usd"
    )
    assert activity_rows == [
        (f"{word(1)}-{index}", address(9), Decimal(30)) for index in (1, 3)
    ]


def test_exchange_tables_are_consistent(spark, sources_with, output_dir):
    pool, trader, borrower, clearinghouse, idle_pool, rival_pool, base, quote = (
        0xD0,
        0xD1,
        0xD2,
        0xD3,
        0xD4,
        0xD5,
        0xA1,
        0xA2,
    )

    def make_trade_logs(token_in, amount_in, token_out, amount_out, pool_id=pool):
        return [
            make_transfer_log(trader, pool_id, amount_in, address(token_in)),
            make_transfer_log(pool_id, trader, amount_out, address(token_out)),
            make_log(
                address(pool_id),
                SWAP.topic,
                word(trader),
                data=encode_words(amount_in, amount_out),
            ),
        ]

    def make_liquidation_log(index, emitter=clearinghouse, day="01", **overrides):
        log = make_log(
            None,
            LIQUIDATION.topic,
            word(trader),
            word(borrower),
            data=encode_words(base, 40, 70),
            **overrides,
        )
        metadata = {
            "block_number": 1,
            "event_index": index,
            "_inserted_timestamp": utc_time(day),
        }
        return log | metadata | {"contract_address": address(emitter).replace("d", "D")}

    def make_exchange_contract(
        contract_id, role="pool", exchange="tidewharf", name=None
    ):
        return {
            "contract_address": address(contract_id),
            "exchange": exchange,
            "role": role,
            "contract_name": name,
        }

    logs = [
        *make_trade_logs(base, 10, quote, 20),
        *make_trade_logs(quote, 10, base, 20),
        *make_trade_logs(base, 3, quote, 3)[1:],
    ]
    contracts = [
        make_exchange_contract(pool, name="b"),
        make_exchange_contract(pool, name="a"),
        make_exchange_contract(idle_pool),
        make_exchange_contract(rival_pool, exchange="rival"),
    ]
    source_dir = sources_with(
        raw_receipts=[
            make_receipt(
                *logs,
                *make_trade_logs(base, 1, quote, 1, rival_pool),
                *make_trade_logs(base, 1, quote, 1, 0xBAD),
            )
        ],
        raw_blocks=[make_rpc_response({"timestamp": "0x0"})],
        liquidation_logs=[
            make_liquidation_log(0),
            make_liquidation_log(1),
            make_liquidation_log(1, day="02", event_removed=True),
            make_liquidation_log(2, pool),
        ]
        * 2,
        exchange_contracts=[
            *contracts,
            make_exchange_contract(clearinghouse, "clearinghouse"),
        ],
        token_contracts=[make_contract(address(base))],
    )
    trader, borrower, base, quote = map(address, (trader, borrower, base, quote))

    trades_df = exchange_trade_tables(spark, source_dir, output_dir)
    read = Sources(spark, output_dir).read
    assert values(
        trades_df,
        "log_position",
        "token_in",
        "amount_in",
        "token_out",
        "amount_out",
        "is_settled",
    ) == [
        (2, base, "10", quote, "20", True),
        (5, quote, "10", base, "20", True),
        (7, None, "3", quote, "3", False),
    ]
    (liquidation,) = values(read("exchange_liquidations"))
    assert liquidation[-6:] == (borrower, trader, DEBT_TOKEN, "70", base, "40")
    assert values(read("exchange_accounts"), "account", "trades", "liquidations") == [
        (trader, 3, 0),
        (borrower, 0, 1),
    ]
    assert values(read("exchange_markets")) == [
        (date(1970, 1, 1), base, quote, 2, 1, 30.0, 30.0, 2.0, 2.0, 0.5, 0.5)
    ]
    assert values(exchange_products(spark, source_dir)) == [
        (address(pool), base, quote, "a", "TST", 2, None, None, 2, 1, 1),
        (address(idle_pool), *[None] * 7, 0, None, None),
    ]
