"""Test row builders for the source tables. All addresses, hashes and RPC responses are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from spanledger.sources.schemas import SCHEMAS


def utc_time(text: str) -> datetime:
    """Parse a UTC timestamp. Values without a year and month, such as "20 10:30", default to January 2024."""
    return datetime.fromisoformat(
        text if text[4:5] == "-" else f"2024-01-{text}"
    ).replace(tzinfo=UTC)


def address(number: int) -> str:
    return f"0x{number:040x}"


def word(number: int) -> str:
    return f"0x{number % 2**256:064x}"


def encode_words(*numbers: int) -> str:
    return "0x" + "".join(word(number)[2:] for number in numbers)


def encode_dynamic_bytes(content: bytes) -> str:
    """ABI-encode bytes as unprefixed hex: a length word, then the content padded to a multiple of 32 bytes."""
    return word(len(content))[2:] + content.hex() + "00" * (-len(content) % 32)


TOKEN = address(0x70)

_EVENT_DEFAULTS = {
    "block_number": 1,
    "block_timestamp": utc_time("20 10:30"),
    "origin_from_address": address(1),
    "origin_to_address": address(2),
    "origin_function_signature": "0x12345678",
    "tx_hash": word(1),
    "event_index": 0,
    "bridge_address": address(3),
    "event_name": "TokensSent",
    "platform": "stargate",
    "version": "v2",
    "sender": address(1),
    "receiver": address(3),
    "destination_chain_receiver": address(4),
    "destination_chain": "corvane",
    "token_address": TOKEN,
    "amount_unadj": Decimal(1500),
}


def make_delivery(log_id: str, loaded: str = "20 11:00", **overrides: object) -> dict:
    return (
        _EVENT_DEFAULTS
        | {"_log_id": log_id, "inserted_timestamp": utc_time(loaded)}
        | overrides
    )


def make_stored_row(row_id: str, loaded: str = "20 11:00", **overrides: object) -> dict:
    enriched_fields = {
        "token_decimals": 2,
        "amount": 15.0,
        "amount_usd": 30.0,
        "token_is_verified": False,
    }
    return (
        _EVENT_DEFAULTS
        | enriched_fields
        | {
            "_id": row_id,
            "_inserted_timestamp": utc_time(loaded),
            "_invocation_id": "earlier",
        }
        | overrides
    )


def make_contract(token: str = TOKEN, loaded: str = "01", **overrides: object) -> dict:
    metadata = {"token_name": "Test Token", "token_symbol": "TST", "token_decimals": 2}
    return (
        {"contract_address": token, "_inserted_timestamp": utc_time(loaded)}
        | metadata
        | overrides
    )


def make_price(
    usd: float | None = 2.0, hour: str = "20 10:00", **overrides: object
) -> dict:
    return {
        "token_address": TOKEN,
        "hour": utc_time(hour),
        "price": usd,
        "is_verified": True,
    } | overrides


def make_quote(
    usd: float | None = 2.0,
    hour: str = "20 10:00",
    loaded: str = "25",
    **overrides: object,
) -> dict:
    return (
        make_price(usd, hour)
        | {
            "provider": "one",
            "quoted_at": utc_time(hour),
            "_inserted_timestamp": utc_time(loaded),
        }
        | overrides
    )


def make_listing(
    is_verified: bool | None = True, changed: str | None = "25", **overrides: object
) -> dict:
    verification_fields = {
        "is_verified": is_verified,
        "is_verified_modified_timestamp": changed and utc_time(changed),
    }
    return (
        {"token_address": TOKEN, "asset_id": "test"} | verification_fields | overrides
    )


def make_rpc_response(
    result: object, loaded: str = "2023-10-25", **request_fields: object
) -> dict:
    data = json.dumps({"jsonrpc": "2.0", "id": 1, "result": result})
    return {
        "block_number": 1,
        "tx_position": 0,
        "data": data,
        "_inserted_timestamp": utc_time(loaded),
    } | request_fields


def make_log(emitter: str, *topics: str, data: str = "0x", **overrides: object) -> dict:
    return {"address": emitter, "topics": topics, "data": data} | overrides


def make_transfer_log(
    sender: int, receiver: int, amount: int, token: str = TOKEN
) -> dict:
    topic = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    return make_log(token, topic, word(sender), word(receiver), data=word(amount))


def make_block(
    number: int = 1,
    block_time: str = "20 10:30",
    loaded: str = "2023-10-25",
    **fields: object,
) -> dict:
    return make_rpc_response(
        {"timestamp": hex(int(utc_time(block_time).timestamp()))} | fields,
        loaded,
        block_number=number,
    )


def make_receipt(*logs: dict, **request_fields: object) -> dict:
    indexed_logs = [{"logIndex": hex(index)} | log for index, log in enumerate(logs)]
    return make_rpc_response(
        {"transactionHash": word(1), "status": "0x1", "logs": indexed_logs},
        **request_fields,
    )


@cache
def _arrow_schema(name: str) -> pa.Schema:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        columns = (
            SCHEMAS[name]
            .replace(" timestamp", " timestamptz")
            .replace("array<string>", "string[]")
        )
        connection.execute(f"CREATE TABLE t ({columns})")
        return connection.sql("FROM t").to_arrow_table().schema


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the declared schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(name)), path)


def write_sources(directory: Path, **tables: list[dict] | None) -> str:
    """Write the source tables. Unspecified tables are written empty, and tables passed as None are skipped."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            write_rows(directory / f"{name}.parquet", name, rows)
    return str(directory)


def values(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted nulls first, with timestamps in UTC."""
    table = result.select(*columns or "*").toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
