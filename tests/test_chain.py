"""Chain table cases not covered by the comparison against reference SQL."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from spanledger.jobs import JOBS
from spanledger.plans.chain import sql
from spanledger.plans.chain.labels import address_labels
from spanledger.plans.chain.refresh import core_tables_incremental
from spanledger.plans.chain.traces import core_traces
from spanledger.plans.chain.transfers import core_native_transfers, core_token_transfers
from spanledger.plans.decoding.exchange import SWAP
from spanledger.sources.catalog import Sources
from tests.comparison import assert_matches_sql, run_sql
from tests.rows import (
    TOKEN,
    address,
    make_rpc_response,
    utc_time,
    make_block,
    make_contract,
    make_log,
    make_price,
    make_receipt,
    make_transfer_log,
    values,
    word,
    encode_words,
    write_sources,
)
from tests.test_decoding import make_delegate_call, make_send_log, make_abi_submission


def test_traces_are_flattened_to_max_call_depth(spark, sources_with):
    nested = (
        '{"result": '
        + '{"calls": [' * 1000
        + '{"error": "x", "calls": [' * 24
        + "{}"
        + "]}" * 1024
        + "}"
    )
    traces_df = core_traces(
        spark, sources_with(raw_traces=[make_rpc_response(None, data=nested)])
    )
    assert values(traces_df, "depth", "trace_succeeded") == [
        (depth, depth < 1000) for depth in range(1025)
    ]


def test_trace_too_deep_to_parse_raises_instead_of_being_dropped(spark, sources_with):
    nested = '{"result": ' + '{"calls": [' * 100_000 + "]}" * 100_000 + "}"
    with pytest.raises(PythonException, match="nested too deeply"):
        core_traces(
            spark, sources_with(raw_traces=[make_rpc_response(None, data=nested)])
        )


def make_block_with_all_events(
    block_number: int, seed: int, loaded: str
) -> dict[str, list[dict]]:
    """Build RPC responses for a block with every event type the jobs read. ``seed`` distinguishes block versions."""
    nft_mint = make_transfer_log(0, 2, 0) | {
        "topics": [*make_transfer_log(0, 2, 0)["topics"], word(seed)],
        "data": "0x",
    }
    swap = make_log(address(3), SWAP.topic, word(1), data=encode_words(seed, 1))
    logs = [
        make_transfer_log(1, 3, seed, address(seed)),
        make_transfer_log(3, 1, 1),
        swap,
        nft_mint,
        make_send_log(address(4), 1, seed),
    ]
    calls = [
        {"type": "CREATE", "from": address(1), "to": address(seed), "value": hex(seed)},
        make_delegate_call(seed, 1),
    ]
    return {
        "raw_blocks": [
            make_block(
                block_number,
                loaded=loaded,
                transactions=[{"hash": word(1), "from": address(seed)}],
            )
        ],
        "raw_receipts": [make_receipt(*logs, loaded=loaded, block_number=block_number)],
        "raw_traces": [
            make_rpc_response({"calls": calls}, loaded, block_number=block_number)
        ],
    }


@pytest.mark.parametrize(
    "loaded", ["2023-11-01", "2023-10-25 01:00"], ids=["on time", "among the settled"]
)
def test_jobs_include_responses_and_reorgs_ingested_after_core_table_refresh(
    spark, sources_with, loaded
):
    def build_tables(*blocks: dict) -> dict:
        return {
            name: [row for block in blocks for row in block[name]] for name in blocks[0]
        } | {
            "abi_submissions": [
                make_abi_submission(1, {"type": "event", "name": "Done"})
            ],
            "exchange_contracts": [
                {
                    "contract_address": address(3),
                    "exchange": "tidewharf",
                    "role": "pool",
                }
            ],
            "bridge_contracts": [
                {"bridge_address": address(4), "platform": "stargate"}
            ],
            "label_store": [
                {"blockchain": "hearth", "address": address(1), "project_name": "Mill"}
            ],
        }

    initial_blocks = make_block_with_all_events(
        1, 11, "2023-10-25"
    ), make_block_with_all_events(2, 12, "2023-10-28")
    warehouse = sources_with(**build_tables(*initial_blocks))
    core_tables_incremental(spark, warehouse, warehouse)
    updated_tables = build_tables(
        *initial_blocks,
        make_block_with_all_events(1, 13, loaded),
        make_block_with_all_events(3, 14, loaded),
    )
    write_sources(Path(warehouse), **updated_tables)
    source_dirs = (
        warehouse,
        sources_with(**updated_tables),
        sources_with(**build_tables(*initial_blocks)),
    )

    def assert_matches_full_build(job_name: str) -> None:
        current, from_scratch, stale = (
            sorted(map(repr, JOBS[job_name](spark, source_dir).collect()))
            for source_dir in source_dirs
        )
        assert current == from_scratch != stale, job_name

    job_names = """core_token_transfers nft_transfers core_native_transfers core_contracts token_read_worklist
        address_labels contract_abi_registry decoded_event_logs exchange_trade_tables bridge_feed_decode"""
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(assert_matches_full_build, job_names.split()))


def test_balances_are_exact_across_uint256_range(spark, sources_with):
    rng = Random(1)
    amounts = [0, 1, 10**18 - 1, 10**18, 10**36, 2**255, 2**256 - 1]
    transfers_by_day = {
        day: [(*rng.choices(range(4), k=2), rng.choice(amounts)) for _ in range(25)]
        for day in (20, 21, 23)
    }
    transfers_by_day[24] = [(8, 9, 10**18), (9, 8, 10**18), (7, 7, 5)]
    sources = sources_with(
        raw_blocks=[make_block(day, f"{day} 23:59:59") for day in transfers_by_day],
        raw_receipts=[
            make_receipt(
                *(make_transfer_log(*transfer) for transfer in transfers),
                block_number=day,
            )
            for day, transfers in transfers_by_day.items()
        ],
        token_contracts=[make_contract()],
    )
    expected, balances = [], Counter()
    for day, transfers in transfers_by_day.items():
        for holder in {party for transfer in transfers for party in transfer[:2]}:
            deltas = [
                amount * ((receiver == holder) - (sender == holder))
                for sender, receiver, amount in transfers
                if holder in (sender, receiver)
            ]
            balances[holder] += sum(deltas)
            metrics = (
                len(deltas),
                str(sum(deltas)),
                str(balances[holder]),
                pytest.approx(balances[holder] / 100),
            )
            expected.append((TOKEN, address(holder), date(2024, 1, day), *metrics))
    assert values(JOBS["token_daily_balances"](spark, sources)) == sorted(expected)


def test_project_flows_exclude_internal_transfers(spark, sources_with):
    def make_label(address_number, project, source="scan", **overrides):
        label = {
            "address": address(address_number),
            "project_name": project,
            "source": source,
        }
        return (
            {"blockchain": "Hearth", "modified_timestamp": utc_time("01")}
            | label
            | overrides
        )

    label_rows = [
        make_label(1, "Mill"),
        make_label(1, None, "desk", is_curated=True),
        make_label(2, "Mill"),
        make_label(3, "dock"),
        make_label(3, "Dock"),
    ]
    transfer_logs = [
        make_transfer_log(1, 2, 100),
        make_transfer_log(1, 3, 200),
        make_transfer_log(4, 2, 300),
        make_transfer_log(3, 5, 400, address(0x71)),
    ]
    sources = sources_with(
        label_store=[
            *label_rows,
            *label_rows,
            make_label(4, "Gone"),
            make_label(4, "Gone", is_deleted=True),
        ],
        raw_receipts=[make_receipt(*transfer_logs)],
        raw_blocks=[make_block()],
        token_contracts=[make_contract()],
        prices_hourly=[make_price()],
    )
    assert values(JOBS["labeled_project_flows"](spark, sources)) == [
        (date(2024, 1, 20), "Dock", 1, 1, 4.0, 0.0, 1),
        (date(2024, 1, 20), "Mill", 1, 1, 6.0, 4.0, 0),
    ]


def test_refreshed_core_tables_match_full_build_and_feed_downstream_jobs(
    spark, sample_dir, sources_with
):
    lookups = {
        name: run_sql(sample_dir, f"FROM {name}").to_pylist()
        for name in ("token_contracts", "prices_hourly")
    }
    warehouse_without_raw = sources_with(**lookups)
    core_tables_incremental(spark, sample_dir, warehouse_without_raw)
    for name, statement in {
        "blocks": sql.BLOCKS,
        "event_logs": sql.EVENT_LOGS,
        "traces": sql.TRACES,
    }.items():
        assert_matches_sql(
            Sources(spark, warehouse_without_raw).read(name), sample_dir, statement
        )
    assert_matches_sql(
        core_token_transfers(spark, warehouse_without_raw),
        sample_dir,
        sql.TOKEN_TRANSFERS,
    )
    assert_matches_sql(
        core_native_transfers(spark, warehouse_without_raw),
        sample_dir,
        sql.NATIVE_TRANSFERS,
    )


def test_refresh_deletes_rows_orphaned_by_reorg(spark, sources_with, output_dir):
    block_fields = {"transactions": [{"hash": word(1)}]}
    blocks = [
        make_rpc_response(block_fields),
        make_rpc_response(block_fields, "2023-10-29", block_number=2),
    ]
    receipts = [make_receipt(make_log(address(1)))]
    before_df = core_tables_incremental(
        spark, sources_with(raw_blocks=blocks, raw_receipts=receipts), output_dir
    )
    assert values(before_df, "block_number") == [(1,), (2,)]
    assert Sources(spark, output_dir).read("event_logs").count() == 1

    blocks.append(make_rpc_response({"transactions": []}, "2023-11-01"))
    receipts.append(make_receipt(loaded="2023-11-01"))
    after_df = core_tables_incremental(
        spark, sources_with(raw_blocks=blocks, raw_receipts=receipts), output_dir
    )
    assert values(after_df, "block_number") == [(2,)]
    assert Sources(spark, output_dir).read("event_logs").count() == 0


def test_each_address_gets_highest_priority_active_label(spark_at_scale, sources_with):
    def make_label(address_number, project, day, source="scan", **overrides):
        label = {
            "address": address(address_number),
            "project_name": project,
            "source": source,
        }
        return (
            {"blockchain": "hearth", "modified_timestamp": utc_time(day)}
            | label
            | overrides
        )

    def make_create_call(creator, contract):
        return {"type": "CREATE", "from": address(creator), "to": address(contract)}

    label_rows = [
        make_label(1, "curated", "01", "desk", is_curated=True),
        make_label(1, "newer", "02"),
        make_label(2, "renamed", "01"),
        make_label(2, "current", "02", blockchain="Hearth"),
        make_label(3, "deleted", "01"),
        make_label(3, None, "02", is_deleted=True),
        make_label(4, "withdrawn", "02", "desk", is_curated=True, is_deleted=True),
        make_label(4, "left over", "01"),
        make_label(5, "elsewhere", "01", blockchain="corvane"),
        make_label(6, "junk", "01", address="n/a"),
    ]
    traces = [
        make_rpc_response(
            {
                "calls": [
                    make_create_call(1, 2),
                    make_create_call(1, 7),
                    make_create_call(5, 8),
                ]
            }
        )
    ]
    labels_df = address_labels(
        spark_at_scale, sources_with(label_store=label_rows * 2, raw_traces=traces)
    )
    assert values(labels_df, "address", "project_name", "inherited_from") == [
        (address(1), "curated", None),
        (address(2), "current", None),
        (address(4), "left over", None),
        (address(7), "curated", address(1)),
    ]
