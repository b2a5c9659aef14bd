"""Tests for building, loading, healing and publishing the bridge activity table, with one small case per rule."""

import json
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from spanledger.plans.bridge import load
from spanledger.plans.bridge.build import bridge_full_build
from spanledger.plans.bridge.chains import chain_alias_seed_load
from spanledger.plans.bridge.ingest import feed_file_ingest
from spanledger.plans.bridge.maintenance import bridge_dedupe_repair
from spanledger.plans.bridge.quality import (
    FAILURES_LAYOUT,
    FAILURES_TABLE,
    bridge_quality_report,
    run_checks,
)
from spanledger.plans.bridge.scheduled import bridge_scheduled_run
from spanledger.plans.bridge.search import bridge_point_lookup
from spanledger.plans.bridge.storage import LAYOUT, get_or_seed_activity_table
from spanledger.plans.reports.summary import SUMMARY_LAYOUT, daily_volume_refresh
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.table import Table, open_table
from tests.rows import (
    address,
    utc_time,
    make_contract,
    make_delivery,
    make_price,
    make_stored_row,
    values,
)


def test_full_build_prices_latest_outbound_version_of_each_transfer(
    spark, sources_with
):
    sources = sources_with(
        stargate_feed=[
            make_delivery("corrected"),
            make_delivery("corrected", "21", amount_unadj=Decimal(700)),
            make_delivery("sent home later"),
            make_delivery("sent home later", "21", destination_chain="Hearth"),
            make_delivery("nowhere", destination_chain=None),
            make_delivery("tie", amount_unadj=Decimal(100)),
        ],
        layerzero_feed=[
            make_delivery("tie"),
            make_delivery("unknown token", token_address=address(9)),
        ],
        token_contracts=[make_contract()],
        prices_hourly=[make_price(), make_price(), make_price(99.0, "20 11:00")],
    )
    assert values(
        bridge_full_build(spark, sources),
        "_id",
        "amount",
        "amount_usd",
        "token_is_verified",
    ) == [
        ("corrected", 7.0, 14.0, True),
        ("sent home later", 15.0, 30.0, True),
        ("tie", 1.0, 2.0, True),
        ("unknown token", 1500.0, None, False),
    ]


@pytest.fixture
def late_sources(sources_with):
    """Block 1 has a late-arriving transfer and one deleted from its feed. Blocks 2 and 3 precede the lookback window."""
    return sources_with(
        bridge_activity=[
            make_stored_row("sibling", "18"),
            make_stored_row("withdrawn", "18"),
            make_stored_row("newest", block_number=9),
        ],
        stargate_feed=[
            make_delivery("sibling", "18"),
            make_delivery("late", "20 07:00"),
            make_delivery("old", "18", block_number=2),
        ],
        layerzero_feed=[
            make_delivery(
                "lagging", "20 06:59:59", block_number=3, platform="layerzero"
            )
        ],
        chain_aliases=[
            {"variation": "corvane", "standardized_name": "corvane mainnet"}
        ],
    )


@pytest.mark.parametrize(
    ("settings", "also_loaded"),
    [
        (RunSettings(), []),
        (RunSettings(reload_feeds=("stargate_feed",)), ["old"]),
        (RunSettings(lookback_by_platform=True), ["lagging"]),
    ],
)
def test_incremental_load_replaces_entire_groups_and_is_idempotent(
    spark, late_sources, output_dir, settings, also_loaded
):
    expected = sorted(
        [
            ("newest", "earlier"),
            *((row_id, "run-1") for row_id in ["late", "sibling", *also_loaded]),
        ]
    )
    for _ in range(2):
        loaded_df = load.bridge_incremental_load(
            spark, late_sources, output_dir, settings=settings
        )
        assert values(loaded_df, "_id", "_invocation_id") == expected


def test_readers_see_previous_snapshot_after_aborted_load(
    spark, late_sources, output_dir
):
    def abort_before_commit(staged_df):
        assert staged_df.count() > 0
        raise load.RunAbortedError

    sources = Sources(spark, late_sources)
    path = get_or_seed_activity_table(sources, output_dir).path
    with pytest.raises(load.RunAbortedError):
        load.load(
            Table(spark, path, LAYOUT, audit=abort_before_commit),
            sources,
            DEFAULT_RUN_SETTINGS,
        )
    table_after_abort = Table(spark, path, LAYOUT)
    assert values(table_after_abort.read()) == values(sources.read("bridge_activity"))
    (orphaned_folder,) = table_after_abort.unused_folders()
    retried_df = load.bridge_incremental_load(spark, late_sources, output_dir)
    assert values(retried_df, "_id") == [("late",), ("newest",), ("sibling",)]
    assert not any(orphaned_folder in file for file in retried_df.inputFiles())


def test_heal_repairs_rows_and_retains_other_rows_in_group(spark, sources_with):
    reverified, other = address(0x71), address(0x72)
    sources = sources_with(
        bridge_activity=[
            make_stored_row(
                "lacks decimals",
                "18",
                token_decimals=None,
                amount=1500.0,
                amount_usd=None,
            ),
            make_stored_row(
                "reverified", "18", block_number=2, token_address=reverified
            ),
            make_stored_row("sibling", "18", block_number=2, token_address=other),
            make_stored_row(
                "too new",
                block_number=3,
                token_decimals=None,
                amount=1500.0,
                amount_usd=None,
            ),
        ],
        token_contracts=[make_contract(loaded="25")],
        prices_hourly=[
            make_price(0.125),
            make_price(3.0, token_address=reverified),
            make_price(4.0, token_address=other),
        ],
        asset_metadata=[
            {
                "token_address": reverified,
                "asset_id": "a",
                "is_verified_modified_timestamp": utc_time("30"),
            }
        ],
    )
    assert values(
        load.bridge_heal_run(spark, sources),
        "_id",
        "amount_usd",
        "token_is_verified",
        "_invocation_id",
    ) == [
        ("lacks decimals", 1.875, True, "run-1"),
        ("reverified", 45.0, True, "run-1"),
        ("sibling", 30.0, False, "run-1"),
        ("too new", None, False, "earlier"),
    ]


def test_backfill_clears_dates_without_transfers_and_preserves_out_of_range_partitions(
    spark, sources_with, output_dir
):
    sources = sources_with(
        bridge_activity=[
            make_stored_row("gone", block_timestamp=utc_time("17")),
            make_stored_row("outside"),
        ],
        stargate_feed=[
            make_delivery("rebuilt", block_timestamp=utc_time("19 23:59:59")),
            make_delivery("moved out", block_timestamp=utc_time("18")),
            make_delivery("moved out", "21"),
        ],
    )
    out_of_range_files = set(
        get_or_seed_activity_table(Sources(spark, sources), output_dir)
        .read([date(2024, 1, 20)])
        .inputFiles()
    )
    for _ in range(2):
        result_df = load.bridge_date_backfill(spark, sources, output_dir)
        assert values(result_df, "_id", "rebuilt") == [
            ("outside", False),
            ("rebuilt", True),
        ]
        assert out_of_range_files < set(result_df.inputFiles())
    with pytest.raises(ValueError, match="before it starts"):
        load.bridge_date_backfill(spark, sources, output_dir, last_day=date(2024, 1, 1))


def test_dedupe_repair_archives_removed_rows_and_is_idempotent(spark, sources_with):
    warehouse = sources_with(
        bridge_activity=[
            make_stored_row("a", "18"),
            make_stored_row("a", block_number=2),
            make_stored_row("b"),
        ]
    )
    get_or_seed_activity_table(Sources(spark, warehouse), warehouse)
    for copies in (2, 1):
        repaired_df = bridge_dedupe_repair(spark, warehouse, warehouse)
        assert values(repaired_df, "_id", "block_number", "copies") == [
            ("a", 2, copies),
            ("b", 1, 1),
        ]
        assert values(
            Sources(spark, warehouse).read("bridge_activity_removed"),
            "_id",
            "block_number",
        ) == [("a", 1)]


def test_each_check_keeps_only_its_latest_failures(spark, sources_with, output_dir):
    for invalid_fields in ({"tx_hash": None}, {"sender": "junk"}):
        report_df = bridge_quality_report(
            spark,
            sources_with(
                bridge_activity=[make_stored_row("a", "29", **invalid_fields)]
            ),
            output_dir,
        )
    assert values(report_df.filter("NOT passed")) == [("hex", "sender", 1, False)]
    failures = open_table(spark, output_dir, FAILURES_TABLE, FAILURES_LAYOUT)
    assert list(failures.folders) == ["hex.sender"]
    assert values(failures.read(["hex.sender"]), "_id", "bad_value") == [("a", "junk")]


def test_amount_stored_as_string_fails_type_check(spark, sources_with, output_dir):
    df = Sources(
        spark, sources_with(bridge_activity=[make_stored_row("a", "28")])
    ).read("bridge_activity")
    report_df = run_checks(
        df.withColumn("amount_unadj", df.amount_unadj.cast("string")),
        output_dir,
        DEFAULT_RUN_SETTINGS,
    )
    assert values(report_df.filter("NOT passed")) == [
        ("type", "amount_unadj", 1, False)
    ]


def test_scheduled_run_output_is_visible_to_other_sessions_and_downstream_jobs(
    spark, late_sources, caplog
):
    bridge_scheduled_run(spark, late_sources, late_sources, database="default")
    published_df = spark.newSession().table("default.public_bridge_activity")
    assert values(published_df, "destination_chain") == [("corvane mainnet",)] * 3
    assert all(
        column.description
        for column in spark.catalog.listColumns("default.public_bridge_activity")
    )
    assert "check recent of _inserted_timestamp has 1 failures" in caplog.text
    matches_df = bridge_point_lookup(spark, late_sources, value=address(1))
    assert values(matches_df, "_id") == [("late",), ("newest",), ("sibling",)]


def test_full_run_in_dev_does_not_modify_production(spark, late_sources):
    full_settings = replace(DEFAULT_RUN_SETTINGS, mode="full")
    bridge_scheduled_run(
        spark, late_sources, late_sources, environment="dev", settings=full_settings
    )
    assert values(spark.table("dev_public_bridge_activity"), "block_number") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert (
        values(Sources(spark, late_sources).read("bridge_activity"), "_invocation_id")
        == [("earlier",)] * 3
    )


@pytest.mark.parametrize("history", [None, []], ids=["no table", "empty table"])
def test_initial_run_loads_all_feed_rows(spark, sources_with, history):
    sources = sources_with(
        stargate_feed=[make_delivery("first", "01")], bridge_activity=history
    )
    assert bridge_scheduled_run(spark, sources).count() == 1


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path, empty_dir):
    valid_line = json.dumps(
        make_delivery("a", amount_unadj=5),
        default=lambda timestamp: timestamp.isoformat(),
    )
    # Deliberately truncate one line to produce malformed JSON.
    for feed, text in (
        ("stargate_feed", valid_line),
        ("layerzero_feed", valid_line[:40]),
    ):
        Path(tmp_path, feed).mkdir()
        Path(tmp_path, feed, "part.json").write_text(text)
    ingested_df = feed_file_ingest(
        spark, empty_dir, f"{tmp_path}/output", landing_dir=str(tmp_path)
    )
    assert values(ingested_df, "feed", "problem") == [
        ("layerzero_feed", "unreadable_line"),
        ("stargate_feed", None),
    ]
    assert values(
        Sources(spark, f"{tmp_path}/output").read("feed_quarantine"), "unreadable_line"
    ) == [(valid_line[:40],)]


def test_alias_seed_load_flags_invalid_entries(spark, tmp_path, sources_with):
    seed = tmp_path / "aliases.csv"
    seed.write_text(
        'variation,standardized_name\r\ncorvane,"Corvane, main"\r\nCRV,corvane\r\nx,\r\n'
    )
    assert values(
        chain_alias_seed_load(
            spark,
            sources_with(bridge_activity=[make_stored_row("a")]),
            csv_path=str(seed),
        )
    ) == [
        ("CRV", "corvane", "unreachable", 0),
        ("corvane", "Corvane, main", "ok", 1),
        ("x", None, "blank", 0),
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"mode": "all"},
        {"reload_feeds": ("x",)},
        {"home_chain": "Hearth"},
        {"run_time": datetime(2024, 1, 1)},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        RunSettings(**wrong)


def test_summary_refresh_rewrites_only_changed_partitions(
    spark, sources_with, output_dir
):
    rows = [
        make_stored_row("a", block_timestamp=utc_time("05")),
        make_stored_row("b"),
        make_stored_row("c", modified_timestamp=utc_time("25")),
    ]
    summary_df = daily_volume_refresh(
        spark, sources_with(bridge_activity=rows), output_dir
    )
    assert values(summary_df, "row_count", "refreshed") == [(1, False), (2, True)]
    assert open_table(spark, output_dir, "daily_volume", SUMMARY_LAYOUT).changed_since(
        1
    ) == {"2024-01-20"}
