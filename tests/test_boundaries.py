"""Boundary tests with hand-computed expected results: exact thresholds, ties and nulls."""

from datetime import date
from decimal import Decimal
from math import inf, nan

import pytest

from spanledger.jobs import JOBS
from spanledger.settings import WATCHED_WALLET
from tests.rows import (
    TOKEN,
    address,
    make_rpc_response,
    utc_time,
    make_block,
    make_contract,
    make_delivery,
    make_listing,
    make_price,
    make_quote,
    make_receipt,
    make_stored_row,
    make_transfer_log,
    values,
)

DAY_20 = date(2024, 1, 20)
OTHER = address(9)


@pytest.fixture
def run(spark, sources_with):
    """Run a job on the given rows and return the sorted values of the selected columns (all by default)."""
    return lambda job, *columns, **tables: values(
        JOBS[job](spark, sources_with(**tables)), *columns
    )


def make_stored_row_at(row_id: str, block_time: str, **overrides: object) -> dict:
    return make_stored_row(row_id, block_timestamp=utc_time(block_time), **overrides)


def test_heal_requires_row_over_four_hours_old_and_lookup_under_fourteen_days_old(run):
    old = "20 06:59:59.999999"
    null_fields = {"token_decimals": None, "amount_usd": None}
    rows = [
        make_stored_row("newest", "20 11:00", block_number=1),
        make_stored_row("just old enough", old, block_number=1, **null_fields),
        make_stored_row(
            "exactly four hours", "20 07:00", block_number=2, **null_fields
        ),
        make_stored_row(
            "exactly fourteen days",
            old,
            block_number=3,
            token_address=OTHER,
            **null_fields,
        ),
        make_stored_row(
            "next hour",
            old,
            block_number=4,
            block_timestamp=utc_time("20 11:00"),
            amount_usd=None,
        ),
        make_stored_row(
            "no token", old, block_number=5, token_address=None, **null_fields
        ),
    ]
    recent = "17 00:00:00.000001"
    contracts = [make_contract(loaded=recent), make_contract(OTHER, "17")]
    quotes = [
        make_quote(loaded=recent),
        make_quote(3.0),
        make_quote(loaded="17", token_address=OTHER),
        make_quote(token_address=None),
    ]
    actual = run(
        "heal_worklist",
        bridge_activity=rows,
        token_contracts=contracts,
        token_prices=quotes,
    )
    assert actual == [(1, "stargate", "v2", 1, 1, 2)]


def test_heal_applies_verification_changes_under_ten_days_old_in_either_direction(run):
    rows = [
        make_stored_row("a"),
        make_stored_row("b", token_decimals=None),
        make_stored_row_at("c", "21"),
        make_stored_row("d", token_address=OTHER),
    ]
    listings = [
        make_listing(False, "21 00:00:00.000001"),
        make_listing(changed=None),
        make_listing(True, "21", token_address=OTHER),
    ]
    tables = {
        "bridge_activity": rows,
        "asset_metadata": listings * 2,
        "prices_hourly": [make_price(0.0625)],
    }
    actual = run(
        "heal_newly_verified", "_id", "amount_usd", "token_is_verified", **tables
    )
    assert actual == [("a", 0.9375, True), ("b", None, True), ("c", None, False)]


def test_late_quote_propagates_to_public_view_after_price_build_and_heal(
    spark, sources_with
):
    warehouse = sources_with(
        bridge_activity=[
            make_stored_row("old", amount_usd=None),
            make_stored_row("newest", "21", block_number=2, token_address=None),
        ],
        token_contracts=[make_contract()],
        token_prices=[
            make_quote(1.0, "20 09:00", "20 09:30"),
            make_quote(3.0, "20 10:00", loaded="30"),
        ],
        asset_metadata=[make_listing(changed="01")],
    )
    for job in ("prices_hourly_build", "bridge_heal_run"):
        JOBS[job](spark, warehouse, warehouse)
    public_df = JOBS["bridge_public_view"](spark, warehouse)
    assert values(public_df, "block_number", "amount_usd", "token_is_verified") == [
        (1, 45.0, True),
        (2, 30.0, False),
    ]


def test_public_view_nulls_usd_at_or_above_cap(run):
    amounts = [1e15 - 1, 1e15, nan, inf, -1.005, None]
    rows = [
        make_stored_row(str(index), block_number=index, amount_usd=usd)
        for index, usd in enumerate(amounts)
    ]
    actual = run(
        "bridge_public_view", "block_number", "amount_usd", bridge_activity=rows
    )
    assert actual == list(enumerate([1e15 - 1, None, None, None, -1.01, None]))


def test_quality_checks_exempt_only_configured_platforms_and_versions(run):
    null_fields = {"origin_to_address": None, "event_index": None}
    rows = [
        make_stored_row(name, platform=name, **null_fields)
        for name in ("stargate", "wormhole", "meson")
    ]
    rows += [
        make_stored_row("native", version="v1-native", **null_fields),
        make_stored_row("text", sender=f" {address(1)} ", receiver=""),
    ]
    assert run(
        "bridge_quality_failures", "_id", "rule", "column_name", bridge_activity=rows
    ) == [
        ("meson", "not_null", "origin_to_address"),
        ("stargate", "not_null", "event_index"),
        ("text", "hex", "receiver"),
        ("wormhole", "not_null", "origin_to_address"),
    ]


def test_price_is_forward_filled_for_24_hours_and_not_past_last_quote(run):
    quotes = [
        make_quote(1.0, "01"),
        make_quote(2.0, "01"),
        make_quote(9.0, "01", "24"),
        make_quote(0.0, "02"),
        make_quote(5.0, "02 02:00"),
    ]
    actual = run(
        "price_hourly_filled",
        "hour",
        "price",
        "is_imputed",
        token_prices=[*quotes, make_quote(token_address=None)],
    )
    assert len(actual) == 26 and actual[0] == (utc_time("01"), 2.0, False)
    assert actual[-2:] == [
        (utc_time("02"), 2.0, True),
        (utc_time("02 02:00"), 5.0, False),
    ]


def test_published_prices_include_native_coin_and_latest_verification_flag(run):
    quotes = [
        make_quote(),
        make_quote(7.0, "20 11:00", token_address=None),
        make_quote(1.0, "20 11:00", token_address=OTHER),
    ]
    listings = [
        make_listing(True, None),
        make_listing(None, "01"),
        make_listing(False, token_address=None),
    ]
    listings.append(make_listing(True, token_address=None))
    assert run("prices_hourly_build", token_prices=quotes, asset_metadata=listings) == [
        (None, utc_time("20 11:00"), 7.0, True, False),
        (OTHER, utc_time("20 11:00"), 1.0, False, False),
        (TOKEN, utc_time("20 10:00"), 2.0, False, False),
        (TOKEN, utc_time("20 11:00"), 2.0, False, True),
    ]


def test_ohlc_breaks_timestamp_ties_by_price(run):
    quotes = [
        make_quote(3.0),
        make_quote(2.0),
        make_quote(2.0, loaded="26"),
        make_quote(1.0, quoted_at=utc_time("20 10:59")),
        make_quote(inf),
    ]
    assert run("price_ohlc_hourly", token_prices=quotes) == [
        (TOKEN, "one", utc_time("20 10:00"), 2.0, 3.0, 1.0, 1.0, 3)
    ]


def test_last_known_price_looks_back_at_most_24_hours_and_never_forward(run):
    times = {"a": "20 09:59:59", "b": "21 10:00", "c": "21 10:00:00.000001"}
    rows = [
        make_stored_row_at(row_id, time, amount_usd=None)
        for row_id, time in times.items()
    ]
    tables = {
        "bridge_activity": rows,
        "prices_hourly": [make_price(), make_price(), make_price(0.0, "21")],
    }
    assert run("usd_last_known_price", "_id", "estimated_usd", **tables) == [
        ("a", None),
        ("b", 30.0),
        ("c", None),
    ]


def test_block_gaps_include_failed_requests_at_both_ends_of_range(run):
    failed = [
        make_rpc_response(None, block_number=number)
        for number in (1, 3, 5, 5, 5_000_000_001)
    ]
    actual = run(
        "block_gaps",
        raw_blocks=[*failed, make_block(3), make_block(4), make_block(5_000_000_000)],
    )
    assert actual == [
        (1, 2, 2, 1),
        (5, 4_999_999_999, 4_999_999_995, 1),
        (5_000_000_001, 5_000_000_001, 1, 1),
    ]


def test_block_completeness_counts_each_issue_type(run):
    blocks = [
        make_block(
            transactions=[{"hash": "0xAB"}, {"hash": "0xcd"}, {}, {"hash": "0xef"}]
        ),
        make_block(2),
    ]
    hashes = {0: "0xab", 1: "0x00", 2: None, 4: "0x44"}
    receipts = [
        make_rpc_response({"transactionHash": tx_hash}, tx_position=position)
        for position, tx_hash in hashes.items()
    ]
    traces = [
        make_rpc_response({}),
        make_rpc_response(None, "2023-10-26"),
        make_rpc_response(None, tx_position=1),
    ]
    receipts.append(make_receipt(block_number=3))
    actual = run(
        "block_completeness",
        raw_blocks=blocks,
        raw_receipts=receipts,
        raw_traces=traces,
    )
    assert actual == [(1, 4, 1, 3, 2, 1)]


def test_reorg_check_compares_only_consecutive_blocks(run):
    blocks = [
        make_block(1, hash="0xOLD"),
        make_block(1, loaded="01", hash="0xA"),
        make_block(2, hash="0xb", parentHash="0xa"),
    ]
    blocks += [
        make_block(3, hash="0xc", parentHash="0xother"),
        make_block(5, parentHash="0xc"),
    ]
    actual = run(
        "block_reorg_check", "block_number", "status", "versions", raw_blocks=blocks
    )
    assert actual == [
        (1, "confirmed", 2),
        (2, "forked", 1),
        (3, "unconfirmed", 1),
        (5, "unconfirmed", 0),
    ]


def test_transaction_joins_only_to_matching_receipt(run):
    transactions = [
        {"hash": "0xAB", "value": hex(10**38 - 1)},
        {"hash": "0xcd", "value": hex(10**38)},
        {"hash": "0xef"},
    ]
    receipt_fields = {
        "transactionHash": "0xab",
        "status": "0x0",
        "gasUsed": hex(4),
        "effectiveGasPrice": hex(10**18 // 8),
    }
    receipts = [
        make_rpc_response(receipt_fields),
        make_rpc_response(receipt_fields, tx_position=1),
    ]
    tables = {
        "raw_blocks": [make_block(transactions=transactions)],
        "raw_receipts": receipts,
    }
    actual = run(
        "core_transactions",
        "tx_position",
        "value_raw",
        "tx_succeeded",
        "tx_fee",
        **tables,
    )
    assert actual == [
        (0, Decimal(10**38 - 1), False, 0.5),
        (1, None, None, None),
        (2, None, None, None),
    ]


def test_reconciliation_covers_feed_start_through_last_load(run):
    rows = [
        make_stored_row("same", token_address=None),
        make_stored_row("moved"),
        make_stored_row_at("orphan", "16"),
        make_stored_row_at("early", "15 23:59:59"),
    ]
    stargate = [
        make_delivery("same", token_address=None),
        make_delivery("moved", block_number=2),
        make_delivery("missed"),
    ]
    layerzero = [make_delivery("moved"), make_delivery("too new", "20 11:00:00.000001")]
    layerzero.append(make_delivery("home", destination_chain="HEARTH"))
    tables = {
        "bridge_activity": rows,
        "stargate_feed": stargate,
        "layerzero_feed": layerzero,
    }
    actual = run("feed_reconciliation", "_id", "finding", **tables)
    assert actual == [
        ("missed", "missing"),
        ("moved", "stale"),
        ("orphan", "no_source"),
    ]


def test_arrival_lag_of_exactly_four_hours_is_not_late(run):
    arrivals = [
        ("a", "20 10:00"),
        ("b", "20 14:30"),
        ("b", "25"),
        ("c", "20 14:30:00.5"),
    ]
    actual = run(
        "feed_arrival_lag",
        stargate_feed=[make_delivery(*arrival) for arrival in arrivals],
    )
    assert actual == [
        ("stargate_feed", "stargate", DAY_20, 3, 1, 14400.0, 14400.5, 14400.5)
    ]


def test_source_exactly_three_days_old_is_fresh(run):
    feeds = {
        "stargate_feed": [make_delivery("a", "28")],
        "layerzero_feed": [make_delivery("b", "27 23:30")],
    }
    actual = {
        name: rest
        for name, *rest in run(
            "source_freshness", "table_name", "age_hours", "fresh", **feeds
        )
    }
    assert (actual.pop("stargate_feed"), actual.pop("layerzero_feed")) == (
        [72.0, True],
        [72.5, False],
    )
    assert list(actual.values()) == [[None, False]] * 3


def test_rolling_window_spans_seven_calendar_days(run):
    rows = [
        make_stored_row_at("a", "01 23:59:59"),
        make_stored_row_at("b", "07", amount_usd=1e15, sender=None),
    ]
    actual = run(
        "rolling_chain_volume",
        bridge_activity=[*rows, make_stored_row_at("c", "08", destination_chain="x")],
    )
    assert len(actual) == 9
    assert [row[2:] for row in actual[6:8]] == [
        (1, 0.0, 30.0, 30.0, 1),
        (0, 0.0, 0.0, 30.0, 0),
    ]


def test_duplicate_aliases_do_not_double_count_route_volume(run):
    rows = [
        make_stored_row("a", token_is_verified=True),
        make_stored_row("a", "19", amount_usd=5.0),
        make_stored_row("b", amount_usd=1e15),
    ]
    aliases = [
        {"variation": "corvane", "standardized_name": name} for name in ("b", "B", None)
    ]
    actual = run(
        "daily_route_volume",
        bridge_activity=[*rows, make_stored_row("c", amount_usd=0.0)],
        chain_aliases=aliases,
    )
    assert actual == [(DAY_20, "stargate", "B", 3, 1, 1, 30.0, 30.0)]


def test_weeks_start_on_monday_and_growth_requires_consecutive_weeks(run):
    rows = [
        make_stored_row_at("a", "07 23:59"),
        make_stored_row_at("b", "08", amount_usd=60.0),
        make_stored_row_at("c", "08", version="v1", amount_usd=20.0),
    ]
    actual = run(
        "platform_weekly_share",
        "week",
        "volume_share",
        "growth",
        bridge_activity=[*rows, make_stored_row_at("d", "22")],
    )
    assert [(week.day, *rest) for week, *rest in actual] == [
        (1, 1, None),
        (8, 0.25, None),
        (8, 0.75, 2),
        (22, 1, None),
    ]


def test_cohort_includes_weeks_with_zero_retention(run):
    rows = [
        make_stored_row_at("a", "01", sender="0xA"),
        make_stored_row_at("b", "07 23:59", sender="0xb"),
        make_stored_row_at("c", "15", sender="0xa"),
    ]
    assert run(
        "sender_retention", "weeks_since", "retention", bridge_activity=rows
    ) == [(0, 1.0), (1, 0.0), (2, 0.5)]


def test_token_ranking_breaks_rounded_volume_ties_by_address(run):
    rows = [
        make_stored_row(
            str(n),
            token_address=address(n),
            amount_usd=1 + n / 1e4,
            token_is_verified=True,
        )
        for n in range(11)
    ]
    actual = run(
        "top_tokens_per_chain", "token_rank", "token_address", bridge_activity=rows
    )
    assert actual == [(n + 1, address(n)) for n in range(10)]


def test_senders_exactly_24_hours_apart_count_in_same_window(run):
    transfers = [
        ("0xa", "01"),
        ("0xA", "01 12:00"),
        ("0xb", "02"),
        ("0xc", "03"),
        ("0xd", "03"),
        ("0xe", "03 00:00:01"),
    ]
    rows = [
        make_stored_row_at(str(index), time, sender=sender)
        for index, (sender, time) in enumerate(transfers)
    ]
    actual = run(
        "shared_receivers",
        bridge_activity=[*rows, make_stored_row_at("own", "03", sender=address(4))],
    )
    assert actual == [(address(4), 5, 6, 180.0, 3)]


def test_outliers_differ_from_median_by_more_than_factor_of_twenty(run):
    prices = [1.0, 2.0, 30.0, 30.0, 50.0, 800.0, 801.0, 1e15, 0.5, inf]
    rows = [make_stored_row(str(usd), amount=1.0, amount_usd=usd) for usd in prices]
    rows += [
        make_stored_row(f"few {usd}", amount_usd=usd, token_address=OTHER)
        for usd in (1.0, 2.0, 3.0, 1e9)
    ]
    rows[3] |= {"_id": "the other 30"}
    actual = run(
        "usd_outliers",
        "implied_price",
        "median_price",
        "over_cap",
        bridge_activity=rows,
    )
    assert actual == [(1.0, 40.0, False), (801.0, 40.0, False), (1e15, 40.0, True)]


def test_wallet_score_increases_at_five_transfers_and_three_chains_within_period(run):
    transfer_logs = [
        make_transfer_log(1, 2, 1, address(token)) for token in (7, 7, 7, 8, 8)
    ]
    bridge_rows = [
        make_stored_row_at(chain, "2023-10-03", destination_chain=chain)
        for chain in "abc"
    ]
    bridge_rows += [
        make_stored_row_at("too early", "2023-10-02 23:59:59"),
        make_stored_row_at("too late", "31", sender=address(2)),
    ]
    tables = {
        "raw_blocks": [make_block()],
        "raw_receipts": [make_receipt(*transfer_logs)],
        "bridge_activity": bridge_rows,
    }
    actual = run(
        "wallet_scores",
        "wallet",
        "actions",
        "token_points",
        "bridge_points",
        "score",
        **tables,
    )
    assert actual == [(address(1), 8, 2, 2, 4)]


def test_heal_recomputes_entire_group_even_if_values_become_null(run):
    trigger = make_stored_row("trigger", "19", token_decimals=None, amount_usd=None)
    rows = [
        trigger,
        make_stored_row("sibling", token_address=OTHER, token_symbol="OLD"),
        make_stored_row("other group", block_number=2),
    ]
    tables = {
        "bridge_activity": rows,
        "token_contracts": [make_contract(loaded="25")],
        "prices_hourly": [make_price(0.0625)],
    }
    actual = run(
        "heal_late_metadata", "_id", "token_symbol", "amount", "amount_usd", **tables
    )
    assert actual == [("sibling", None, 1500.0, None), ("trigger", "TST", 15.0, 0.9375)]
    assert run("heal_impact", **tables) == [
        (OTHER, 1, 0, 0, 1, 0, 30.0, 0.0),
        (TOKEN, 1, 1, 1, 0, 1, 0.0, 0.9375),
    ]


def test_platform_lookback_cutoff_is_inclusive(run):
    deliveries = [
        make_delivery("at", "10 07:00"),
        make_delivery("before", "10 06:59:59"),
        make_delivery("shared", "20 07:00"),
    ]
    tables = {
        "bridge_activity": [
            make_stored_row("a", "10 11:00"),
            make_stored_row("b", platform="meson"),
        ],
        "stargate_feed": [
            *deliveries,
            *deliveries,
            make_delivery("new platform", "01", platform="axelar"),
        ],
    }
    actual = run("feed_lookback_by_platform", "_id", "missed_by_shared", **tables)
    assert actual == [("at", True), ("new platform", True), ("shared", False)]


def test_chain_directory_overrides_names_only_for_legacy_protocols(run):
    directory = [
        {"chain_id": 1, "chain": None},
        {"chain_id": None, "chain": "CORVANE"},
        {"chain_id": 1, "chain": "X"},
    ]
    feed = [
        make_delivery(version, version=version, destination_chain_id="1")
        for version in ("v1", "v2")
    ]
    feed.append(
        make_delivery("lost", destination_chain_id="01", destination_chain=None)
    )
    tables = {"stargate_feed": feed, "chain_directory": directory}
    assert run(
        "chain_directory_match", "_id", "matched_by", "destination_chain", **tables
    ) == [
        ("lost", "none", None),
        *[("v1", "id", "corvane"), ("v1", "id", "x"), ("v1", "name", "corvane")],
        *[("v2", "id", "corvane"), ("v2", "id", "corvane"), ("v2", "name", "corvane")],
    ]


def test_unmapped_chain_ids_rank_by_transfer_count_then_lexicographically(run):
    feed = [
        make_delivery(row_id, destination_chain="New", destination_chain_id=chain_id)
        for row_id, chain_id in ("a9", "a9", "b8")
    ]
    aliases = [
        {"variation": "new", "standardized_name": None},
        {"variation": "New", "standardized_name": "x"},
    ]
    tables = {"chain_aliases": aliases, "chain_directory": [{"chain": "Corvane"}]}
    actual = run(
        "unmapped_chain_names", stargate_feed=[*feed, make_delivery("c")], **tables
    )
    assert actual == [("new", 2, utc_time("20 11:00"), utc_time("20 11:00"), "8")]


def test_only_axelar_falls_back_to_row_symbol(run):
    token_fields = {"token_symbol": "OWN", "token_address": OTHER}
    rows = [
        make_stored_row("a", platform="axelar", **token_fields),
        make_stored_row("b", **token_fields),
        make_stored_row("c", platform="axelar"),
    ]
    actual = run(
        "token_symbol_resolve",
        bridge_activity=rows,
        token_contracts=[make_contract(token_symbol="")],
    )
    assert [row[-3:] for row in actual] == [
        ("OWN", "row", False),
        (None, "none", True),
        ("", "contract", True),
    ]


def test_usd_gap_is_classified_by_first_matching_reason(run):
    tokens = {
        "incomplete_row": None,
        "no_contract": address(1),
        "no_decimals": address(2),
        "never_priced": address(3),
    }
    rows = [
        make_stored_row(reason, amount_usd=None, token_address=token)
        for reason, token in tokens.items()
    ]
    rows += [
        make_stored_row("a", amount_usd=usd) for usd in (None, 1e15, nan, -1.0)
    ] + [make_stored_row_at("b", "20 11:00", amount_usd=None)]
    contracts = [
        make_contract(),
        make_contract(address(2), token_decimals=None),
        make_contract(address(3)),
    ]
    tables = {
        "token_contracts": contracts,
        "prices_hourly": [make_price(), make_price(None, token_address=address(3))],
    }
    actual = dict(
        run("usd_gap_reasons", "reason", "transfers", bridge_activity=rows, **tables)
    )
    assert actual == dict.fromkeys([*tokens, "fixable", "no_price_that_hour"], 1) | {
        "implausible": 2
    }


def test_lookups_are_case_and_whitespace_sensitive(run):
    rows = [
        make_stored_row(
            "a",
            sender=WATCHED_WALLET,
            destination_chain_receiver=WATCHED_WALLET,
            token_symbol="usd",
        )
    ]
    rows.append(
        make_stored_row(
            "b",
            sender=WATCHED_WALLET.upper(),
            receiver=f"{WATCHED_WALLET} ",
            token_symbol="USDUSD",
        )
    )
    assert run("bridge_point_lookup", "roles", bridge_activity=rows) == [
        ("sender,destination_chain_receiver",)
    ]
    actual = run("bridge_substring_lookup", "_id", "column_name", bridge_activity=rows)
    assert actual == [
        ("a", "destination_chain_receiver"),
        ("a", "sender"),
        ("b", "receiver"),
        ("b", "token_symbol"),
    ]


def test_rollup_distinct_counts_are_non_additive(run):
    rows = [
        make_stored_row_at("a", "2023-12-31 23:59:59"),
        make_stored_row_at("b", "01", amount_usd=-1.0),
        make_stored_row("c", block_timestamp=None),
    ]
    actual = run(
        "volume_rollup",
        "level",
        "month",
        "transfers",
        "senders",
        "volume_usd",
        bridge_activity=rows,
    )
    assert actual[:3] == [
        (0, None, 2, 1, 30.0),
        (1, date(2023, 12, 1), 1, 1, 30.0),
        (1, date(2024, 1, 1), 1, 1, 0.0),
    ]


def test_sender_profile_breaks_top_chain_ties_lexicographically(run):
    rows = [
        make_stored_row_at("a", "01", sender="0xA", amount_usd=1e15),
        make_stored_row_at("b", "01 23", sender="0xa", destination_chain="Z"),
    ]
    assert run("sender_profiles", bridge_activity=rows) == [
        ("0xa", 2, utc_time("01"), utc_time("01 23:00"), 1, 2, 1, 30, 30, "Z")
    ]


def test_asset_directory_prefers_verified_listing_on_timestamp_tie(run):
    listings = [
        make_listing(False, asset_id="a"),
        make_listing(asset_id="c"),
        make_listing(asset_id="b"),
        make_listing(changed=None),
    ]
    tables = {
        "asset_metadata": listings,
        "prices_hourly": [make_price(), make_price(None, "21")],
    }
    assert run("asset_directory", "asset_id", "listings", "last_price", **tables) == [
        ("b", 4, 2.0)
    ]


def test_hourly_metrics_include_empty_blocks(run):
    transactions = [{"hash": "0x1", "from": "0xA"}, {"hash": "0x2", "from": "0xa"}]
    blocks = [
        make_block(1, "20 10:59:59", transactions=transactions),
        make_block(2, "20 11:00"),
    ]
    failed = make_rpc_response(
        {
            "transactionHash": "0x1",
            "status": "0x0",
            "gasUsed": "0x2",
            "effectiveGasPrice": hex(10**18),
        }
    )
    actual = run("core_metrics_hourly", raw_blocks=blocks, raw_receipts=[failed])
    assert actual == [
        (utc_time("20 10:00"), 1, 1, 1, 2, 0, 1, 1, 0, 2.0),
        (utc_time("20 11:00"), 1, 2, 2, 0, 0, 0, 0, 0, 0.0),
    ]


def test_failed_call_subtree_yields_no_native_transfers_or_contracts(run):
    def make_call(
        call_type: str, sender: int, receiver: int, **overrides: object
    ) -> dict:
        return {
            "type": call_type,
            "from": address(sender),
            "to": address(receiver),
            "value": hex(10**18 // 8),
        } | overrides

    failed = make_call(
        "CALL", 1, 2, error="reverted", calls=[make_call("CREATE", 1, 3)]
    )
    trace = make_rpc_response(
        make_call(
            "DELEGATECALL",
            1,
            2,
            calls=[
                failed,
                make_call("CREATE2", 5, 4),
                make_call("CREATE", 1, 4, value="0x0"),
            ],
        )
    )
    tables = {
        "raw_traces": [trace],
        "raw_blocks": [make_block()],
        "prices_hourly": [make_price(1.0, token_address=None)] * 2,
    }
    assert run("core_native_transfers", "trace_address", "amount_usd", **tables) == [
        ("1", 0.13)
    ]
    assert run("core_contracts", "address", "creator_address", **tables) == [
        (address(4), address(5))
    ]


def test_transfer_log_with_four_topics_is_nft_transfer(run):
    mint = make_transfer_log(0, 2, 0)
    mint["topics"] += ("0x" + "F" * 64,)
    logs = [
        mint,
        make_transfer_log(1, 2, 0),
        make_transfer_log(1, 2, 5, OTHER) | {"removed": True},
    ]
    tables = {
        "raw_receipts": [make_receipt(*logs)],
        "token_contracts": [make_contract(token_symbol=None)],
    }
    assert run("nft_transfers", "log_position", "token_id", "is_mint", **tables) == [
        (0, str(2**256 - 1), True)
    ]
    assert run(
        "core_token_transfers", "log_position", "raw_amount", "amount_usd", **tables
    ) == [(1, "0", None)]
    assert run("token_read_worklist", **tables) == [
        (OTHER, "unknown", 1, 0, 1),
        (TOKEN, "incomplete", 2, 0, 1),
    ]


def test_deliveries_exactly_four_hours_apart_match_across_midnight(run):
    arrivals = {
        "early": "19 22:00",
        "too early": "19 21:59:59.999999",
        "late": "20 06:00",
    }
    stargate = [make_delivery(*arrival) for arrival in arrivals.items()]
    actual = run(
        "stream_cross_feed_match",
        layerzero_feed=[make_delivery("z", "20 02:00")],
        stargate_feed=stargate,
    )
    assert actual == [
        ("z", "early", utc_time("20 02:00"), True),
        ("z", "late", utc_time("20 06:00"), True),
    ]


def test_exactly_ten_thousand_usd_raises_one_alert(run):
    feed = [
        make_delivery(str(raw), amount_unadj=Decimal(raw))
        for raw in (499_999, 500_000, 500_000, 5 * 10**16)
    ]
    tables = {
        "stargate_feed": feed,
        "token_contracts": [make_contract()],
        "prices_hourly": [make_price()],
    }
    assert run("stream_large_transfer_alerts", "_id", "amount_usd", **tables) == [
        ("500000", 10_000.0)
    ]
