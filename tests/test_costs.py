"""Check that a job's read and shuffle costs scale with batch size rather than table history."""

import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from spanledger.jobs import JOBS
from spanledger.operators.graph import find_temporally_reachable
from spanledger.operators.joins import filter_by_keys
from spanledger.plans.bridge import outline
from spanledger.plans.bridge.ingest import ingest_landed_feeds
from spanledger.plans.bridge.load import rebuild_date_range
from spanledger.plans.bridge.storage import get_or_seed_activity_table
from spanledger.plans.chain.integrity import check_transaction_traces
from spanledger.settings import DEFAULT_RUN_SETTINGS, FEEDS
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.text import write_json_lines
from spanledger.sources.workspace import get_shared_root
from tests.rows import (
    make_rpc_response,
    utc_time,
    make_block,
    make_delivery,
    make_quote,
    make_stored_row,
    values,
    word,
    write_rows,
)
from tests.sessions import create_large_scale_session, measured
from tests.test_streaming import LiveJob

ROWS_PER_DAY = 48


def make_delivery_history(days: int) -> list[dict]:
    """Build half-hourly deliveries for `days` days before the 20th, forming one continuous sender session."""
    timestamps = [
        utc_time("20") - timedelta(minutes=30 * step)
        for step in range(1, days * ROWS_PER_DAY + 1)
    ]
    events = (
        {"block_timestamp": ts, "block_number": int(ts.timestamp()) // 1800}
        for ts in reversed(timestamps)
    )
    return [
        make_delivery(
            word(-event["block_number"])[::-1],
            inserted_timestamp=event["block_timestamp"],
            **event,
        )
        | {"tx_hash": word(event["block_number"])}
        for event in events
    ]


def to_stored_rows(deliveries: list[dict]) -> list[dict]:
    return [
        make_stored_row(row["_log_id"], str(row["inserted_timestamp"]), amount_usd=None)
        | row
        for row in deliveries
    ]


def write_daily_files(base_dir: str, table: str, rows: list[dict]) -> None:
    for start in range(0, len(rows), ROWS_PER_DAY):
        write_rows(
            Path(base_dir, f"{table}.parquet", f"{start}.parquet"),
            table,
            rows[start : start + ROWS_PER_DAY],
        )


def test_incremental_load_of_late_row_skips_intermediate_partitions(
    spark_at_scale, sources_with, monkeypatch
):
    def measure_rows_read(days: int) -> int:
        history = make_delivery_history(days)
        warehouse = sources_with(
            bridge_activity=to_stored_rows(history), stargate_feed=None
        )
        write_daily_files(warehouse, "stargate_feed", history)
        JOBS["bridge_incremental_load"](spark_at_scale, warehouse, warehouse)
        late_row = history[0] | {
            "_log_id": "late",
            "inserted_timestamp": utc_time("20"),
        }
        write_daily_files(warehouse, "stargate_feed", [*history, late_row])
        with measured(spark_at_scale) as metrics:
            result_df = JOBS["bridge_incremental_load"](
                spark_at_scale, warehouse, warehouse
            )
        assert values(result_df, "_id") == sorted(
            (row["_log_id"],) for row in [*history, late_row]
        )
        return metrics.rows_read

    # Only the `outline` summary grows, by one row per day.
    monkeypatch.setattr(outline, "BLOCKS_PER_BUCKET", ROWS_PER_DAY)
    assert 0 < measure_rows_read(30) - measure_rows_read(3) <= 27 * 5


def test_retrying_old_block_skips_intermediate_rpc_responses(
    spark_at_scale, sources_with
):
    landing_zone = sources_with(raw_blocks=None)
    write_daily_files(
        landing_zone,
        "raw_blocks",
        [make_block(number) for number in range(50 * ROWS_PER_DAY)],
    )
    keys_df = spark_at_scale.range(0, 50 * ROWS_PER_DAY, 49 * ROWS_PER_DAY).toDF(
        "block_number"
    )
    responses_df = filter_by_keys(
        Sources(spark_at_scale, landing_zone).read("raw_blocks"), keys_df
    )
    with measured(spark_at_scale) as metrics:
        assert len(responses_df.collect()) == 2
    assert 0 < metrics.rows_read < 3 * ROWS_PER_DAY


def test_single_date_read_prunes_partitions(spark, sources_with):
    warehouse = sources_with(bridge_activity=to_stored_rows(make_delivery_history(5)))
    sources = Sources(spark, warehouse)
    expected = values(sources.read_dates("bridge_activity", [date(2024, 1, 17)]))
    get_or_seed_activity_table(sources, warehouse)
    day_df = sources.read_dates("bridge_activity", [date(2024, 1, 17)])
    assert len(expected) == ROWS_PER_DAY and values(day_df) == expected
    assert {Path(file).parent.name for file in day_df.inputFiles()} == {
        "block_date=2024-01-17"
    }

    JOBS["bridge_public_view"](spark, warehouse, view_name="shown")
    for df in (sources.scan("bridge_activity"), spark.table("shown_by_date")):
        day_df = df.filter("block_date = '2024-01-17'")
        assert day_df.count() == ROWS_PER_DAY
        assert re.search(
            r"PartitionFilters: \[.*block_date",
            day_df._jdf.queryExecution().executedPlan().toString(),
        )


@pytest.mark.parametrize(
    "name",
    "bridge_upsert hourly_volume cross_feed_match sender_sessions price_heal".split(),
)
def test_micro_batch_reads_do_not_grow_with_history(
    name, spark, sources_with, tmp_path
):
    def measure_rows_read(days: int) -> int:
        history = make_delivery_history(days)
        warehouse = sources_with(bridge_activity=to_stored_rows(history))
        get_or_seed_activity_table(Sources(spark, warehouse), warehouse)
        job = LiveJob(spark, f"stream_{name}", warehouse, tmp_path / str(days))
        quotes = [make_quote(hour=str(row["block_timestamp"])) for row in history[::2]]
        job.land(stargate_feed=history, layerzero_feed=history, token_prices=quotes)
        job.run()
        corrected_row = history[0] | {"inserted_timestamp": utc_time("20")}
        batch = [
            corrected_row,
            make_delivery(
                "new",
                "20",
                block_timestamp=utc_time("20"),
                tx_hash=history[-1]["tx_hash"],
            ),
        ]
        job.land(
            stargate_feed=batch,
            token_prices=[quotes[0] | {"price": 3.0}, quotes[-1] | {"price": 3.0}],
        )
        with measured(spark) as metrics:
            job.run()
        return metrics.rows_read

    assert 0 < measure_rows_read(40) <= 1.1 * measure_rows_read(4)


@pytest.mark.parametrize(
    "name", "bridge_upsert hourly_volume cross_feed_match sender_sessions".split()
)
def test_small_micro_batch_writes_one_file_per_partition(
    name, spark, empty_dir, tmp_path
):
    job = LiveJob(spark, f"stream_{name}", empty_dir, tmp_path)
    job.land(
        stargate_feed=make_delivery_history(3), layerzero_feed=make_delivery_history(3)
    )
    assert job.run().count() > 0
    files_per_partition = Counter(
        file.parent for file in (tmp_path / "output").rglob("*.parquet")
    )
    assert set(files_per_partition.values()) == {1}


def test_backfill_shuffles_only_transfers_in_date_range(spark, sources_with):
    sources = Sources(spark, sources_with(stargate_feed=make_delivery_history(20)))
    with measured(spark) as metrics:
        assert (
            len(
                rebuild_date_range(
                    sources, date(2024, 1, 17), date(2024, 1, 17), DEFAULT_RUN_SETTINGS
                ).collect()
            )
            == ROWS_PER_DAY
        )
    assert 0 < metrics.rows_shuffled <= 3 * ROWS_PER_DAY


def test_long_path_traversal_runs_fewer_jobs_than_hops(spark):
    edges_df = spark.range(40).selectExpr(
        "string(id) AS source", "string(id + 1) AS target", "id AS at"
    )
    with measured(spark) as metrics:
        reachable_df = find_temporally_reachable(edges_df, "0")
    assert values(reachable_df, "hops") == [(hops,) for hops in range(1, 41)]
    assert metrics.jobs < 25


def test_python_udf_runs_only_on_traces_spark_rejects(spark, sources_with):
    nested_json = '{"result": ' + '{"calls": [' * 1024 + "]}" * 1024 + "}"
    responses = [
        make_rpc_response({}),
        make_rpc_response(None, tx_position=1),
        make_rpc_response(None, tx_position=2, data=nested_json),
    ]
    traced_df = check_transaction_traces(
        Sources(spark, sources_with(raw_traces=responses)).read("raw_traces")
    )
    assert values(traced_df, "tx_position", "traced") == [
        (0, True),
        (1, False),
        (2, True),
    ]
    plan = traced_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"ArrowEvalPython.*\n.*Project.*\n.*Filter", plan)


def test_landed_files_are_parsed_once(
    spark, sources_with, tmp_path, output_dir, monkeypatch
):
    sources = Sources(spark, sources_with(stargate_feed=make_delivery_history(1)))
    input_files = []
    original_write = Layout.write
    for feed in FEEDS:
        write_json_lines(sources.read(feed), f"{tmp_path}/landed/{feed}")

    def spy_on_write(layout, df, path):
        input_files.extend(df.inputFiles())
        original_write(layout, df, path)

    monkeypatch.setattr(Layout, "write", spy_on_write)
    assert (
        ingest_landed_feeds(spark, f"{tmp_path}/landed", output_dir)[0].count()
        == ROWS_PER_DAY
    )
    assert input_files and not any("/landed/" in file for file in input_files)


def test_heal_impact_writes_no_files_at_scale(spark, awkward_dir):
    paths_before = set(Path(get_shared_root(spark)).rglob("*"))
    assert (
        JOBS["heal_impact"](create_large_scale_session(spark), awkward_dir).count() > 0
    )
    assert set(Path(get_shared_root(spark)).rglob("*")) <= paths_before
