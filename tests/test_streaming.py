"""Tests that streaming results are unaffected by row order, batch boundaries and crashes."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from spanledger.jobs import JOBS
from spanledger.sources import files
from spanledger.sources.catalog import Sources
from spanledger.sources.schemas import LOAD_TIME_COLUMNS
from spanledger.streaming import sql
from spanledger.streaming.runner import StreamSettings
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import (
    make_rpc_response,
    utc_time,
    make_delivery,
    values,
    write_rows,
    write_sources,
)

# Job name -> (SQL for the expected output, number of tables updated per batch).
ORDER_INDEPENDENT_JOBS = {
    "stream_bridge_upsert": (sql.LIVE_ACTIVITY, 1),
    "stream_price_heal": (sql.BACKFILLED_PRICES, 1),
    "stream_replay_dedupe": (sql.DISTINCT_DELIVERIES, 1),
    "stream_large_transfer_alerts": (sql.LARGE_TRANSFER_ALERTS, 1),
    "stream_cross_feed_match": (sql.CROSS_FEED_MATCHES, 2),
    "stream_sender_sessions": (sql.SENDER_SESSIONS, 2),
    "stream_hourly_volume": (sql.HOURLY_VOLUME, 2),
    "stream_block_ingest": (sql.BLOCK_STATUS, 3),
    "stream_feed_monitor": (sql.FEED_MONITOR, 1),
}


class LiveJob:
    """Test harness that runs a streaming job against its own input directory under ``base_dir``."""

    def __init__(self, spark, name, source_dir, base_dir):
        self.spark = spark
        self.name = name
        self.source_dir = source_dir
        self.folder = base_dir
        self.landings = count()

    def land(self, **tables):
        for name in LOAD_TIME_COLUMNS:
            write_rows(
                self.folder / "inbox" / name / f"{next(self.landings)}.parquet",
                name,
                tables.get(name, []),
            )

    def run(self, **settings):
        stream_settings = StreamSettings(
            f"{self.folder}/inbox", f"{self.folder}/progress", **settings
        )
        return JOBS[self.name](
            self.spark, self.source_dir, f"{self.folder}/output", stream=stream_settings
        )


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_output_is_unaffected_by_row_order_or_crash_after_any_commit(
    name, spark, tmp_path, monkeypatch
):
    expected_sql, commits_per_batch = ORDER_INDEPENDENT_JOBS[name]
    tables = {
        table: Random(0).sample(rows, len(rows))
        for table, rows in generate_edge_case_tables(seed=2).items()
    }
    source_dir = write_sources(tmp_path / "sources", **tables)
    original_create_text = files.create_text
    commits_until_crash = {}

    def commit_then_crash(session, path, text):
        original_create_text(session, path, text)
        base_dir = path.partition("/output/")[0]
        commits_until_crash[base_dir] = commits_until_crash.get(base_dir, 0) - 1
        if commits_until_crash[base_dir] == 0:
            raise OSError("the machine is gone")

    def assert_recovers(crash_after):
        job = LiveJob(spark, name, source_dir, tmp_path / str(crash_after))
        for batch_index in range(3):
            job.land(**{table: rows[batch_index::3] for table, rows in tables.items()})
            if batch_index == 1:
                commits_until_crash[str(job.folder)] = crash_after
                with pytest.raises(
                    StreamingQueryException, match="the machine is gone"
                ):
                    job.run()
            else:
                result_df = job.run()
        assert_matches_sql(result_df, source_dir, expected_sql)

    monkeypatch.setattr(files, "create_text", commit_then_crash)
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_recovers, range(1, commits_per_batch + 1)))


def test_late_transfer_merges_two_sessions(spark, empty_dir, tmp_path):
    job = LiveJob(spark, "stream_sender_sessions", empty_dir, tmp_path)
    times = {
        "a": utc_time("19 23:00"),
        "b": utc_time("19 23:30"),
        "c": utc_time("20 00:30"),
    }
    job.land(
        stargate_feed=[
            make_delivery(transfer_id, block_timestamp=event_time)
            for transfer_id, event_time in times.items()
        ]
    )
    assert values(job.run(), "session_start", "transfers") == [
        (times["a"], 2),
        (times["c"], 1),
    ]
    job.land(
        layerzero_feed=[make_delivery("late", "30", block_timestamp=utc_time("20"))]
    )
    assert values(job.run(), "session_start", "session_end", "transfers") == [
        (times["a"], times["c"], 4)
    ]


def test_transfer_id_is_counted_once_per_session(spark, empty_dir, tmp_path):
    job = LiveJob(spark, "stream_sender_sessions", empty_dir, tmp_path)
    for times, expected_counts in [
        (["20 01:00", "20 02:00"], [1, 1]),
        (["20 02:10"], [1, 1]),
        (["20 01:30"], [1]),
    ]:
        job.land(
            stargate_feed=[
                make_delivery("moved", time, block_timestamp=utc_time(time))
                for time in times
            ]
        )
        assert values(job.run(), "transfers", "chains") == [
            (count, 1) for count in expected_counts
        ]


def test_new_stream_upserts_transfers_written_by_replay(spark, sources_with, tmp_path):
    job = LiveJob(
        spark,
        "stream_bridge_upsert",
        sources_with(stargate_feed=[make_delivery("moved")]),
        tmp_path,
    )
    JOBS[job.name](
        spark,
        job.source_dir,
        f"{tmp_path}/output",
        stream=StreamSettings(replay_batches=1),
    )
    job.land(
        stargate_feed=[make_delivery("moved", "25", block_timestamp=utc_time("23"))]
    )
    assert values(job.run(), "_id", "block_timestamp") == [("moved", utc_time("23"))]


def test_monitor_counts_backlog_split_into_out_of_order_batches(
    spark, empty_dir, tmp_path
):
    job = LiveJob(spark, "stream_feed_monitor", empty_dir, tmp_path)
    original_conf = spark.conf.getAll
    for day in ("30", "25", "20", "16"):
        job.land(
            stargate_feed=[make_delivery(day, day)],
            layerzero_feed=[make_delivery(day, day)],
        )
    assert values(job.run(batch_bytes=1), "deliveries") == [(1,)] * 8
    assert spark.conf.getAll == original_conf


def test_malformed_block_responses_are_quarantined_once(spark, empty_dir, tmp_path):
    job = LiveJob(spark, "stream_block_ingest", empty_dir, tmp_path)
    for _ in range(2):
        job.land(
            raw_blocks=[
                make_rpc_response({"hash": "0xAB"}),
                make_rpc_response(None, "2023-10-26", data="made-up noise"),
            ]
        )
        assert values(job.run(), "attempts", "failed_attempts", "block_hash") == [
            (2, 1, "0xab")
        ]
    assert values(
        Sources(spark, f"{tmp_path}/output").read("block_quarantine"), "data"
    ) == [("made-up noise",)]


def test_monitor_waits_for_lagging_feed(spark, empty_dir, tmp_path):
    job = LiveJob(spark, "stream_feed_monitor", empty_dir, tmp_path)
    job.land(
        stargate_feed=[make_delivery("ahead", "30")],
        layerzero_feed=[make_delivery("behind")],
    )
    job.run()
    job.land(layerzero_feed=[make_delivery("catching up", "20 11:30")])
    counts = values(job.run(), "feed", "deliveries", "late_deliveries")
    assert counts == [("layerzero_feed", 2, 0), ("stargate_feed", 1, 1)]


@pytest.mark.parametrize(
    "wrong",
    [{"inbox_dir": "in"}, {"every": timedelta(minutes=1)}, {"replay_batches": 0}],
)
def test_invalid_stream_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        StreamSettings(**wrong)
