"""Incremental sessionization of each wallet's transfers.

Sessions are stored as aggregates that new transfers extend, so a continuously active wallet's history is not rescanned.
Transfers are recounted only when a late transfer merges two sessions, since the same id may appear in both.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.functions.time import DAY, dates_around, shift_timestamp, utc_date
from spanledger.operators.joins import join_lookup
from spanledger.operators.sessions import sessionize, with_merged_session_start
from spanledger.plans.bridge.feeds import union_feeds
from spanledger.settings import FEEDS
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_BLOCK_DATE, Layout, Partitioning
from spanledger.sources.table import Table, open_table
from spanledger.sources.workspace import resolve_output_dir, stage
from spanledger.streaming.runner import (
    REPLAY_SETTINGS,
    Inbox,
    StreamSettings,
    run_stream,
)
from spanledger.streaming.whereabouts import (
    foreach_batch_with_dates,
    create_stateful_session,
)

_SESSION_KEY = ("sender", "session_start")
_SESSION_SCHEMA = """sender string, session_start timestamp, session_end timestamp, transfers bigint, chains bigint,
    chain_names array<string>, filed_on date"""

# Sessions are partitioned by end date, and those longer than a day go to the null partition. A transfer can therefore
# only affect the null partition and sessions that end within about a day of it.
_LAYOUT = Layout(Partitioning("end_date", "filed_on"))


def _explode_session_days(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "day", F.explode(F.sequence(utc_date("session_start"), utc_date("session_end")))
    )


def _join_events_to_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Inner-join events to the sessions that contain them, keyed on sender and day to bound the range join."""
    is_in_session = F.col("block_timestamp").between(
        F.col("session_start"), F.col("session_end")
    )
    events_with_day = events.withColumn("day", utc_date("block_timestamp"))
    return join_lookup(
        events_with_day,
        _explode_session_days(sessions),
        ["sender", "day"],
        "inner",
        where=is_in_session,
    )


def update_sessions(
    events: Table, sessions: Table, dates: list[str | None], gap: timedelta
) -> None:
    """Merge unprocessed ``events`` into ``sessions``. ``dates`` must cover every date on which their ids appear."""
    processed_version = sessions.progress or 0
    is_new = F.col("logged_in") > processed_version
    changed_dates = events.changed_since(processed_version)
    new_events = stage(events.read(changed_dates).filter(is_new))
    if sessions.exists:
        stored_sessions = sessions.read(
            [None, *dates_around(events.partitions_of(new_events), gap, gap + DAY)]
        )
    else:
        stored_sessions = events.spark.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_SESSION_SCHEMA}>>"))
        )
    candidates = join_lookup(
        stored_sessions, new_events.select("sender").distinct(), ["sender"], "left_semi"
    )
    new_sessions = sessionize(new_events, ["sender"], "block_timestamp", gap)
    partial_sessions = stage(
        with_merged_session_start(
            candidates.unionByName(new_sessions, allowMissingColumns=True),
            ["sender"],
            gap,
        )
    )

    stored_session_count = F.count("transfers")
    merged_sessions = stage(
        partial_sessions.groupBy("sender", F.col("joint_start").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            (stored_session_count < F.count("*")).alias("has_grown"),
            (stored_session_count > 1).alias("is_joined"),
            F.when(stored_session_count == 1, F.sum("transfers"))
            .otherwise(0)
            .alias("counted"),
            F.flatten(F.collect_set("chain_names")).alias("known_chains"),
        )
        .filter("has_grown")
    )
    recount_dates = Partitioning("date", "day").of(
        _explode_session_days(merged_sessions.filter("is_joined"))
    )
    session_events = _join_events_to_sessions(
        events.read([*dates, *changed_dates, *recount_dates]),
        merged_sessions.drop("known_chains"),
    )
    session_transfers = session_events.groupBy(*_SESSION_KEY, "_id").agg(
        F.min(is_new | F.col("is_joined")).alias("counts"),
        F.collect_set("chain").alias("chains"),
    )
    increments = session_transfers.groupBy(*_SESSION_KEY).agg(
        F.count_if("counts").alias("added"),
        F.flatten(F.collect_set("chains")).alias("added_chains"),
    )
    chain_names = F.array_union("known_chains", "added_chains")
    updated_sessions = merged_sessions.join(increments, list(_SESSION_KEY)).select(
        *_SESSION_KEY,
        "session_end",
        (F.col("counted") + F.col("added")).alias("transfers"),
        F.size(chain_names).cast("bigint").alias("chains"),
        chain_names.alias("chain_names"),
        F.when(
            F.col("session_end") <= shift_timestamp("session_start", DAY),
            utc_date("session_end"),
        ).alias("filed_on"),
    )

    merged_keys = merged_sessions.select(
        "sender", F.col("session_start").alias("joint_start")
    )
    replaced_sessions = partial_sessions.dropna(subset="transfers").join(
        merged_keys, merged_keys.columns, "left_semi"
    )
    affected_partitions = sessions.partitions_of(replaced_sessions)
    existing_sessions = (
        sessions.read(affected_partitions) if sessions.exists else stored_sessions
    )
    unchanged_sessions = join_lookup(
        existing_sessions,
        replaced_sessions.select(*_SESSION_KEY),
        _SESSION_KEY,
        "left_anti",
    )
    sessions.replace(
        affected_partitions,
        unchanged_sessions.unionByName(updated_sessions),
        progress=events.version,
    )


def track_sessions(
    inbox: Inbox, events: Table, sessions: Table, gap: timedelta
) -> DataStreamWriter:
    """Append sender activity to ``events`` and update ``sessions``, including those that are still open."""

    def process_batch(
        batch_df: DataFrame, dates: list[str | None], stream_id: str
    ) -> None:
        events.replace(
            (),
            batch_df.distinct().withColumn("logged_in", F.lit(events.version + 1)),
            stream_id,
        )
        update_sessions(events, sessions, dates, gap)

    sender_events = union_feeds(inbox.read).select(
        F.lower("sender").alias("sender"),
        "block_timestamp",
        "_id",
        F.lower("destination_chain").alias("chain"),
    )
    valid_events = sender_events.dropna(subset=["sender", "block_timestamp"])
    return foreach_batch_with_dates(
        inbox, valid_events, BY_BLOCK_DATE.value(), process_batch, events, sessions
    )


def stream_sender_sessions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    gap: timedelta = timedelta(minutes=30),
    stream: StreamSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Stream both feeds into the ``sender_sessions`` table. Inactivity longer than ``gap`` ends a session."""
    sources = Sources(create_stateful_session(spark), source_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    events = open_table(spark, output_dir, "sender_events", Layout(BY_BLOCK_DATE))
    sessions = open_table(spark, output_dir, "sender_sessions", _LAYOUT)
    run_stream(
        lambda inbox: track_sessions(inbox, events, sessions, gap),
        sources,
        FEEDS,
        stream,
    )
    return sessions.read().drop("chain_names", "filed_on")
