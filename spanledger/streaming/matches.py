"""Detection of transactions that are reported by both feeds and would be double-counted."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanledger.functions.hexadecimal import is_word
from spanledger.functions.time import dates_around, floor_time, shift_timestamp
from spanledger.operators.joins import join_lookup, join_many_to_many
from spanledger.operators.sizing import materialize_if_large
from spanledger.operators.upsert import upsert_with_reducer
from spanledger.plans.bridge.feeds import DELIVERY_KEY, feed_priority, union_feeds
from spanledger.settings import FEEDS
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_LOAD_DATE, Layout, partition_by_date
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

_PAIR_KEY = ("layerzero_id", "stargate_id")

_ANY_FUNDS = ""


def _filter_shared_transactions(deliveries: DataFrame) -> DataFrame:
    transactions = deliveries.groupBy("tx_hash").agg(
        (F.min(feed_priority()) < F.max(feed_priority())).alias("shared")
    )
    return join_lookup(
        deliveries,
        materialize_if_large(transactions.filter("shared")),
        ["tx_hash"],
        "left_semi",
    )


def _aggregate_load_times(deliveries: DataFrame, within: timedelta) -> DataFrame:
    """Return the first and last load time per id and time bucket, both across all versions and per ``funds`` value.

    The bucket width equals the match tolerance, so these two timestamps determine every match regardless of how many
    versions fall between them.
    """
    funds = F.concat(
        F.col("amount_unadj").cast("string"), F.lit(" of "), "token_address"
    )
    bucketed = deliveries.withColumn("slot", floor_time("_inserted_timestamp", within))
    return (
        bucketed.withColumn(
            "funds", F.explode(F.array_compact(F.array(F.lit(_ANY_FUNDS), funds)))
        )
        .groupBy("tx_hash", "funds", "slot", "feed", "_id")
        .agg(
            F.min("_inserted_timestamp").alias("_first"),
            F.max("_inserted_timestamp").alias("_last"),
        )
    )


def find_cross_feed_matches(deliveries: DataFrame, within: timedelta) -> DataFrame:
    """Return the id pairs for which both feeds delivered the same transaction at most ``within`` apart.

    Only ids in the same or adjacent time buckets are joined, so the cost scales with the number of matches.
    """
    load_times = materialize_if_large(
        _aggregate_load_times(_filter_shared_transactions(deliveries), within)
    )
    join_keys = ("tx_hash", "funds", "slot")

    def select_feed(protocol: str) -> DataFrame:
        feed_rows = load_times.filter(F.col("feed") == f"{protocol}_feed")
        return feed_rows.drop("feed").withColumnsRenamed(
            {name: protocol + name for name in ("_id", "_first", "_last")}
        )

    candidate_bucket = F.explode(
        F.array(*(shift_timestamp("slot", within * offset) for offset in (-1, 0, 1)))
    )
    matched_at = F.greatest("layerzero_first", "stargate_first")
    is_within_tolerance = matched_at <= shift_timestamp(
        F.least("layerzero_last", "stargate_last"), within
    )
    matches = join_many_to_many(
        select_feed("layerzero").withColumn("slot", candidate_bucket),
        select_feed("stargate"),
        join_keys,
        is_within_tolerance,
    )
    return _deduplicate_matches(
        matches.withColumns(
            {"matched_at": matched_at, "same_funds": F.col("funds") != _ANY_FUNDS}
        )
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_PAIR_KEY).agg(
        F.min("matched_at").alias("matched_at"), F.max("same_funds").alias("same_funds")
    )


def match_feeds(
    inbox: Inbox, history: Table, matches: Table, within: timedelta
) -> DataStreamWriter:
    """Upsert the results of ``find_cross_feed_matches`` into ``matches``.

    Each batch is compared only with ``history`` rows that share a transaction and have a nearby load date. An existing
    match falls at most ``within`` after an earlier delivery of the batch's id, so the upsert scans only those dates.
    """

    def process_batch(
        batch_df: DataFrame, dates: list[str | None], stream_id: str
    ) -> None:
        history.replace((), batch_df.distinct(), stream_id)
        in_range = history.read(
            dates_around(history.partitions_of(batch_df), within, within)
        )
        candidates = materialize_if_large(
            join_lookup(
                in_range,
                batch_df.select("tx_hash").distinct(),
                ["tx_hash"],
                "left_semi",
            )
        )
        pairs = stage(find_cross_feed_matches(candidates, within))
        batch_ids = batch_df.select("_id").distinct()
        batch_matches = reduce(
            DataFrame.union,
            (
                join_lookup(pairs, batch_ids.toDF(id_col), [id_col], "left_semi")
                for id_col in _PAIR_KEY
            ),
        )
        upsert_with_reducer(
            matches,
            batch_matches,
            _PAIR_KEY,
            _deduplicate_matches,
            within=dates_around(dates, timedelta(0), within),
        )

    deliveries = union_feeds(inbox.read).select(
        *DELIVERY_KEY, "tx_hash", "token_address", "amount_unadj"
    )
    valid_deliveries = deliveries.filter(is_word(F.col("tx_hash")))
    return foreach_batch_with_dates(
        inbox, valid_deliveries, BY_LOAD_DATE.value(), process_batch, history, matches
    )


def stream_cross_feed_match(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    within: timedelta = timedelta(hours=4),
    stream: StreamSettings = REPLAY_SETTINGS,
) -> DataFrame:
    """Stream both feeds and record transactions that would be double-counted in the ``cross_feed_matches`` table."""
    sources = Sources(create_stateful_session(spark), source_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    history = open_table(spark, output_dir, "cross_feed_seen", Layout(BY_LOAD_DATE))
    matches = open_table(
        spark,
        output_dir,
        "cross_feed_matches",
        Layout(partition_by_date("matched_at", "match_date")),
    )
    run_stream(
        lambda inbox: match_feeds(inbox, history, matches, within),
        sources,
        FEEDS,
        stream,
    )
    return matches.read()
