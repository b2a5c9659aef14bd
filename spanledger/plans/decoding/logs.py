"""Decode event logs into named events with typed fields."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.abi import decode_fields
from spanledger.functions.event_layouts import event_layout
from spanledger.functions.hexadecimal import is_hex_bytes, is_word
from spanledger.operators.joins import join_lookup
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.chain.logs import EVENT_LOGS, LOG_KEY, TOPICS
from spanledger.plans.chain.parsed import CHAIN_LAYOUT
from spanledger.plans.decoding.contract_events import build_contract_events
from spanledger.plans.decoding.events import STANDARD_EVENTS
from spanledger.sources.catalog import Sources
from spanledger.sources.table import save_table
from spanledger.sources.workspace import resolve_output_dir, scratch_folder, stage

# Events with the same signature hash can index different parameters, e.g. ERC-20 and ERC-721 transfers.
_EVENT_MATCH_KEY = ("topic_0", "topic_count")


def _select_contract_events(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Select the preferred ``event`` per emitting contract and match key. ``rivals`` counts the other candidates."""
    emitters = materialize_if_large(logs.select("contract_address").distinct())
    emitter_events = materialize_if_large(
        join_lookup(events, emitters, ["contract_address"], "left_semi")
    )
    layouts = (
        emitter_events.select("description")
        .distinct()
        .withColumn("laid_out", event_layout("description"))
    )
    candidates = join_lookup(
        emitter_events, materialize_if_large(layouts.dropna()), ["description"], "inner"
    )
    event = F.struct("abi_source", "laid_out.event_name", "laid_out.layout")
    by_key = candidates.groupBy(
        "contract_address",
        *(F.col("laid_out")[name].alias(name) for name in _EVENT_MATCH_KEY),
    )
    return by_key.agg(
        F.min_by(event, "preference").alias("event"), (F.count("*") - 1).alias("rivals")
    )


def _build_standard_events(spark: SparkSession) -> DataFrame:
    entries = F.explode(
        F.lit([json.dumps(event.description()) for event in STANDARD_EVENTS])
    )
    layouts = (
        spark.range(0, 1, 1, 1)
        .select(entries.alias("entry"))
        .select(event_layout("entry").alias("event"))
    )
    standard_event = F.struct(
        F.lit("standard").alias("abi_source"), "event_name", "layout"
    )
    return layouts.select("event.*").select(
        *_EVENT_MATCH_KEY, standard_event.alias("standard")
    )


def _with_matched_event(logs: DataFrame, events: DataFrame) -> DataFrame:
    """Add each log's matching ``event``, preferring the contract's own, then standard, then anonymous events."""
    abi_events = stage(_select_contract_events(logs, events))
    named = abi_events.select(
        "contract_address", *_EVENT_MATCH_KEY, F.col("event").alias("own")
    )
    anonymous = (
        abi_events.filter(F.col("topic_0").isNull())
        .drop("topic_0")
        .withColumnRenamed("event", "anonymous")
    )
    matched = join_lookup(logs, named, ["contract_address", *_EVENT_MATCH_KEY])
    matched = join_lookup(
        matched, _build_standard_events(logs.sparkSession), _EVENT_MATCH_KEY, like=logs
    )
    matched = join_lookup(
        matched,
        materialize_if_large(anonymous),
        ["contract_address", "topic_count"],
        like=logs,
    )
    is_anonymous = (
        F.coalesce("own", "standard").isNull() & F.col("anonymous").isNotNull()
    )
    event = F.coalesce(
        "own", "standard", F.when(F.col("rivals") == 0, F.col("anonymous"))
    )
    return matched.withColumns({"event": event, "is_anonymous": is_anonymous})


def decode_logs(log_table: DataFrame, events: DataFrame) -> DataFrame:
    """Decode each log's ``event_name`` and ``fields``, indexed fields first. See ``decode_fields`` for value formats.

    ``events`` is the output of ``resolve_contract_events``. ``status`` is "decoded" on success, "unknown" if no ABI
    defines the event, "malformed" if the log is missing fields, or "anonymous" if only anonymous events match.
    Anonymous logs are decoded on a best-effort basis, and only when there is exactly one candidate.
    ``log_table`` is scanned twice, so it should be a materialized table.
    """
    logs = log_table.withColumn(
        "topic_count", F.array_size(F.array_compact(F.array(*TOPICS)))
    )
    matched = _with_matched_event(logs, events)
    topics = F.array(*(F.when(is_word(F.col(name)), F.col(name)) for name in TOPICS))
    validated = matched.withColumns(
        {"topics": topics, "data": F.when(is_hex_bytes(F.col("data")), F.col("data"))}
    )
    decoded = validated.withColumn(
        "fields", decode_fields(F.col("event.layout"), F.col("topics"), F.col("data"))
    )
    is_complete = F.forall("fields", lambda field: field["value"].isNotNull())
    status = (
        F.when(F.col("is_anonymous"), "anonymous")
        .when(is_complete, "decoded")
        .when(~is_complete, "malformed")
    )
    return decoded.select(
        *LOG_KEY,
        "block_timestamp",
        "tx_hash",
        "event_index",
        "contract_address",
        "topic_0",
        "event_removed",
        status.otherwise("unknown").alias("status"),
        "event.abi_source",
        "event.event_name",
        "fields",
    )


def decoded_event_logs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode all event logs using contract and implementation ABIs, falling back to standard events."""
    sources = Sources(spark, source_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    with scratch_folder(spark):
        logs = EVENT_LOGS.read(sources)
        log_table = logs if sources.written(EVENT_LOGS.name) else stage(logs)
        decoded = decode_logs(log_table, build_contract_events(sources, output_dir))
        return save_table(decoded, output_dir, "decoded_event_logs", CHAIN_LAYOUT)
