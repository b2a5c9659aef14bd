"""Decode bridge protocol event logs into the transfer feeds.

Stargate runs on LayerZero, so both report a transfer with the same two events in one transaction. The bridge
contract emits the sender and amount. The messaging endpoint emits the packet, whose message contains the receiver.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanledger.functions.abi import read_hex_at, add_hex_prefix
from spanledger.functions.hexadecimal import (
    ZERO_ADDRESS,
    hex_to_decimal,
    hex_to_integer,
    word_to_address,
)
from spanledger.operators.joins import join_lookup
from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import materialize_if_large
from spanledger.plans.bridge.feeds import union_feeds
from spanledger.plans.bridge.storage import EVENT_COLUMNS
from spanledger.plans.chain.blocks import TX_KEY
from spanledger.plans.chain.logs import read_logs_without_timestamps
from spanledger.plans.chain.transactions import TRANSACTIONS, parse_block_transactions
from spanledger.plans.decoding.events import Event
from spanledger.settings import FEEDS
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout, partition_by_date
from spanledger.sources.rpc import get_latest_load_times
from spanledger.sources.table import save_table
from spanledger.sources.workspace import resolve_output_dir, scratch_folder, stage

TOKENS_SENT = Event(
    "OFTSent(bytes32 indexed guid, uint32 dstEid, address indexed fromAddress,"
    " uint256 amountSentLD, uint256 amountReceivedLD)"
)
PACKET_SENT = Event(
    "PacketSent(bytes encodedPayload, bytes options, address sendLibrary)"
)

# Byte offsets of the GUID and the message within a packet.
GUID_PLACE, MESSAGE_PLACE = 81, 113

# A plain OFT message starts with the receiver. Stargate prefixes it with a message type and an asset ID.
STARGATE_HEADER_BYTES = 3

# Partition by load date because downstream loads filter the feeds by load time.
FEED_LAYOUT = Layout(
    partition_by_date("inserted_timestamp", "load_date"), sort_by=("block_number",)
)


def _extract_send_events(logs: DataFrame, bridge_contracts: DataFrame) -> DataFrame:
    """Extract send events from known bridge contracts only, since any contract can emit the same signature."""
    events = logs.filter(TOKENS_SENT.emitted()).select(
        *TX_KEY,
        "tx_hash",
        "event_index",
        F.col("contract_address").alias("bridge_address"),
        TOKENS_SENT.word("guid").alias("guid"),
        TOKENS_SENT.address("fromAddress").alias("sender"),
        hex_to_integer(TOKENS_SENT.word("dstEid")).alias("destination_chain_id"),
        hex_to_decimal(TOKENS_SENT.word("amountSentLD")).alias("amount_unadj"),
        # A log without a transaction hash or event index is still a transfer, so fall back to a positional ID.
        F.coalesce(
            F.concat("tx_hash", F.lit("-"), F.col("event_index").cast("string")),
            F.concat_ws("-", *TX_KEY, "log_position"),
        ).alias("_log_id"),
    )
    normalized_addresses = {
        name: F.lower(name)
        for name in ("bridge_address", "token_address", "endpoint_address")
    }
    known_bridges = first_per_key(
        bridge_contracts.withColumns(normalized_addresses),
        ["bridge_address"],
        bridge_contracts.columns,
    )
    return join_lookup(events, known_bridges, ["bridge_address"], "inner")


def _extract_packets(logs: DataFrame) -> DataFrame:
    packet = F.col("packet")
    # The explode blocks predicate pushdown, so the join's filter on the GUID does not decode the packet again.
    decoded_packet = F.explode(F.array(PACKET_SENT.content("encodedPayload")))
    packet_logs = logs.filter(PACKET_SENT.emitted()).withColumn(
        "packet", decoded_packet
    )
    packets = packet_logs.select(
        *TX_KEY,
        F.col("contract_address").alias("endpoint_address"),
        add_hex_prefix(read_hex_at(packet, GUID_PLACE)).alias("guid"),
        add_hex_prefix(F.substr(packet, F.lit(2 * MESSAGE_PLACE + 3))).alias("payload"),
    )
    return first_per_key(packets, [*TX_KEY, "endpoint_address", "guid"], ["payload"])


def _destination_receiver() -> Column:
    """Extract the 32-byte receiver from the payload, stripping the padding if it is a 20-byte address."""
    word = read_hex_at(
        F.col("payload"),
        F.when(F.col("platform") == "stargate", STARGATE_HEADER_BYTES).otherwise(0),
    )
    return F.when(word.startswith("0" * 24), word_to_address(word)).otherwise(
        add_hex_prefix(word)
    )


def _relay_fee() -> Column:
    """Return the transaction's native value if it is unambiguously this send's fee, otherwise null.

    This requires a single send in the transaction, a direct call to the bridge, and a non-native token.
    """
    is_only_send = F.count("*").over(Window.partitionBy(*TX_KEY, "tx_hash")) == 1
    is_direct_call = F.col("origin_to_address") == F.col("bridge_address")
    return F.when(
        is_only_send & is_direct_call & (F.col("token_address") != ZERO_ADDRESS),
        F.col("tx_value"),
    )


def decode_bridge_transfers(
    logs: DataFrame,
    block_txs: DataFrame,
    bridge_contracts: DataFrame,
    endpoints: DataFrame,
) -> DataFrame:
    """Return one row per send event from a known bridge contract, with the columns of both feeds.

    ``block_txs`` holds the blocks' transactions. Sends with no matching packet, transaction or destination are
    kept, with nulls in the missing columns.
    """
    origin_txs = block_txs.select(
        *TX_KEY,
        "tx_hash",
        "block_timestamp",
        F.col("from_address").alias("origin_from_address"),
        F.col("to_address").alias("origin_to_address"),
        "origin_function_signature",
        F.col("value_raw").try_cast("bigint").alias("tx_value"),
    )
    endpoints_by_id = endpoints.groupBy(
        F.col("endpoint_id").alias("destination_chain_id")
    )
    chains = endpoints_by_id.agg(F.min("chain").alias("destination_chain"))
    sends = join_lookup(
        _extract_send_events(logs, bridge_contracts), chains, ["destination_chain_id"]
    )
    # Both join keys are scoped to one transaction, whose logs were ingested in a single row.
    sends_with_packets = sends.join(
        _extract_packets(logs), [*TX_KEY, "endpoint_address", "guid"], "left"
    )
    derived_columns = {
        "event_name": F.lit(TOKENS_SENT.name),
        "receiver": F.col("bridge_address"),
        "destination_chain_receiver": _destination_receiver(),
        "relay_fee": _relay_fee(),
    }
    transfers = sends_with_packets.join(
        origin_txs, [*TX_KEY, "tx_hash"], "left"
    ).withColumns(derived_columns)
    return transfers.select(
        *EVENT_COLUMNS, "amount_unadj", "_log_id", "payload", "relay_fee"
    )


def select_feed_rows(transfers: DataFrame, feed: str) -> DataFrame:
    """Filter decoded transfers, which must include ``inserted_timestamp``, to one feed and apply its schema."""
    is_stargate = F.col("platform").eqNullSafe("stargate")
    common_columns = (*EVENT_COLUMNS, "amount_unadj", "_log_id", "inserted_timestamp")
    if feed == "stargate_feed":
        chain_id_str = F.col("destination_chain_id").cast("string")
        return (
            transfers.filter(is_stargate)
            .withColumn("destination_chain_id", chain_id_str)
            .select(*common_columns, "relay_fee")
        )
    return transfers.filter(~is_stargate).select(*common_columns, "payload")


def build_feeds(
    sources: Sources,
    logs: DataFrame,
    bridge_contracts: DataFrame,
    endpoints: DataFrame,
    output_dir: str | None,
) -> DataFrame:
    """Write the ``layerzero_feed`` and ``stargate_feed`` tables and return their union.

    A row's load time is the ingestion time of its block's latest response. Decoding again therefore preserves the
    timestamps of unchanged rows, and the next incremental load reads only blocks that changed.
    """
    output_dir, raw_blocks = resolve_output_dir(
        sources.spark, output_dir
    ), sources.read("raw_blocks")
    block_txs = (
        TRANSACTIONS.read(sources)
        if sources.written(TRANSACTIONS.name)
        else parse_block_transactions(raw_blocks)
    )
    load_times = get_latest_load_times(
        raw_blocks, sources.read("raw_receipts")
    ).withColumnRenamed("landed", "inserted_timestamp")
    with scratch_folder(sources.spark):
        events = materialize_if_large(
            logs.filter(F.col("topic_0").isin(TOKENS_SENT.topic, PACKET_SENT.topic))
        )
        transfers = decode_bridge_transfers(
            events, block_txs, bridge_contracts, endpoints
        )
        staged_transfers = stage(
            join_lookup(
                transfers,
                materialize_if_large(load_times),
                ["block_number"],
                like=events,
            )
        )
        feeds = {
            feed: save_table(
                select_feed_rows(staged_transfers, feed), output_dir, feed, FEED_LAYOUT
            )
            for feed in FEEDS
        }
    return union_feeds(feeds.get)


def bridge_feed_decode(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode events from ``bridge_contracts`` into both feeds, looking up chain names in ``bridge_endpoints``."""
    sources = Sources(spark, source_dir)
    lookup_tables = sources.read("bridge_contracts"), sources.read("bridge_endpoints")
    return build_feeds(
        sources, read_logs_without_timestamps(sources), *lookup_tables, output_dir
    )
