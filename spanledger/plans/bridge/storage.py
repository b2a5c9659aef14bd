"""Columns, keys, storage layout and accessors for the bridge activity table."""

from spanledger.sources.catalog import Sources
from spanledger.sources.layout import BY_BLOCK_DATE, Layout
from spanledger.sources.table import Table, open_table

TABLE_NAME = "bridge_activity"

# Transfer event columns provided by the feeds, in table order.
EVENT_COLUMNS = (
    "block_number",
    "block_timestamp",
    "origin_from_address",
    "origin_to_address",
    "origin_function_signature",
    "tx_hash",
    "event_index",
    "bridge_address",
    "event_name",
    "platform",
    "version",
    "sender",
    "receiver",
    "destination_chain_receiver",
    "destination_chain_id",
    "destination_chain",
    "token_address",
)

# Identifies a single version of a transfer.
ROW_KEY = ("_id", "_inserted_timestamp")

# All stored columns except the surrogate key and the audit columns.
TRANSFER_COLUMNS = (
    *EVENT_COLUMNS,
    "token_symbol",
    "token_decimals",
    "amount_unadj",
    "amount",
    "amount_usd",
    "token_is_verified",
    *ROW_KEY,
)

# Each block group is replaced in full, so transfers removed from a feed are also deleted from the table.
BLOCK_GROUP_KEY = ("block_number", "platform", "version")

# Low-cardinality columns, such as chain and symbol, need no Bloom filter because Parquet dictionary filtering
# already provides data skipping.
LAYOUT = Layout(
    BY_BLOCK_DATE,
    sort_by=("platform", "block_number"),
    indexed=(
        "tx_hash",
        "origin_from_address",
        "origin_to_address",
        "bridge_address",
        "sender",
        "receiver",
        "destination_chain_receiver",
        "token_address",
    ),
)


def get_activity_table(sources: Sources, output_dir: str | None) -> Table:
    """Return the bridge activity table in ``output_dir``. The table may not exist yet."""
    return open_table(sources.spark, output_dir, TABLE_NAME, LAYOUT)


def get_or_seed_activity_table(sources: Sources, output_dir: str | None) -> Table:
    """Return the bridge activity table, seeding it on first use from historical source data, if available."""
    table = get_activity_table(sources, output_dir)
    if not table.exists and sources.has(TABLE_NAME):
        table.overwrite(sources.read_as_stored(TABLE_NAME))
    return table
