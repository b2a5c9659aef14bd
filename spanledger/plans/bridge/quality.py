"""Data quality checks for the bridge activity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spanledger.functions.hexadecimal import HEX_PATTERN
from spanledger.operators import checks
from spanledger.plans.bridge.storage import ROW_KEY, TABLE_NAME
from spanledger.settings import DEFAULT_RUN_SETTINGS, RunSettings
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout, Partitioning
from spanledger.sources.table import save_table
from spanledger.sources.workspace import resolve_output_dir

REQUIRED_COLUMNS = (
    "block_number",
    "block_timestamp",
    "origin_function_signature",
    "origin_from_address",
    "tx_hash",
    "bridge_address",
    "destination_chain",
    "destination_chain_receiver",
    "platform",
    "version",
    "sender",
    "receiver",
    "amount_unadj",
    "token_address",
)

HEX_COLUMNS = (
    "origin_from_address",
    "origin_to_address",
    "tx_hash",
    "bridge_address",
    "sender",
    "receiver",
    "token_address",
)

# Transactions on this platform may have a null origin_to_address.
PLATFORM_WITHOUT_TARGET = "stargate"

# Transfers with this version or on these platforms may have null event columns.
VERSION_WITHOUT_EVENT = "v1-native"
PLATFORMS_WITHOUT_EVENT = ("wormhole", "meson")

FAILURES_TABLE = f"{TABLE_NAME}_failures"
REPORT_TABLE = f"{TABLE_NAME}_checks"

# Partition by check name (e.g. "hex.sender") so each check's failures can be read independently.
FAILURES_LAYOUT = Layout(Partitioning("check", "check_name"))


def build_activity_checks(settings: RunSettings) -> list[checks.Check]:
    """Build the data quality checks for the activity table."""
    is_event_optional = (F.col("version") == VERSION_WITHOUT_EVENT) | F.col(
        "platform"
    ).isin(*PLATFORMS_WITHOUT_EVENT)
    return [
        checks.unique("_id"),
        *(checks.not_null(column) for column in REQUIRED_COLUMNS),
        checks.not_null(
            "origin_to_address", unless=F.col("platform") == PLATFORM_WITHOUT_TARGET
        ),
        checks.not_null("event_index", unless=is_event_optional),
        checks.not_null("event_name", unless=is_event_optional),
        *(checks.matches("hex", column, HEX_PATTERN) for column in HEX_COLUMNS),
        checks.has_type("amount_unadj", NumericType),
        checks.has_recent(
            "_inserted_timestamp", settings.run_time - settings.freshness
        ),
    ]


def record_failures(
    stored_df: DataFrame, output_dir: str | None, settings: RunSettings
) -> DataFrame:
    """Overwrite the failures table with each check's failing rows and return the persisted rows."""
    failures_df = checks.find_failing_rows(
        stored_df, build_activity_checks(settings), [*ROW_KEY, "platform"]
    )
    named_failures_df = failures_df.withColumn(
        "check_name", F.concat_ws(".", "rule", "column_name")
    )
    return save_table(
        named_failures_df, output_dir, FAILURES_TABLE, FAILURES_LAYOUT
    ).drop("check_name")


def run_checks(
    stored_df: DataFrame, output_dir: str, settings: RunSettings
) -> DataFrame:
    """Run all checks, store both the failing rows and the report, and return the report."""
    failures_df = record_failures(stored_df, output_dir, settings)
    report_df = checks.summarize(
        stored_df, build_activity_checks(settings), failures_df
    )
    return save_table(report_df, output_dir, REPORT_TABLE, Layout())


def bridge_quality_failures(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each row that fails validation, once per failed check."""
    return record_failures(
        Sources(spark, source_dir).read_as_stored(TABLE_NAME),
        output_dir,
        DEFAULT_RUN_SETTINGS,
    )


def bridge_quality_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
) -> DataFrame:
    """Run all data quality checks on the activity table and report the failure count for each."""
    # Read without a declared schema, which would hide type mismatches from the type check.
    stored_df = Sources(spark, source_dir).read_as_stored(TABLE_NAME)
    return run_checks(stored_df, resolve_output_dir(spark, output_dir), settings)
