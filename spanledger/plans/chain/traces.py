"""The traces table, with one row per call in each transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.call_tree import flatten_calls
from spanledger.functions.hexadecimal import hex_to_decimal
from spanledger.operators.sizing import repartition_for_parallelism
from spanledger.plans.chain.blocks import TX_KEY
from spanledger.plans.chain.parsed import ParsedTable
from spanledger.sources.catalog import Sources
from spanledger.sources.rpc import get_latest_usable_responses

CREATION_TYPES = ("CREATE", "CREATE2")


def traces(raw_traces: DataFrame) -> DataFrame:
    """Flatten each transaction's latest usable trace into one row per call, at any depth.

    A failed call reverts all of its subcalls, so ``trace_succeeded`` is false for them too.
    """
    flattened = repartition_for_parallelism(raw_traces).withColumn(
        "calls", flatten_calls("data")
    )
    responses = flattened.withColumn("usable", F.col("calls").isNotNull())
    calls = get_latest_usable_responses(responses, TX_KEY).select(
        *TX_KEY, F.posexplode("calls").alias("trace_index", "call")
    )
    call = F.col("call")
    return calls.select(
        *TX_KEY,
        F.when(call["depth"] == 0, "ORIGIN")
        .otherwise(call["path"])
        .alias("trace_address"),
        "trace_index",
        call["depth"].alias("depth"),
        call["sub_calls"].alias("sub_traces"),
        call["type"].alias("call_type"),
        F.lower(call["from"]).alias("from_address"),
        F.lower(call["to"]).alias("to_address"),
        hex_to_decimal(F.coalesce(call["value"], F.lit("0x0"))).alias("value_raw"),
        call["error"].alias("error_reason"),
        call["succeeded"].alias("trace_succeeded"),
    )


TRACES = ParsedTable("traces", ("raw_traces",), traces)


def core_traces(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each transaction's call tree into the ``traces`` table."""
    return TRACES.build(Sources(spark, source_dir), output_dir)
