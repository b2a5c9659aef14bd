"""Decode token metadata from responses to ``name()``, ``symbol()`` and ``decimals()`` contract calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.abi import (
    read_hex_at,
    read_dynamic_bytes,
    hex_to_utf8,
    add_hex_prefix,
)
from spanledger.functions.hexadecimal import hex_to_integer, is_hex_bytes, is_word
from spanledger.operators.sizing import repartition_for_parallelism
from spanledger.sources.catalog import Sources
from spanledger.sources.layout import Layout
from spanledger.sources.rpc import parse_result
from spanledger.sources.table import save_table

# The selectors of the ERC-20 functions name(), symbol() and decimals().
SELECTORS = {
    "token_name": "0x06fdde03",
    "token_symbol": "0x95d89b41",
    "token_decimals": "0x313ce567",
}


def _decode_string_result(result: Column) -> Column:
    """Decode an ABI string, or the zero-padded ``bytes32`` that older contracts return."""
    bytes32_text = F.rtrim(hex_to_utf8(read_hex_at(result, 0)), F.lit("\0"))
    return F.when(is_word(result), bytes32_text).otherwise(
        hex_to_utf8(read_dynamic_bytes(result, 0))
    )


def decode_token_metadata(reads: DataFrame) -> DataFrame:
    """Return one row per queried contract, in the ``token_contracts`` schema.

    Each value comes from the latest decodable response, so a failed retry never overwrites it.
    ``_inserted_timestamp`` is that of the contract's latest decodable response; heal passes use it to detect updates.
    """
    result = F.col("result")
    selector = F.lower("function_selector")
    inserted_at = F.col("_inserted_timestamp")
    decoders = {
        "token_name": _decode_string_result(result),
        "token_symbol": _decode_string_result(result),
        "token_decimals": hex_to_integer(add_hex_prefix(read_hex_at(result, 0)), "int"),
    }
    values = {
        name: F.when((selector == SELECTORS[name]) & is_hex_bytes(result), value)
        for name, value in decoders.items()
    }
    responses = (
        repartition_for_parallelism(reads)
        .dropna(subset="contract_address")
        .withColumn("result", F.lower(parse_result("string")))
    )
    value_timestamps = {
        name: F.when(F.col(name).isNotNull(), inserted_at) for name in values
    }
    by_contract = responses.withColumns(values).groupBy(
        F.lower("contract_address").alias("contract_address")
    )
    return by_contract.agg(
        *(
            F.max(F.struct(timestamp, name))[name].alias(name)
            for name, timestamp in value_timestamps.items()
        ),
        F.coalesce(
            F.max(F.coalesce(*value_timestamps.values())), F.min(inserted_at)
        ).alias("_inserted_timestamp"),
    )


def build_token_contracts(reads: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the output of ``decode_token_metadata`` to the ``token_contracts`` table and return it."""
    return save_table(
        decode_token_metadata(reads),
        output_dir,
        "token_contracts",
        Layout(sort_by=("contract_address",)),
    )


def token_read_decode(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the contract call responses in ``raw_token_reads`` into the ``token_contracts`` table."""
    return build_token_contracts(
        Sources(spark, source_dir).read("raw_token_reads"), output_dir
    )
