"""Parsing and deduplication of raw JSON-RPC responses, including retries, duplicates, truncated payloads and errors.

A response is usable if its ``data`` is valid JSON and its ``result`` is an object. Deduplication keeps the
latest usable response per request, so a failed retry never replaces an earlier success.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.operators.ranking import first_per_key
from spanledger.operators.sizing import repartition_for_parallelism

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(json_col: Column | str, schema: str) -> Column:
    """Parse a JSON column with ``schema``, returning null unless the entire string is valid JSON."""
    # from_json returns partial results for malformed JSON and ignores anything after the first value. Wrapping
    # the string in an array detects both truncated input and trailing content.
    is_valid_json = (
        F.json_array_length(F.concat(F.lit("["), json_col, F.lit(",0]"))) == 2
    )
    return F.when(is_valid_json, F.from_json(json_col, schema, _STRICT_JSON_OPTIONS))


def parse_result(result_type: str) -> Column:
    """Extract ``result`` from ``data``, returning null if the JSON is invalid or has no result of ``result_type``."""
    return parse_strict_json("data", f"result {result_type}")["result"]


def parse_responses(raw_df: DataFrame, result_fields: str) -> DataFrame:
    """Add a ``result`` struct with the given fields (null for unusable responses) and a ``usable`` flag."""
    parsed_df = repartition_for_parallelism(raw_df).withColumn(
        "result", parse_result(f"struct<{result_fields}>")
    )
    return parsed_df.withColumn("usable", F.col("result").isNotNull())


def parse_result_list(field_name: str, element_fields: str) -> Column:
    """Extract the struct array ``field_name`` from a parsed ``result``, returning null if it is missing.

    A single non-object element makes the typed parse return null for the whole array. Only in that case are
    the elements parsed individually, which preserves the valid elements and their positions.
    """
    raw_elements = F.from_json("data", f"result struct<{field_name} array<string>>")[
        "result"
    ][field_name]
    return F.coalesce(
        F.col("result")[field_name],
        F.transform(raw_elements, lambda element: F.from_json(element, element_fields)),
    )


def get_latest_usable_responses(
    responses_df: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return the latest usable response for each request."""
    # If applied first, the filter would be pushed down below the parse, so every response would be parsed twice.
    latest_df = first_per_key(
        responses_df, request_keys, [F.desc("usable"), F.desc("_inserted_timestamp")]
    )
    return latest_df.filter("usable").drop("usable")


def get_latest_load_times(*raw_dfs: DataFrame) -> DataFrame:
    """Return the latest load time per ``block_number`` across all inputs, in the ``landed`` column."""
    responses_df = reduce(
        DataFrame.union,
        (df.select("block_number", "_inserted_timestamp") for df in raw_dfs),
    )
    return responses_df.groupBy("block_number").agg(
        F.max("_inserted_timestamp").alias("landed")
    )
