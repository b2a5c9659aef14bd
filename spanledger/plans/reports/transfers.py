"""Deduplicated transfers used as input to the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanledger.functions.money import valid_usd_or_null
from spanledger.operators.ranking import latest_per_key


def get_current_transfers(activity: DataFrame) -> DataFrame:
    """Return the latest version of each transfer, with its USD value as ``usd`` (null if invalid)."""
    return latest_per_key(activity, "_id").withColumn("usd", valid_usd_or_null())


def get_dated_transfers(activity: DataFrame) -> DataFrame:
    """Return the rows from ``get_current_transfers`` that have a block timestamp."""
    return get_current_transfers(activity).filter(F.col("block_timestamp").isNotNull())
