"""Parquet table layouts: partitioning, sort order and Bloom filters for data skipping."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.functions.time import utc_date
from spanledger.session import with_settings

BLOCKS_PER_PARTITION = 250_000

_PARQUET_OPTIONS = {
    # Hashes and addresses are hex strings, which Zstandard compresses by half and Snappy cannot compress at all.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


@dataclass(frozen=True)
class Partitioning:
    """A partition column called ``name``, computed by applying ``derive`` to the ``source`` column."""

    name: str
    source: str
    derive: Callable[[Column], Column] = lambda value: value

    def value(self) -> Column:
        """Return the expression for each row's partition value."""
        return self.derive(F.col(self.source))

    def of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct partition values of ``df``. Only one short string per partition reaches the driver."""
        return [
            value
            for (value,) in df.select(self.value().cast("string")).distinct().collect()
        ]


def partition_by_date(source_col: str, partition_col: str) -> Partitioning:
    """Return a partitioning by the UTC date of a timestamp column."""
    return Partitioning(partition_col, source_col, utc_date)


BY_BLOCK_DATE = partition_by_date("block_timestamp", "block_date")
BY_LOAD_DATE = partition_by_date("_inserted_timestamp", "load_date")
BY_BLOCK_RANGE = Partitioning(
    "block_range", "block_number", lambda n: n - n % BLOCKS_PER_PARTITION
)


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    Attributes:
        partitioning: Splits the table into partition directories, which are also the unit of overwrite.
        sort_by: Sort columns within each file, which make Parquet's min/max statistics selective.
        indexed: Columns with Bloom filters for point lookups.
        writers: Number of hash buckets on the first sort column, so that even a moderately sized partition
            can be written by several tasks.
    """

    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()
    writers: int = 1

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` as Parquet to a new directory using this layout."""
        partition_cols = [self.partitioning.name] if self.partitioning else []
        if self.partitioning:
            writer_bucket = (
                F.pmod(F.xxhash64(self.sort_by[0]), self.writers)
                if self.writers > 1
                else F.lit(0)
            )
            bucketed_df = df.withColumns(
                {partition_cols[0]: self.partitioning.value(), "_writer": writer_bucket}
            )
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            df = bucketed_df.hint("rebalance", *partition_cols, "_writer").drop(
                "_writer"
            )
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in self.indexed
        }
        # Spark's default timestamp encoding has no min/max statistics, and no write option changes it.
        df = with_settings(
            df, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        )
        df.write.options(**_PARQUET_OPTIONS, **bloom_filter_options).partitionBy(
            *partition_cols
        ).parquet(folder)
