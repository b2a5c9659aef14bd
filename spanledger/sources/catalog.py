"""Catalog for resolving and reading tables by name."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.functions.time import DAY, day_start, shift_timestamp
from spanledger.sources import files
from spanledger.sources.layout import BY_BLOCK_DATE, Layout
from spanledger.sources.schemas import SCHEMAS
from spanledger.sources.table import Table


@dataclass(frozen=True)
class Sources:
    """Catalog of the tables under ``root``.

    A job output table at ``<root>/<name>`` takes precedence over a source Parquet file or directory at
    ``<root>/<name>.parquet``, so jobs can be chained by sharing one directory for input and output.
    If ``environment`` is set, lookups try ``<root>/<environment>`` first and fall back to ``root``.
    """

    spark: SparkSession
    root: str
    environment: str | None = None

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._find(name) is not None

    def read(self, name: str) -> DataFrame:
        """Read a table, using the declared schema for source Parquet and the stored schema for job output."""
        source = self._require(name)
        return (
            source.read()
            if isinstance(source, Table)
            else self.spark.read.schema(SCHEMAS[name]).parquet(source)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema instead of the declared one."""
        source = self._require(name)
        return (
            source.read()
            if isinstance(source, Table)
            else self.spark.read.parquet(source)
        )

    def read_dates(self, name: str, dates: Sequence[date | str]) -> DataFrame:
        """Read rows whose ``block_timestamp`` falls on the given UTC dates, pruning date partitions if possible."""
        source = self._require(name)
        if isinstance(source, Table) and source.has_folders_by(BY_BLOCK_DATE):
            return source.read(dates)
        timestamp = F.col(BY_BLOCK_DATE.source)
        day_starts = [day_start(F.lit(day)) for day in sorted(map(str, dates))]
        in_range = (
            (timestamp >= day_starts[0])
            & (timestamp < shift_timestamp(day_starts[-1], DAY))
            if day_starts
            else F.lit(False)
        )
        return self.read(name).filter(
            in_range & BY_BLOCK_DATE.value().cast("string").isin(*map(str, dates))
        )

    def scan(self, name: str) -> DataFrame:
        """Like ``read``, but include a job output table's partition column to allow partition pruning."""
        source = self._require(name)
        return source.scan() if isinstance(source, Table) else self.read(name)

    def written(self, name: str) -> Table | None:
        """Return the ``Table`` if ``name`` resolves to job output, otherwise ``None``."""
        source = self._find(name)
        return source if isinstance(source, Table) else None

    def relation(self, name: str) -> str:
        """Return a table reference for use in a Spark SQL ``FROM`` clause."""
        source = self._require(name)
        return source.relation() if isinstance(source, Table) else f"parquet.`{source}`"

    def _require(self, name: str) -> Table | str:
        if source := self._find(name):
            return source
        raise FileNotFoundError(f"there is no table {name} in {self.root}")

    def _find(self, name: str) -> Table | str | None:
        environment_dirs = (
            [f"{self.root}/{self.environment}"] if self.environment else []
        )
        for folder in (*environment_dirs, self.root):
            if (table := Table(self.spark, f"{folder}/{name}", Layout())).exists:
                return table
            if files.exists(self.spark, parquet_path := f"{folder}/{name}.parquet"):
                return parquet_path
        return None
