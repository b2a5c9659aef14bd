"""Versioned, partitioned Parquet tables with atomic commits.

Spark's built-in overwrite modes delete old data before adding new data, so a job that fails midway corrupts
the table. They also cannot empty a partition. Instead, each write here goes to a new directory and is then
committed by creating a small manifest file that lists the partition directories in that table version::

    <table>/data/write=<id>/<partition column>=<value>/*.parquet
    <table>/versions/00000001.json

Unaffected partitions are not rewritten, and no files are ever deleted.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import count
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanledger.sources import files
from spanledger.sources.layout import Layout, Partitioning
from spanledger.sources.workspace import resolve_output_dir

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A job-defined, JSON-serializable progress marker, such as an offset or watermark.
Progress = int | str | list | None


class ConcurrentUpdate(RuntimeError):
    """Raised when another writer has committed to the table since this writer opened it."""


class Table:
    """A snapshot of the table at ``path``, as of when it was opened or this instance's last commit.

    ``audit`` is called with the newly written rows just before each commit. If it raises, the commit is
    aborted and the table is unchanged.

    Attributes:
        version: The number of committed updates.
        folders: Mapping from each partition to its data directories.
        progress: Optional marker of how much input has been processed, supplied by the job with each update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.audit = audit
        self.version = self._latest_version()
        manifest = self._listing(self.version)
        self.schema = StructType.fromJson(manifest["schema"])
        self.folders: dict[str, list[str]] = manifest["folders"]
        self.progress: Progress = manifest["progress"]

    @property
    def exists(self) -> bool:
        """Whether the table has at least one committed version."""
        return self.version > 0

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        return _drop_extra_columns(self.scan(partitions), self.schema)

    def scan(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Like ``read``, but include the partition column to allow partition pruning."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._load(self._folders_of(partitions), self.schema)

    def between(
        self, column: str, low: Column, high: Column | None = None
    ) -> DataFrame:
        """Read rows where ``column >= low`` and, if given, ``column <= high``, pruning partitions if possible."""

        def in_range(value: Column, transform: Callable[[Column], Column]) -> Column:
            return (
                value >= transform(low)
                if high is None
                else value.between(transform(low), transform(high))
            )

        df = self.scan().filter(in_range(F.col(column), lambda bound: bound))
        if self.is_partitioned_by(column):
            df = df.filter(
                in_range(
                    F.col(self.layout.partitioning.name),
                    self.layout.partitioning.derive,
                )
            )
        return _drop_extra_columns(df, self.schema)

    def relation(self) -> str:
        """Return a Spark SQL ``FROM`` clause expression for this version, usable without this library."""
        if folders := self._folders_of(None):
            return f"parquet.`{self.path}/data/{{{','.join(folders)}}}`"
        return f"(SELECT inline(CAST(array() AS array<{self.schema.simpleString()}>)))"

    def is_partitioned_by(self, *columns: str) -> bool:
        """Return whether the partition value is derived from one of ``columns``."""
        return (
            self.layout.partitioning is not None
            and self.layout.partitioning.source in columns
        )

    def has_folders_by(self, partitioning: Partitioning) -> bool:
        """Return whether the stored data uses ``partitioning``, regardless of the layout the table was opened with."""
        return all(
            f"/{partitioning.name}=" in folder for folder in self._folders_of(None)
        )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values of ``df``, or ``[None]`` if the table is unpartitioned."""
        return self.layout.partitioning.of(df) if self.layout.partitioning else [None]

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions that have been appended to, overwritten or emptied since ``version``."""
        old_folders = self._listing(version)["folders"]
        return {
            name
            for name in old_folders | self.folders
            if old_folders.get(name) != self.folders.get(name)
        }

    def overwrite(self, df: DataFrame, progress: Progress = None) -> None:
        """Replace all rows and the schema."""
        self._update(df, {}, progress)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` and add any new columns to the schema, without rewriting existing data."""
        self.replace((), df)

    def replace(
        self, partitions: Iterable[object], df: DataFrame, progress: Progress = None
    ) -> None:
        """Atomically drop the given partitions and append ``df``, whose rows may belong to any partition.

        New columns are added after the existing ones and read as null in older rows. Columns missing from
        ``df`` are filled with nulls. Changing a column's type raises ``TypeError``.
        """
        dropped_partitions = _partition_names(partitions)
        retained_folders = {
            name: folders
            for name, folders in self.folders.items()
            if name not in dropped_partitions
        }
        self._update(
            self.aligned(df),
            retained_folders,
            self.progress if progress is None else progress,
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema, filling missing columns with nulls and placing new columns last."""
        stored_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        incoming_types = dict(df.dtypes)
        if mismatched_cols := [
            name
            for name, dtype in stored_types.items()
            if incoming_types.get(name, dtype) != dtype
        ]:
            raise TypeError(
                f"columns {mismatched_cols} of {self.path} would change their type"
            )
        if list(stored_types | incoming_types) == list(incoming_types):
            return df
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in stored_types.items()
            if name not in incoming_types
        }
        return df.withColumns(missing_cols).select(*(stored_types | incoming_types))

    def unused_folders(self) -> list[str]:
        """List directories left by replaced partitions and uncommitted writes, for a retention job to clean up."""
        active_folders = set(self._folders_of(None))
        write_dirs = files.list_names(self.spark, f"{self.path}/data")
        all_folders = (
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir).values() or [write_dir]
        )
        return [
            f"{self.path}/data/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def _update(
        self, df: DataFrame, retained_folders: dict[str, list[str]], progress: Progress
    ) -> None:
        write_dir = f"write=w{uuid4().hex}"
        self.layout.write(df, f"{self.path}/data/{write_dir}")
        new_folders = (
            self._partition_folders(write_dir)
            if self.layout.partitioning
            else {NULL_PARTITION: write_dir}
        )
        if self.audit:
            self.audit(
                _drop_extra_columns(
                    self._load(list(new_folders.values()), df.schema), df.schema
                )
            )
        folders = retained_folders | {
            name: [*retained_folders.get(name, ()), folder]
            for name, folder in new_folders.items()
        }
        version = self.version + 1
        manifest_json = json.dumps(
            {"schema": df.schema.jsonValue(), "folders": folders, "progress": progress}
        )
        try:
            files.create_text(self.spark, self._version_file(version), manifest_json)
        except FileExistsError as error:
            raise ConcurrentUpdate(
                f"{self.path} changed during this update; run it again"
            ) from error
        self.version, self.schema, self.folders, self.progress = (
            version,
            df.schema,
            folders,
            progress,
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers having no gaps."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._version_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _listing(self, version: int) -> dict:
        if version == 0:
            return {"schema": StructType().jsonValue(), "folders": {}, "progress": None}
        return json.loads(files.read_text(self.spark, self._version_file(version)))

    def _folders_of(self, partitions: Iterable[object] | None) -> list[str]:
        names = self.folders if partitions is None else _partition_names(partitions)
        return [folder for name in names for folder in self.folders.get(name, ())]

    def _partition_folders(self, write_dir: str) -> dict[str, str]:
        names = files.list_names(self.spark, f"{self.path}/data/{write_dir}")
        return {
            unquote(name.partition("=")[2]): f"{write_dir}/{name}"
            for name in names
            if "=" in name
        }

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        base_path = f"{self.path}/data"
        if folders:
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            return reader.parquet(
                *(f"{base_path}/{folder}" for folder in folders)
            ).drop("write")
        empty_df = self.spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
        partitioning = self.layout.partitioning
        return (
            empty_df.withColumn(partitioning.name, partitioning.value())
            if partitioning
            else empty_df
        )


def _drop_extra_columns(df: DataFrame, schema: StructType) -> DataFrame:
    return df.drop(*(set(df.columns) - set(schema.names)))


def _partition_names(partitions: Iterable[object]) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in partitions}


def open_table(
    spark: SparkSession, output_dir: str | None, name: str, layout: Layout
) -> Table:
    """Open the table ``name`` in a job's output directory. The table need not exist yet."""
    return Table(spark, f"{resolve_output_dir(spark, output_dir)}/{name}", layout)


def save_table(
    df: DataFrame, output_dir: str | None, name: str, layout: Layout
) -> DataFrame:
    """Create or overwrite the table ``name`` with ``df`` and return a DataFrame that reads from it."""
    table = open_table(df.sparkSession, output_dir, name, layout)
    table.overwrite(df)
    return table.read()
