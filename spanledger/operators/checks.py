"""Declarative data quality checks that capture failing rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spanledger.operators.joins import join_lookup
from spanledger.operators.sizing import materialize_if_large


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check, identified by its rule and column."""

    rule: str
    column: str

    def labels(self) -> list[Column]:
        """Return the ``rule`` and ``column_name`` columns that identify this check in failures and reports."""
        return [F.lit(self.rule).alias("rule"), F.lit(self.column).alias("column_name")]


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """A row-level check that reports one failure for each row where ``fails`` is true."""

    fails: Column


@dataclass(frozen=True, eq=False)
class UniqueCheck(Check):
    """A uniqueness check that reports one failure for each duplicated non-null value."""


@dataclass(frozen=True, eq=False)
class TableCheck(Check):
    """A table-level check that reports one failure, with no failing rows, if ``holds`` returns false."""

    holds: Callable[[DataFrame], bool]


def not_null(column: str, unless: Column | None = None) -> RowCheck:
    """Check that the column is not null, except in rows where ``unless`` is true or null."""
    is_null = F.col(column).isNull()
    return RowCheck(
        "not_null", column, is_null if unless is None else is_null & ~unless
    )


def matches(rule: str, column: str, pattern: str) -> RowCheck:
    """Check that every non-null value contains a match for the regular expression."""
    return RowCheck(rule, column, ~F.col(column).rlike(pattern))


def unique(column: str) -> UniqueCheck:
    """Check that the column has no duplicate non-null values."""
    return UniqueCheck("unique", column)


def has_type(column: str, *data_types: type[DataType]) -> TableCheck:
    """Check that the column has one of the given data types."""
    return TableCheck(
        "type", column, lambda df: isinstance(df.schema[column].dataType, data_types)
    )


def has_recent(column: str, since: datetime) -> TableCheck:
    """Check freshness: at least one value in the column is at or after ``since``."""
    return TableCheck(
        "recent", column, lambda df: not df.filter(F.col(column) >= since).isEmpty()
    )


def find_failing_rows(
    df: DataFrame, checks: Sequence[Check], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and failed check, with the check's labels, ``keep_columns`` and ``bad_value``.

    All row checks share one scan. Each uniqueness check adds a count aggregation on its column.
    """
    failure_dfs = [
        _find_duplicate_rows(df, check, keep_columns)
        for check in checks
        if isinstance(check, UniqueCheck)
    ]
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        results = F.array(
            *(F.when(c.fails, F.struct(*c.labels(), _bad_value(c))) for c in row_checks)
        )
        invalid_df = df.filter(reduce(or_, (check.fails for check in row_checks)))
        failure_dfs.append(
            invalid_df.select(*keep_columns, F.inline(F.array_compact(results)))
        )
    if not failure_dfs:
        raise ValueError("none of the checks can be failed by a row")
    return reduce(DataFrame.unionByName, failure_dfs).select(
        "rule", "column_name", *keep_columns, "bad_value"
    )


def summarize(df: DataFrame, checks: Sequence[Check], failures: DataFrame) -> DataFrame:
    """Report each check's failure count and pass status, given the ``find_failing_rows`` output for the same checks."""

    def build_initial_count(check: Check) -> Column:
        table_check_failed = isinstance(check, TableCheck) and not check.holds(df)
        return F.struct(
            *check.labels(),
            F.lit(int(table_check_failed)).cast("bigint").alias("count"),
        )

    initial_counts = df.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.array(*map(build_initial_count, checks)))
    )
    row_failures = failures.filter(F.col("rule") != "unique").select(
        "rule", "column_name", "bad_value"
    )
    uniqueness_failures = (
        failures.filter(F.col("rule") == "unique")
        .select(*row_failures.columns)
        .distinct()
    )
    counts = row_failures.union(uniqueness_failures).select(
        "rule", "column_name", F.lit(1).alias("count")
    )
    report = (
        initial_counts.unionByName(counts)
        .groupBy("rule", "column_name")
        .agg(F.sum("count").alias("failures"))
    )
    return report.withColumn("passed", F.col("failures") == 0)


def _bad_value(check: Check) -> Column:
    return F.col(check.column).cast("string").alias("bad_value")


def _find_duplicate_rows(
    df: DataFrame, check: UniqueCheck, keep_columns: Sequence[str]
) -> DataFrame:
    projected = df.select(*dict.fromkeys([check.column, *keep_columns]))
    duplicates = join_lookup(
        projected, find_duplicate_values(df, check.column), [check.column], "left_semi"
    )
    return duplicates.select(*check.labels(), *keep_columns, _bad_value(check))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in more than one row."""
    counts = df.groupBy(column).agg(F.count("*").alias("_rows"))
    return materialize_if_large(counts.filter(F.col("_rows") > 1).select(column))
