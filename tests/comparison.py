"""Helpers for comparing a job's output with a DuckDB reference query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the source directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_matches_sql(result_df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result, ignoring row order.

    Doubles are compared with a tolerance to allow for differences in summation order.
    """
    actual, expected = result_df.toArrow(), run_sql(source_dir, query)
    assert actual.column_names == expected.column_names
    expected = expected.cast(
        pa.schema(
            [field.with_type(_to_utc_type(field.type)) for field in expected.schema]
        )
    )
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, source_dir
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"from {source_dir} came {actual_row}, not {expected_row}"


def _to_utc_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type
