"""JSON Lines and CSV readers and writers, configured to preserve values on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark reads any ISO 8601 timestamp, but writes only millisecond precision by default.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# RFC 4180 quoting. Spark's defaults would trim whitespace and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write ``df`` as JSON Lines to a new directory."""
    df.write.option("timeZone", "UTC").json(folder, timestampFormat=_TIMESTAMP_FORMAT)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, capturing records that do not match the schema in an extra ``unreadable_line`` column."""
    reader = spark.read.schema(f"{schema}, unreadable_line string").option(
        "timeZone", "UTC"
    )
    return reader.json(path, columnNameOfCorruptRecord="unreadable_line")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header to a new directory."""
    df.write.options(**_CSV_OPTIONS).csv(folder, quoteAll=True)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually maintained CSV file. Empty strings become null; a bad header or malformed row is an error."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return df.withColumns(
        {
            name: F.nullif(name, F.lit(""))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )
