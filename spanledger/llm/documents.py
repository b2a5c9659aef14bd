"""Shared helpers for document operators. A document is a row with a ``doc_id`` and a ``text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.operators.ranking import first_per_key
from spanledger.sources.workspace import stage

# With a few numeric columns per row, this limit keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def can_broadcast(keys: DataFrame) -> bool:
    """Check that the session allows broadcast joins and ``keys`` is small enough to broadcast.

    Assumes a staged DataFrame with only a few numeric columns.
    """
    broadcast_enabled = not keys.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and keys.count() <= MAX_BROADCAST_KEYS


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key is in the ``document`` column of ``rejected``, preserving all columns.

    No text is shuffled if the rejected keys can be broadcast. Duplicate rows are kept or dropped together.
    """
    _, unmatched = _split_by_keys(documents, rejected)
    return unmatched.select("row.*")


def deduplicate_documents(documents: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one row for each key in the ``document`` column of ``duplicate_keys``. Other documents pass through.

    The retained row is the one that sorts first when cast to a string.
    """
    matched, unmatched = _split_by_keys(documents, duplicate_keys)
    return unmatched.unionByName(
        first_per_key(matched, ["document"], [F.col("row").cast("string")])
    ).select("row.*")


def _split_by_keys(
    documents: DataFrame, document_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into (matched, unmatched) by key, each with the ``document`` key and the full ``row`` struct."""
    keys = stage(document_keys.select("document").distinct())
    keys = F.broadcast(keys) if can_broadcast(keys) else keys
    keyed_rows = documents.select(F.struct("*").alias("row"), document_key())
    return keyed_rows.join(keys, "document", "left_semi"), keyed_rows.join(
        keys, "document", "left_anti"
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``labels`` (``doc_id``, ``label``) uniformly and deterministically by hash.

    Null ids and labels other than 0 and 1 are ignored, and an id with both labels counts as 1.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    return deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def sample_labelled_rows(df: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows whose ids are selected by ``sample_labels``, joined with their ``label``."""
    sampled_labels = sample_labels(labels, max_rows)
    return df.join(
        (
            F.broadcast(sampled_labels)
            if max_rows <= MAX_BROADCAST_KEYS
            else sampled_labels
        ),
        "doc_id",
    )
