"""Exact deduplication with skew-resistant aggregation, using only built-in Spark functions.

Identical texts are aggregated in three stages: within each task, within each salted subgroup of their digest, and
across those subgroups. The full text is part of the grouping key at every stage, so digest collisions never merge
different texts. Even a text that makes up a third of the corpus is shuffled only once per task, and no task receives
more than a fraction of those copies.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.llm.documents import text_or_empty
from spanledger.operators.joins import join_lookup
from spanledger.sources.workspace import stage

# Only the largest groups are salted. Any other holds at most 1/SALTED_GROUPS of the rows, which one task can aggregate.
SALTED_GROUPS = 20_000
NUM_SALTS = 256

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hexadecimal."""
    return F.sha2(text, 256)


def exact_duplicate_groups(documents: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Assign each row to a duplicate group, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts must match exactly; null is treated as empty. Each group keeps its largest ``doc_id``, or a null id if it
    has no other. Duplicate rows are counted and returned once per occurrence. Other columns are ignored, and empty
    input returns no rows.
    """
    rows = documents.select(
        F.struct("doc_id").alias("row"), *_digest_and_text_columns(digest)
    )
    doc_digests = stage(rows.select("row.doc_id", "digest"))
    group_columns = [F.col("row.doc_id").alias("keep_id"), "group_size"]
    groups = stage(
        _aggregate_by_text(rows, doc_digests).select("digest", *group_columns)
    )

    # The digest alone is a sufficient join key, except where different texts collide on it.
    collisions = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if collisions.isEmpty():
        assignments = join_lookup(doc_digests, groups, ["digest"])
    else:
        collisions = stage(collisions)
        colliding_rows = stage(
            join_lookup(rows, collisions, ["digest"], "left_semi", like=doc_digests)
        )
        colliding_groups = _aggregate_by_text(colliding_rows, colliding_rows).select(
            "text", *group_columns
        )
        by_text = join_lookup(
            colliding_rows.select("row.doc_id", "digest", "text"),
            colliding_groups,
            ["text"],
        )
        by_digest = join_lookup(
            join_lookup(doc_digests, collisions, ["digest"], "left_anti"),
            groups,
            ["digest"],
        )
        assignments = by_digest.unionByName(by_text.drop("text"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return assignments.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame, digest: Digest = F.xxhash64
) -> DataFrame:
    """Keep one row per distinct text, chosen as in ``exact_duplicate_groups``, preserving all columns.

    Among rows with the same id and text, the one that sorts last when cast to a string is kept. All columns are
    carried through the aggregation, which avoids a join back. A cheap digest is enough, since texts are compared too.
    """
    # Blank the struct's copy of the text, so that it only records whether the text was null.
    blanked_row = F.struct("*").withField("text", F.left("text", F.lit(0)))
    rows = documents.select(blanked_row.alias("row"), *_digest_and_text_columns(digest))
    restored_row = F.col("row").withField("text", F.concat("row.text", "text"))
    return (
        _aggregate_by_text(rows, rows).select(restored_row.alias("row")).select("row.*")
    )


def _digest_and_text_columns(digest: Digest) -> list[Column]:
    return [digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")]


def _aggregate_by_text(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``, with its ``digest``, retained ``row`` and ``group_size``."""
    digest_counts = digests.groupBy("digest").count().filter("count > 1")
    hot_keys = digest_counts.orderBy(F.desc("count"), "digest").limit(SALTED_GROUPS)
    # All copies in a task share a salt, so Spark's partial aggregation reduces them to one row before the shuffle.
    salt = F.when(F.col("count").isNotNull(), F.spark_partition_id() % NUM_SALTS)
    salted = rows.join(F.broadcast(hot_keys), "digest", "left").withColumn("salt", salt)

    retained_row = F.max_by(
        "row", F.struct("row.doc_id", F.col("row").cast("string"))
    ).alias("row")
    # Computing this flag as an aggregate keeps its filters after the shuffle, so both branches below reuse the exchange.
    is_unsalted = F.max("count").isNull().alias("is_whole")
    partial_groups = salted.groupBy("digest", "salt", "text").agg(
        retained_row, F.count("*").alias("group_size"), is_unsalted
    )
    salted_groups = partial_groups.filter("NOT is_whole").groupBy("digest", "text")
    merged = salted_groups.agg(retained_row, F.sum("group_size").alias("group_size"))
    return merged.unionByName(partial_groups.filter("is_whole").select(*merged.columns))
