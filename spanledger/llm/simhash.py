"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.llm.batches import map_texts
from spanledger.llm.documents import (
    document_key,
    deduplicate_documents,
    exclude_documents,
)
from spanledger.llm.hamming_index import find_hamming_links
from spanledger.operators.graph import connected_components
from spanledger.operators.joins import join_lookup
from spanledger.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if more than half of the shingles' XXH64 hashes have it set.

    ASCII letters are lowercased and text is split on ASCII whitespace. Shingles are space-joined and weighted by
    frequency. Text shorter than a shingle forms a single shingle. Null or blank text has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), pa.int64(), text)


def _shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> np.ndarray:
    hashes = [_shingle_hashes(text, shingle_words) for text in texts]
    shingle_counts = np.array([len(text_hashes) for text_hashes in hashes], int)
    # Count bits eight at a time, using a per-text histogram of the values at each byte position.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in np.concatenate([np.empty(0, "<u8"), *hashes])
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint``, ``component_id``, and non-null ``document`` and ``component`` keys.
    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts share fingerprint zero. Rows with null ids are linked as usual, and
    ``component_id`` is null only if all ids in the component are null. Duplicate rows are preserved, other columns
    are ignored, and empty input gives empty output. Each distinct fingerprint is indexed only once.
    """
    members = stage(
        documents.select(
            document_key(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    fingerprints = stage(
        members.groupBy("fingerprint").agg(F.min("document.doc_id").alias("first_id"))
    )

    components = connected_components(
        find_hamming_links(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    linked = fingerprints.join(components, "fingerprint")
    component_ids = stage(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labelled_components = join_lookup(components, component_ids, ["component"])
    unlinked = fingerprints.join(components, "fingerprint", "left_anti")
    singletons = unlinked.selectExpr(
        "fingerprint", "fingerprint AS component", "first_id AS component_id"
    )
    assignments = join_lookup(
        members, singletons.unionByName(labelled_components), ["fingerprint"]
    )
    return assignments.select(
        "document.doc_id", "fingerprint", "component_id", "document", "component"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Ties on a duplicate or null id are broken by the text hash, then by the other columns.
    """
    groups = stage(near_duplicate_groups(documents, shingle_words, max_distance))
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    candidates = groups.filter(has_min_id)
    counts = candidates.groupBy("component").agg(
        F.min("document").alias("winner"), F.count("*").alias("rows")
    )
    ties = stage(counts.filter("rows > 1"))
    if ties.isEmpty():
        return exclude_documents(documents, groups.filter(~has_min_id))
    rejected = join_lookup(
        candidates,
        ties,
        ["component"],
        "left_semi",
        where=F.col("document") != F.col("winner"),
    )
    filtered = exclude_documents(
        documents, groups.filter(~has_min_id).unionByName(rejected)
    )
    return deduplicate_documents(filtered, ties.selectExpr("winner AS document"))
