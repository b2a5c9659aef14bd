"""Benchmark contamination detection with a prefix-filtered set join, using only built-in Spark functions.

A benchmark window is a set of word shingles, each with an offset. A document can contain the window only if it has
every shingle, so with shingles ordered by corpus frequency, a prefix of length one is a valid filter (Chaudhuri, Ganti
and Kaushik, 2006). Only that rarest shingle is joined. Its offset gives the candidate start position, a length filter
checks that the window fits, and an exact word comparison verifies the match. Hashes only generate candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.llm.documents import (
    can_broadcast,
    ascii_lower,
    document_key,
    text_or_empty,
    exclude_documents,
)
from spanledger.operators.joins import join_lookup, join_many_to_many
from spanledger.sources.workspace import stage

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_PERCENT = 5

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with the ``benchmark`` (``item_id``, ``text``).

    ASCII letters are lowercased, and words are runs of ASCII letters, digits and non-ASCII characters. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. Null and empty texts have no words.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, the ``document`` key, ``n_words``,
    the sorted zero-based ``hit_positions`` of words inside any matched window, ``n_hit``, the sorted distinct
    ``item_ids`` of those windows, and a ``contaminated`` flag. Items with a null id produce hits but are not listed.
    An empty benchmark matches nothing, empty input returns no rows, and other columns are ignored.
    """
    windows = stage(_build_benchmark_windows(benchmark, window_words))
    window_shingles = stage(_build_window_shingles(windows))
    occurrences = stage(_find_shingle_occurrences(documents, window_shingles))
    candidates = stage(
        _find_candidate_spans(occurrences.filter("is_wanted"), window_shingles)
    )

    word_counts = occurrences.filter("is_first").select("document", "n_words")
    hits = join_lookup(
        word_counts,
        stage(_verify_candidates(documents, candidates, windows)),
        ["document"],
    )
    hits = hits.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_positions", "item_ids")}
    )
    n_words = F.col("n_words").cast("long")
    n_hit = F.size("hit_positions").cast("long")
    return hits.select(
        "document.doc_id",
        "document",
        n_words.alias("n_words"),
        "hit_positions",
        n_hit.alias("n_hit"),
        "item_ids",
        ((n_hit > 0) & (n_hit * 100 >= n_words * min_hit_percent)).alias(
            "contaminated"
        ),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(
        documents, find_contamination(documents, benchmark).filter("contaminated")
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0
    ).alias("words")


def _shingle(position: str, size: int) -> Column:
    """Hash ``size`` words starting at ``position``, or the remaining words if there are fewer."""
    return F.xxhash64(
        *(F.get("words", F.col(position) + offset) for offset in range(size))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize()).filter(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.array_join(F.slice("words", F.col("start"), window_words), " ")
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", window.alias("window"))
        .distinct()
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each distinct ``window`` into ``shingle`` rows with ``offset``, ``size`` and the window's ``length``."""
    tokenized = (
        windows.select("window").distinct().withColumn("words", F.split("window", " "))
    )
    with_sizes = tokenized.withColumn("length", F.size("words")).withColumn(
        "size", F.least("length", F.lit(SHINGLE_WORDS))
    )
    with_offsets = with_sizes.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size")))
    )
    return with_offsets.withColumn("shingle", _shingle("offset", SHINGLE_WORDS)).drop(
        "words"
    )


def _find_shingle_occurrences(
    documents: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Find benchmark shingles in one corpus pass. Each document's first shingle is also kept, for its word count."""
    sizes = sorted(
        size
        for (size,) in window_shingles.select("size").distinct().take(SHINGLE_WORDS)
    ) or [SHINGLE_WORDS]
    exploded = documents.select(document_key(), _tokenize()).select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    hashes = [_shingle("position", size) for size in sizes]
    if len(hashes) == 1:
        exploded = exploded.withColumns({"variant": F.lit(0), "shingle": hashes[0]})
    else:
        exploded = exploded.select(
            "*", F.posexplode_outer(F.array(*hashes)).alias("variant", "shingle")
        )
    is_first = (F.zeroifnull("position") + F.col("variant") == 0).alias("is_first")
    shingles = exploded.select(
        "document", F.size("words").alias("n_words"), "position", "shingle", is_first
    )

    benchmark_shingles = (
        window_shingles.select("shingle")
        .distinct()
        .withColumn("is_wanted", F.lit(True))
    )
    if can_broadcast(window_shingles):
        flagged = shingles.join(F.broadcast(benchmark_shingles), "shingle", "left")
    else:
        flagged = join_lookup(shingles, benchmark_shingles, ["shingle"])
    return flagged.filter("is_first OR is_wanted")


def _find_candidate_spans(
    occurrences: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Return the candidate ``spans`` (start, length) per ``document``, aligned on each window's rarest shingle."""
    with_counts = join_lookup(
        window_shingles, occurrences.groupBy("shingle").count(), ["shingle"]
    )
    rarest = F.min(
        F.struct(F.zeroifnull("count"), "shingle", "offset", "length")
    ).alias("prefix")
    # Windows that share a prefix and offset produce the same candidates, so deduplicating bounds the join fan-out.
    prefixes = (
        with_counts.groupBy("window")
        .agg(rarest)
        .select("prefix.shingle", "prefix.offset", "prefix.length")
    )
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidates = join_lookup(
        occurrences, stage(prefixes.distinct()), ["shingle"], "inner", where=in_bounds
    )
    return candidates.groupBy("document").agg(
        F.collect_set(F.struct(start.alias("start"), "length")).alias("spans")
    )


def _verify_candidates(
    documents: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Match the words of each candidate span against the windows and aggregate confirmed hits per ``document``."""
    texts = documents.select(document_key(), "text")
    if can_broadcast(candidates):
        texts = texts.join(
            F.broadcast(candidates.select("document")), "document", "left_semi"
        )
    spans = (
        texts.join(candidates, "document")
        .select("document", "spans", _tokenize())
        .select("*", F.inline("spans"))
    )
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    passages = stage(
        spans.select("document", "start", "length", passage.alias("window"))
    )

    hit_positions = F.flatten(
        F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))
    )
    return (
        join_many_to_many(passages, windows, ["window"])
        .groupBy("document")
        .agg(
            F.sort_array(F.array_distinct(hit_positions)).alias("hit_positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
