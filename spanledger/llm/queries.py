"""Queries that run each operator on a full table from a source directory and return a compact result for auditing."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanledger.llm import pieces, quality, toxicity
from spanledger.llm.archive_files import read_files
from spanledger.llm.batches import prepare_for_python_udf
from spanledger.llm.decontamination import find_contamination
from spanledger.llm.exact_dedup import exact_duplicate_groups, sha256
from spanledger.llm.html_extraction import extract_main_text
from spanledger.llm.quotations import format_conversations, link_quotations
from spanledger.llm.simhash import near_duplicate_groups
from spanledger.llm.url_filter import Rule, filter_urls, url_path
from spanledger.llm.warc import convert_arc
from spanledger.operators.joins import join_lookup
from spanledger.operators.sizing import repartition_for_parallelism
from spanledger.sources.catalog import Sources

PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Maps each label to (number of folds, index of the fold held out from training).
_HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (3, 1)}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return Sources(spark, source_dir).read_as_stored(name)


def is_held_out(label: str) -> Column:
    """Return whether ``doc_id`` is in the evaluation fold for ``label``. Null ids are never held out."""
    num_folds, held_out_fold = _HELD_OUT_FOLDS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        held_out_fold
    )


def read_training_labels(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the training split."""
    labels = read_table(spark, source_dir, "labels")
    return labels.filter(~is_held_out(label)).select(
        "doc_id", F.col(label).alias("label")
    )


def piece_model_path() -> str:
    """Return the SentencePiece model path, using the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def _add_predictions(scored: DataFrame, label: str, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out(label).alias("held_out"),
        "score",
        predicted,
        *scored.columns[2:],
    )


def threaded_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each conversation as ChatML, in reply order and with quotations removed."""
    return format_conversations(
        link_quotations(
            prepare_for_python_udf(read_table(spark, source_dir, "conversations"))
        )
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        prepare_for_python_udf(read_table(spark, source_dir, "documents"))
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    texts = extract_main_text(
        prepare_for_python_udf(read_table(spark, source_dir, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    documents = prepare_for_python_udf(read_table(spark, source_dir, "documents"))
    forest = quality.train_quality(
        documents, read_training_labels(spark, source_dir, "quality")
    )
    return _add_predictions(
        quality.score_quality(documents, forest), "quality", quality.THRESHOLD
    )


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item ids."""
    documents = repartition_for_parallelism(read_table(spark, source_dir, "documents"))
    matches = find_contamination(documents, read_table(spark, source_dir, "benchmark"))
    items = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        sha256(items).alias("items_sha256"),
        "contaminated",
    )


def converted_archives(
    spark: SparkSession, source_dir: str, output_dir: str
) -> DataFrame:
    """Convert the ARC files in ``source_dir`` to WARC files in a new ``output_dir`` and return the conversion log."""
    return convert_arc(
        prepare_for_python_udf(read_files(spark, source_dir)), output_dir
    )


def train_toxicity_model(
    spark: SparkSession, source_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``source_dir``, excluding the held-out fold."""
    documents = prepare_for_python_udf(read_table(spark, source_dir, "documents"))
    return toxicity.train_toxicity(
        documents, read_training_labels(spark, source_dir, "toxic")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents = prepare_for_python_udf(read_table(spark, source_dir, "documents"))
    scored = toxicity.score_toxicity(documents, train_toxicity_model(spark, source_dir))
    return _add_predictions(scored, "toxic", toxicity.THRESHOLD)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    return exact_duplicate_groups(
        read_table(spark, source_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. Toxic or low-quality pages count as bad.
    """
    pages = read_table(spark, source_dir, "pages")
    doc_id = (
        F.regexp_extract(url_path("url"), r"/([0-9]+)(?:/|\.\w+)?$", 1)
        .try_cast("long")
        .alias("doc_id")
    )
    is_bad = F.max(F.greatest(F.col("toxic") == 1, F.col("quality") == 0)).alias(
        "is_bad"
    )
    labels = read_table(spark, source_dir, "labels").groupBy("doc_id").agg(is_bad)
    return filter_urls(
        pages,
        join_lookup(pages.select("url", doc_id).dropna(), labels, ["doc_id"], "inner"),
        URL_RULES,
    )


def compute_token_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode each document, returning ``n_tokens``, digests of the ids and decoded text, and ``ids``."""
    model = pieces.broadcast_model(documents.sparkSession, model_path)
    return pieces.encode_documents(documents, model, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256(F.col("decoded")).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    return compute_token_digests(
        prepare_for_python_udf(read_table(spark, source_dir, "documents")),
        piece_model_path(),
    ).drop("ids")
