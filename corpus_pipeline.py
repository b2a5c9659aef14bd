"""Corpus pipeline: filter toxic, duplicate and benchmark-contaminated documents, then tokenize the rest.

Each stage takes a session, the previous stage's output and the source directory. Every stage except the last returns
a subset of its input rows unchanged, including any extra columns. All stages treat null text as empty, process a null
``doc_id`` like any other, and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from spanledger.llm import queries
from spanledger.llm.batches import prepare_for_python_udf
from spanledger.llm.decontamination import drop_contaminated
from spanledger.llm.exact_dedup import drop_exact_duplicates
from spanledger.llm.simhash import drop_near_duplicates
from spanledger.llm.toxicity import drop_toxic
from spanledger.operators.sizing import repartition_for_parallelism
from spanledger.sources.workspace import scratch_folder, create_staging_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop documents scoring 0.7 or higher."""
    return drop_toxic(
        prepare_for_python_udf(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(prepare_for_python_udf(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages in the ``benchmark`` table."""
    return drop_contaminated(
        repartition_for_parallelism(docs),
        queries.read_table(spark, sf_dir, "benchmark"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each document's SentencePiece ``ids``, token count, and digests of the IDs and the decoded text."""
    return queries.compute_token_digests(
        prepare_for_python_udf(docs), queries.piece_model_path()
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet to ``<output_dir>/<stage>``, which must not already exist, and the next stage reads it
    back. Without an ``output_dir``, outputs are staged in the shared directory until the application ends.
    """
    base_dir = output_dir or create_staging_dir(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with scratch_folder(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(f"{base_dir}/{stage_name}")
        docs = spark.read.parquet(f"{base_dir}/{stage_name}")
    return docs
