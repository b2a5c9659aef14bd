"""Toxicity scoring based on the log-likelihood ratio between toxic and non-toxic language models."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanledger.llm.batches import map_texts
from spanledger.llm.documents import sample_labelled_rows, sample_labels, text_or_empty
from spanledger.llm.kneser_ney import (
    MAX_ENTRIES,
    fit_models,
    log_likelihoods,
    unseen_word_margin,
)
from spanledger.operators.ranking import first_per_key
from spanledger.sources.workspace import staged

THRESHOLD = 0.7
MAX_ROWS_PER_CLASS = 5_000

# Length normalisation adds this many neutral words, so that one word cannot dominate the score of a very short text.
PADDING_WORDS = 100

# Hold out about one in N training texts from the language models, so that calibration uses unseen data.
_CALIBRATION_STRIDE = 5
_MIN_CALIBRATION_ROWS = 3
_RIDGE_PENALTY = 0.01

_LIKELIHOODS_TYPE = pa.struct(
    {"n_words": pa.int64(), "ordinary": pa.float64(), "toxic": pa.float64()}
)


class ToxicityModel(NamedTuple):
    """The two language models and the logistic calibration that maps their margin to a probability.

    ``neutral`` is the baseline log-likelihood difference (toxic minus non-toxic) for an unseen word.
    """

    language_models: Broadcast
    neutral: float
    slope: float
    intercept: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Train on at most ``max_rows_per_class`` full texts per ``label``, where 1 means toxic.

    The models keep the sample's ``max_entries`` most frequent unigrams and as many bigrams, and back off for the rest.

    Null labels are ignored and duplicate texts count once. An id with several texts uses the first in sort order,
    and an id with both labels is treated as toxic. If either class has no examples, all scores are 0.5.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    doc_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    non_toxic, toxic = (
        sample_labels(doc_labels.filter(F.col("label") == label), max_rows_per_class)
        for label in (0, 1)
    )
    sample = first_per_key(
        sample_labelled_rows(texts, non_toxic.union(toxic), 2 * max_rows_per_class),
        ["doc_id"],
        ["text"],
    )
    is_calibration = F.xxhash64("text") % _CALIBRATION_STRIDE == 0
    with staged(
        sample.select("text", "label", is_calibration.alias("is_spare"))
    ) as examples:
        calibration_set = examples.filter("is_spare")
        if (
            calibration_set.groupBy("label")
            .count()
            .filter(F.col("count") >= _MIN_CALIBRATION_ROWS)
            .count()
            == 2
        ):
            training_set = examples.filter("NOT is_spare")
        else:
            training_set = calibration_set = examples
        models = documents.sparkSession.sparkContext.broadcast(
            fit_models(training_set, max_entries)
        )
        scored = (
            calibration_set.select(
                "label", _log_likelihoods_column(models).alias("own")
            )
            .select("label", "own.*")
            .distinct()
            .toArrow()
        )
    scored = scored.sort_by([(name, "ascending") for name in scored.column_names])
    label, *likelihoods = (column.to_numpy() for column in scored.columns)
    neutral = unseen_word_margin(models.value)
    return ToxicityModel(
        models, neutral, *_calibrate(_margin(*likelihoods, neutral), label)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, ``n_words`` and both models' mean per-word log-likelihoods.

    Null and empty texts get a neutral score and null log-likelihoods. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    scored = documents.select(
        "doc_id", _log_likelihoods_column(model.language_models).alias("own")
    )
    per_word = {
        f"{name}_log_likelihood": F.try_divide(f"own.{name}", "own.n_words")
        for name in ("toxic", "ordinary")
    }
    return scored.withColumns(per_word).select(
        "doc_id", _score(model).alias("score"), "own.n_words", *per_word
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    scored = documents.select(
        F.struct("*").alias("row"),
        _log_likelihoods_column(model.language_models).alias("own"),
    )
    return scored.filter(_score(model) < threshold).select("row.*")


def _log_likelihoods_batch(models: Broadcast, texts: list[str]) -> pa.StructArray:
    n_words, log_probs = log_likelihoods(models.value, texts)
    return pa.StructArray.from_arrays(
        [n_words, *log_probs.T], fields=list(_LIKELIHOODS_TYPE)
    )


def _log_likelihoods_column(models: Broadcast) -> Column:
    return map_texts(partial(_log_likelihoods_batch, models), _LIKELIHOODS_TYPE, "text")


def _margin[Values: (Column, np.ndarray)](
    n_words: Values, non_toxic: Values, toxic: Values, neutral: float
) -> Values:
    return (toxic - non_toxic - n_words * neutral) / (n_words + PADDING_WORDS)


def _score(model: ToxicityModel) -> Column:
    margin = _margin(
        *(F.col("own")[name] for name in _LIKELIHOODS_TYPE.names), model.neutral
    )
    return 1 / (1 + F.exp(-(model.slope * margin + model.intercept)))


def _calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method, capping the step size for stability on separable classes."""
    if len(set(label)) < 2:
        return 0.0, 0.0
    # Add zero-margin negatives so that neutral text scores as non-toxic, even if no real negative example is neutral.
    margin, label = (
        np.pad(values, (0, 1 + len(label) // 10)) for values in (margin, label)
    )
    scale = max(np.median(np.abs(margin[label == 1])) / 2, 1e-3)
    features = np.column_stack([margin / scale, np.ones(len(margin))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probs - label) + _RIDGE_PENALTY * weights
        )
        weights -= step / max(1, np.abs(step).max())
    return float(weights[0] / scale), float(weights[1])
