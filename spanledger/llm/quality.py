"""Document quality classifier: boosted trees over language-independent text statistics."""

import string
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spanledger.llm.batches import map_texts
from spanledger.llm.boosting import BoostingParams, Forest, fit_forest, predict
from spanledger.llm.documents import sample_labelled_rows

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 100_000

_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "full_stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "bracket": "()[]{}<>",
    "symbol": "#$%&*+/=@\\^_`|~",
}
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in members for members in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ]
)
_SENTENCE_ENDS = tuple(".!?\"'”»。！？")
_SHORT_LINE_CHARACTERS = 30
_SHORT_WORD_CHARACTERS = 3


def compute_document_features(text: str) -> dict[str, float]:
    """Compute length, character-class, word, line and repetition features. All are 0 for an empty text."""
    byte_values = np.frombuffer(text.encode(), np.uint8)
    byte_shares = np.bincount(byte_values, minlength=256) / max(len(byte_values), 1)
    words, lines = text.split(), [
        stripped for line in text.splitlines() if (stripped := line.strip())
    ]
    word_frequencies = Counter(words)
    word_lengths = np.fromiter(map(len, words or [""]), int)
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    return {
        "characters": len(text),
        "words": len(words),
        "lines": len(lines),
        **{
            f"{name}_share": share
            for name, share in zip(_CHARACTER_CLASSES, byte_shares @ _BYTE_CLASSES)
        },
        "non_ascii_share": byte_shares[128:].sum(),
        "mean_word_length": word_lengths.mean(),
        "word_length_spread": word_lengths.std(),
        "longest_word": word_lengths.max(),
        "short_word_share": np.count_nonzero(
            word_lengths[: len(words)] <= _SHORT_WORD_CHARACTERS
        )
        / word_count,
        "distinct_word_share": len(word_frequencies) / word_count,
        "commonest_word_share": max(word_frequencies.values(), default=0) / word_count,
        "repeated_pair_share": (word_count - 1 - len(set(pairwise(words))))
        / word_count,
        "words_per_line": len(words) / line_count,
        "short_line_share": sum(len(line) < _SHORT_LINE_CHARACTERS for line in lines)
        / line_count,
        "finished_line_share": sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / line_count,
        "repeated_line_share": (len(lines) - len(set(lines))) / line_count,
        "repeated_line_character_share": (
            sum(map(len, lines)) - sum(map(len, set(lines)))
        )
        / max(len(text), 1),
    }


FEATURE_NAMES = tuple(compute_document_features(""))


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a forest on the full text of at most ``max_rows`` labelled documents; ``label`` 1 means good quality.

    Features are computed on the executors, so no text is collected to the driver. Null labels are ignored, and
    examples with identical features and label are deduplicated. Without labels, all scores are 0.5.
    """
    sample_df = sample_labelled_rows(
        documents.select("doc_id", "text"), labels, max_rows
    )
    features_col = map_texts(
        lambda texts: list(_build_feature_matrix(texts)), pa.list_(pa.float64()), "text"
    )
    training_table = (
        sample_df.select("label", features_col.alias("statistics"))
        .distinct()
        .limit(max_rows)
        .toArrow()
    )
    features = (
        training_table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    targets = training_table["label"].to_numpy()
    # Floating-point sums depend on row order, so sort to make the forest independent of partitioning.
    order = np.lexsort([targets, *features.T])
    return fit_forest(features[order], targets[order], settings)


def score_quality(documents: DataFrame, forest: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and a quality ``score`` from 0 to 1, based only on its full text.

    Null text is treated as empty. Null ids and duplicate rows are preserved, other columns are ignored, and empty
    input gives empty output. No shuffle is required.
    """
    return documents.select(
        "doc_id",
        map_texts(partial(_predict_scores, forest), pa.float64(), "text").alias(
            "score"
        ),
    )


def _build_feature_matrix(texts: list[str]) -> np.ndarray:
    return np.array(
        [list(compute_document_features(text).values()) for text in texts], float
    ).reshape(-1, len(FEATURE_NAMES))


def _predict_scores(forest: Forest, texts: list[str]) -> np.ndarray:
    return predict(forest, _build_feature_matrix(texts))
