"""Two Kneser-Ney bigram language models, one per text class, that back off to shared counts.

Each model predicts a word from the previous word, and backs off to P(stem) * P(word | stem).
All counts are continuation counts (Kneser and Ney, 1995): an n-gram counts once per distinct preceding word, so a
passage duplicated a thousand times has no more weight than one that appears once.

An n-gram gets class-specific estimates only if its usage differs significantly between the classes. Rare and neutral
n-grams back off to the pooled counts of both classes. Otherwise, sampling noise from thousands of rare words would
outweigh the few discriminative ones.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanledger.llm.batches import map_texts
from spanledger.sources.workspace import staged

DISCOUNT = 0.75
STEM_CHARACTERS = 5
MAX_ENTRIES = 500_000

# Minimum likelihood-ratio statistic (p = 0.0001) and minimum ratio between class rates for a class-specific estimate.
_LEAST_EVIDENCE, _LEAST_RATIO = 15.0, 4.0

# Start-of-text token, used as the context of the first word.
_START = 0
_HASH_BASE = 0x9E3779B97F4A7C15


class LogProbTable(NamedTuple):
    """Per-class log-probabilities for the sorted ``keys``, with a final default row for unknown keys."""

    keys: np.ndarray
    logs: np.ndarray


class HashedWords(NamedTuple):
    """The flattened words of a batch of texts, each with its ``text`` index and three hashes."""

    text: np.ndarray
    word: np.ndarray
    stem: np.ndarray
    previous: np.ndarray


# Maps "stems", "words", "pairs" and "contexts" (back-off weights) to the two arrays of their LogProbTable.
Models = dict[str, tuple[np.ndarray, np.ndarray]]


def tokenize_and_hash(texts: list[str]) -> HashedWords:
    """Split lower-cased texts into alphanumeric tokens and hash them with a vectorized rolling hash."""
    lowered = [f"{text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    boundaries = np.flatnonzero(
        np.diff(np.strings.isalnum(code_points.view("<U1")), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    powers, inverse_powers = (
        np.full(len(code_points), pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.cumulative_sum(code_points * powers, include_initial=True)
    word_hashes, stem_hashes = (
        ((prefix_sums[stop] - prefix_sums[starts]) * inverse_powers[starts]).view(
            np.int64
        )
        for stop in (ends, np.minimum(ends, starts + STEM_CHARACTERS))
    )
    text_ids = np.searchsorted(
        np.cumsum([len(text) for text in lowered]), starts, "right"
    )
    return HashedWords(
        text_ids,
        word_hashes,
        stem_hashes,
        np.where(np.diff(text_ids, prepend=-1) == 0, np.roll(word_hashes, 1), _START),
    )


def log_likelihoods(models: Models, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and its natural log-likelihood under class 0 and class 1."""
    words = tokenize_and_hash(texts)
    unique_words, first_indices, inverse_indices = np.unique(
        words.word, return_index=True, return_inverse=True
    )
    unigram_log_probs = _look_up_log_probs(
        models["words"],
        unique_words,
        _look_up_log_probs(models["stems"], words.stem[first_indices]),
    )
    backoff_log_probs = (
        _look_up_log_probs(models["contexts"], words.previous)
        + unigram_log_probs[inverse_indices]
    )
    log_probs = _look_up_log_probs(
        models["pairs"], _pair_keys(words.previous, words.word), backoff_log_probs
    )
    return np.bincount(words.text, minlength=len(texts)), _sum_by_group(
        words.text, log_probs, len(texts)
    )


def unseen_word_margin(models: Models) -> float:
    """Return the log-likelihood ratio of class 1 to class 0 for a word estimated only from the shared counts."""
    log_prob_0, log_prob_1 = LogProbTable(*models["stems"]).logs[-1]
    return float(log_prob_1 - log_prob_0)


def fit_models(texts: DataFrame, max_entries: int = MAX_ENTRIES) -> Models:
    """Count the n-grams in ``text`` per ``label`` (0 or 1) with Spark, and estimate both models from the counts.

    Only the ``max_entries`` most frequent words and as many bigrams are collected, which bounds the model size.
    """
    with staged(_pair_counts(texts)) as pair_counts_df:
        top_words = _most_frequent(_word_counts(pair_counts_df), max_entries)
        top_pairs = _most_frequent(
            pair_counts_df.filter("count0 + count1 > 2"), max_entries
        )
    return {
        name: tuple(table)
        for name, table in _estimate_log_prob_tables(top_words, top_pairs).items()
    }


def _word_lists(texts: list[str]) -> pa.ListArray:
    words = tokenize_and_hash(texts)
    word_structs = pa.StructArray.from_arrays(words[1:], HashedWords._fields[1:])
    return pa.ListArray.from_arrays(
        np.searchsorted(words.text, np.arange(len(texts) + 1)), word_structs
    )


def _pair_counts(texts: DataFrame) -> DataFrame:
    """Count the distinct words that precede each bigram, per class."""
    words_type = pa.list_(pa.struct(dict.fromkeys(HashedWords._fields[1:], pa.int64())))
    tokenized_df = texts.select(
        "label", map_texts(_word_lists, words_type, "text").alias("words")
    )
    exploded_df = tokenized_df.select(
        "*", F.posexplode("words").alias("position", "current")
    )
    trigrams_df = exploded_df.select(
        "label",
        "current.*",
        F.get("words", F.col("position") - 1)["previous"].alias("earlier"),
    )
    count_exprs = [
        F.count_if(F.col("label") == label).alias(f"count{label}") for label in (0, 1)
    ]
    return trigrams_df.distinct().groupBy("previous", "word", "stem").agg(*count_exprs)


def _word_counts(pair_counts_df: DataFrame) -> DataFrame:
    """Return each word's per-class ``count``, and the ``total`` count and distinct ``kinds`` of bigrams it starts."""
    continuations_df = pair_counts_df.selectExpr(
        "word", "stem", *(f"least(count{label}, 1) AS count{label}" for label in (0, 1))
    )
    contexts_df = pair_counts_df.selectExpr(
        "previous AS word",
        *(f"count{label} AS total{label}" for label in (0, 1)),
        *(f"least(count{label}, 1) AS kinds{label}" for label in (0, 1)),
    )
    combined_df = continuations_df.unionByName(contexts_df, allowMissingColumns=True)
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[2:]
    ]
    return combined_df.groupBy("word").agg(
        F.zeroifnull(F.max("stem")).alias("stem"), *sum_exprs
    )


def _most_frequent(counts_df: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Collect the most frequent rows as column arrays sorted by ``word``, stacking per-class columns into 2-D arrays."""
    table = (
        counts_df.orderBy(-F.col("count0") - F.col("count1"), *counts_df.columns[:2])
        .limit(limit)
        .toArrow()
    )
    table = table.sort_by("word")
    columns = {name: table[name].to_numpy() for name in table.column_names}
    for name in [name.removesuffix("0") for name in columns if name.endswith("0")]:
        columns[name] = np.column_stack(
            [columns.pop(f"{name}{label}") for label in (0, 1)]
        )
    return columns


def _estimate_log_prob_tables(
    contexts: dict[str, np.ndarray], pairs: dict[str, np.ndarray]
) -> dict[str, LogProbTable]:
    words = {
        name: values[contexts["word"] != _START] for name, values in contexts.items()
    }
    stems, stem_ids = np.unique(words["stem"], return_inverse=True)
    stem_counts = _sum_by_group(stem_ids, words["count"], len(stems))
    stem_probs, unseen_stem_probs = _back_off_to_shared_counts(
        stem_counts, np.zeros(len(stems), int), 1
    )
    suffix_probs, unseen_suffix_probs = _back_off_to_shared_counts(
        words["count"], stem_ids, len(stems)
    )
    word_probs = stem_probs[stem_ids] * suffix_probs

    in_vocabulary = np.isin(pairs["previous"], contexts["word"]) & np.isin(
        pairs["word"], words["word"]
    )
    pairs = {name: values[in_vocabulary] for name, values in pairs.items()}
    context_ids = contexts["word"].searchsorted(pairs["previous"])
    word_ids = words["word"].searchsorted(pairs["word"])
    is_significant, pair_probs, backoff_weights = _apply_absolute_discounting(
        pairs["count"],
        context_ids,
        contexts["total"],
        contexts["kinds"],
        word_probs[word_ids],
    )
    weighted_contexts = np.unique(context_ids[is_significant])
    return {
        "stems": _build_log_prob_table(
            stems, stem_probs * unseen_suffix_probs, unseen_stem_probs
        ),
        "words": _build_log_prob_table(words["word"], word_probs),
        "pairs": _build_log_prob_table(
            _pair_keys(pairs["previous"], pairs["word"])[is_significant],
            pair_probs[is_significant],
        ),
        "contexts": _build_log_prob_table(
            contexts["word"][weighted_contexts], backoff_weights[weighted_contexts]
        ),
    }


def _back_off_to_shared_counts(
    counts: np.ndarray, context_ids: np.ndarray, num_contexts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability of each event, and of an unseen event per context, backing off to pooled counts."""
    pooled_counts = counts.sum(axis=1, keepdims=True)
    shared_probs = (pooled_counts - DISCOUNT) / _sum_by_group(
        context_ids, pooled_counts, num_contexts
    )[context_ids]
    totals = _sum_by_group(context_ids, counts, num_contexts)
    distinct_counts = _sum_by_group(context_ids, counts > 0, num_contexts)
    _, probs, backoff_weights = _apply_absolute_discounting(
        counts, context_ids, totals, distinct_counts, shared_probs
    )
    return probs, backoff_weights * (
        1 - _sum_by_group(context_ids, shared_probs, num_contexts)
    )


def _apply_absolute_discounting(
    counts: np.ndarray,
    context_ids: np.ndarray,
    totals: np.ndarray,
    distinct_counts: np.ndarray,
    lower_order_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply absolute discounting to one n-gram order, interpolating with ``lower_order_probs``.

    Returns a mask of the events with class-specific estimates, the probability of each event, and the back-off weight
    that makes each context's probabilities sum to one.
    """
    context_totals = np.maximum(totals[context_ids], 1)
    rates = counts / context_totals
    pooled_rate = (counts.sum(axis=1) / context_totals.sum(axis=1))[:, None]
    rate_ratios = np.divide(
        rates, pooled_rate, out=np.ones_like(rates), where=counts > 0
    )
    g_statistic = 2 * (counts * np.log(rate_ratios)).sum(axis=1)
    is_significant = (g_statistic >= _LEAST_EVIDENCE) & (
        rates.max(axis=1) >= _LEAST_RATIO * rates.min(axis=1)
    )
    is_significant &= (totals[context_ids] > 0).all(axis=1)

    class_probs = (
        np.maximum(counts - DISCOUNT, 0)
        + DISCOUNT * distinct_counts[context_ids] * lower_order_probs
    ) / context_totals
    backoff_weights = np.divide(
        *(
            1
            - _sum_by_group(
                context_ids[is_significant], probs[is_significant], len(totals)
            )
            for probs in (class_probs, lower_order_probs)
        )
    )
    return (
        is_significant,
        np.where(
            is_significant[:, None],
            class_probs,
            backoff_weights[context_ids] * lower_order_probs,
        ),
        backoff_weights,
    )


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T]
    ).astype(float)


def _pair_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return previous * 0x2545F4914F6CDD1D + word


def _build_log_prob_table(
    keys: np.ndarray, probs: np.ndarray, default: np.ndarray | tuple = (1, 1)
) -> LogProbTable:
    order = np.argsort(keys)
    return LogProbTable(keys[order], np.log(np.vstack([probs[order], default])))


def _look_up_log_probs(
    table: LogProbTable, query_keys: np.ndarray, default: np.ndarray | None = None
) -> np.ndarray:
    keys, log_probs = table
    indices = np.searchsorted(keys, query_keys)
    found = np.append(keys, _START)[indices] == query_keys
    return np.where(
        found[:, None],
        log_probs[indices],
        log_probs[-1] if default is None else default,
    )
