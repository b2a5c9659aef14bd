"""Tests for the toxicity and quality classifiers: numerical correctness, held-out accuracy and edge cases."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanledger.llm import queries
from spanledger.llm.boosting import BoostingParams, fit_forest, predict
from spanledger.llm.documents import sample_labelled_rows
from spanledger.llm.kneser_ney import fit_models, tokenize_and_hash, log_likelihoods
from spanledger.llm.quality import (
    compute_document_features,
    score_quality,
    train_quality,
)
from spanledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    get_physical_plan,
    prose,
    table,
    with_conflicting_columns,
)

CLASSIFIERS = {
    "toxic": (train_toxicity, score_toxicity),
    "quality": (train_quality, score_quality),
}
QUERIES = {"toxic": queries.toxicity_scores, "quality": queries.quality_scores}


def make_text_with_phrases(seed: object, *phrases: str) -> str:
    """Generate filler text with the phrases (placeholders for insults) inserted at random positions."""
    words = prose(seed, 100).split()
    rng = random.Random(str(seed))
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def labels(spark, rows):
    return table(spark, "doc_id long, label int", rows)


@pytest.fixture(scope="module")
def examples() -> list[tuple[int, str, int]]:
    """Return labelled examples in which one word is toxic on its own and two others only as a bigram."""
    phrase_groups = [("grumbolt",) * 3, ("wet sock",) * 3, *[("wet", "sock") * 3] * 2]
    return [
        (i, make_text_with_phrases(i, *phrase_groups[i % 4]), int(i % 4 < 2))
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def toxicity_model(spark, examples):
    training_df = table(spark, "doc_id long, text string, label int", examples)
    return train_toxicity(training_df.drop("label"), training_df.drop("text"))


def test_word_hashes_are_independent_of_position():
    tokens = tokenize_and_hash(["Über-all, overall", "", "x overalls ÜBER"])
    assert tokens.text.tolist() == [0, 0, 0, 2, 2, 2]
    assert tokens.word[0] == tokens.word[5] and len(set(tokens.word)) == 5
    assert tokens.stem[2] == tokens.stem[4]
    assert tokens.previous.tolist() == [0, *tokens.word[:2], 0, *tokens.word[3:5]]


def test_language_model_probabilities_sum_to_one(spark, examples):
    models = fit_models(table(spark, "doc_id long, text string, label int", examples))
    vocabulary = {
        word for _, text, _ in examples for word in text.replace(".", "").split()
    }
    long_stems = {word[:5] for word in vocabulary if len(word) >= 5}
    # One out-of-vocabulary word represents all unseen words with its stem. Stems under five letters have no unseen forms.
    next_words = [*vocabulary, *(f"{stem}qq" for stem in long_stems), "qqqqq"]
    stem_hashes, log_probs = models["stems"]
    unreachable_mass = np.exp(
        log_probs[:-1][
            np.isin(
                stem_hashes,
                tokenize_and_hash([word for word in vocabulary if len(word) < 5]).stem,
            )
        ]
    ).sum(0)
    for context in ("", "wet", "ba", "unseen"):
        context_log_probs = log_likelihoods(models, [context])[1]
        next_word_probs = np.exp(
            log_likelihoods(
                models, [f"{context} {next_word}" for next_word in next_words]
            )[1]
            - context_log_probs
        )
        backoff_weight = next_word_probs[-1] / np.exp(log_probs[-1])
        assert next_word_probs.sum(
            axis=0
        ) + backoff_weight * unreachable_mass == pytest.approx([1, 1])


def test_detects_toxic_words_unseen_variants_and_phrases(spark, toxicity_model):
    toxic = [("grumbolt",) * 3, ("GRUMBOLTS!",) * 4, ("wet sock",) * 3]
    clean = [(), ("sock wet",) * 3, ("never", "seen", "before")]
    input_df = with_conflicting_columns(
        make_documents_df(
            spark,
            enumerate(
                make_text_with_phrases("new", *phrases) for phrases in toxic + clean
            ),
        )
    )
    filtered_df = drop_toxic(input_df, toxicity_model)
    assert collect_multiset(filtered_df) == collect_multiset(
        input_df.filter("doc_id >= 3")
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_detects_toxicity_at_end_of_long_document(spark, toxicity_model):
    rows = [(1, prose(1, 30_000)), (2, prose(1, 30_000) + " grumbolt" * 1000)]
    assert collect_multiset(
        drop_toxic(make_documents_df(spark, rows), toxicity_model), "doc_id"
    ) == Counter([(1,)])


def test_training_deduplicates_by_doc_id(spark, examples, toxicity_model):
    variants = [
        (0, f"zz {make_text_with_phrases(i, 'wet sock')}", 1) for i in range(200)
    ]
    training_df = table(
        spark,
        "doc_id long, text string, label int",
        examples + examples[:40] * 5 + variants,
    )
    model = train_toxicity(training_df.drop("label"), training_df.drop("text"))
    assert model[1:] == pytest.approx(toxicity_model[1:])


def test_forest_predictions_match_tree_traversal():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(3000, 4))
    targets = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0)).astype(int)
    forest = fit_forest(
        features[:2000], targets[:2000], BoostingParams(trees=40, depth=3)
    )

    def predict_by_traversal(row: np.ndarray) -> float:
        log_odds = forest.base
        for feature, threshold, leaf in zip(
            forest.feature, forest.threshold, forest.leaf
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            log_odds += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-log_odds))

    scores = predict(forest, features[2000:])
    assert scores == pytest.approx(
        [predict_by_traversal(row) for row in features[2000:]]
    )
    assert np.mean((scores > 0.5) == targets[2000:]) > 0.98


def test_computes_document_features():
    features = compute_document_features("Go on.\n\nGo on.\n#1")
    assert (features["words"], features["lines"], features["distinct_word_share"]) == (
        5,
        3,
        3 / 5,
    )
    assert (features["repeated_line_share"], features["finished_line_share"]) == (
        1 / 3,
        2 / 3,
    )
    assert (features["symbol_share"], features["repeated_pair_share"]) == (
        1 / 17,
        1 / 5,
    )
    assert set(compute_document_features("").values()) == {0}


def test_training_sample_is_bounded_and_deterministic(spark):
    labels_df = labels(
        spark, [(None, 1), (1, None), (2, 7), *((doc_id, 1) for doc_id in range(3, 50))]
    )
    sample = collect_multiset(
        sample_labelled_rows(labels_df.select("doc_id"), labels_df, 10)
    )
    assert len(sample) == 10 and min(sample) >= (3, 1)
    assert (
        collect_multiset(
            sample_labelled_rows(
                labels_df.select("doc_id"),
                labels_df.union(labels_df).repartition(5),
                10,
            )
        )
        == sample
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS.values(), ids=CLASSIFIERS)
def test_trains_on_and_scores_edge_case_rows(spark, train, score):
    input_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    labels_df = labels(
        spark,
        [
            (1, 1),
            (2, 0),
            (4, None),
            (5, 1),
            (6, 0),
            (7, 1),
            (7, 0),
            (8, 0),
            (None, 1),
            (99, 1),
        ],
    )
    scored_rows = score(input_df, train(input_df, labels_df)).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2)}) == 1


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS.values(), ids=CLASSIFIERS)
def test_handles_empty_input(spark, train, score):
    model = train(make_documents_df(spark, []), labels(spark, []))
    assert collect_multiset(
        score(make_documents_df(spark, [(1, "text"), (2, None)]), model), "score"
    ) == {(0.5,): 2}
    assert score(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("label", "folds", "fold"), [("toxic", 3, 1), ("quality", 5, 0)]
)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_sample_dir, label, folds, fold
):
    scored_df = QUERIES[label](spark, large_sample_dir)
    rows = scored_df.join(
        queries.read_table(spark, large_sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    confusion = Counter((row[label], row.predicted) for row in rows if row.held_out)
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[1, 1] >= 9 * confusion[1, 0]
    ), confusion


@pytest.mark.parametrize("label", QUERIES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_dir, tmp_path, label
):
    flipped_label = F.when(queries.is_held_out(label), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    overrides = {
        "labels": {label: flipped_label},
        "documents": {"lang": F.lit("xx"), "source": F.lit("other")},
    }
    for name, columns in overrides.items():
        modified_df = queries.read_table(spark, sample_dir, name).withColumns(columns)
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    scores = [
        dict(QUERIES[label](spark, str(path)).select("doc_id", "score").collect())
        for path in (sample_dir, tmp_path)
    ]
    assert scores[0] == pytest.approx(scores[1])
