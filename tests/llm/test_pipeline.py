"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.rows import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_documents_df,
    prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import make_text_with_phrases

CLEAN_DOCUMENTS = [(100 + i, prose(i, 100)) for i in range(60)]
TOXIC_DOCUMENTS = [
    (200 + i, make_text_with_phrases(("toxic", i), *["grumbolt"] * 4))
    for i in range(60)
]
ARTICLE = prose("article", 3000)
ITEM = prose("item", 30)
DUPLICATE_AND_CONTAMINATED_DOCUMENTS = [
    (300, prose("copy")),
    (301, prose("copy")),
    (302, ARTICLE),
    (303, f"{ARTICLE} Fin"),
    (304, f"Quiz: {ITEM}"),
]


def write_corpus(spark, directory, rows) -> str:
    labels = [
        (doc_id, 1, int(doc_id >= 200))
        for doc_id, _ in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS
        if doc_id % 10
    ]
    tables = {
        "documents": with_conflicting_columns(make_documents_df(spark, rows)),
        "labels": table(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": table(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, output_dir):
    source_dir = write_corpus(
        spark,
        tmp_path,
        [
            *EDGE_CASE_DOCUMENTS,
            *CLEAN_DOCUMENTS,
            *TOXIC_DOCUMENTS,
            *DUPLICATE_AND_CONTAMINATED_DOCUMENTS,
        ],
    )
    result_df = corpus_pipeline.run(spark, source_dir, output_dir)

    dropped_ids_by_stage = {
        "toxicity": [doc_id for doc_id, _ in TOXIC_DOCUMENTS],
        "exact_dedup": [1, None, 7, 300],
        "near_dedup": [3, 303],
        "decontamination": [304],
    }
    before_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    for stage, dropped_ids in dropped_ids_by_stage.items():
        after_df = spark.read.parquet(f"{output_dir}/{stage}")
        assert after_df.dtypes == before_df.dtypes and collect_multiset(
            after_df
        ) <= collect_multiset(before_df)
        assert sorted(
            (
                row[0]
                for row in (
                    collect_multiset(before_df) - collect_multiset(after_df)
                ).elements()
            ),
            key=str,
        ) == sorted(dropped_ids, key=str)
        before_df = after_df
    assert collect_multiset(result_df, "doc_id") == collect_multiset(
        before_df, "doc_id"
    )
    assert result_df.filter("n_tokens != size(ids)").isEmpty()


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_null_corpus(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows)
    ).count() == len(rows)
