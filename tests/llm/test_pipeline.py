from collections import Counter

import pytest

import corpus_pipeline
from simledger.sources.scratch import materialize
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {i: random_text(i, 120) for i in range(60)} | {60: None, 61: ""}
# Synthetic symbol-heavy texts simulate low-quality documents.
LOW_QUALITY_TEXTS = {
    100 + i: random_text(100 + i, 120).replace(" ", "### ") for i in range(20)
}
DUPLICATE_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: replace_random_words(CLEAN_TEXTS[2], 0, edits=1),
}
CONTAMINATED_TEXTS = {300: f"{random_text(300, 100)} {random_text(301, 20)}"}


def write_corpus(spark, folder, texts):
    rows = [(i, text, None, [None, "a", "b"][i % 3], None) for i, text in texts]
    labels = [(i, int(i in CLEAN_TEXTS), 0) for i in [*range(40), *range(100, 115)]]
    tables = {
        "documents": with_clashing_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
        "labels": make_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_df(
            spark, [(0, random_text(301, 20))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    texts = [
        *(
            CLEAN_TEXTS | LOW_QUALITY_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_TEXTS
        ).items(),
        (5, CLEAN_TEXTS[5]),
    ]
    corpus_dir = write_corpus(spark, tmp_path, texts)
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    _, filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, encoded_ids = (
        [i for (i,) in collect_sorted_tuples(df, "doc_id")] for df in stage_dfs
    )
    assert filtered_ids == sorted(
        [5, *CLEAN_TEXTS, *DUPLICATE_TEXTS, *CONTAMINATED_TEXTS]
    )
    assert deduplicated_ids == [
        *CLEAN_TEXTS,
        *CONTAMINATED_TEXTS,
    ] and decontaminated_ids == [*CLEAN_TEXTS]
    assert (
        set(mixed_ids) <= set(decontaminated_ids)
        and max(Counter(mixed_ids).values()) == 2
    )
    assert (
        len(mixed_ids) == pytest.approx(1.5 * len(decontaminated_ids), rel=0.15)
        and encoded_ids == mixed_ids
    )


def test_empty_corpus(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "tokens")).isEmpty()
