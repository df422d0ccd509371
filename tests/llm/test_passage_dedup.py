import time
from pathlib import Path

import numpy as np
import pyarrow.dataset as ds
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from simledger.llm import passage_sources
from simledger.llm.arrays import mix64, counts_to_offsets
from simledger.llm.compact_windows import build_compact_windows
from simledger.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    lower,
    random_text,
    random_words,
)

EXACT = random_text(1, 50)
SHORT = random_text(2, 49)
LONG = random_text(3, 300)


def surround_with_random_text(passage, seed, before=80):
    return (
        f"{random_text(1000 + seed, before)}\n{passage}\n{random_text(2000 + seed, 70)}"
    )


TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS * 2)),
    **{
        100
        + seed: surround_with_random_text(EXACT.upper() if seed % 2 else EXACT, seed)
        for seed in range(40)
    },
    **{200 + seed: surround_with_random_text(SHORT, 50 + seed) for seed in range(3)},
    **{
        300
        + seed: surround_with_random_text(
            replace_random_words(LONG, seed, edits=min(seed, 6)), 60 + seed
        )
        for seed in range(20)
    },
    400: f"{random_text(4, 90)} {random_text(4, 90)}",
    500: "echo " * 3000,
    501: "echo " * 70,
    600: surround_with_random_text(EXACT, 90, before=60_000),
    700: f"{random_text(5, 60)} {random_text(6, 200)} {random_text(7, 60)}",
    701: f"{random_text(7, 60)} {random_text(8, 10)} {random_text(5, 60)}",
}


@settings(max_examples=100)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1), st.integers(1, 8)
)
def test_each_long_span_maps_to_one_window_keyed_by_its_minhash(texts, width):
    tokens = mix64(np.array(sum(texts, []), np.int64))
    offsets = counts_to_offsets(list(map(len, texts)))
    windows = build_compact_windows(tokens, offsets, 1, width)
    key_by_token_set = {}
    for doc_start, doc_end in zip(offsets, offsets[1:]):
        for start, end in (
            (s, e)
            for s in range(doc_start, doc_end)
            for e in range(s + width, doc_end + 1)
        ):
            contains_span = (windows.left <= start) & (end <= windows.right)
            (key,) = windows.key[
                contains_span & (start <= windows.centre) & (windows.centre < end)
            ]
            assert key_by_token_set.setdefault(frozenset(tokens[start:end]), key) == key


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [*TEXTS.items(), (400, TEXTS[400]), (101, TEXTS[101]), (None, EXACT)]
    result_rows = remove_repeated_passages(
        make_documents_df(spark, rows[::-1])
    ).collect()
    assert len(result_rows) == len(TEXTS) + 2
    return {row.doc_id: row for row in result_rows}


def test_removes_only_the_duplicate_passage_from_later_documents(cleaned):
    for doc_id, start in [*((doc_id, 80) for doc_id in range(101, 140)), (600, 60_000)]:
        row = cleaned[doc_id]
        assert list(map(tuple, row.passages)) == [
            (start, start + 50, 100, 80, 130, 1.0)
        ]
        assert row.text == TEXTS[doc_id].replace(EXACT, "").replace(EXACT.upper(), "")
        assert (row.n_words, row.n_removed) == (start + 120, 50)


def test_preserves_first_occurrences_short_repeats_and_edge_case_texts(cleaned):
    for doc_id in [
        *range(2 * len(EDGE_CASE_TEXTS)),
        100,
        200,
        201,
        202,
        300,
        400,
        500,
        700,
    ]:
        assert (cleaned[doc_id].text, cleaned[doc_id].n_removed) == (TEXTS[doc_id], 0)


def test_detects_edited_repetitive_and_reordered_passages(cleaned):
    assert all(260 <= cleaned[doc_id].n_removed <= 300 for doc_id in range(301, 320))
    assert cleaned[501].n_removed == 70
    assert cleaned[701].text.strip() == random_text(8, 10)


def test_reported_similarity_matches_exact_jaccard(cleaned):
    def get_span_shingles(doc_id, start, end):
        words = lower(TEXTS[doc_id]).split()[start:end]
        return set(zip(*(words[offset:] for offset in range(5))))

    for row in cleaned.values():
        for start, end, *source_span, similarity in row.passages:
            passage_shingles = get_span_shingles(row.doc_id, start, end)
            source_shingles = get_span_shingles(*source_span)
            assert (
                similarity
                == len(passage_shingles & source_shingles)
                / len(passage_shingles | source_shingles)
                >= 0.75
            )
            assert end - start >= 50 and source_span[0] < row.doc_id


def test_partial_matches_in_earlier_documents_do_not_mask_duplicates(spark):
    texts = {}
    for base_id, length, fragment_length in [(0, 60, 45), (200, 60, 55), (400, 70, 30)]:
        words = random_words(20 + base_id, length)
        for start in range(
            0, length - fragment_length + 1 if fragment_length < 50 else 1, 5
        ):
            texts[base_id + start] = " ".join(words[start : start + fragment_length])
        texts[base_id + 100] = texts[base_id + 101] = " ".join(words)
    texts[501] = " ".join([*words[:35], "changed", *words[36:]])
    rows = [
        (doc_id, surround_with_random_text(text, doc_id))
        for doc_id, text in texts.items()
    ]
    modified_rows = (
        remove_repeated_passages(make_documents_df(spark, rows))
        .filter("n_removed > 0")
        .collect()
    )
    assert {
        row.doc_id: [passage[:3] for passage in row.passages] for row in modified_rows
    } == {
        101: [(80, 140, 100)],
        300: [(80, 135, 200)],
        301: [(80, 140, 300)],
        501: [(80, 150, 500)],
    }


def test_removes_all_exact_duplicates_composed_of_frequent_lines(scaled_out):
    lines = [random_words(30 + i, 18) for i in range(8)]
    rng = np.random.default_rng(0)
    texts = [
        sum((lines[line_index] for line_index in rng.permutation(8)[:4]), [])
        for _ in range(80)
    ]
    result_df = remove_repeated_passages(
        make_documents_df(scaled_out, enumerate(map(" ".join, texts)))
    )
    first_doc_by_passage, n_duplicates = {}, 0
    for row in sorted(result_df.collect()):
        words = texts[row.doc_id]
        removed_positions = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        for start in range(len(words) - 49):
            if (
                first_doc_by_passage.setdefault(
                    tuple(words[start : start + 50]), row.doc_id
                )
                < row.doc_id
            ):
                n_duplicates += 1
                assert removed_positions.issuperset(range(start, start + 50))
    assert n_duplicates > 50


def test_frequent_line_does_not_materialize_all_document_pairs(spark, monkeypatch):
    texts = [
        f"{random_text(3000 + i, 10)} {random_text(40, 45)} {random_text(4000 + i, 10 + i // 20)} {random_text(i % 20, 8)}"
        for i in range(300)
    ]
    texts.append(texts[-1])
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_rows = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert [(row.doc_id, row.text) for row in result_rows if row.n_removed] == [
        (300, "")
    ]
    assert max(row_counts) < sum(row.n_words for row in result_rows)


def test_results_are_independent_of_tile_size(spark, monkeypatch):
    documents_df = make_documents_df(
        spark, [(seed, replace_random_words(LONG, seed, edits=9)) for seed in range(60)]
    )
    expected = sorted(remove_repeated_passages(documents_df).collect())
    monkeypatch.setattr(passage_sources, "TILE_SHINGLES", 1000)
    assert sorted(remove_repeated_passages(documents_df).collect()) == expected


def test_cleans_up_shuffle_files_and_restores_spark_conf(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    remove_repeated_passages(make_documents_df(spark, enumerate([LONG, LONG])))
    deadline = time.monotonic() + 10
    while (
        remaining_files := list_shuffle_files() - files_before
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining_files and spark.conf.getAll == conf_before


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
