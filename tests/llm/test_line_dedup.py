from collections import Counter

import numpy as np
import pytest

from simledger.llm.cuckoo import CuckooFilter, FilterFullError
from simledger.llm.line_dedup import LineIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_nulls_last,
    lower,
    random_text,
    collect_sorted_tuples,
)

FREQUENCY_THRESHOLD = 3
FIRST_BATCH = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, "Footer\nown\n\n  \nfooter\nÉ"),
    (11, " \tFOOTER\r\nalmost\n\nÉ"),
    (11, " \tFOOTER\r\nalmost\n\nÉ"),
    (12, "footer"),
    (13, "almost\n\né\n\xa0footer"),
    (None, "almost\nfooter"),
    (14, "footer\n" + random_text(0, 40_000).replace("0 ", "0\n")),
]
SECOND_BATCH = [
    (20 + seed, "almost\n" + random_text(seed, 60, 90).replace(" ", "\n"))
    for seed in range(8)
]


def brute_force(indexed_rows, rows_to_clean):
    def normalize_lines(text):
        return [line.strip(" \t\n\v\f\r") for line in lower(text).split("\n")]

    doc_line_pairs = {
        (i, key)
        for i, text in indexed_rows
        if i is not None
        for key in normalize_lines(text)
        if key
    }
    doc_frequencies = Counter(key for _, key in doc_line_pairs)
    for doc_id, text in rows_to_clean:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line, key in zip(lines, normalize_lines(text))
            if doc_frequencies[key] < FREQUENCY_THRESHOLD
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.fixture(scope="module")
def index(spark):
    return LineIndex.empty(spark, FREQUENCY_THRESHOLD, n_shards=2).insert(
        make_documents_df(spark, FIRST_BATCH)
    )


def test_cuckoo_filter_supports_deletion_without_false_negatives():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 53_000)
    cuckoo_filter = CuckooFilter(CuckooFilter.holding(keys[:3000]).to_bytes())
    cuckoo_filter.delete(keys[:1000])
    assert cuckoo_filter.may_contain(keys[1000:3000]).all()
    assert (
        cuckoo_filter.may_contain(keys[:1000]).sum() <= 2
        and cuckoo_filter.may_contain(keys[3000:]).sum() < 20
    )
    with pytest.raises(FilterFullError):
        cuckoo_filter.insert(keys[3000:6000])


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_cleaning_matches_brute_force(spark, index, broadcast_bytes):
    cleaned_df = index.clean(
        make_documents_df(spark, FIRST_BATCH + SECOND_BATCH), broadcast_bytes
    )
    assert collect_sorted_tuples(cleaned_df) == sort_nulls_last(
        brute_force(FIRST_BATCH, FIRST_BATCH + SECOND_BATCH)
    )


def test_incremental_inserts_and_deletes_match_full_recompute(spark, index, tmp_path):
    documents_df = make_documents_df(spark, FIRST_BATCH + SECOND_BATCH)
    index.insert(documents_df).save(str(tmp_path / "index"))
    index_after_insert = LineIndex.load(spark, str(tmp_path / "index"))
    assert collect_sorted_tuples(
        index_after_insert.clean(documents_df)
    ) == sort_nulls_last(
        brute_force(FIRST_BATCH + SECOND_BATCH, FIRST_BATCH + SECOND_BATCH)
    )

    index_after_delete = index_after_insert.delete(
        make_documents_df(spark, [*SECOND_BATCH, (12, None), (999, None), (None, None)])
    )
    remaining_rows = [row for row in FIRST_BATCH if row[0] != 12]
    assert collect_sorted_tuples(
        index_after_delete.clean(documents_df)
    ) == sort_nulls_last(brute_force(remaining_rows, FIRST_BATCH + SECOND_BATCH))
    filter_bytes = b"".join(row.content for row in index_after_delete.filters.collect())
    assert np.count_nonzero(np.frombuffer(filter_bytes, "<u2")) == 1


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    empty_index = LineIndex.empty(spark).insert(empty_df)
    assert empty_index.clean(empty_df).isEmpty()
    assert collect_sorted_tuples(
        empty_index.clean(make_documents_df(spark, [(1, None)]))
    ) == [(1, 1, 0, "")]
