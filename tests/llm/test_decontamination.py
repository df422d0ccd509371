import re
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simledger.llm.decontamination import (
    measure_contamination,
    longest_matches,
    remove_contaminated,
)
from simledger.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    sort_nulls_last,
    lower,
    random_text,
    collect_sorted_tuples,
    random_words,
)

LONG_ITEM = random_words(1, 40)
BENCHMARK_ITEMS = [
    (1, " ".join(LONG_ITEM)),
    (10, "Short, but whole!"),
    (2, " ".join(LONG_ITEM[5:25])),
    (2, "one"),
    (3, None),
    (4, "..."),
    (5, "echo " * 30),
    (None, "an item without id"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(LONG_ITEM).upper(),
    "-".join(LONG_ITEM[:12]),
    f"{random_text(2, 247)} {' '.join(LONG_ITEM[-13:])}",
    f"{random_text(3, 248)} {' '.join(LONG_ITEM[-13:])}",
    " ".join(LONG_ITEM[:7]),
    " ".join(LONG_ITEM[7:14]),
    f"short but whole {' '.join(LONG_ITEM[8:23])} SHORT BUT WHOLE short but",
    "echo " * 500,
    f"{random_text(4, 60_000)} an item without id {' '.join(LONG_ITEM)}",
    *(random_text(seed, 50) for seed in range(5, 15)),
]
ROWS = [
    *enumerate(TEXTS),
    (8, TEXTS[8]),
    (8, "same id, other text"),
    (None, "one"),
    (None, "two"),
]


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(doc_id, text):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split(item)) for item_id, item in BENCHMARK_ITEMS):
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture(scope="module")
def items(spark):
    return make_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(1, 2), min_size=1))
def test_suffix_array_finds_all_occurrences_and_longest_prefix(text, pattern):
    index = SuffixArray(np.array([*text, 0]))
    query = np.array(pattern), np.array([0]), np.array([len(pattern)])

    def find_offsets(length):
        return [
            i for i in range(len(text) + 1) if text[i : i + length] == pattern[:length]
        ]

    (low,), (high,) = index.occurrences(*query)
    assert sorted(index.suffixes[low:high]) == find_offsets(len(pattern))
    (length,), (offset,) = index.longest_matches(*query)
    assert length == max(
        n for n in range(len(pattern) + 1) if find_offsets(n)
    ) and offset in find_offsets(length)


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_contamination_matches_brute_force(spark, items, block_bytes):
    result_df = measure_contamination(
        make_documents_df(spark, ROWS), items, block_bytes=block_bytes
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_tuples(result_df, *columns) == sort_nulls_last(
        brute_force(*row) for row in set(ROWS)
    )


def test_removes_only_contaminated_rows(spark, items):
    result_df = remove_contaminated(make_documents_df(spark, ROWS), items)
    clean_rows = [row for row in ROWS if not brute_force(*row)[-1]]
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        make_documents_df(spark, clean_rows)
    )
    assert (11, TEXTS[11]) in clean_rows and (10, TEXTS[10]) not in clean_rows


def test_longest_matches_returns_correct_lengths_and_offsets(spark):
    docs = [random_words(seed, 80, vocabulary=4) for seed in range(12)]
    benchmark_items = [
        random_words(seed, 30, vocabulary=4) for seed in range(20, 24)
    ] + [["unseen"]]
    matches = longest_matches(
        make_documents_df(spark, enumerate(map(" ".join, docs))),
        make_df(
            spark,
            enumerate(map(" ".join, benchmark_items)),
            "item_id long, text string",
        ),
    ).collect()
    assert sorted(row.item_id for row in matches) == ["0", "1", "2", "3"]
    for row in matches:
        item = benchmark_items[int(row.item_id)]
        max_length = max(
            SequenceMatcher(None, item, doc).find_longest_match().size for doc in docs
        )
        assert row.n_words == max_length
        assert (
            docs[row.doc_id][row.doc_start :][:max_length]
            == item[row.item_start :][:max_length]
        )


def test_handles_empty_inputs(spark, items):
    assert measure_contamination(make_documents_df(spark, []), items).isEmpty()
    assert remove_contaminated(
        make_documents_df(spark, ROWS), items.limit(0)
    ).count() == len(ROWS)
