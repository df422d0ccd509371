from collections import Counter

import pytest

from simledger.llm.mixing import (
    MixConfig,
    mix_sources,
    compute_source_rates,
    word_count,
)
from tests.llm.corpora import make_df, collect_sorted_tuples, with_clashing_columns

# Source weights, in code point order: B 5, a 2, empty 1, z 5, é 2 and null 1.
SOURCE_SIZES = {"B": 100, "a": 4000, "z": 1000, "é": 700, None: 2200}
ROWS = [
    (1 + 10_000 * source_index + doc_index, source, "two\xa0joined\twords")
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for doc_index in range(size // 2)
] + [(-1, "empty", None), (-2, "empty", " \n")]


def make_corpus_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "doc_id long, source string, text string")
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    rates_df = compute_source_rates(
        make_corpus_df(spark, ROWS), MixConfig(), word_count()
    )
    # Capped sources use 3,600 of the 12,000-word budget. The remainder is split 2:1.
    expected = {"B": 200, "z": 2000, "é": 1400, "a": 5600, None: 2800, "empty": 0}
    assert dict(collect_sorted_tuples(rates_df, "source", "target")) == pytest.approx(
        expected
    )


def test_samples_at_source_rate_regardless_of_partitioning(spark):
    mixed_df = mix_sources(make_corpus_df(spark, ROWS))
    sampled_rows = collect_sorted_tuples(mixed_df)
    assert mixed_df.columns == make_corpus_df(spark, []).columns
    assert sampled_rows == collect_sorted_tuples(
        mix_sources(make_corpus_df(spark, ROWS[::-1]).repartition(5))
    )
    copies_by_doc = Counter(row[:2] for row in sampled_rows)
    for source, rate in {"B": 2, "z": 2, "a": 1.4, None: 28 / 22, "empty": 0}.items():
        counts = [copies_by_doc[row[:2]] for row in ROWS if row[1] == source]
        assert set(counts) == {rate // 1, -(-rate // 1)}
        assert sum(counts) == pytest.approx(rate * len(counts), rel=0.04)


def test_explicit_weights_downsample_listed_sources_and_exclude_others(spark):
    config = MixConfig({"a": 1, None: 1, "absent": 9}, budget=0.25)
    source_counts = Counter(
        row.source for row in mix_sources(make_corpus_df(spark, ROWS), config).collect()
    )
    assert source_counts == pytest.approx({"a": 500, None: 500}, rel=0.12)


def test_upsamples_duplicate_rows_long_texts_and_null_ids(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "y " * 100_000)]
    mixed_df = mix_sources(make_corpus_df(spark, rows), MixConfig(budget=5))
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(
        make_corpus_df(spark, rows * 2)
    )


def test_samples_documents_with_null_ids_independently(spark):
    rows = [(None, "a", f"text{i}") for i in range(2000)]
    assert mix_sources(make_corpus_df(spark, rows)).count() == pytest.approx(
        3000, rel=0.04
    )


def test_empty_table(spark):
    assert mix_sources(make_corpus_df(spark, [])).isEmpty()
