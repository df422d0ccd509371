import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simledger.llm import jaccard_join
from simledger.llm.divide_skip import InvertedIndex
from simledger.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    lower,
    min_id_by_component,
    random_text,
    collect_sorted_tuples,
    random_words,
)

BASE = random_text(1, 150)
CHAIN = random_words(2, 200)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "a b c d",
    "A\tb  c\nd",
    "a b c d e",
    "echo " * 300,
    "echo " * 5,
    # These pairs share 30 and 29 of 40 shingles: exactly at the threshold and just below it.
    *(random_text(3, 44), random_text(3, 34), random_text(4, 44), random_text(4, 33)),
    *(replace_random_words(BASE, seed, edits=seed % 7) for seed in range(60)),
    *(" ".join(CHAIN[start : start + 100]) for start in range(90, -1, -10)),
    *(
        f"{random_text(5, 60)} {random_text(seed, seed % 20)}"
        for seed in range(100, 130)
    ),
    random_text(6, 50_000),
    replace_random_words(random_text(6, 50_000), 7, edits=900),
]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) - {
        ()
    }


SHINGLE_SETS = list(map(shingles, TEXTS))
EXPECTED_PAIRS = [
    (a, b, shared, len(x) + len(y) - shared)
    for (a, x), (b, y) in combinations(enumerate(SHINGLE_SETS), 2)
    if (shared := len(x & y)) and 100 * shared >= 75 * (len(x) + len(y) - shared)
]


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(1, 9), min_size=1), min_size=1), st.integers(1, 100)
)
def test_divide_skip_matches_brute_force(token_sets, threshold_percent):
    weighted_sets = [
        {"size": sum(s), "lists": sorted(s), "weights": sorted(s)} for s in token_sets
    ]
    matches = InvertedIndex(weighted_sets).search(
        weighted_sets[0], threshold_percent, lambda set_id: set_id
    )
    query = token_sets[0]
    assert list(matches) == [
        (set_id, sum(query & candidate))
        for set_id, candidate in enumerate(token_sets)
        if 100 * sum(query & candidate) >= threshold_percent * sum(query | candidate)
    ]


@pytest.mark.parametrize(
    ("wanted", "expected"), [([0], []), ([0, 2], [2]), ([1, 3], [1, 3])]
)
def test_divide_skip_returns_only_requested_sets(wanted, expected):
    weighted_sets = [
        {"size": 1, "lists": [list_id], "weights": [1]} for list_id in (8, 9, 9, 9)
    ]

    def find_next_requested_id(min_id):
        return next((set_id for set_id in wanted if set_id >= min_id), None)

    matches = InvertedIndex(weighted_sets).search(
        weighted_sets[1], 75, find_next_requested_id
    )
    assert [set_id for set_id, _ in matches] == expected


@pytest.fixture(scope="module", params=[400, 65_536], ids=["many_shards", "few_shards"])
def join(request, spark):
    rows = [*enumerate(TEXTS), (30, TEXTS[30]), (None, BASE)]
    return JaccardJoin(make_documents_df(spark, rows), shard_postings=request.param)


def test_components_match_brute_force(join):
    component_ids = min_id_by_component(
        range(len(TEXTS)), (pair[:2] for pair in EXPECTED_PAIRS)
    )
    assert collect_sorted_tuples(join.components()) == [
        (i, len(s), component_ids[i]) for i, s in enumerate(SHINGLE_SETS)
    ]


def test_links_and_members_match_brute_force(join):
    representatives = [
        SHINGLE_SETS.index(s) if s else i for i, s in enumerate(SHINGLE_SETS)
    ]
    assert collect_sorted_tuples(join.members(), "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_tuples(join.links()) == [
        pair for pair in EXPECTED_PAIRS if {*pair[:2]} <= {*representatives}
    ]


def test_large_shard_is_not_replicated_per_small_shard(spark, monkeypatch):
    suffixes = [random_text(200 + i, 10) for i in range(40)]
    texts = [f"{BASE} {suffix}" for suffix in suffixes] + suffixes
    captured_rows = []
    original_map_batches = jaccard_join.map_batches

    def spy_map_batches(tasks_df, *args):
        captured_rows.extend(
            row[0] for row in tasks_df.selectExpr("to_json(struct(*))").collect()
        )
        return original_map_batches(tasks_df, *args)

    monkeypatch.setattr(jaccard_join, "map_batches", spy_map_batches)
    pairs_df = JaccardJoin(make_documents_df(spark, enumerate(texts))).links()
    assert collect_sorted_tuples(pairs_df, "a", "b") == list(combinations(range(40), 2))
    assert len(texts) <= "".join(captured_rows).count('"lists"') <= 2 * len(texts)


def test_keeps_one_row_per_duplicate_cluster(spark):
    expected = [(1, BASE), (3, "other"), (4, None), (5, None), (None, BASE)]
    documents_df = make_documents_df(
        spark,
        [
            (2, replace_random_words(BASE, 1, edits=1)),
            (1, BASE),
            (3, "other"),
            *expected,
        ],
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(documents_df)
    ) == collect_sorted_tuples(make_documents_df(spark, expected))


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
