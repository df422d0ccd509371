import math

import numpy as np
import pytest

from simledger.llm.embedding_dedup import (
    ForestConfig,
    may_have_neighbor,
    find_near_duplicate_vectors,
    build_sketches,
)
from tests.llm.corpora import (
    make_df,
    min_id_by_component,
    collect_sorted_tuples,
    with_clashing_columns,
)


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<float>, label int"
    return with_clashing_columns(make_df(spark, rows, schema))


def brute_force(vectors, labels):
    unit_vectors = vectors.astype(np.float32).astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = min_id_by_component(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def run(spark, vectors, labels, forest):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return collect_sorted_tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), forest=forest)
    )


def test_clusters_duplicates_and_labels_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((200, 32))
    dense_cluster = base_vectors[0] + 0.01 * rng.standard_normal((150, 32))
    near_duplicates = base_vectors[:60] + 0.06 * rng.standard_normal((60, 32))
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            near_duplicates,
            base_vectors[:5],
            base_vectors[:5],
            3 * base_vectors[5:9],
        ]
    )
    labels = (np.arange(len(vectors)) % 9 == 0).astype(int)
    assert run(spark, vectors, labels, ForestConfig(leaf_size=24)) == brute_force(
        vectors, labels
    )


def test_deep_trees_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((800, 32)) + 0.5
    vectors = np.vstack(
        [base_vectors, base_vectors + 0.22 * rng.standard_normal(base_vectors.shape)]
    )
    labels = np.zeros(len(vectors), int)
    actual_counts = np.array(
        [row[1] for row in run(spark, vectors, labels, ForestConfig(leaf_size=48))]
    )
    expected_counts = np.array([row[1] for row in brute_force(vectors, labels)])
    assert 400 < expected_counts.sum() < 1400
    assert (
        actual_counts <= expected_counts
    ).all() and actual_counts.sum() >= 0.98 * expected_counts.sum()


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_finds_all_pairs_in_cluster_much_larger_than_leaf_size(spark):
    rng = np.random.default_rng(3)
    # Pairwise cosine similarity is about 0.985.
    noise = math.sqrt(0.015 / 64) * rng.standard_normal((1500, 64))
    vectors = l2_normalize(rng.standard_normal(64)) + noise
    labels = np.zeros(1500, int)
    actual = run(spark, vectors, labels, ForestConfig(leaf_size=48))
    expected = brute_force(vectors, labels)
    assert sum(row[1] for row in actual) == sum(row[1] for row in expected)
    assert actual == expected


def test_tree_count_increases_with_depth():
    assert [ForestConfig().trees_needed(depth, 0.2) for depth in (0, 5)] == [8, 8]
    for depth in (10, 20):
        assert (1 - 0.9**depth) ** ForestConfig().trees_needed(depth, 0.2) <= 0.01


@pytest.mark.parametrize("length", [1, 2, 17, 64, 1000])
def test_sketches_never_prune_pairs_exactly_at_threshold(length):
    rng = np.random.default_rng(length)
    for trial in range(300):
        # Some pairs differ only in the sketched components; some have a few very large components.
        pair = rng.standard_normal(length) ** (1 + 4 * (trial % 2)) + np.zeros((2, 1))
        pair[1, :: 4 if trial % 3 else 1] *= 1 + rng.exponential(0.3)
        pair[1, ::4] += rng.normal(0, trial / 300, len(pair[1, ::4]))
        unit_vectors = l2_normalize(pair)
        assert may_have_neighbor(
            build_sketches(unit_vectors), unit_vectors[0] @ unit_vectors[1]
        ).all()


def test_sketches_prune_unrelated_vectors():
    vectors = np.random.default_rng(2).standard_normal((500, 64))
    vectors[1] = vectors[0] + 0.1 * vectors[1]
    is_candidate = may_have_neighbor(build_sketches(l2_normalize(vectors)), 0.98)
    assert is_candidate[:2].all() and is_candidate.sum() <= 6


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (21, [1e38, 2e38], 1),
        (None, [1.0, 2.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(15)]
    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    assert collect_sorted_tuples(result_df) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
