"""Test embedding deduplication against exact pairwise cosine similarity."""

import numpy as np
import pytest

from tests.llm.support import (
    to_multiset,
    find_connected_components,
    create_dataframe,
    with_conflicting_columns,
)
from tillstar.llm.binary_codes import (
    NO_CLIQUE,
    Codebook,
    encode,
    estimate_cosines,
    l2_normalize,
)
from tillstar.llm.embedding_dedup import group_by_embedding

pytestmark = pytest.mark.usefixtures("few_rows")
SCHEMA = "vec_id long, embedding array<double>"


def _generate_vectors_at_cosine(vectors, cosines, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def _brute_force(vectors):
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    labels = find_connected_components(
        len(vectors), zip(*np.nonzero(np.triu(adjacency, 1)))
    )
    return [
        (i, adjacency[i].sum() - 1, label, i == label) for i, label in enumerate(labels)
    ]


def _collect_embedding_groups(spark, vectors, **options):
    df = create_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    return sorted(map(tuple, group_by_embedding(df, **options).collect()))


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.standard_normal((3000, 64)))
    neighbours = _generate_vectors_at_cosine(
        originals, np.tile([0.950001, 0.949999], 1500), rng
    )
    vectors = np.vstack([originals, 7 * neighbours])
    actual, expected = np.array(
        [_collect_embedding_groups(spark, vectors), _brute_force(vectors)]
    )[:, :, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() > 0


def test_dense_cluster_with_borderline_neighbours_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = l2_normalize(rng.standard_normal((1, 48)))
    cosines = np.concatenate([rng.uniform(0.995, 1, 200), rng.uniform(0.93, 0.99, 100)])
    cluster = _generate_vectors_at_cosine(np.repeat(centre, 300, axis=0), cosines, rng)
    vectors = rng.permutation(
        np.vstack([cluster, cluster[::7], rng.standard_normal((300, 48))])
    )
    codebook = Codebook.fit(l2_normalize(vectors), 4, 0.95, 1.0)
    assert (codebook.cliques(l2_normalize(vectors)) != NO_CLIQUE).sum() >= 200
    assert _collect_embedding_groups(
        spark, vectors, recall=1.0, block_rows=64
    ) == _brute_force(vectors)


def test_cosine_estimates_are_unbiased_and_bounds_prune_most_pairs():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.standard_normal((1000, 64)))
    neighbours = _generate_vectors_at_cosine(vectors, np.full(1000, 0.6), rng)
    cosines, margins = estimate_cosines(neighbours, *encode(vectors))
    assert abs(np.diag(cosines).mean() - 0.6) < 0.01
    assert (np.abs(cosines - neighbours @ vectors.T) > margins).mean() < 1e-4
    assert (cosines + margins >= 0.95).mean() < 0.005


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0]),
        (21, [1e200, 0.0]),
        (22, [1e-200, 0.0, 0.0]),
    ]
    rows += [(23, [0.0, 1.0]), (23, [0.0, 1.0]), (24, [-1.0, 0.0]), (None, [1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 24, None)]
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    expected += [(23, 1, 23, True)] * 2
    groups_df = group_by_embedding(
        with_conflicting_columns(create_dataframe(spark, rows, SCHEMA))
    )
    assert to_multiset(groups_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    actual = group_by_embedding(create_dataframe(spark, rows, SCHEMA)).collect()
    assert to_multiset(actual) == to_multiset(
        (vec_id, 0, vec_id, True) for vec_id, _ in rows
    )
