"""Test the top-k threshold algorithm against brute-force pairwise scoring."""

from math import floor

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.support import to_multiset, create_dataframe, with_conflicting_columns
from tillstar.llm.top_k import SortedLists, quantize, top_k_search

pytestmark = pytest.mark.usefixtures("few_rows")
SCHEMA = "vec_id long, embedding array<double>"


def _brute_force(vectors, k):
    for query_id, query in vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in vectors.items()
        ]
        neighbors = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        )


def _nullify_overflowing_scores(rows):
    return [
        (*row, score if -(2**63) <= score < 2**63 else None) for *row, score in rows
    ]


@settings(deadline=None, max_examples=200)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(4, 30), st.integers(1, 3)),
        elements=st.integers(-2, 2),
    ),
    st.sampled_from([1, 10**8 + 1]),
)
def test_sorted_lists_break_ties_like_brute_force(vectors, scale):
    vectors, ids = vectors * scale, np.arange(len(vectors))[::-1]
    neighbor_ids, scores, _ = SortedLists(ids, vectors).search(ids, vectors, 3)
    expected = _brute_force(dict(zip(ids, vectors.tolist())), 3)
    assert list(zip(neighbor_ids.ravel(), scores.ravel())) == [
        row[2:] for row in expected
    ]


def test_sorted_lists_search_terminates_early():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    ids = np.arange(len(vectors))
    assert (
        SortedLists(ids, vectors).search(ids[:20], vectors[:20], 5)[2]
        < len(vectors) / 10
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 40, "block_rows": 70}])
def test_top_k_is_exact_across_block_and_shard_sizes(spark, sizes):
    embeddings = np.random.default_rng(1).normal(0, 0.01, (200, 6))
    embeddings[::3] = embeddings[0]
    vectors_df = quantize(
        create_dataframe(spark, enumerate(embeddings.tolist()), SCHEMA)
    )
    expected = _brute_force(
        dict(enumerate(np.floor(256 * embeddings).astype(int).tolist())), 5
    )
    assert to_multiset(
        top_k_search(vectors_df, vectors_df, 5, **sizes).collect()
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_embeddings = [None, [None], [float("nan")], [1.0, float("inf")]]
    rows = [
        *enumerate(invalid_embeddings),
        (None, [1.0]),
        (7, []),
        (8, [-0.001, 1.0]),
        (8, [-0.001, 1.0]),
    ]
    rows += [(9, [2.0]), (9, [1.0]), (4, [1e30])]
    vectors_df = quantize(
        with_conflicting_columns(create_dataframe(spark, rows, SCHEMA))
    )
    result_df = top_k_search(
        with_conflicting_columns(vectors_df), with_conflicting_columns(vectors_df), 5
    )
    valid_vectors = {4: [floor(256 * 1e30)], 7: [], 8: [-1, 256], 9: [256]}
    assert to_multiset(result_df.collect()) == to_multiset(
        _nullify_overflowing_scores(_brute_force(valid_vectors, 5))
    )


@pytest.mark.parametrize(
    "k, sizes", [(3, {}), (20, {"shard_rows": 4, "block_rows": 6})]
)
def test_large_magnitude_vectors_are_included_and_ranked_exactly(spark, k, sizes):
    embeddings = [
        [1.0, 0.0],
        [0.0, 1.0],
        [-0.3, 0.7],
        [0.0, 0.0],
        [2e7, 0.0],
        [3e7, 0.01],
    ]
    embeddings += [
        [1e30, 1.0],
        [1e30, 2.0],
        [-1e30, 1.0],
        [1e300, -1e300],
        [1e300, 1e300],
    ]
    vectors_df = quantize(create_dataframe(spark, enumerate(embeddings), SCHEMA))
    int_vectors = {
        vec_id: [floor(256 * x) for x in vector]
        for vec_id, vector in enumerate(embeddings)
    }
    result_df = top_k_search(vectors_df, vectors_df, k, **sizes)
    assert to_multiset(result_df.collect()) == to_multiset(
        _nullify_overflowing_scores(_brute_force(int_vectors, k))
    )


def test_scores_are_null_only_on_long_overflow(spark):
    int_vectors = dict(
        enumerate(
            [[1, 1], [2**63 - 1, 0], [2**63 - 1, 1], [-(2**63), -1], [-(2**63), 0]]
        )
    )
    vectors_df = create_dataframe(
        spark, int_vectors.items(), "vec_id long, embedding array<long>"
    )
    result_df = top_k_search(vectors_df, vectors_df, 5)
    assert to_multiset(result_df.collect()) == to_multiset(
        _nullify_overflowing_scores(_brute_force(int_vectors, 5))
    )


def test_quantize_raises_on_double_overflow(spark):
    with pytest.raises(Exception, match="exceeds a double"):
        quantize(create_dataframe(spark, [(1, [1e308])], SCHEMA)).collect()


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = quantize(create_dataframe(spark, [(1, []), (2, [])], SCHEMA))
    assert top_k_search(vectors_df, vectors_df, 5).count() == 2
    assert top_k_search(vectors_df.limit(0), vectors_df, 5).collect() == []
    assert top_k_search(vectors_df, vectors_df.limit(0), 5).collect() == []
