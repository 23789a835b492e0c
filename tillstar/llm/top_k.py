"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each
(block, shard) pair is processed in one task; nothing is broadcast or collected. A task sorts its
shard once per dimension and scans the sorted lists. The values at the current depth give an upper
bound on any unseen candidate's score, so a query stops once that bound cannot beat its k-th result.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import to_padded_matrix
from tillstar.llm.columns import all_finite, deduplicate_vectors
from tillstar.llm.workers import prepare_workers
from tillstar.sources.scratch import materialize

_NO_SCORE = -np.inf
# Number of queries that scan the sorted lists together and share random accesses.
_QUERY_BATCH_SIZE = 128


def quantize(vectors_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x quantized to floor(``scale`` * x).

    The results are integers stored as doubles, which keeps them exact beyond 64 bits. Vectors are
    dropped only if they are null or contain a null or non-finite component. Evaluation fails if
    ``scale`` * x overflows a double.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Spark's floor returns a long, but doubles of magnitude 2**52 or more are already integers.
        return (
            F.when(F.abs(scaled) < 2**52, F.floor(scaled).cast("double"))
            .when(F.abs(scaled) < float("inf"), scaled)
            .when(
                F.abs(x) < float("inf"),
                F.raise_error("a scaled component exceeds a double"),
            )
        )

    finite_df = vectors_df.filter(all_finite(F.col("embedding")))
    return finite_df.select(
        "vec_id", F.transform("embedding", quantize_component).alias("embedding")
    )


def top_k_search(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``embedding``, as returned by ``quantize``; other
    columns are ignored. The score is the inner product, with the shorter vector zero-padded, and
    ties go to the smaller id. A query never matches its own id, and gets all candidates if there
    are fewer than ``k``. Rows with a null id are dropped. Rows are deduplicated by id, keeping the
    minimum vector. If either input is empty, the result is empty.

    Ranks use exact scores of any magnitude; ``score`` is null where it overflows a long.
    """
    prepare_workers(queries_df.sparkSession)
    queries_df, candidates_df = (
        materialize(deduplicate_vectors(df)) for df in (queries_df, candidates_df)
    )
    num_blocks = max(1, ceil(queries_df.count() / block_rows))
    num_shards = max(1, ceil(candidates_df.count() / shard_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    blocks_df = queries_df.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
        }
    )
    shards_df = candidates_df.withColumns(
        {
            "block": _explode_partition_ids(num_blocks),
            "shard": _hash_partition_id(num_shards),
        }
    )
    matches_df = (
        blocks_df.groupBy("block", "shard")
        .cogroup(shards_df.groupBy("block", "shard"))
        .applyInArrow(search, "query_id long, vec_id long, score long, overflow binary")
    )
    sort_order = F.desc("overflow"), F.desc("score"), "vec_id"
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*sort_order))
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    matches = []
    if len(block) and len(shard):
        embeddings = block["embedding"], shard["embedding"]
        width = max(
            pc.max(pc.list_value_length(column)).as_py() for column in embeddings
        )
        queries, vectors = (to_padded_matrix(column, width) for column in embeddings)
        query_ids = block["vec_id"].to_numpy()
        index = SortedLists(shard["vec_id"].to_numpy(), vectors)
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            ids, scores, _ = index.search(query_ids[batch], queries[batch], k)
            rows = zip(np.repeat(query_ids[batch], k), ids.ravel(), scores.ravel())
            matches += [
                (*pair, *_encode_score(int(score)))
                for *pair, score in rows
                if score > _NO_SCORE
            ]
    types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
    columns = [
        pa.array([row[i] for row in matches], dtype) for i, dtype in enumerate(types)
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "overflow"])


def _encode_score(score: int) -> tuple[int | None, bytes]:
    """Return ``score`` (None if it overflows a long) and a binary sort key.

    The key is constant for in-range scores and orders overflowing scores above or below them.
    """
    if -(2**63) <= score < 2**63:
        return score, (2**15).to_bytes(2, "big")
    num_bytes = score.bit_length() // 8 + 1
    prefix = 2**15 + (num_bytes if score > 0 else -num_bytes)
    return None, prefix.to_bytes(2, "big") + score.to_bytes(
        num_bytes, "big", signed=True
    )


def _is_exact_in_float64(
    queries: np.ndarray, max_abs: np.ndarray | float
) -> np.ndarray:
    """Check whether float64 scores are exact for each query and component bound in ``max_abs``."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.outer(np.abs(queries, dtype=float).sum(axis=1), max_abs) < 2**53


def _cast_values(values: np.ndarray, dtype: type) -> np.ndarray:
    return (
        np.frompyfunc(int, 1, 1)(values)
        if dtype is object
        else values.astype(dtype, copy=False)
    )


class SortedLists:
    """An index of one shard's candidates, sorted in descending order for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._lists = np.argsort(vectors, axis=0)[::-1]
        self._largest = np.abs(vectors, dtype=float).max(axis=1, initial=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores for each query, and the scan depth reached."""
        best_ids = np.zeros((len(queries), k), np.int64)
        seen = np.zeros(len(self._ids), bool)
        active = np.arange(len(queries))
        depth = 0
        # Doubles multiply fastest and are exact below 2**53; Python ints have arbitrary precision.
        dtype = (
            float
            if _is_exact_in_float64(queries, self._largest.max(initial=0)).all()
            else object
        )
        best_scores = np.full((len(queries), k), _NO_SCORE, dtype)
        while len(active) and not seen.all():
            weights = queries[active]
            step = slice(depth, min(2 * depth + 1, len(seen)))
            top_rows = self._lists[step]
            bottom_rows = self._lists[::-1][step]
            depth = step.stop

            # Sorted access: scan descending for positive weights and ascending for negative ones.
            accessed = np.zeros_like(seen) if weights.any() else np.ones_like(seen)
            accessed[top_rows[:, (weights > 0).any(axis=0)]] = True
            accessed[bottom_rows[:, (weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(accessed & ~seen)
            seen[new_rows] = True

            # Random access: compute full scores for the newly seen candidates.
            scores = self._scores(weights, new_rows, dtype)
            scores[query_ids[active, None] == self._ids[new_rows]] = _NO_SCORE
            best_ids[active], best_scores[active] = _select_top_k(
                np.hstack(
                    [
                        best_ids[active],
                        np.broadcast_to(self._ids[new_rows], scores.shape),
                    ]
                ),
                np.hstack([best_scores[active], scores]),
                k,
            )

            dims = np.arange(queries.shape[1])
            high = self._vectors[top_rows[-1], dims]
            low = self._vectors[bottom_rows[-1], dims]
            frontier = np.where(weights > 0, high, low)
            upper_bound = (
                _cast_values(weights, dtype) * _cast_values(frontier, dtype)
            ).sum(axis=1)
            # Keep scanning on a tie, since an unseen candidate may have a smaller id.
            active = active[upper_bound >= best_scores[active, -1]]
        return best_ids, best_scores, depth

    def _scores(self, queries: np.ndarray, rows: np.ndarray, dtype: type) -> np.ndarray:
        """Compute inner products with candidate ``rows``, using ints where doubles could round."""
        vectors = self._vectors[rows]
        with np.errstate(over="ignore", invalid="ignore"):
            scores = _cast_values(queries, float) @ _cast_values(vectors, float).T
        if dtype is object:
            scores = scores.astype(object)
            is_inexact = ~_is_exact_in_float64(queries, self._largest[rows])
            for i in np.flatnonzero(is_inexact.any(axis=1)):
                int_vectors = _cast_values(vectors[is_inexact[i]], object)
                scores[i, is_inexact[i]] = int_vectors @ _cast_values(
                    queries[i], object
                )
        return scores


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` ids and scores, by descending score and then ascending id."""
    kth_scores = np.partition(scores, -k, axis=1)[:, [-k]]
    rows, columns = np.nonzero(scores >= kth_scores)
    ids = ids[rows, columns]
    scores = scores[rows, columns]
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows, np.arange(len(kth_scores)))[:, None] + np.arange(k)
    ]
    return ids[top_indices], scores[top_indices]
