"""SimHash near-duplicate detection, using a Gray-order index to find all matching pairs.

When split into blocks of bits, two fingerprints within Hamming distance k differ in at most k
blocks. Each distinct fingerprint is therefore assigned to one cell (hash bucket) per combination of
matching blocks. Entries are range-partitioned and sorted by cell and Gray rank, then split into
pages, each with its own index. A cell may span any number of pages. In that case, each page's
shared bits act as a top-level index node that prunes page pairs, and the remaining candidate pairs
are compared one at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from tillstar.llm.arrays import (
    Texts,
    split_lowercase_words,
    concat_ranges,
    find_run_bounds,
    slice_by_text_bytes,
)
from tillstar.llm.columns import (
    document_key,
    null_to_empty,
    wrap_input_columns,
    restore_input_columns,
)
from tillstar.llm.gray_index import GrayIndex, find_shared_bits
from tillstar.llm.groups import UnionFind, with_components
from tillstar.llm.workers import prepare_workers
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize, materialize_all, materialized

_HASH_SEED = 42
_PORTION_BYTES = 1 << 20
# Target cell size used to choose the number of blocks, assuming uniformly distributed fingerprints.
_CELL_ROWS = 128
_QUERY_BATCH_SIZE = 256
# Each page emits edges (a, b) plus its first and last cells, which may continue in other pages.
_SEARCH_RESULT_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("a", "b", "cell", "page", "mask", "pattern")],
        ("fingerprints", pa.list_(pa.int64())),
    ]
)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    the XXH64 of more than half of the full text's shingles, so ties give 0. Text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0 and is matched
    normally. Fingerprints match when their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the resulting connected component.

    Duplicate rows get the same result, and rows that share an id are matched on text alone. Rows
    with a null id are matched too, but never supply the component id. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, page_rows)
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, preserving all columns.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a row hash.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, page_rows)
    min_id_rows = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    min_document = F.min(F.struct("document", "count")).alias("choice")
    canonical = (
        min_id_rows.groupBy("component", "document")
        .count()
        .groupBy("component")
        .agg(min_document)
    )
    # Anti-join on the keys to drop: there are far fewer, so they are more likely to be broadcast.
    unique_keys = canonical.where("choice.count = 1").select("choice.document")
    drop_keys, tied_keys = materialize_all(
        grouped.select("document")
        .distinct()
        .join(unique_keys, "document", "left_anti"),
        canonical.where("choice.count > 1").select("choice.document"),
    )
    rows = wrap_input_columns(docs, document_key())
    deduped = lookup_join(rows, drop_keys, ["document"], "left_anti").select("input")
    if not tied_keys.isEmpty():
        min_hash_row = F.min_by(
            "input", F.xxhash64(F.col("input").cast("string"))
        ).alias("input")
        tied_rows = lookup_join(rows, tied_keys, ["document"], "left_semi")
        deduped = deduped.union(
            tied_rows.groupBy("document").agg(min_hash_row).select("input")
        )
    return restore_input_columns(deduped, {})


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, page_rows: int
) -> DataFrame:
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        slices = slice_by_text_bytes(texts, _PORTION_BYTES)
        return pa.array(
            np.concatenate([compute_simhashes(texts[s], shingle_words) for s in slices])
        )

    fingerprint_col = simhash_udf(null_to_empty("text")).alias("fingerprint")
    with materialized(docs.select("doc_id", document_key(), fingerprint_col)) as rows:
        with materialized(
            rows.select("fingerprint").distinct()
        ) as distinct_fingerprints:
            edges = _find_links(distinct_fingerprints, max_distance, page_rows)
        return with_components(rows, "doc_id", "fingerprint", edges)


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text."""
    words, bounds = split_lowercase_words(texts)
    # Append a space to each word so that every shingle is a slice of the same buffer.
    joined = Texts.of(pc.binary_join_element_wise(words.cast(pa.string()), "", " "))
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(bounds[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    data = joined.data.tobytes()
    spans = zip(joined.bounds[starts].data, joined.bounds[ends].data)
    digests = (xxh64_intdigest(data[a : b - 1], _HASH_SEED) for a, b in spans)
    hashes = np.fromiter(digests, np.uint64, len(starts))

    fingerprints = np.zeros((len(word_counts), 8), np.uint8)
    for row, doc_hashes in zip(
        fingerprints, np.split(hashes, np.cumsum(shingle_counts))
    ):
        bit_counts = (
            np.unpackbits(doc_hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        row[:] = np.packbits(bit_counts > len(doc_hashes) // 2)
    return fingerprints.view(np.int64).ravel()


def _find_links(
    distinct_fingerprints: DataFrame, max_distance: int, page_rows: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint matches."""
    masks = F.lit(_build_cell_masks(distinct_fingerprints.count(), max_distance)).cast(
        "array<long>"
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).select(
        F.xxhash64("mask", F.expr("fingerprint & mask")).alias("cell"),
        "fingerprint",
        F.col("fingerprint").alias("gray_rank"),
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ (gray_rank >>> {shift})")
        )
    sort_keys = ["cell", F.col("gray_rank") < 0, "gray_rank"]
    ordered = (
        entries.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("gray_rank")
    )
    search = partial(_search_pages, max_distance=max_distance, page_rows=page_rows)

    with materialized(
        ordered.mapInArrow(search, from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    ) as results:
        boundary_cells = results.where(F.col("cell").isNotNull())
        nodes = boundary_cells.select("cell", "page", "mask", "pattern")
        other_nodes = nodes.toDF("cell", "other_page", "other_mask", "other_pattern")
        min_distance = "bit_count((pattern ^ other_pattern) & mask & other_mask)"
        condition = f"page < other_page AND {min_distance} <= {max_distance}"
        pairs = lookup_join(nodes, other_nodes, ["cell"], where=condition).repartition(
            "page", "other_page"
        )
        contents = boundary_cells.select("cell", "page", "fingerprints")
        pairs = lookup_join(pairs, contents, ["cell", "page"])
        pairs = lookup_join(
            pairs, contents.toDF("cell", "other_page", "others"), ["cell", "other_page"]
        )
        compare = partial(_compare_pages, max_distance=max_distance)
        cross_page_edges = pairs.select("fingerprints", "others").mapInArrow(
            compare, "a long, b long"
        )
        return materialize(results.select("a", "b").dropna().union(cross_page_edges))


def _build_cell_masks(fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two matching fingerprints are equal under at least one."""
    for n_matching in count(1):
        n_blocks = n_matching + max_distance
        if fingerprints <= _CELL_ROWS * 2 ** (64 * n_matching / n_blocks):
            break
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    block_masks = [int(block.sum()) for block in np.array_split(bits, n_blocks)]
    return [sum(subset) for subset in combinations(block_masks, n_matching)]


def _search_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int, page_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), page_rows):
            page = batch[start : start + page_rows]
            cells, fingerprints = (
                page["cell"].to_numpy(),
                page["fingerprint"].to_numpy(),
            )
            bounds = find_run_bounds(cells)
            next_row = np.arange(len(page)) + 1
            cell_end = np.repeat(bounds[1:], np.diff(bounds))
            yield _build_result_batch(
                _search(fingerprints, 0, next_row, cell_end, max_distance)
            )

            boundary_idx = np.unique([0, len(bounds) - 2])
            mask, pattern = find_shared_bits(fingerprints, bounds[:-1])
            yield _build_result_batch(
                {
                    "cell": cells[bounds[boundary_idx]],
                    "page": fingerprints[bounds[boundary_idx]],
                    "mask": mask[boundary_idx],
                    "pattern": pattern[boundary_idx],
                    "fingerprints": [
                        fingerprints[bounds[i] : bounds[i + 1]] for i in boundary_idx
                    ],
                }
            )


def _compare_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, other_page in zip(batch["fingerprints"], batch["others"]):
            fingerprints = np.concatenate([page.values, other_page.values])
            first = np.zeros(len(page), np.int64)
            end = np.full(len(page), len(other_page))
            yield pa.record_batch(
                _search(fingerprints, len(page), first, end, max_distance)
            )


def _search(
    fingerprints: np.ndarray,
    index_start: int,
    first: np.ndarray,
    end: np.ndarray,
    max_distance: int,
) -> dict[str, np.ndarray]:
    """Index ``fingerprints[index_start:]``, query it with the leading ones, and return edges."""
    unsigned = fingerprints.view(np.uint64)
    index = GrayIndex(unsigned[index_start:])
    union_find = UnionFind(len(fingerprints))
    for start in range(0, len(first), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, match_idx = index.search(
            unsigned[batch], first[batch], end[batch], max_distance
        )
        union_find.link(start + query_idx, index_start + match_idx)
    non_root = fingerprints != fingerprints[union_find.roots]
    return {"a": fingerprints[non_root], "b": fingerprints[union_find.roots[non_root]]}


def _build_result_batch(columns: dict[str, np.ndarray | list]) -> pa.RecordBatch:
    nulls = [None] * len(next(iter(columns.values())))
    all_columns = {
        name: columns.get(name, nulls) for name in _SEARCH_RESULT_SCHEMA.names
    }
    return pa.RecordBatch.from_pydict(all_columns, _SEARCH_RESULT_SCHEMA)
