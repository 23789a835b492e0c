"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated and counted before indexing. Within each index cell, cosine
similarity is estimated from binary codes, and only pairs whose confidence interval reaches the
threshold are recomputed exactly. Large cells are split into blocks that are compared pairwise.
A dense cluster of near duplicates forms a clique, whose links are guaranteed and are counted
without comparison. Tasks emit link counts and spanning trees rather than individual pairs.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    Texts,
    to_list_array,
    to_padded_matrix,
    matrix_to_list_array,
)
from tillstar.llm.binary_codes import (
    NO_CLIQUE,
    Codebook,
    encode,
    estimate_cosines,
    rescale_vectors,
    l2_normalize,
)
from tillstar.llm.columns import all_finite
from tillstar.llm.groups import UnionFind, with_components
from tillstar.llm.workers import prepare_workers
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize, materialized

_LINK_SCHEMA = "vertex binary, links long, root binary"
_BATCH_ROWS = 256
_BATCH_COMPONENTS = 1 << 20


def group_by_embedding(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 16_384,
    cell_rows: int = 256,
    block_rows: int = 2048,
) -> DataFrame:
    """Group near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the search finds that their ``embedding`` values have a double-precision
    cosine similarity of at least ``threshold``; there are no false positives. ``component_id`` is
    the minimum id in the connected component, and the row with that id is marked as kept. All rows
    are indexed, with one cell per ``cell_rows`` vectors. Cells are fitted on the ``sample_rows``
    vectors with the smallest hashes, targeting ``recall`` for pairs exactly at the threshold.
    Recall is higher for more similar pairs.

    Rows have no links if their id is null, or if their vector is null, empty, all zeros, or has a
    null or non-finite element. Shorter vectors are zero-padded. Duplicate rows link to each other,
    other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    spark = embeddings.sparkSession
    embedding = F.col("embedding")
    prepare_workers(spark)
    is_valid = all_finite(embedding) & F.exists(embedding, lambda x: x != 0)
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), embedding)), 16, "0") for seed in (0, 1)
    ]
    digest = F.when(
        is_valid & F.col("vec_id").isNotNull(), F.unhex(F.concat(*hash_parts))
    )
    hashed = embeddings.select("vec_id", "embedding", digest.alias("vertex"))

    vectors = (
        hashed.dropna().groupBy("vertex", "embedding").agg(F.count("*").alias("copies"))
    )
    with materialized(vectors) as vectors:
        n_vectors, dim = vectors.agg(
            F.count("*"), F.max(F.array_size(embedding))
        ).first()
        links = spark.createDataFrame([], _LINK_SCHEMA)
        if n_vectors:
            sample = vectors.orderBy("vertex").limit(sample_rows).toArrow()["embedding"]
            n_cells = ceil(n_vectors / cell_rows)
            codebook = Codebook.fit(
                l2_normalize(to_padded_matrix(sample, dim)), n_cells, threshold, recall
            )
            links = _find_links(
                vectors, spark.sparkContext.broadcast(codebook), threshold, block_rows
            )

    edges = links.select(F.col("vertex").alias("a"), F.col("root").alias("b"))
    grouped = with_components(hashed.drop("embedding"), "vec_id", "vertex", edges)
    link_counts = links.groupBy("vertex").agg(F.sum("links").alias("n_links"))
    component_id = F.ifnull("component_id", "vec_id")
    return lookup_join(grouped, link_counts, ["vertex"], "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_links(
    vectors: DataFrame, codebook: Broadcast[Codebook], threshold: float, block_rows: int
) -> DataFrame:
    """Return partial ``links`` counts per ``vertex``, each with a ``root`` it is connected to."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                yield _index_vectors(batch[start : start + _BATCH_ROWS], codebook.value)

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by("block").combine_chunks(), codebook.value, threshold
        )

    schema = (
        f"{vectors.schema.toDDL()}, clique long, cells array<long>, "
        "entries array<struct<cell: long, code: binary, factors: array<float>>>"
    )
    with materialized(vectors.mapInArrow(index_batches, schema)) as indexed:
        entries = indexed.select("*", F.inline("entries")).drop("entries")
        tiles = _assign_tiles(entries, block_rows).groupBy(
            "cell", "low_block", "high_block"
        )
        clique_members = indexed.filter(F.col("clique") != NO_CLIQUE)
        cliques = clique_members.groupBy("clique").agg(
            F.sum("copies").alias("members"), F.min("vertex").alias("root")
        )
        # Safe to broadcast: there is at most one clique per pivot, and the pivot sample is bounded.
        known_links = indexed.join(F.broadcast(cliques), "clique", "left").select(
            "vertex",
            (F.ifnull("members", "copies") - 1).alias("links"),
            F.ifnull("root", "vertex"),
        )
        tile_links = tiles.applyInArrow(compare_blocks, _LINK_SCHEMA)
        return materialize(tile_links.union(known_links.filter(F.col("links") > 0)))


def _index_vectors(vectors: pa.RecordBatch, codebook: Codebook) -> pa.RecordBatch:
    unit_vectors = l2_normalize(
        to_padded_matrix(vectors["embedding"], len(codebook.rotation))
    )
    rotated = codebook.rotate(unit_vectors)
    cells = codebook.nearest_cells(rotated)
    codes, factors = encode(
        np.repeat(rotated, codebook.probes, axis=0) - codebook.centres(cells.ravel())
    )
    entries = pa.StructArray.from_arrays(
        [
            cells.ravel(),
            pa.array(map(bytes, codes), pa.binary()),
            matrix_to_list_array(factors),
        ],
        ["cell", "code", "factors"],
    )
    return (
        vectors.append_column("clique", pa.array(codebook.cliques(unit_vectors)))
        .append_column("cells", matrix_to_list_array(cells))
        .append_column(
            "entries",
            to_list_array(entries, np.arange(len(vectors) + 1) * codebook.probes),
        )
    )


def _assign_tiles(entries: DataFrame, block_rows: int) -> DataFrame:
    """Split cells into blocks and replicate each entry to every tile (block pair) that needs it.

    A block holds either members of a single clique or entries with no clique. Blocks from the
    same clique are never paired.
    """
    cell_window = Window.partitionBy("cell")
    n_blocks = F.ceil(F.count("*") / block_rows).alias("blocks")
    layout = entries.groupBy("cell", "clique").agg(n_blocks)
    layout = layout.withColumns(
        {
            "first_block": F.sum("blocks").over(cell_window.orderBy("clique"))
            - F.col("blocks"),
            "cell_blocks": F.sum("blocks").over(cell_window),
            "skipped": F.when(F.col("clique") != NO_CLIQUE, F.col("blocks")).otherwise(
                0
            ),
        }
    )
    return (
        lookup_join(
            entries,
            materialize(layout.filter("cell_blocks > skipped")),
            ["cell", "clique"],
        )
        .withColumn("block", F.expr("first_block + pmod(xxhash64(vertex), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, cell_blocks - skipped - 1))"))
        .withColumn("other", F.expr("if(other < first_block, other, other + skipped)"))
        .select(
            *entries.drop("clique").columns,
            "block",
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
        )
    )


def _compare_tile(tile: pa.Table, codebook: Codebook, threshold: float) -> pa.Table:
    """Find links between a tile's two blocks, or within its only block.

    ``tile`` must be sorted by block.
    """
    vectors = rescale_vectors(
        to_padded_matrix(tile["embedding"], len(codebook.rotation))
    )
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    cell = tile["cell"][0].as_py()
    cells = to_padded_matrix(tile["cells"])
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    residuals = codebook.rotate(vectors / norms[:, None]) - codebook.centres(cell)
    for left, right in _find_candidate_pairs(tile, residuals, threshold):
        # Count each pair only in its lowest shared cell to avoid double counting.
        earlier_cells = np.where(cells[left] < cell, cells[left], -1)
        is_first_cell = ~(earlier_cells[:, :, None] == cells[right][:, None, :]).any(
            axis=(1, 2)
        )
        left = left[is_first_cell]
        right = right[is_first_cell]
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_linked = dot_products / (norms[left] * norms[right]) >= threshold
        left, right = left[is_linked], right[is_linked]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    columns = {
        "vertex": tile["vertex"],
        "links": link_counts,
        "root": tile["vertex"].take(union_find.roots),
    }
    return pa.table(columns).filter(link_counts > 0)


def _find_candidate_pairs(
    tile: pa.Table, residuals: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs whose cosine upper bound reaches ``threshold``."""
    low_rows = np.flatnonzero(np.equal(tile["block"], tile["low_block"]))
    high_rows = np.flatnonzero(np.equal(tile["block"], tile["high_block"]))
    codes = Texts.of(tile["code"].chunk(0)).data.reshape(len(tile), -1)[high_rows]
    factors = to_padded_matrix(tile["factors"])[high_rows]
    max_pairs = _BATCH_COMPONENTS // residuals.shape[1]
    for batch_start in range(0, len(low_rows), _BATCH_ROWS):
        batch_rows = low_rows[batch_start : batch_start + _BATCH_ROWS]
        cosines, margins = estimate_cosines(residuals[batch_rows], codes, factors)
        left, right = np.nonzero(
            (cosines + margins >= threshold) & (batch_rows[:, None] < high_rows)
        )
        for start in range(0, len(left), max_pairs):
            yield batch_rows[left[start : start + max_pairs]], high_rows[
                right[start : start + max_pairs]
            ]
