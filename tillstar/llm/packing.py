"""Pack tokenized documents into training sequences without splitting documents that fit.

Best-fit decreasing bin packing runs once over the whole corpus rather than per shard. The plan is
computed from a histogram of piece lengths, and each piece is then placed using its rank by length.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import Texts, sizes_to_offsets, concat_ranges, split_batches
from tillstar.llm.best_fit import Placement, best_fit_decreasing
from tillstar.llm.byte_bpe import ByteLevelEncoder
from tillstar.llm.columns import (
    wrap_input_columns,
    sanitize_texts,
    restore_input_columns,
)
from tillstar.llm.workers import prepare_workers, release_memory
from tillstar.operators.numbering import running_totals
from tillstar.sources.scratch import materialized

_PORTION_BYTES = 2 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split into pieces of up to ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece may be shorter than
    ``capacity``. Null or empty text yields one piece containing only ``eos_id``. All rows are
    processed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_config = Path(tokenizer_file).read_text("utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(
        ByteLevelEncoder(tokenizer_config)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in split_batches(batches, _PORTION_BYTES):
            ids, bounds = encoder.value.encode(Texts.of(batch["text"]))
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // capacity)
            doc_index = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_index = concat_ranges(0, n_pieces)
            end = (
                n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            piece_bytes = Texts(
                ids.view(np.uint8), 4 * sizes_to_offsets(end - start)
            ).to_arrow()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": piece_bytes.cast(pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return sanitize_texts(docs).mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Lengths must be between 1 and ``capacity``. Pieces of equal length are ordered by ``doc_id`` and
    ``piece``, and duplicate rows are placed separately. Other columns are preserved unless an
    output column has the same name. Empty input produces empty output.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    with materialized(wrap_input_columns(pieces, "length", row_id)) as stored_pieces:
        length_counts = dict(stored_pieces.groupBy("length").count().collect())
        sort_keys = [F.desc("length"), "input.doc_id", "input.piece", "serial"]
        ranked = running_totals(stored_pieces, sort_keys, {"rank": F.lit(1)})
    placements = np.array(list(best_fit_decreasing(length_counts, capacity)), np.int64)
    columns = list(placements.reshape(-1, len(Placement._fields)).T)
    plan = pieces.sparkSession.createDataFrame(pa.table(columns, Placement._fields))

    item_index = F.col("rank") - 1
    packed = (
        ranked.join(F.broadcast(plan), "length")
        .filter((item_index >= F.col("first_item")) & (item_index < F.col("end_item")))
        .withColumn("turn", item_index - F.col("first_item"))
    )
    return restore_input_columns(
        packed,
        {
            "sequence_id": F.expr("first_bin + turn div per_bin"),
            "offset": F.expr("filled + turn % per_bin * length"),
        },
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Merge pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
