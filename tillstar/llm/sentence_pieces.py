"""SentencePiece encoding and decoding of a corpus, with each token's span in its source text.

The spans map byte-level annotations, such as PII or duplicate passages, onto tokens. Each operator
is a single scan with no shuffle; only the model file is broadcast.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    Texts,
    sizes_to_offsets,
    to_list_array,
    slice_by_size,
    split_batches,
)
from tillstar.llm.columns import sanitize_texts
from tillstar.llm.piece_model import PieceModel
from tillstar.llm.workers import prepare_workers

_PORTION_BYTES = 2 << 20
_BATCH_IDS = 1 << 20


def encode_pieces(
    docs: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, returning ``doc_id``, ``ids``, ``starts`` and ``ends``.

    Token ids match the ``sentencepiece`` library, without BOS or EOS. Each token's span is given as
    UTF-8 byte offsets, end exclusive. ``round_trip`` decodes the ids in the same pass and adds the
    result as ``decoded``. Null or empty text produces no tokens, and invalid UTF-8 is repaired
    first. All rows are encoded, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    model = _broadcast_model(docs.sparkSession, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _PORTION_BYTES):
            ids, bounds, starts, ends = model.value.encode(Texts.of(batch["text"]))
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids, bounds),
                "starts": to_list_array(starts, bounds),
                "ends": to_list_array(ends, bounds),
            }
            if round_trip:
                columns["decoded"] = pa.array(
                    model.value.decode(ids, bounds), pa.string()
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return sanitize_texts(docs).mapInArrow(
        encode, schema + ", decoded string" * round_trip
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` as ``sentencepiece`` does, returning ``doc_id`` and ``text``.

    A null array is treated as empty. Null and out-of-vocabulary ids decode as the unknown token.
    """
    model = _broadcast_model(encoded.sparkSession, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(counts, _BATCH_IDS):
                ids = batch["ids"][row_slice].flatten().fill_null(-1).to_numpy()
                texts = pa.array(
                    model.value.decode(ids, sizes_to_offsets(counts[row_slice])),
                    pa.string(),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    rows = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return rows.mapInArrow(decode, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast[PieceModel]:
    prepare_workers(spark)
    return spark.sparkContext.broadcast(PieceModel(Path(model_file).read_bytes()))
