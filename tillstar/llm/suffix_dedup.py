"""Remove substrings that already appear in an earlier document, using a distributed suffix array.

Sampled splitters range-partition the suffixes into equal-sized buckets by their leading bytes.
Each bucket is sorted in one task with multikey quicksort, then boundary strings are compared across
buckets. Splitters can fall between equal suffixes, which avoids skew: a passage shared by a third
of the corpus is spread over many buckets. Comparisons use bytes, not hashes, so results are exact.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import find_run_bounds
from tillstar.llm.columns import wrap_input_columns, restore_input_columns
from tillstar.llm.suffixes import (
    ANCHOR_BYTES,
    Suffixes,
    generate_anchored_suffixes,
    find_duplicate_spans,
)
from tillstar.llm.workers import prepare_workers, release_memory
from tillstar.operators.joins import lookup_join, sparse_lookup_join
from tillstar.operators.numbering import running_totals
from tillstar.sources.scratch import materialize, materialized

_DOCUMENT_KEY = ["doc_id", "variant"]
_SUFFIX_BLOCK_SCHEMA = "bucket int, places binary, stretches binary"
_SPAN_SCHEMA = "doc_id long, variant long, start int, end int, undecided binary"
_SAMPLES_PER_BUCKET = 64
# Caps the broadcast splitters at 60 MB for 50-byte strings. Past this limit, buckets grow instead.
_MAX_BUCKETS = 1 << 20
# With more buckets than this, a task has too few suffixes per bucket to compress them well,
# so the shuffle runs in two stages: first to a range of buckets, then within that range.
_MAX_FAN_OUT = 1 << 14
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, bucket_suffixes: int = 160_000
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a row with a smaller ``doc_id``.

    Texts are processed in full as UTF-8, and duplicates are matched against the original input.
    Every row is returned with ``n_bytes``, ``n_removed``, ``spans`` (maximal removed ranges, with
    ``start`` and exclusive ``end``), ``kept`` (the exact remaining bytes) and the remaining
    ``text``, which also drops characters split by a span. Other columns are preserved unless their
    names collide with these.

    Null and empty texts are unchanged and count as zero bytes. Rows with a null id are excluded
    from matching and left intact. Rows that share an id are not deduplicated against each other,
    and empty input returns an empty DataFrame. A task uses about ``500 * bucket_suffixes`` bytes.
    """
    if not ANCHOR_BYTES <= length <= 255:
        raise ValueError(f"length must be between {ANCHOR_BYTES} and 255")
    prepare_workers(docs.sparkSession)
    rows, texts = _assign_document_keys(docs)
    splitters = _sample_splitters(texts, length, bucket_suffixes)
    bucket_spans = _find_bucket_spans(texts, length, splitters)
    rows = sparse_lookup_join(
        rows, _resolve_duplicate_spans(bucket_spans), _DOCUMENT_KEY
    )

    text = F.col("input.text").cast("string")
    spans = F.ifnull("spans", F.array())
    is_unchanged = F.col("spans").isNull()
    text_bytes = F.ifnull(text.cast("binary"), F.lit(b""))
    # Only send texts with duplicate spans to the Python workers.
    udf_input = F.when(~is_unchanged, text_bytes)
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    # Nondeterministic so that a downstream filter won't duplicate the UDF in a second Python worker.
    bytes_udf = F.arrow_udf(_remove_spans_as_bytes, "binary").asNondeterministic()
    text_udf = F.arrow_udf(_remove_spans_as_text, "string").asNondeterministic()
    return restore_input_columns(
        rows,
        {
            "text": F.when(is_unchanged, text).otherwise(text_udf(udf_input, spans)),
            "n_bytes": F.octet_length(text_bytes).cast("long"),
            "n_removed": n_removed.cast("long"),
            "spans": spans,
            "kept": F.when(is_unchanged, text_bytes).otherwise(
                bytes_udf(udf_input, spans)
            ),
        },
    )


def _assign_document_keys(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the wrapped input rows and their distinct texts, keyed by ``doc_id`` and ``variant``.

    ``variant`` distinguishes texts that share an id. It is 0 for unique ids, so it adds no shuffle
    cost for them.
    """
    rows = wrap_input_columns(docs, F.col("doc_id").cast("long"))
    duplicate_ids = materialize(
        rows.groupBy("doc_id").count().filter("count > 1").dropna()
    )
    text = F.col("input.text").cast("string").alias("text")
    if duplicate_ids.isEmpty():
        rows = rows.withColumn("variant", F.lit(0).cast("long"))
        return rows, rows.select(*_DOCUMENT_KEY, text).dropna()
    variant = F.when(F.col("count").isNull(), 0).otherwise(F.xxhash64(text))
    rows = lookup_join(rows, duplicate_ids, ["doc_id"], "left").withColumn(
        "variant", variant
    )
    texts = rows.select(*_DOCUMENT_KEY, text).dropna()
    return rows, texts.filter("variant = 0").union(
        texts.filter("variant != 0").distinct()
    )


def _sample_splitters(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> np.ndarray:
    """Sample sort keys that partition the suffixes into buckets of about ``bucket_suffixes``."""
    sample_interval = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for suffixes in generate_anchored_suffixes(batch, length):
                sampled = suffixes.take(
                    np.flatnonzero(suffixes.hashes() % sample_interval == 0)
                )
                yield pa.record_batch(
                    {"key": pa.array(sampled.sort_keys().tolist(), pa.binary())}
                )

    with materialized(texts.mapInArrow(sample_keys, "key binary")) as sample:
        sample_size = sample.count()
        step = max(bucket_suffixes // sample_interval, ceil(sample_size / _MAX_BUCKETS))
        splitter_rows = []
        if sample_size > step:
            ranked = running_totals(sample, ["key"], {"rank": F.lit(1)})
            splitter_rows = (
                ranked.filter(F.col("rank") % step == 0).select("key").collect()
            )
    return np.sort(
        np.array([bytes(row.key) for row in splitter_rows], f"S{length + 8}")
    )


def _find_bucket_spans(
    texts: DataFrame, length: int, splitters: np.ndarray
) -> DataFrame:
    """Find the duplicate spans in each bucket, plus unresolved candidates at its boundaries."""
    splitters_bc = texts.sparkSession.sparkContext.broadcast(splitters)
    n_buckets = len(splitters) + 1
    range_size = 1 if n_buckets <= _MAX_FAN_OUT else isqrt(n_buckets)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for suffixes in generate_anchored_suffixes(batch, length):
                yield _pack_suffix_blocks(suffixes, splitters_bc.value, range_size)

    def unpack_blocks(blocks: pa.Table) -> Suffixes:
        positions = blocks["places"].to_pylist()
        segments = blocks["stretches"].to_pylist()
        return Suffixes.decompress(positions, segments, length)

    def assign_final_buckets(blocks: pa.Table) -> pa.Table:
        return pa.table(
            _pack_suffix_blocks(unpack_blocks(blocks), splitters_bc.value, 1)
        )

    def sort_bucket(blocks: pa.Table) -> pa.Table:
        bucket_id = blocks["bucket"][0].as_py()
        boundary_keys = splitters_bc.value[max(bucket_id - 1, 0) : bucket_id + 1]
        return pa.Table.from_batches(
            find_duplicate_spans(unpack_blocks(blocks), boundary_keys)
        )

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        return blocks.repartitionById(n_buckets, "bucket").groupBy("bucket")

    blocks = texts.mapInArrow(partition_suffixes, _SUFFIX_BLOCK_SCHEMA)
    if range_size > 1:
        blocks = group_by_bucket(blocks).applyInArrow(
            assign_final_buckets, _SUFFIX_BLOCK_SCHEMA
        )
    return group_by_bucket(blocks).applyInArrow(sort_bucket, _SPAN_SCHEMA)


def _pack_suffix_blocks(
    suffixes: Suffixes, splitters: np.ndarray, range_size: int
) -> pa.RecordBatch:
    """Build one compressed row per ``range_size`` buckets, hashed to a bucket in that range."""
    range_ids = suffixes.buckets(splitters) // range_size
    order = np.argsort(range_ids, kind="stable")
    bounds = find_run_bounds(range_ids[order])
    first_idx = order[bounds[:-1]]
    bucket_ids = range_ids[first_idx] * range_size + (
        suffixes.take(first_idx).hashes() % range_size
    ).astype(np.int64)
    positions, segments = suffixes.compress(order, bounds)
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int32),
            "places": pa.array(positions, pa.binary()),
            "stretches": pa.array(segments, pa.binary()),
        }
    )


def _resolve_duplicate_spans(bucket_spans: DataFrame) -> DataFrame:
    """Resolve duplicates across bucket boundaries and merge each document's ``spans``."""
    with _eager_shuffle_cleanup(bucket_spans.sparkSession), materialized(
        bucket_spans
    ) as bucket_spans:
        candidates = bucket_spans.filter(F.col("undecided").isNotNull())
        first_docs = candidates.groupBy("undecided").agg(
            F.min("doc_id").alias("first_doc_id")
        )
        confirmed = lookup_join(
            candidates, first_docs, ["undecided"], where="doc_id > first_doc_id"
        )
        duplicates = bucket_spans.filter(F.col("undecided").isNull()).unionByName(
            confirmed.drop("first_doc_id")
        )
        endpoints = [
            F.sort_array(F.collect_list(name)).alias(f"{name}s")
            for name in ("start", "end")
        ]
        spans = _merge_intervals(F.col("starts"), F.col("ends")).alias("spans")
        return materialize(
            duplicates.groupBy(*_DOCUMENT_KEY)
            .agg(*endpoints)
            .select(*_DOCUMENT_KEY, spans)
        )


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted starts and ends."""
    merged_starts = F.filter(
        starts, lambda pos, i: F.ifnull(pos > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda pos, i: F.ifnull(pos < F.get(starts, i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup so suffix shuffle files are deleted before texts are shuffled."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _split_around_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte segments of each text that fall outside its spans."""
    for value, doc_spans in zip(texts, spans):
        text, doc_spans = value.as_py() or b"", doc_spans.as_py()
        starts, ends = [0, *(span["end"] for span in doc_spans)], [
            *(span["start"] for span in doc_spans),
            None,
        ]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _split_around_spans(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    remaining_parts = _split_around_spans(texts, spans)
    deduped = (
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in remaining_parts
    )
    return pa.array(deduped, pa.string())
