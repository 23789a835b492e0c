"""Anti joins and deduplication for large tables, using under half the disk of a plain shuffle.

Narrow rows take far more space in a shuffle than as compressed columns. Each task therefore
partitions its rows into slices and emits one Parquet block per slice, and Spark shuffles the blocks
by slice. Hashes only determine the slice; equality is checked on the keys themselves.
"""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.operators.joins import fits_broadcast

# Per-task memory limits: rows per slice, and bytes buffered before serializing into blocks.
_SLICE_ROWS, _PACK_BYTES = 1 << 19, 48 << 20
# Fewer rows do not justify the Python worker startup cost; more would make the blocks too small.
_MIN_ROWS, _MAX_ROWS = 1 << 20, 1 << 31

# Pickle the helpers by value so that workers do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_rows_to_pack(*tables: DataFrame) -> int:
    """Return the total row count of cheap-to-scan ``tables``, or 0 if a plain shuffle is better."""
    if any(map(fits_broadcast, tables)):
        return 0
    count = sum(table.count() for table in tables)
    return count if _MIN_ROWS <= count <= _MAX_ROWS else 0


def anti_join_distinct(
    df: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row of ``df`` for each ``key`` not in ``existing``. Null keys never match.

    Rows with the same key should be exact duplicates, and key types must match in both tables.
    """
    key, existing = list(key), existing.select(*key)
    count = count_rows_to_pack(df, existing)
    if not count:
        return (
            df.dropDuplicates(key).join(existing, key, "left_anti").select(*df.columns)
        )
    schema = _arrow_schema(df)
    slice_id = F.pmod(F.xxhash64(*key), count // _SLICE_ROWS + 1)

    def anti_join_slice(left_blocks: pa.Table, right_blocks: pa.Table) -> pa.Table:
        if not left_blocks.num_rows:
            return schema.empty_table()
        result = _unpack_blocks(left_blocks)
        if right_blocks.num_rows:
            result = result.join(
                _unpack_blocks(right_blocks),
                key,
                join_type="left anti",
                use_threads=False,
            )
        return result.select(schema.names).cast(schema)

    left, right = (
        _pack_rows(table, slice_id).groupBy("_slice") for table in (df, existing)
    )
    return (
        left.cogroup(right)
        .applyInArrow(anti_join_slice, df.schema.toNullable())
        .dropDuplicates(key)
    )


def deduplicate_rows(df: DataFrame, count: int) -> DataFrame:
    """Return the distinct rows of ``df``, given its estimated row ``count``."""
    return repartition_and_deduplicate(df, F.lit(0), [count], df.columns, df.columns[0])


def repartition_and_deduplicate(
    df: DataFrame,
    group_index: Column,
    sizes: Sequence[int],
    key: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value per ``key``, co-locating adjacent groups.

    ``group_index`` is derived from the key and indexes ``sizes``, the estimated rows per group.
    A large group is split across tasks. Nulls compare equal in keys, and sort last.
    """
    key, schema = list(key), _arrow_schema(df)
    slice_starts, slice_counts = _assign_group_slices(sizes)
    first_slice = _array_literal(slice_starts)[group_index]
    num_slices = _array_literal(slice_counts)[group_index]

    def deduplicate_slice(blocks: pa.Table) -> pa.Table:
        table = _unpack_blocks(blocks)
        order = pc.sort_indices(table[order_by])
        ranked = table.select(key).take(order).append_column("_row", order)
        first_rows = ranked.group_by(key, use_threads=False).aggregate(
            [("_row", "first")]
        )
        return table.take(first_rows["_row_first"]).cast(schema)

    blocks = _pack_rows(df, first_slice + F.pmod(F.xxhash64(*key), num_slices))
    # Spark would otherwise coalesce these dense partitions by byte size and overload the tasks.
    repartitioned = blocks.repartitionById(
        slice_starts[-1] + slice_counts[-1], "_slice"
    )
    return repartitioned.groupBy("_slice").applyInArrow(
        deduplicate_slice, df.schema.toNullable()
    )


def _assign_group_slices(sizes: Sequence[int]) -> tuple[list[int], list[int]]:
    """Return each group's first slice and slice count. Small adjacent groups share a slice."""
    slice_starts = []
    slice_counts = []
    total_slices = 0
    capacity = -1
    for size in sizes:
        num_slices = 1
        if size > capacity:
            num_slices = size // _SLICE_ROWS + 1
            total_slices = total_slices + num_slices
            capacity = _SLICE_ROWS
        capacity -= size // num_slices
        slice_starts.append(total_slices - num_slices)
        slice_counts.append(num_slices)
    return slice_starts, slice_counts


def _array_literal(numbers: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, numbers))})")


def _arrow_schema(df: DataFrame) -> pa.Schema:
    use_large_types = df.sparkSession._jconf.arrowUseLargeVarTypes()
    return to_arrow_schema(df.schema.toNullable(), prefers_large_types=use_large_types)


def _pack_rows(df: DataFrame, slice_id: Column) -> DataFrame:
    sliced = df.withColumn("_slice", slice_id.cast("int"))
    return sliced.mapInArrow(_pack_batches, "_slice int, block binary")


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACK_BYTES:
            yield _serialize_blocks(pa.concat_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _serialize_blocks(pa.concat_batches(buffer))


def _serialize_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize each slice of ``batch`` as a Parquet block, dropping duplicates to limit skew."""
    order = pc.sort_indices(batch["_slice"])
    slice_ids, sizes = pc.value_counts(batch["_slice"].take(order)).flatten()
    table = pa.table(batch).drop_columns("_slice")
    columns, blocks, start = table.column_names, [], 0
    string_cols = [
        field.name for field in table.schema if pa.types.is_string(field.type)
    ]
    for size in sizes.to_pylist():
        grouped = table.take(order[start : start + size]).group_by(
            columns, use_threads=False
        )
        block = pa.BufferOutputStream()
        pq.write_table(
            grouped.aggregate([]).sort_by([(name, "ascending") for name in columns]),
            block,
            compression="zstd",
            use_dictionary=False,
            column_encoding=dict.fromkeys(string_cols, "DELTA_BYTE_ARRAY"),
            write_statistics=False,
            store_schema=False,
        )
        blocks.append(block.getvalue().to_pybytes())
        start += size
    return pa.record_batch(
        {"_slice": slice_ids, "block": pa.array(blocks, pa.binary())}
    )


def _unpack_blocks(blocks: pa.Table) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks["block"]
    )
    return pa.concat_tables(
        [file.read(use_threads=False) for file in files]
    ).combine_chunks()
