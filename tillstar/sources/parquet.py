"""Parquet writer shared by stored tables and scratch storage."""

from pyspark.sql import DataFrame

from tillstar.session import small_splits

# Low-cardinality labels fit a small dictionary page. IDs overflow it and fall back to plain
# encoding, which compresses better for them.
_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 64 << 10}


def write_parquet(
    df: DataFrame, path: str, mode: str = "error", partition: str | None = None
) -> None:
    """Write ``df`` as compressed Parquet, capping the input split size to limit rows per task."""
    with small_splits(df.sparkSession):
        df.write.options(**_OPTIONS).parquet(path, mode=mode, partitionBy=partition)
