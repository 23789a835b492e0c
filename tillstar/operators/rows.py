"""Stacking tables, and picking one row per key.

Rows are picked by aggregation rather than by a window, so each task reduces its own share first
and a key with a third of all rows sends one row per task across the network.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of ``frames``, matched by column name; a column that one lacks is null there."""
    return reduce(
        lambda top, bottom: top.unionByName(bottom, allowMissingColumns=True), frames
    )


def union_with_tag(column: str, frames: Mapping[str | bool, DataFrame]) -> DataFrame:
    """Like ``stack``, with a ``column`` that tells under which tag each row was given."""
    return union_by_name(
        rows.withColumn(column, F.lit(tag)) for tag, rows in frames.items()
    )


def get_latest_records(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` for each ``key``. Rows that tie must be copies."""
    return _select_record_per_key(rows, key, order, F.max_by)


def get_earliest_records(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the least ``order`` for each ``key``. Rows that tie must be copies."""
    return _select_record_per_key(rows, key, order, F.min_by)


def deduplicate_within_partitions(
    gathered: DataFrame, key: Sequence[str], *preferred: Column | str
) -> DataFrame:
    """The first row by ``preferred`` for each ``key``, sorted by ``key`` within each task.

    For rows with few copies that a shuffle by a part of the key has ``gathered``; it adds none.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*preferred))
    return gathered.withColumn("_place", place).filter("_place = 1").drop("_place")


def _select_record_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    choose: Callable[[str, str], Column],
) -> DataFrame:
    # One aggregate per column, not one over a struct, so that unused columns are never read.
    values = [
        choose(name, order).alias(name) for name in rows.columns if name not in key
    ]
    return rows.groupBy(*key).agg(*values)
