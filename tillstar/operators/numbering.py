"""Surrogate keys, ranks and running totals over tables too large for one task.

An unpartitioned window would send the whole table to one task. Instead the rows are partitioned
into slices, and each slice's cumulative sums are offset by the totals of the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

# Fixed so that keys do not depend on the cluster. Ten billion rows give 1.2 million per slice.
KEY_SLICES = 8192


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total column for each entry of ``amounts``, ordered by ``order_by``.

    ``order_by`` must have no ties. Summing the constant 1 gives row numbers.
    """
    # Range bounds are sampled, so materialize the slices before reading them twice.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    return _cumulative_sums(materialize(partitioned), order_by, amounts)


def assign_keys(
    df: DataFrame,
    key: str,
    natural_key: Sequence[str],
    existing: DataFrame | None = None,
    slices: int = KEY_SLICES,
) -> DataFrame:
    """Assign consecutive surrogate keys after the maximum ``key`` in ``existing``, or from 1.

    ``natural_key`` must be unique. Keys are ordered by its hash, which avoids a global sort and is
    deterministic across runs and task retries. One slice is enough for a code table.
    """
    if slices == 1:
        numbered = df.withColumn(
            key, F.row_number().over(Window.orderBy(*natural_key)).cast("long")
        )
    else:
        sliced = df.withColumn(
            "_slice", F.pmod(F.xxhash64(*natural_key), F.lit(slices))
        )
        numbered = _cumulative_sums(sliced, natural_key, {key: F.lit(1)})
    return _offset_keys(numbered, key, existing)


def assign_keys_in_order(
    df: DataFrame,
    key: str,
    natural_key: Sequence[str],
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign keys like ``assign_keys``, but in ``natural_key`` order, at the cost of a sort."""
    return _offset_keys(running_totals(df, natural_key, {key: F.lit(1)}), key, existing)


def _offset_keys(
    numbered: DataFrame, key: str, existing: DataFrame | None
) -> DataFrame:
    if existing is None:
        return numbered
    max_key = existing.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return numbered.withColumn(key, F.col(key) + max_key)


def _cumulative_sums(
    sliced: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    offset_cols = {name: f"_carried_{name}" for name in amounts}
    # One row per slice, which bounds the size of both this window and the broadcast below.
    offset_window = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy("_slice")
        .agg(
            *[
                F.sum(amount).alias(offset_cols[name])
                for name, amount in amounts.items()
            ]
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(offset_window))
                for name in offset_cols.values()
            }
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(F.broadcast(offsets), "_slice")
        .withColumns({name: F.col(name) + F.col(offset_cols[name]) for name in amounts})
        .drop("_slice", *offset_cols.values())
    )
