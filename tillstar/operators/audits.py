"""Constraint audits. Parquet enforces no key or length constraints, so they are checked by query."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import union_by_name


class ForeignKey(NamedTuple):
    """A reference from ``column`` in table ``child`` to the same column in table ``parent``."""

    child: str
    column: str
    parent: str


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``key`` values with duplicates or nulls, as strings in ``key_1``, ``key_2``, etc."""
    has_null = F.expr(" OR ".join(f"`{name}` IS NULL" for name in key))
    key_cols = [
        F.col(name).cast("string").alias(f"key_{n}")
        for n, name in enumerate(key, start=1)
    ]
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .select(*key_cols, "row_count", has_null.alias("has_null"))
        .filter("row_count > 1 OR has_null")
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return non-null foreign key values missing from the parent table, with their row counts.

    Each child table is scanned once for all of its keys, and both sides are deduplicated before a
    single anti join. All key columns must have the same type.
    """
    targets = sorted({(key.parent, key.column) for key in foreign_keys})
    keys = sorted(set(foreign_keys))

    def unpivot_keys(child: str, child_keys: list[ForeignKey]) -> DataFrame:
        stack_args = ", ".join(
            f"{keys.index(key)}, `{key.column}`" for key in child_keys
        )
        return tables[child].selectExpr(
            f"stack({len(child_keys)}, {stack_args}) AS (key, value)"
        )

    def lookup_by_key(values: list) -> Column:
        return F.lit(values)[F.col("key")]

    child_values = (
        union_by_name(
            unpivot_keys(child, list(group))
            for child, group in groupby(keys, attrgetter("child"))
        )
        .filter("value IS NOT NULL")
        .groupBy("key", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "target",
            lookup_by_key([targets.index((key.parent, key.column)) for key in keys]),
        )
    )
    parent_values = union_by_name(
        tables[parent].selectExpr(f"{index} AS target", f"`{column}` AS value")
        for index, (parent, column) in enumerate(targets)
    )
    return child_values.join(
        parent_values.distinct(), ["value", "target"], "left_anti"
    ).select(
        lookup_by_key([key.child for key in keys]).alias("child_table"),
        lookup_by_key([key.column for key in keys]).alias("child_column"),
        F.col("value").cast("string").alias("missing_value"),
        "row_count",
    )


def count_column_violations(
    df: DataFrame, oversize: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """For each column in ``oversize``, count rows, nulls and rows that match its SQL condition.

    ``weight`` is a SQL expression for the weight of each row, for pre-aggregated input.
    """

    def count_where(condition: str) -> str:
        return f"coalesce(sum({weight}) FILTER (WHERE {condition}), 0)"

    count_exprs = [
        f"struct('{name}' AS column_name, {count_where('true')} AS row_count, "
        f"{count_where(f'`{name}` IS NULL')} AS null_count, {count_where(is_oversize)} AS oversize_count)"
        for name, is_oversize in oversize.items()
    ]
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        F.inline("counts")
    )


def count_invalid_values(
    df: DataFrame, widths: Mapping[str, int | None], limits: Mapping[str, Decimal]
) -> DataFrame:
    """Count nulls and oversize values for each column in ``widths``, in a single scan.

    A value is oversize if its length exceeds its width or its absolute value exceeds its limit.
    ``refused_rows`` is the number of rows with at least one null or oversize value.
    """
    lengths = {
        name: f"length(`{name}`)" if widths[name] else "int(NULL)" for name in widths
    }
    oversize = {
        name: f"{lengths[name]} > {width or 0}" for name, width in widths.items()
    }
    oversize.update(
        {name: f"abs(`{name}`) > {limits[name]}" for name in widths.keys() & limits}
    )
    is_invalid = " OR ".join(f"`{name}` IS NULL OR {oversize[name]}" for name in widths)
    count_exprs = [
        f"struct('{name}' AS column_name, count(*) AS row_count, "
        f"count_if(`{name}` IS NULL) AS null_count, count_if({oversize[name]}) AS oversize_count, "
        f"max({lengths[name]}) AS max_length, count_if({is_invalid}) AS refused_rows)"
        for name in widths
    ]
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        F.inline("counts")
    )
