"""Exact decimal aggregates for revenue. Amounts are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def total(amount: Column | str) -> Column:
    """Sum ``amount`` as a fixed decimal type, so repeated aggregation does not widen it."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_if(condition: Column, amount: str) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    return total(F.when(condition, F.col(amount)).otherwise(0))


def average(amount: str, scale: int = 2, per: Column | None = None) -> Column:
    """Return the mean of ``amount``, rounded half away from zero to ``scale`` decimal places.

    If ``per`` is given, all rows are summed but only matching rows count toward the denominator.
    """
    count_col = amount if per is None else F.when(per, F.col(amount))
    # Spark's avg keeps four extra decimal places, so double rounding could change the last digit.
    mean = F.try_divide(total(amount), F.count(count_col))
    return F.round(mean, scale).cast(f"decimal(28,{scale})")
