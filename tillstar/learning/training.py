"""Prepare training data so that MLlib fits the same model on any cluster."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4

# Round fitted values to this many decimals to hide floating-point noise from task summation order.
DECIMALS = 6


def to_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the given columns into an MLlib vector column named ``features``."""
    return array_to_vector(F.array(*features)).alias("features")


def order_deterministically(
    df: DataFrame, unique_key: str, row_count: int
) -> DataFrame:
    """Repartition and sort by ``unique_key``, so the layout is independent of how data was read."""
    num_partitions = max(_MIN_PARTITIONS, ceil(row_count / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, unique_key).sortWithinPartitions(unique_key)
