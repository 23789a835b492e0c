"""Aggregate facts and daily store snapshots.

Snapshots aggregate in two stages: by transaction, then by store and day. This turns the distinct
transaction count into a plain count, avoids skew by spreading busy stores across all tasks, and
computes every measure in a single pass over the facts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import average, total, sum_if
from tillstar.functions.text import same_prefix
from tillstar.star.labels import SALE, is_kind

# Business defaults: the category that snapshots track, the total above which a transaction is
# high-value, and the length of the zip prefix that a local customer shares with the store.
FEATURED_CATEGORY = "Footwear"
HIGH_VALUE_THRESHOLD = Decimal(100)
LOCAL_ZIP_PREFIX_LENGTH = 2

STORE_DAY_GRAIN = ("storeid", "tdate")
ROLLUP_MEASURES = ("units", "revenue", "line_count")
DAILY_MEASURES = ("total_revenue", "num_transactions", "avg_revenue_per_transaction")


def is_local(
    customer_zip: str = "customerzip", prefix: int = LOCAL_ZIP_PREFIX_LENGTH
) -> Column:
    """Return whether the customer and store zip codes share their first ``prefix`` characters."""
    return same_prefix(customer_zip, "storezip", prefix)


def roll_up(facts: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate units, revenue and line count to ``grain``.

    Units can be items, days or weeks, so the grain should include ``revenue_source``.
    """
    return facts.groupBy(*grain).agg(
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
        F.count("*").alias("line_count"),
    )


def transaction_totals(
    facts: DataFrame,
    grain: Sequence[str] = STORE_DAY_GRAIN,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate revenue and line count per ``tid``, combining a sale and rental that share one."""
    return facts.groupBy(*grain, "tid").agg(
        total("revenue").alias("total_revenue"),
        F.count("*").alias("line_count"),
        *extra_aggs,
    )


def high_value_count(threshold: Decimal = HIGH_VALUE_THRESHOLD) -> Column:
    """Return an aggregate that counts transaction totals strictly above ``threshold``."""
    return F.count_if(F.col("total_revenue") > threshold).alias(
        "high_value_transactions"
    )


def daily_snapshot(
    facts: DataFrame, grain: Sequence[str] = STORE_DAY_GRAIN, places: int = 2
) -> DataFrame:
    """Compute revenue, transaction count and their ratio (``places`` decimals) per store-day."""
    # No measure needs per-transaction totals. Each task pre-aggregates a day's revenue into one
    # extra row, so transactions are shuffled as ids only.
    is_count_row = F.col("_counted")
    revenue = F.col("revenue")
    exploded_df = facts.withColumn(
        "_counted", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "tid": F.when(is_count_row, F.col("tid")),
            "revenue": F.when(~is_count_row, revenue).when(revenue.isNotNull(), 0),
        }
    )
    totals_df = exploded_df.groupBy(*grain, is_count_row, "tid").agg(
        total("revenue").alias("total_revenue")
    )
    return totals_df.groupBy(*grain).agg(
        total("total_revenue").alias("total_revenue"),
        F.count_if(is_count_row).alias("num_transactions"),
        average("total_revenue", places, per=is_count_row).alias(
            "avg_revenue_per_transaction"
        ),
    )


def high_value_snapshot(
    facts: DataFrame,
    grain: Sequence[str] = STORE_DAY_GRAIN,
    threshold: Decimal = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Count transactions above ``threshold``, omitting store-days with none."""
    counts_df = (
        transaction_totals(facts, grain)
        .groupBy(*grain)
        .agg(high_value_count(threshold))
    )
    return counts_df.filter("high_value_transactions > 0")


def enriched_snapshot(
    facts: DataFrame,
    grain: Sequence[str] = STORE_DAY_GRAIN,
    category: str = FEATURED_CATEGORY,
    threshold: Decimal = HIGH_VALUE_THRESHOLD,
    prefix: int = LOCAL_ZIP_PREFIX_LENGTH,
) -> DataFrame:
    """Build the daily snapshot with ``category`` units sold, local revenue and high-value count.

    The added measures are 0 when no rows qualify. Rentals do not count as units sold.
    """
    is_featured_sale = (F.col("categoryname") == category) & is_kind(SALE)
    transaction_aggs = [
        F.sum(F.when(is_featured_sale, F.col("units")).otherwise(0)).alias(
            "featured_units"
        ),
        sum_if(is_local(prefix=prefix), "revenue").alias("local_revenue"),
    ]
    daily_aggs = [
        F.sum("featured_units").alias("footwear_units_sold"),
        total("local_revenue").alias("local_revenue"),
        high_value_count(threshold),
    ]
    return _aggregate_daily(
        transaction_totals(facts, grain, transaction_aggs), grain, daily_aggs
    )


def local_snapshot(
    facts: DataFrame,
    grain: Sequence[str] = STORE_DAY_GRAIN,
    prefix: int = LOCAL_ZIP_PREFIX_LENGTH,
) -> DataFrame:
    """Aggregate local customers' revenue and transactions, omitting store-days with none."""
    is_local_customer = is_local(prefix=prefix)
    return (
        facts.filter(is_local_customer)
        .groupBy(*grain)
        .agg(*_local_measures(is_local_customer))
    )


def footwear_snapshot(
    facts: DataFrame,
    grain: Sequence[str] = STORE_DAY_GRAIN,
    category: str = FEATURED_CATEGORY,
) -> DataFrame:
    """Aggregate revenue and units in ``category``, omitting store-days with no matching facts."""
    is_featured = F.col("categoryname") == category
    return (
        facts.filter(is_featured).groupBy(*grain).agg(*_footwear_measures(is_featured))
    )


def local_footwear_snapshot(
    facts: DataFrame,
    grain: Sequence[str] = STORE_DAY_GRAIN,
    category: str = FEATURED_CATEGORY,
    prefix: int = LOCAL_ZIP_PREFIX_LENGTH,
) -> DataFrame:
    """Combine ``local_snapshot`` and ``footwear_snapshot`` in one pass, avoiding a full join.

    A store-day appears if it qualifies for either snapshot; measures with no matches are null.
    """
    is_local_customer = is_local(prefix=prefix)
    is_featured = F.col("categoryname") == category
    measures = [*_local_measures(is_local_customer), *_footwear_measures(is_featured)]
    return facts.filter(is_local_customer | is_featured).groupBy(*grain).agg(*measures)


def _local_measures(is_local_customer: Column) -> list[Column]:
    transaction_count = F.count_distinct(F.when(is_local_customer, F.col("tid")))
    return [
        total(F.when(is_local_customer, F.col("revenue"))).alias("local_revenue"),
        F.nullif(transaction_count, F.lit(0)).alias("local_transactions"),
    ]


def _footwear_measures(is_featured: Column) -> list[Column]:
    return [
        total(F.when(is_featured, F.col("revenue"))).alias("footwear_revenue"),
        F.sum(F.when(is_featured, F.col("units"))).alias("footwear_units"),
    ]


def _aggregate_daily(
    totals_df: DataFrame, grain: Sequence[str], extra_aggs: Sequence[Column]
) -> DataFrame:
    return totals_df.groupBy(*grain).agg(
        total("total_revenue").alias("total_revenue"),
        F.count("*").alias("num_transactions"),
        average("total_revenue").alias("avg_revenue_per_transaction"),
        *extra_aggs,
    )
