"""Approximate aggregates that shuffle fixed-size mergeable sketches per group instead of rows."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_year
from tillstar.sources.scratch import materialize
from tillstar.star.summaries import STORE_DAY_GRAIN, transaction_totals

TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCH_GROUPS = 1024


def customer_sketches(
    headers: DataFrame, stores: DataFrame, precision: int = 14
) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of customers per region and month.

    A sketch has 2 ** ``precision`` registers; 14 gives a standard error of 0.8% in 8 KB.
    """
    store_regions = stores.filter("regionid IS NOT NULL").select("storeid", "regionid")
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customerid"), precision)
    return (
        headers.filter("customerid IS NOT NULL AND tdate IS NOT NULL")
        .join(store_regions, "storeid")
        .groupBy("regionid", month_year("tdate").alias("month_year"))
        .agg(F.count("*").alias("transactions"), sketch.alias("customer_sketch"))
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge ``customer_sketches`` by region, by month, by both and overall; null means all."""
    return sketches.cube("regionid", "month_year").agg(
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers"),
    )


def ticket_quantiles(facts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of transaction value per region and year.

    The relative rank error is at most 1 / ``accuracy``. The sketch uses floating point, so each
    estimate is matched back to its transaction to recover the exact decimal amount.
    """
    group_cols = ["regionid", "calendar_year"]
    ticket_double = F.col("ticket").cast("double")
    totals = transaction_totals(facts, ["regionid", *STORE_DAY_GRAIN])
    tickets = materialize(
        totals.selectExpr(
            "regionid", "year(tdate) AS calendar_year", "total_revenue AS ticket"
        )
    )
    quantiles = F.percentile_approx(
        ticket_double, list(TICKET_QUANTILES.values()), accuracy
    )
    # Small enough to broadcast: one row per region in the lookup table and calendar year.
    estimates = F.broadcast(
        tickets.groupBy(*group_cols).agg(quantiles.alias("estimates"))
    )
    decimal_quantiles = [
        F.max(
            F.when(ticket_double == F.col("estimates")[index], F.col("ticket"))
        ).alias(name)
        for index, name in enumerate(TICKET_QUANTILES)
    ]
    grouped = tickets.join(estimates, group_cols).groupBy(*group_cols)
    return grouped.agg(F.count("*").alias("tickets"), *decimal_quantiles)


def heavy_hitter_products(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products that appear in at least ``min_share`` of ``lines``, without shuffling lines.

    Counts are off by at most ``max_error`` times the number of lines. Products within twice that
    of the threshold may also be returned. Per-task sketches are merged in groups and the groups'
    top-k counts are then summed, so that no single task has to merge a million sketches.
    """
    # Split the error budget evenly between top-k truncation and the frequent-items sketch, whose
    # error is at most 3.5 times its row count divided by the number of items tracked.
    top_k = ceil(2 / max_error)
    max_items_tracked = ceil(7 / max_error)
    return (
        lines.withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k(productid, {top_k}, {max_items_tracked}) AS leaders")
        )
        .select(F.inline("leaders").alias("productid", "lines"))
        .groupBy("productid")
        .agg(F.sum("lines").alias("estimated_lines"))
        .withColumn("total_lines", lines.agg(F.count("*")).scalar())
        .filter(
            F.col("estimated_lines") >= F.col("total_lines") * (min_share - max_error)
        )
    )
