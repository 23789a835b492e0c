"""Price elasticity of demand."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.history import history_window
from tillstar.operators.rows import union_by_name
from tillstar.star.dimensions import LIST_PRICE
from tillstar.star.labels import label


def price_response(
    facts: DataFrame, price_history: DataFrame, as_of_date: date
) -> DataFrame:
    """Return units per day for each price period up to ``as_of_date``, with its arc elasticity.

    Elasticity is measured against the previous period. Facts are aggregated by day first, so even
    a best-selling product contributes at most one row per day.
    """
    business_key = LIST_PRICE.member
    window = history_window(LIST_PRICE)
    facts_by_day = facts.groupBy(*business_key, F.col("tdate").alias("valid_from"))
    versions = price_history.select(*business_key, "valid_from", "valid_until", "price")
    events = union_by_name([facts_by_day.agg(F.sum("units").alias("units")), versions])
    period_start = F.max(F.when(F.isnotnull("valid_until"), F.col("valid_from"))).over(
        window
    )
    period_end = F.least(F.max("valid_until"), F.lit(as_of_date))
    periods = (
        events.filter(F.col("valid_from") <= as_of_date)
        .withColumn("valid_from", period_start)
        .filter("valid_from IS NOT NULL")
        .groupBy(*business_key, "valid_from")
        .agg(
            F.max("price").alias("price"),
            (F.datediff(period_end, "valid_from") + 1).alias("days_in_force"),
            F.zeroifnull(F.sum("units")).alias("units"),
        )
        .withColumn("units_per_day", F.col("units") / F.col("days_in_force"))
    )

    demand = F.col("units_per_day")
    price = F.col("price")
    prev_demand = F.lag(demand).over(window)
    prev_price = F.lag(price).over(window)
    is_measurable = (price > 0) & (prev_price > 0) & (demand >= 0) & (prev_demand >= 0)
    demand_change = F.try_divide(demand - prev_demand, demand + prev_demand)
    price_change = (price - prev_price).cast("double") / (price + prev_price).cast(
        "double"
    )
    return periods.select(
        *("productid", label("pricetype"), "valid_from", "price"),
        *("days_in_force", "units", "units_per_day"),
        F.when(is_measurable, demand_change / price_change).alias("elasticity"),
    )
