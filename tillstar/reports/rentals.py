"""Rental reports: outstanding rentals and rental-to-purchase conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_by_name
from tillstar.sources.extracts import Extracts
from tillstar.star.calendar import CALENDAR, Calendar
from tillstar.star.facts import distinct_headers
from tillstar.star.labels import RENTAL_TYPES, WEEKLY_RENTAL, rental_source


def _billable_rental_lines(source: Extracts) -> DataFrame:
    return source["rented_lines"].filter(F.col("rentaltype").isin(*RENTAL_TYPES))


def rentals_outstanding(source: Extracts, calendar: Calendar = CALENDAR) -> DataFrame:
    """Count outstanding, started and due rental lines per store and day with active rentals.

    Rentals are not exploded into one row per day. Each adds one to a per-store running sum on its
    first day and subtracts one after its last. The window size is bounded by the calendar.
    """
    headers = distinct_headers(source["rental_transactions"], ["storeid", "tdate"])
    headers = headers.join(source["retail_stores"], "storeid", "left_semi")
    lines = _billable_rental_lines(source).filter("duration > 0")
    lines = lines.dropDuplicates(["tid", "productid", "rentaltype"])

    # Represent days as calendar keys of type long, so a large duration cannot overflow a date.
    days_per_unit = F.when(
        rental_source() == WEEKLY_RENTAL.revenue_source, 7
    ).otherwise(1)
    start_key = calendar.key("tdate")
    end_key = start_key + F.col("duration").cast("long") * days_per_unit - 1
    intervals = (
        lookup_join(lines, headers, ["tid"])
        .select("storeid", start_key.alias("starts"), end_key.alias("ends"))
        .filter(f"starts <= {calendar.days} AND ends >= 1")
    )
    # Clamp out-of-range events to the day before the calendar starts or the day after it ends.
    events_expr = (
        f"stack(2, greatest(starts, 0), 1, 0, least(ends, {calendar.days + 1}), 0, 1)"
    )
    store_window = Window.partitionBy("storeid").orderBy("day")
    daily_events = (
        intervals.selectExpr("storeid", f"{events_expr} AS (day, started, due)")
        .groupBy("storeid", "day")
        .agg(F.sum("started").alias("started"), F.sum("due").alias("due"))
        .withColumn("overnight", F.sum(F.expr("started - due")).over(store_window))
        .withColumn("quiet_days", F.lead("day").over(store_window) - F.col("day") - 1)
    )
    day_offset = F.expr("explode(sequence(0, IF(overnight > 0, quiet_days, 0)))")
    return (
        daily_events.withColumn("since", day_offset)
        .withColumn("fulldate", calendar.date_of(F.expr("day + since")))
        .filter(calendar.covers("fulldate"))
        .selectExpr(
            "storeid",
            "fulldate",
            "overnight + IF(since = 0, due, 0) AS lines_out",
            "IF(since = 0, started, 0) AS lines_started",
            "IF(since = 0, due, 0) AS lines_due",
        )
    )


def rent_then_buy(source: Extracts, within_days: int = 90) -> DataFrame:
    """Return each product's rental count, conversions to purchase and average days to purchase.

    Rentals and purchases are aggregated to one row per customer, product and day, and a window
    finds the next purchase. This limits skewed keys, such as the walk-in account with a best
    seller, to one row per day. A range join would pair all their rentals with all their purchases.
    """

    def join_headers(lines: DataFrame, header_table: str) -> DataFrame:
        headers = source[header_table].filter(
            "customerid IS NOT NULL AND tdate IS NOT NULL"
        )
        return lookup_join(
            lines, distinct_headers(headers, ["customerid", "tdate"]), ["tid"]
        )

    rentals = _billable_rental_lines(source).select("tid", "productid").distinct()
    purchases = (
        source["sold_lines"]
        .filter("noofitems > 0")
        .select("tid", "productid")
        .distinct()
    )
    events = [
        join_headers(rentals, "rental_transactions").withColumn("rented", F.lit(True)),
        join_headers(purchases, "sale_transactions").withColumn(
            "bought_on", F.col("tdate")
        ),
    ]
    lookahead_window = (
        Window.partitionBy("customerid", "productid")
        .orderBy(F.desc("tdate"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_converted = F.col("wait") <= within_days
    conversion_count = F.sum(F.when(is_converted, F.col("rentals")).otherwise(0))
    total_days_to_buy = F.sum(F.when(is_converted, F.expr("rentals * wait")))
    return (
        union_by_name(events)
        .groupBy("customerid", "productid", "tdate")
        .agg(F.count("rented").alias("rentals"), F.max("bought_on").alias("bought_on"))
        .withColumn(
            "wait", F.datediff(F.min("bought_on").over(lookahead_window), "tdate")
        )
        .filter("rentals > 0")
        .groupBy("productid")
        .agg(
            F.sum("rentals").alias("rentals"),
            conversion_count.alias("converted"),
            F.try_divide(total_days_to_buy, conversion_count).alias("avg_days_to_buy"),
        )
    )
