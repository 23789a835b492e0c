"""Product revenue reports and market basket analysis."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL_TYPE, total, sum_if
from tillstar.operators.baskets import frequent_pairs, frequent_itemsets
from tillstar.operators.numbering import running_totals
from tillstar.sources.scratch import materialize
from tillstar.star.dimensions import PRODUCT
from tillstar.star.labels import DAILY_RENTAL, SALE, WEEKLY_RENTAL, is_kind


def top_products(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue in each region, category and year.

    Spark limits each group to ``top_n`` rows per task before ranking across tasks.
    """
    group_cols = ["regionid", "categoryid", "calendar_year"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("revenue"), *PRODUCT.member
    )
    return (
        facts.withColumn("calendar_year", F.year("tdate"))
        .groupBy(*group_cols, *PRODUCT.member)
        .agg(total("revenue").alias("revenue"), F.count("*").alias("line_count"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*group_cols, "place", *PRODUCT.member, "revenue", "line_count")
    )


def abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue; assign ABC classes by preceding cumulative revenue."""
    product_revenue = materialize(
        facts.groupBy(*PRODUCT.member)
        .agg(total("revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = running_totals(
        product_revenue,
        [F.desc("revenue"), *PRODUCT.member],
        {"place": F.lit(1), "cumulative_revenue": F.col("revenue")},
    ).withColumn("cumulative_revenue", F.col("cumulative_revenue").cast(TOTAL_TYPE))
    grand_total = product_revenue.agg(total("revenue")).scalar()
    preceding_x100 = F.expr("(cumulative_revenue - revenue) * 100")
    abc = F.when(preceding_x100 < grand_total * a_percent, "A").when(
        preceding_x100 < grand_total * b_percent, "B"
    )
    return ranked.withColumn("abc_class", abc.otherwise("C"))


def sale_rental_comparison(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each product's units and revenue by source, and its rent-or-buy break-even days."""
    cols_by_kind = {
        SALE: ("items_sold", "sales_revenue"),
        DAILY_RENTAL: ("days_rented", "daily_revenue"),
        WEEKLY_RENTAL: ("weeks_rented", "weekly_revenue"),
    }
    measures = []
    for kind, (units_col, revenue_col) in cols_by_kind.items():
        measures.append(
            F.sum(F.when(is_kind(kind), F.col("units")).otherwise(0)).alias(units_col)
        )
        measures.append(sum_if(is_kind(kind), "revenue").alias(revenue_col))
    break_even = (
        catalogue.groupBy("productid")
        .agg(
            F.max("productprice").alias("to_buy"),
            F.max("productpricedaily").alias("per_day"),
        )
        .filter("to_buy > 0 AND per_day > 0")
        .selectExpr(
            "productid", "CAST(ceil(to_buy / per_day) AS BIGINT) AS break_even_days"
        )
    )
    return (
        facts.groupBy("productid").agg(*measures).join(break_even, "productid", "left")
    )


def basket_pairs(sold_lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find product pairs sold together at least ``min_baskets`` times, with confidence and lift."""
    basket_items = _basket_members(sold_lines)
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.expr("double(baskets)")
        * total_baskets
        / F.expr("double(baskets_a) * baskets_b")
    )
    return frequent_pairs(basket_items, min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        F.expr("baskets / baskets_a AS confidence"),
        lift.alias("lift"),
    )


def frequent_product_sets(
    sold_lines: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find product sets that meet both the ``min_baskets`` count and the ``min_support`` share."""
    basket_items = _basket_members(sold_lines)
    min_count = max(
        min_baskets,
        ceil(min_support * basket_items.select("basket").distinct().count()),
    )
    return frequent_itemsets(basket_items, min_count).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
    )


def _basket_members(sold_lines: DataFrame) -> DataFrame:
    return materialize(
        sold_lines.selectExpr("tid AS basket", "productid AS item").distinct()
    )
