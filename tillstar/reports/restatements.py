"""Reports that compare facts under point-in-time and current dimension attributes and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import total, sum_if
from tillstar.operators.joins import lookup_as_of
from tillstar.sources.extracts import Extracts
from tillstar.star import dimensions
from tillstar.star.dimensions import CUSTOMER, PRODUCT
from tillstar.star.facts import LINE_ID, source_facts, with_historic_revenue
from tillstar.star.summaries import is_local


def versions_at_transaction_date(source: Extracts) -> DataFrame:
    """Return each fact with the customer and product versions valid on its transaction date."""
    customers = dimensions.customer_history(source).selectExpr(
        *CUSTOMER.member,
        "valid_from",
        "version AS customer_version",
        "customerzip AS zip_then",
    )
    products = dimensions.product_history(source).selectExpr(
        *PRODUCT.member,
        "valid_from",
        "version AS product_version",
        "categoryid AS category_then",
    )
    return source_facts(
        source, customers_then=customers, products_then=products
    ).selectExpr(
        *LINE_ID,
        "tdate",
        "customerid",
        "customer_version",
        "zip_then AS customerzip",
        "product_version",
        "category_then AS categoryid",
    )


def category_movements(source: Extracts) -> DataFrame:
    """Return monthly line counts and revenue by point-in-time and current product category."""
    category_history = dimensions.catalogue_states(source).selectExpr(
        *PRODUCT.member, "valid_from", "categoryid AS category_then"
    )
    return (
        lookup_as_of(source_facts(source), category_history, PRODUCT.member, "tdate")
        .groupBy(
            "month_year", "category_then", F.col("categoryid").alias("category_now")
        )
        .agg(F.count("*").alias("line_count"), total("revenue").alias("revenue"))
    )


def local_revenue_then_and_now(source: Extracts) -> DataFrame:
    """Return each store's monthly local revenue using current and point-in-time customer zips."""
    zip_history = dimensions.customer_states(source).selectExpr(
        *CUSTOMER.member, "valid_from", "customerzip AS zip_then"
    )
    return (
        source_facts(source, customers_then=zip_history)
        .groupBy("storeid", "month_year")
        .agg(
            total("revenue").alias("total_revenue"),
            sum_if(is_local(), "revenue").alias("local_revenue_now"),
            sum_if(is_local("zip_then"), "revenue").alias("local_revenue_then"),
        )
    )


def price_drift(source: Extracts) -> DataFrame:
    """Compare loaded revenue with revenue at point-in-time prices, per vendor, month and source."""
    return (
        with_historic_revenue(source_facts(source), dimensions.price_history(source))
        .groupBy("vendorid", "month_year", "revenue_source")
        .agg(
            total("revenue").alias("loaded_revenue"),
            total("historic_revenue").alias("historic_revenue"),
            total(F.expr("revenue - historic_revenue")).alias("drift"),
            F.expr("count_if(revenue != historic_revenue) AS repriced_lines"),
        )
    )
