"""Business reports computed directly from the extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.dry_run import YEAR_END
from tillstar.reports import (
    customers,
    estimates,
    pricing,
    products,
    rentals,
    restatements,
    trends,
)
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.tables import Table
from tillstar.star import dimensions
from tillstar.star.facts import headers, source_facts


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of revenue, transactions and customers by region, category and month."""
    return trends.revenue_cube(source_facts(Extracts(spark, source_dir)))


def store_snapshot_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute 7-day, 28-day, month-to-date and year-to-date revenue for every store and day."""
    return trends.rolling_store_revenue(source_facts(Extracts(spark, source_dir)))


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per region and category."""
    return trends.monthly_growth(source_facts(Extracts(spark, source_dir)))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each region, category and year."""
    return products.top_products(source_facts(Extracts(spark, source_dir)))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products by cumulative revenue share: A (top 80%), B (next 15%) or C (the rest)."""
    return products.abc_classes(source_facts(Extracts(spark, source_dir)))


def sale_rental_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare sales and rentals per product id, including the break-even number of rental days."""
    extracts = Extracts(spark, source_dir)
    return products.sale_rental_comparison(
        source_facts(extracts), dimensions.catalogue(extracts)
    )


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five sales, with confidence and lift."""
    return products.basket_pairs(Extracts(spark, source_dir)["sold_lines"])


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find frequent itemsets of any size that occur in at least five sales and 0.1% of sales."""
    return products.frequent_product_sets(Extracts(spark, source_dir)["sold_lines"])


def rentals_outstanding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report outstanding, newly started and due rentals per store and day."""
    return rentals.rentals_outstanding(Extracts(spark, source_dir))


def rent_then_buy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how often a rental converts to a purchase by the same customer within 90 days."""
    return rentals.rent_then_buy(Extracts(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each customer with transactions from 1 to 5 on recency, frequency and revenue."""
    return customers.rfm_scores(source_facts(Extracts(spark, source_dir)))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly active customers and revenue for each first-transaction-month cohort."""
    return customers.cohorts(source_facts(Extracts(spark, source_dir)))


def customer_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that belong to the same person by matching transitively on name and zip."""
    return customers.account_groups(Extracts(spark, source_dir)["customer_accounts"])


def category_revenue_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly revenue by product category at transaction time and current category."""
    return restatements.category_movements(Extracts(spark, source_dir))


def local_revenue_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly local revenue per store under current and historical customer addresses."""
    return restatements.local_revenue_then_and_now(Extracts(spark, source_dir))


def price_drift_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare revenue at current prices and at transaction-date prices, per vendor and month."""
    return restatements.price_drift(Extracts(spark, source_dir))


def price_change_response(
    spark: SparkSession, source_dir: str, today: date = YEAR_END.day
) -> DataFrame:
    """Compute each product's daily demand at each price and its response to price changes."""
    extracts = Extracts(spark, source_dir)
    return pricing.price_response(
        source_facts(extracts), dimensions.price_history(extracts), today
    )


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a sketch per region and month, then estimate distinct customers per rollup level."""
    extracts = Extracts(spark, source_dir)
    sketch_table = Table(spark, create_scratch_folder(spark))
    sketch_table.replace(
        estimates.customer_sketches(headers(extracts), extracts["retail_stores"])
    )
    return estimates.distinct_customers(sketch_table.read())


def approx_ticket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of transaction value per region and year."""
    return estimates.ticket_quantiles(source_facts(Extracts(spark, source_dir)))


def approx_heavy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.5% of the raw sale lines."""
    return estimates.heavy_hitter_products(Extracts(spark, source_dir)["sold_lines"])
