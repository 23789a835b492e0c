"""Queries that build the dimension tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.numbering import assign_keys, assign_keys_in_order
from tillstar.operators.rows import union_by_name, union_with_tag
from tillstar.operators.scd import create_versions, validity_from
from tillstar.sources.extracts import Extracts
from tillstar.star import dimensions, facts
from tillstar.star.calendar import CALENDAR
from tillstar.star.dimensions import CUSTOMER, PRICE, PRODUCT, STORE
from tillstar.star.labels import label


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the calendar dimension with a daily count of distinct sale and rental headers."""
    headers_df = facts.headers(Extracts(spark, source_dir), ["tdate"]).filter(
        CALENDAR.covers("tdate")
    )
    daily_counts_df = headers_df.groupBy(F.col("tdate").alias("fulldate")).count()
    calendar_df = CALENDAR.dimension(spark)
    return calendar_df.join(daily_counts_df, "fulldate", "left").select(
        *calendar_df.columns, F.zeroifnull("count").alias("transactions")
    )


def calendar_lookup(
    spark: SparkSession, source_dir: str, day: date = date(2013, 1, 7)
) -> DataFrame:
    """Look up ``day`` and every transaction date in the calendar; unmatched dates get nulls."""
    extracts = Extracts(spark, source_dir)
    date_dfs = [
        extracts[table].select("tdate").dropna()
        for table in facts.HEADER_TABLES.values()
    ]
    requested_date_df = spark.range(1, numPartitions=1).select(
        F.lit(day).alias("tdate")
    )
    calendar_df = CALENDAR.dimension(spark).withColumnRenamed("fulldate", "lookup_date")
    return (
        union_by_name([*date_dfs, requested_date_df])
        .distinct()
        .toDF("lookup_date")
        .join(calendar_df, "lookup_date", "left")
    )


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension from the latest record for each customer.

    Surrogate keys start at 1, and every row is current from the calendar's first day.
    """
    customers_df = dimensions.customers(Extracts(spark, source_dir))
    return create_versions(customers_df, CUSTOMER, CALENDAR.first_day)


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the store dimension with denormalized region attributes.

    Surrogate keys start at 1. Stores without a known region are excluded.
    """
    stores_df = dimensions.stores(Extracts(spark, source_dir))
    return create_versions(stores_df, STORE, CALENDAR.first_day)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product dimension from both catalogues, with vendor and category names.

    Surrogate keys start at 1.
    """
    products_df = dimensions.products(Extracts(spark, source_dir))
    return create_versions(products_df, PRODUCT, CALENDAR.first_day)


def dim_product_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product price table: one row per sale product and two per rental product."""
    products_df = dimensions.products(Extracts(spark, source_dir))
    unpivoted_df = dimensions.unpivot_prices(
        assign_keys(products_df, PRODUCT.key, PRODUCT.member)
    )
    prices_df = unpivoted_df.select(
        "productid", label("pricetype"), "producttype", "productkey", "price"
    )
    return prices_df.withColumns(validity_from(CALENDAR.first_day, PRICE))


def shrunken_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up legacy products to categories and stores to regions, with new surrogate keys."""
    extracts = Extracts(spark, source_dir)
    rollup_specs = {
        "category": (extracts["staged_products"], ["categoryid", "categoryname"]),
        "region": (dimensions.stores(extracts), ["regionid", "regionname"]),
    }
    return union_by_name(
        dimensions.build_rollup_dimension(base_df, columns, "member_key")
        .toDF("member_id", "member_name", "member_key")
        .select(F.lit(name).alias("dimension"), "*")
        for name, (base_df, columns) in rollup_specs.items()
    )


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each product to its highest legacy surrogate key, or assign a new one in id order."""
    extracts = Extracts(spark, source_dir)
    legacy_df = extracts["staged_products"]
    existing_keys_df = legacy_df.groupBy(*PRODUCT.member).agg(
        F.max(PRODUCT.key).alias(PRODUCT.key)
    )
    catalogue_df = (
        dimensions.catalogue_rows(extracts).select(*PRODUCT.member).distinct()
    )
    new_products_df = catalogue_df.join(
        existing_keys_df, list(PRODUCT.member), "left_anti"
    )
    new_keys_df = assign_keys_in_order(
        new_products_df, PRODUCT.key, PRODUCT.member, legacy_df
    )
    return union_with_tag("is_new", {False: existing_keys_df, True: new_keys_df})
