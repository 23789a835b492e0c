"""Dry runs of the customer, product and price refreshes.

Product refreshes start from the legacy table ``staged_products``; the others start from the
warehouse as of the last load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import end_of_day
from tillstar.jobs import dimension_refresh, placeholders
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.history import history_window
from tillstar.operators.scd import VALIDITY_COLUMNS
from tillstar.plans.dry_run import YEAR_END, DryRun
from tillstar.sources.extracts import Extracts
from tillstar.star import dimensions
from tillstar.star.dimensions import CUSTOMER, PRODUCT
from tillstar.star.labels import RENTAL, SALES
from tillstar.star.layout import DIM_CUSTOMER, DIM_PRICE, DIM_PRODUCT

_VALIDITY_END_COLUMNS = ("valid_until", "status")
_CUSTOMER_VERSION_COLUMNS = (
    "customerid",
    "valid_from",
    "customerkey",
    *CUSTOMER.tracked,
    *_VALIDITY_END_COLUMNS,
)
_PRICE_NATURAL_KEY = ("productid", "pricetype", "valid_from")


def new_customers_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Insert new customers and return the published customer dimension."""
    extracts = Extracts(spark, source_dir)
    warehouse = run.earlier_warehouse(extracts, [DIM_CUSTOMER])
    dimension_refresh.insert_new_customers(extracts, warehouse, run.stamp)
    warehouse.release()
    return warehouse.read(DIM_CUSTOMER, _CUSTOMER_VERSION_COLUMNS)


def customers_scd2_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Apply name and zip changes as SCD2 versions and return the published customer dimension."""
    extracts = Extracts(spark, source_dir)
    warehouse = run.earlier_warehouse(extracts, [DIM_CUSTOMER])
    dimension_refresh.upsert_scd2_customers(extracts, warehouse, run.stamp)
    warehouse.release()
    return warehouse.read(DIM_CUSTOMER, _CUSTOMER_VERSION_COLUMNS)


def placeholder_customers_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Resolve and return the placeholders created at the last load for late-arriving customers.

    ``completed`` is false for customers whose account record has still not arrived.
    """
    extracts = Extracts(spark, source_dir)
    warehouse = run.earlier_warehouse(extracts, [DIM_CUSTOMER])
    last_load_day = run.last_load_day
    placeholders.add_placeholders(
        extracts.through(last_load_day), warehouse, end_of_day(last_load_day)
    )
    placeholders_df = placeholders.waiting_list(warehouse).read()
    placeholders.complete_placeholders(extracts, warehouse, run.stamp)
    warehouse.release()
    pending_df = (
        placeholders.waiting_list(warehouse).read().withColumn("waits", F.lit(True))
    )
    customers_df = (
        warehouse[DIM_CUSTOMER]
        .published()
        .join(placeholders_df, "customerid", "left_semi")
    )
    return customers_df.join(pending_df, "customerid", "left").selectExpr(
        *_CUSTOMER_VERSION_COLUMNS, "waits IS NULL AS completed"
    )


def new_sale_products_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Publish new sale products and return them with their sale prices."""
    return _new_products(Extracts(spark, source_dir), SALES, run)


def new_rental_products_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Publish new rental products and return them with their daily and weekly prices."""
    return _new_products(Extracts(spark, source_dir), RENTAL, run)


def sale_products_scd2_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Upsert the sale catalogue and return all published versions of sale products."""
    return _versioned_products(Extracts(spark, source_dir), SALES, run)


def rental_products_scd2_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Upsert the rental catalogue and return all published versions of rental products."""
    return _versioned_products(Extracts(spark, source_dir), RENTAL, run)


def prices_scd2_refresh(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Apply SCD2 price changes and return the price table. Product keys are unchanged."""
    extracts = Extracts(spark, source_dir)
    warehouse = run.earlier_warehouse(extracts, [DIM_PRICE])
    dimension_refresh.insert_new_products(extracts, warehouse, run.stamp)
    dimension_refresh.upsert_scd2_prices(extracts, warehouse, run.stamp)
    warehouse.release()
    return warehouse.read(
        DIM_PRICE, [*_PRICE_NATURAL_KEY, "price", *_VALIDITY_END_COLUMNS]
    )


def product_price_cascade(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Apply SCD2 product changes, cascade them to prices and return the price table."""
    extracts = Extracts(spark, source_dir)
    warehouse = run.earlier_warehouse(extracts, [DIM_PRICE])
    dimension_refresh.upsert_scd2_products(extracts, warehouse, run.stamp)
    dimension_refresh.upsert_scd2_prices(extracts, warehouse, run.stamp)
    warehouse.release()
    version_number = (
        F.row_number().over(history_window(PRODUCT)).alias("product_version")
    )
    versions_df = (
        warehouse[DIM_PRODUCT]
        .published()
        .select("productkey", "productid", version_number)
    )
    prices_df = warehouse[DIM_PRICE].published().join(versions_df, "productkey")
    return prices_df.select(
        *_PRICE_NATURAL_KEY,
        "product_version",
        "productkey",
        "price",
        *_VALIDITY_END_COLUMNS
    )


def publish_pending(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Publish the legacy table's pending rows and return the published products."""
    table = run.inherited_warehouse(Extracts(spark, source_dir))[DIM_PRODUCT]
    before_df = table.published().selectExpr("productkey", "true AS was_there")
    table.publish()
    table.flag_loaded()
    columns = "productkey", *PRODUCT.member, *PRODUCT.tracked, *VALIDITY_COLUMNS
    return (
        table.published()
        .join(before_df, "productkey", "left")
        .join(table.audited().select("productkey", "loaded"), "productkey")
        .selectExpr(*columns, "was_there IS NULL AS newly_published", "loaded")
    )


def _new_products(extracts: Extracts, product_type: str, run: DryRun) -> DataFrame:
    warehouse = run.inherited_warehouse(extracts)
    dimension_refresh.insert_new_products(
        extracts, warehouse, run.stamp, [product_type]
    )
    dimension_refresh.insert_missing_prices(
        dimensions.products(extracts, [product_type]), warehouse, run.stamp
    )
    warehouse.release()
    new_products_df = _with_staged_key(warehouse, extracts).filter("staged_key IS NULL")
    prices_df = warehouse[DIM_PRICE].published().drop(*VALIDITY_COLUMNS)
    return new_products_df.join(prices_df, "productkey").select(
        "productid",
        "pricetype",
        "productkey",
        *PRODUCT.tracked,
        "price",
        *VALIDITY_COLUMNS
    )


def _versioned_products(
    extracts: Extracts, product_type: str, run: DryRun
) -> DataFrame:
    warehouse = run.inherited_warehouse(extracts)
    # Legacy dates are unreliable, so never treat an existing row as a same-day version to amend.
    dimension_refresh.upsert_scd2_products(
        extracts, warehouse, run.stamp, [product_type], amend=False
    )
    warehouse.release()
    versions_df = _with_staged_key(warehouse, extracts).filter(
        F.col("producttype") == product_type
    )
    return versions_df.select(
        "productid", "staged_key", "productkey", *PRODUCT.tracked, *VALIDITY_COLUMNS
    )


def _with_staged_key(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    """Return the published products, with ``staged_key`` set for rows from the legacy table."""
    legacy_keys_df = extracts["staged_products"].selectExpr(
        "productkey", "productkey AS staged_key"
    )
    return warehouse[DIM_PRODUCT].published().join(legacy_keys_df, "productkey", "left")
