"""Queries that backfill dimension history from extracts and audit the legacy product history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.history import backfill, expire_superseded, write_repaired_dimension
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators import history
from tillstar.operators.joins import lookup_join
from tillstar.operators.scd import VALIDITY_COLUMNS, Dimension, detect_changes
from tillstar.plans.dry_run import YEAR_END
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.staging import TableSpec
from tillstar.sources.tables import Table
from tillstar.star import dimensions
from tillstar.star.calendar import CALENDAR
from tillstar.star.dimensions import CUSTOMER, LIST_PRICE, PRODUCT
from tillstar.star.labels import label
from tillstar.star.layout import DIM_CUSTOMER, DIM_PRODUCT

_YEAR_ENDS = tuple(date(year, 12, 31) for year in range(2013, 2023))


def customer_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the SCD2 customer dimension as if nightly refreshes had run over all extracts."""
    versions_df = dimensions.customer_history(Extracts(spark, source_dir))
    return _backfill_history(versions_df, DIM_CUSTOMER, CUSTOMER)


def product_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the SCD2 product dimension as if nightly refreshes had run over all extracts."""
    versions_df = dimensions.product_history(Extracts(spark, source_dir))
    return _backfill_history(versions_df, DIM_PRODUCT, PRODUCT)


def price_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill sale, daily and weekly price history, with the previous price on each version."""
    versions_df = dimensions.price_history(Extracts(spark, source_dir))
    previous_price = (
        F.lag("price").over(history.history_window(LIST_PRICE)).alias("previous_price")
    )
    key_cols = "productid", label("pricetype"), "valid_from"
    table = Table(spark, create_scratch_folder(spark))
    table.replace(
        versions_df.select(*key_cols, "price", previous_price, "valid_until", "status")
    )
    return table.read()


def scd2_detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the catalogue against the legacy dimension, listing new products and changed columns."""
    extracts = Extracts(spark, source_dir)
    return detect_changes(
        extracts["staged_products"], dimensions.products(extracts), PRODUCT
    ).select(
        *PRODUCT.member,
        "change_type",
        F.col("current_row.productkey").alias("current_key"),
        F.array_join("changed_columns", ",").alias("changed_columns"),
    )


def scd2_multi_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find legacy products with more than one version."""
    return history.multi_version_members(
        _read_legacy_products(spark, source_dir), PRODUCT
    )


def product_versions_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate legacy versions, ignoring surrogate keys, and count the occurrences of each."""
    return history.distinct_versions(_read_legacy_products(spark, source_dir), PRODUCT)


def scd2_interval_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find legacy products with invalid SCD2 history, with a count per violation type."""
    return history.audit_intervals(_read_legacy_products(spark, source_dir), PRODUCT)


def scd2_point_in_time(
    spark: SparkSession, source_dir: str, days: Sequence[date] = _YEAR_ENDS
) -> DataFrame:
    """Return a point-in-time snapshot of the legacy dimension for each of ``days``."""
    return history.point_in_time(
        _read_legacy_products(spark, source_dir), PRODUCT, days
    ).drop("vendorname", "categoryname")


def scd2_expire_superseded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expire product versions superseded in staging and return all published product rows."""
    table = YEAR_END.inherited_warehouse(Extracts(spark, source_dir))[DIM_PRODUCT]
    before_df = table.published().selectExpr("productkey", "status AS earlier_status")
    expire_superseded(table, PRODUCT)
    comparison_df = table.published().join(before_df, "productkey")
    return comparison_df.selectExpr(
        "productkey",
        *PRODUCT.member,
        *VALIDITY_COLUMNS,
        "NOT status <=> earlier_status AS expired",
    )


def scd2_history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the legacy history and map each original surrogate key to its surviving version."""
    scratch_dir = create_scratch_folder(spark)
    repaired_table = Table(spark, f"{scratch_dir}/dim_product")
    key_map_table = Table(spark, f"{scratch_dir}/key_map")
    write_repaired_dimension(
        _read_legacy_products(spark, source_dir),
        PRODUCT,
        CALENDAR.first_day,
        repaired_table,
        key_map_table,
    )
    versions_df = repaired_table.read().withColumnRenamed("productkey", "surviving_key")
    return lookup_join(key_map_table.read(), versions_df, ["surviving_key"]).select(
        "productkey", *PRODUCT.member, "surviving_key", *VALIDITY_COLUMNS
    )


def _read_legacy_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return Extracts(spark, source_dir)["staged_products"]


def _backfill_history(
    versions_df: DataFrame, spec: TableSpec, dimension: Dimension
) -> DataFrame:
    table = Warehouse.temporary(versions_df.sparkSession)[spec]
    backfill(table, versions_df, dimension, YEAR_END.stamp)
    version_number = (
        F.row_number().over(history.history_window(dimension)).alias("version")
    )
    return table.staged().select(
        *dimension.member,
        version_number,
        dimension.key,
        *dimension.tracked,
        *VALIDITY_COLUMNS,
    )
