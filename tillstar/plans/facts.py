"""Queries that build the revenue fact table and load the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.fact_refresh import reprice_facts
from tillstar.jobs.full_load import load_warehouse, quarantine_rejects, stage_full_load
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.joins import lookup_join, sparse_lookup_join
from tillstar.plans.dry_run import YEAR_END, DryRun
from tillstar.reports.loading import control_totals
from tillstar.reports.restatements import versions_at_transaction_date
from tillstar.sources.extracts import Extracts
from tillstar.sources.staging import StagedTable
from tillstar.star import dimensions, facts, layout
from tillstar.star.dimensions import PRICE
from tillstar.star.facts import LINE_ID, LINE_KEY, TRANSACTION_LINE_COLUMNS
from tillstar.star.labels import (
    DAILY_RENTAL,
    SALE,
    WEEKLY_RENTAL,
    RevenueKind,
    is_kind,
    label,
)

_MEASURES = ("measure_unit", "units", "revenue")


def revenue_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return priced sale, daily rental and weekly rental lines, before any dimension lookups."""
    extracts = Extracts(spark, source_dir)
    lines_df = facts.lines(extracts)
    headers_df = facts.headers(extracts)
    priced_df = facts.revenue_lines(
        lines_df, headers_df, dimensions.catalogue(extracts)
    )
    return priced_df.select(*TRANSACTION_LINE_COLUMNS, *_MEASURES)


def extract_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract sale lines, priced per item. No rental table is read."""
    return _extract_revenue_lines(Extracts(spark, source_dir), SALE)


def extract_rental_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract daily rental lines, priced at the daily rate. No sale table is read."""
    return _extract_revenue_lines(Extracts(spark, source_dir), DAILY_RENTAL)


def extract_rental_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract weekly rental lines, priced at the weekly rate. No sale table is read."""
    return _extract_revenue_lines(Extracts(spark, source_dir), WEEKLY_RENTAL)


def fact_revenue_load(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Stage the dimensions and fact table, then return the facts with their business keys."""
    warehouse = Warehouse.temporary(spark)
    stage_full_load(Extracts(spark, source_dir), warehouse, run.stamp, [layout.FACT])
    return warehouse.read(
        layout.FACT,
        [*TRANSACTION_LINE_COLUMNS, "calendarkey", *_MEASURES],
        StagedTable.staged,
    )


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine and return the lines the fact load rejects, each with its first failed check."""
    return quarantine_rejects(
        Extracts(spark, source_dir), Warehouse.temporary(spark)
    ).read()


def fact_reprice(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Restate weekly rentals at historical prices and return every fact's old and new revenue."""
    extracts = Extracts(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    stage_full_load(extracts, warehouse, run.stamp, [layout.FACT])
    fact_table = warehouse[layout.FACT]
    before_df = (
        fact_table.staged()
        .filter(is_kind(WEEKLY_RENTAL))
        .selectExpr(*LINE_KEY, "revenue AS loaded")
    )
    reprice_facts(extracts, warehouse, WEEKLY_RENTAL)
    revenue_exprs = (
        "coalesce(loaded, revenue) AS revenue",
        "revenue AS restated_revenue",
    )
    comparison_df = sparse_lookup_join(fact_table.staged(), before_df, LINE_KEY)
    return comparison_df.selectExpr(*LINE_ID, "tdate", "units", *revenue_exprs)


def fact_asof_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each fact to the customer and product versions valid as of its transaction date."""
    return versions_at_transaction_date(Extracts(spark, source_dir))


def warehouse_initial_load(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Load an empty warehouse and return the published facts joined to all their dimensions."""
    target = Warehouse.temporary(spark)
    warehouse = load_warehouse(
        spark, source_dir, target.staging_dir, target.warehouse_dir, run.stamp
    )
    prices_df = warehouse[layout.DIM_PRICE].published().select(*PRICE.member, "price")
    facts_df = warehouse[layout.FACT].published()
    customer_cols = "customerkey", "customerid", "customerzip"
    store_cols = "storekey", "storeid", "regionname"
    product_cols = (
        "productkey",
        "producttype",
        "productname",
        "vendorname",
        "categoryname",
        "price",
    )
    columns = [
        *LINE_ID,
        "units",
        "revenue",
        *customer_cols,
        *store_cols,
        *product_cols,
        "tdate",
        "month_year",
    ]
    # Join products to prices first and to the facts last, to avoid shuffling their name columns.
    with_customer_df = warehouse.follow_keys(
        facts_df.drop("tdate", "month_year"), customer_cols
    )
    products_df = warehouse.follow_keys(prices_df, product_cols)
    priced_df = lookup_join(
        with_customer_df.select("*", label("pricetype")), products_df, PRICE.member
    )
    return warehouse.follow_keys(priced_df, columns).select(*columns)


def publish_full(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Build, publish and validate the full star schema, and report control totals per table."""
    target = Warehouse.temporary(spark)
    warehouse = load_warehouse(
        spark,
        source_dir,
        target.staging_dir,
        target.warehouse_dir,
        run.stamp,
        layout.FULL_STAR,
    )
    warehouse.check_keys()
    return control_totals(warehouse, layout.FULL_STAR)


def _extract_revenue_lines(extracts: Extracts, kind: RevenueKind) -> DataFrame:
    lines_df = facts.lines(extracts).filter(is_kind(kind))
    headers_df = facts.headers(extracts, types=[kind.producttype])
    priced_df = facts.revenue_lines(
        lines_df, headers_df, dimensions.catalogue(extracts, [kind.producttype])
    )
    return priced_df.select(*TRANSACTION_LINE_COLUMNS, *_MEASURES)
