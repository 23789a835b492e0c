"""Plans that build the aggregate tables and the daily store snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.dry_run import YEAR_END
from tillstar.sources.extracts import Extracts
from tillstar.star import layout, summaries
from tillstar.star.facts import source_facts
from tillstar.star.labels import SALE, is_kind
from tillstar.star.summaries import DAILY_MEASURES, STORE_DAY_GRAIN


def store_daily_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and validate each store's daily revenue, transaction count and average ticket."""
    spec = layout.DAILY_SNAPSHOT
    warehouse = YEAR_END.fresh_warehouse(Extracts(spark, source_dir), [spec])
    warehouse.check_keys(linked=[spec])
    return warehouse.read(spec, [*STORE_DAY_GRAIN, *DAILY_MEASURES])


def store_snapshot_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the daily snapshot with footwear sold, local revenue and high-value transactions."""
    spec = layout.ENRICHED_SNAPSHOT
    warehouse = YEAR_END.fresh_warehouse(Extracts(spark, source_dir), [spec])
    extra_measures = ["footwear_units_sold", "local_revenue", "high_value_transactions"]
    return warehouse.read(spec, [*STORE_DAY_GRAIN, *DAILY_MEASURES, *extra_measures])


def store_snapshot_local_footwear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and validate the daily store snapshot of local-customer and footwear measures."""
    spec = layout.LOCAL_FOOTWEAR_SNAPSHOT
    warehouse = YEAR_END.fresh_warehouse(Extracts(spark, source_dir), [spec])
    warehouse.check_keys(linked=[spec])
    measures = [
        "local_revenue",
        "local_transactions",
        "footwear_revenue",
        "footwear_units",
    ]
    return warehouse.read(spec, [*STORE_DAY_GRAIN, *measures])


def category_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and validate the category-level aggregate fact table and the category dimension."""
    spec = layout.CATEGORY_AGGREGATE
    warehouse = YEAR_END.fresh_warehouse(Extracts(spark, source_dir), [spec])
    warehouse.check_keys(unique=[layout.DIM_CATEGORY], linked=[spec])
    grain = ["tdate", "customerid", "storeid", "categoryid", "revenue_source"]
    return warehouse.read(
        spec, [*grain, "categorykey", "measure_unit", "units", "revenue"]
    )


def category_region_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and validate the category and region aggregate fact table and both dimensions."""
    spec = layout.CATEGORY_REGION_AGGREGATE
    warehouse = YEAR_END.fresh_warehouse(Extracts(spark, source_dir), [spec])
    warehouse.check_keys(unique=[layout.DIM_CATEGORY, layout.DIM_REGION], linked=[spec])
    grain = ["tdate", "customerid", "regionid", "categoryid", "revenue_source"]
    return warehouse.read(
        spec, [*grain, "regionkey", "categorykey", "units", "revenue"]
    )


def transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and line count per store, day and transaction."""
    return summaries.transaction_totals(source_facts(Extracts(spark, source_dir)))


def snapshot_high_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count transactions worth more than 100 per store and day, omitting days with none."""
    return summaries.high_value_snapshot(source_facts(Extracts(spark, source_dir)))


def snapshot_local(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return local-customer revenue and transactions per store and day, omitting days with none."""
    return summaries.local_snapshot(source_facts(Extracts(spark, source_dir)))


def snapshot_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return footwear revenue and units per store, for each day with a footwear sale or rental."""
    return summaries.footwear_snapshot(source_facts(Extracts(spark, source_dir)))


def snapshot_category_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return footwear units sold per store, for each day with a footwear sale."""
    sales = source_facts(Extracts(spark, source_dir)).filter(is_kind(SALE))
    units_sold_expr = "footwear_units AS footwear_units_sold"
    return summaries.footwear_snapshot(sales).selectExpr(
        *STORE_DAY_GRAIN, units_sold_expr
    )
