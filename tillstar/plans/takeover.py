"""Dry runs of the jobs that repair the legacy facts and migrate the legacy warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import total
from tillstar.jobs import takeover
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.joins import lookup_join
from tillstar.operators.scd import VALIDITY_COLUMNS
from tillstar.plans.dry_run import YEAR_END
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.tables import Table
from tillstar.star.dimensions import PRODUCT
from tillstar.star.facts import LINE_ID
from tillstar.star.layout import DIM_PRODUCT

_MEASURES = ("tdate", "units", "CAST(revenue AS decimal(18,2)) AS revenue")


def fact_duplicates_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated legacy facts, each with the count and revenue of removed duplicates."""
    legacy = Extracts(spark, source_dir)
    scratch_dir = create_scratch_folder(spark)
    clean = Table(spark, f"{scratch_dir}/facts")
    quarantine = Table(spark, f"{scratch_dir}/quarantine")
    takeover.deduplicate_facts(
        legacy["staged_facts"], legacy["staged_products"], clean, quarantine
    )
    duplicate_totals = (
        quarantine.read()
        .groupBy(F.col("kept_factkey").alias("factkey"))
        .agg(
            F.count("*").alias("removed_rows"),
            total("revenue").alias("removed_revenue"),
        )
    )
    facts = clean.read().selectExpr("factkey", *LINE_ID, "productkey", *_MEASURES)
    return facts.join(duplicate_totals, "factkey", "left").fillna(
        0, ["removed_rows", "removed_revenue"]
    )


def fact_rekey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the published legacy facts after repairing the product history and rekeying them."""
    warehouse = Warehouse.temporary(spark)
    takeover.repair_and_rekey(Extracts(spark, source_dir), warehouse, YEAR_END.stamp)
    facts = takeover.get_fact_table(warehouse, takeover.LEGACY_FACT).published()
    return lookup_join(
        facts, warehouse[DIM_PRODUCT].published(), [PRODUCT.key], "left"
    ).selectExpr(
        *("factkey", "old_productkey", "productkey"),
        "CASE WHEN productid IS NULL THEN 'orphan' "
        "WHEN productkey = old_productkey THEN 'kept' ELSE 'moved' END AS outcome",
        *(*PRODUCT.member, "categoryid", "valid_from"),
        *("tid", "revenue_source", *_MEASURES),
    )


def warehouse_takeover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the migration and return each product version with its legacy and new fact totals."""
    scratch_dir = create_scratch_folder(spark)
    paths = source_dir, source_dir, f"{scratch_dir}/staging", f"{scratch_dir}/warehouse"
    warehouse = takeover.take_over(spark, *paths, YEAR_END.stamp)
    measures = {
        "inherited_facts": F.count_if("inherited"),
        "new_facts": F.count_if(~F.col("inherited")),
        "revenue": total("revenue"),
    }
    facts = takeover.get_fact_table(warehouse, takeover.ALL_REVENUE).published()
    totals = facts.groupBy(PRODUCT.key).agg(
        *[expr.alias(name) for name, expr in measures.items()]
    )
    key_map = warehouse.work_table(takeover.KEY_MAP).read()
    return (
        warehouse[DIM_PRODUCT]
        .published()
        .join(
            key_map.withColumnRenamed("surviving_key", "staged_key"),
            PRODUCT.key,
            "left",
        )
        .join(totals, PRODUCT.key, "left")
        .fillna(0, list(measures))
        .select(
            *(*PRODUCT.member, *VALIDITY_COLUMNS, "staged_key", PRODUCT.key),
            *("productname", "vendorid", "categoryid", *measures),
        )
    )
