"""Data quality checks on the extracts and audits of the load jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.landing import build_delivery_report, land_extracts
from tillstar.plans.dry_run import YEAR_END, DryRun
from tillstar.reports import loading, source_quality, warehouse_quality
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import create_scratch_folder
from tillstar.star import facts, layout


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the headers, lines and legacy products."""
    return source_quality.find_primary_key_violations(Extracts(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign keys across all tables, with a row count for each."""
    return source_quality.find_foreign_key_violations(Extracts(spark, source_dir))


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per column, the null and oversized values that would violate the warehouse schema."""
    return source_quality.audit_source_columns(Extracts(spark, source_dir))


def check_warehouse_columns(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Publish the star schema and count the values and rows that violate its column constraints."""
    warehouse = run.fresh_warehouse(Extracts(spark, source_dir), layout.CORE_STAR)
    return warehouse_quality.audit_warehouse_columns(warehouse)


def source_staging_load(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Land the feeds up to the last load, then the remainder, and report deliveries per day."""
    extracts = Extracts(spark, source_dir)
    staging_dir = create_scratch_folder(spark)
    land_extracts(extracts.through(run.last_load_day), staging_dir)
    land_extracts(extracts, staging_dir)
    return build_delivery_report(extracts, staging_dir)


def load_high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report high-water marks per store and feed, with ``load_ts`` as when a fact fully arrived."""
    facts_df = facts.source_facts(Extracts(spark, source_dir))
    return loading.high_water_marks(facts_df.withColumn("load_ts", facts.arrived_at()))


def arrival_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how late each store's lines arrive, to size the lookback window for refreshes."""
    extracts = Extracts(spark, source_dir)
    headers_df = facts.headers(extracts, ["storeid", "tdate"])
    return loading.arrival_lateness(facts.all_distinct_lines(extracts), headers_df)


def late_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers who transacted before appearing in the customer extract, with the delay."""
    extracts = Extracts(spark, source_dir)
    headers_df = facts.headers(extracts, ["customerid"])
    return loading.late_customers(headers_df, extracts["customer_accounts"])


def warehouse_reconciliation(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Report line-level differences between the last load's facts and a full rebuild."""
    extracts = Extracts(spark, source_dir)
    previous_facts_df = facts.source_facts(extracts.through(run.last_load_day))
    return loading.reconcile(previous_facts_df, facts.source_facts(extracts))


def reject_recovery(
    spark: SparkSession, source_dir: str, run: DryRun = YEAR_END
) -> DataFrame:
    """Report the current status of lines rejected by the last load, along with any new rejects."""
    extracts = Extracts(spark, source_dir)
    previous_rejects_df = facts.rejected_lines(extracts.through(run.last_load_day))
    return loading.reject_recovery(previous_rejects_df, facts.rejected_lines(extracts))
