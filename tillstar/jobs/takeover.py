"""One-off migration jobs that repair legacy facts and merge them with the source extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs.history import import_legacy_table, write_repaired_dimension
from tillstar.jobs.warehouse import IntegrityError, Warehouse
from tillstar.operators.joins import lookup_join
from tillstar.operators.numbering import assign_keys
from tillstar.operators.rows import union_by_name, union_with_tag
from tillstar.session import run_concurrently
from tillstar.sources.extracts import Extracts
from tillstar.sources.schemas import LEGACY_TABLES, OPERATIONAL_TABLES
from tillstar.sources.scratch import materialize, materialized, scratch_scope
from tillstar.sources.staging import StagedTable, TableSpec
from tillstar.sources.tables import Table
from tillstar.star import dimensions, inherited
from tillstar.star.dimensions import PRODUCT
from tillstar.star.facts import LINE_KEY, TRANSACTION_LINE_COLUMNS, lines, source_facts
from tillstar.star.layout import DIM_PRODUCT

# Row-for-row copy of the legacy fact table.
LEGACY_FACT = TableSpec("inherited_facts", ("factkey",))
# Union of legacy and new lines. Legacy lines may lack a customer, store or date, so this table
# stores their natural keys and uses a surrogate key only for the product.
ALL_REVENUE = TableSpec(
    "fact_revenue_all", LINE_KEY, partition="trade_year", sort_by=("tdate", "tid")
)

# Staging tables: the map from legacy product key to ``surviving_key``, and the quarantined facts.
KEY_MAP = "product_key_map"
QUARANTINE = "inherited_quarantine"


def get_fact_table(warehouse: Warehouse, spec: TableSpec) -> StagedTable:
    """Return a migration fact table, stored alongside the star schema of ``warehouse``."""
    return StagedTable(
        warehouse.spark, spec, warehouse.staging_dir, warehouse.warehouse_dir
    )


def deduplicate_facts(
    facts_df: DataFrame, versions_df: DataFrame, target: Table, quarantine: Table
) -> None:
    """Write deduplicated facts and quarantine duplicates, each with its ``kept_factkey``."""
    is_retained = F.col("factkey") == F.col("kept_factkey")
    with materialized(
        inherited.resolve_duplicate_facts(facts_df.drop(*PRODUCT.member), versions_df)
    ) as resolved_df:
        quarantine.replace(resolved_df.filter(~is_retained))
        target.replace(resolved_df.filter(is_retained).drop("kept_factkey"))


def repair_and_rekey(legacy: Extracts, warehouse: Warehouse, load_ts: datetime) -> None:
    """Import the legacy tables, repair the product history, rekey the facts and publish.

    Each step records its completion, so a rerun resumes where the previous run stopped. Raises
    ``IntegrityError`` if a published fact still references a key that the repair removed.
    """
    legacy.verify(LEGACY_TABLES)
    product_table = warehouse[DIM_PRODUCT]
    fact_table = get_fact_table(warehouse, LEGACY_FACT)
    key_map = warehouse.work_table(KEY_MAP)
    repaired_marker = {"repaired": True}

    def is_repaired(table: StagedTable) -> bool:
        return "repaired" in table.staging.notes

    def repair_dimension() -> None:
        if not is_repaired(product_table):
            import_legacy_table(product_table, legacy["staged_products"], load_ts)
            product_table.rebuild(
                _repair_product_history(product_table.staged(), warehouse),
                load_ts,
                repaired_marker,
            )

    def import_facts() -> None:
        if not is_repaired(fact_table):
            import_legacy_table(fact_table, legacy["staged_facts"], load_ts)

    with warehouse.turn():
        run_concurrently(warehouse.spark, [repair_dimension, import_facts])
        if not is_repaired(fact_table):
            fact_table.rebuild(
                inherited.remap_product_keys(fact_table.staged(), key_map.read()),
                load_ts,
                repaired_marker,
            )
        _publish_tables(product_table, fact_table)
    removed_keys_df = key_map.read().filter(
        F.col(PRODUCT.key) != F.col("surviving_key")
    )
    if not lookup_join(
        _get_referenced_product_keys(fact_table), removed_keys_df, [PRODUCT.key]
    ).isEmpty():
        raise IntegrityError(
            f"{fact_table.spec.name} points to product keys that the repair removed"
        )


def take_over(
    spark: SparkSession,
    legacy_dir: str,
    source_dir: str,
    staging_dir: str,
    warehouse_dir: str,
    load_ts: datetime,
) -> Warehouse:
    """Merge the legacy tables and the extracts into one published product history and fact table.

    Surviving keys are preserved, and the legacy row takes precedence if a line is in both sources.
    Duplicates and legacy facts with an unknown product are quarantined. The job is idempotent.
    Raises ``IntegrityError`` if a published fact references a product key that does not exist.
    """
    legacy = Extracts(spark, legacy_dir)
    source = Extracts(spark, source_dir)
    legacy.verify(LEGACY_TABLES)
    source.verify(OPERATIONAL_TABLES)
    warehouse = Warehouse(spark, staging_dir, warehouse_dir)
    product_table = warehouse[DIM_PRODUCT]
    fact_table = get_fact_table(warehouse, ALL_REVENUE)
    legacy_versions_df = legacy["staged_products"]

    def stage_dimension() -> None:
        backfilled_df = materialize(dimensions.product_history(source))
        history_df = inherited.merge_histories(
            _repair_product_history(legacy_versions_df, warehouse), backfilled_df
        )
        history_df = materialize(history_df)
        is_new = F.isnull(PRODUCT.key)
        order_columns = [*PRODUCT.member, "valid_from"]
        keyed_df = assign_keys(
            history_df.filter(is_new), PRODUCT.key, order_columns, legacy_versions_df
        )
        product_table.rebuild(
            union_by_name([history_df.filter(~is_new), keyed_df]), load_ts
        )

    def validate_legacy_lines() -> DataFrame:
        resolved_df = materialize(
            inherited.resolve_duplicate_facts(
                legacy["staged_facts"], legacy_versions_df
            )
        )
        is_valid = F.expr("factkey = kept_factkey AND productid IS NOT NULL")
        warehouse.work_table(QUARANTINE).replace(resolved_df.filter(~is_valid))
        return resolved_df.filter(is_valid)

    with warehouse.turn(), scratch_scope(spark):
        legacy_lines_df, _ = run_concurrently(
            spark, [validate_legacy_lines, stage_dimension]
        )
        versions_df = product_table.staged().select(
            *PRODUCT.member, PRODUCT.key, "valid_from"
        )
        new_lines_df = lines(source).join(legacy_lines_df, list(LINE_KEY), "left_anti")
        columns = [*TRANSACTION_LINE_COLUMNS, "producttype", "units", "revenue"]
        legacy_df = inherited.assign_version_keys(
            legacy_lines_df.select(*columns), versions_df
        )
        new_df = source_facts(source, products_then=versions_df, of_lines=new_lines_df)
        combined_df = union_with_tag(
            "inherited", {True: legacy_df, False: new_df.select(*legacy_df.columns)}
        )
        fact_table.rebuild(
            combined_df.withColumn("trade_year", F.zeroifnull(F.year("tdate"))), load_ts
        )
        _publish_tables(product_table, fact_table)
    if (
        not _get_referenced_product_keys(fact_table)
        .join(product_table.published(), PRODUCT.key, "left_anti")
        .isEmpty()
    ):
        raise IntegrityError(
            f"{fact_table.spec.name} points to product keys that do not exist"
        )
    return warehouse


def _repair_product_history(history_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    repaired_table = warehouse.work_table("repaired_products")
    key_map = warehouse.work_table(KEY_MAP)
    write_repaired_dimension(
        history_df, PRODUCT, warehouse.calendar.first_day, repaired_table, key_map
    )
    return repaired_table.read()


def _publish_tables(*tables: StagedTable) -> None:
    for table in tables:
        table.publish()
    for table in tables:
        table.flag_loaded()


def _get_referenced_product_keys(fact_table: StagedTable) -> DataFrame:
    return fact_table.published().select(PRODUCT.key).distinct()
