"""Test the full warehouse load of the SmallChain dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.small_chain import (
    FIRST_EXTRACT,
    FIRST_LOAD,
    MONDAY,
    RUN_TIMESTAMP,
    WEDNESDAY,
    SmallChain,
)
from tests.support import list_version_files, rows
from tillstar.jobs.full_load import load_warehouse
from tillstar.jobs.landing import land_extracts, get_landing_table
from tillstar.jobs.warehouse import IntegrityError
from tillstar.reports.loading import control_totals
from tillstar.sources.extracts import Extracts, SchemaMismatch
from tillstar.sources.schemas import OPERATIONAL_TABLES
from tillstar.star import facts, layout, summaries
from tillstar.star.calendar import Calendar

pytestmark = pytest.mark.usefixtures("few_rows")


def _load(source, base_dir, tables):
    output_dirs = str(base_dir / "staging"), str(base_dir / "warehouse")
    return load_warehouse(source.spark, source.root, *output_dirs, FIRST_LOAD, tables)


def _parse_decimals(*records):
    """Return the records with values containing a decimal point converted to Decimal."""
    return [
        tuple(Decimal(v) if "." in str(v) else v for v in record) for record in records
    ]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("star")
    return _load(SmallChain(spark, base_dir).source(), base_dir, layout.FULL_STAR)


def test_row_counts_and_revenue_totals_reconcile(star):
    totals_df = control_totals(star, star.tables())
    assert rows(totals_df) == _parse_decimals(
        ("category_aggregate", 9, 9, "1656.15"),
        ("category_region_aggregate", 8, 8, "1656.15"),
        ("dim_calendar", 6000, 6000, None),
        ("dim_category", 3, 3, None),
        ("dim_customer", 4, 4, None),
        ("dim_product", 6, 6, None),
        ("dim_product_price", 8, 8, None),
        ("dim_region", 2, 2, None),
        ("dim_store", 3, 3, None),
        ("fact_revenue_load", 12, 12, "1656.15"),
        ("store_daily_snapshot", 5, 5, "1656.15"),
        ("store_snapshot_enriched", 5, 5, "1656.15"),
        ("store_snapshot_local_footwear", 5, 5, None),
    )
    star.check_keys()


def test_enriched_snapshot(star):
    extra_measures = ["footwear_units_sold", "local_revenue", "high_value_transactions"]
    columns = [*summaries.STORE_DAY_GRAIN, *summaries.DAILY_MEASURES, *extra_measures]
    assert rows(star.read(layout.ENRICHED_SNAPSHOT, columns)) == _parse_decimals(
        ("H1", MONDAY, "190.10", 2, "95.05", 3, "90.10", 0),
        ("S1", MONDAY, "80.05", 2, "40.03", 2, "0.00", 0),
        ("S1", WEDNESDAY, "466.00", 1, "466.00", 0, "466.00", 1),
        ("S2", MONDAY, "320.00", 2, "160.00", 1, "250.00", 1),
        ("S2", WEDNESDAY, "600.00", 2, "300.00", 0, "600.00", 1),
    )


def test_local_and_footwear_snapshot(star):
    measures = [
        "local_revenue",
        "local_transactions",
        "footwear_revenue",
        "footwear_units",
    ]
    snapshot_df = star.read(
        layout.LOCAL_FOOTWEAR_SNAPSHOT, [*summaries.STORE_DAY_GRAIN, *measures]
    )
    assert rows(snapshot_df) == _parse_decimals(
        ("H1", MONDAY, "90.10", 1, "90.10", 3),
        ("S1", MONDAY, None, None, "80.05", 2),
        ("S1", WEDNESDAY, "466.00", 1, "16.00", 2),
        ("S2", MONDAY, "250.00", 1, "70.00", 1),
        ("S2", WEDNESDAY, "600.00", 2, None, None),
    )


def test_published_star_schema_is_queryable_with_sql(star):
    star.register_views()
    revenue_by_type_df = star.spark.sql(
        "SELECT producttype, sum(revenue) FROM fact_revenue_load"
        " JOIN dim_product USING (productkey) WHERE productname LIKE '%Clog' GROUP BY ALL"
    )
    assert rows(revenue_by_type_df) == _parse_decimals(
        ("Rental", "16.00"), ("Sales", "30.15")
    )


def test_published_tables_exclude_audit_columns(star):
    for spec in star.tables():
        assert not {"load_id", "load_ts", "loaded"} & set(
            star[spec].published().columns
        )


def test_business_rules_are_configurable(chain):
    monday_facts_df = facts.source_facts(
        chain.source(), Calendar(date(2024, 6, 1), days=3)
    )
    snapshot_df = summaries.enriched_snapshot(
        monday_facts_df,
        ["calendarkey"],
        category="Shelter",
        threshold=Decimal(90),
        prefix=0,
    )
    extra_measures = "footwear_units_sold", "local_revenue", "high_value_transactions"
    assert rows(snapshot_df, "calendarkey", *extra_measures) == _parse_decimals(
        (3, 9, "590.15", 3)
    )


def test_loads_from_catalog_source(spark, chain, tmp_path):
    source = chain.source()
    for table in OPERATIONAL_TABLES:
        source[table].withColumn("unused", F.lit(1)).createOrReplaceGlobalTempView(
            table
        )
    warehouse = _load(Extracts(spark, "catalog:global_temp"), tmp_path, [layout.FACT])
    assert rows(warehouse[layout.FACT].published(), "sum(revenue)") == _parse_decimals(
        ("1656.15",)
    )


def test_reload_overwrites_all_staged_tables(chain, tmp_path):
    _load(chain.source(), tmp_path, [layout.FACT])
    chain.add("customer_accounts", *[(f"new {n}", "New", "00000") for n in range(9)])
    warehouse = _load(chain.source(), tmp_path, [layout.DIM_CUSTOMER])
    line_counts_df = (
        warehouse.read(layout.FACT, ["customerid"]).groupBy("customerid").count()
    )
    assert rows(line_counts_df) == [("ann", 2), ("bo", 3), ("cy", 4), ("di", 3)]


def test_reports_primary_and_foreign_key_violations(chain, tmp_path):
    warehouse = _load(chain.source(), tmp_path, [layout.DAILY_SNAPSHOT])
    stores = warehouse[layout.DIM_STORE]
    stores.rebuild(
        stores.staged().withColumn("storekey", F.least("storekey", F.lit(2))),
        RUN_TIMESTAMP,
    )
    warehouse.release()
    with pytest.raises(IntegrityError) as exc_info:
        warehouse.check_keys()
    assert str(exc_info.value) == (
        "dim_store (primary key): 2 rows; store_daily_snapshot (storekey): 2 rows"
    )


def test_every_line_item_is_loaded_or_rejected(spark, awkward_dir):
    source = Extracts(spark, awkward_dir)
    reject_counts = dict(rows(facts.rejected_lines(source).groupBy("reason").count()))
    loaded_count = facts.source_facts(source).count()
    assert len(reject_counts) == 7 and loaded_count > 100
    assert (
        loaded_count + sum(reject_counts.values())
        == facts.all_distinct_lines(source).count()
    )


@pytest.mark.parametrize("fault", ["missing", "string"])
def test_landing_rejects_extract_with_schema_mismatch(chain, tmp_path, fault):
    source = chain.source()
    path = f"{source.root}/sold_lines.parquet"
    lines = pq.read_table(path)
    cast_lines = lines.set_column(2, "noofitems", lines["noofitems"].cast("string"))
    pq.write_table(
        lines.drop_columns("noofitems") if fault == "missing" else cast_lines, path
    )
    with pytest.raises(
        SchemaMismatch, match=f"sold_lines: noofitems should be int but is {fault}"
    ):
        land_extracts(source, str(tmp_path / "staging"))
    assert not (tmp_path / "staging").exists()


def test_landing_deduplicates_rows_and_is_idempotent(chain, tmp_path):
    staging_dir = str(tmp_path / "staging")
    chain.add(
        "customer_accounts", ("ed", None, None), ("ed", None, None), at=FIRST_EXTRACT
    )
    land_extracts(chain.source(), staging_dir)
    chain.add(
        "customer_accounts", ("ed", None, None), ("flo", "Flo", ""), at=FIRST_EXTRACT
    )
    chain.add("customer_accounts", ("ed", "Ed", None))
    source = chain.source()
    land_extracts(source, staging_dir)
    accounts_df = get_landing_table(
        source.spark, staging_dir, "customer_accounts"
    ).read()
    assert rows(accounts_df) == rows(source["customer_accounts"].distinct())

    versions_before = list_version_files(staging_dir)
    land_extracts(source, staging_dir)
    assert list_version_files(staging_dir) == versions_before


def test_small_table_attributes_are_not_shuffled_with_line_items(chain, tmp_path):
    source = chain.source()
    spec = layout.ENRICHED_SNAPSHOT
    with mock.patch.object(
        facts, "once_by_day", wraps=facts.once_by_day
    ) as once_by_day_spy:
        warehouse = _load(source, tmp_path, [layout.FACT, spec])
    expected_df = summaries.enriched_snapshot(facts.source_facts(source))
    assert rows(warehouse.read(spec, expected_df.columns)) == rows(expected_df)
    assert once_by_day_spy.call_args.args[2] == ["customerzip", "categoryid"]
