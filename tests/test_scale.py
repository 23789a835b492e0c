"""Tests for physical plan properties that determine whether the jobs scale on a cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest import mock

import pytest

from tests.long_sales import measure_shuffled_rows_per_line
from tests.small_chain import FIRST_EXTRACT, MONDAY, RUN_TIMESTAMP
from tests.support import rows, measure_shuffled_rows
from tillstar.jobs.catch_up import catch_up
from tillstar.jobs.dimension_refresh import insert_new_customers
from tillstar.jobs.landing import land_extracts, get_landing_table
from tillstar.operators import joins
from tillstar.operators.joins import fits_broadcast, semi_join_batch
from tillstar.plans import analytics, audits, dimensions, facts, history, summaries
from tillstar.plans.dry_run import YEAR_END
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import materialized
from tillstar.sources.staging import StagedTable, TableSpec
from tillstar.star.dimensions import stores
from tillstar.star.facts import (
    build_facts,
    distinct_lines,
    find_headers_for_lines,
    source_facts,
    transactions,
)
from tillstar.star.layout import CATEGORY_AGGREGATE, DIM_CUSTOMER, FACT

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Spark's default skew join handling, with thresholds scaled down to the test data.
SMALL_SKEW = {
    **NO_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _explain_plan(df, mode="simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        analytics.category_monthly_growth,
        analytics.price_drift_revenue,
        analytics.rent_then_buy,
        analytics.rentals_outstanding,
        analytics.store_snapshot_rolling,
        analytics.top_products,
        audits.check_foreign_keys,
        audits.reject_recovery,
        audits.warehouse_reconciliation,
        facts.fact_asof_lookup,
        history.scd2_detect_changes,
        history.scd2_interval_audit,
        history.scd2_point_in_time,
        summaries.snapshot_high_value,
    ],
)
def test_plan_avoids_unscalable_operators(spark, sample_dir, settings, query):
    settings(NO_BROADCAST)
    plan = _explain_plan(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Broadcast", plan)


def test_key_assignment_uses_single_partition_only_for_slice_totals(spark, sample_dir):
    plan_lines = _explain_plan(dimensions.dim_customer(spark, sample_dir)).splitlines()
    exchange_inputs = [
        plan_lines[i + 1]
        for i, line in enumerate(plan_lines)
        if "SinglePartition" in line
    ]
    assert (
        len(exchange_inputs) == 1 and "HashAggregate(keys=[_slice" in exchange_inputs[0]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = _explain_plan(summaries.transaction_totals(spark, sample_dir), "formatted")
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search("name|zip", read_schemas)
    assert plan.count("GreaterThanOrEqual(tdate,2013-01-01)") == 2


def test_extract_sales_does_not_scan_rental_tables(spark, sample_dir):
    files = facts.extract_sales(spark, sample_dir).inputFiles()
    assert len(files) == 3 and not any("/rent" in file for file in files)


def test_top_products_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = _explain_plan(analytics.top_products(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_fits_broadcast_compares_size_with_threshold(spark, sample_dir, settings):
    stores_df = stores(Extracts(spark, sample_dir))
    assert fits_broadcast(stores_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert not fits_broadcast(stores_df)


def test_small_sources_are_joined_without_shuffles(spark, sample_dir):
    assert "SortMergeJoin" not in _explain_plan(
        source_facts(Extracts(spark, sample_dir))
    )


def test_skew_join_splits_hot_product_transaction_and_customer_keys(spark, settings):
    settings(SMALL_SKEW)

    def make_df(*columns):
        return spark.range(60_000, numPartitions=8).selectExpr(*columns).distinct()

    sales_type = "'Sales' AS producttype"
    lines = make_df(
        "IF(id % 3 = 0, 0, id) AS productid",
        "IF(id % 3 = 1, 0, id) AS tid",
        "'Sales' AS revenue_source",
        "1 AS units",
    )
    headers = make_df(
        "id AS tid",
        sales_type,
        "IF(id % 3 = 0, 0, id) AS customerid",
        "id AS storeid",
        "DATE '2024-06-03' AS tdate",
    )
    customer_ids = make_df("id AS customerid")
    store_ids = make_df("id AS storeid")
    products = make_df("id AS productid", sales_type, "1.00 AS productprice")
    facts_df = build_facts(
        lines, transactions(headers, customer_ids, store_ids), products
    )
    assert len(facts_df.collect()) == 60_000
    skewed_keys = re.findall(
        r"Join\(skew=true\) \[(?:coalesce\()?(\w+)#", _explain_plan(facts_df)
    )
    assert set(skewed_keys) == {"productid", "tid", "customerid"}


def test_skew_join_splits_hot_transaction_when_filtering_recent_lines(spark, settings):
    settings(SMALL_SKEW)
    lines = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 1, 0, id) AS tid", "id AS productid", "'Sales' AS revenue_source"
    )
    recent_lines = distinct_lines(
        semi_join_batch(lines, spark.range(9000).toDF("tid"), ["tid"])
    )
    assert len(recent_lines.collect()) == 26_000
    assert "Join(skew=true)" in _explain_plan(recent_lines)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_small_delta_shuffles_only_matching_headers(spark, settings, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    non_key_columns = ("customerid", "storeid", "tdate", "producttype", "extracted_at")
    columns = ["string(id) AS tid", *[f"1 AS {name}" for name in non_key_columns]]
    headers = spark.range(2_000_000, numPartitions=8).selectExpr(*columns)
    matched_df = find_headers_for_lines(
        spark.range(0, 7000, 7).selectExpr(columns[0]), headers
    )
    assert len(matched_df.collect()) == 1000
    row_counts = re.findall(
        r"ShuffleQueryStage .* rowCount=([\d.E+]+)",
        _explain_plan(matched_df, "formatted"),
    )
    assert row_counts and max(map(float, row_counts)) < 1100


def test_bloom_filter_broadcasts_far_fewer_rows_than_keys(spark, settings):
    settings(NO_BROADCAST)
    matched_df = semi_join_batch(
        spark.range(0, 400_000, 100), spark.range(200_000), ["id"]
    )
    assert len(matched_df.collect()) == 2000
    row_counts = re.findall(
        r"BroadcastQueryStage .* rowCount=([\d.E+]+)",
        _explain_plan(matched_df, "formatted"),
    )
    assert row_counts and max(map(float, row_counts)) <= 5000


@pytest.mark.parametrize(("capacity", "let_through"), [(100, 100), (99, 1000)])
def test_candidate_split_preserves_rows_with_or_without_bloom_filter(
    spark, settings, monkeypatch, capacity, let_through
):
    settings(NO_BROADCAST)
    monkeypatch.setattr(joins, "_MAX_KEYS", capacity)
    df = spark.range(1000).selectExpr("nullif(id, 999) AS id")
    candidate_df, unmatched_df = joins.split_by_candidate_keys(
        df, spark.range(100).selectExpr("int(id) AS id"), ["id"]
    )
    assert (
        candidate_df.count() == let_through
        and unmatched_df.filter("id < 100").isEmpty()
    )
    assert rows(candidate_df.union(unmatched_df)) == rows(df)


def test_reingesting_full_extracts_does_not_broadcast(spark, chain, settings, tmp_path):
    settings(NO_BROADCAST)
    chain.add("customer_accounts", ("ed", None, None), at=FIRST_EXTRACT)
    chain.add("customer_accounts", ("flo", None, ""), ("flo", None, ""))
    source = chain.source()
    staging_dir = str(tmp_path / "staging")
    land_extracts(source.through(FIRST_EXTRACT.date()), staging_dir)
    with mock.patch("pyspark.sql.functions.broadcast", side_effect=AssertionError):
        land_extracts(source, staging_dir)
    accounts = get_landing_table(spark, staging_dir, "customer_accounts").read()
    assert rows(accounts) == rows(source["customer_accounts"].distinct())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_inline_as_of_lookup_matches_as_of_join(spark, settings, how):
    settings(NO_BROADCAST)
    members = spark.sql("SELECT explode(array(0, 1, 2, 32, 33)) AS member")
    versions = (
        members.filter("member > 0")
        .selectExpr("member", "explode(sequence(1, member)) AS version")
        .selectExpr("*", "DATE '1969-12-01' + 3 * version AS valid_from")
    )
    days_expr = "explode(array_append(sequence(DATE '1969-12-01', DATE '1970-04-01'), NULL)) AS day"
    inline_lookup = joins.InlineAsOfLookup(versions, ["member"], how)
    expected_df = joins.lookup_as_of(
        members.selectExpr("*", days_expr), versions, ["member"], "day", how
    )
    actual_df = inline_lookup.resolve(
        inline_lookup.attach(members).selectExpr("*", days_expr), "day"
    )
    assert rows(actual_df) == rows(expected_df)


def test_find_new_rows_avoids_full_shuffle_of_mostly_new_batch(
    spark, settings, tmp_path
):
    settings(NO_BROADCAST)

    def check_new_rows():
        new_df = joins.find_new_rows(
            spark.range(99_990, 200_000), spark.range(100_000), ["id"]
        )
        assert new_df.count() == 100_000

    assert measure_shuffled_rows(spark, tmp_path, check_new_rows) < 20_000


def test_compressed_write_preserves_session_max_partition_bytes(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1g"})
    with materialized(spark.range(3)) as materialized_df:
        assert all(
            file.endswith(".zstd.parquet") for file in materialized_df.inputFiles()
        )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"


def test_full_load_shuffles_lines_only_by_product_transaction_and_day(spark, tmp_path):
    def run_full_load(spark, source_dir):
        return YEAR_END.fresh_warehouse(Extracts(spark, source_dir), [FACT])[
            FACT
        ].published()

    assert (
        3
        < measure_shuffled_rows_per_line(spark, tmp_path, run_full_load, adaptive=True)
        < 3.5
    )


def test_existing_customers_are_compared_by_id_only(spark, settings, warehouse):
    settings(NO_BROADCAST)

    def load_customers(num_rows, name_expr):
        columns = (
            "id AS customerid",
            f"{name_expr} AS customername",
            "'' customerzip",
            "1 extracted_at",
        )
        accounts = spark.range(num_rows).selectExpr(*columns)
        insert_new_customers({"customer_accounts": accounts}, warehouse, RUN_TIMESTAMP)

    load_customers(100, "'old'")
    load_customers(102, "IF(id < 100, raise_error('a known name was used'), 'new')")
    name_counts = warehouse[DIM_CUSTOMER].staged().groupBy("customername").count()
    assert rows(name_counts) == [("new", 2), ("old", 100)]


def test_accumulate_shuffles_only_affected_totals(spark, settings, tmp_path_factory):
    settings(NO_BROADCAST)
    staging_dir, warehouse_dir, event_log_dir = (
        tmp_path_factory.mktemp("totals") for _ in range(3)
    )
    spec = TableSpec("totals", ("id",), partition="month")
    totals = StagedTable(spark, spec, str(staging_dir), str(warehouse_dir))
    columns = "id", "'01' AS month", "1L AS units"
    totals.rebuild(spark.range(10_000).selectExpr(*columns), RUN_TIMESTAMP)
    delta_df = spark.range(9995, 10_005).selectExpr(*columns)
    assert (
        measure_shuffled_rows(
            spark,
            event_log_dir,
            lambda: totals.accumulate(delta_df, ["units"], RUN_TIMESTAMP),
        )
        < 100
    )
    assert rows(totals.staged().groupBy("units").count()) == [(1, 10_000), (2, 5)]


def test_catch_up_shuffles_only_headers_of_missing_lines(
    spark, chain, tmp_path_factory
):
    warehouse = YEAR_END.earlier_warehouse(chain.source(), [FACT])
    run_date = YEAR_END.day
    chain.add(
        "sale_transactions", *[(f"t{i}", "ann", "H1", MONDAY) for i in range(10_000)]
    )
    chain.add("sold_lines", ("tarp", "t1", 1))
    source = chain.source()
    event_log_dir = tmp_path_factory.mktemp("events")
    assert (
        measure_shuffled_rows(
            spark,
            event_log_dir,
            lambda: catch_up(source, warehouse, run_date, run_date),
        )
        < 1000
    )
    assert warehouse[FACT].published().count() == 13


def test_high_cardinality_aggregate_is_shuffled_once(spark, chain, tmp_path_factory):
    names = [f"n{i}" for i in range(2000)]
    chain.add("customer_accounts", *[(name, name, "10001") for name in names])
    chain.add("sale_transactions", *[(name, name, "H1", MONDAY) for name in names])
    chain.add("sold_lines", *[("tarp", name, 1) for name in names])
    source = chain.source()

    def measure_shuffle(*tables):
        event_log_dir = tmp_path_factory.mktemp("events")
        return measure_shuffled_rows(
            spark, event_log_dir, lambda: YEAR_END.fresh_warehouse(source, tables)
        )

    assert (
        1
        <= (measure_shuffle(FACT, CATEGORY_AGGREGATE) - measure_shuffle(FACT))
        / len(names)
        < 1.5
    )
