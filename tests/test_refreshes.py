"""Test how each incremental refresh handles changes to the SmallChain dataset."""

import os
import shutil
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.small_chain import FIRST_LOAD, MONDAY, RUN_TIMESTAMP, RUN_DAY, SmallChain
from tests.support import list_version_files, rows, run_with_failures
from tillstar.jobs import dimension_refresh
from tillstar.jobs.catch_up import catch_up, finished_runs
from tillstar.jobs.full_load import load_warehouse
from tillstar.jobs.summaries import SUMMARIES
from tillstar.star import layout
from tillstar.star.facts import LINE_KEY, source_facts
from tillstar.star.layout import DIM_CUSTOMER, DIM_PRICE, DIM_PRODUCT, FACT

pytestmark = pytest.mark.usefixtures("few_rows")

ORIGIN, OPEN = date(2013, 1, 1), date(2030, 1, 1)
ONE_DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first_load")
    output_dirs = str(base_dir / "staging"), str(base_dir / "warehouse")
    source = SmallChain(spark, base_dir).source()
    load_warehouse(spark, source.root, *output_dirs, FIRST_LOAD, layout.TABLES)
    return base_dir


@pytest.fixture
def start_with(first_load, tmp_path):
    """Return a function that copies the given initial-load tables into the test warehouse."""

    def copy_tables(*specs):
        for spec in specs:
            for layer in ("staging", "warehouse"):
                shutil.copytree(
                    first_load / layer / spec.name, tmp_path / layer / spec.name
                )

    return copy_tables


def _run_and_assert_idempotent(warehouse, job):
    """Run ``job``, publish its output, and assert that a rerun changes no table."""
    versions = []
    for _ in range(2):
        job()
        warehouse.release()
        versions.append(
            list_version_files(warehouse.staging_dir, warehouse.warehouse_dir)
        )
    assert versions[0] == versions[1]


def _added(warehouse, *columns):
    """Return ``tid`` and ``columns`` of the published facts for transactions added by the tests."""
    facts_df = warehouse.read(FACT, ["tid", *columns])
    return rows(facts_df.filter("tid LIKE 'new %'"))


def _assert_consistent(warehouse):
    """Assert that staged and published tables match and each summary equals a full recompute."""
    for spec in warehouse.tables():
        assert rows(warehouse[spec].staged()) == rows(warehouse[spec].published())
        assert warehouse[spec].audited().filter("NOT loaded").isEmpty()
        if "valid_from" in warehouse[spec].published().columns:
            assert (
                warehouse[spec].published().filter("valid_from > valid_until").isEmpty()
            )
    for summary in SUMMARIES:
        if warehouse[summary.spec].exists():
            recomputed_df = summary.compute(warehouse[FACT].staged(), warehouse)
            assert rows(warehouse[summary.spec].published()) == rows(recomputed_df)


def test_reverted_customer_change_yields_three_scd2_versions(
    chain, warehouse, start_with
):
    start_with(DIM_CUSTOMER)
    for run_ts, zip_code in [(RUN_TIMESTAMP, None), (RUN_TIMESTAMP + ONE_DAY, "48999")]:
        chain.add("customer_accounts", ("ann", "Ann", zip_code), at=run_ts)
        source = chain.source()
        _run_and_assert_idempotent(
            warehouse,
            lambda: dimension_refresh.upsert_scd2_customers(source, warehouse, run_ts),
        )
    ann_df = warehouse[DIM_CUSTOMER].published().filter("customerid = 'ann'")
    assert rows(
        ann_df, "valid_from", "valid_until", "status", "customerzip", "customerkey > 4"
    ) == [
        (ORIGIN, RUN_DAY - ONE_DAY, "N", "48999", False),
        (RUN_DAY, RUN_DAY, "N", None, True),
        (RUN_DAY + ONE_DAY, OPEN, "C", "48999", True),
    ]


def test_second_same_day_change_updates_versions_in_place(chain, warehouse, start_with):
    start_with(DIM_PRODUCT, DIM_PRICE)
    for hour, name, price in [(9, "Hard Bot", 1000), (15, "Hiking Boot", 100)]:
        run_ts = RUN_TIMESTAMP.replace(hour=hour)
        chain.add("sale_products", ("boot", name, Decimal(price), "V1", "F"), at=run_ts)
        source = chain.source()
        dimension_refresh.upsert_scd2_products(source, warehouse, run_ts)
        dimension_refresh.upsert_scd2_prices(source, warehouse, run_ts)
        warehouse.release()
    columns = ["productid", "productkey", "productname", "price", "status"]
    boot_df = warehouse.read(DIM_PRICE, columns).filter("productid = 'boot'")
    assert rows(boot_df, "productname", "price", "status", "productkey = 7") == [
        ("Boot", 70, "N", False),
        ("Hiking Boot", 100, "C", True),
    ]


def test_scd2_upsert_rejects_out_of_order_runs(chain, warehouse, start_with):
    start_with(DIM_CUSTOMER)
    with pytest.raises(ValueError, match="last loaded on 2024-06-09"):
        dimension_refresh.upsert_scd2_customers(
            chain.source(), warehouse, FIRST_LOAD - ONE_DAY
        )


def _add_mixed_changes(chain):
    """Add a mix of changes and return the updated source.

    Covers a product rename, price changes, a customer ZIP code change, new dimension members,
    a new category, and both new and late-arriving line items.
    """
    chain.add("sale_products", ("clog", "Garden Clog", Decimal(12), "V2", "F"))
    chain.add("sale_products", ("lamp", "Lamp", Decimal(30), "V1", "L"))
    chain.add("rental_products", ("raft", "Raft", "V1", "B", Decimal(20), Decimal(95)))
    chain.add("customer_accounts", ("ann", "Ann", "97999"), ("ed", "Ed", "48000"))
    chain.add("sale_transactions", ("new late", "ann", "H1", MONDAY))
    chain.add("sale_transactions", ("new today", "ann", "H1", RUN_DAY))
    chain.add("sale_transactions", ("new old", "ed", "H1", date(2023, 1, 2)))
    chain.add("sold_lines", ("clog", "new late", 1), ("clog", "new today", 1))
    chain.add("sold_lines", ("lamp", "new old", 1), ("tent", "s1", 1))
    return chain.source()


def _assert_mixed_changes_loaded(warehouse):
    assert _added(warehouse, "productname", "customerzip", "revenue") == [
        ("new late", "Clog", "48999", 12),
        ("new old", "Lamp", "48000", 30),
        ("new today", "Garden Clog", "97999", 12),
    ]
    prices_df = warehouse.read(
        DIM_PRICE, ["productname", "price", "valid_from", "valid_until"]
    )
    assert [row for row in rows(prices_df) if row[2:] != (ORIGIN, OPEN)] == [
        ("Clog", Decimal("10.05"), ORIGIN, RUN_DAY - ONE_DAY),
        ("Garden Clog", 12, RUN_DAY, OPEN),
        ("Lamp", 30, RUN_DAY, OPEN),
        ("Raft", 90, ORIGIN, RUN_DAY - ONE_DAY),
        ("Raft", 95, RUN_DAY, OPEN),
    ]
    _assert_consistent(warehouse)
    warehouse.check_keys()


def _corrupt_files(file_uris):
    """Corrupt the files, preserving size and timestamps, so any job that reads them fails."""
    for uri in file_uris:
        path = Path(unquote(urlparse(uri).path))
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_price_version_superseded_on_its_start_date_is_deleted(
    chain, warehouse, start_with
):
    start_with(DIM_PRODUCT, DIM_PRICE)
    for hour, name in [(9, "Boot"), (15, "Hiking Boot")]:
        run_ts = RUN_TIMESTAMP.replace(hour=hour)
        chain.add("sale_products", ("boot", name, Decimal(100), "V1", "F"), at=run_ts)
        source = chain.source()
        dimension_refresh.upsert_scd2_products(source, warehouse, run_ts)
        _run_and_assert_idempotent(
            warehouse,
            lambda: dimension_refresh.upsert_scd2_prices(source, warehouse, run_ts),
        )
    prices_df = warehouse.read(
        DIM_PRICE, ["productname", "price", "valid_from", "valid_until"]
    )
    assert rows(prices_df.filter("productname LIKE '%Boot'")) == [
        ("Boot", 70, ORIGIN, RUN_DAY - ONE_DAY),
        ("Hiking Boot", 100, RUN_DAY, OPEN),
    ]
    _assert_consistent(warehouse)


def test_catch_up_matches_nightly_runs_and_resumes_after_failure(
    chain, warehouse, start_with
):
    start_with(FACT, *FACT.parents)
    run_timestamps = [
        RUN_TIMESTAMP - 2 * ONE_DAY,
        RUN_TIMESTAMP - ONE_DAY,
        RUN_TIMESTAMP,
    ]
    for run_ts, vendor, price in zip(
        run_timestamps, ["V1", None, "V1"], [26, 27, 28], strict=True
    ):
        chain.add(
            "sale_products", ("tarp", "Tarp", Decimal(price), vendor, "S"), at=run_ts
        )
        chain.add(
            "sale_transactions",
            (f"new {run_ts.day}", "ann", "H1", run_ts.date()),
            at=run_ts,
        )
        chain.add("sold_lines", ("tarp", f"new {run_ts.day}", 1), at=run_ts)
    source = chain.source()

    assert (
        run_with_failures(
            lambda: catch_up(source, warehouse, run_timestamps[0].date(), RUN_DAY)
        )
        > 3
    )
    assert finished_runs(warehouse) == [run_ts.date() for run_ts in run_timestamps]
    new_facts_df = warehouse[FACT].audited().filter("tid LIKE 'new %'")
    assert rows(new_facts_df, "tid", "load_ts", "revenue") == [
        ("new 10", run_timestamps[0], 26),
        ("new 11", run_timestamps[2], 28),
        ("new 12", run_timestamps[2], 28),
    ]
    _assert_consistent(warehouse)
