"""Idempotency tests for the legacy migration jobs. Query tests check their results against SQL."""

import pytest

from tests.support import list_version_files, rows
from tillstar import cli
from tillstar.jobs import takeover
from tillstar.sources.extracts import Extracts
from tillstar.star.layout import DIM_PRODUCT

pytestmark = pytest.mark.usefixtures("few_rows")


def _run_cli(warehouse, *args):
    path_args = (
        "--staging",
        warehouse.staging_dir,
        "--warehouse",
        warehouse.warehouse_dir,
    )
    cli.main([*args, *path_args, "--date", "2024-12-31"], warehouse.spark)


def test_deduplicate_facts_removes_all_duplicates(spark, awkward_dir, warehouse):
    legacy = Extracts(spark, awkward_dir)
    clean = warehouse.work_table("clean")
    quarantine = warehouse.work_table("quarantine")
    takeover.deduplicate_facts(
        legacy["staged_facts"], legacy["staged_products"], clean, quarantine
    )
    deduplicated_rows = rows(clean.read())
    assert (
        0
        < quarantine.read().count()
        == legacy["staged_facts"].count() - len(deduplicated_rows)
    )
    takeover.deduplicate_facts(
        clean.read(), legacy["staged_products"], clean, quarantine
    )
    assert rows(clean.read()) == deduplicated_rows and not quarantine.has_rows()


def test_rekey_is_idempotent(awkward_dir, warehouse):
    _run_cli(warehouse, "rekey", "--inherited", awkward_dir)
    versions = list_version_files(warehouse.staging_dir, warehouse.warehouse_dir)
    _run_cli(warehouse, "rekey", "--inherited", awkward_dir)
    assert (
        list_version_files(warehouse.staging_dir, warehouse.warehouse_dir) == versions
    )
    for table in (
        warehouse[DIM_PRODUCT],
        takeover.get_fact_table(warehouse, takeover.LEGACY_FACT),
    ):
        assert table.audited().filter("NOT loaded").isEmpty()


def test_takeover_is_idempotent_and_accounts_for_all_legacy_rows(
    spark, awkward_dir, warehouse
):
    fact_table = takeover.get_fact_table(warehouse, takeover.ALL_REVENUE)
    results = []
    for _ in range(2):
        _run_cli(
            warehouse, "take-over", "--inherited", awkward_dir, "--source", awkward_dir
        )
        results.append(
            (rows(warehouse[DIM_PRODUCT].published()), rows(fact_table.published()))
        )
    assert results[0] == results[1]
    migrated_count = fact_table.published().filter("inherited").count()
    quarantined_count = warehouse.work_table(takeover.QUARANTINE).read().count()
    assert (
        migrated_count + quarantined_count
        == Extracts(spark, awkward_dir)["staged_facts"].count()
    )
