"""Test importing, refreshing and repairing a legacy dimension with invalid SCD2 history."""

from datetime import date, datetime

import pytest

from tests.support import list_version_files, rows
from tillstar.jobs import dimension_refresh
from tillstar.jobs.history import (
    import_legacy_table,
    expire_superseded,
    write_repaired_dimension,
)
from tillstar.operators.history import audit_intervals, repair_history
from tillstar.sources.extracts import Extracts
from tillstar.sources.tables import Table
from tillstar.star import dimensions
from tillstar.star.dimensions import PRODUCT
from tillstar.star.labels import RENTAL, SALES
from tillstar.star.layout import DIM_PRODUCT

pytestmark = pytest.mark.usefixtures("few_rows")

RUN_TIMESTAMP = datetime(2024, 12, 31, 23, 59, 59)
HISTORY_START_DATE = date(2013, 1, 1)


@pytest.fixture
def source(spark, awkward_dir):
    return Extracts(spark, awkward_dir)


def _add_rental_prices(source, warehouse):
    dimension_refresh.insert_new_products(source, warehouse, RUN_TIMESTAMP, [RENTAL])
    dimension_refresh.insert_missing_prices(
        dimensions.products(source, [RENTAL]), warehouse, RUN_TIMESTAMP
    )


def _version_sale_products(source, warehouse):
    dimension_refresh.upsert_scd2_products(
        source, warehouse, RUN_TIMESTAMP, [SALES], amend=False
    )


def _expire_superseded_products(_source, warehouse):
    expire_superseded(warehouse[DIM_PRODUCT], PRODUCT)


@pytest.mark.parametrize(
    "job", [_add_rental_prices, _version_sale_products, _expire_superseded_products]
)
def test_job_is_idempotent(source, warehouse, tmp_path, job):
    import_legacy_table(
        warehouse[DIM_PRODUCT], source["staged_products"], RUN_TIMESTAMP
    )
    warehouse.release()
    versions = [list_version_files(tmp_path)]
    for _ in range(2):
        job(source, warehouse)
        warehouse.release()
        versions.append(list_version_files(tmp_path))
    assert versions[0] != versions[1] == versions[2]


def test_upserting_sale_products_leaves_rentals_unchanged(source, warehouse):
    table = warehouse[DIM_PRODUCT]
    legacy_df = source["staged_products"]
    import_legacy_table(table, legacy_df, RUN_TIMESTAMP)
    _version_sale_products(source, warehouse)
    warehouse.release()
    for actual_df in (table.staged(), table.published()):
        rental_dfs = [
            df.filter("producttype = 'Rental'") for df in (actual_df, legacy_df)
        ]
        assert rows(rental_dfs[0], *PRODUCT.columns) == rows(
            rental_dfs[1], *PRODUCT.columns
        )


def test_history_repair_passes_audit_and_is_idempotent(spark, source, tmp_path):
    repaired = Table(spark, str(tmp_path / "repaired"))
    key_map = Table(spark, str(tmp_path / "key_map"))
    write_repaired_dimension(
        source["staged_products"], PRODUCT, HISTORY_START_DATE, repaired, key_map
    )
    assert audit_intervals(repaired.read(), PRODUCT).isEmpty()
    assert rows(key_map.read(), "productkey") == rows(
        source["staged_products"], "productkey"
    )

    rerun_df = repair_history(repaired.read(), PRODUCT, HISTORY_START_DATE).filter(
        "productkey = surviving_key"
    )
    assert rows(rerun_df, *PRODUCT.columns) == rows(repaired.read())
