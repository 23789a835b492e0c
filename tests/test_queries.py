"""Test each predefined query against its reference SQL on realistic and edge-case extracts."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from importlib import import_module

import pytest

from tests.support import changed_settings
from tillstar import plans
from tillstar.plans.expected import expected_sql, expected_sql_without_keys

EXPECTED = {**expected_sql(), **expected_sql_without_keys()}
QUERIES = {
    name: query
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    for name, query in vars(import_module(module.name)).items()
    if name in EXPECTED
}

PRODUCT = ("productid", "producttype")

# Surrogate keys whose values are arbitrary, and the columns each key maps to one-to-one.
FREE_KEYS = {
    "dim_customer": {"customerkey": ("customerid",)},
    "dim_product": {"productkey": PRODUCT},
    "dim_product_price": {"productkey": PRODUCT},
    "category_aggregate": {"categorykey": ("categoryid",)},
    "category_region_aggregate": {
        "categorykey": ("categoryid",),
        "regionkey": ("regionid",),
    },
    "warehouse_initial_load": {
        "customerkey": ("customerid",),
        "storekey": ("storeid",),
        "productkey": PRODUCT,
    },
    "new_customers_refresh": {"customerkey": ("customerid",)},
    "customers_scd2_refresh": {"customerkey": ("customerid", "valid_from")},
    "placeholder_customers_refresh": {"customerkey": ("customerid",)},
    "new_sale_products_refresh": {"productkey": ("productid",)},
    "new_rental_products_refresh": {"productkey": ("productid",)},
    "sale_products_scd2_refresh": {"productkey": ("productid", "staged_key")},
    "rental_products_scd2_refresh": {"productkey": ("productid", "staged_key")},
    "product_price_cascade": {
        "productkey": ("productid", "for_sale", "product_version")
    },
    "customer_history_backfill": {"customerkey": ("customerid", "version")},
    "product_history_backfill": {"productkey": (*PRODUCT, "version")},
    "warehouse_takeover": {"productkey": (*PRODUCT, "valid_from")},
}

# Source fixture and Spark config per case. Disabling broadcast joins forces large-cluster plans.
CASES = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "shuffled": (
        "awkward_dir",
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        },
    ),
}


@pytest.fixture(scope="module", params=CASES)
def source_dir(request, spark):
    fixture_name, spark_conf = CASES[request.param]
    with changed_settings(spark, spark_conf):
        yield request.getfixturevalue(fixture_name)


@pytest.fixture(scope="module")
def results(request, spark, source_dir):
    """Yield a future for each selected query. The queries are small, so they run concurrently."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name):
        return QUERIES[name](spark, source_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(results, name):
    return results[name].result()


@pytest.mark.parametrize("name", ["dim_customer", "dim_product"])
def test_new_dimension_keys_are_contiguous_from_one(result, name):
    (key,) = FREE_KEYS[name]
    assert sorted(result[key].to_pylist()) == list(range(1, len(result) + 1))


@pytest.mark.parametrize("name", ["shrunken_dimensions"])
def test_shrunken_dimension_keys_are_contiguous_from_one(result, name):
    for group in (
        result.group_by("dimension").aggregate([("member_key", "list")]).to_pylist()
    ):
        assert sorted(group["member_key_list"]) == list(
            range(1, len(group["member_key_list"]) + 1)
        )


@pytest.mark.parametrize("name", ["new_customers_refresh", "customers_scd2_refresh"])
def test_new_customer_keys_exceed_existing_keys(result, name):
    valid_from_dates = result.sort_by("customerkey")["valid_from"].to_pylist()
    is_new = [day == date(2024, 12, 31) for day in valid_from_dates]
    assert is_new == sorted(is_new)
