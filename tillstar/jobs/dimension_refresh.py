"""Synchronize the staged dimensions and prices with the extracts.

The ``insert_`` jobs only append new members; the ``upsert_scd2_`` jobs also track changes as SCD
Type 2 history. All are idempotent because they compare the source with the stored rows. Staged
changes are published by the warehouse's next ``release``.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.jobs.warehouse import Warehouse
from tillstar.operators import scd
from tillstar.operators.blocks import anti_join_distinct
from tillstar.operators.joins import fits_broadcast, semi_join_batch, prune_lookup_table
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import materialized
from tillstar.sources.staging import StagedTable
from tillstar.star import dimensions
from tillstar.star.dimensions import CUSTOMER, PRICE, PRODUCT, PRODUCT_TYPES, STORE
from tillstar.star.layout import DIM_CUSTOMER, DIM_PRICE, DIM_PRODUCT, DIM_STORE


def insert_new_members(
    table: StagedTable, members: DataFrame, dimension: scd.Dimension, load_ts: datetime
) -> None:
    """Insert ``members`` missing from ``table`` as current versions valid from the load date."""
    if not table.exists():
        table.rebuild(scd.create_versions(members, dimension, load_ts.date()), load_ts)
        return
    _append_members(
        table,
        scd.find_new_members(table.staged(), members, dimension),
        dimension,
        load_ts,
    )


def _append_members(
    table: StagedTable,
    new_members: DataFrame,
    dimension: scd.Dimension,
    load_ts: datetime,
) -> None:
    with materialized(new_members) as new_members:
        if not new_members.isEmpty():
            table.append(
                scd.create_versions(
                    new_members, dimension, load_ts.date(), table.staged()
                ),
                load_ts,
            )


def _insert_new_members_by_id(
    table: StagedTable,
    extract: DataFrame,
    members: DataFrame,
    dimension: scd.Dimension,
    load_ts: datetime,
) -> None:
    """Insert new members from a large ``extract``, comparing IDs before reading other columns."""
    if not table.exists() or fits_broadcast(members):
        insert_new_members(table, members, dimension, load_ts)
        return
    existing_df = table.staged()
    natural_key = dimension.member
    with materialized(
        anti_join_distinct(extract.select(*natural_key), existing_df, natural_key)
    ) as new_ids:
        if new_ids.isEmpty():
            return
        with materialized(
            semi_join_batch(members, new_ids, natural_key, exact=False)
        ) as candidates:
            new_members = scd.find_new_members(
                prune_lookup_table(existing_df, candidates, natural_key),
                candidates,
                dimension,
            )
            _append_members(table, new_members, dimension, load_ts)


def upsert_scd2_members(
    table: StagedTable,
    members: DataFrame,
    dimension: scd.Dimension,
    load_ts: datetime,
    amend: bool = True,
) -> None:
    """Close changed members' current versions and insert versions for changed and new members."""
    existing_df = table.staged()
    effective_date = _validate_effective_date(table, load_ts)
    with materialized(scd.detect_changes(existing_df, members, dimension)) as changes:
        if not changes.isEmpty():
            table.merge(
                scd.apply_changes(
                    existing_df, changes, dimension, effective_date, amend
                ),
                load_ts,
            )


def insert_new_stores(
    source: Extracts, warehouse: Warehouse, load_ts: datetime
) -> None:
    """Insert stores opened since the last load. Store history is not tracked."""
    insert_new_members(warehouse[DIM_STORE], dimensions.stores(source), STORE, load_ts)


def insert_new_customers(
    source: Extracts, warehouse: Warehouse, load_ts: datetime
) -> None:
    """Insert new customers, leaving existing ones unchanged."""
    extract = source["customer_accounts"]
    customers = dimensions.customers(source)
    _insert_new_members_by_id(
        warehouse[DIM_CUSTOMER], extract, customers, CUSTOMER, load_ts
    )


def upsert_scd2_customers(
    source: Extracts, warehouse: Warehouse, load_ts: datetime
) -> None:
    """Insert new customers and track name or zip changes as SCD Type 2 history."""
    upsert_scd2_members(
        warehouse[DIM_CUSTOMER], dimensions.customers(source), CUSTOMER, load_ts
    )


def insert_new_products(
    source: Extracts,
    warehouse: Warehouse,
    load_ts: datetime,
    types: Sequence[str] = PRODUCT_TYPES,
) -> None:
    """Insert new products of the given ``types``, leaving existing ones unchanged."""
    extract = dimensions.catalogue_rows(source, types)
    products = dimensions.products(source, types)
    _insert_new_members_by_id(
        warehouse[DIM_PRODUCT], extract, products, PRODUCT, load_ts
    )


def upsert_scd2_products(
    source: Extracts,
    warehouse: Warehouse,
    load_ts: datetime,
    types: Sequence[str] = PRODUCT_TYPES,
    amend: bool = True,
) -> None:
    """Insert new products of the given ``types`` and track name, vendor or category changes."""
    products = dimensions.products(source, types)
    upsert_scd2_members(warehouse[DIM_PRODUCT], products, PRODUCT, load_ts, amend)


def insert_missing_prices(
    products: DataFrame, warehouse: Warehouse, load_ts: datetime
) -> None:
    """Insert missing prices for the current surrogate keys of ``products``."""
    insert_new_members(
        warehouse[DIM_PRICE], _get_current_prices(products, warehouse), PRICE, load_ts
    )


def upsert_scd2_prices(
    source: Extracts,
    warehouse: Warehouse,
    load_ts: datetime,
    products: DataFrame | None = None,
) -> None:
    """Upsert new and changed prices, and move superseded products' prices to their new keys.

    A price change alone does not create a new product version. If a product is superseded on the
    day its price took effect, that price has an empty validity interval and is deleted instead of
    closed. Pass ``products`` if they have already been computed from ``source``.
    """
    table = warehouse[DIM_PRICE]
    existing_df = table.staged()
    effective_date = _validate_effective_date(table, load_ts)
    current_keys = (
        warehouse[DIM_PRODUCT].staged().filter(scd.is_current()).select(PRODUCT.key)
    )
    stale_prices = existing_df.filter(scd.is_current()).join(
        current_keys, PRODUCT.key, "left_anti"
    )
    source_prices = _get_current_prices(
        products or dimensions.products(source), warehouse
    )
    with materialized(scd.detect_changes(existing_df, source_prices, PRICE)) as changes:
        updates = scd.apply_changes(
            existing_df, changes, PRICE, effective_date
        ).unionByName(scd.close_versions(stale_prices, effective_date))
        max_valid_from = stale_prices.agg(F.max("valid_from")).first()[0]
        if max_valid_from or not changes.isEmpty():
            keep_condition = (
                F.expr("valid_from <= valid_until")
                if max_valid_from == effective_date
                else None
            )
            table.merge(updates, load_ts, keep=keep_condition)


def _get_current_prices(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    current_products = scd.current_versions(warehouse[DIM_PRODUCT].staged(), PRODUCT)
    product_keys = current_products.select(*PRODUCT.member, PRODUCT.key)
    return dimensions.prices(products.join(product_keys, list(PRODUCT.member)))


def _validate_effective_date(table: StagedTable, load_ts: datetime) -> date:
    """Return the load date, rejecting dates before the high-water mark to keep history ordered."""
    high_water_mark = table.high_water_mark
    if high_water_mark is not None and load_ts.date() < high_water_mark:
        raise ValueError(
            f"{table.spec.name} was last loaded on {high_water_mark}, after {load_ts.date()}"
        )
    return load_ts.date()
