"""Current and historical customer, store, product and price dimensions built from the extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.history import build_history, get_end_of_day_states
from tillstar.operators.numbering import assign_keys
from tillstar.operators.rows import get_latest_records, union_with_tag
from tillstar.operators.scd import Dimension
from tillstar.sources.extracts import Extracts
from tillstar.star.labels import RENTAL, REVENUE_KINDS, SALES, label

CUSTOMER = Dimension(("customerid",), ("customername", "customerzip"), "customerkey")
STORE = Dimension(
    ("storeid",), ("storezip", "regionid", "regionname"), "storekey", key_slices=1
)
PRODUCT = Dimension(
    ("productid", "producttype"),
    ("productname", "vendorid", "vendorname", "categoryid", "categoryname"),
    "productkey",
)
# Warehouse prices are keyed by product version; catalogue prices are keyed by product id.
PRICE = Dimension(("productkey", "pricetype"), ("price",))
LIST_PRICE = Dimension(("productid", "revenue_source"), ("price",))

CATALOGUES = {SALES: "sale_products", RENTAL: "rental_products"}
PRODUCT_TYPES = tuple(CATALOGUES)


def customers(source: Extracts) -> DataFrame:
    """Return the latest extracted record for each customer."""
    return get_latest_records(
        source["customer_accounts"], CUSTOMER.member, "extracted_at"
    ).drop("extracted_at")


def stores(source: Extracts) -> DataFrame:
    """Return stores with their region name, dropping stores with no matching region."""
    return source["retail_stores"].join(source["store_regions"], "regionid")


def catalogue_rows(
    source: Extracts, product_types: Sequence[str] = PRODUCT_TYPES
) -> DataFrame:
    """Union the catalogue extracts, tagging each row with its ``producttype``."""
    return union_with_tag(
        "producttype", {name: source[CATALOGUES[name]] for name in product_types}
    )


def catalogue(
    source: Extracts, product_types: Sequence[str] = PRODUCT_TYPES
) -> DataFrame:
    """Return the latest record for each product, without validating its vendor or category."""
    catalogue_df = catalogue_rows(source, product_types)
    return get_latest_records(catalogue_df, PRODUCT.member, "extracted_at").drop(
        "extracted_at"
    )


def with_vendor_and_category(catalogue_df: DataFrame, source: Extracts) -> DataFrame:
    """Add vendor and category names, dropping rows where either lookup has no match."""
    with_vendor_df = catalogue_df.join(source["product_vendors"], "vendorid")
    return with_vendor_df.join(source["product_categories"], "categoryid")


def products(
    source: Extracts, product_types: Sequence[str] = PRODUCT_TYPES
) -> DataFrame:
    """Return products that have a known vendor and category, with names and latest prices."""
    return with_vendor_and_category(catalogue(source, product_types), source)


def unpivot_prices(products_df: DataFrame) -> DataFrame:
    """Unpivot price columns to one ``price`` row per product and applicable ``revenue_source``."""
    kinds = [kind for kind in REVENUE_KINDS if kind.price_column in products_df.columns]
    stack_args = ", ".join(
        f"'{kind.revenue_source}', {kind.price_column}" for kind in kinds
    )
    return (
        products_df.selectExpr(
            "*", f"stack({len(kinds)}, {stack_args}) AS (revenue_source, price)"
        )
        .filter(F.col("producttype") == label("producttype"))
        .drop(*[kind.price_column for kind in kinds])
    )


def prices(keyed_products_df: DataFrame) -> DataFrame:
    """Return one row per ``productkey`` and ``pricetype``, including null prices."""
    return unpivot_prices(keyed_products_df).select(
        "productkey", label("pricetype"), "price"
    )


def build_rollup_dimension(
    dimension_df: DataFrame, columns: Sequence[str], key_column: str
) -> DataFrame:
    """Build a rollup dimension from distinct ``columns`` values, with surrogate keys from 1."""
    return assign_keys(dimension_df.select(*columns).distinct(), key_column, columns)


def customer_states(source: Extracts) -> DataFrame:
    """Return each customer's last record per extract date, using that date as ``valid_from``."""
    accounts_df = source["customer_accounts"]
    return get_end_of_day_states(accounts_df, CUSTOMER.member, "extracted_at").drop(
        "extracted_at"
    )


def customer_history(source: Extracts) -> DataFrame:
    """Build the SCD Type 2 customer history that nightly refreshes would have recorded."""
    return build_history(customer_states(source), CUSTOMER)


def catalogue_states(
    source: Extracts, product_types: Sequence[str] = PRODUCT_TYPES
) -> DataFrame:
    """Return each product's last record per extract date, using that date as ``valid_from``."""
    catalogue_df = catalogue_rows(source, product_types)
    return get_end_of_day_states(catalogue_df, PRODUCT.member, "extracted_at").drop(
        "extracted_at"
    )


def product_history(source: Extracts) -> DataFrame:
    """Build SCD Type 2 product history, skipping daily states with unknown vendor or category."""
    states_df = with_vendor_and_category(catalogue_states(source), source)
    return build_history(
        states_df.select(*PRODUCT.member, *PRODUCT.tracked, "valid_from"), PRODUCT
    )


def price_history(
    source: Extracts, product_types: Sequence[str] = PRODUCT_TYPES
) -> DataFrame:
    """Build SCD Type 2 catalogue price history by ``productid`` and ``revenue_source``."""
    states_df = unpivot_prices(catalogue_states(source, product_types))
    return build_history(
        states_df.select(*LIST_PRICE.member, "price", "valid_from"), LIST_PRICE
    )
