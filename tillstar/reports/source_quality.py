"""Data quality checks for primary key, foreign key and column width constraints on extracts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.audits import (
    ForeignKey,
    count_column_violations,
    find_key_violations,
    find_orphan_keys,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_by_name, union_with_tag
from tillstar.sources.extracts import Extracts
from tillstar.star import dimensions
from tillstar.star.labels import SALES

PRIMARY_KEYS = {
    "sale_transactions": ("tid",),
    "rental_transactions": ("tid",),
    "sold_lines": ("tid", "productid"),
    "rented_lines": ("tid", "productid", "rentaltype"),
    "staged_products": ("productid", "producttype", "valid_from"),
}

FOREIGN_KEYS = (
    ForeignKey("sold_lines", "tid", "sale_transactions"),
    ForeignKey("sold_lines", "productid", "sale_products"),
    ForeignKey("rented_lines", "tid", "rental_transactions"),
    ForeignKey("rented_lines", "productid", "rental_products"),
    ForeignKey("sale_transactions", "customerid", "customer_accounts"),
    ForeignKey("sale_transactions", "storeid", "retail_stores"),
    ForeignKey("rental_transactions", "customerid", "customer_accounts"),
    ForeignKey("rental_transactions", "storeid", "retail_stores"),
    ForeignKey("sale_products", "vendorid", "product_vendors"),
    ForeignKey("sale_products", "categoryid", "product_categories"),
    ForeignKey("rental_products", "vendorid", "product_vendors"),
    ForeignKey("rental_products", "categoryid", "product_categories"),
    ForeignKey("staged_products", "vendorid", "product_vendors"),
    ForeignKey("staged_products", "categoryid", "product_categories"),
    ForeignKey("retail_stores", "regionid", "store_regions"),
)

# Declared widths of the warehouse columns in characters; None means check for nulls only.
COLUMN_WIDTHS = {
    "customer_accounts": {"customerid": 7, "customername": 15, "customerzip": 5},
    "retail_stores": {"storeid": 3, "storezip": 5},
    "store_regions": {"regionid": 3, "regionname": 15},
    "product_vendors": {"vendorid": 3, "vendorname": 25},
    "product_categories": {"categoryid": 2, "categoryname": 25},
    "sale_products": {"productname": 25},
    "rental_products": {"productname": 25},
    "sale_transactions": {"tid": 8, "customerid": 7, "storeid": 3, "tdate": None},
    "rental_transactions": {"tid": 8, "customerid": 7, "storeid": 3, "tdate": None},
    "sold_lines": {"noofitems": None},
    "rented_lines": {"duration": None},
}
MAX_LINE_REVENUE = Decimal("9999999.99")


def find_primary_key_violations(source: Extracts) -> DataFrame:
    """Find primary keys that are duplicated or contain nulls in the raw extracts."""
    by_table = {
        table: find_key_violations(source[table], key)
        for table, key in PRIMARY_KEYS.items()
    }
    violations = union_with_tag("table_name", by_table)
    return violations.select(
        "table_name", "key_1", "key_2", "key_3", "row_count", "has_null"
    )


def find_foreign_key_violations(source: Extracts) -> DataFrame:
    """Find foreign key values missing from every extract of the parent table, with row counts."""
    table_names = {name for key in FOREIGN_KEYS for name in (key.child, key.parent)}
    return find_orphan_keys({name: source[name] for name in table_names}, FOREIGN_KEYS)


def audit_source_columns(source: Extracts) -> DataFrame:
    """Count rows, nulls and oversize values per declared column, scanning each table once."""

    def audit_table(table: str) -> DataFrame:
        df, row_weight = source[table], "1"
        oversize_checks = {
            name: f"length({name}) > {width}" if width else "false"
            for name, width in COLUMN_WIDTHS[table].items()
        }
        if table == "sold_lines":
            df, row_weight = _sold_revenues(source), "count"
            oversize_checks["revenue"] = f"abs(revenue) > {MAX_LINE_REVENUE}"
        return count_column_violations(df, oversize_checks, row_weight).selectExpr(
            f"'{table}' AS table_name", "*"
        )

    return union_by_name(audit_table(table) for table in COLUMN_WIDTHS)


def _sold_revenues(source: Extracts) -> DataFrame:
    """Return the line ``count`` and revenue per product and quantity, pricing each pair once."""
    line_counts = source["sold_lines"].groupBy("productid", "noofitems").count()
    prices = dimensions.catalogue(source, [SALES]).select("productid", "productprice")
    priced_lines = lookup_join(line_counts, prices, ["productid"], "left")
    return priced_lines.withColumn("revenue", F.expr("noofitems * productprice"))
