"""Column constraints of the published tables, and an audit of the rows that violate them."""

from pyspark.sql import DataFrame

from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.audits import count_invalid_values
from tillstar.operators.rows import union_by_name
from tillstar.reports.source_quality import MAX_LINE_REVENUE
from tillstar.star import layout

# Non-nullable columns per table. String columns map to their maximum length in characters.
DECLARED_WIDTHS = {
    layout.DIM_CALENDAR: {"calendarkey": None, "fulldate": None, "month_year": 10},
    layout.DIM_CUSTOMER: {
        "customerkey": None,
        "customerid": 7,
        "customername": 15,
        "customerzip": 5,
    },
    layout.DIM_STORE: {
        "storekey": None,
        "storeid": 3,
        "storezip": 5,
        "regionid": 3,
        "regionname": 15,
    },
    layout.DIM_PRODUCT: {
        "productkey": None,
        "productid": 3,
        "productname": 25,
        "vendorid": 3,
        "vendorname": 25,
        "categoryid": 2,
        "categoryname": 25,
        "producttype": 15,
    },
    layout.DIM_PRICE: {"productkey": None, "price": None, "pricetype": 20},
    layout.FACT: {
        **dict.fromkeys(["customerkey", "storekey", "productkey", "calendarkey"]),
        "tid": 8,
        "revenue_source": 50,
        "units": None,
        "revenue": None,
    },
}


def audit_warehouse_columns(warehouse: Warehouse) -> DataFrame:
    """Count nulls, oversized values and rejected rows per declared column of published tables."""
    return union_by_name(
        count_invalid_values(
            warehouse[spec].published(),
            DECLARED_WIDTHS[spec],
            {"revenue": MAX_LINE_REVENUE},
        ).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in warehouse.published_tables()
        if spec in DECLARED_WIDTHS
    )
