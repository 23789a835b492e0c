"""Declared schemas of the operational extracts, mapping column names to Spark types."""

_PRICE_TYPE = "decimal(7,2)"

_HEADER_SCHEMA = {
    "tid": "string",
    "customerid": "string",
    "storeid": "string",
    "tdate": "date",
    "extracted_at": "timestamp_ntz",
}

SCHEMAS = {
    "store_regions": {"regionid": "string", "regionname": "string"},
    "retail_stores": {"storeid": "string", "storezip": "string", "regionid": "string"},
    "product_vendors": {"vendorid": "string", "vendorname": "string"},
    "product_categories": {"categoryid": "string", "categoryname": "string"},
    "customer_accounts": {
        "customerid": "string",
        "customername": "string",
        "customerzip": "string",
        "extracted_at": "timestamp_ntz",
    },
    "sale_products": {
        "productid": "string",
        "productname": "string",
        "productprice": _PRICE_TYPE,
        "vendorid": "string",
        "categoryid": "string",
        "extracted_at": "timestamp_ntz",
    },
    "rental_products": {
        "productid": "string",
        "productname": "string",
        "vendorid": "string",
        "categoryid": "string",
        "productpricedaily": _PRICE_TYPE,
        "productpriceweekly": _PRICE_TYPE,
        "extracted_at": "timestamp_ntz",
    },
    "sale_transactions": _HEADER_SCHEMA,
    "sold_lines": {
        "productid": "string",
        "tid": "string",
        "noofitems": "int",
        "extracted_at": "timestamp_ntz",
    },
    "rental_transactions": _HEADER_SCHEMA,
    "rented_lines": {
        "productid": "string",
        "tid": "string",
        "rentaltype": "string",
        "duration": "int",
        "extracted_at": "timestamp_ntz",
    },
    "staged_products": {
        "productkey": "bigint",
        "productid": "string",
        "producttype": "string",
        "productname": "string",
        "vendorid": "string",
        "vendorname": "string",
        "categoryid": "string",
        "categoryname": "string",
        "valid_from": "date",
        "valid_until": "date",
        "status": "string",
        "loaded": "boolean",
        "extracted_at": "timestamp_ntz",
    },
    "staged_facts": {
        "factkey": "bigint",
        "tid": "string",
        "revenue_source": "string",
        "productkey": "bigint",
        "customerid": "string",
        "storeid": "string",
        "tdate": "date",
        "units": "int",
        "revenue": "decimal(9,2)",
        "loaded": "boolean",
        "extracted_at": "timestamp_ntz",
    },
}

# Incremental tables that grow with each extract. Any row may be redelivered as an exact duplicate.
FEEDS = (
    "customer_accounts",
    "sale_products",
    "rental_products",
    "sale_transactions",
    "sold_lines",
    "rental_transactions",
    "rented_lines",
)
CODE_TABLES = (
    "store_regions",
    "retail_stores",
    "product_vendors",
    "product_categories",
)
OPERATIONAL_TABLES = CODE_TABLES + FEEDS
# Staging tables left over from earlier faulty loads.
LEGACY_TABLES = ("staged_products", "staged_facts")


def ddl(table: str) -> str:
    """Return the declared schema of ``table`` as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())
