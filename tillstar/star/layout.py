"""Star schema table definitions: primary keys, foreign key references and partitioning."""

from tillstar.sources.staging import TableSpec
from tillstar.star.facts import LINE_KEY

DIM_CALENDAR = TableSpec("dim_calendar", ("calendarkey",))
DIM_CUSTOMER = TableSpec("dim_customer", ("customerkey",))
DIM_STORE = TableSpec("dim_store", ("storekey",))
DIM_PRODUCT = TableSpec("dim_product", ("productkey",))
DIM_CATEGORY = TableSpec("dim_category", ("categorykey",))
DIM_REGION = TableSpec("dim_region", ("regionkey",))
DIM_PRICE = TableSpec(
    "dim_product_price",
    ("productkey", "pricetype", "valid_from"),
    parents=(DIM_PRODUCT,),
)

# Tables that grow with transaction volume are partitioned by month, so a refresh touches only some
# of their files. Snapshots hold at most one row per store and day and need no partitioning.
_MONTHLY_PARTITIONING = {
    "partition": "month_year",
    "sort_by": ("calendarkey", "customerkey"),
}

FACT = TableSpec(
    "fact_revenue_load",
    LINE_KEY,
    parents=(DIM_CALENDAR, DIM_CUSTOMER, DIM_STORE, DIM_PRODUCT),
    partition="month_year",
    sort_by=("calendarkey", "tid"),
)
FACT_COLUMNS = (
    *LINE_KEY,
    "customerkey",
    "storekey",
    "productkey",
    "calendarkey",
    "tdate",
    "month_year",
    "measure_unit",
    "units",
    "revenue",
)

CATEGORY_AGGREGATE = TableSpec(
    "category_aggregate",
    ("customerkey", "calendarkey", "storekey", "categorykey", "revenue_source"),
    parents=(DIM_CALENDAR, DIM_CUSTOMER, DIM_STORE, DIM_CATEGORY),
    sliced=True,
    **_MONTHLY_PARTITIONING,
)
CATEGORY_REGION_AGGREGATE = TableSpec(
    "category_region_aggregate",
    ("customerkey", "calendarkey", "regionkey", "categorykey", "revenue_source"),
    parents=(DIM_CALENDAR, DIM_CUSTOMER, DIM_REGION, DIM_CATEGORY),
    sliced=True,
    **_MONTHLY_PARTITIONING,
)
REGION_DAILY_AGGREGATE = TableSpec(
    "region_daily_aggregate", ("tdate", "regionid", "categoryid", "revenue_source")
)

_SNAPSHOT_OPTIONS = {
    "key": ("storekey", "calendarkey"),
    "parents": (DIM_CALENDAR, DIM_STORE),
}

DAILY_SNAPSHOT = TableSpec("store_daily_snapshot", **_SNAPSHOT_OPTIONS)
ENRICHED_SNAPSHOT = TableSpec("store_snapshot_enriched", **_SNAPSHOT_OPTIONS)
LOCAL_FOOTWEAR_SNAPSHOT = TableSpec(
    "store_snapshot_local_footwear", **_SNAPSHOT_OPTIONS
)

_DIMENSIONS = (DIM_CALENDAR, DIM_CUSTOMER, DIM_STORE, DIM_PRODUCT)
_SUMMARIES = (
    CATEGORY_AGGREGATE,
    CATEGORY_REGION_AGGREGATE,
    DAILY_SNAPSHOT,
    ENRICHED_SNAPSHOT,
    LOCAL_FOOTWEAR_SNAPSHOT,
)

# Table sets a load can build. The category and region dimensions are built with the aggregates.
CORE_STAR = (*_DIMENSIONS, DIM_PRICE, FACT)
FULL_STAR = (*CORE_STAR, *_SUMMARIES)

# Groups are published in dependency order so that readers can always resolve foreign keys.
PUBLICATION_ORDER = (
    (*_DIMENSIONS, DIM_CATEGORY, DIM_REGION),
    (DIM_PRICE,),
    (FACT, *_SUMMARIES, REGION_DAILY_AGGREGATE),
)
TABLES = tuple(spec for group in PUBLICATION_ORDER for spec in group)
