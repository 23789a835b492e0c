"""The revenue fact table: one row per sale line and per daily or weekly rental line.

Lines are by far the largest input, so they take part in only two joins. Customer, store and
calendar are resolved on the headers, vendor and category on the products, and the lines are then
joined to those two results. Column pruning drops unused columns at the Parquet scans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_year
from tillstar.operators.blocks import (
    repartition_and_deduplicate,
    count_rows_to_pack,
    deduplicate_rows,
)
from tillstar.operators.joins import (
    InlineAsOfLookup,
    lookup_join,
    lookup_as_of,
    semi_join_batch,
)
from tillstar.operators.rows import deduplicate_within_partitions, union_with_tag
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import materialized
from tillstar.star import dimensions
from tillstar.star.calendar import CALENDAR, Calendar
from tillstar.star.dimensions import LIST_PRICE, PRODUCT_TYPES
from tillstar.star.labels import RENTAL, SALE, SALES, label, rental_source

# Keys list their most selective column first, which makes Spark's sorts fastest.
LINE_KEY = ("tid", "productid", "revenue_source")

# Sales and rentals have separate transaction id sequences, so the header key includes the type.
HEADER_KEY = ("tid", "producttype")
HEADER_COLUMNS = ("customerid", "storeid", "tdate")
HEADER_TABLES = {SALES: "sale_transactions", RENTAL: "rental_transactions"}
LINE_TABLES = ("sold_lines", "rented_lines")

# Output columns that identify a line and its transaction.
LINE_ID = ("revenue_source", "tid", "productid")
TRANSACTION_LINE_COLUMNS = (*LINE_ID, *HEADER_COLUMNS)

# Sample one in this many lines to estimate daily row counts and balance days across tasks.
_SIZING_STEP = 1024


def distinct_headers(
    headers_df: DataFrame, columns: Sequence[str] = HEADER_COLUMNS
) -> DataFrame:
    """Deduplicate one header table, returning ``tid``, ``columns`` and ``header_at``.

    Grouping by ``columns``, which are identical across duplicates, keeps this a hash aggregation.
    Spark cannot prune them afterwards, so callers should pass only the columns they need.
    """
    projected_df = headers_df.selectExpr("tid", *columns, "extracted_at AS header_at")
    return projected_df.dropDuplicates(["tid", *columns])


def headers(
    source: Extracts,
    columns: Sequence[str] = HEADER_COLUMNS,
    types: Sequence[str] = PRODUCT_TYPES,
) -> DataFrame:
    """Return the deduplicated sale and rental headers, tagged with ``producttype``."""
    tables = {
        name: distinct_headers(source[HEADER_TABLES[name]], columns) for name in types
    }
    return union_with_tag("producttype", tables)


def headers_without_timestamp(source: Extracts) -> DataFrame:
    """Return all ``headers`` without ``header_at``, reducing disk usage for large inputs."""
    raw_headers_df = raw_headers(source).select(*HEADER_KEY, *HEADER_COLUMNS)
    row_count = count_rows_to_pack(raw_headers_df)
    return (
        deduplicate_rows(raw_headers_df, row_count)
        if row_count
        else headers(source).drop("header_at")
    )


def raw_headers(source: Extracts) -> DataFrame:
    """Union the raw sale and rental headers, tagged with ``producttype``."""
    tables = {name: source[table] for name, table in HEADER_TABLES.items()}
    return union_with_tag("producttype", tables)


def find_headers_for_lines(
    lines_df: DataFrame, raw_headers_df: DataFrame, exact: bool = True
) -> DataFrame:
    """Semi-join raw headers to ``lines_df``, which must be materialized, and deduplicate them."""
    matched_df = semi_join_batch(raw_headers_df, lines_df, ["tid"], exact)
    return distinct_headers(matched_df, [*HEADER_COLUMNS, "producttype"])


def conform_lines(sold_df: DataFrame, rented_df: DataFrame) -> DataFrame:
    """Union sale lines and revenue-earning rental lines in one schema, keeping duplicates."""
    common_columns = ("tid", "productid", "extracted_at")
    sale_source = F.lit(SALE.revenue_source).alias("revenue_source")
    sales_df = sold_df.select(
        sale_source, *common_columns, F.col("noofitems").alias("units")
    )
    rentals_df = rented_df.select(
        rental_source(), *common_columns, F.col("duration").alias("units")
    )
    return sales_df.unionByName(rentals_df.filter("revenue_source IS NOT NULL"))


def distinct_lines(conformed_df: DataFrame) -> DataFrame:
    """Deduplicate conformed lines. Each task drops its local duplicates before the shuffle."""
    return conformed_df.dropDuplicates(list(LINE_KEY))


def raw_lines(source: Extracts) -> DataFrame:
    """Return all source lines that can earn revenue, including duplicates."""
    return conform_lines(source["sold_lines"], source["rented_lines"])


def lines(source: Extracts) -> DataFrame:
    """Return the deduplicated source lines that can earn revenue."""
    return distinct_lines(raw_lines(source))


def all_distinct_lines(source: Extracts) -> DataFrame:
    """Return all deduplicated lines regardless of ``rentaltype``, tagged with ``producttype``."""
    sold_df = source["sold_lines"].dropDuplicates(["tid", "productid"])
    rented_df = source["rented_lines"].dropDuplicates(
        ["tid", "productid", "rentaltype"]
    )
    tables = {
        SALES: sold_df.withColumnRenamed("noofitems", "units"),
        RENTAL: rented_df.withColumnRenamed("duration", "units"),
    }
    return union_with_tag("producttype", tables)


def with_calendar_columns(
    headers_df: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Filter headers to the calendar's date range and add ``calendarkey`` and ``month_year``."""
    return headers_df.filter(calendar.covers("tdate")).withColumns(
        _calendar_columns(calendar)
    )


def _calendar_columns(calendar: Calendar) -> dict[str, Column]:
    return {"calendarkey": calendar.key("tdate"), "month_year": month_year("tdate")}


def transactions(
    headers_df: DataFrame,
    customers_df: DataFrame,
    stores_df: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Add calendar, store and customer columns to headers, dropping unmatched rows."""
    with_store_df = lookup_join(
        with_calendar_columns(headers_df, calendar), stores_df, ["storeid"]
    )
    return lookup_join(with_store_df, customers_df, ["customerid"])


def revenue_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    products_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join lines to their headers and products, and compute ``revenue``.

    Revenue is units times the product's price for the line's revenue source; null if either is.
    """
    priced_df = lookup_join(
        lines_df, dimensions.unpivot_prices(products_df), LIST_PRICE.member, how
    )
    with_header_df = lookup_join(priced_df, headers_df, HEADER_KEY, how)
    return with_header_df.select(
        "*", F.expr("units * price AS revenue"), label("measure_unit")
    )


def build_facts(
    lines_df: DataFrame, transactions_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build facts from lines with non-null revenue, keeping any surrogate keys in the inputs."""
    return revenue_lines(lines_df, transactions_df, products_df).filter(
        "revenue IS NOT NULL"
    )


def estimate_lines_per_day(
    lines_df: DataFrame, raw_headers_df: DataFrame, calendar: Calendar
) -> list[int]:
    """Estimate the line count for each calendar day by joining a sample to the raw headers."""
    sample_df = lines_df.select("tid", label("producttype")).sample(
        1 / _SIZING_STEP, seed=0
    )
    with materialized(sample_df) as sample_df:
        dated_df = lookup_join(
            sample_df,
            with_calendar_columns(
                find_headers_for_lines(sample_df, raw_headers_df), calendar
            ),
            HEADER_KEY,
        )
        counts = dict(dated_df.groupBy("calendarkey").count().collect())
    return [counts.get(day + 1, 0) * _SIZING_STEP for day in range(calendar.days)]


def once_by_day(
    keyed: DataFrame,
    calendar: Calendar,
    also: Sequence[str] = (),
    flags: Sequence[str] = (),
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Deduplicate the lines in ``keyed``, using the fact table's columns and sort order.

    Repartitioning by date for the write also co-locates duplicates, so no earlier deduplication is
    needed. ``also`` extends the deduplication key, and rows with true ``flags`` take precedence.
    Given ``sizes`` from ``estimate_lines_per_day`` and no flags, dated lines are shuffled as
    compressed blocks.
    """
    # Keep correlated columns adjacent so that the shuffle data compresses well.
    dedup_columns = [
        "productid",
        "revenue_source",
        "tid",
        "tdate",
        "storekey",
        "customerkey",
        *also,
    ]
    projected_df = keyed.select(
        *dedup_columns, *flags, "units", "revenue", "productkey"
    )
    if sizes and not flags:
        projected_df = projected_df.select(
            "tdate", "tid", *projected_df.drop("tdate", "tid").columns
        )
        deduped_df = repartition_and_deduplicate(
            projected_df, calendar.key("tdate") - 1, sizes, dedup_columns, "revenue"
        )
        deduped_df = deduped_df.withColumns(_calendar_columns(calendar)).select(
            "*", label("measure_unit")
        )
        return deduped_df.sortWithinPartitions("month_year", "calendarkey", "tid")
    partitioned_df = projected_df.repartitionByRange("tdate", *LINE_KEY).withColumns(
        _calendar_columns(calendar)
    )
    dedup_key = [
        "month_year",
        "calendarkey",
        "tid",
        *(name for name in dedup_columns if name != "tid"),
    ]
    deduped_df = deduplicate_within_partitions(
        partitioned_df, dedup_key, *map(F.desc, flags), F.asc_nulls_last("revenue")
    )
    return deduped_df.select("*", label("measure_unit"))


def source_facts(
    source: Extracts,
    calendar: Calendar = CALENDAR,
    customers_then: DataFrame | None = None,
    products_then: DataFrame | None = None,
    of_lines: DataFrame | None = None,
) -> DataFrame:
    """Build facts directly from the extracts, with business keys and current attributes.

    ``customers_then`` and ``products_then`` hold extra columns by business key and ``valid_from``,
    which are looked up as of each fact's date. ``of_lines`` limits the build to the given
    deduplicated lines. Both are cheaper to apply here than on the finished facts.
    """
    customers_df = dimensions.customers(source)
    stores_df = dimensions.stores(source)
    if customers_then is None:
        transactions_df = transactions(
            headers(source), customers_df, stores_df, calendar
        )
    else:
        as_of_lookup = InlineAsOfLookup(customers_then, dimensions.CUSTOMER.member)
        transactions_df = transactions(
            headers(source), as_of_lookup.attach(customers_df), stores_df, calendar
        )
        transactions_df = as_of_lookup.resolve(transactions_df, "tdate")
    lines_df = lines(source) if of_lines is None else of_lines
    products_df = dimensions.products(source)
    if products_then is None:
        return build_facts(lines_df, transactions_df, products_df)
    as_of_lookup = InlineAsOfLookup(products_then, dimensions.PRODUCT.member)
    return as_of_lookup.resolve(
        build_facts(lines_df, transactions_df, as_of_lookup.attach(products_df)),
        "tdate",
    )


def arrived_at() -> Column:
    """Return the later of the line and header extraction timestamps."""
    return F.greatest("extracted_at", "header_at")


def rejected_lines(source: Extracts, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each distinct line excluded from ``source_facts``, with its first failed check."""
    dimension_dfs = (
        dimensions.customers(source),
        dimensions.stores(source),
        dimensions.products(source),
    )
    validated_df = validate_lines(
        all_distinct_lines(source), headers(source), *dimension_dfs, calendar
    )
    return validated_df.filter("reason IS NOT NULL").selectExpr(
        "producttype AS feed", "tid", "productid", "rentaltype", "units", "reason"
    )


def validate_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    customers_df: DataFrame,
    stores_df: DataFrame,
    products_df: DataFrame,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Join all lines to headers and dimensions, adding a rejection ``reason`` (null if valid)."""

    def with_match_flag(df: DataFrame, flag: str) -> DataFrame:
        return df.withColumn(flag, F.lit(True))

    stores_df = with_match_flag(stores_df, "has_store")
    customers_df = with_match_flag(customers_df, "has_customer")
    with_store_df = lookup_join(
        with_match_flag(headers_df, "has_header"), stores_df, ["storeid"], "left"
    )

    revenue_source = F.when(
        F.col("producttype") == SALES, SALE.revenue_source
    ).otherwise(rental_source())
    enriched_df = lines_df.withColumn("revenue_source", revenue_source)
    prices_df = with_match_flag(
        dimensions.unpivot_prices(products_df).drop("producttype"), "has_product"
    )
    enriched_df = lookup_join(enriched_df, prices_df, LIST_PRICE.member, "left")
    enriched_df = lookup_join(
        enriched_df,
        lookup_join(with_store_df, customers_df, ["customerid"], "left"),
        HEADER_KEY,
        "left",
    )
    reason = (
        F.when(F.isnull("revenue_source"), "rental_type")
        .when(F.isnull("has_header"), "header")
        .when(F.isnull("has_product"), "product")
        .when(F.isnull("has_customer"), "customer")
        .when(F.isnull("has_store"), "store")
        .when(F.isnull("tdate") | ~calendar.covers("tdate"), "date")
        .when(F.isnull("units") | F.isnull("price"), "revenue")
    )
    return enriched_df.withColumn("reason", reason)


def with_historic_revenue(
    facts_df: DataFrame, price_history_df: DataFrame
) -> DataFrame:
    """Add ``historic_revenue``: units times the price as of ``tdate``, or ``revenue`` if null."""
    prices_df = price_history_df.select(
        *LIST_PRICE.member, "valid_from", F.col("price").alias("_then")
    )
    priced_df = lookup_as_of(facts_df, prices_df, LIST_PRICE.member, "tdate", "left")
    historic_revenue = F.expr("coalesce(units * _then, revenue)")
    return priced_df.withColumn("historic_revenue", historic_revenue).drop("_then")
