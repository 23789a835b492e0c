"""Load monitoring reports: data freshness, late-arriving data and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL_TYPE, total
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import get_earliest_records, union_by_name
from tillstar.sources.staging import StagedTable, TableSpec
from tillstar.star.facts import HEADER_KEY, LINE_KEY, arrived_at

# Maximum delay in days for each lateness bucket; longer delays are labelled "older".
DELAY_BUCKETS = {
    "future": -1,
    "same_day": 0,
    "next_day": 1,
    "week": 7,
    "month": 31,
    "year": 365,
}


def high_water_marks(facts: DataFrame) -> DataFrame:
    """Return the latest ``load_ts`` per store and source, and its lag behind the overall latest."""
    feed_key = ["storeid", "revenue_source"]
    # Pre-aggregate to keep the windows small: the first sees one row per calendar day, and the
    # second one row per feed.
    return (
        facts.groupBy(*feed_key, "tdate")
        .agg(F.count("*").alias("facts"), F.max("load_ts").alias("load_ts"))
        .withColumn(
            "mark", F.max("load_ts").over(Window.partitionBy(*feed_key)).cast("date")
        )
        .groupBy(*feed_key, "mark")
        .agg(
            F.sum("facts").alias("fact_rows"),
            F.max("load_ts").alias("last_load_ts"),
            F.expr("sum(IF(tdate > mark, facts, 0)) AS dated_after_mark"),
        )
        .withColumn(
            "days_behind", F.datediff(F.max("mark").over(Window.partitionBy()), "mark")
        )
        .select(
            *feed_key,
            "fact_rows",
            "last_load_ts",
            "mark",
            "days_behind",
            "dated_after_mark",
        )
    )


def arrival_lateness(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count already deduplicated ``lines`` per feed, store and arrival delay bucket.

    The delay is the days from the transaction until both its line and header were extracted.
    """
    bucket = F.lit("older")
    for name, max_days in reversed(DELAY_BUCKETS.items()):
        bucket = F.when(F.col("delay") <= max_days, name).otherwise(bucket)
    return (
        lookup_join(lines, headers.filter("tdate IS NOT NULL"), HEADER_KEY)
        .withColumn("delay", F.datediff(arrived_at().cast("date"), "tdate"))
        .groupBy(F.col("producttype").alias("feed"), "storeid", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("tid").alias("transactions"),
            F.max("delay").alias("max_delay"),
        )
    )


def late_customers(headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find customers whose account is missing or was extracted after their transaction headers."""
    earliest_accounts = get_earliest_records(
        accounts, ["customerid"], "extracted_at"
    ).selectExpr(
        "customerid",
        "CAST(extracted_at AS DATE) AS resolved_on",
        "customername",
        "customerzip",
    )
    header_counts = (
        headers.filter("customerid IS NOT NULL")
        .groupBy("customerid", F.col("header_at").cast("date").alias("needed_on"))
        .agg(F.count("*").alias("headers"))
    )
    account_cols = ["resolved_on", "customername", "customerzip"]
    return (
        header_counts.join(earliest_accounts, "customerid", "left")
        .filter("resolved_on IS NULL OR needed_on < resolved_on")
        .groupBy("customerid", *account_cols)
        .agg(
            F.sum("headers").alias("early_transactions"),
            F.min("needed_on").alias("first_needed"),
        )
        .select("customerid", "early_transactions", "first_needed", *account_cols)
        .withColumn("days_waiting", F.datediff("resolved_on", "first_needed"))
    )


def reconcile(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare stored and rebuilt facts by line key, and aggregate by month, source and outcome."""

    def select_for_comparison(facts: DataFrame, name: str) -> DataFrame:
        return facts.selectExpr(
            *LINE_KEY, f"month_year AS {name}_month", f"revenue AS {name}"
        )

    outcome = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("rebuilt"), "surplus")
        .when(F.expr("stored = rebuilt"), "equal")
        .otherwise("repriced")
    )
    return (
        select_for_comparison(stored, "stored")
        .join(select_for_comparison(rebuilt, "rebuilt"), list(LINE_KEY), "full")
        .groupBy(
            F.coalesce("rebuilt_month", "stored_month").alias("month_year"),
            "revenue_source",
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("line_count"),
            total(F.zeroifnull("stored")).alias("stored_revenue"),
            total(F.zeroifnull("rebuilt")).alias("rebuilt_revenue"),
        )
    )


def reject_recovery(
    previous_rejects: DataFrame, current_rejects: DataFrame
) -> DataFrame:
    """Count rejected lines by feed, previous rejection reason and current rejection reason.

    A null ``earlier_reason`` means the line is newly rejected, and a null ``present_reason`` means
    it can now be loaded.
    """

    def select_for_comparison(rejects: DataFrame, name: str) -> DataFrame:
        return rejects.selectExpr(
            "tid", "productid", "feed", "rentaltype", f"reason AS {name}"
        )

    reason_cols = ("earlier_reason", "present_reason")
    return (
        union_by_name(
            map(select_for_comparison, (previous_rejects, current_rejects), reason_cols)
        )
        .groupBy("tid", "productid", "feed", "rentaltype")
        .agg(*[F.max(name).alias(name) for name in reason_cols])
        .groupBy("feed", *reason_cols)
        .agg(F.count("*").alias("line_count"))
    )


def publication_status(fact_table: StagedTable) -> DataFrame:
    """Count staged, published and pending (not flagged as loaded) facts per source and load date.

    Both copies are counted by line key, so a missing or duplicated line shows up as a mismatch.
    """
    staged = fact_table.audited().select(*LINE_KEY, "load_ts", "loaded")
    count_cols = ("staged_rows", "published_rows", "pending_rows")
    return (
        union_by_name([staged, fact_table.published().select(*LINE_KEY, "revenue")])
        .groupBy(*LINE_KEY)
        .agg(
            F.max("load_ts").cast("date").alias("load_date"),
            F.count("loaded").alias("staged_rows"),
            F.count("revenue").alias("published_rows"),
            F.count_if(~F.col("loaded")).alias("pending_rows"),
            total("revenue").alias("revenue"),
        )
        .groupBy("revenue_source", "load_date")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            total("revenue").alias("revenue"),
        )
    )


def control_totals(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Return staged and published row counts and published revenue for each table.

    Revenue is reported only for tables that cover all revenue, and should match across them.
    """

    def compute_totals(spec: TableSpec) -> DataFrame:
        staged = warehouse[spec].staged()
        published = warehouse[spec].published()
        revenue_cols = [
            name for name in ("revenue", "total_revenue") if name in published.columns
        ]
        revenue = F.zeroifnull(total(revenue_cols[0])) if revenue_cols else F.lit(None)
        tagged_dfs = [
            staged.selectExpr("true AS staged"),
            published.selectExpr("false AS staged", *revenue_cols),
        ]
        return union_by_name(tagged_dfs).agg(
            F.lit(spec.name).alias("table_name"),
            F.expr("count_if(staged) AS staged_rows"),
            F.expr("count_if(NOT staged) AS published_rows"),
            revenue.cast(TOTAL_TYPE).alias("revenue"),
        )

    return union_by_name(compute_totals(spec) for spec in specs)
