"""Backfill missed nightly fact refreshes.

Replaying them sequentially would compare the full source with the full fact table once per run.
Instead, a single comparison finds the backlog, and each line is assigned the earliest run date on
which it would have loaded and the price as of that date. The runs are then committed in order.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import end_of_day
from tillstar.jobs.dimension_refresh import insert_new_members, insert_missing_prices
from tillstar.jobs.fact_refresh import link_keys
from tillstar.jobs.summaries import refresh_summaries
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.history import history_window
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import get_earliest_records, get_latest_records
from tillstar.operators.scd import Dimension
from tillstar.session import run_concurrently
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import (
    materialize,
    materialize_all,
    materialized,
    scratch_scope,
)
from tillstar.star import dimensions, facts
from tillstar.star.dimensions import CUSTOMER, PRODUCT
from tillstar.star.layout import (
    DIM_CUSTOMER,
    DIM_PRICE,
    DIM_PRODUCT,
    FACT,
    FACT_COLUMNS,
)

_FINISHED_RUNS_KEY = "finished_runs"


def finished_runs(warehouse: Warehouse) -> list[date]:
    """Return the run dates already backfilled, in order."""
    return [
        date.fromisoformat(day)
        for day in warehouse[FACT].staging.notes.get(_FINISHED_RUNS_KEY, [])
    ]


def catch_up(
    source: Extracts, warehouse: Warehouse, start_date: date, end_date: date
) -> None:
    """Backfill and publish the fact refreshes from ``start_date`` through ``end_date``.

    Each run reads the rows extracted through its date, and the final run reads all rows. A restart
    resumes after the last completed run.
    """
    completed_dates = finished_runs(warehouse)
    if completed_dates:
        start_date = max(start_date, completed_dates[-1] + timedelta(days=1))
    if start_date <= end_date:
        with scratch_scope(source.spark):
            _stage_missed_runs(source, warehouse, start_date, end_date)
    refresh_summaries(warehouse, end_of_day(end_date))
    warehouse.release()


def _stage_missed_runs(
    source: Extracts, warehouse: Warehouse, start_date: date, end_date: date
) -> None:
    def to_run_date(extracted_at: Column) -> Column:
        return F.greatest(
            F.lit(start_date), F.least(F.lit(end_date), extracted_at.cast("date"))
        )

    def get_daily_versions(df: DataFrame, dimension: Dimension) -> DataFrame:
        dated_df = df.withColumn("valid_from", to_run_date(F.col("extracted_at")))
        return get_latest_records(
            dated_df, [*dimension.member, "valid_from"], "extracted_at"
        ).drop("extracted_at")

    customers = get_daily_versions(source["customer_accounts"], CUSTOMER)
    catalogue = get_daily_versions(dimensions.catalogue_rows(source), PRODUCT)
    catalogue = catalogue.withColumn(
        "replaced_on", F.lead("valid_from").over(history_window(PRODUCT))
    )
    customers, products = materialize_all(
        customers, dimensions.with_vendor_and_category(catalogue, source)
    )
    _stage_members(customers, products, warehouse, start_date)

    fact_table = warehouse[FACT]
    lines = facts.lines(source)
    missing_lines = materialize(
        lines.join(fact_table.staged(), list(facts.LINE_KEY), "left_anti")
    )
    headers = facts.find_headers_for_lines(
        missing_lines, facts.raw_headers(source), exact=False
    )
    customer_first_seen = customers.groupBy("customerid").agg(
        F.min("valid_from").alias("customer_since")
    )
    # Each line joins to every daily version of its product, so fan-out is at most one row per run.
    candidates = facts.build_facts(
        missing_lines,
        facts.with_calendar_columns(headers, warehouse.calendar),
        products,
    )
    candidates = (
        lookup_join(candidates, customer_first_seen, ["customerid"])
        .withColumn(
            "run_date",
            F.greatest(to_run_date(facts.arrived_at()), "customer_since", "valid_from"),
        )
        .filter("replaced_on IS NULL OR run_date < replaced_on")
        .drop("valid_from")
    )
    backlog = link_keys(
        get_earliest_records(candidates, facts.LINE_KEY, "run_date"), warehouse
    )

    with materialized(backlog.select(*FACT_COLUMNS, "run_date")) as backfill_df:
        for offset in range((end_date - start_date).days + 1):
            run_date = start_date + timedelta(days=offset)
            fact_table.append(
                backfill_df.filter(F.col("run_date") == run_date), end_of_day(run_date)
            )
            completed_dates = [
                day.isoformat() for day in (*finished_runs(warehouse), run_date)
            ]
            fact_table.staging.annotate({_FINISHED_RUNS_KEY: completed_dates})


def _stage_members(
    customers: DataFrame, products: DataFrame, warehouse: Warehouse, start_date: date
) -> None:
    """Stage the earliest version of each new dimension member needed by the backfill."""
    load_ts = end_of_day(start_date)
    customers = get_earliest_records(customers, CUSTOMER.member, "valid_from")
    products = get_earliest_records(products, PRODUCT.member, "valid_from")
    run_concurrently(
        warehouse.spark,
        [
            lambda: insert_new_members(
                warehouse[DIM_CUSTOMER], customers, CUSTOMER, load_ts
            ),
            lambda: insert_new_members(
                warehouse[DIM_PRODUCT], products, PRODUCT, load_ts
            ),
        ],
    )
    if warehouse[DIM_PRICE].exists():
        insert_missing_prices(products, warehouse, load_ts)
