"""Streaming jobs that process sales as their headers and lines arrive."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_year
from tillstar.operators.joins import lookup_join, semi_join_batch, find_new_rows
from tillstar.operators.rows import (
    deduplicate_within_partitions,
    union_by_name,
    union_with_tag,
)
from tillstar.sources.change_log import ChangeLog
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import (
    materialize,
    materialize_all,
    materialized,
    scratch_scope,
)
from tillstar.sources.tables import Table
from tillstar.star import dimensions
from tillstar.star.facts import arrived_at, distinct_headers
from tillstar.star.labels import SALES
from tillstar.star.summaries import (
    HIGH_VALUE_THRESHOLD,
    STORE_DAY_GRAIN,
    transaction_totals,
)
from tillstar.streaming.batches import (
    Progress,
    append_once,
    append_unseen,
    extract_month,
)

_LINE_KEY = ["tid", "productid"]
_LINE_COLUMNS = [*_LINE_KEY, "noofitems", "extracted_at"]
_HEADER_COLUMNS = ["tid", "customerid", "storeid", "tdate", "extracted_at"]


class LineMatcher:
    """Joins sale lines to their headers in any arrival order, using tables under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.headers = Table(spark, f"{base_path}/headers")
        self.matched = Table(
            spark, f"{base_path}/matched_lines", partition="extract_month"
        )
        self.waiting = ChangeLog(
            spark, f"{base_path}/waiting_lines", _LINE_KEY, keep="waits"
        )

    def run(
        self, headers_df: DataFrame, lines_df: DataFrame, progress: Progress
    ) -> None:
        """Consume the header and line streams."""
        progress.run(
            union_with_tag("is_line", {False: headers_df, True: lines_df}), self.merge
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Store the batch's headers, write matched lines and buffer unmatched lines as pending.

        Only the batch's lines and the pending lines for its headers are joined, in one scan of the
        stored headers. A line stays pending until it has been written, so a failure cannot lose it.
        """
        with scratch_scope(batch_df.sparkSession):
            headers_df, lines_df = materialize_all(
                batch_df.filter("NOT is_line").select(*_HEADER_COLUMNS).distinct(),
                batch_df.filter("is_line").selectExpr(*_LINE_COLUMNS, "false AS waits"),
            )
            append_once(self.headers, headers_df)
            if self.waiting.exists():
                pending_df = self.waiting.read_matching(
                    headers_df, ["tid"], exact=False
                )
                lines_df = union_by_name([lines_df, materialize(pending_df)])
            candidate_headers_df = distinct_headers(
                semi_join_batch(self.headers.read(), lines_df, ["tid"], exact=False)
            )
            # A single shuffle co-locates duplicates and clusters rows by month for the write.
            range_columns = ["extracted_at", *_LINE_KEY]
            joined_df = lookup_join(
                lines_df, candidate_headers_df, ["tid"], "left"
            ).repartitionByRange(*range_columns)
            dedup_columns = [
                *range_columns,
                "noofitems",
                "customerid",
                "storeid",
                "tdate",
            ]
            joined_df = materialize(
                deduplicate_within_partitions(joined_df, dedup_columns, F.desc("waits"))
            )
            matched_df = joined_df.filter("header_at IS NOT NULL").withColumns(
                {"complete_at": arrived_at(), "extract_month": extract_month()}
            )
            matched_df = matched_df.drop("extracted_at", "header_at", "waits")
            append_unseen(self.matched, matched_df, _LINE_KEY)
            status_changes_df = joined_df.filter("waits != (header_at IS NULL)")
            self.waiting.record(
                status_changes_df.selectExpr(*_LINE_COLUMNS, "NOT waits AS waits")
            )

    def lines(self) -> DataFrame:
        """Return all distinct lines so far, with ``matched`` true if the header has arrived."""
        all_lines_df = union_with_tag(
            "matched", {True: self.matched.read(), False: self.waiting.read()}
        )
        return all_lines_df.select(
            *_LINE_KEY,
            "noofitems",
            "matched",
            "customerid",
            "storeid",
            "tdate",
            "complete_at",
        )


class HighValueSales:
    """Tracks sales that total more than ``threshold``, in tables under ``base_path``.

    Processed lines are clustered by header extraction date, which all lines of a sale share. Each
    batch reads only the dates of its own sales, once, and writes only their lines and totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        threshold: Decimal = HIGH_VALUE_THRESHOLD,
    ):
        sort_columns = ["header_day", "tid"]
        self.counted = Table(
            spark, f"{base_path}/counted_lines", "header_month", sort_columns
        )
        path = f"{base_path}/high_value_sales"
        self.listed = ChangeLog(
            spark, path, ["tid"], keep=f"total_revenue > {threshold}"
        )

    def run(self, lines_df: DataFrame, source: Extracts, progress: Progress) -> None:
        """Consume the stream of sale lines, with headers and prices from ``source``."""
        prices_df = dimensions.catalogue(source, [SALES]).select(
            "productid", "productprice"
        )
        headers_df = source["sale_transactions"]
        with materialized(prices_df) as prices_df:
            progress.run(
                lines_df, lambda batch_df: self.merge(batch_df, headers_df, prices_df)
            )

    def merge(
        self, batch_df: DataFrame, headers_df: DataFrame, prices_df: DataFrame
    ) -> None:
        """Append the batch's new lines, then insert, update or delete affected high-value sales."""
        with scratch_scope(batch_df.sparkSession):
            lines_df = materialize(batch_df.select(*_LINE_KEY, "noofitems"))
            prices_df = semi_join_batch(prices_df, lines_df, ["productid"], exact=False)
            sales_df = distinct_headers(
                semi_join_batch(headers_df, lines_df, ["tid"], exact=False),
                STORE_DAY_GRAIN,
            )
            sales_df = sales_df.withColumn(
                "header_day", F.unix_date(F.col("header_at").cast("date"))
            )
            # A single shuffle co-locates duplicates and clusters rows by day for the write.
            range_columns = ["header_day", *_LINE_KEY]
            priced_df = (
                lookup_join(
                    lookup_join(lines_df, prices_df, ["productid"]), sales_df, ["tid"]
                )
                .selectExpr(
                    *STORE_DAY_GRAIN,
                    *range_columns,
                    "noofitems * productprice AS revenue",
                )
                .filter("revenue IS NOT NULL")
                .repartitionByRange(*range_columns)
                .withColumn(
                    "header_month", month_year(F.date_from_unix_date("header_day"))
                )
            )
            affected_df = new_df = materialize(
                deduplicate_within_partitions(
                    priced_df, [*range_columns, *STORE_DAY_GRAIN], "revenue"
                )
            )
            if self.counted.exists():
                day_slices_df = self.counted.read_slices(self.counted.slices_of(new_df))
                # False positives from the approximate semi-join include all of a sale's lines,
                # so their totals are unchanged.
                existing_df = materialize(
                    semi_join_batch(day_slices_df, new_df, ["tid"], exact=False)
                )
                new_df = find_new_rows(new_df, existing_df, _LINE_KEY)
                affected_df = union_by_name([existing_df, new_df])
            self.counted.append(new_df, regroup=False)
            self.listed.record(transaction_totals(affected_df, STORE_DAY_GRAIN))

    def sales(self) -> DataFrame:
        """Return the current high-value sales."""
        return self.listed.read().select(
            "tid", *STORE_DAY_GRAIN, "total_revenue", "line_count"
        )
