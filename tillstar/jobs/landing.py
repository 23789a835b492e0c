"""Ingest the operational feeds into staging, writing each distinct row exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.joins import semi_join_batch
from tillstar.operators.rows import union_by_name
from tillstar.session import run_concurrently
from tillstar.sources.extracts import Extracts
from tillstar.sources.receipts import unread
from tillstar.sources.schemas import FEEDS
from tillstar.sources.scratch import materialized
from tillstar.sources.tables import Table


def get_landing_table(spark: SparkSession, staging_dir: str, feed: str) -> Table:
    """Return the staging table that holds the rows ingested from ``feed``."""
    return Table(spark, f"{staging_dir}/{feed}")


def land_extracts(source: Extracts, staging_dir: str) -> None:
    """Append deduplicated rows from all unprocessed files to staging, regardless of file age.

    Raises ``SchemaMismatch`` before writing anything if a column is missing or has the wrong type.
    """
    source.verify(FEEDS)
    run_concurrently(
        source.spark, [partial(_land_feed, source, staging_dir, feed) for feed in FEEDS]
    )


def _land_feed(source: Extracts, staging_dir: str, feed: str) -> None:
    table = get_landing_table(source.spark, staging_dir, feed)
    previous_receipt = table.notes.get("receipt")
    incoming_df, receipt = unread(
        source, feed, previous_receipt, f"{table.path}/receipts"
    )
    metadata = {"receipt": receipt}
    if not table.has_rows():
        table.append(incoming_df.distinct(), metadata)
    elif not (previous_receipt and receipt):
        # The whole feed is reread, so prefiltering would not eliminate any existing rows.
        table.append(incoming_df.subtract(table.read()), metadata)
    else:
        row_hash = F.xxhash64(*incoming_df.columns)
        with materialized(incoming_df.withColumn("digest", row_hash)) as batch_df:
            # A redelivered row keeps its original extraction timestamp.
            min_extracted_at = batch_df.agg(F.min("extracted_at")).first()[0]
            if min_extracted_at is not None:
                existing_df = table.read().filter(
                    F.col("extracted_at") >= timestamp_ntz_literal(min_extracted_at)
                )
                matched_df = semi_join_batch(
                    existing_df.withColumn("digest", row_hash), batch_df, ["digest"]
                )
                table.append(batch_df.subtract(matched_df), metadata)
    if table.notes.get("receipt") != receipt:
        table.annotate(metadata)


def build_delivery_report(source: Extracts, staging_dir: str) -> DataFrame:
    """Count delivered, staged and dropped duplicate rows per feed and extract date."""

    def tag_rows(df: DataFrame, feed: str, is_staged: bool) -> DataFrame:
        date_expr = "CAST(extracted_at AS DATE) AS extract_date"
        return df.selectExpr(
            f"'{feed}' AS table_name", date_expr, f"{is_staged} AS staged"
        )

    delivered_dfs = [tag_rows(source[feed], feed, False) for feed in FEEDS]
    staged_dfs = [
        tag_rows(get_landing_table(source.spark, staging_dir, feed).read(), feed, True)
        for feed in FEEDS
    ]
    return (
        union_by_name([*delivered_dfs, *staged_dfs])
        .groupBy("table_name", "extract_date")
        .agg(
            F.expr("count_if(NOT staged) AS delivered_rows"),
            F.expr("count_if(staged) AS staged_rows"),
        )
        .withColumn("repeated_rows", F.expr("delivered_rows - staged_rows"))
    )
