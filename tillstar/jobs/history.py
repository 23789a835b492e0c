"""One-off jobs to backfill dimension history and to import and repair legacy history."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.history import expired_versions, repair_history
from tillstar.operators.numbering import assign_keys
from tillstar.operators.scd import Dimension
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialized
from tillstar.sources.staging import StagedTable
from tillstar.sources.tables import Table


def backfill(
    table: StagedTable, history_df: DataFrame, dimension: Dimension, load_ts: datetime
) -> None:
    """Replace the staged dimension with a full history, giving each version a new surrogate key."""
    with materialized(history_df) as versions_df:
        keyed_df = assign_keys(
            versions_df, dimension.key, [*dimension.member, "valid_from"]
        )
        table.rebuild(keyed_df.select(*dimension.columns), load_ts)


def import_legacy_table(
    table: StagedTable, legacy_df: DataFrame, load_ts: datetime
) -> None:
    """Import a legacy staging table as is, including its keys and any data quality issues.

    Rows flagged ``loaded`` are published to the warehouse and the rest stay pending. Each row's
    ``extracted_at`` becomes its load timestamp.
    """
    df = legacy_df.withColumnRenamed("extracted_at", "load_ts")
    table.rebuild(df.filter("loaded").drop("loaded"), load_ts)
    table.release()
    table.append(df.filter("NOT loaded").drop("loaded"), load_ts)


def expire_superseded(table: StagedTable, dimension: Dimension) -> None:
    """Expire current warehouse rows that have a newer version in staging."""
    with materialized(
        expired_versions(table.published(), table.staged(), dimension)
    ) as expired_df:
        if not expired_df.isEmpty():
            table.warehouse.upsert(expired_df, table.spec.key)


def write_repaired_dimension(
    history_df: DataFrame,
    dimension: Dimension,
    first_day: date,
    repaired_table: Table,
    key_map: Table,
) -> None:
    """Write the repaired dimension and the mapping from each old key to its ``surviving_key``."""
    with materialized(repair_history(history_df, dimension, first_day)) as repaired_df:
        surviving_df = repaired_df.filter(
            F.col(dimension.key) == F.col("surviving_key")
        )
        run_concurrently(
            history_df.sparkSession,
            [
                lambda: repaired_table.replace(surviving_df.select(*dimension.columns)),
                lambda: key_map.replace(
                    repaired_df.select(dimension.key, "surviving_key")
                ),
            ],
        )
