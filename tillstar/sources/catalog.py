"""Register stored tables as views in the Spark catalog, so any session can query them in SQL."""

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession

from tillstar.sources.tables import Table


def offer_views(
    spark: SparkSession, namespace: str, tables: Mapping[str, Table]
) -> None:
    """Create or replace a persistent view in ``namespace`` over each table's current version.

    Views are updated in the given order, skipping those that are already up to date.
    """
    catalog = spark.catalog
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name, table in tables.items():
        view = f"{namespace}.`{name}`"
        query = table.select_sql()
        comment = f"Release {sha256(query.encode()).hexdigest()[:16]}"
        if (
            not catalog.tableExists(view)
            or catalog.getTable(view).description != comment
        ):
            spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{comment}' AS {query}")
