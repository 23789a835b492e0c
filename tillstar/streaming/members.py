"""Streaming jobs that maintain customer history and current prices from extracts.

Each micro-batch writes rows only for the keys it contains, regardless of the stored table's size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.history import build_history, get_end_of_day_states
from tillstar.operators.joins import semi_join_batch
from tillstar.operators.rows import get_latest_records, union_with_tag
from tillstar.operators.scd import VALIDITY_COLUMNS
from tillstar.sources.change_log import ChangeLog
from tillstar.sources.scratch import materialized
from tillstar.sources.tables import Table
from tillstar.star.dimensions import CUSTOMER, unpivot_prices
from tillstar.star.labels import RENTAL, SALES, label
from tillstar.streaming.batches import Progress, append_once


class CustomerHistory:
    """Maintains SCD Type 2 customer history under ``base_path``, handling out-of-order extracts.

    Every daily state is stored, not only those that started a version: an unchanged state becomes
    a change if an earlier day arrives late with different values.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.states = Table(spark, f"{base_path}/customer_states")
        # One row per customer, with at most one version for each day.
        self.dimension = ChangeLog(
            spark, f"{base_path}/customer_history", CUSTOMER.member
        )

    def run(self, accounts_df: DataFrame, progress: Progress) -> None:
        """Consume the stream of customer extracts."""
        progress.run(accounts_df, self.merge)

    def merge(self, batch_df: DataFrame) -> None:
        """Store the batch's daily states and rebuild history for the affected customers only."""
        business_key = CUSTOMER.member
        version_struct = F.struct(*CUSTOMER.tracked, *VALIDITY_COLUMNS)
        with materialized(
            get_end_of_day_states(batch_df, business_key, "extracted_at")
        ) as new_states_df:
            append_once(self.states, new_states_df)
            stored_states_df = semi_join_batch(
                self.states.read(), new_states_df, business_key
            )
            history_df = build_history(
                get_end_of_day_states(stored_states_df, business_key, "extracted_at"),
                CUSTOMER,
            )
            versions = F.collect_list(version_struct).alias("versions")
            self.dimension.record(history_df.groupBy(*business_key).agg(versions))

    def versions(self) -> DataFrame:
        """Return the stored dimension, with one row per customer version."""
        return self.dimension.read().select(*CUSTOMER.member, F.inline("versions"))


class CurrentPrices:
    """Maintains the latest extracted price per product and price type under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        key_columns = ["productid", "pricetype"]
        self.log = ChangeLog(
            spark, f"{base_path}/current_prices", key_columns, order="extracted_at"
        )

    def run(
        self,
        sale_products_df: DataFrame,
        rental_products_df: DataFrame,
        progress: Progress,
    ) -> None:
        """Consume the sale and rental catalogue streams."""
        catalogue_df = union_with_tag(
            "producttype", {SALES: sale_products_df, RENTAL: rental_products_df}
        )
        prices_df = unpivot_prices(catalogue_df).select(
            "productid", label("pricetype"), "price", "extracted_at"
        )
        progress.run(prices_df, self.merge)

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the batch's prices without reading the stored ones; the latest extract wins."""
        self.log.record(get_latest_records(batch_df, self.log.key, self.log.order))

    def prices(self) -> DataFrame:
        """Return the current prices."""
        return self.log.read()
