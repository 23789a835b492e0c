"""The warehouse and its staging area: publishing, key validation and star schema reads."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.audits import ForeignKey, find_key_violations, find_orphan_keys
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_by_name
from tillstar.session import run_concurrently
from tillstar.sources.catalog import offer_views
from tillstar.sources.scratch import create_scratch_folder
from tillstar.sources.staging import StagedTable, TableSpec
from tillstar.sources.tables import Table
from tillstar.sources.turns import writer_turn
from tillstar.star import layout
from tillstar.star.calendar import CALENDAR, Calendar
from tillstar.star.dimensions import CUSTOMER, PRODUCT, STORE

# Selects which copy of a table to read: ``StagedTable.published`` or ``StagedTable.staged``.
TableReader = Callable[[StagedTable], DataFrame]

# Attributes available through each surrogate key. Calendar ``fulldate`` is exposed as ``tdate``.
_ATTRIBUTES = {
    layout.DIM_CALENDAR: ("tdate", "calendar_month", "calendar_year", "month_year"),
    layout.DIM_REGION: ("regionid", "regionname"),
    layout.DIM_CATEGORY: ("categoryid", "categoryname"),
    layout.DIM_STORE: STORE.member + STORE.tracked,
    layout.DIM_CUSTOMER: CUSTOMER.member + CUSTOMER.tracked,
    layout.DIM_PRODUCT: PRODUCT.member + PRODUCT.tracked,
}


class IntegrityError(RuntimeError):
    """A published table violates a primary key or foreign key constraint."""


class Warehouse:
    """The star schema tables, stored under a staging directory and a warehouse directory.

    This object is stateless; all load progress is stored with the tables. If ``namespace`` is set,
    each release also registers the tables as views in that namespace of the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        warehouse_dir: str,
        calendar: Calendar = CALENDAR,
        namespace: str | None = None,
    ):
        if staging_dir.rstrip("/") == warehouse_dir.rstrip("/"):
            raise ValueError("staging and warehouse need separate folders")
        self.spark = spark
        self.staging_dir = staging_dir
        self.warehouse_dir = warehouse_dir
        self.calendar = calendar
        self.namespace = namespace
        self._tables = {
            spec: StagedTable(spark, spec, staging_dir, warehouse_dir)
            for spec in layout.TABLES
        }

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, kept until the application ends."""
        scratch_dir = create_scratch_folder(spark)
        return cls(spark, f"{scratch_dir}/staging", f"{scratch_dir}/warehouse")

    def __getitem__(self, spec: TableSpec) -> StagedTable:
        return self._tables[spec]

    def tables(self) -> list[TableSpec]:
        """Return the specs of all staged tables."""
        return [spec for spec in layout.TABLES if self[spec].exists()]

    def published_tables(self) -> list[TableSpec]:
        """Return the specs of all published tables."""
        return [spec for spec in layout.TABLES if self[spec].warehouse.exists()]

    def work_table(self, name: str) -> Table:
        """Return a job's internal staging table, which is never published."""
        return Table(self.spark, f"{self.staging_dir}/{name}")

    def turn(self) -> AbstractContextManager[None]:
        """Return a context manager for the write lock, which serializes jobs and micro-batches."""
        return writer_turn(self.spark, f"{self.staging_dir}/_turns")

    def publish(self) -> None:
        """Publish all pending rows: dimensions, then prices, then tables that reference them."""
        staged_specs = self.tables()
        for group in layout.PUBLICATION_ORDER:
            run_concurrently(
                self.spark,
                [self[spec].publish for spec in group if spec in staged_specs],
            )

    def release(self) -> None:
        """Publish all pending rows and then flag them as loaded."""
        self.publish()
        for spec in self.tables():
            self[spec].flag_loaded()
        self._offer_in_catalog()

    def key_faults(
        self, unique: Sequence[TableSpec], linked: Sequence[TableSpec]
    ) -> DataFrame:
        """Count the offending published rows for each violated key constraint.

        Checks the primary keys of ``unique`` tables and the foreign keys of ``linked`` tables.
        """
        required_specs = {
            *unique,
            *linked,
            *(parent for spec in linked for parent in spec.parents),
        }
        published_dfs = {spec.name: self[spec].published() for spec in required_specs}
        violation_dfs = [
            find_key_violations(published_dfs[spec.name], spec.key).selectExpr(
                f"'{spec.name}' AS table_name",
                "'primary key' AS broken_key",
                "row_count",
            )
            for spec in unique
        ]
        foreign_keys = [
            ForeignKey(spec.name, parent.key[0], parent.name)
            for spec in linked
            for parent in spec.parents
        ]
        if foreign_keys:
            select_exprs = (
                "child_table AS table_name",
                "child_column AS broken_key",
                "row_count",
            )
            violation_dfs.append(
                find_orphan_keys(published_dfs, foreign_keys).selectExpr(*select_exprs)
            )
        by_key = union_by_name(violation_dfs).groupBy("table_name", "broken_key")
        return by_key.agg(F.sum("row_count").alias("row_count"))

    def check_keys(
        self, unique: Sequence[TableSpec] = (), linked: Sequence[TableSpec] = ()
    ) -> None:
        """Raise ``IntegrityError`` if ``key_faults`` finds violations. Defaults to all tables."""
        if not unique and not linked:
            unique = linked = self.tables()
        violations = sorted(self.key_faults(unique, linked).collect())
        messages = [
            f"{table} ({key}): {count} rows" for table, key, count in violations
        ]
        if messages:
            raise IntegrityError("; ".join(messages))

    def compact(self) -> None:
        """Compact the small files left by repeated loads in all staging and warehouse tables."""
        tables = [self[spec] for spec in self.tables()]
        copies = [copy for table in tables for copy in (table.staging, table.warehouse)]
        run_concurrently(self.spark, [copy.compact for copy in copies])
        self._offer_in_catalog()

    def read(
        self,
        spec: TableSpec,
        columns: Sequence[str],
        reader: TableReader = StagedTable.published,
    ) -> DataFrame:
        """Read ``columns`` from a table, joining the dimensions it references as needed."""
        return self.follow_keys(reader(self[spec]), columns, reader).select(*columns)

    def follow_keys(
        self,
        df: DataFrame,
        columns: Iterable[str],
        reader: TableReader = StagedTable.published,
    ) -> DataFrame:
        """Add the ``columns`` missing from ``df``, joining only the dimensions that hold them."""
        requested_columns = set(columns)
        for spec, attributes in _ATTRIBUTES.items():
            missing_columns = [
                name
                for name in attributes
                if name in requested_columns - set(df.columns)
            ]
            if missing_columns and spec.key[0] in df.columns:
                dimension_df = reader(self[spec]).withColumnRenamed("fulldate", "tdate")
                df = lookup_join(
                    df, dimension_df.select(*spec.key, *missing_columns), spec.key
                )
        return df

    def register_views(self) -> None:
        """Register each published table as a temporary view of the same name for ``spark.sql``."""
        for spec in self.published_tables():
            self[spec].published().createOrReplaceTempView(spec.name)

    def _offer_in_catalog(self) -> None:
        if self.namespace:
            tables = {
                spec.name: self[spec].warehouse for spec in self.published_tables()
            }
            offer_views(self.spark, self.namespace, tables)
