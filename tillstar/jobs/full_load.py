"""Full load of the warehouse from the source extracts."""

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs.summaries import (
    FACT_LOAD_KEY,
    SHRUNKEN_DIMENSIONS,
    SUMMARIES,
    Summary,
)
from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.blocks import count_rows_to_pack
from tillstar.operators.joins import fits_broadcast, lookup_join
from tillstar.operators.scd import VALIDITY_COLUMNS, create_versions, open_versions
from tillstar.session import run_concurrently
from tillstar.sources.extracts import Extracts
from tillstar.sources.schemas import OPERATIONAL_TABLES
from tillstar.sources.scratch import materialized
from tillstar.sources.staging import TableSpec
from tillstar.sources.tables import Table
from tillstar.star import dimensions, facts, layout
from tillstar.star.dimensions import CUSTOMER, PRICE, PRODUCT, STORE


def load_warehouse(
    spark: SparkSession,
    source: str | Extracts,
    staging_dir: str,
    warehouse_dir: str,
    load_ts: datetime,
    tables: Iterable[TableSpec] = layout.CORE_STAR,
    namespace: str | None = None,
) -> Warehouse:
    """Validate the extracts, then stage and publish ``tables``, dimensions first.

    Rerunning overwrites the tables, including their history. See ``Warehouse`` for ``namespace``.
    """
    if not isinstance(source, Extracts):
        source = Extracts(spark, source)
    source.verify(OPERATIONAL_TABLES)
    warehouse = Warehouse(spark, staging_dir, warehouse_dir, namespace=namespace)
    with warehouse.turn():
        stage_full_load(source, warehouse, load_ts, tables)
        warehouse.release()
    return warehouse


def stage_full_load(
    source: Extracts,
    warehouse: Warehouse,
    load_ts: datetime,
    tables: Iterable[TableSpec],
    lines_df: DataFrame | None = None,
) -> None:
    """Rebuild ``tables`` and their dependencies in staging with consistent surrogate keys.

    Existing tables are rebuilt too, since their keys would otherwise go stale. Dimension rows are
    valid from the calendar's first day. ``lines_df`` overrides the source's transaction lines.
    """
    existing_specs = [*warehouse.tables(), *warehouse.published_tables()]
    load = _FullLoad(
        source, warehouse, load_ts, _with_prerequisites([*tables, *existing_specs])
    )
    load.stage_dimensions()
    run_concurrently(
        source.spark,
        [partial(load.stage_facts_and_summaries, lines_df), load.stage_prices],
    )


def quarantine_rejects(source: Extracts, warehouse: Warehouse) -> Table:
    """Write rejected lines and their rejection reasons to a quarantine table in staging."""
    quarantine_table = warehouse.work_table("fact_rejects")
    quarantine_table.replace(facts.rejected_lines(source, warehouse.calendar))
    return quarantine_table


def _with_prerequisites(tables: Iterable[TableSpec]) -> set[TableSpec]:
    required_specs = set()
    for spec in tables:
        base_specs = [
            shrunken.origin for shrunken in SHRUNKEN_DIMENSIONS if shrunken.spec == spec
        ]
        required_specs |= {spec, *_with_prerequisites([*spec.parents, *base_specs])}
    return required_specs


@dataclass(frozen=True)
class _FullLoad:
    """The steps of a full load. Each step skips tables that are not in ``wanted``."""

    source: Extracts
    warehouse: Warehouse
    stamp: datetime
    wanted: set[TableSpec]

    def stage_dimensions(self) -> None:
        source = self.source
        calendar = self.warehouse.calendar
        valid_from = calendar.first_day
        base_builders = {
            layout.DIM_PRODUCT: lambda: create_versions(
                dimensions.products(source), PRODUCT, valid_from
            ),
            layout.DIM_CUSTOMER: lambda: create_versions(
                dimensions.customers(source), CUSTOMER, valid_from
            ),
            layout.DIM_STORE: lambda: create_versions(
                dimensions.stores(source), STORE, valid_from
            ),
            layout.DIM_CALENDAR: lambda: calendar.dimension(source.spark),
        }
        self._stage(base_builders)
        self._stage(
            {
                dim.spec: partial(dim.members, self.warehouse)
                for dim in SHRUNKEN_DIMENSIONS
            }
        )

    def stage_prices(self) -> None:
        if layout.DIM_PRICE in self.wanted:
            prices_df = dimensions.prices(self._products())
            current_df = open_versions(
                prices_df, PRICE, self.warehouse.calendar.first_day
            )
            self.warehouse[layout.DIM_PRICE].rebuild(current_df, self.stamp)

    def stage_facts_and_summaries(self, lines_df: DataFrame | None) -> None:
        summaries = [summary for summary in SUMMARIES if summary.spec in self.wanted]
        num_consumers = len(summaries) + (layout.FACT in self.wanted)
        if not num_consumers:
            return
        attributes = self._carried(
            {name for summary in summaries for name in summary.attributes}
        )
        lines_df = facts.raw_lines(self.source) if lines_df is None else lines_df
        if layout.FACT in self.wanted:
            calendar = self.warehouse.calendar
            headers_df = facts.raw_headers(self.source)
            sizes = (
                facts.estimate_lines_per_day(lines_df, headers_df, calendar)
                if count_rows_to_pack(lines_df)
                else ()
            )
            facts_df = facts.once_by_day(
                self._facts(lines_df), calendar, attributes, sizes=sizes
            )
        else:
            facts_df = self._facts(facts.distinct_lines(lines_df))
        required_columns = {*layout.FACT_COLUMNS, *attributes}
        facts_df = facts_df.select(
            *[name for name in facts_df.columns if name in required_columns]
        )
        is_reused = num_consumers > 1
        compute = Summary.compute_gathered if is_reused else Summary.compute
        with materialized(facts_df) if is_reused else nullcontext(facts_df) as df:
            enriched_df = self._with_category_names(df)
            builders = {
                s.spec: partial(compute, s, enriched_df, self.warehouse)
                for s in summaries
            }
            builders = {
                layout.FACT: lambda: df.select(*layout.FACT_COLUMNS),
                **builders,
            }
            self._stage(builders, gathered=builders if is_reused else [layout.FACT])
        fact_load_id = self.warehouse[layout.FACT].last_load
        for summary in summaries:
            self.warehouse[summary.spec].staging.annotate({FACT_LOAD_KEY: fact_load_id})

    def _carried(self, attributes: set[str]) -> list[str]:
        """Return the columns to denormalize onto the facts for summaries that need ``attributes``.

        Building the facts already joins every dimension, so retaining an attribute saves a join
        per summary. Attributes of a table small enough to broadcast are cheaper to look up again.
        """
        store_table = self.warehouse[layout.DIM_STORE]
        if layout.DIM_STORE in self.wanted and fits_broadcast(store_table.staged()):
            attributes = attributes - {*STORE.tracked}
        if "categoryname" in attributes and fits_broadcast(
            self.source["product_categories"]
        ):
            attributes = attributes - {"categoryname"} | {"categoryid"}
        # Put transaction-level attributes first, next to the other transaction columns.
        return sorted(attributes, key=lambda name: (name in PRODUCT.tracked, name))

    def _with_category_names(self, df: DataFrame) -> DataFrame:
        categories_df = self.source["product_categories"]
        needs_lookup = "categoryid" in df.columns and "categoryname" not in df.columns
        if needs_lookup and fits_broadcast(categories_df):
            return lookup_join(
                df, categories_df.dropDuplicates(["categoryid"]), ["categoryid"]
            )
        return df

    def _stage(
        self,
        builders: Mapping[TableSpec, Callable[[], DataFrame]],
        gathered: Collection[TableSpec] = (),
    ) -> None:
        def stage_table(spec: TableSpec) -> None:
            self.warehouse[spec].rebuild(
                builders[spec](), self.stamp, regroup=spec not in gathered
            )

        selected_specs = [spec for spec in builders if spec in self.wanted]
        run_concurrently(
            self.source.spark, [partial(stage_table, spec) for spec in selected_specs]
        )

    def _facts(self, lines_df: DataFrame) -> DataFrame:
        transactions_df = facts.transactions(
            facts.headers_without_timestamp(self.source),
            self._members(layout.DIM_CUSTOMER, dimensions.customers),
            self._members(layout.DIM_STORE, dimensions.stores),
            self.warehouse.calendar,
        )
        return facts.build_facts(lines_df, transactions_df, self._products())

    def _members(
        self, spec: TableSpec, read_source: Callable[[Extracts], DataFrame]
    ) -> DataFrame:
        """Return the dimension if this load stages it, else source rows without surrogate keys."""
        if spec in self.wanted:
            return self.warehouse[spec].staged().drop(*VALIDITY_COLUMNS)
        return read_source(self.source)

    def _products(self) -> DataFrame:
        """Return products with prices, plus surrogate keys if this load stages the dimension."""
        if layout.DIM_PRODUCT not in self.wanted:
            return dimensions.products(self.source)
        catalogue_df = dimensions.catalogue(self.source).drop(*PRODUCT.tracked)
        dimension_df = (
            self.warehouse[layout.DIM_PRODUCT].staged().drop(*VALIDITY_COLUMNS)
        )
        return dimension_df.join(catalogue_df, list(PRODUCT.member))
