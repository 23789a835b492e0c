"""Aggregate and snapshot tables, and their incremental refresh from the fact table."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.jobs.warehouse import Warehouse
from tillstar.operators.numbering import assign_keys
from tillstar.operators.rows import get_latest_records
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialized
from tillstar.sources.staging import StagedTable, TableSpec
from tillstar.sources.tables import TableMetadata
from tillstar.star import layout, summaries
from tillstar.star.dimensions import PRODUCT

# Metadata key that records the last fact load included in a summary.
FACT_LOAD_KEY = "fact_load"


@dataclass(frozen=True)
class ShrunkenDimension:
    """A rollup of a base dimension, with one row and surrogate key per ``code``."""

    spec: TableSpec
    origin: TableSpec
    code: str
    name: str

    def members(
        self, warehouse: Warehouse, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Return members not in ``existing_df``, each with a surrogate key and its latest name."""
        order_column = self.origin.key[0]
        base_df = (
            warehouse[self.origin].staged().select(self.code, self.name, order_column)
        )
        members_df = get_latest_records(base_df, [self.code], order_column).drop(
            order_column
        )
        if existing_df is not None:
            members_df = members_df.join(existing_df, self.code, "left_anti")
        return assign_keys(
            members_df, self.spec.key[0], [self.code], existing_df, slices=1
        )


SHRUNKEN_DIMENSIONS = (
    ShrunkenDimension(
        layout.DIM_CATEGORY, layout.DIM_PRODUCT, "categoryid", "categoryname"
    ),
    ShrunkenDimension(layout.DIM_REGION, layout.DIM_STORE, "regionid", "regionname"),
)


@dataclass(frozen=True)
class Summary:
    """A table computed from facts enriched with the dimension ``attributes``.

    ``sums`` lists the measures if they are all additive. Otherwise, the table must be a snapshot
    at store-day grain.
    """

    spec: TableSpec
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    attributes: tuple[str, ...] = ()
    sums: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def grain(self) -> list[str]:
        """The key columns and the ``labels`` that are functionally dependent on them."""
        return [*self.spec.key, *self.labels]

    def compute(self, facts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Aggregate ``facts_df``, looking up missing columns in the staged dimensions."""
        return self.measure(self._completed(facts_df, warehouse), self.grain)

    def compute_gathered(self, facts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Like ``compute``, but for materialized facts and with the output partitioned for writing.

        Aggregating and then repartitioning shuffles the summary twice. If it has over half as many
        rows as the facts, it is cheaper to repartition the facts and aggregate within partitions.
        """
        facts_df, spec = (
            warehouse.follow_keys(facts_df, self.attributes, StagedTable.staged),
            self.spec,
        )
        if spec.partition:
            # Use the shrunken dimensions' natural keys to estimate cardinality without a join.
            group_columns = [
                name
                for name in (*spec.key, *self.attributes)
                if name in facts_df.columns
            ]
            if facts_df.agg(
                2 * F.approx_count_distinct(F.xxhash64(*group_columns)) > F.count("*")
            ).first()[0]:
                range_columns = dict.fromkeys([*spec.sort_by, *spec.key])
                partitioned_df = self._completed(
                    facts_df, warehouse
                ).repartitionByRange(*range_columns)
                return self.measure(partitioned_df, self.grain)
        return warehouse[spec].staging.regrouped(self.compute(facts_df, warehouse))

    def _completed(self, facts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
        facts_df = warehouse.follow_keys(facts_df, self.attributes, StagedTable.staged)
        for shrunken in SHRUNKEN_DIMENSIONS:
            if shrunken.spec in self.spec.parents:
                keys_df = (
                    warehouse[shrunken.spec]
                    .staged()
                    .select(shrunken.code, *shrunken.spec.key)
                )
                facts_df = facts_df.join(keys_df, shrunken.code)
        return facts_df


SUMMARIES = (
    Summary(
        layout.CATEGORY_AGGREGATE,
        summaries.roll_up,
        attributes=("categoryid",),
        sums=summaries.ROLLUP_MEASURES,
        labels=("month_year", "measure_unit"),
    ),
    Summary(
        layout.CATEGORY_REGION_AGGREGATE,
        summaries.roll_up,
        attributes=("categoryid", "regionid"),
        sums=summaries.ROLLUP_MEASURES,
        labels=("month_year",),
    ),
    Summary(
        layout.REGION_DAILY_AGGREGATE,
        summaries.roll_up,
        attributes=("categoryid", "regionid"),
        sums=summaries.ROLLUP_MEASURES,
    ),
    Summary(layout.DAILY_SNAPSHOT, summaries.daily_snapshot),
    Summary(
        layout.ENRICHED_SNAPSHOT,
        summaries.enriched_snapshot,
        attributes=("categoryname", "customerzip", "storezip"),
    ),
    Summary(
        layout.LOCAL_FOOTWEAR_SNAPSHOT,
        summaries.local_footwear_snapshot,
        attributes=("categoryname", "customerzip", "storezip"),
    ),
)


def get_product_attributes(tables: Sequence[TableSpec]) -> list[str]:
    """Return the product dimension columns that the aggregates in ``tables`` group by."""
    group_columns = {
        name for s in SUMMARIES if s.sums and s.spec in tables for name in s.attributes
    }
    return [name for name in PRODUCT.tracked if name in group_columns]


def refresh_summaries(
    warehouse: Warehouse,
    stamp: datetime,
    extra_tables: Iterable[TableSpec] = (),
    facts_after: Mapping[int, DataFrame] | None = None,
) -> None:
    """Incrementally refresh all staged aggregates and snapshots from unprocessed fact loads.

    Only rows affected by the new facts are replaced. A summary is fully recomputed if existing
    facts have changed (e.g. through repricing), or if it is new and listed in ``extra_tables``.

    ``facts_after`` optionally maps a load ID to all facts staged after that load, including the
    columns from ``get_product_attributes``. Passing it saves a join when computing the aggregates.
    """
    required_specs = {*warehouse.tables(), *extra_tables}
    required_specs |= {parent for spec in required_specs for parent in spec.parents}
    for shrunken in SHRUNKEN_DIMENSIONS:
        if shrunken.spec in required_specs:
            table = warehouse[shrunken.spec]
            existing_df = table.staged() if table.exists() else None
            table.append(shrunken.members(warehouse, existing_df), stamp)
    selected_summaries = [
        summary for summary in SUMMARIES if summary.spec in required_specs
    ]
    tasks = [
        partial(_refresh_summary, s, warehouse, stamp, facts_after or {})
        for s in selected_summaries
    ]
    run_concurrently(warehouse.spark, tasks)


def restate_snapshots(
    warehouse: Warehouse,
    facts_df: DataFrame,
    attributes: Sequence[str],
    stamp: datetime,
) -> None:
    """Recompute the store-days in ``facts_df`` after an in-place correction to ``attributes``."""
    for summary in SUMMARIES:
        is_affected = not summary.sums and set(attributes) & set(summary.attributes)
        if is_affected and warehouse[summary.spec].exists():
            _recompute_store_days(summary, warehouse, facts_df, stamp)


def _refresh_summary(
    summary: Summary,
    warehouse: Warehouse,
    stamp: datetime,
    facts_after: Mapping[int, DataFrame],
) -> None:
    fact_table = warehouse[layout.FACT]
    summary_table = warehouse[summary.spec]
    last_processed_load = summary_table.staging.notes.get(FACT_LOAD_KEY, 0)
    metadata = {FACT_LOAD_KEY: fact_table.last_load}
    if fact_table.last_load <= last_processed_load:
        return
    if fact_table.last_rewrite > last_processed_load:
        facts_df = facts_after.get(0) or fact_table.staged()
        summary_table.rebuild(summary.compute(facts_df, warehouse), stamp, metadata)
    elif summary.sums:
        facts_df = facts_after.get(last_processed_load) or fact_table.staged(
            after=last_processed_load
        )
        with materialized(summary.compute(facts_df, warehouse)) as increment_df:
            summary_table.accumulate(increment_df, summary.sums, stamp, metadata)
    else:
        _recompute_store_days(
            summary,
            warehouse,
            fact_table.staged(after=last_processed_load),
            stamp,
            metadata,
        )


def _recompute_store_days(
    summary: Summary,
    warehouse: Warehouse,
    changed_df: DataFrame,
    stamp: datetime,
    metadata: TableMetadata | None = None,
) -> None:
    """Recompute whole store-days, since a late line may belong to a transaction already counted."""
    join_keys = list(summary.spec.key)
    facts_df = warehouse[layout.FACT].staged_beside(changed_df)
    # Broadcast at most stores x days rows. A shuffle join would skew a busy store-day onto one task.
    affected_keys_df = F.broadcast(changed_df.select(*join_keys).distinct())
    facts_df = facts_df.join(affected_keys_df, join_keys, "left_semi")
    with materialized(summary.compute(facts_df, warehouse)) as snapshot_df:
        warehouse[summary.spec].merge(snapshot_df, stamp, metadata)
