"""Dry-run dates and the temporary warehouses that refreshes start from."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from tillstar.functions.dates import end_of_day
from tillstar.jobs.full_load import stage_full_load
from tillstar.jobs.history import import_legacy_table
from tillstar.jobs.warehouse import Warehouse
from tillstar.sources.extracts import Extracts
from tillstar.sources.staging import TableSpec
from tillstar.star.layout import DIM_PRODUCT


@dataclass(frozen=True)
class DryRun:
    """Settings for running a job on ``day`` against a warehouse loaded on ``last_load_day``."""

    last_load_day: date
    day: date

    @property
    def stamp(self) -> datetime:
        """The run timestamp."""
        return end_of_day(self.day)

    def earlier_warehouse(
        self, extracts: Extracts, tables: Iterable[TableSpec]
    ) -> Warehouse:
        """Create a temporary warehouse with ``tables`` published as of the last load."""
        return _load_warehouse(
            extracts.through(self.last_load_day), end_of_day(self.last_load_day), tables
        )

    def fresh_warehouse(
        self, extracts: Extracts, tables: Iterable[TableSpec]
    ) -> Warehouse:
        """Create a temporary warehouse with ``tables`` built from all extracts and published."""
        return _load_warehouse(extracts, self.stamp, tables)

    def inherited_warehouse(self, extracts: Extracts) -> Warehouse:
        """Create a temporary warehouse with ``staged_products`` as its product dimension."""
        warehouse = Warehouse.temporary(extracts.spark)
        import_legacy_table(
            warehouse[DIM_PRODUCT],
            extracts["staged_products"],
            end_of_day(self.last_load_day),
        )
        return warehouse


def _load_warehouse(
    extracts: Extracts, load_ts: datetime, tables: Iterable[TableSpec]
) -> Warehouse:
    warehouse = Warehouse.temporary(extracts.spark)
    stage_full_load(extracts, warehouse, load_ts, tables)
    warehouse.release()
    return warehouse


# Default scenario: the 2024 year-end close, ten days after the last load.
YEAR_END = DryRun(last_load_day=date(2024, 12, 21), day=date(2024, 12, 31))
