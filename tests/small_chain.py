"""A synthetic retail chain dataset, small enough to compute expected results by hand.

Edge cases covered: a product ID in both catalogues, a sale of exactly 100, a daily average ending
in half a cent, a ZIP code with a leading zero, a rental with both daily and weekly line items,
rented footwear, an unused category and a customer who shops at two stores in the same region.
"""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

from tests.support import write_extracts, write_rows
from tillstar.sources.extracts import Extracts

MONDAY = date(2024, 6, 3)
WEDNESDAY = date(2024, 6, 5)
FIRST_EXTRACT = datetime(2024, 6, 6, 12)
FIRST_LOAD = datetime(2024, 6, 9, 23, 59, 59)
LATER_EXTRACT = datetime(2024, 6, 12, 12)
RUN_DAY = date(2024, 6, 12)
RUN_TIMESTAMP = datetime(2024, 6, 12, 23, 59, 59)

_CODE_TABLES = {
    "store_regions": [("HI", "Hills"), ("SH", "Shore")],
    "retail_stores": [
        ("H1", "48104", "HI"),
        ("S1", "97201", "SH"),
        ("S2", "04101", "SH"),
    ],
    "product_vendors": [("V1", "Acorn"), ("V2", "Birch")],
    "product_categories": [
        ("B", "Boats"),
        ("F", "Footwear"),
        ("L", "Lamps"),
        ("S", "Shelter"),
    ],
}
_FEEDS = {
    "customer_accounts": [
        ("ann", "Ann", "48999"),
        ("bo", "Bo", "97000"),
        ("cy", "Cy", "04555"),
        ("di", "Di", "55555"),
    ],
    "sale_products": [
        ("tarp", "Tarp", Decimal("25.00"), "V1", "S"),
        ("boot", "Boot", Decimal("70.00"), "V1", "F"),
        ("clog", "Clog", Decimal("10.05"), "V2", "F"),
        ("tent", "Tent", Decimal("150.00"), "V2", "S"),
    ],
    "rental_products": [
        ("clog", "Snow Clog", "V2", "F", Decimal("8.00"), Decimal("40.00")),
        ("raft", "Raft", "V1", "B", Decimal("20.00"), Decimal("90.00")),
    ],
    "sale_transactions": [
        ("s1", "ann", "H1", MONDAY),
        ("s2", "bo", "H1", MONDAY),
        ("s3", "di", "S1", MONDAY),
        ("s4", "di", "S1", MONDAY),
        ("s5", "di", "S2", MONDAY),
        ("s6", "cy", "S2", MONDAY),
    ],
    "sold_lines": [
        ("boot", "s1", 1),
        ("clog", "s1", 2),
        ("tarp", "s2", 4),
        ("clog", "s3", 1),
        ("boot", "s4", 1),
        ("boot", "s5", 1),
        ("tarp", "s6", 4),
        ("tent", "s6", 1),
    ],
    "rental_transactions": [
        ("r1", "bo", "S1", WEDNESDAY),
        ("r2", "cy", "S2", WEDNESDAY),
        ("r3", "cy", "S2", WEDNESDAY),
    ],
    "rented_lines": [
        ("clog", "r1", "D", 2),
        ("raft", "r1", "W", 5),
        ("raft", "r2", "D", 3),
        ("raft", "r3", "W", 6),
    ],
}


class SmallChain:
    """Builder for the retail chain's source extracts. Tests can append incremental rows."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.tables = {
            name: list(_CODE_TABLES.get(name, [])) for name in [*_CODE_TABLES, *_FEEDS]
        }
        self._snapshots = count()
        self._delivered = {}
        for name, rows in _FEEDS.items():
            self.add(name, *rows, at=FIRST_EXTRACT)

    def add(self, table_name, *rows, at=LATER_EXTRACT):
        self.tables[table_name] += [(*row, at) for row in rows]

    def source(self) -> Extracts:
        """Write a full snapshot of the tables to a new directory and return its extracts."""
        snapshot_dir = self.folder / str(next(self._snapshots))
        return Extracts(self.spark, write_extracts(snapshot_dir, self.tables))

    def deliver(self) -> Extracts:
        """Write undelivered rows as new files in a fixed landing directory and return its extracts."""
        landing_dir = self.folder / "in box"
        batch_id = next(self._snapshots)
        for table_name, rows in self.tables.items():
            if len(rows) != self._delivered.get(table_name):
                # Spark ignores names starting with "_", so a running stream never reads a partial file.
                temp_path = landing_dir / f"{table_name}.parquet" / "_draft"
                write_rows(
                    temp_path, table_name, rows[self._delivered.get(table_name, 0) :]
                )
                temp_path.rename(temp_path.with_name(f"{batch_id}.parquet"))
                self._delivered[table_name] = len(rows)
        return Extracts(self.spark, str(landing_dir))
