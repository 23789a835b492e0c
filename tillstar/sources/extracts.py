"""Readers for the extracts of the operational database."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.session import run_concurrently
from tillstar.sources.schemas import FEEDS, SCHEMAS, ddl

_CATALOG_PREFIX = "catalog:"


class SchemaMismatch(ValueError):
    """A declared column is missing from an extract or has the wrong data type."""


class Extracts:
    """Reader for a folder with one Parquet dataset, ``<table>.parquet``, per operational table.

    A ``root`` of the form ``catalog:<database>`` reads from a Spark catalog instead, such as a
    JDBC catalog. Catalog tables cannot be streamed.

    A table's files are listed once per instance, so all steps of a run see the same snapshot even
    while new extracts arrive. ``cutoffs`` maps a feed to the last extraction date to include.
    """

    def __init__(
        self, spark: SparkSession, root: str, cutoffs: Mapping[str, date] | None = None
    ):
        self.spark = spark
        self.root = str(root)
        self._last_days = cutoffs or {}
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return the raw rows of ``table``, including duplicates, with its declared schema."""
        if table not in self._tables:
            self._tables.setdefault(table, self._read(table))
        return self._tables[table]

    def through(self, as_of: date, feeds: Iterable[str] = FEEDS) -> "Extracts":
        """Return a reader that limits ``feeds`` to rows extracted on or before ``as_of``."""
        return Extracts(
            self.spark, self.root, {**self._last_days, **dict.fromkeys(feeds, as_of)}
        )

    def reopened(self) -> "Extracts":
        """Return a new reader for the same source, which picks up newly arrived files."""
        return Extracts(self.spark, self.root, self._last_days)

    def files(self, *tables: str) -> DataFrame | None:
        """List the current files of ``tables`` as ``path``, ``length`` and ``modificationTime``.

        Returns ``None`` for a catalog source, or if any of the tables has a cutoff date.
        """
        if self.root.startswith(_CATALOG_PREFIX) or self._last_days.keys() & tables:
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load([self._path(table) for table in tables]).drop("content")

    def read_files(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read specific files of ``table``, using paths returned by ``files``."""
        escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        return self.spark.read.schema(ddl(table)).parquet(*escaped_paths)

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the folder of ``table``, including subfolders."""
        reader = self.spark.readStream.schema(ddl(table)).option(
            "recursiveFileLookup", True
        )
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self._path(table))

    def verify(self, tables: Iterable[str]) -> None:
        """Validate the table schemas, raising ``SchemaMismatch`` on a missing or mistyped column.

        A read alone is not enough, because Spark fills a missing Parquet column with nulls.
        """
        run_concurrently(self.spark, [partial(self._verify, table) for table in tables])

    def _verify(self, table: str) -> None:
        actual = {
            name.lower(): dtype
            for name, dtype in self._open(table, declared=False).dtypes
        }
        mismatches = [
            f"{name} should be {dtype} but is {actual.get(name, 'missing')}"
            for name, dtype in SCHEMAS[table].items()
            if actual.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")

    def _read(self, table: str) -> DataFrame:
        df = self._open(table, declared=True)
        if table not in self._last_days:
            return df
        cutoff_ts = datetime.combine(self._last_days[table] + timedelta(days=1), time())
        return df.filter(F.col("extracted_at") < timestamp_ntz_literal(cutoff_ts))

    def _open(self, table: str, declared: bool) -> DataFrame:
        """Read ``table`` with its declared schema if ``declared``, else with the source schema."""
        if self.root.startswith(_CATALOG_PREFIX):
            df = self.spark.table(f"{self.root.removeprefix(_CATALOG_PREFIX)}.{table}")
            return df.select(*SCHEMAS[table]) if declared else df
        reader = self.spark.read.schema(ddl(table)) if declared else self.spark.read
        return reader.option("recursiveFileLookup", True).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"
