"""Versioned Parquet tables with atomic commits.

Parquet has no ``UPDATE``, and overwriting a folder in place loses the table if the job fails
mid-write. Each change therefore writes a new folder under ``data/``, then commits a small manifest
under ``versions/`` that lists the active folders. Nothing is ever overwritten or deleted: an
interrupted job leaves the table unchanged, and a DataFrame keeps reading the snapshot it was
created from. A table supports only one writer at a time.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.joins import lookup_join, split_by_candidate_keys
from tillstar.sources import files
from tillstar.sources.parquet import write_parquet
from tillstar.sources.scratch import materialized

TableMetadata = Mapping[str, Any]
Partitions = Collection[str | None]
# Maps partition values to values of the first sort column, e.g. months to days within them.
Slices = Mapping[str, Collection[int]]


class _Folder(NamedTuple):
    path: str
    version: int
    partition: str | None
    # Slices in this folder that later writes have superseded.
    retired: Sequence[int] = ()


class _Version(NamedTuple):
    number: int
    schema: StructType | None
    folders: list[_Folder]
    notes: dict[str, Any]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def partition_values(df: DataFrame, column: str | None) -> set[str | None]:
    """Collect the distinct partition values in ``df``. Assumes low cardinality, e.g. months."""
    if column is None:
        return {None}
    return {str(value) for (value,) in df.select(column).distinct().collect()}


def _group_by_write(folders: Iterable[_Folder]) -> dict[str, list[_Folder]]:
    folders_by_write = defaultdict(list)
    for folder in folders:
        folders_by_write[folder.path.partition("/")[0]].append(folder)
    return folders_by_write


class Table:
    """A versioned table stored at ``path``, optionally partitioned by the ``partition`` column.

    The partition column must not contain nulls. Rows are sorted by ``sort_by`` within each file
    of a partition, enabling data skipping through Parquet statistics. Each commit can include
    metadata (``notes``), such as load progress, which is committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self.sort_by = sort_by
        self._seen = _Version(0, None, [], {})
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits so far."""
        return self._latest().number

    @property
    def notes(self) -> TableMetadata:
        """The table metadata, with values from later commits overriding earlier ones."""
        return self._latest().notes

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._latest().schema is not None

    def has_rows(self) -> bool:
        """Return whether the table contains any rows."""
        snapshot = self._latest()
        return self._any_rows(snapshot.folders, snapshot.schema)

    def partitions(self, after: int = 0) -> set[str | None]:
        """Return the active partitions, optionally only those written after version ``after``.

        An unpartitioned table has the single partition ``None``.
        """
        return {
            folder.partition
            for folder in self._latest().folders
            if folder.version > after
        }

    def read(self, partitions: Partitions | None = None, after: int = 0) -> DataFrame:
        """Read the table, optionally only ``partitions`` or files newer than version ``after``."""
        snapshot = self._latest()
        if snapshot.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        selected_folders = [
            folder
            for folder in snapshot.folders
            if folder.version > after
            and (partitions is None or folder.partition in partitions)
        ]
        return self._scan(selected_folders, snapshot.schema)

    def slices_of(self, df: DataFrame) -> Slices:
        """Collect the distinct slices in ``df``. Assumes low cardinality, e.g. calendar days."""
        slices_df = df.groupBy(self.partition).agg(F.collect_set(self.sort_by[0]))
        return {str(partition): values for partition, values in slices_df.collect()}

    def read_slices(self, slices: Slices) -> DataFrame:
        """Read the given ``slices``, pushing the filter down to the scan."""
        return self.read(slices).filter(self._in_slices(chain(*slices.values())))

    def select_sql(self) -> str:
        """Build a SQL query that reads the current snapshot from any Spark session."""
        snapshot, selects = self._latest(), []
        types = {
            f"`{field.name}`": field.dataType.simpleString()
            for field in snapshot.schema
        }
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        for write_dir, folders in _group_by_write(snapshot.folders).items():
            predicate = "true"
            if self.partition:
                partitions = ", ".join(f"'{folder.partition}'" for folder in folders)
                predicate = f"`{self.partition}` IN ({partitions}) AND NOT {self._retired(folders)}"
            location = files.qualify_path(
                self.spark, f"{self.path}/data/{write_dir}"
            ).replace("`", "``")
            selects.append(
                f"SELECT {columns} FROM parquet.`{location}` WHERE {predicate}"
            )
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        return " UNION ALL ".join(selects) or f"SELECT {nulls} WHERE false"

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column to avoid writing many small files."""
        # Unlike repartition, rebalance splits a large partition over many tasks.
        return df.hint("rebalance", self.partition) if self.partition else df

    def replace(
        self,
        df: DataFrame,
        metadata: TableMetadata | None = None,
        partitions: Partitions | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite the whole table, or only the given ``partitions``, with ``df``.

        ``regroup=False`` skips the rebalance shuffle that avoids small files. Use it when ``df``
        is already rebalanced, or is read directly from a table with the same partitioning.
        """
        base = self._latest()
        retained_folders = []
        if partitions is not None:
            df = self._conform(base, df)
            retained_folders = [
                folder for folder in base.folders if folder.partition not in partitions
            ]
        self._commit(
            base, df.schema, retained_folders + self._write(base, df, regroup), metadata
        )

    def replace_slices(
        self,
        df: DataFrame,
        slices: Slices,
        metadata: TableMetadata | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite the given ``slices`` with ``df``, without rewriting existing files."""
        base = self._latest()
        retained_folders = [
            folder._replace(
                retired=sorted({*folder.retired, *slices.get(folder.partition, ())})
            )
            for folder in base.folders
        ]
        new_folders = self._write(base, self._conform(base, df), regroup)
        self._commit(base, base.schema, retained_folders + new_folders, metadata)

    def append(
        self, df: DataFrame, metadata: TableMetadata | None = None, regroup: bool = True
    ) -> None:
        """Append ``df``. Empty input leaves an existing table and its metadata unchanged."""
        base = self._latest()
        df = self._conform(base, df)
        new_folders = self._write(base, df, regroup)
        if base.schema is None or self._any_rows(new_folders, df.schema):
            self._commit(base, df.schema, base.folders + new_folders, metadata)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        metadata: TableMetadata | None = None,
        keep: Column | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``key_cols``.

        Rows that fail ``keep`` delete their matches and are not inserted. Only the partitions
        present in ``df`` are read and rewritten, so a key must never move between partitions.
        Existing rows that cannot match are copied without a shuffle.
        """
        keep = F.lit(True) if keep is None else keep
        if not self.exists():
            self.replace(df.filter(keep), metadata)
            return
        with materialized(df) as df:
            partitions = partition_values(df, self.partition)
            candidates_df, unchanged_df = split_by_candidate_keys(
                self.read(partitions), df, key_cols
            )
            unmatched_df = lookup_join(
                candidates_df, df.select(*key_cols), key_cols, "left_anti"
            )
            merged_df = self.regrouped(unmatched_df.unionByName(df.filter(keep)))
            self.replace(
                unchanged_df.unionByName(merged_df), metadata, partitions, regroup=False
            )

    def annotate(self, metadata: TableMetadata) -> None:
        """Commit ``metadata`` without changing any data."""
        base = self._latest()
        self._commit(base, base.schema, base.folders, metadata)

    def compact(self, max_folders: int = 8) -> None:
        """Compact each partition that is fragmented across more than ``max_folders`` folders."""
        folder_counts = Counter(folder.partition for folder in self._latest().folders)
        fragmented = {
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        }
        if fragmented:
            self.replace(self.read(fragmented), partitions=fragmented)

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest version does not reference.

        A retention job can delete them once no reader or writer is still using them.
        """
        referenced = {folder.path for folder in self._latest().folders}
        data_dir = f"{self.path}/data"
        unused = []
        for write_dir in files.list_names(self.spark, data_dir):
            paths = [folder.path for folder in self._folders_of(write_dir, 0)]
            unused += (
                [write_dir]
                if referenced.isdisjoint(paths)
                else sorted(set(paths) - referenced)
            )
        return [f"{data_dir}/{path}" for path in unused]

    def _scan(self, folders: list[_Folder], schema: StructType) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        data_dir = f"{self.path}/data"
        paths = tuple(f"{data_dir}/{folder.path}" for folder in folders)
        # Data folders are immutable, so their files need to be listed only once.
        df = self._scans.get(paths)
        if df is None:
            reader = self.spark.read.schema(schema).option("basePath", data_dir)
            df = reader.parquet(*paths)
            retired_predicates = [
                f"write = '{write_dir.removeprefix('write=')}' AND {self._retired(write_folders)}"
                for write_dir, write_folders in _group_by_write(
                    f for f in folders if f.retired
                ).items()
            ]
            if retired_predicates:
                df = df.filter(f"NOT ({' OR '.join(retired_predicates)})")
            df = self._scans[paths] = df.to(schema.toNullable())
        return df

    def _retired(self, folders: list[_Folder]) -> str:
        return self._in_slices(value for folder in folders for value in folder.retired)

    def _in_slices(self, values: Iterable[int]) -> str:
        in_list = ", ".join(map(str, sorted(values)))
        return f"`{self.sort_by[0]}` IN ({in_list})" if in_list else "false"

    def _any_rows(self, folders: list[_Folder], schema: StructType) -> bool:
        # A partition folder exists only if it has rows; an unpartitioned write always creates one.
        return bool(folders) and bool(
            self.partition or not self._scan(folders, schema).isEmpty()
        )

    def _conform(self, base: _Version, df: DataFrame) -> DataFrame:
        return (
            df if base.schema is None else df.select(*base.schema.names).to(base.schema)
        )

    def _write(self, base: _Version, df: DataFrame, regroup: bool) -> list[_Folder]:
        """Write ``df`` to a new, unique path and return the data folders created."""
        version = base.number + 1
        write_dir = f"write={version:08d}-{uuid4().hex}"
        if regroup:
            df = self.regrouped(df)
        if self.partition:
            df = df.sortWithinPartitions(self.partition, *self.sort_by)
        write_parquet(df, f"{self.path}/data/{write_dir}", partition=self.partition)
        return self._folders_of(write_dir, version)

    def _folders_of(self, write_dir: str, version: int) -> list[_Folder]:
        if self.partition is None:
            return [_Folder(write_dir, version, None)]
        prefix = f"{self.partition}="
        return [
            _Folder(
                f"{write_dir}/{child}", version, unquote(child.removeprefix(prefix))
            )
            for child in files.list_names(self.spark, f"{self.path}/data/{write_dir}")
            if child.startswith(prefix)
        ]

    def _commit(
        self,
        base: _Version,
        schema: StructType,
        folders: list[_Folder],
        metadata: TableMetadata | None,
    ) -> None:
        manifest = {
            "schema": schema.toNullable().jsonValue(),
            "folders": [folder._asdict() for folder in folders],
            "notes": {**base.notes, **(metadata or {})},
        }
        files.create_text(
            self.spark, self._version_file(base.number + 1), json.dumps(manifest)
        )

    def _latest(self) -> _Version:
        # Versions are consecutive, so exponential search finds the latest without listing them all.
        version, step = self._seen.number, 1
        while step:
            if files.exists(self.spark, self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._seen.number:
            self._scans = {}
            manifest = json.loads(
                files.read_text(self.spark, self._version_file(version))
            )
            folders = [_Folder(**entry) for entry in manifest["folders"]]
            self._seen = _Version(
                version,
                StructType.fromJson(manifest["schema"]),
                folders,
                manifest["notes"],
            )
        return self._seen

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"
