"""Tables that are written to staging and then published to the warehouse.

Every change goes through three steps, each of which is atomic and safe to retry:

1. *Stage*: rows are written to staging with the audit columns ``load_id`` and ``load_ts``.
2. *Publish*: pending loads are copied to the warehouse without audit columns. The last published
   load ID is committed together with the rows, so a retry creates no duplicates.
3. *Flag*: staging records the last published load ID. Each row's ``loaded`` flag is derived from
   it, so the cost of flagging does not depend on the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import timestamp_ntz_literal
from tillstar.operators.joins import split_by_candidate_keys
from tillstar.sources.tables import TableMetadata, Partitions, Table

AUDIT_COLUMNS = ("load_id", "load_ts")


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table: primary key, referenced parent tables and file layout.

    A ``sliced`` table is refreshed by slice, such as a single day, rather than by whole partition.
    """

    name: str
    key: tuple[str, ...]
    parents: tuple["TableSpec", ...] = ()
    partition: str | None = None
    sort_by: tuple[str, ...] = ()
    sliced: bool = False


class StagedTable:
    """The staging copy and the warehouse copy of one table."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, staging_dir: str, warehouse_dir: str
    ):
        self.spec = spec
        self.staging = Table(
            spark, f"{staging_dir}/{spec.name}", spec.partition, spec.sort_by
        )
        self.warehouse = Table(
            spark, f"{warehouse_dir}/{spec.name}", spec.partition, spec.sort_by
        )

    def exists(self) -> bool:
        """Return whether the staging table exists."""
        return self.staging.exists()

    @property
    def last_load(self) -> int:
        """The ``load_id`` of the latest load, or 0 if there has been none."""
        return self.staging.notes.get("last_load", 0)

    @property
    def last_rewrite(self) -> int:
        """The ``load_id`` of the latest load that was not append-only."""
        return self.staging.notes.get("last_rewrite", 0)

    @property
    def last_rebuild(self) -> int:
        """The ``load_id`` of the latest load that requires a full refresh of the warehouse copy."""
        return self.staging.notes.get("last_rebuild", 0)

    @property
    def latest_stamp(self) -> datetime:
        """The latest load timestamp."""
        return datetime.fromisoformat(self.staging.notes["latest_stamp"])

    @property
    def high_water_mark(self) -> date | None:
        """The date of the latest load timestamp, or ``None`` if the table is empty."""
        return self.latest_stamp.date() if self.staging.has_rows() else None

    def staged(self, partitions: Partitions | None = None, after: int = 0) -> DataFrame:
        """Read staged rows without audit columns, optionally filtered by partition or load ID."""
        return self._loads(partitions, after).drop(*AUDIT_COLUMNS)

    def staged_beside(self, df: DataFrame) -> DataFrame:
        """Read staged rows from the slices present in ``df``, without audit columns."""
        return self.staging.read_slices(self.staging.slices_of(df)).drop(*AUDIT_COLUMNS)

    def audited(self, after: int = 0) -> DataFrame:
        """Read staged rows with ``load_id``, ``load_ts`` and ``loaded``."""
        metadata = self.staging.notes
        load_id = F.col("load_id")
        load_ts = F.col("load_ts")
        for last_load_id, days in metadata["rewinds"]:
            load_ts -= F.make_dt_interval(
                F.when(load_id <= last_load_id, days).otherwise(0)
            )
        is_loaded = load_id <= metadata.get("flagged_load", 0)
        return self._loads(None, after).withColumns(
            {"load_ts": load_ts, "loaded": is_loaded}
        )

    def published(self) -> DataFrame:
        """Read the rows published to the warehouse."""
        return self.warehouse.read()

    def rebuild(
        self,
        df: DataFrame,
        load_ts: datetime,
        metadata: TableMetadata | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite the staging table with ``df``. See ``Table.replace`` for ``regroup``."""
        load_id = self.staging.version + 1
        load_state = {
            "generation": uuid4().hex,
            "last_load": load_id,
            "last_rewrite": load_id,
            "last_rebuild": load_id,
            "latest_stamp": load_ts.isoformat(),
            "rewinds": [],
            **(metadata or {}),
        }
        self.staging.replace(
            _with_audit_columns(df, load_id, load_ts), load_state, regroup=regroup
        )

    def append(self, df: DataFrame, load_ts: datetime, regroup: bool = True) -> None:
        """Append rows with new keys to staging. Empty input leaves an existing table unchanged."""
        if not self.exists():
            self.rebuild(df, load_ts, regroup=regroup)
            return
        load_id = self.staging.version + 1
        self.staging.append(
            _with_audit_columns(df, load_id, load_ts),
            self._progress(load_id, load_ts),
            regroup,
        )

    def merge(
        self,
        df: DataFrame,
        load_ts: datetime,
        metadata: TableMetadata | None = None,
        keep: Column | None = None,
    ) -> None:
        """Upsert ``df`` into staging by primary key.

        Rows that fail ``keep`` delete the matching staged rows and are not inserted. Passing
        ``keep`` makes the next publish a full refresh.
        """
        load_id = self.staging.version + 1
        load_state = {
            **self._progress(load_id, load_ts),
            "last_rewrite": load_id,
            **(metadata or {}),
        }
        if keep is not None:
            load_state["last_rebuild"] = load_id
        self.staging.upsert(
            _with_audit_columns(df, load_id, load_ts), self.spec.key, load_state, keep
        )

    def accumulate(
        self,
        df: DataFrame,
        measures: Sequence[str],
        load_ts: datetime,
        metadata: TableMetadata | None = None,
    ) -> None:
        """Add the ``measures`` of ``df`` to the staged rows with the same key, inserting new keys.

        ``df`` must be materialized. Few unmatched rows are shuffled, and a sliced table has only
        its affected slices rewritten.
        """
        load_id = self.staging.version + 1
        table = self.staging
        key_cols = self.spec.key
        load_state = {
            **self._progress(load_id, load_ts),
            "last_rewrite": load_id,
            **(metadata or {}),
        }
        slices = table.slices_of(df) if self.spec.sliced else None
        existing_df = table.read() if slices is None else table.read_slices(slices)
        candidates_df, unchanged_df = split_by_candidate_keys(existing_df, df, key_cols)
        aggregated_df = (
            candidates_df.unionByName(_with_audit_columns(df, load_id, load_ts))
            .groupBy(*[name for name in df.columns if name not in measures])
            .agg(
                *[F.sum(name).alias(name) for name in measures],
                *[F.max_by(name, "load_id").alias(name) for name in AUDIT_COLUMNS],
            )
        )
        merged_df = table.regrouped(aggregated_df).unionByName(unchanged_df)
        if slices is None:
            table.replace(merged_df, load_state, regroup=False)
        else:
            table.replace_slices(merged_df, slices, load_state, regroup=False)

    def rewind(self, days: int) -> None:
        """Shift all staged load timestamps back by ``days`` as a metadata-only change."""
        metadata = self.staging.notes
        latest_ts = self.latest_stamp - timedelta(days=days)
        rewinds = [*metadata["rewinds"], [metadata["last_load"], days]]
        self.staging.annotate(
            {"latest_stamp": latest_ts.isoformat(), "rewinds": rewinds}
        )

    def publish(self) -> None:
        """Sync the warehouse with staging by applying all pending loads."""
        published_load_id = self._published_load()
        metadata = {
            "generation": self.staging.notes["generation"],
            "published_load": self.last_load,
        }
        if self.last_rebuild > published_load_id:
            self.warehouse.replace(self.staged(), metadata, regroup=False)
        elif self.last_rewrite > published_load_id and self.spec.sliced:
            slices = self.staging.slices_of(self.staged(after=published_load_id))
            df = self.staging.read_slices(slices).drop(*AUDIT_COLUMNS)
            self.warehouse.replace_slices(df, slices, metadata, regroup=False)
        elif self.last_rewrite > published_load_id and self.spec.partition:
            # These partitions are already merged in staging, so copy them to avoid a second merge.
            partitions = self.staging.partitions(after=published_load_id)
            self.warehouse.replace(
                self.staged(partitions), metadata, partitions, regroup=False
            )
        elif self.last_rewrite > published_load_id:
            self.warehouse.upsert(
                self.staged(after=published_load_id), self.spec.key, metadata
            )
        elif self.last_load > published_load_id:
            self.warehouse.append(
                self.staged(after=published_load_id), metadata, regroup=False
            )

    def flag_loaded(self) -> None:
        """Flag staged rows as loaded, up to and including the last published load."""
        published_load_id = self._published_load()
        if published_load_id > self.staging.notes.get("flagged_load", 0):
            self.staging.annotate({"flagged_load": published_load_id})

    def release(self) -> None:
        """Publish the pending rows and then flag them as loaded."""
        self.publish()
        self.flag_loaded()

    def _published_load(self) -> int:
        # Load IDs restart in a new staging folder, so they are comparable only within a generation.
        warehouse_metadata = self.warehouse.notes
        same_generation = (
            warehouse_metadata.get("generation") == self.staging.notes["generation"]
        )
        return warehouse_metadata["published_load"] if same_generation else 0

    def _progress(self, load_id: int, load_ts: datetime) -> TableMetadata:
        return {
            "last_load": load_id,
            "latest_stamp": max(load_ts, self.latest_stamp).isoformat(),
        }

    def _loads(self, partitions: Partitions | None, after: int) -> DataFrame:
        # A load's ID is the staging version that wrote it, so older files can be skipped.
        df = self.staging.read(partitions, after)
        return df.filter(F.col("load_id") > after) if after else df


def _with_audit_columns(df: DataFrame, load_id: int, default_ts: datetime) -> DataFrame:
    """Add the audit columns, preserving ``load_ts`` if ``df`` already has it."""
    load_ts = (
        F.col("load_ts")
        if "load_ts" in df.columns
        else timestamp_ntz_literal(default_ts)
    )
    return df.withColumns({"load_id": F.lit(load_id), "load_ts": load_ts})
