"""Tests for versioned tables, the staging protocol and scratch storage."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import rows
from tillstar.sources import files
from tillstar.sources.scratch import materialized, create_scratch_folder
from tillstar.sources.staging import StagedTable, TableSpec
from tillstar.sources.tables import Table
from tillstar.sources.turns import writer_turn

pytestmark = pytest.mark.usefixtures("few_rows")

MONDAY = datetime(2024, 6, 3, 23)
TUESDAY = datetime(2024, 6, 4, 23)


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id int, month string, value string"
    )


@pytest.fixture(params=[None, "month"], ids=["plain", "partitioned"])
def table(request, spark, tmp_path):
    return Table(spark, str(tmp_path / "my table"), request.param)


@pytest.fixture(params=[None, "month"], ids=["plain", "partitioned"])
def staged(request, spark, tmp_path):
    spec = TableSpec("things", ("id",), partition=request.param)
    return StagedTable(
        spark, spec, str(tmp_path / "staging"), str(tmp_path / "warehouse")
    )


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(table, frame):
    table.replace(frame())
    assert table.exists() and not table.has_rows()
    assert table.read().dtypes == frame().dtypes


def test_readers_have_snapshot_isolation(table, frame):
    table.replace(frame((1, "01", "old")))
    snapshot = table.read()
    table.replace(snapshot.withColumn("value", F.lit("new")))
    assert rows(snapshot) == [(1, "01", "old")]
    assert rows(table.read()) == [(1, "01", "new")]


def test_empty_append_is_noop(table, frame):
    table.append(frame((1, "01", "a")), {"load": 1})
    table.append(frame(), {"load": 2})
    assert (table.version, table.notes) == (1, {"load": 1})


def test_append_rejects_missing_columns(table, frame):
    table.append(frame((1, "01", "a")))
    with pytest.raises(AnalysisException):
        table.append(frame((2, "01", "b")).drop("value"))


def test_upsert_updates_inserts_and_deletes(table, frame):
    table.replace(frame((1, "01", "a"), (2, "01", "b"), (3, "02", "c"), (4, "03", "d")))
    changes = frame((1, "01", "A"), (3, "02", None), (5, "04", "E"))
    table.upsert(changes, ["id"], keep=F.isnotnull("value"))
    assert rows(table.read(), "id", "value") == [(1, "A"), (2, "b"), (4, "d"), (5, "E")]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), "month")
    table.replace(frame((1, "01", "a"), (2, "02", "b")))
    february_files = table.read(["02"]).inputFiles()
    table.upsert(frame((1, "01", "A")), ["id"])
    assert table.read(["02"]).inputFiles() == february_files
    (unused_dir,) = table.unused_folders()
    assert unused_dir.endswith("month=01") and Path(unused_dir).exists()


def test_failed_write_leaves_table_unchanged(table, frame):
    table.replace(frame((1, "01", "a")))
    with mock.patch.object(files, "create_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.append(frame((2, "01", "b")))
    assert rows(table.read(), "id") == [(1,)]
    assert len(table.unused_folders()) == 1


def test_compaction_preserves_rows_and_metadata(table, frame):
    for load_id in range(3):
        table.append(frame((load_id, "01", "a")), {"load": load_id})
    table.compact(max_folders=2)
    reopened = Table(table.spark, table.path, table.partition)
    assert rows(reopened.read(), "id") == [(0,), (1,), (2,)]
    assert reopened.notes == {"load": 2}
    assert len(reopened.unused_folders()) == 3


def test_version_cannot_be_committed_twice(spark, tmp_path):
    files.create_text(spark, str(tmp_path / "version"), "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, str(tmp_path / "version"), "second")
    assert files.read_text(spark, str(tmp_path / "version")) == "first"


def test_rows_are_flagged_loaded_only_after_publish(staged, frame):
    staged.rebuild(frame((1, "01", "a")), MONDAY)
    staged.release()
    staged.append(frame((2, "01", "b")), TUESDAY)
    staged.flag_loaded()
    assert rows(staged.audited(), "load_ts", "loaded") == [
        (MONDAY, True),
        (TUESDAY, False),
    ]

    staged.publish()
    staged.publish()
    assert rows(staged.audited(), "id", "loaded") == [(1, True), (2, False)]
    staged.release()
    assert rows(staged.audited(), "id", "loaded") == [(1, True), (2, True)]
    assert rows(staged.published()) == [(1, "01", "a"), (2, "01", "b")]


def test_multiple_pending_loads_are_published_together(staged, frame):
    staged.rebuild(frame((1, "01", "a"), (2, "01", "b")), MONDAY)
    staged.release()
    staged.append(frame((3, "02", "c")), TUESDAY)
    staged.merge(frame((1, "01", "A"), (3, "02", "C")), TUESDAY)
    staged.append(frame((4, "01", "d")), TUESDAY)
    staged.release()
    assert rows(staged.published(), "value") == [("A",), ("C",), ("b",), ("d",)]


def test_rebuild_overwrites_published_rows(staged, frame):
    for row_id in (1, 2):
        staged.rebuild(frame((row_id, f"0{row_id}", "a")), MONDAY)
        staged.release()
    assert rows(staged.published(), "id") == [(2,)]


def test_rebuild_in_new_staging_directory_is_published(spark, staged, frame, tmp_path):
    staged.rebuild(frame((1, "01", "a")), MONDAY)
    staged.release()
    relocated = StagedTable(
        spark, staged.spec, str(tmp_path / "moved"), str(tmp_path / "warehouse")
    )
    relocated.rebuild(frame((2, "01", "b")), TUESDAY)
    relocated.release()
    assert rows(relocated.published(), "id") == [(2,)]


def test_rewind_shifts_only_existing_load_timestamps(staged, frame):
    staged.rebuild(frame((1, "01", "a")), TUESDAY)
    staged.rewind(days=1)
    assert staged.high_water_mark == date(2024, 6, 3)
    staged.append(frame((2, "01", "b")), TUESDAY)
    assert rows(staged.audited(), "id", "load_ts") == [(1, MONDAY), (2, TUESDAY)]
    assert staged.high_water_mark == date(2024, 6, 4)


def test_empty_table_has_no_high_water_mark(staged, frame):
    staged.rebuild(frame(), MONDAY)
    assert staged.high_water_mark is None


def test_materialized_deletes_temp_files_on_exit(frame):
    with materialized(frame((1, "01", "a"))) as materialized_df:
        temp_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert rows(materialized_df, "id") == [(1,)]
    assert not temp_dir.exists() and temp_dir.parent.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_select_sql_supports_empty_table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path), partition="month")
    table.replace(frame())
    result_df = spark.sql(table.select_sql())
    assert result_df.dtypes == frame().dtypes and result_df.isEmpty()


def test_writer_lock_stays_exclusive_past_lease_and_ignores_expired_lock(
    spark, tmp_path
):
    (tmp_path / f"{time.time() + 1}-dead").touch()
    events = []

    def write(writer_id):
        with writer_turn(spark, str(tmp_path), lease_seconds=1.5):
            events.append(writer_id)
            time.sleep(2.5)
            events.append(writer_id)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(write, "ab"))
    assert "".join(events) in ("aabb", "bbaa")
    assert [file.name[-4:] for file in tmp_path.iterdir()] == ["dead"]
