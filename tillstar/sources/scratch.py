"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there rather than cached, so they outlive a lost executor and
give the optimizer a true size. Only folders made here, under a fresh random name, are removed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import run_concurrently
from tillstar.sources.files import resolve_hadoop_path
from tillstar.sources.parquet import write_parquet

_SCOPE: ContextVar[list[str]] = ContextVar("folders of the innermost scratch scope")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = f"{_get_scratch_root(spark)}/tillstar-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _write_and_reread(df: DataFrame, folder: str) -> DataFrame:
    write_parquet(df, folder, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage to compute them once and truncate their lineage.

    The files are deleted when the enclosing ``scratch_scope`` exits, or on application exit if
    there is no scope.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _SCOPE.get([]).append(folder)
    return _write_and_reread(rows, folder)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, then delete the files."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reread(rows, folder)
    finally:
        _remove(rows.sparkSession, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the folders ``materialize`` creates in a ``with`` block and delete them on exit."""
    folders: list[str] = []
    token = _SCOPE.set(folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in folders:
            _remove(spark, folder)
