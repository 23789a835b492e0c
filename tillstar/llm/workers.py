"""Setup for the Python workers on the executors."""

import os
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import SparkSession

from tillstar.sources.files import resolve_hadoop_path
from tillstar.sources.scratch import create_scratch_folder

_ARCHIVE = "tillstar-workers.zip"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and configure each to use about 150 MB of memory.

    Settings already made by the caller are not overridden.
    """
    # By default a batch holds up to 64 MB, once in the JVM and once in Python.
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    # Arrow's default allocator retains freed memory, so NumPy cannot reuse it. This also applies
    # to the driver process, where models are trained.
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if "ARROW_DEFAULT_MEMORY_POOL" not in os.environ:
        pa.set_memory_pool(pa.system_memory_pool())
    _ship_library(spark)


def release_memory() -> None:
    """Release unused memory that the allocator has retained from this worker's earlier tasks."""
    pa.system_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Skipped if the package was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_folder(spark)}/{_ARCHIVE}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path)
