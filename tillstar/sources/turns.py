"""A lease-based lock that serializes writes to the same tables across applications.

A writer creates a lease file in a shared folder, and acquires the lock only if it then finds no
unexpired lease from another writer. The file name encodes the expiry time. The lock holder renews
its lease in the background, so a crashed writer blocks others for a few minutes at most.
"""

import random
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from uuid import uuid4

from pyspark.sql import SparkSession

from tillstar.sources import files


@contextmanager
def writer_turn(
    spark: SparkSession, folder: str, lease_seconds: float = 300
) -> Iterator[None]:
    """Block until the write lock in ``folder`` is acquired, and hold it for a ``with`` block."""
    writer_id, lease_paths = uuid4().hex, []

    def create_lease() -> None:
        lease_paths.append(f"{folder}/{time.time() + lease_seconds:.3f}-{writer_id}")
        fs, hadoop_path = files.resolve_hadoop_path(spark, lease_paths[-1])
        fs.create(hadoop_path).close()

    def release_leases(keep: int = 0) -> None:
        while len(lease_paths) > keep:
            fs, hadoop_path = files.resolve_hadoop_path(spark, lease_paths.pop(0))
            fs.delete(hadoop_path, False)

    def has_conflicting_lease() -> bool:
        leases = (
            name.split("-")
            for name in files.list_names(spark, folder)
            if name[0].isdigit()
        )
        return any(
            owner != writer_id and float(expiry) > time.time()
            for expiry, owner in leases
        )

    def renew_lease_until(stop_event: Event) -> None:
        while not stop_event.wait(lease_seconds / 3):
            create_lease()
            release_leases(keep=1)

    try:
        create_lease()
        while has_conflicting_lease():
            release_leases()
            time.sleep(random.uniform(0.1, 1))
            create_lease()
        with ThreadPoolExecutor(1) as pool:
            renewal_future = pool.submit(renew_lease_until, stop_event := Event())
            try:
                yield
            finally:
                stop_event.set()
        renewal_future.result()
    finally:
        release_leases()
