"""Helpers for writing extracts, comparing results and injecting job failures."""

import json
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillstar.plans.expected import with_shared_definitions
from tillstar.sources import files
from tillstar.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(7,2)": pa.decimal128(7, 2),
    "decimal(9,2)": pa.decimal128(9, 2),
}


def write_rows(path: Path, table_name: str, row_tuples) -> None:
    """Write ``row_tuples`` as one Parquet file with the declared schema of ``table_name``."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in SCHEMAS[table_name].items()
        ]
    )
    records = [dict(zip(schema.names, values, strict=True)) for values in row_tuples]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_extracts(output_dir: Path, tables: dict) -> str:
    """Write every source table to ``output_dir``; those not in ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


@contextmanager
def changed_settings(spark, values):
    """Override Spark session settings within a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_values.items():
        spark.conf.set(name, value)


def run_sql(source_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the extracts and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(source_dir: str, statement: str) -> list[tuple]:
    """Run a statement with the shared SQL definitions in scope and return its rows as tuples."""
    table = run_sql(source_dir, with_shared_definitions(statement))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        extra_rows = connection.sql(
            "FROM actual EXCEPT ALL FROM expected LIMIT 5"
        ).fetchall()
        missing_rows = connection.sql(
            "FROM expected EXCEPT ALL FROM actual LIMIT 5"
        ).fetchall()
    assert (
        not extra_rows and not missing_rows
    ), f"surplus rows {extra_rows}, missing rows {missing_rows}"


def rows(df, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    row_tuples = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(
        row_tuples, key=lambda row: [(value is not None, value) for value in row]
    )


def list_version_files(*directories) -> set[Path]:
    """Return all version files under ``directories``. The set changes only when a table changes."""
    return {
        path
        for directory in directories
        for path in Path(directory).rglob("versions/*.json")
    }


def measure_shuffled_rows(spark, event_log_dir: Path, job) -> int:
    """Count the shuffle records ``job`` writes, using an event log. ``event_log_dir`` must be empty."""
    return _measure_shuffle_writes(spark, event_log_dir, job, "Shuffle Records Written")


def measure_shuffled_bytes(spark, event_log_dir: Path, job) -> int:
    """Count the shuffle bytes ``job`` writes to disk. See ``measure_shuffled_rows``."""
    return _measure_shuffle_writes(spark, event_log_dir, job, "Shuffle Bytes Written")


def _measure_shuffle_writes(spark, event_log_dir: Path, job, metric: str) -> int:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener_args = (
        "job",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(event_log_dir.as_uri()),
    )
    listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
    listener = listener_class(*listener_args, conf, sc.hadoopConfiguration())
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (event_log_dir / "job").open() as events:
        task_metrics = filter(
            None, (json.loads(event).get("Task Metrics") for event in events)
        )
        return sum(task["Shuffle Write Metrics"][metric] for task in task_metrics)


def run_with_failures(job) -> int:
    """Retry ``job`` until it succeeds, allowing only one table commit per attempt.

    Any further commit raises an injected failure. Returns the number of attempts.
    """
    original_commit = files.create_text
    for attempt in range(1, 100):
        commit_counter = count()

        def commit_once(*args, commit_counter=commit_counter):
            if next(commit_counter):
                raise OSError("made-up outage")
            original_commit(*args)

        with mock.patch.object(files, "create_text", commit_once):
            try:
                job()
                return attempt
            except Exception as error:
                if "made-up outage" not in str(error):
                    raise
    raise AssertionError("the job makes no progress")
