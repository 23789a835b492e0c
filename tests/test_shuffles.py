"""Tests for line item shuffles, which account for most of the jobs' disk usage."""

import pytest
from tests.support import rows, measure_shuffled_bytes
from tillstar.star import summaries


def test_daily_snapshot_shuffles_transactions_without_revenue_values(
    spark, tmp_path_factory
):
    def measure_shuffle(amount_expr):
        columns = (
            "1 AS storeid",
            "1 AS tdate",
            "string(id) AS tid",
            f"decimal({amount_expr}) AS revenue",
        )
        snapshot = summaries.daily_snapshot(
            spark.range(0, 50_000, 1, 2).selectExpr(*columns)
        )

        def check_snapshot():
            assert [row.num_transactions for row in snapshot.collect()] == [50_000]

        return measure_shuffled_bytes(
            spark, tmp_path_factory.mktemp("events"), check_snapshot
        )

    assert measure_shuffle("pmod(hash(id), 100000)") < 1.05 * measure_shuffle("1")


def test_daily_snapshot_counts_but_does_not_average_null_revenue_transactions(spark):
    lines = spark.sql(
        "SELECT 1 AS storeid, * FROM VALUES (1, 'a', 1.0), (1, 'a', 2.0), (1, NULL, 5.0), "
        "(1, 'b', NULL), (2, 'c', NULL) AS lines(tdate, tid, revenue)"
    )
    assert rows(summaries.daily_snapshot(lines)) == [
        (1, 1, 8, 3, 4),
        (1, 2, None, 1, None),
    ]
