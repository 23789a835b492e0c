"""Test that shuffling compressed blocks matches regular shuffle results while using less disk."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, rows, measure_shuffled_bytes
from tillstar.operators import blocks
from tillstar.plans.dry_run import YEAR_END
from tillstar.sources.extracts import Extracts
from tillstar.star.calendar import Calendar
from tillstar.star.facts import estimate_lines_per_day
from tillstar.star.layout import FACT


@pytest.fixture(autouse=True)
def no_broadcast(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )


def _lower_packing_thresholds(monkeypatch):
    for name, value in {
        "_MIN_ROWS": 1,
        "_SLICE_ROWS": 500,
        "_PACK_BYTES": 1000,
    }.items():
        monkeypatch.setattr(blocks, name, value)


@pytest.mark.parametrize(
    ("ours", "theirs"), [(3000, 900), (3000, 1), (1, 3000), (50, 0)]
)
def test_anti_join_distinct_matches_left_anti_join(spark, monkeypatch, ours, theirs):
    _lower_packing_thresholds(monkeypatch)
    columns = (
        "array('', ' ', 'é', 'É', NULL)[id % 5] AS name",
        "nullif(id % 299, 7) AS number",
    )
    incoming_df = spark.range(ours).selectExpr(*columns, "id % 5 AS units")
    join_keys = ["name", "number"]
    existing_df = spark.range(theirs).selectExpr(*columns)
    expected_df = incoming_df.distinct().join(existing_df, join_keys, "left_anti")
    assert rows(
        blocks.anti_join_distinct(
            incoming_df, existing_df.union(existing_df), join_keys
        )
    ) == rows(expected_df)


def test_large_anti_join_shuffles_under_half_the_bytes_of_regular_join(
    spark, tmp_path_factory
):
    columns = (
        "concat('t', id DIV 3) AS tid",
        "concat('p', pmod(hash(id), 50000)) AS productid",
    )
    lines_df, existing_df = (
        spark.range(0, end, 1, 2).selectExpr(*columns) for end in (600_003, 600_000)
    )

    def measure_shuffle_size(unmatched_df):
        def collect_and_verify():
            assert rows(unmatched_df, "tid") == [("t200000",)] * 3

        return measure_shuffled_bytes(
            spark, tmp_path_factory.mktemp("events"), collect_and_verify
        )

    baseline_df = lines_df.join(existing_df, lines_df.columns, "left_anti")
    assert (
        measure_shuffle_size(
            blocks.anti_join_distinct(lines_df, existing_df, lines_df.columns)
        )
        < measure_shuffle_size(baseline_df) / 2
    )


def test_repartition_and_deduplicate_keeps_min_per_key_and_splits_skewed_group(
    spark, monkeypatch
):
    _lower_packing_thresholds(monkeypatch)
    df = spark.range(6000).selectExpr(
        "nullif(id % 2000, 0) AS line",
        "least(id % 2000 DIV 100, 3) AS day",
        "CAST(IF(id % 2000 = 1, NULL, nullif(id % 7, 0)) AS decimal(9,2)) AS revenue",
    )
    deduplicated_df = blocks.repartition_and_deduplicate(
        df, F.col("day"), [100, 100, 100, 1700], ["line"], "revenue"
    )
    assert rows(deduplicated_df) == rows(
        df.groupBy("line", "day").agg(F.min("revenue"))
    )
    partition_stats_df = deduplicated_df.groupBy(F.spark_partition_id()).agg(
        F.min("day"), F.max("day"), F.count("*")
    )
    merged_partition, *split_partitions = rows(partition_stats_df)
    assert merged_partition == (0, 0, 2, 300) and len(split_partitions) == 4
    assert all(
        min_day == 3 and row_count <= 500
        for _, min_day, _, row_count in split_partitions
    )


def test_daily_size_estimate_counts_lines_sharing_one_header(spark, chain):
    chain.add("sale_transactions", ("huge", "ann", "H1", date(2024, 6, 2)))
    lines_df = spark.range(200_000).selectExpr(
        "'huge' AS tid", "'Sales' AS revenue_source"
    )
    headers_df = chain.source()["sale_transactions"].withColumn(
        "producttype", F.lit("Sales")
    )
    lines_per_day = estimate_lines_per_day(
        lines_df, headers_df, Calendar(date(2024, 6, 1), days=3)
    )
    assert lines_per_day == [0, pytest.approx(200_000, rel=0.3), 0]


def test_full_load_with_block_shuffle_produces_same_facts(
    spark, awkward_dir, monkeypatch
):
    def load_facts():
        return YEAR_END.fresh_warehouse(Extracts(spark, awkward_dir), [FACT])[
            FACT
        ].published()

    baseline_df = load_facts()
    _lower_packing_thresholds(monkeypatch)
    assert_same_table(load_facts().toArrow(), baseline_df.toArrow())
