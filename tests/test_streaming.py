"""Streaming tests for late, duplicate and out-of-order files, and partial batch failures."""

import time
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from tests.support import rows
from tillstar.sources.scratch import create_scratch_folder
from tillstar.star.facts import source_facts
from tillstar.streaming.members import CurrentPrices, CustomerHistory
from tillstar.streaming.sales import HighValueSales, LineMatcher

pytestmark = pytest.mark.usefixtures("few_rows")


def test_small_batch_avoids_rewriting_large_state_and_cleans_up_scratch(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    state_dir = str(tmp_path)
    history = CustomerHistory(spark, state_dir)
    prices = CurrentPrices(spark, state_dir)
    matcher = LineMatcher(spark, state_dir)
    high_value_sales = HighValueSales(spark, state_dir)

    def make_batch(num_rows, day, *columns):
        extracted_at = f"TIMESTAMP_NTZ '2024-06-0{day} 12:00:00' AS extracted_at"
        return spark.range(num_rows).selectExpr(*columns, extracted_at)

    def merge_batches(num_rows, day, is_line):
        header = (
            "id AS tid",
            "'c' AS customerid",
            "'s' AS storeid",
            "current_date AS tdate",
        )
        line = f"{day} AS productid", "9 AS noofitems"
        history.merge(
            make_batch(
                num_rows, day, "id customerid", "'' customername", f"{day} customerzip"
            )
        )
        prices.merge(
            make_batch(
                num_rows, day, "id AS productid", "'' AS pricetype", f"{day} AS price"
            )
        )
        matcher.merge(
            make_batch(num_rows, day, *header, *line, f"{is_line} AS is_line")
        )
        price_list = make_batch(3, 1, "id AS productid", "20.00 AS productprice").drop(
            "extracted_at"
        )
        high_value_sales.merge(
            make_batch(num_rows, day, "id AS tid", *line),
            make_batch(20_000, 1, *header),
            price_list,
        )
        return {
            file: pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*")
        }

    counts_before = merge_batches(20_000, 1, True)
    scratch_dir = Path(urlparse(create_scratch_folder(spark)).path).parent
    scratch_before = set(scratch_dir.iterdir())
    counts_after = merge_batches(100, 2, False)
    assert (
        sum(counts_after[file] for file in counts_after.keys() - counts_before.keys())
        == 8 * 100
    )
    assert set(scratch_dir.iterdir()) == scratch_before
    assert history.versions().count() == 20_100 and prices.prices().count() == 20_000
    assert rows(matcher.lines().groupBy("matched").count()) == [
        (False, 19_900),
        (True, 100),
    ]
    assert rows(high_value_sales.sales().groupBy("line_count").count()) == [
        (1, 19_900),
        (2, 100),
    ]
