"""Test the generic operators against brute-force Python reference implementations."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from tillstar.operators.baskets import frequent_pairs, frequent_itemsets
from tillstar.operators.components import connected_components
from tillstar.operators.joins import lookup_join, lookup_as_of
from tillstar.operators.numbering import (
    assign_keys,
    assign_keys_in_order,
    running_totals,
)
from tillstar.operators.rows import get_earliest_records, get_latest_records


def test_latest_record_preserves_nulls(spark):
    records = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), ("b", 1, "only")]
    df = spark.createDataFrame(records, "id string, at int, value string")
    assert rows(get_latest_records(df, ["id"], "at")) == [
        ("a", 2, None),
        ("b", 1, "only"),
    ]
    assert rows(get_earliest_records(df, ["id"], "at")) == [
        ("a", 1, "old"),
        ("b", 1, "only"),
    ]


def test_lookup_join_matches_empty_string_keys_but_not_nulls(spark):
    left_df = spark.createDataFrame([(None,), ("",), ("a",)], "id string")
    lookup_df = spark.createDataFrame([(None, 1), ("", 2)], "id string, value int")
    assert rows(lookup_join(left_df, lookup_df, ["id"], "left")) == [
        (None, None),
        ("", 2),
        ("a", None),
    ]


def test_as_of_lookup_returns_effective_version(spark):
    rng, start = Random(1), date(1969, 10, 1)
    histories = {
        f"member {size}": sorted(
            start + timedelta(days=n) for n in rng.sample(range(400), size)
        )
        for size in (1, 2, 32, 33, 300)
    }
    versions = [
        (member, day, day) for member, days in histories.items() for day in days
    ]
    days = [start + timedelta(days=n) for n in range(-3, 403)]
    days += [date(1900, 1, 1), date(9000, 1, 1)]
    lookup_keys = [
        (member, day) for member in [*histories, "unknown"] for day in [*days, None]
    ]

    def get_effective_version(member, day):
        if member not in histories or day is None:
            return None
        candidates = [
            valid_from for valid_from in histories[member] if valid_from <= day
        ]
        return max(candidates, default=histories[member][0])

    actual_df = lookup_as_of(
        spark.createDataFrame(lookup_keys, "member string, day date"),
        spark.createDataFrame(versions, "member string, valid_from date, version date"),
        ["member"],
        "day",
        "left",
    )
    assert Counter(rows(actual_df)) == Counter(
        (*key, get_effective_version(*key)) for key in lookup_keys
    )


@pytest.mark.parametrize("slices", [1, 7, 8192])
def test_keys_are_dense_and_independent_of_partitioning(spark, slices):
    members_df = spark.range(500).selectExpr("concat('m', id) AS member")
    existing_df = spark.createDataFrame([(3,), (2**40,)], "key long")
    first_run, second_run = (
        rows(
            assign_keys(
                members_df.repartition(num_partitions),
                "key",
                ["member"],
                existing_df,
                slices,
            )
        )
        for num_partitions in (1, 13)
    )
    assert first_run == second_run
    assert sorted(key - 2**40 for _, key in first_run) == list(range(1, 501))


def test_ordered_keys_follow_code_points_and_start_at_one(spark):
    names = ["", "B", "a", "a ", "é", "Ａ", "\U0001f3d5"]
    members_df = spark.createDataFrame(
        [(name,) for name in reversed(names)], "member string"
    )
    keyed_df = assign_keys_in_order(
        members_df, "key", ["member"], spark.createDataFrame([], "key long")
    )
    assert rows(keyed_df, "key", "member") == list(enumerate(names, start=1))


def test_running_totals_accumulate_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    amounts = Random(2).choices(range(-5, 50), k=1000)
    df = spark.createDataFrame(list(enumerate(amounts)), "id int, amount int")
    measures = {"n": F.lit(1), "sum": F.col("amount")}
    totals_df = running_totals(df, [F.desc("amount"), "id"], measures)
    expected = enumerate(accumulate(sorted(amounts, reverse=True)), start=1)
    assert rows(totals_df, "n", "sum") == list(expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    vertices = Random(3).sample(range(10_000), 900)
    path = vertices[:400]
    star = vertices[400:895]
    cycle = vertices[895:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(cycle[1:], cycle),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    components = {}
    for vertex, component in rows(labels_df, "vertex", "component"):
        components.setdefault(component, []).append(vertex)
    assert sorted(components.values()) == sorted(map(sorted, (path, star, cycle)))


def _random_baskets(seed, num_items, sizes):
    rng = Random(seed)
    return [
        sorted(rng.sample([f"i{n}" for n in range(num_items)], size)) for size in sizes
    ]


def _members(spark, baskets):
    records = [
        (f"b{index}", item) for index, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(records, "basket string, item string")


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(5, 256), (5, 6), (3, 2), (1, 6)]
)
def test_pair_counts_are_exact_for_any_min_support_and_block_size(
    spark, min_baskets, block_size
):
    baskets = _random_baskets(
        4, 40, [40, 30, 20, 20, 12, 9, 7, 7, *[1, 2, 3, 4, 6] * 15]
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    all_pairs = sorted(
        (a, b, n, item_counts[a], item_counts[b]) for (a, b), n in pair_counts.items()
    )
    actual_df = frequent_pairs(_members(spark, baskets), min_baskets, block_size)
    assert rows(actual_df) == [pair for pair in all_pairs if pair[2] >= min_baskets]


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    """Enumerating all item pairs in these four baskets would produce twenty billion rows."""
    items_df = spark.range(100_000).selectExpr("id AS item")
    large_baskets_df = items_df.selectExpr(
        "explode(array(-1L, -2L, -3L, -4L)) AS basket", "item"
    )
    basket_items_df = large_baskets_df.union(items_df.selectExpr("item div 2", "item"))
    actual_df = (
        frequent_pairs(basket_items_df, 5)
        .groupBy(F.expr("item_b - item_a"), "baskets")
        .count()
    )
    assert rows(actual_df) == [(1, 5, 50_000)]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = _random_baskets(5, 12, [12, 9, 8, *[1, 2, 3, 5] * 8])
    baskets += [baskets[-1]] * 3
    itemset_counts = Counter(
        items
        for basket in baskets
        for size in range(1, 13)
        for items in combinations(basket, size)
    )
    expected = sorted(
        (list(items), count) for items, count in itemset_counts.items() if count >= 4
    )
    assert rows(frequent_itemsets(_members(spark, baskets), 4)) == expected
