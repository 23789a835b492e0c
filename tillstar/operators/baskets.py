"""Exact item co-occurrence counts. Input is distinct (``basket``, ``item``) rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import union_by_name
from tillstar.sources.scratch import materialize, materialize_all

_PAIR_COLUMNS = ("item_a", "item_b")


def frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return items found in at least ``min_baskets`` baskets, with that count as ``baskets``."""
    counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    return counts.filter(F.col("baskets") >= min_baskets)


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = 256
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are those of its items.

    Pair generation is quadratic in basket size, and nearly all pairs in a huge basket are
    infrequent. Each item therefore defers up to ``min_baskets - 1`` of its largest baskets above
    ``block_size`` (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). A frequent pair still
    co-occurs in some basket that neither item deferred. Only those co-occurrences generate
    candidates, and the deferred baskets are then probed for the candidates, so counts are exact.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    item_counts, large_sizes = materialize_all(
        frequent_items(basket_items, min_baskets),
        sizes.filter(F.col("size") > block_size),
    )
    if large_sizes.isEmpty():
        eligible = lookup_join(
            basket_items, item_counts.selectExpr("item", "0 AS spare"), ["item"]
        )
        pairs = _count_cooccurrences(_small_basket_cooccurrences(eligible))
    else:
        with_sizes = lookup_join(basket_items, large_sizes, ["basket"], "left")
        pairs = _pairs_with_large_baskets(
            with_sizes, item_counts.select("item"), min_baskets, block_size
        )
    pairs = pairs.filter(F.col("baskets") >= min_baskets).select(
        *_PAIR_COLUMNS, "baskets"
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    return pairs


def _pairs_with_large_baskets(
    basket_items: DataFrame, items: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Return exact counts for all candidate pairs. ``size`` is null except for large baskets."""
    large_baskets = materialize(
        lookup_join(basket_items.filter("size IS NOT NULL"), items, ["item"])
    )
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred = materialize(
        large_baskets.withColumn("place", F.row_number().over(largest_first))
        .filter(F.col("place") < min_baskets)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("aside"), F.count("*").alias("spare"))
    )
    deferred_counts = items.join(deferred.drop("aside"), "item", "left")
    small_df = lookup_join(
        basket_items.filter("size IS NULL"), deferred_counts, ["item"]
    )
    large_df = lookup_join(large_baskets, deferred, ["item"], "left").filter(
        "aside IS NULL OR NOT array_contains(aside, basket)"
    )
    pairs = union_by_name(
        [
            _small_basket_cooccurrences(small_df),
            _large_basket_cooccurrences(large_df, block_size),
        ]
    )
    candidates = materialize(
        _count_cooccurrences(pairs).filter(f"baskets + spare >= {min_baskets}")
    )

    probes = candidates
    for side in ("a", "b"):
        side_deferred = deferred.selectExpr(
            f"item AS item_{side}", f"aside AS aside_{side}"
        )
        probes = lookup_join(probes, side_deferred, [f"item_{side}"])
    probes = probes.selectExpr(
        *_PAIR_COLUMNS, "explode(array_union(aside_a, aside_b)) AS basket"
    )
    for item_col in _PAIR_COLUMNS:
        probes = lookup_join(
            probes,
            large_baskets.selectExpr("basket", f"item AS {item_col}"),
            [item_col, "basket"],
        )
    partial_counts = union_by_name(
        [candidates, probes.selectExpr(*_PAIR_COLUMNS, "1 AS baskets")]
    )
    return partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _small_basket_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Return co-occurrences in baskets that are known to fit in one block."""
    return _find_cooccurrences(basket_items, basket_items, ["basket"])


def _large_basket_cooccurrences(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Return co-occurrences in large baskets, distributing each basket's blocks across tasks."""
    num_blocks = F.ceil(F.col("size") / block_size)
    replicated = basket_items.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    salted = basket_items.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))
    return _find_cooccurrences(replicated, salted, ["basket", "block"])


def _find_cooccurrences(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Pair items on ``join_keys``. ``spare`` bounds a pair's co-occurrences in deferred baskets."""
    left = left.selectExpr(
        *join_keys, "item AS item_a", "coalesce(spare, 0) AS spare_a"
    )
    right = right.selectExpr(
        *join_keys, "item AS item_b", "coalesce(spare, 0) AS spare_b"
    )
    # A broadcast join would leave a whole basket in the task that happened to read it.
    pairs = left.join(right.hint("merge"), join_keys).filter("item_a < item_b")
    return pairs.selectExpr(*_PAIR_COLUMNS, "least(spare_a, spare_b) AS spare")


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS, "spare").agg(F.count("*").alias("baskets"))


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets (sorted array ``items``) with support ``baskets`` >= ``min_baskets``.

    Itemsets grow by one item per pass. Each keeps the suffixes (``rest``) of the baskets that
    contain it, with equal suffixes merged into one weighted row and infrequent extensions pruned.
    A suffix holds only frequent items, at most (rows of ``basket_items``) / ``min_baskets``.
    MLlib's FP-growth is not used because one very large basket causes a stack overflow.
    """
    item_counts = materialize(frequent_items(basket_items, min_baskets))
    itemsets = [item_counts.select(F.array("item").alias("items"), "baskets")]
    empty_itemset = F.array().cast(itemsets[0].schema["items"].dataType)
    suffixes = (
        lookup_join(basket_items, item_counts.select("item"), ["item"])
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(empty_itemset.alias("items"), "rest", F.lit(1).alias("weight"))
    )
    while True:
        suffixes = materialize(_extend_itemsets(suffixes))
        extensions = materialize(
            suffixes.select("items", F.explode("rest").alias("item"), "weight")
            .groupBy("items", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        if extensions.isEmpty():
            return union_by_name(itemsets)
        itemsets.append(
            extensions.selectExpr("array_append(items, item) AS items", "baskets")
        )
        allowed = extensions.groupBy("items").agg(
            F.collect_list("item").alias("allowed")
        )
        suffixes = lookup_join(suffixes, allowed, ["items"]).withColumn(
            "rest", F.sort_array(F.array_intersect("rest", "allowed"))
        )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each item of its suffix, keeping the later items as the new suffix."""
    return (
        suffixes.select(
            "items", "rest", "weight", F.posexplode("rest").alias("at", "item")
        )
        .filter("at + 1 < size(rest)")
        .groupBy(
            F.expr("array_append(items, item) AS items"),
            F.expr("slice(rest, at + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
