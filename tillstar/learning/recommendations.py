"""Next-product recommendations for each customer.

Customers are grouped into audiences by their favourite category, and the model learns from sales
and rentals which products each audience acquires, in any category. Customers are recommended their
audience's most popular products, with global popularity as the fallback. Unlike with matrix
factorisation, the exact top products are found without scoring every customer-product pair,
because all customers in an audience share one ranking.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.numbering import running_totals
from tillstar.operators.rows import (
    get_earliest_records,
    get_latest_records,
    union_by_name,
)
from tillstar.sources.extracts import Extracts
from tillstar.sources.scratch import materialize, materialize_all
from tillstar.star import dimensions, facts
from tillstar.star.labels import label

# Sentinel values. Real categories and their audiences are numbered from 1.
_UNCATEGORISED = 0
_GLOBAL_AUDIENCE = -1

# Smoothing prior: pseudo-acquisitions added to each audience, in proportion to global popularity.
_PRIOR_WEIGHT = 200

# Ranking positions are generated in chunks of this size, so that no single task generates them all.
_RANKING_CHUNK_SIZE = 1024


def get_catalogue_products(source: Extracts) -> DataFrame:
    """Return each ``productid`` and its ``category`` number, preferring the sale catalogue."""
    category_number = (
        F.row_number().over(Window.orderBy("categoryid")).alias("category")
    )
    categories = source["product_categories"].select("categoryid", category_number)
    products = get_latest_records(
        dimensions.catalogue(source), ["productid"], "producttype"
    )
    categorised = lookup_join(products, categories, ["categoryid"], "left")
    return categorised.select("productid", "category").fillna(_UNCATEGORISED)


def get_first_acquisitions(source: Extracts) -> DataFrame:
    """Return the ``tdate`` on which each customer first bought or rented each product."""
    # Re-sent lines cannot change the earliest date, so skip the shuffle to deduplicate them.
    lines = facts.raw_lines(source).filter("units > 0")
    lines = lines.select("tid", "productid", label("producttype"))
    headers = facts.headers(source, ["customerid", "tdate"]).filter(
        "customerid IS NOT NULL"
    )
    return (
        lookup_join(lines, headers, facts.HEADER_KEY)
        .groupBy("customerid", "productid")
        .agg(F.min("tdate").alias("tdate"))
    )


def recommend(
    acquisitions: DataFrame, customers: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each customer's top ``count`` products, excluding those already acquired.

    ``products`` is the output of ``get_catalogue_products``. ``place`` is the 1-based rank.
    ``score`` is the product's share of the audience's acquisitions if ``personal`` is true, and
    its global share otherwise, for example when the customer has no history.
    """
    customers, products = materialize_all(customers.select("customerid"), products)
    history = lookup_join(
        lookup_join(acquisitions, products, ["productid"]), customers, ["customerid"]
    )
    history = materialize(history.select("customerid", "productid", "category"))
    affinities = materialize(_compute_category_affinities(history))

    favourites = affinities.groupBy("customerid").agg(
        F.max("liking")["category"].alias("audience"), F.sum("had").alias("history")
    )
    profiles = customers.join(favourites, "customerid", "left").fillna({"history": 0})
    profiles, rankings = materialize_all(
        profiles, _rank_products_by_audience(history, affinities, products)
    )
    fits_single_chunk = F.col("history") + count <= _RANKING_CHUNK_SIZE
    heavy_customers = materialize(profiles.filter(~fits_single_chunk))

    def filter_history(join_type: str) -> DataFrame:
        return lookup_join(
            history, heavy_customers.select("customerid"), ["customerid"], join_type
        )

    candidates = (
        _get_single_chunk_candidates(
            profiles.filter(fits_single_chunk),
            filter_history("left_anti"),
            rankings,
            count,
        ),
        _get_distributed_candidates(
            heavy_customers, filter_history("left_semi"), rankings, count
        ),
    )
    rank = F.row_number().over(Window.partitionBy("customerid").orderBy("position"))
    top_products = union_by_name(
        df.withColumn("place", rank).filter(F.col("place") <= count)
        for df in candidates
    )
    return top_products.select("customerid", "place", "productid", "score", "personal")


def _compute_category_affinities(history: DataFrame) -> DataFrame:
    """Compute each customer's category affinities (``liking``), normalised for category size.

    ``audience`` is the leave-one-out favourite: the customer's top category after removing one
    product from this category. Training on it keeps a product from leaking into its own prediction.
    """

    def build_affinity(count_expr: str) -> Column:
        strength = f"({count_expr}) / sqrt(size) AS strength"
        return F.expr(f"IF({count_expr} > 0, struct({strength}, category), NULL)")

    category_sizes = history.groupBy("category").agg(F.count("*").alias("size"))
    customer_category_counts = history.groupBy("customerid", "category").agg(
        F.count("*").alias("had")
    )
    customer_window = Window.partitionBy("customerid").orderBy("category")
    other_affinities = [
        F.max("liking").over(customer_window.rowsBetween(*frame))
        for frame in ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
    ]
    # Safe to broadcast: one row per category, plus one for uncategorised products.
    return (
        customer_category_counts.join(F.broadcast(category_sizes), "category")
        .withColumn("liking", build_affinity("had"))
        .withColumn(
            "audience",
            F.greatest(build_affinity("had - 1"), *other_affinities)["category"],
        )
    )


def _rank_products_by_audience(
    history: DataFrame, affinities: DataFrame, products: DataFrame
) -> DataFrame:
    """Rank each audience's products by descending ``score``.

    Positions are consecutive across audiences, with the global ranking last.
    """
    owner_counts = history.groupBy("productid").agg(F.count("*").alias("owners"))
    total_acquisitions = history.agg(F.greatest(F.count("*"), F.lit(1))).scalar()
    global_shares = products.join(owner_counts, "productid", "left").select(
        "productid", (F.zeroifnull("owners") / total_acquisitions).alias("share")
    )
    audiences = affinities.filter("audience IS NOT NULL")
    audience_totals = audiences.groupBy("audience").agg(F.sum("had").alias("volume"))
    audience_product_counts = (
        lookup_join(history, audiences, ["customerid", "category"])
        .groupBy("productid", "audience")
        .count()
        .join(global_shares, "productid")
        .join(F.broadcast(audience_totals), "audience")
    )
    score = f"(count + {_PRIOR_WEIGHT} * share) / (volume + {_PRIOR_WEIGHT}) AS score"
    scored = [
        audience_product_counts.selectExpr("audience", "productid", score),
        global_shares.selectExpr(
            f"{_GLOBAL_AUDIENCE} AS audience", "productid", "share AS score"
        ),
    ]
    sort_order = [F.desc("audience"), F.desc("score"), "productid"]
    return running_totals(
        materialize(union_by_name(scored)), sort_order, {"position": F.lit(1)}
    )


def _get_single_chunk_candidates(
    profiles: DataFrame, history: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return unacquired candidates for customers who need only one ranking chunk.

    The candidate rows are never shuffled.
    """
    owned_products = history.groupBy("customerid").agg(
        F.collect_list("productid").alias("owned")
    )
    profiles = profiles.repartition("customerid").join(
        owned_products, "customerid", "left"
    )
    # Safe to broadcast: one chunk per category, plus the uncategorised and global audiences.
    top_ranked = rankings.join(_get_ranking_bounds(rankings), "audience").filter(
        f"position < first + {_RANKING_CHUNK_SIZE}"
    )
    return _deduplicate_candidates(
        _get_top_ranking_ranges(profiles, rankings, count)
        .selectExpr("customerid", "owned", "explode(sequence(first, last)) AS position")
        .join(F.broadcast(top_ranked), "position")
        .filter("owned IS NULL OR NOT array_contains(owned, productid)")
    )


def _get_distributed_candidates(
    profiles: DataFrame, history: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return unacquired candidates for any history size, spreading each customer across tasks."""
    positions = (
        _get_top_ranking_ranges(profiles, rankings, count)
        .selectExpr(
            "customerid",
            "last",
            f"explode(sequence(first, last, {_RANKING_CHUNK_SIZE})) AS run",
        )
        .hint("rebalance")
        .withColumn(
            "position",
            F.expr(
                f"explode(sequence(run, least(last, run + {_RANKING_CHUNK_SIZE - 1})))"
            ),
        )
    )
    candidates = _deduplicate_candidates(lookup_join(positions, rankings, ["position"]))
    return candidates.join(history, ["customerid", "productid"], "left_anti")


def _get_ranking_bounds(rankings: DataFrame) -> DataFrame:
    bounds = F.min("position").alias("first"), F.max("position").alias("last")
    return F.broadcast(rankings.groupBy("audience").agg(*bounds))


def _get_top_ranking_ranges(
    profiles: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return the top range of each customer's ranking, plus the global one if it is too short.

    Ranges are extended by the customer's history size, so ``count`` candidates remain after
    already acquired products are excluded.
    """
    end_position = F.expr(f"first + history + {count - 1}")
    required_audiences = F.when(end_position <= F.col("last"), F.array("audience"))
    required_audiences = required_audiences.otherwise(
        F.array("audience", F.lit(_GLOBAL_AUDIENCE))
    )
    return (
        profiles.join(_get_ranking_bounds(rankings), "audience", "left")
        .withColumn("audience", F.explode(required_audiences))
        .drop("first", "last")
        .join(_get_ranking_bounds(rankings), "audience")
        .withColumn("last", F.least("last", end_position))
    )


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    candidates = candidates.selectExpr(
        "customerid",
        "productid",
        "position",
        "score",
        f"audience != {_GLOBAL_AUDIENCE} AS personal",
    )
    return get_earliest_records(candidates, ["customerid", "productid"], "position")
