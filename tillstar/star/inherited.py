"""Pure transformations that repair product history and facts left by faulty earlier loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.history import build_history
from tillstar.operators.joins import lookup_join, lookup_as_of
from tillstar.operators.rows import union_by_name
from tillstar.star.dimensions import PRODUCT
from tillstar.star.facts import LINE_KEY
from tillstar.star.labels import RENTAL, SALE, SALES, is_kind


def resolve_duplicate_facts(facts_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Add each fact's product and ``kept_factkey``, the key of the surviving row for its line.

    Prefer rows whose product version has the correct type, then those whose version is valid on
    the transaction date, then the lowest key. Rows with no matching version are not deduplicated.
    """
    versions_df = versions_df.select(
        PRODUCT.key, *PRODUCT.member, "valid_from", "valid_until"
    )
    joined_df = lookup_join(facts_df, versions_df, [PRODUCT.key], "left")
    is_wrong_type = F.col("producttype") != F.when(is_kind(SALE), SALES).otherwise(
        RENTAL
    )
    is_valid = F.expr(
        "tdate BETWEEN ifnull(valid_from, tdate) AND ifnull(valid_until, tdate)"
    )
    # One min key per priority, rather than the min of a struct, keeps this a hash aggregation.
    priority = 2 * is_wrong_type.cast("int") + (~is_valid.eqNullSafe(True)).cast("int")
    min_keys = [
        F.min(F.when(priority == level, F.col("factkey"))) for level in range(4)
    ]
    grouped_by_line = joined_df.filter("productid IS NOT NULL").groupBy(*LINE_KEY)
    survivors_df = grouped_by_line.agg(F.coalesce(*min_keys).alias("kept_factkey"))
    resolved_df = lookup_join(
        joined_df.drop("valid_from", "valid_until"), survivors_df, LINE_KEY, "left"
    )
    return resolved_df.withColumn("kept_factkey", F.ifnull("kept_factkey", "factkey"))


def remap_product_keys(facts_df: DataFrame, key_map_df: DataFrame) -> DataFrame:
    """Remap facts to their surviving product keys, keeping the original as ``old_productkey``.

    Null and unmapped keys are unchanged. Only keys that change are joined, which are usually few.
    """
    changed_keys_df = key_map_df.filter(F.col(PRODUCT.key) != F.col("surviving_key"))
    old_key = F.col(PRODUCT.key)
    key_columns = {
        "old_productkey": old_key,
        PRODUCT.key: F.ifnull("surviving_key", old_key),
    }
    return (
        lookup_join(facts_df, changed_keys_df, [PRODUCT.key], "left")
        .withColumns(key_columns)
        .drop("surviving_key")
    )


def merge_histories(repaired_df: DataFrame, backfilled_df: DataFrame) -> DataFrame:
    """Merge each product's backfilled versions with the repaired versions that precede them.

    If values match at the boundary, the repaired version is extended. Backfilled versions have no
    surrogate key yet.
    """
    backfill_starts_df = backfilled_df.groupBy(*PRODUCT.member).agg(
        F.min("valid_from").alias("_first")
    )
    earlier_df = lookup_join(
        repaired_df,
        backfill_starts_df,
        PRODUCT.member,
        "left_anti",
        where="valid_from >= _first",
    )
    states_df = union_by_name([earlier_df, backfilled_df]).select(*PRODUCT.columns)
    return build_history(states_df, PRODUCT).select(*PRODUCT.columns)


def assign_version_keys(facts_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Assign the product key as of each fact's date; null dates use the earliest version."""
    dated_df = facts_df.withColumn("_day", F.expr("ifnull(tdate, DATE '0001-01-01')"))
    version_starts_df = versions_df.select(*PRODUCT.member, PRODUCT.key, "valid_from")
    return lookup_as_of(dated_df, version_starts_df, PRODUCT.member, "_day").drop(
        "_day"
    )
