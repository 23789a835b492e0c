"""Predict a product's category from its name.

The model is a decision list (Yarowsky, 1994): each word maps to its most frequent category with a
smoothed confidence, and a name is classified by its highest-confidence word. The model is a table
with one row per word, so training and scoring are both joins and the vocabulary is never collected.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import distinct_words
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize

# Pseudocount: a word's confidence assumes this many extra occurrences in other categories.
_CONFIDENCE_SMOOTHING = 3


def suggest_categories(
    catalogue_df: DataFrame, categories_df: DataFrame, cutoff: date
) -> DataFrame:
    """Train on labelled products first seen before ``cutoff`` and predict categories for the rest.

    Names with no known words fall back to the most frequent category in the training set.
    """
    labels_df = categories_df.selectExpr("categoryid", "categoryid AS actual_category")
    products_df = materialize(
        catalogue_df.groupBy("productid")
        .agg(
            F.max_by("productname", "extracted_at").alias("productname"),
            F.max_by("categoryid", "extracted_at").alias("categoryid"),
            (F.min("extracted_at").cast("date") < cutoff).alias("established"),
        )
        .join(labels_df, "categoryid", "left")
    )
    is_training = F.expr("established AND actual_category IS NOT NULL")
    training_df = products_df.filter(is_training)
    scoring_df = products_df.filter(~is_training)

    fallback_df = training_df.groupBy("actual_category").count()
    fallback_df = fallback_df.agg(
        F.expr("min(struct(-count, actual_category)).actual_category")
    )
    words_df = scoring_df.withColumn(
        "word", F.explode_outer(distinct_words("productname"))
    )
    return (
        lookup_join(words_df, _learn_word_rules(training_df), ["word"], "left")
        .groupBy("productid", "actual_category")
        .agg(F.min("rule")["category"].alias("suggested_category"))
        .withColumn(
            "suggested_category", F.coalesce("suggested_category", fallback_df.scalar())
        )
    )


def _learn_word_rules(training_df: DataFrame) -> DataFrame:
    """Return one ``rule`` per ``word``, as a struct that sorts by highest confidence first."""
    top_category = F.min(
        F.struct((-F.col("count")).alias("support"), "actual_category")
    )
    rule = F.struct(
        (top_category["support"] / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
            "rank"
        ),
        top_category["actual_category"].alias("category"),
    )
    return (
        training_df.select(
            "actual_category", F.explode(distinct_words("productname")).alias("word")
        )
        .groupBy("word", "actual_category")
        .count()
        .groupBy("word")
        .agg(rule.alias("rule"))
    )
