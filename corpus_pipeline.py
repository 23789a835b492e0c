"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the corpus tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.columns import wrap_input_columns, restore_input_columns
from tillstar.llm.line_dedup import remove_boilerplate
from tillstar.llm.queries import (
    build_packing_manifest,
    read_table,
    read_training_labels,
)
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.llm.suffix_dedup import remove_duplicate_substrings
from tillstar.llm.toxicity import score_toxicity, train_toxicity_model
from tillstar.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return restore_input_columns(
        score_toxicity(wrap_input_columns(docs, "text"), model).filter("predicted = 0"),
        {},
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, keeping them only in the first document that has them.

    Keeping the first occurrence preserves one copy of a widely republished article.
    """
    wrapped_df = wrap_input_columns(docs, "doc_id", "source", "text")
    return _apply_cleaned_texts(remove_boilerplate(wrapped_df, keep_first=True))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each SimHash group."""
    return drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in an earlier document."""
    return _apply_cleaned_texts(
        remove_duplicate_substrings(wrap_input_columns(docs, "doc_id", "text"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences and return the manifest."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", strip_repeated_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    See each stage's operator for how it handles null, empty and very long texts, duplicate rows
    and empty tables. Extra columns of any name pass through the first four stages unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_cleaned_texts(cleaned_df: DataFrame) -> DataFrame:
    """Update ``text`` and, if present, ``n_chars``, dropping documents left blank by cleaning."""
    retained_df = cleaned_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    column_updates = {"text": F.col("text")}
    if "n_chars" in cleaned_df.schema["input"].dataType.names:
        column_updates["n_chars"] = F.length("text").cast("long")
    return restore_input_columns(retained_df, column_updates)
