"""Column helpers shared by the corpus operators."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_input_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with a struct column named ``input`` that holds the original row.

    This prevents name collisions between an operator's working columns and the caller's columns.
    """
    return df.select(F.struct("*").alias("input"), *columns)


def restore_input_columns(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Undo ``wrap_input_columns`` and add ``results``, replacing input columns of the same name."""
    columns = {
        name.lower(): F.col("input").getField(name).alias(name)
        for name in df.schema["input"].dataType.names
    }
    columns.update({name: value.alias(name) for name, value in results.items()})
    return df.select(*columns.values())


def document_key() -> Column:
    """Build a ``document`` key from ``doc_id`` and a text hash, as ids may repeat or be null."""
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("document")


def null_to_empty(name: str) -> Column:
    """Cast column ``name`` to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def all_finite(vector: Column) -> Column:
    """Check that ``vector`` is not null and has no null, NaN or infinite components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and embeddings, then keep the minimum ``embedding`` for each ``vec_id``."""
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
