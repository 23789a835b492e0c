"""Synthetic text generation and shared helpers for the corpus tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba de ki lo mu na re si to vu an el ir on ul ça ñé ße th st".split()
# Names that collide with the operators' intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "input document score count line lines site cut spans variant kept words matches labels host "
    "rule query domain vertex fingerprint component rank offset serial ids block shard cell"
).split()


def generate_text(seed, n_words):
    """Generate a deterministic text of ``n_words`` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so Spark can scan it without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(struct)))


def create_documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("theirs") for name in [*_CONFLICTING_COLUMNS, "odd.name"]}
    )


def to_multiset(rows):
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows))


def find_connected_components(n_vertices, edges):
    """Label each vertex with the smallest vertex ID in its connected component."""
    labels = list(range(n_vertices))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
