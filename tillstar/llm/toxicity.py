"""Score a corpus for toxicity with a model trained on a bounded sample of labelled documents."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.columns import null_to_empty
from tillstar.llm.toxicity_model import ToxicityModel, fit_model
from tillstar.llm.workers import prepare_workers
from tillstar.operators.rows import union_by_name
from tillstar.sources.scratch import materialized


def train_toxicity_model(
    docs_df: DataFrame,
    labels: DataFrame,
    max_examples: int = 2500,
    max_bytes: int = 10 << 20,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    For each class, up to ``max_examples`` documents are sampled by id hash and used untruncated
    while their cumulative size fits in ``max_bytes``. Null ids and other labels are ignored, an id
    with both labels is toxic, an id with several texts uses the minimum, and texts are
    deduplicated within each class.
    """
    prepare_workers(docs_df.sparkSession)
    doc_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels_df = doc_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    with materialized(
        doc_labels_df.withColumn("draw", F.xxhash64("doc_id"))
    ) as doc_labels_df:
        toxic_rate = doc_labels_df.agg(F.avg("toxic")).first()[0] or 0.0
        sample_df = union_by_name(
            doc_labels_df.filter(F.col("toxic") == label)
            .orderBy("draw")
            .limit(max_examples)
            for label in (0, 1)
        )
        text_bytes = F.octet_length("text")
        examples = (
            docs_df.select("doc_id", null_to_empty("text"))
            .join(F.broadcast(sample_df), "doc_id")
            .filter(text_bytes <= max_bytes)
            .groupBy("toxic", "draw")
            .agg(F.min("text").alias("text"))
            .groupBy("toxic", "text")
            .agg(F.min("draw").alias("draw"))
            .withColumn(
                "bytes",
                F.sum(text_bytes).over(Window.partitionBy("toxic").orderBy("draw")),
            )
            .filter(F.col("bytes") <= max_bytes)
            .toArrow()
            .sort_by("draw")
        )
    clean_texts, toxic_texts = (
        examples.filter(pc.field("toxic") == label)["text"] for label in (0, 1)
    )
    return fit_model(
        clean_texts.combine_chunks(), toxic_texts.combine_chunks(), toxic_rate
    )


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` for each row's full ``text``, and ``predicted`` (1 if toxic).

    A score at or above ``threshold`` is toxic. Scores depend only on the text, so duplicate rows
    get the same score, and null text is treated as empty. Other columns are preserved unless they
    share a name with an output column. Empty input gives an empty result.
    """
    prepare_workers(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    # Mark the UDF nondeterministic so the optimizer never duplicates it in a filter on its output.
    scored_df = docs_df.withColumn(
        "score", score.asNondeterministic()(null_to_empty("text"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
